"""Training-data operators against brute force, exact round trips and held-out accuracy.

All texts, labels and urls here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from tests.conftest import rows_of
from tributary.llm import language, mixing, near_duplicates, packing, queries, repeated_passages, toxicity, vector_search
from tributary.llm.suffix_merge import common_prefix, decoded, front_coded, merged
from tributary.llm.url_rules import host_rule, judge_urls, word_rule
from tributary.llm.voting_rules import filter_by_votes, vote_accuracies

DOCS = "doc_id long, text string, source string, lang string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, a shared passage, a periodic text, nulls, blanks and a repeated row."""
    shared, rows = prose(0, 120), []
    for i in range(12):
        rows.append((i, prose(i + 1, 200), "a" if i % 3 else "b", "xx"))
    rows += [(20, rows[3][1], "a", "xx"), (21, rows[4][1] + " one more word", None, None), (22, prose(50, 40) + shared, "c", "xx")]
    rows += [(23, shared + prose(51, 40), "c", "xx"), (24, "ab" * 700, "a", "xx"), (25, None, "a", None), (26, "", None, "xx"), (27, " \n\t", "a", "xx")]
    rows += [(28, "é" * 300, "a", "xx"), (29, "word", "a", "xx"), (30, "Word", "a", "xx"), (5, rows[5][1], "a", "xx"), (None, prose(60, 90), "a", "xx")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_merged_runs_are_sorted_and_know_their_common_prefixes():
    rng = random.Random(4)
    entries = [(bytes(rng.choices(b"ab", k=rng.randint(0, 12))), bytes(rng.choices(b"xy", k=3)), [(i, 7)]) for i in range(300)]
    runs = [front_coded(sorted(entries[i::5])) for i in range(5)]
    assert [e for _, e in decoded(runs[0])] == sorted(entries[0::5])
    out = list(merged(runs))
    assert [e[0] for _, e in out] == sorted(e[0] for e in entries)
    assert sorted(e for _, e in out) == sorted(entries)
    assert all(n == common_prefix(a[0], b[0]) for (_, a), (n, b) in zip(out, out[1:], strict=False))
    assert list(merged([])) == [] and list(merged([b""])) == []


def test_removed_passages_match_brute_force(spark, odd_docs, no_docs):
    length = 400
    rows = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    seen = collections.Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    want = []
    for doc, text in rows:
        cut = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                cut[i : i + length] = True
        kept = bytes(b for b, gone in zip(text, cut, strict=False) if not gone)
        runs = int((np.diff(np.concatenate([[0], cut.view(np.int8)])) == 1).sum())
        want.append((doc, len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.without_repeats(odd_docs, length).drop("kept_text")
    assert rows_of(got) == rows_of(spark.createDataFrame(want, got.schema))
    assert sum(r[2] > 0 for r in want) >= 8
    assert repeated_passages.without_repeats(no_docs).count() == 0


def test_documents_that_share_over_fifty_words_are_marked(spark, tables):
    # Made-up texts: every second one holds a passage of 51 short words, which has under 400 bytes.
    passages = [" ".join(w[:4] for w in prose(900 + i, 51).split()) for i in range(20)]
    texts = [prose(1000 + i, 60 + i) + (f" {passages[i // 4]}\n" if i % 2 else " ") + prose(1100 + i, 70) for i in range(80)]
    twice = prose(1200, 60)
    odd = [f"{twice} and {twice}", passages[0], " ".join(passages[1].split()[:15]), "", None, " \n"]
    rows = [(i, t, None, None) for i, t in enumerate(texts + odd)]
    got = {r.doc_id: r for r in queries.passages_removed(spark, tables(documents=(rows, DOCS))).collect()}
    assert max(len(p) for p in passages) < 400
    assert {i for i, r in got.items() if r.shares_passage} == {*range(1, 80, 2), 81}
    assert all(got[i].n_removed == 0 and got[i].kept_text == texts[i] for i in range(80))


def test_common_anchors_are_counted_and_not_merged(spark, odd_docs, monkeypatch):
    shared = prose(70, 110)
    docs = odd_docs.selectExpr("xxhash64(doc_id, text) AS doc", "text").where("text is not null").union(
        spark.createDataFrame([(i, prose(700 + i, 30) + shared + prose(800 + i, 30)) for i in range(40)], "doc long, text string")
    )

    def covered(most):
        _, spans = repeated_passages.repeated_spans(docs, most_merged=most)
        return {r.doc: {i for s in r.spans for i in range(s.start, s.end)} for r in spans.collect()}

    want, around = covered(1000), repeated_passages.repeated_around

    def bounded(group, length):
        assert sum(len(found) for _, (_, _, found) in group) <= 20
        return around(group, length)

    monkeypatch.setattr(repeated_passages, "repeated_around", bounded)
    assert covered(20) == want and covered(1) == want and len(want) > 45


def test_near_duplicates_match_brute_force(odd_docs, no_docs):
    sets = {}
    for r in odd_docs.where("doc_id is not null").collect():
        words = (r.text or "").lower().split()
        sets[r.doc_id] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} if words else set()
    name = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                name = {d: min(name[a], name[b]) if n in (name[a], name[b]) else n for d, n in name.items()}
    got = near_duplicates.near_duplicate_groups(odd_docs, width=2).where("doc_id is not null").distinct()
    assert rows_of(got) == [(d, len(sets[d]), name[d], name[d] == d) for d in sorted(sets)]
    assert (name[20], name[21], name[30]) == (3, 4, 29)
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_links_between_components_inside_a_bucket():
    base = np.arange(100, dtype=np.int64)
    sets = [base, base[:90], base[:81], np.arange(500, 600), base[5:]]
    assert near_duplicates.links_between(np.array([1, 1, 2, 3, 1]), sets, 80) == [(2, 0)]


def test_crowded_buckets_are_compared_in_bounded_groups(spark, monkeypatch):
    """Unlinked texts of one template, with a few near copies among them and a larger component."""
    rng, template = np.random.default_rng(8), np.arange(1000, 1086)
    sets = [np.concatenate([template, rng.integers(10**6, 10**9, 14)]) for _ in range(90)]
    sets += [np.append(sets[i][:-1], 7) for i in range(0, 90, 9)] + [rng.integers(10**6, 10**9, 100) for _ in range(20)] + [np.append(sets[4][:-2], i) for i in range(30)]
    component = [*range(120), *[120] * 30]
    want = {(a, b) for a in range(150) for b in range(a) if component[a] != component[b] and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
    placed = spark.createDataFrame([(5, i, c) for i, c in enumerate(component)] + [(6, 0, 0), (6, 90, 90)], "bucket long, doc long, component long")
    held = spark.createDataFrame([(i, np.unique(s).tolist()) for i, s in enumerate(sets)], "doc long, shingles array<long>")
    compare = near_duplicates.links_between

    def bounded(components, *rest):
        assert len(components) <= 80
        return compare(components, *rest)

    monkeypatch.setattr(near_duplicates, "links_between", bounded)
    found = {(max(r), min(r)) for r in near_duplicates.remaining_links(placed, held, 80, block_rows=20, other_rows=20).collect()}
    joined = lambda links: near_duplicates_names(links, component)
    assert found <= want and joined(found) == joined(want) and len(want) >= 10
    left = {r.doc for r in near_duplicates.linkable(placed, held, 80).collect()}
    assert left == {*range(100), *range(120, 150)}


def near_duplicates_names(links, component):
    """The component of every document once ``links`` join them."""
    name = list(component)
    for a, b in sorted(links):
        low, high = sorted((name[a], name[b]))
        name = [low if n == high else n for n in name]
    return name


def test_packing_keeps_every_token(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = queries.tokenizer_file()
    tokenizer, packed = Tokenizer.from_file(path), packing.pack_documents(odd_docs, path, capacity=64).collect()
    want = []
    for r in odd_docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(str(r.doc_id), i // 64, i, len(ids[i : i + 64]), zlib.crc32(ids[i : i + 64].tobytes())) for i in range(0, len(ids), 64)]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in packed) == sorted(want)
    filled = collections.defaultdict(list)
    for r in packed:
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        assert sum(n for _, n in pieces) <= 64
        assert [o for o, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]
    assert packing.pack_documents(no_docs, path).count() == 0


def test_sequences_follow_the_order_of_the_documents(spark, tmp_path, no_docs):
    import corpus_pipeline

    path, docs = queries.tokenizer_file(), [(i, prose(i, 20 + i % 50), None, None) for i in range(400)]
    spark.createDataFrame(docs, DOCS).repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/docs")
    ordered = spark.read.parquet(f"{tmp_path}/docs")
    packed = packing.pack_in_order(ordered, path, 512, stretch_tokens=8000, chunk_rows=16).collect()
    plain = packing.pack_documents(ordered, path, 512).collect()
    content = lambda rows: sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    assert content(packed) == content(plain)
    filled = collections.defaultdict(list)
    for r in packed:
        filled[r.sequence_id].append((r.offset, r.length, r.doc_id))
    assert sorted(filled) == list(range(len(filled))) and len(filled) > 40
    for pieces in map(sorted, filled.values()):
        assert [o for o, *_ in pieces] == [sum(n for _, n, _ in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n, _ in pieces) <= 512 and max(d for *_, d in pieces) - min(d for *_, d in pieces) < 100
    assert max(d for *_, d in filled[0]) < 100 and min(d for *_, d in filled[len(filled) - 1]) > 300
    backwards = corpus_pipeline.in_sequences(spark, ordered.orderBy(ordered.doc_id.desc()), "")
    assert backwards.where("sequence_id = 0").selectExpr("max(doc_id)").first()[0] == 399
    assert packing.pack_in_order(no_docs, path).count() == 0


def test_smallest_piece_gives_way_to_two_that_fit_better():
    assert next(packing.bin_patterns({6: 1, 3: 1, 2: 2}, 10)) == (1, [6, 2, 2])


def test_sources_stay_within_one_block_of_their_share():
    shares = {"a": 33, "b": 7, "c": 1, "d": 59}
    run = collections.Counter()
    for source, _, slot in mixing.period(shares):
        run[source] += 1
        assert all(abs(run[s] - n * (slot + 1) / 100) < 1 for s, n in shares.items())
    assert run == shares


def test_mixing_keeps_every_document(odd_docs, no_docs):
    mixed = mixing.mix_sources(odd_docs.selectExpr("*", "1 AS slot"), {"a": 3.0, "b": 1.0}, block_chars=500)
    rows = mixed.collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in odd_docs.collect())
    assert all(r.release <= r.slot < r.deadline for r in rows)
    assert mixing.mix_sources(no_docs).count() == 0


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 6)), 2)
    vectors[10:30] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [1.0, None] * 3), (402, [float("nan")] * 6), (403, [1.0] * 4), (7, vectors[7].tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    coded = frame.select("vec_id", vector_search.quantized(frame.embedding).alias("codes"))
    codes, want = np.floor(vectors * 256).astype(int), []
    for q in range(0, 300, 50):
        scores = codes @ codes[q]
        best = [i for i in sorted(range(300), key=lambda i: (-scores[i], i)) if i != q][:5]
        want += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert rows_of(vector_search.top_k(coded, coded.vec_id % 50 == 0, block_rows=90, query_rows=4)) == want


def test_longest_host_rule_wins_and_words_decide_the_rest(spark):
    rules = [host_rule("com", "/", "allow"), host_rule("shop.com", "/en/", "block"), word_rule("casino")]
    want = {
        "http://a.shop.com/en/x": ("shop.com/en/", "block"), "http://SHOP.com/fr?u=/en/": ("com/", "allow"), "http://workshop.com/en/": ("com/", "allow"),
        "https://casino.org/": ("casino", "block"), "https://casinos.org/": (None, "allow"), "casino": (None, "allow"), "http://com": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in want] * 2, "url string, other string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(want) and all((r.rule, r.verdict) == want[r.url] and r.other == "kept" for r in got)


def test_counts_match_plain_python_and_junk_is_voted_out(spark, odd_docs, no_docs):
    line = prose(9, 12)
    junk = [(100 + i, " | ".join(prose(300 + i, 60).split()), "a", "xx") for i in range(30)]
    good = [(200 + i, ". ".join(prose(400 + i * 9 + j, 12).capitalize() for j in range(9)), "a", "xx") for i in range(200)]
    docs = odd_docs.union(spark.createDataFrame([*junk, *good, (99, f"{line}\n{line}\n\n", "a", "xx")], DOCS))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    result = {r.doc_id: r for r in filter_by_votes(docs).collect()}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        r = result[doc]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(twice), len(lines) - len(set(lines)))
    assert not any(result[d].kept for d, *_ in junk) and all(result[d].kept for d, *_ in good)
    assert filter_by_votes(no_docs).count() == 0 and vote_accuracies({})[0] == []


def test_negated_and_reported_insults_weigh_less():
    score = lambda *symbols: sum(toxicity.clause_scores([(s, 1.0 if s in ("insult", "threat") else 0.0) for s in symbols]))
    assert score("target", "insult") > score("insult") > score("negation", "insult") > 0
    assert score("report", "target", "insult") < score("target", "insult")
    assert score("negation", "end", "insult") == score("insult")
    assert score("target", "threat") > 5 * score("threat") and score("other") == 0


def test_language_of_switched_text(spark):
    rng = random.Random(1)
    speak = lambda letters, n: ["".join(rng.choices(letters, k=5)) for _ in range(n)]
    model = language.fit_language([(name, speak(letters, 40)) for letters, name in (("abcde", "x"), ("vwxyz", "y")) for _ in range(60)])
    texts = [" ".join(speak("abcde", 90)), " ".join(speak("abcde", 20) + speak("vwxyz", 60)), "12 !", None, ""]
    got = language.identify_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, "doc_id")
    rows = sorted(got.collect())
    assert [r.lang_pred for r in rows] == ["x", "y", "und", "und", "und"]
    assert rows[0].score > 0.95 and 0.7 < rows[1].score < 0.8 and rows[2].score == 0


def test_switched_and_unlabelled_texts_stay(spark):
    import corpus_pipeline

    rng = random.Random(2)
    speak = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    letters = {"x": "abcde", "y": "ijklm", "z": "vwxyz"}
    docs = [(i, speak(letters["xyz"[i % 3]], 40), "a", "xyz"[i % 3]) for i in range(90)]
    docs += [(100, " ".join(speak(s, 20) for s in letters.values()), "a", None), (101, "12 !", "a", None), (102, None, "a", None)]
    frame = spark.createDataFrame(docs, DOCS)
    for rows in (frame, frame.selectExpr("doc_id", "text", "source", "string(null) AS lang")):
        kept = {r.doc_id for r in corpus_pipeline.known_language(spark, rows, "").collect()}
        assert kept == {*range(90), 100}


@pytest.mark.parametrize("query, label, least", [("toxicity_scores", "toxic", 0.97), ("quality_scores", "quality", 0.97)])
def test_held_out_accuracy(spark, data_dir, query, label, least):
    scored = getattr(queries, query)(spark, f"{data_dir}/sf0.1").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    right = scored.where("held_out").selectExpr(f"avg(int(predicted = {label}))").first()[0]
    assert right >= least


def test_pipeline_on_odd_rows(spark, tmp_path):
    import corpus_pipeline

    source = f"{os.environ['TEST_DATA_DIR']}/odd/documents.parquet"
    docs = spark.read.parquet(source).selectExpr("*", "'x' AS score", "1 AS block", "2 AS kept")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns and docs.where("score <> 'x' or block <> 1 or kept <> 2").isEmpty()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() >= docs.count() > 0


def test_pipeline_cuts_a_shared_passage_of_fifty_words(spark):
    import corpus_pipeline

    # Made-up words for the test.
    passage = " ".join(f"word{i}" for i in range(51))
    own = [" ".join(f"{i}{name}" for i in range(80)) for name in ("red", "blue", "green!")]
    docs = spark.createDataFrame([(0, f"{own[0]}. {passage} a", "x"), (1, f"{own[1]}? {passage} b", "x"), (2, own[2], "x")], "doc_id long, text string, source string")
    left = {r.doc_id: r.text for r in corpus_pipeline.without_shared_passages(spark, docs, "").collect()}
    assert len(passage) < 400 and left[2] == own[2]
    assert all(own[i] in left[i] and "word" not in left[i] for i in (0, 1))
