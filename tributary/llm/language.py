"""Language identification of code-switched text with a linear-chain CRF.

Every word has affix, character n-gram and lexicon features; learned
transitions tie neighbouring words together. The forward-backward algorithm
gives each word's probability of each language, and a text gets the language
with the most words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters in a row. Longer runs, as in scripts without spaces, are several words.
LETTERS = 24
WORD = re.compile(rf"[^\W\d_]{{1,{LETTERS}}}")
BUCKETS = 1 << 16
#: Words of one chain. Longer texts are several chains, so memory does not grow with a text.
CHAIN = 64


def word_features(word: str, most: int = LETTERS + 7) -> list[int]:
    """Hashed features of a lower-case word: itself, affixes of up to three letters, and all its trigrams."""
    padded = f"^{word}$"
    names = ["=" + word, *("<" + word[:n] for n in (1, 2, 3)), *(">" + word[-n:] for n in (1, 2, 3))]
    names += [padded[i : i + 3] for i in range(len(padded) - 2)]
    found = [zlib.crc32(n.encode()) % BUCKETS for n in names]
    return found + [BUCKETS] * (most - len(found))


def forward_backward(scores: np.ndarray, transitions: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the forward and backward messages.

    ``scores`` is (chains, words, labels); ``there`` is false on the padding at
    the end of a chain.
    """
    length = scores.shape[1]
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (back[:, t + 1] * emit[:, t + 1]) @ move.T
        back[:, t] = np.where(there[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    word = ahead * back
    return word / word.sum(axis=2, keepdims=True) * there[:, :, None], ahead, back * emit


def expected_moves(ahead: np.ndarray, behind: np.ndarray, transitions: np.ndarray, there: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each other one."""
    pairs = ahead[:, :-1, :, None] * np.exp(transitions) * behind[:, 1:, None, :]
    return (pairs / pairs.sum(axis=(2, 3), keepdims=True) * there[:, 1:, None, None]).sum(axis=(0, 1))


@dataclass
class LanguageModel:
    """Feature weights (buckets x labels; the last row is padding) and transition scores."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        return self.weights[np.array([word_features(w) for w in words]).reshape(len(words), -1)].sum(axis=1)


def fit_language(spans: Sequence[tuple[str, Sequence[str]]], steps: int = 60, seed: int = 11) -> LanguageModel:
    """Fit on ``(label, words)`` spans of one language each.

    Half of the training chains join the first part of one span to the rest of
    another, which is where switches between languages are learned.
    """
    labels = sorted({label for label, _ in spans}) or ["und"]
    spans = [(labels.index(label), list(words)[:CHAIN]) for label, words in spans if words]
    model = LanguageModel(labels, np.zeros((BUCKETS + 1, len(labels))), np.zeros((len(labels), len(labels))))
    if len(labels) < 2:
        return model
    mixed, random = [], np.random.default_rng(seed)
    for at, (label, words) in enumerate(spans):
        other, more = spans[int(random.integers(len(spans)))]
        cut = int(random.integers(1, len(words) + 1)) if at % 2 else len(words)
        mixed.append([(w, label) for w in words[:cut]] + [(w, other) for w in more[cut:] if at % 2])
    names = sorted({w for chain in mixed for w, _ in chain})
    place = {w: i for i, w in enumerate(names)}
    features = np.array([word_features(w) for w in names])
    word = np.zeros((len(mixed), CHAIN), np.int64)
    truth = np.zeros((len(mixed), CHAIN, len(labels)))
    there = np.zeros((len(mixed), CHAIN), bool)
    for i, chain in enumerate(mixed):
        for t, (w, label) in enumerate(chain):
            word[i, t], truth[i, t, label], there[i, t] = place[w], 1, True
    known = np.einsum("ita,itb->ab", truth[:, :-1], truth[:, 1:])
    slopes = [np.zeros_like(model.weights), np.zeros_like(model.transitions)]
    for _ in range(steps):  # adaptive gradient ascent on the likelihood
        scores = model.weights[features].sum(axis=1)
        found, ahead, behind = forward_backward(scores[word], model.transitions, there)
        moves = expected_moves(ahead, behind, model.transitions, there)
        off = (truth - found)[there]
        by_word = np.stack([np.bincount(word[there], off[:, k], len(names)) for k in range(len(labels))], axis=1)
        flat = features.ravel()
        up = np.stack([np.bincount(flat, np.repeat(by_word[:, k], features.shape[1]), BUCKETS + 1) for k in range(len(labels))], axis=1)
        up[BUCKETS] = 0
        for value, slope, change in ((model.weights, slopes[0], up - 0.01 * model.weights), (model.transitions, slopes[1], known - moves)):
            slope += change**2
            value += 0.2 * change / np.sqrt(slope + 1e-8)
    return model


def training_spans(docs: DataFrame, label: str = "lang", per_label: int = 1500, words: int = 48, key: str = "doc_id") -> list[tuple[str, list[str]]]:
    """``words`` neighbouring words from about ``per_label`` documents of every language.

    Documents are chosen by a hash of their id at a rate that follows from the
    language's count, so no text is sorted or exchanged before it is chosen.
    Repeated ids count once.
    """
    rows = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return []
    rates = F.create_map(*[F.lit(x) for r in counts for x in (r[label], min(1.0, per_label / r["count"]))])
    drawn = F.pmod(F.xxhash64(key, F.lit("training")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    found = F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{1,{LETTERS}}})"))
    start = F.pmod(F.xxhash64(key), F.greatest(F.size("_words") - words, F.lit(0)) + 1).cast("int") + 1
    spans = rows.where(drawn < rates[F.col(label)]).select(key, label, found.alias("_words")).where(F.size("_words") > 0)
    chosen = spans.select(key, label, F.slice("_words", start, F.lit(words)).alias("_span")).dropDuplicates([key, label])
    return [(r[label], r["_span"]) for r in chosen.orderBy(label, F.xxhash64(key), key).collect()]


def identify_language(docs: DataFrame, model: LanguageModel, *keep: str, batch_words: int = 50_000) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the share of words in that language) and ``recognised`` to the columns ``keep``.

    ``recognised`` is how surely a word is in one known language, whichever that is, on average over
    the text; a text that switches between known languages has a low score but is well recognised.
    ``und`` is no known language, unless the model has no other label. Whole texts are read. Texts that
    are null or hold no letter are ``und`` with score 0 and not recognised. Ties go to the first language by name.
    """

    languages = [i for i, name in enumerate(model.labels) if name != "und"] or [0]

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        table = np.zeros((0, len(model.labels)))

        def judge(texts: list[list[str]]) -> np.ndarray:
            """The words of each language in every text, in expectation, and last those recognised."""
            nonlocal table
            if len(known) > 200_000:
                known.clear()
                table = table[:0]
            new = sorted(set().union(*texts).difference(known))
            if new:
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                fresh = [model.word_scores(new[i : i + 10_000]) for i in range(0, len(new), 10_000)]
                table = np.concatenate([table, *fresh])
            sizes = np.array([-(-len(t) // CHAIN) for t in texts])
            places = np.full((int(sizes.sum()), CHAIN), -1, np.int64)
            flat, at = places.reshape(-1), 0
            for t, n in zip(texts, sizes, strict=True):
                flat[at : at + len(t)] = [known[w] for w in t]
                at += int(n) * CHAIN
            found = np.zeros((len(texts), len(model.labels) + 1))
            owner = np.repeat(np.arange(len(texts)), sizes)
            for i in range(0, len(places), 1024):
                part = places[i : i + 1024]
                words, _, _ = forward_backward(table[part], model.transitions, part >= 0)
                sure = words[:, :, languages].max(axis=2).sum(axis=1)
                np.add.at(found, owner[i : i + 1024], np.column_stack([words.sum(axis=1), sure]))
            return found

        for batch in batches:
            texts, waiting, found = [], 0, []
            for text in batch:
                texts.append(WORD.findall((text.as_py() or "").lower()))
                waiting += len(texts[-1])
                if waiting > batch_words:
                    found.append(judge(texts))
                    texts, waiting = [], 0
            found.append(judge(texts) if texts else np.zeros((0, len(model.labels) + 1)))
            votes, sure = np.split(np.concatenate(found), [-1], axis=1)
            total = votes.sum(axis=1)
            names = [model.labels[i] if n else "und" for i, n in zip(votes.argmax(axis=1), total, strict=True)]
            share = np.where(total > 0, votes.max(axis=1) / np.maximum(total, 1e-9), 0.0).clip(0, 1)
            recognised = (sure[:, 0] / np.maximum(total, 1e-9)).clip(0, 1)
            columns = [pa.array(names, pa.string()), pa.array(share), pa.array(recognised)]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score", "recognised"])

    # Called non-deterministic so that no filter or field access repeats the work.
    found = F.arrow_udf(predict, "lang_pred string, score double, recognised double").asNondeterministic()
    return docs.select(*keep, found("text").alias("_found")).select(*keep, "_found.*")
