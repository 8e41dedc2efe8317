"""Toxicity scoring with a weighted grammar of finite-state transducers.

Words become symbols (insult, threat, target, negation, reported speech, end
of clause), small transducers rewrite their weights in context, and their
composition scores whole clauses: "he said you are no idiot" weighs less than
"you idiot". Insults are listed below and learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.llm.common import saved

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, END = "insult", "threat", "target", "negation", "report", "other", "end"

#: Words of each class in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot moron stupid loser scum clown trash pathetic worthless disgusting trottel idiota imbécile connard estúpido",
    THREAT: "kill hurt destroy murder strangle töten umbringen vernichten tuer détruire matar destruir",
    TARGET: "you your yourself they them he she dich du ihr tu toi vous tú ustedes",
    NEGATION: "not no never nicht kein nie pas jamais nunca jamás",
    REPORT: "said says wrote quoted called reported sagte schrieb disait écrit dijo escribió",
}

Transducer = Mapping[tuple[object, str], tuple[object, float]]


def _machine(states: Sequence[object], step) -> Transducer:
    return {(s, x): step(s, x) for s in states for x in (*WORDS, OTHER, END)}


#: Each machine starts in state 0 and maps (state, symbol) to (next state, factor on the symbol's weight).
#: A negation reaches the three words after it, reported speech the rest of its clause.
NEGATED = _machine(range(4), lambda s, x: (3 if x == NEGATION else 0 if x == END else max(s - 1, 0), 0.5 if s and x in (INSULT, THREAT) else 1.0))
REPORTED = _machine(range(2), lambda s, x: (0 if x == END else int(s or x == REPORT), 0.6 if s and x == INSULT else 0.3 if s and x == THREAT else 1.0))
AIMED = _machine(range(2), lambda s, x: (0 if x == END else int(s or x == TARGET), 1.5 if s and x == INSULT else 0.1 if not s and x == THREAT else 1.0))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine that runs both over the same symbols and multiplies their factors."""
    symbols = {x for _, x in first}
    states = product({s for s, _ in first}, {s for s, _ in second})
    joined = {((a, b), x): (first[a, x], second[b, x]) for a, b in states for x in symbols}
    return {k: ((x[0], y[0]), x[1] * y[1]) for k, (x, y) in joined.items()}


GRAMMAR = compose(compose(NEGATED, REPORTED), AIMED)
START = ((0, 0), 0)


def clause_scores(tokens: Sequence[tuple[str, float]]) -> list[float]:
    """The score of every clause of ``(symbol, weight)`` tokens that holds an insult or a threat."""
    state, total, scores = START, 0.0, []
    for symbol, weight in [*tokens, (END, 0.0)]:
        state, factor = GRAMMAR[state, symbol]
        total += weight * factor
        if symbol == END:
            if total:
                scores.append(total)
            total = 0.0
    return scores


def learned_insults(labelled: DataFrame, label: str, contexts: int = 5, purity: float = 50.0) -> dict[str, float]:
    """Words (``word$``) and word beginnings (4 to 6 letters) that mark toxic documents, with weights.

    A pattern must follow at least ``contexts`` different words in toxic texts,
    so that the chance vocabulary of one much-copied document does not count,
    and be ``purity`` times as frequent there as in clean ones.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    after = F.transform("_words", lambda w, i: F.struct(w.alias("w"), F.hash(F.get("_words", i - 1)).alias("before")))
    w = F.col("_at.w")
    patterns = F.array(F.concat(w, F.lit("$")), *[F.when(F.length(w) > n, F.left(w, F.lit(n))) for n in (4, 5, 6)])
    toxic = F.col(label) == 1
    bit = F.expr("shiftleft(1L, pmod(_at.before, 64))")
    counted = (
        labelled.select(label, words.alias("_words")).select(label, F.explode(after).alias("_at"))
        .select(label, "_at", F.explode(patterns).alias("pattern")).where("pattern is not null")
        .groupBy("pattern").agg(
            F.bit_count(F.bit_or(F.when(toxic, bit))).alias("contexts"), F.count_if(toxic).alias("bad"), F.count_if(~toxic).alias("clean")
        )
    )
    sizes = labelled.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    ratio = ((F.col("bad") + 0.5) / max(sizes[0], 1)) / ((F.col("clean") + 0.5) / max(sizes[1], 1))
    chosen = counted.where(F.col("contexts") >= contexts).select("pattern", ratio.alias("ratio")).where(F.col("ratio") >= purity)
    return {r["pattern"]: 1.0 for r in chosen.collect()}


def clause_features(docs: DataFrame, insults: Mapping[str, float], *keep: str) -> DataFrame:
    """``worst`` clause score, ``total`` over clauses, and ``density`` per 100 words of every whole text; null texts score 0."""
    classes = {w: (kind, 1.0 if kind in (INSULT, THREAT) else 0.0) for kind, words in WORDS.items() for w in words.split()}
    token = re.compile(r"[^\W\d_]+|[.!?;:\n]")

    def symbol(word: str) -> tuple[str, float]:
        if word in classes:
            return classes[word]
        if not word[0].isalpha():
            return END, 0.0
        weight = max((insults.get(p, 0.0) for p in (word + "$", word[:4], word[:5], word[:6])), default=0.0)
        return (INSULT, weight) if weight else (OTHER, 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, float]] = {}
        for batch in batches:
            rows = []
            for text in batch.column(batch.num_columns - 1):
                words = token.findall((text.as_py() or "").lower())
                if len(known) > 1_000_000:
                    known.clear()
                for w in set(words).difference(known):
                    known[w] = symbol(w)
                symbols = [known[w] for w in words]
                scores = clause_scores(symbols) if any(s[1] for s in set(symbols)) else []
                rows.append((max(scores, default=0.0), sum(scores), 100 * sum(scores) / max(len(words), 20)))
            columns = [pa.array([r[i] for r in rows], pa.float64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*keep, "worst", "total", "density"])

    schema = StructType([docs.schema[c] for c in keep]).add("worst", "double").add("total", "double").add("density", "double")
    return docs.select(*keep, "text").mapInArrow(score, schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str, sample: int = 10_000, key: str = "doc_id") -> tuple[dict[str, float], Column]:
    """The learned insults, and the score as an expression over ``clause_features``.

    Fits on at most ``sample`` rows of ``labels``, chosen by a hash of their id
    before any text is read; that short list is sent to the texts. If they hold
    one class only, the listed insults decide. Null and repeated texts are
    ordinary training rows; a label without a document is ignored.
    """
    ids = saved(labels.select(key, label).orderBy(F.xxhash64(key), key).limit(sample), "toxicity-ids")
    rows = saved(docs.select(key, "text").join(F.broadcast(ids), key).select(key, "text", label), "toxicity-sample")
    insults = learned_insults(rows, label)
    signals = [F.col("worst"), F.log1p("total"), F.log1p("density")]
    seen = clause_features(rows, insults, label).select(label, array_to_vector(F.array(*signals)).alias("features"))
    weights, intercept = [8.0, 0.5, 0.5], -3.0
    if rows.select(label).distinct().count() == 2:
        model = LogisticRegression(labelCol=label, regParam=0.001, standardization=False).fit(seen)
        weights, intercept = [float(w) for w in model.coefficients.toArray()], float(model.intercept)
    odds = F.lit(intercept)
    for weight, signal in zip(weights, signals, strict=True):
        odds = odds + weight * signal
    return insults, 1 / (1 + F.exp(-odds))
