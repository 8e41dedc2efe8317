"""Quality classifier: a sparse ensemble of conjunctive rules over text statistics.

Trees are grown on labelled documents, every path from a root becomes a rule
(a conjunction of thresholds), a lasso-penalised logistic regression keeps the
few rules that matter, and these are compiled into one column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.text_stats import text_statistics


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` is the logistic function of the matching rules' weights."""

    rules: tuple[tuple[frozenset[Condition], float], ...]
    intercept: float

    def score(self) -> Column:
        odds = F.lit(self.intercept)
        for rule, weight in self.rules:
            odds = odds + F.when(_holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _holds(rule: frozenset[Condition]) -> Column:
    held = F.lit(True)
    for condition in sorted(rule, key=lambda c: (c.feature, c.above, c.threshold)):
        held = held & condition.column()
    return held


def ratios(stats: DataFrame, *keep: str) -> DataFrame:
    """Rates of the text statistics, which do not depend on a text's length, and the length itself."""
    per = lambda part, whole="n_words": F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return stats.select(
        *keep, F.log1p("n_words").alias("length"), per("word_chars").alias("word_length"), per("n_symbols").alias("symbols"),
        per("n_dup_lines", "n_lines").alias("repeated_lines"), per("n_repeat_words").alias("repeated_words"),
        per("n_distinct_words").alias("variety"), per("n_capitals", "word_chars").alias("capitals"),
        per("n_marks").alias("exclamations"), per("n_stops").alias("stops"),
    )


FEATURES = [
    "length", "word_length", "symbols", "repeated_lines", "repeated_words", "variety", "capitals", "exclamations", "stops",
]


def tree_rules(tree, features: Sequence[str]) -> set[frozenset[Condition]]:
    """The rule of every path from the root to another node of one fitted tree."""
    found: set[frozenset[Condition]] = set()
    waiting = [(tree._call_java("rootNode"), frozenset())]
    while waiting:
        node, path = waiting.pop()
        if path:
            found.add(path)
        if node.subtreeDepth():
            split = node.split()
            name, at = features[split.featureIndex()], split.threshold()
            waiting.append((node.leftChild(), path | {Condition(name, False, at)}))
            waiting.append((node.rightChild(), path | {Condition(name, True, at)}))
    return found


def fit_rules(
    labelled: DataFrame, label: str, features: Sequence[str] = tuple(FEATURES), trees: int = 10, depth: int = 3,
    penalty: float = 0.002, seed: int = 7,
) -> RuleModel:
    """Fit on rows with a 0/1 ``label``. Without both classes the score is the share of ones (0.5 if no row)."""
    n, ones = labelled.agg(F.count(label), F.coalesce(F.sum(label), F.lit(0))).first()
    if ones in (0, n):
        return RuleModel((), 40.0 if ones else -40.0 if n else 0.0)
    rows = labelled.withColumn("features", array_to_vector(F.array(*[F.col(f).cast("double") for f in features])))
    forest = RandomForestClassifier(labelCol=label, numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed)
    rules = sorted(set().union(*(tree_rules(t, features) for t in forest.fit(rows).trees)), key=lambda r: sorted(map(repr, r)))
    matched = labelled.select(label, array_to_vector(F.array(*[_holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=penalty, standardization=False).fit(matched)
    weights = [float(w) for w in lasso.coefficients.toArray()]
    return RuleModel(tuple((r, w) for r, w in zip(rules, weights, strict=True) if w), float(lasso.intercept))


def quality_features(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rule features of every whole text; null texts are empty."""
    return ratios(text_statistics(docs, key), key)
