"""Quality filtering by weak supervision: rules vote, and their votes are weighed.

Each rule calls a document good (1) or bad (-1) or abstains (0).
Expectation-maximisation finds how often each rule is right from how the rules
agree, without labels, and a document is kept by its posterior probability of
being good instead of by passing every rule.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import saved
from tributary.llm.text_stats import text_statistics


def _share(part: str, whole: str = "n_words") -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def default_rules() -> dict[str, Column]:
    """The votes, as expressions over the text statistics.

    Most rules know one fault and abstain where it is absent; the last two also
    vouch for ordinary prose. Under 10 words all abstain.
    """
    length, capitals = _share("word_chars"), _share("n_capitals", "word_chars")
    odd = (F.col("n_symbols") + F.col("n_marks")) / F.greatest(F.col("word_chars"), F.lit(1))
    faults = {
        "symbols": _share("n_symbols") > 0.3,
        "repeated_lines": _share("n_dup_lines", "n_lines") > 0.3,
        "repeated_windows": _share("n_repeat_words") > 0.2,
        "shouting": capitals > 0.5,
        "exclamations": _share("n_marks") > 0.3,
        "word_length": (length < 2) | (length > 14),
        "variety": _share("n_distinct_words") < 0.15,
    }
    rules = {name: F.when(fault, -1).otherwise(0) for name, fault in faults.items()}
    rules["plain_letters"] = F.when((odd > 0.1) | (capitals > 0.5), -1).when((odd < 0.03) & (capitals < 0.2), 1).otherwise(0)
    rules["sentences"] = F.when(_share("n_stops") < 0.005, -1).when(_share("n_stops").between(0.03, 0.6) & (odd < 0.03), 1).otherwise(0)
    return {name: F.when(F.col("n_words") >= 10, vote).otherwise(0) for name, vote in rules.items()}


def posterior(votes: Sequence[int], accuracies: Sequence[float], prior: float) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(prior / (1 - prior))
    odds += sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracies, strict=True))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def vote_accuracies(
    patterns: Mapping[tuple[int, ...], int], start: float = 0.8, prior: float = 0.7, rounds: int = 200
) -> tuple[list[float], float]:
    """How often each rule that votes is right, and the share of good documents, by expectation-maximisation.

    ``patterns`` counts documents by their votes: at most 3 ** rules entries.
    Accuracies stay above one half, as rules are written to be right more often
    than not, and a few imagined votes hold each near ``start``.
    """
    accuracies = [start] * len(next(iter(patterns), ()))
    for _ in range(rounds):
        right, cast, good = [start * 10] * len(accuracies), [10.0] * len(accuracies), 7.0
        for votes, count in patterns.items():
            p = posterior(votes, accuracies, prior)
            good += count * p
            for j, v in enumerate(votes):
                if v:
                    cast[j] += count
                    right[j] += count * (p if v > 0 else 1 - p)
        before = accuracies
        accuracies = [min(0.999, max(0.51, r / c)) for r, c in zip(right, cast, strict=True)]
        prior = min(0.99, max(0.01, good / (sum(patterns.values()) + 10)))
        if max((abs(a - b) for a, b in zip(before, accuracies, strict=True)), default=0) < 1e-6:
            break
    return accuracies, prior


def weigh_votes(stats: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``votes`` and ``quality`` (the posterior probability of being good) to every row."""
    voted = stats.withColumn("votes", F.array(*[v.cast("int") for v in rules.values()]))
    counts = {tuple(r["votes"]): r["count"] for r in voted.groupBy("votes").count().collect()}
    accuracies, prior = vote_accuracies(counts)
    odds = F.lit(math.log(prior / (1 - prior)))
    for j, a in enumerate(accuracies):
        odds = odds + F.get("votes", F.lit(j)) * F.lit(math.log(a / (1 - a)))
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds)))


def filter_by_votes(docs: DataFrame, key: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """Text counts, ``base_failed``, ``quality`` and ``kept`` for every document.

    Texts under 20 words, and texts with more than 30% of their words in
    repeated 8-word windows, fail before the vote. Null texts are empty.
    """
    stats = saved(text_statistics(docs, key), "text-statistics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        weigh_votes(stats, default_rules())
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("quality") >= threshold))
    )
