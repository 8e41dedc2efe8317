"""URL filtering with pattern rules found through their rarest literal token.

A rule is a host (which covers its subdomains) with a path prefix, or a
regular expression over the whole URL. Every rule is indexed under the one of
its literal tokens that the fewest URLs hold; a URL's tokens fetch the rules
filed under them, and only those rules are matched.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in ``<host>\\n<path>\\n<rest>``; the longest matching ``name`` of the highest ``rank`` wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def host_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains, and the paths that start with ``path``."""
    pattern = rf"^([^\n]*\.)?{re.escape(host)}\n{re.escape(path)}"
    return Rule(host + path, verdict, pattern, tuple(re.findall(TOKEN, host.lower())), rank=1)


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for URLs that hold ``word`` between separators, in any letter case."""
    return Rule(word, verdict, rf"(?i)(^|[^a-z0-9]){re.escape(word)}($|[^a-z0-9])", tuple(re.findall(TOKEN, word.lower())))


#: Words of advertising and gambling hosts that block a page no host rule speaks for.
SPAM_WORDS = [
    "casino", "poker", "bets", "jackpot", "lottery", "viagra", "cialis", "pills", "pharmacy", "porn", "xxx", "escort",
    "payday", "replica", "warez", "torrent",
]


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rest_of(url: Column) -> Column:
    """The query string and fragment with their ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(.*)$", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``rank`` and ``verdict`` to every row of ``pages``.

    ``rule`` is null and ``verdict`` is ``default`` where no rule matches. Null
    URLs and URLs without ``://`` have an empty host and path. Equal URLs are
    judged once; rows are never merged. Columns of ``pages`` with the names
    added here are replaced. An empty table gives no rows. A rule needs a
    literal of ASCII letters or digits to be filed under.
    """
    unfiled = [r.name for r in rules if not r.tokens]
    if unfiled:
        raise ValueError(f"rules without a literal of ASCII letters or digits: {unfiled}")
    spark = pages.sparkSession
    schema = "rule string, verdict string, pattern string, rank int, rule_id int, token string"
    rows = [(r.name, r.verdict, r.pattern, r.rank, i, t) for i, r in enumerate(rules) for t in set(r.tokens)]
    wanted = spark.createDataFrame(rows, schema)
    urls = (
        pages.select(F.col(url).alias("_url")).where(F.col("_url").isNotNull()).distinct()
        .select("_url", F.concat_ws("\n", host_of(F.col("_url")), path_of(F.col("_url")), rest_of(F.col("_url"))).alias("_place"))
    )
    tokens = urls.select("_url", "_place", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("_place"), F.lit(f"({TOKEN})")))).alias("token"))
    # How many URLs hold each token that a rule could be filed under.
    held = tokens.join(wanted.select("token").distinct(), "token").groupBy("token").count()
    rarest = (
        wanted.join(held, "token", "left")
        .groupBy("rule", "verdict", "pattern", "rank", "rule_id")
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    )
    order = F.struct("rank", F.length("rule"), -F.col("rule_id"))
    judged = (
        tokens.join(rarest, "token").where(F.expr("_place rlike pattern"))
        .groupBy("_url").agg(F.max_by(F.struct("rule", "verdict", "rank"), order).alias("_best"))
    )
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "rank", "verdict")]
    return pages.select(*kept).join(judged, F.col(url) == F.col("_url"), "left").select(
        *kept,
        host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), F.col("_best.rule").alias("rule"),
        F.col("_best.rank").alias("rank"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )
