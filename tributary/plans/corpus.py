"""Word counts over a collection of text lines.

Words are lower-cased with the full Unicode case mapping and split at runs
of whitespace (see ``tributary.functions.text``); punctuation stays attached
and nothing is normalized. Counting is an explode followed by a partially
aggregated group-by, so a very frequent word is combined on the map side and
a line of many thousands of words is just many rows of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import tokenize
from tributary.operators.ordering import group_top_k
from tributary.sources.tables import read_table


def words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence, in a ``word`` column."""
    return lines.select(*keep, F.explode(tokenize(F.col(line_col))).alias("word"))


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(count, word)`` for every distinct word."""
    counts = words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("count", "word")


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """How often each lower-cased word occurs in the corpus lines."""
    return count_words(read_table(spark, base, "corpus_lines"))


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read plain text lines and write ``count,word`` lines without quoting.

    The count comes first, so a word holding a comma still reads back
    unambiguously (split at the first comma); words never hold line breaks.
    """
    from tributary.sinks.text import WriteMode
    from tributary.sources.text import read_text

    counts = count_words(read_text(spark, input_path), line_col="value")
    lines = counts.select(F.concat_ws(",", F.col("count").cast("string"), F.col("word")).alias("value"))
    lines.write.mode(WriteMode.OVERWRITE.value).text(output_path)


def word_count_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per source file."""
    lines = read_table(spark, base, "corpus_lines")
    return words(lines, keep=("source",)).groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words_per_source(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of each source file, ranked."""
    counts = word_count_by_source(spark, base)
    return group_top_k(counts, ["source"], [F.desc("count"), F.asc("word")], k).select(
        "source", "rank", "word", "count"
    )
