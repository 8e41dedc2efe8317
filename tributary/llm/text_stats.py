"""Counts over whole texts as column expressions: the inputs of the quality operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import let

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
_BLANK = r"\x20\x09-\x0D"
SYMBOLS = "#*$%|<>&"
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals",
    "n_marks", "n_stops",
]


def words_of(text: Column) -> Column:
    """Runs of characters other than blanks."""
    spaced = reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit(" ")), BLANKS[1:], text)
    return F.array_remove(F.split(spaced, " "), "")


def _count(text: Column, chars: str) -> Column:
    """How many characters of the class ``chars`` the text holds."""
    return F.length(F.regexp_replace(text, f"[^{chars}]+", "")).cast("long")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in an 8-word window that occurs twice or more in ``words``.

    Windows are compared by 64-bit hashes, built from the hashes of their
    halves. A text without a repeated 4-word window, as most are, ends there.
    """

    def windows(parts: Column, step: int, n: Column) -> Column:
        return F.slice(F.transform(parts, lambda x, i: F.xxhash64(x, F.get(parts, i + step))), F.lit(1), F.greatest(n, F.lit(0)))

    def covered(h: Column) -> Column:
        pairs = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
        twice = let(pairs, lambda p: F.filter(p, lambda x, i: same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1))))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        gaps = let(starts, lambda s: F.transform(s, lambda x, i: F.least(F.lit(8), F.coalesce(F.get(s, i + 1) - x, F.lit(8)))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    unique = lambda h: F.size(F.array_distinct(h)) == F.size(h)
    n = F.size(words)
    by_four = let(windows(words, 1, n - 1), lambda two: windows(two, 2, n - 3))
    return let(by_four, lambda four: F.when(unique(four), 0).otherwise(
        let(windows(four, 4, n - 7), lambda eight: F.when(unique(eight), 0).otherwise(covered(eight)))
    ))


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``COUNTS`` of every text; null texts count as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_stops`` full stops, commas, colons, semicolons and question marks, and
    ``n_marks`` exclamation marks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Everything counted by character is among what is left without a-z.
    parts = docs.select(*keep, F.length(text).alias("_length"), text.alias("_text"), words_of(text).alias("_words"), F.regexp_replace(text, "[a-z]+", "").alias("_rest"))
    rest = F.col("_rest")
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{_BLANK}]"))
    counted = parts.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        (F.col("_length") - _count(rest, _BLANK)).alias("word_chars"),
        _count(rest, SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("_lines"),
        repeated_window_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        _count(rest, "A-Z").alias("n_capitals"),
        _count(rest, "!").alias("n_marks"),
        _count(rest, ".,:;?").alias("n_stops"),
    )
    n_lines = F.col("_lines.all").cast("long")
    return counted.select("*", n_lines.alias("n_lines"), (n_lines - F.col("_lines.distinct")).alias("n_dup_lines")).drop("_lines").select(*keep, *COUNTS)
