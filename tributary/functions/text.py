"""Word splitting and keyword tests on text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters that separate words: tab, LF, VT, FF, CR,
# U+001C to U+001F, space, U+0085, U+00A0, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000 (the set Python's str.split uses).
WHITESPACE_RUN = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)


def split_words(text: Column) -> Column:
    """Non-empty pieces of the text between runs of whitespace, as an array."""
    return F.filter(F.split(text, WHITESPACE_RUN, -1), lambda w: w != "")


def tokenize(text: Column) -> Column:
    """Lower-cased words; punctuation stays attached, nothing is normalized.

    Lower-casing uses the full Unicode case mapping (Greek final sigma
    included) and happens before splitting.
    """
    return split_words(F.lower(text))


def contains_all(text: Column, keywords: Sequence[str]) -> Column:
    """True when every keyword occurs in the text as a case-sensitive substring."""
    condition = F.lit(True)
    for keyword in keywords:
        condition = condition & text.contains(keyword)
    return condition
