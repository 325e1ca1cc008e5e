"""Word lists of a text column, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between plain words.
SPACE = r"[\x20\x09-\x0D]+"
#: ASCII characters that are neither letters nor digits; everything else forms terms.
NOT_TERM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM = NOT_TERM.replace("[", "[^", 1)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` (NULL: empty) with A-Z in lower case and all else unchanged."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def plain_words(text: Column) -> Column:
    """The white-space separated words of ``text``; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def terms(lowered: Column) -> Column:
    """The runs of letters and digits of a text from ``lower_ascii``."""
    return F.array_remove(F.split(lowered, NOT_TERM), "")
