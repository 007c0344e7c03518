"""Column expressions on texts that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII characters that belong to no word.
NO_WORD = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def text_key(text_col: str = "text") -> list[Column]:
    """``text_a``, ``text_b``: 128 bits that identify a text, so that rows need no unique id."""
    return [F.xxhash64(text_col).alias("text_a"), F.xxhash64(F.lit("b"), text_col).alias("text_b")]


def ascii_words(text_col: str = "text") -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z lower-cased.

    Null for a null text. Turning all else into blanks and splitting there is
    several times faster than matching words by a regular expression.
    """
    blanked = F.translate(text_col, UPPER + NO_WORD, LOWER + " " * len(NO_WORD))
    return F.array_remove(F.split(blanked, " "), "")
