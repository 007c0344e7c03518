"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut twice between words. Its parts are then written suffix or prefix
first and the middle last, behind marks. Where the cuts fall is read off a
wavelet matrix over the classes of all characters: counts of a class up to a
place (ranks) add up to the number of words ended there, and bisection on them
finds the place where a given word ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.llm.arrowtext import WHITE_SPACE, text_slices

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}

# Classes of bytes: bit 0 begins a character, bit 1 ends a word, bit 2 is white space.
LEVELS = 3
WORD_ENDS = (2, 3)
CHARACTERS = (1, 3, 5)


class WaveletMatrix:
    """Counts of each class before any place of a sequence.

    Level by level, from the highest bit of a class to its lowest, the sequence
    is split stably into zeros and ones. A level keeps its number of zeros and,
    for every place, the ones before it.
    """

    def __init__(self, classes: np.ndarray) -> None:
        self.size = len(classes)
        self.ones: list[np.ndarray] = []
        for level in reversed(range(LEVELS)):
            bits = (classes >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bits, dtype=np.int32)]))
            classes = np.concatenate([classes[~bits], classes[bits]])

    def rank(self, kind: int, places: np.ndarray) -> np.ndarray:
        """How often class ``kind`` occurs before each place."""
        first = np.zeros_like(places)
        for level, ones in zip(reversed(range(LEVELS)), self.ones):
            zeros = self.size - ones[-1]
            if kind >> level & 1:
                first, places = zeros + ones[first], zeros + ones[places]
            else:
                first, places = first - ones[first], places - ones[places]
        return places - first

    def count(self, kinds: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        """How many members of any of the classes lie before each place."""
        return sum(self.rank(kind, places) for kind in kinds)

    def select(self, kinds: tuple[int, ...], numbers: np.ndarray) -> np.ndarray:
        """The smallest places before which ``numbers`` members of the classes lie."""
        low, high = np.zeros_like(numbers), np.full_like(numbers, self.size)
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.count(kinds, middle) >= numbers
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of every byte of the texts that lie between ``offsets``."""
    white = WHITE_SPACE[data]
    last = np.ones(len(data), bool)
    last[:-1] = white[1:]
    last[offsets[offsets > 0] - 1] = True
    begins = (data & 0xC0) != 0x80
    return (begins | (~white & last).astype(np.uint8) << 1 | white.astype(np.uint8) << 2).astype(np.uint8)


def cut_texts(texts: pa.Array, draws: np.ndarray) -> pd.DataFrame:
    """Number of words ``n`` and the characters before and between the cuts.

    ``draws`` holds two numbers a text; modulo ``n + 1`` they give the words
    before each cut. White space belongs to the word behind it; at the end of a
    text it counts as a word.
    """
    parts = []
    for piece in text_slices(texts):
        begin, end = piece.offsets[:-1], piece.offsets[1:]
        matrix = WaveletMatrix(byte_classes(piece.data, piece.offsets))
        before = matrix.count(WORD_ENDS, begin)
        words = matrix.count(WORD_ENDS, end) - before
        trailing = np.zeros(len(begin), bool)
        full = end > begin
        trailing[full] = WHITE_SPACE[piece.data[end[full] - 1]]
        n = words + trailing
        cuts = np.sort(draws[piece.first:piece.last] % (n + 1)[:, None], axis=1)
        places = matrix.select(WORD_ENDS, (before[:, None] + cuts).ravel()).reshape(cuts.shape)
        places = np.where(cuts == 0, begin[:, None], np.where(cuts > words[:, None], end[:, None], places))
        chars = matrix.count(CHARACTERS, np.hstack([begin[:, None], places]).ravel()).reshape(-1, 3)
        parts.append(pd.DataFrame({"n": n, "prefix": chars[:, 1] - chars[:, 0], "middle": chars[:, 2] - chars[:, 1]}))
    return pd.concat(parts) if parts else pd.DataFrame({"n": [], "prefix": [], "middle": []}, dtype="int64")


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix", "middle")]))
def _cuts(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, first, second in columns:
        found = cut_texts(texts, np.stack([first.to_numpy(), second.to_numpy()], axis=1))
        yield pa.StructArray.from_arrays([pa.array(found[c].to_numpy(), pa.int64()) for c in found], list(found))


def _joined(*parts: str | Column) -> Column:
    return F.concat(*[F.lit(MARKS[p]) if isinstance(p, str) else p for p in parts])


def fill_in_middle(docs: DataFrame, seed: int, rate: float = 0.5, suffix_first: float = 0.8) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    A share ``rate`` of the texts is rearranged: of these a share ``suffix_first``
    has form "spm" (suffix, prefix, middle), the others "psm". Form "plain" keeps the text,
    as do texts that are empty or hold one of ``MARKS``; their lengths are null.
    ``n`` is the number of words. The choice depends on seed and id only, so
    rows that share an id (or have none) are treated alike. A null text is empty.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    h1, h2, h3, h4 = (F.conv(F.substring("draw", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4))
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (h3 % 100 >= round(100 * rate))
    for mark in MARKS.values():
        plain |= F.contains(text, F.lit(mark))
    found = docs.select("doc_id", text.alias("text"), draw.alias("draw")).select(
        "doc_id", "text", _cuts("text", h1, h2).alias("cut"),
        F.when(plain, "plain").when(h4 % 100 < round(100 * suffix_first), "spm").otherwise("psm").alias("form"),
    )
    start, middle = F.col("cut.prefix").cast("int"), F.col("cut.middle").cast("int")
    prefix, between = F.substring("text", F.lit(1), start), F.substring("text", start + 1, middle)
    suffix = F.substring("text", start + middle + 1, F.lit(2**31 - 1))
    cut = F.col("form") != "plain"
    return found.select(
        "doc_id", "text", "cut.n", "form", F.when(cut, F.col("cut.prefix")).alias("prefix_chars"),
        F.when(cut, F.col("cut.middle")).alias("middle_chars"),
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "spm", _joined("suffix", suffix, "prefix", prefix, "middle", between))
        .otherwise(_joined("prefix", prefix, "suffix", suffix, "middle", between)).alias("output"),
    )


def restored_text(output: str, form: str) -> Column:
    """The original text, from what ``fill_in_middle`` made of it."""
    def behind(mark: str, text: str | Column) -> Column:
        return F.split_part(text, F.lit(MARKS[mark]), F.lit(2))

    def ahead(mark: str) -> Column:
        return F.split_part(F.col(output), F.lit(MARKS[mark]), F.lit(1))

    spm = F.concat(behind("prefix", ahead("middle")), behind("middle", F.col(output)), behind("suffix", ahead("prefix")))
    psm = F.concat(behind("prefix", ahead("suffix")), behind("middle", F.col(output)), behind("suffix", ahead("middle")))
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "spm", spm).otherwise(psm)
