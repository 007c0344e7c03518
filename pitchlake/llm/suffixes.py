"""Passages that repeat across documents, by a sparse suffix array.

Of all suffixes (the text from one word on), only those at minimiser positions
are looked at first: places chosen by the words around them, so that a passage
brings the same places into every document. Around those whose first words
another document has too, every suffix is grouped with those that agree with it
for a whole passage. Suffixes in a row that agree with one text make a stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.arrowtext import LOWER, WHITE_SPACE, find_words, text_slices, xxh64_of_ranges
from pitchlake.workspace import Scratch

GRAM = 8            # words whose hash decides where a minimiser lies
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base, np.uint64)]), dtype=np.uint64)[:n]


class _RunHashes:
    """Hashes of runs of words, equal for equal runs wherever they are."""

    def __init__(self, words: np.ndarray) -> None:
        weighted = np.cumsum(words * _powers(_BASE, len(words)), dtype=np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], weighted])
        self.scale = _powers(_INVERSE, len(words) + 1)

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        runs = (self.sums[end] - self.sums[first]) * self.scale[first]
        return (runs ^ (runs >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)


def kept_suffixes(docs: DataFrame, passage_words: int) -> DataFrame:
    """Suffixes at minimiser positions: ``doc_id``, ``version``, ``at`` (word) and ``prefix``.

    A passage of ``passage_words`` words contains at least one of them with the
    whole prefix (``prefix_words``), at the same place in every document.
    """
    window = window_words(passage_words)
    size = prefix_words(passage_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column(2)):
                words = find_words(piece, ~WHITE_SPACE)
                n = len(words.starts)
                if n < size:
                    continue
                hashes = _RunHashes(xxh64_of_ranges(LOWER[piece.data], words.starts, words.ends))
                begins = np.arange(n - GRAM + 1)
                grams = hashes.between(begins, begins + GRAM)
                row = np.repeat(np.arange(piece.last - piece.first), np.diff(words.bounds))
                end = words.bounds[row + 1]
                if len(grams) < window:
                    continue
                least = sliding_window_view(grams, window).argmin(axis=1)
                begins = begins[:len(least)]
                at = np.unique((begins + least)[begins + window + GRAM - 1 <= end[:len(least)]])
                at = at[at + size <= end[at]]
                source = pa.array(piece.first + row[at])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(source), batch.column(1).take(source),
                    pa.array((at - words.bounds[row[at]]).astype(np.int32)),
                    pa.array(hashes.between(at, at + size).view(np.int64)),
                ], ["doc_id", "version", "at", "prefix"])

    return docs.select("doc_id", "version", "text").mapInArrow(run, "doc_id long, version long, at int, prefix long")


def window_words(passage_words: int) -> int:
    """Gram positions among which one minimiser is chosen."""
    return max(1, passage_words * 3 // 5)


def prefix_words(passage_words: int) -> int:
    """Words of a suffix that are sure to lie in the passage, wherever its first minimiser is."""
    return passage_words - window_words(passage_words) + 1


def candidate_passages(texts: DataFrame, passage_words: int) -> DataFrame:
    """Every run of ``passage_words`` words that has one of the text's ``marks`` as its minimiser.

    Returns ``doc_id``, ``at`` (first word), ``passage`` (hash of the words) and
    ``first``: whether the text has the same words nowhere before.
    """
    window = window_words(passage_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(2)
            places, bounds = marks.values.to_numpy(), marks.offsets.to_numpy()
            for piece in text_slices(batch.column(1)):
                words = find_words(piece, ~WHITE_SPACE)
                hashes = _RunHashes(xxh64_of_ranges(LOWER[piece.data], words.starts, words.ends))
                row = np.repeat(np.arange(piece.last - piece.first), np.diff(words.bounds))
                marked = np.repeat(words.bounds[:-1], np.diff(bounds[piece.first:piece.last + 1]))
                marked = marked + places[bounds[piece.first]:bounds[piece.last]]
                wanted = np.zeros(len(row), bool)
                for back in range(window):
                    begins = marked - back
                    wanted[begins[begins >= words.bounds[row[marked]]]] = True
                at = np.flatnonzero(wanted)
                at = at[at + passage_words <= words.bounds[row[at] + 1]]
                passage = hashes.between(at, at + passage_words)
                first = np.zeros(len(at), bool)
                first[np.unique(passage ^ (row[at].astype(np.uint64) * np.uint64(_BASE)), return_index=True)[1]] = True
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(piece.first + row[at])),
                    pa.array((at - words.bounds[row[at]]).astype(np.int32)),
                    pa.array(passage.view(np.int64)), pa.array(first),
                ], ["doc_id", "at", "passage", "first"])

    return texts.select("doc_id", "text", "marks").mapInArrow(run, "doc_id long, at int, passage long, first boolean")


def repeated_passages(docs: DataFrame, passage_words: int = 50) -> DataFrame:
    """Passages of at least ``passage_words`` words that another document also has.

    Words are split at ASCII white space, A-Z lower-cased. Returns ``doc_id``,
    ``start_word`` (from 0), ``n_words``, ``other_id`` and ``other_start``. The
    rows of a document cover every word that lies in such a passage, and no
    other. Not every pair of documents has a row: of all that share a run of
    words, each is held against the one with the smallest id, and that one
    against the one with the largest. Where this partner changes, a new row
    begins, which overlaps the last.
    Rows with a null id or text are left out, and rows that share an id count
    as one document (one of its texts is compared).
    """
    scratch = Scratch(docs.sparkSession, "suffixes")
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text"
    )
    suffixes = scratch.keep(kept_suffixes(texts, passage_words), "kept")
    repeated = suffixes.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    marks = (
        suffixes.join(repeated.where("low < high").select("prefix"), "prefix")
        .groupBy("doc_id", "version").agg(F.collect_list("at").alias("marks"))
        .groupBy("doc_id").agg(F.max(F.struct("version", "marks")).alias("chosen")).select("doc_id", "chosen.*")
    )
    passages = scratch.keep(candidate_passages(texts.join(marks, ["doc_id", "version"]), passage_words), "passages")
    # A text has each passage once among those marked first, so the places do not depend on the order of rows.
    shared = passages.where("first").groupBy("passage").agg(
        F.min("doc_id").alias("low"), F.min_by("at", "doc_id").alias("low_at"),
        F.max("doc_id").alias("high"), F.max_by("at", "doc_id").alias("high_at"),
    ).where("low < high")
    is_low = F.col("doc_id") == F.col("low")
    matched = passages.join(shared, "passage").select(
        "doc_id", "at", F.when(is_low, F.col("high")).otherwise(F.col("low")).alias("other_id"),
        (F.col("at") - F.when(is_low, F.col("high_at")).otherwise(F.col("low_at"))).alias("distance"),
    )
    along = Window.partitionBy("doc_id", "other_id", "distance").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(along) > passage_words, F.lit(True))
    return (
        matched.withColumn("opens", opens.cast("int"))
        .withColumn("stretch", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "other_id", "distance", "stretch").agg(F.min("at").alias("low"), F.max("at").alias("high"))
        .select(
            "doc_id", F.col("low").cast("long").alias("start_word"),
            (F.col("high") - F.col("low") + passage_words).cast("long").alias("n_words"),
            "other_id", (F.col("low") - F.col("distance")).cast("long").alias("other_start"),
        )
    )
