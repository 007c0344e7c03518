"""Labelled documents for the classifiers: held-out split and bounded training sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether an id falls in the part (of ``parts``, by CRC-32 of its text) kept for testing."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, test_part: Column, rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled ids outside the test part.

    The sample is the same in every run: ids in the order of a hash. An id
    with several labels counts as 1 if any of them is. ``rows`` also bounds
    what is sent to the executors.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~test_part)
        .groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
