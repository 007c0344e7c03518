"""Incremental maintenance: high-water marks, lookback slices and merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.dedup import latest_per_key

# Mark of an empty target: everything is newer than this.
EMPTY_MARK = dt.date(1900, 1, 1)


def high_water_mark(target: DataFrame, col: str = "last_loaded_at") -> DataFrame:
    """One row, ``high_water_mark``: the largest ``col``, or 1900-01-01 when none."""
    return target.agg(
        F.coalesce(F.max(col), F.lit(EMPTY_MARK)).alias("high_water_mark")
    )


def mark_value(target: DataFrame | None, col: str = "last_loaded_at") -> dt.date:
    """The high-water mark as a Python date (one aggregated value), for pruning.

    A literal cutoff lets the scan skip old partitions at planning time, which
    a correlated subquery would not.
    """
    if target is None:
        return EMPTY_MARK
    return high_water_mark(target, col).first()[0]


def lookback_cutoff(mark: dt.date, days: int = 3) -> dt.date:
    """The first load date an incremental run re-reads: the mark minus ``days``."""
    return mark - dt.timedelta(days=days)


def lookback(df: DataFrame, mark: dt.date | None, date_col: str = "ingestion_date", days: int = 3) -> DataFrame:
    """Rows dated on or after ``mark - days``; every row when there is no mark."""
    if mark is None:
        return df
    return df.where(F.col(date_col) >= F.lit(lookback_cutoff(mark, days)))


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    newer_by: str | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``key``; nothing is deleted.

    Without ``newer_by`` every source row replaces the target row of its key
    in all columns and new keys are inserted. With ``newer_by`` a target row
    survives when its ``newer_by`` is larger; ties go to the source. Both are
    one shuffle on the key; the result is a new DataFrame, so callers write it
    to a new location (Parquet cannot be overwritten while it is read).
    """
    if target is None:
        return source
    source = source.select(*target.columns)
    if newer_by is None:
        keep = target.join(source.select(key), target[key].eqNullSafe(source[key]), "left_anti")
        return keep.unionByName(source)
    both = target.withColumn("_from_source", F.lit(0)).unionByName(
        source.withColumn("_from_source", F.lit(1))
    )
    w = Window.partitionBy(key).orderBy(F.col(newer_by).desc_nulls_last(), F.col("_from_source").desc())
    return both.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_from_source")


def merge_batches(batches: DataFrame, key: str | list[str], newer_by: str) -> DataFrame:
    """Newer-wins merge of many batches (stacked) into an empty table.

    The pairwise newer-wins merge is commutative and associative when batches
    carry distinct ``newer_by`` values, so merging them all at once (one
    shuffle, a top-1 per key) equals merging them one by one in any order.
    """
    return latest_per_key(batches, [key] if isinstance(key, str) else key, newer_by)


def table_changes(kept: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows at which two tables with one row per ``key`` differ.

    ``action`` turns ``kept`` into ``right``: insert, delete or update; ``old``
    and ``new`` hold the other columns of both, null where the key is absent.
    """
    columns = [c for c in right.columns if c != key]
    sides = [table.select(key, F.struct(*columns).alias(name)) for table, name in ((kept, "old"), (right, "new"))]
    return sides[0].join(sides[1], key, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        key, F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update").alias("action"),
        "old", "new",
    )


def changed_keys(kept: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``key`` and ``action`` of ``table_changes``, for which only a digest of the other columns moves.

    Hashing skips nulls, so the digest also covers which columns are null.
    """
    columns = [c for c in right.columns if c != key]
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    sides = [table.select(key, digest.alias(name)) for table, name in ((kept, "old"), (right, "new"))]
    return sides[0].join(sides[1], key, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        key, F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update").alias("action")
    )


def apply_changes(kept: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``kept`` after the changes that ``table_changes`` found; applying them twice does no harm."""
    return kept.join(changes.select(key), key, "left_anti").unionByName(
        changes.where("new is not null").select(key, "new.*")
    )
