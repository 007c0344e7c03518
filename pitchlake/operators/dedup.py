"""Latest-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per key: the greatest ``order_col``, ties to the smallest
    ``tie_cols`` in order, nulls last. Null key values form one key.

    Written as ``row_number() = 1`` so Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most
    one row per key, which also keeps a hot key from flooding one reducer.
    """
    order = [F.col(order_col).desc_nulls_last()] + [_c(c).asc_nulls_last() for c in tie_cols]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def remaining_columns(columns: Sequence[str], exclude: Sequence[str]) -> list[str]:
    """Columns in order, without ``exclude``: the usual tie-break list."""
    drop = set(exclude)
    return [c for c in columns if c not in drop]
