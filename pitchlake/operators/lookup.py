"""Dimension lookups: natural key to surrogate key.

Joins use a narrow projection of the dimension (its natural key and its
surrogate key only). No broadcast is forced: adaptive execution measures the
dimension at run time and broadcasts it only when it is below
``spark.sql.adaptive.autoBroadcastJoinThreshold``, else it keeps a
sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    dim_key: str,
    alias: str,
    default: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Add ``alias`` = ``dim[dim_key]`` of the dimension row whose columns
    equal the fact's. ``on`` pairs (fact column, dim column); null values never
    match. Unmatched rows get ``default`` (``how="left"``) or drop out
    (``how="inner"``). The dimension must be unique on its ``on`` columns.
    """
    tag = f"_lk_{alias}"
    narrow = dim.select(
        *[F.col(d).alias(f"{tag}_{i}") for i, (_, d) in enumerate(on)],
        F.col(dim_key).alias(alias),
    )
    cond = None
    for i, (f_col, _) in enumerate(on):
        term = fact[f_col] == narrow[f"{tag}_{i}"]
        cond = term if cond is None else cond & term
    joined = fact.join(narrow, cond, how).drop(*[f"{tag}_{i}" for i in range(len(on))])
    if default is not None:
        joined = joined.withColumn(alias, F.coalesce(F.col(alias), F.lit(default)))
    return joined


def keys_of_either_side(fact: DataFrame, key_cols: Sequence[str], alias: str) -> DataFrame:
    """One row per distinct non-null value among ``key_cols`` of each fact row.

    Turns "dimension key equals home OR away key" into an equi-join: a row
    whose keys are all equal yields one row, not two.
    """
    values: Column = F.array_distinct(F.array(*[F.col(c) for c in key_cols]))
    return fact.withColumn(alias, F.explode(values)).where(F.col(alias).isNotNull())
