"""The raw lake: partitioned JSON files written by ingestion, and feed tables.

Layout: ``<root>/<entity>/season=S/league_id=L/ingestion_date=D/<files>``.
Season, league and load date come from the folder names, so a scan filtered
on ``ingestion_date`` reads only the matching folders. A lake of few records a
day can leave out the season and league levels: both are also in the records,
which is where the warehouse takes them from.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from pitchlake.sources.schemas import FEED_TABLES, PARTITION_COLUMNS, record_columns, record_schema
from pitchlake.workspace import list_subdirs, path_exists

_NO_RECORDS = "value string, season bigint, league_id bigint, ingestion_date date"


def entity_path(root: str, entity: str) -> str:
    return os.path.join(root, entity)


def read_raw(
    spark: SparkSession,
    root: str,
    entity: str,
    layout: str = "array",
    since: dt.date | str | None = None,
    files: list[str] | None = None,
) -> DataFrame:
    """Read every landed JSON file of an entity, or just ``files``, in its declared record shape.

    ``layout`` is required knowledge, not a guess: ``"array"`` files hold one
    JSON array each (read whole; not splittable), ``"lines"`` files hold one
    record per line (splittable, preferred for large lakes). ``since`` keeps
    load dates on or after it, which prunes folders before any file is opened.
    Quoted numbers are numbers, an unreadable value is null, fields that are
    not declared are skipped, and text that is not JSON stops the job. An
    entity without a folder in an existing lake has no records yet.
    """
    df = _records(spark, root, entity, layout, F.parse_json, files)
    if since is not None:
        df = df.where(F.col("ingestion_date") >= F.lit(since).cast("date"))
    return df.select(*typed_record(F.col("e"), entity), *PARTITION_COLUMNS)


def read_raw_variant(spark: SparkSession, root: str, entity: str, layout: str = "array") -> DataFrame:
    """Read an entity's landed files without a schema: one variant ``e`` per record.

    Text that is not JSON gives a null record (no record for an ``"array"``
    file) instead of failing the scan. Partition columns come from the folder
    names, so drifting payloads can still be staged by path (see
    ``plans.ingest``) and pruned by load date.
    """
    return _records(spark, root, entity, layout, F.try_parse_json)


def _records(
    spark: SparkSession, root: str, entity: str, layout: str, parse: Callable[[Column], Column], files: list[str] | None = None
) -> DataFrame:
    if layout not in ("array", "lines"):
        raise ValueError(f"layout must be 'array' or 'lines', not {layout!r}")
    path = entity_path(root, entity)
    if files == [] or path_exists(spark, root) and not list_subdirs(spark, path):
        return spark.createDataFrame([], _NO_RECORDS).select(parse(F.col("value")).alias("e"), *PARTITION_COLUMNS)
    text = spark.read.option("basePath", path).text(path, wholetext=layout == "array")
    if files:
        text = text.where(F.col("_metadata.file_path").isin(files))  # settled when files are listed: no other is opened
    parts = [
        (F.col(c) if c in text.columns else F.lit(None)).cast(t).alias(c)
        for c, t in (("season", "bigint"), ("league_id", "bigint"), ("ingestion_date", "date"))
    ]
    parsed = text.where(F.trim("value") != "").select(parse(F.col("value")).alias("e"), *parts)
    if layout == "lines":
        return parsed
    return parsed.select(F.explode(F.try_variant_get("e", "$", "array<variant>")).alias("e"), *PARTITION_COLUMNS)


def typed_record(record: Column, entity: str) -> list[Column]:
    """The declared fields of a variant record, each with its declared type."""
    return [
        _typed(F.try_variant_get(record, f"$.{f.name}", "variant"), f.dataType).alias(f.name)
        for f in record_schema(entity).fields
    ]


def _typed(v: Column, dtype: DataType) -> Column:
    """Rebuild a variant as a typed value field by field, so one unreadable
    leaf gives a null leaf instead of nulling its whole parent."""
    if isinstance(dtype, StructType):
        return F.when(
            v.isNotNull() & ~F.is_variant_null(v),
            F.struct(*[
                _typed(F.try_variant_get(v, f"$.{f.name}", "variant"), f.dataType).alias(f.name)
                for f in dtype.fields
            ]),
        )
    if isinstance(dtype, ArrayType):
        return F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda x: _typed(x, dtype.elementType))
    return F.try_variant_get(v, "$", dtype.simpleString())


def landed_files(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """``path`` of every file landed for an entity; none of them is opened."""
    path = entity_path(root, entity)
    if not list_subdirs(spark, path):
        return spark.createDataFrame([], "path string")
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")


def write_raw(
    df: DataFrame, root: str, entity: str, add: bool = False, many_folders: bool = False, compressed: bool = False
) -> None:
    """Land records under season/league/date folders, one JSON text a line.

    ``df`` has each record's text as ``value``, which is written unchanged, or
    else the declared record columns. Dynamic partition overwrite: a rerun for
    the same day replaces exactly the partitions present in ``df`` and leaves
    every other one alone; an empty frame therefore changes nothing. With ``add``
    new files go next to those already there. Partition columns that ``df`` lacks
    have no folder level. Large partitions are spread over several files. ``many_folders``
    is for little data in many partitions, where creating files takes the time: every
    core then creates its share, one file a partition. ``compressed`` files are gzipped, which
    every reader here opens as it does plain ones. Write errors raise.
    """
    levels = [c for c in PARTITION_COLUMNS if c in df.columns]
    if "value" not in df.columns:
        df = df.select(F.to_json(F.struct(*record_columns(entity))).alias("value"), *levels)
    df = df.select("value", *levels)
    cores = df.sparkSession.sparkContext.defaultParallelism
    (
        (df.repartition(cores, *levels) if many_folders else df.hint("rebalance", *levels))
        .write.mode("append" if add else "overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*levels)
        .text(entity_path(root, entity), compression="gzip" if compressed else "none")
    )


def read_feed_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A feed or config table kept as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_feed(
    spark: SparkSession,
    tables_dir: str,
    entity: str,
    since: dt.date | str | None = None,
) -> DataFrame:
    """The tabular copy of an entity's landed records, in ``read_raw`` shape.

    Only declared record fields are selected, so Parquet reads just those
    nested leaves; ``since`` becomes a pushed-down filter on the load date.
    """
    df = read_feed_table(spark, tables_dir, FEED_TABLES[entity])
    if since is not None:
        df = df.where(F.col("ingestion_date") >= F.lit(since).cast("date"))
    return df.select(*record_columns(entity), *PARTITION_COLUMNS)
