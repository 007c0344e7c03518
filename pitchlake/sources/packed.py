"""Pack the many small files of a lake into few, grouped by season and league.

Ingestion lands a file per league and day, most with a few records. A packed
lake holds the same records, with the columns of their files (``season``,
``league_id``, ``ingestion_date``, ``file_path``, ``landed_at``), in Parquet files
ordered by load date, so that reading some days still skips the rest. Packing writes
groups with newly landed files anew, into new folders, and then adds one row to
a log: readers see the old files or the new ones, and a packing that stopped midway
leaves nothing behind that anyone reads.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlake.sources.lake import entity_path, typed_record
from pitchlake.sources.schemas import PARTITION_COLUMNS
from pitchlake.workspace import path_exists

ROWS_PER_FILE = 100_000

GROUP = ("season", "league_id")
_LOG = "number long, schema string, folders array<struct<season: long, league_id: long, folder: string>>"


def _last_packing(spark: SparkSession, path: str):
    if not path_exists(spark, f"{path}/packings"):
        return None
    return spark.read.schema(_LOG).parquet(f"{path}/packings").orderBy(F.desc("number")).first()


def _publish(spark: SparkSession, path: str, packing: tuple) -> None:
    spark.createDataFrame([packing], _LOG).coalesce(1).write.mode("append").parquet(f"{path}/packings")


def read_packed(spark: SparkSession, root: str, entity: str, since: dt.date | None = None) -> DataFrame | None:
    """The packed records of an entity, loaded on or after ``since``; None before the first packing."""
    last = _last_packing(spark, entity_path(root, entity))
    if last is None:
        return None
    schema = StructType.fromJson(json.loads(last.schema))
    folders = [g.folder for g in last.folders]
    rows = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    return rows if since is None else rows.where(F.col("ingestion_date") >= F.lit(since))


def pack(records: DataFrame, root: str, entity: str) -> int:
    """Add the records of files that are not packed yet; returns how many groups were written.

    A landed file is complete and never changes. Without new files nothing is
    written. A group has at most one file, and one more for every
    ``ROWS_PER_FILE`` rows; the records of one league and day stay in one file.
    """
    spark, path = records.sparkSession, entity_path(root, entity)
    last, packed = _last_packing(spark, path), read_packed(spark, root, entity)
    if packed is not None:
        records = records.join(packed.select("file_path").distinct(), "file_path", "left_anti").select(packed.columns)
    touched = {tuple(r) for r in records.select(*GROUP).distinct().collect()}
    if not touched:
        return 0
    if packed is not None:
        groups = spark.createDataFrame(sorted(touched), "season long, league_id long")
        records = records.unionByName(packed.join(F.broadcast(groups), list(GROUP), "left_semi"))
    earlier = Window.partitionBy(*GROUP).orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, -1)
    days = records.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows")).select(
        *PARTITION_COLUMNS, F.floor(F.coalesce(F.sum("rows").over(earlier), F.lit(0)) / ROWS_PER_FILE).alias("part")
    )
    # The first load date of each file: a few dates per group, so that records move only once, to their file's task.
    files = days.groupBy(*GROUP, "part").agg(F.min("ingestion_date").alias("start")).groupBy(*GROUP).agg(
        F.collect_list("start").alias("starts")
    ).collect()
    starts = F.broadcast(spark.createDataFrame(files, "season long, league_id long, starts array<date>"))
    part = F.size(F.filter("starts", lambda start: start <= F.col("ingestion_date")))
    folder = f"{path}/data/{uuid.uuid4().hex}"
    (
        records.join(starts, list(GROUP)).repartition(sum(len(f.starts) for f in files), *GROUP, part).select(
            *records.columns, F.col("season").alias("in_season"), F.col("league_id").alias("in_league")
        )
        .sortWithinPartitions("in_season", "in_league", "ingestion_date", "file_path")
        .write.partitionBy("in_season", "in_league").parquet(folder)
    )
    kept = [tuple(g) for g in last.folders if (g.season, g.league_id) not in touched] if last else []
    new = [(season, league, f"{folder}/in_season={season}/in_league={league}") for season, league in sorted(touched)]
    _publish(spark, path, (last.number + 1 if last else 1, records.schema.json(), kept + new))
    return len(new)


def pack_lake(spark: SparkSession, lake: str, root: str, entity: str) -> int:
    """Pack the files of a lake in lines layout: each record's text as ``value``."""
    path = entity_path(lake, entity)
    files = spark.read.option("basePath", path).text(path).select(
        "value", F.col("season").cast("long"), F.col("league_id").cast("long"), F.col("ingestion_date").cast("date"),
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    return pack(files, root, entity)


def read_packed_raw(spark: SparkSession, root: str, entity: str, since: dt.date | None = None) -> DataFrame:
    """What ``read_raw`` gives for the lake that ``pack_lake`` packed."""
    record = F.parse_json("value").alias("e")
    return read_packed(spark, root, entity, since).select(record, *PARTITION_COLUMNS).select(
        *typed_record(F.col("e"), entity), *PARTITION_COLUMNS
    )


def packing_report(packed: DataFrame, entity: str) -> DataFrame:
    """Per season and league of a packed entity: files before and after, rows, first and last load date."""
    return packed.withColumn("packed_file", F.col("_metadata.file_path")).groupBy(*GROUP).agg(
        F.count_distinct("file_path").alias("files_before"), F.count_distinct("packed_file").alias("files_after"),
        F.count(F.lit(1)).alias("rows"), F.min("ingestion_date").alias("first_load"), F.max("ingestion_date").alias("last_load"),
    ).select(F.lit(entity).alias("entity"), "*")
