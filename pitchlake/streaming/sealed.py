"""Merge streamed fixture files until their load date is sealed; set aside what lands later.

A load date is sealed once a date more than ``SEALED_AFTER_DAYS`` later has
landed. Each record is judged by what had landed before it, not by its
micro-batch, so batch sizes, restarts and replayed batches make no difference.

Every micro-batch adds its own folder to the tables, and a replayed one
replaces it. So a small batch writes little, however large the tables are;
the latest row of each match is chosen when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from pitchlake.plans.marts import FCT_MATCHES_COLUMNS
from pitchlake.plans.staging import fixture_rows
from pitchlake.sources.schemas import record_schema
from pitchlake.streaming.files import fixture_order, matches_from_staged, start_stream
from pitchlake.streaming.versioned import keep_first, read_version, write_version
from pitchlake.workspace import Scratch

SEALED_AFTER_DAYS = 3


def _add_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_id"
    ).parquet(table_path)


def with_mark(records: DataFrame, steps: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Add ``mark``, the newest load date among records that landed earlier, and return the new steps.

    ``steps`` says when the newest load date rose, and to which day (``landed_at``,
    ``ingestion_date``), up to now. There are never more steps than load dates.
    """
    landings = records.select("landed_at", "ingestion_date")
    if steps is not None:
        landings = landings.unionByName(steps)
    landings = landings.groupBy("landed_at").agg(F.max("ingestion_date").alias("ingestion_date"))
    before = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    marked = landings.withColumn("mark", F.max("ingestion_date").over(before))
    rises = marked.where("mark is null or ingestion_date > mark").select("landed_at", "ingestion_date")
    return records.join(marked.select("landed_at", "mark"), "landed_at", "left"), rises


def stream_until_sealed(records: DataFrame, tables_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``fixture_rows``, ``late_rows`` and the mark's ``steps`` under ``tables_root``.

    ``records`` is a stream of raw fixture records with ``ingestion_date`` and
    ``landed_at``, as ``read_stream`` gives it, whose files arrive in the order of landing.
    """
    spark = records.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Kept as a table, not in memory: later steps read the columns they need, in parts of limited size.
        scratch = Scratch(spark, "stream-batch")
        staged = scratch.keep(fixture_rows(batch, carry=("landed_at",)))
        rows, steps = with_mark(staged, read_version(spark, f"{tables_root}/steps", before=batch_id))
        late = F.coalesce(F.col("ingestion_date") < F.date_sub("mark", SEALED_AFTER_DAYS), F.lit(False))
        _add_batch(rows.where(late), f"{tables_root}/late_rows", batch_id)
        on_time = rows.where(~late).drop("landed_at", "mark")
        _add_batch(keep_first(on_time, ["fixture_key"], fixture_order()), f"{tables_root}/fixture_rows", batch_id)
        write_version(steps.coalesce(1), f"{tables_root}/steps", batch_id)
        scratch.drop(staged)

    return start_stream(records, handle, checkpoint, available_now)


def sealed_matches(spark: SparkSession, tables_root: str) -> DataFrame:
    """Match facts of all records in time, with ``late_rows``: how many records of the match came too late.

    A match of which all records were late has its keys and nothing else.
    """
    raw = StructType([*record_schema("fixtures").fields, StructField("ingestion_date", DateType())])
    staged = fixture_rows(spark.createDataFrame([], raw)).schema

    def table(name: str) -> DataFrame:
        return spark.read.schema(staged).option("recursiveFileLookup", True).parquet(f"{tables_root}/{name}")

    matches = matches_from_staged(keep_first(table("fixture_rows"), ["fixture_key"], fixture_order()))
    late = table("late_rows").groupBy("fixture_key").agg(
        F.count(F.lit(1)).alias("late_rows"), F.first("fixture_id").alias("late_id")
    )
    return matches.join(late, "fixture_key", "full").select(
        "fixture_key", F.coalesce("fixture_id", "late_id").alias("fixture_id"), *FCT_MATCHES_COLUMNS[2:],
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
    )
