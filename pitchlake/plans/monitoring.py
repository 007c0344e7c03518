"""Lake monitoring: what landed, when, how late, and how clean.

These read the feed tables (one row per landed record, with ``file_path``
and ``landed_at``) and aggregate per file, entity, league or load date.
All of them are single aggregations with map-side combining.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.time import days_between, path_date, path_part, utc_date

ENTITIES = ("fixtures", "players", "standings")

# The record id counted per entity, as a nested path.
RECORD_ID = {"fixtures": "fixture.id", "players": "player.id", "standings": "league.id"}

# The payload season checked against the path, per entity (players have none).
PAYLOAD_SEASON = {"fixtures": "league.season", "standings": "league.season"}


def _tag(feeds: Mapping[str, DataFrame], cols) -> DataFrame:
    """Stack the given columns of the three feeds with an ``entity`` column."""
    out = None
    for entity in ENTITIES:
        part = feeds[entity].select(F.lit(entity).alias("entity"), *cols(entity))
        out = part if out is None else out.unionByName(part)
    return out


def late_partitions_report(feeds: Mapping[str, DataFrame], lookback_days: int = 3) -> DataFrame:
    """Files whose first landing came more than the lookback after their load date."""
    rows = _tag(feeds, lambda e: ["file_path", "ingestion_date", "landed_at"])
    per_file = rows.groupBy("entity", "file_path").agg(
        F.min("ingestion_date").alias("ingestion_date"),
        F.min("landed_at").alias("first_landed_at"),
        F.count("*").alias("rows"),
    )
    days_late = days_between(utc_date(F.col("first_landed_at")), F.col("ingestion_date"))
    return per_file.select(
        "entity", "file_path", "ingestion_date", "first_landed_at",
        days_late.cast("int").alias("days_late"), "rows",
    ).where(F.col("days_late") > lookback_days)


def record_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of all values of a record, nested ones and nulls included."""
    moment = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    text = F.to_json(F.struct(*columns), {
        "ignoreNullFields": "false", "timestampFormat": f"{moment}XXX", "timestampNTZFormat": moment,
    })
    return F.unhex(F.sha2(text, 256))


def duplicate_feed_records(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Files holding exactly repeated records (all columns, nested ones included).

    Records are compared by digest, which is much shorter than they are.
    """
    out = None
    for entity in ENTITIES:
        df = feeds[entity]
        counted = df.groupBy("file_path", record_digest(df.columns).alias("record")).agg(F.count("*").alias("_n"))
        part = counted.groupBy("file_path").agg(
            F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows")
        ).select(
            F.lit(entity).alias("entity"), "file_path", "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
        ).where(F.col("repeats") > 0)
        out = part if out is None else out.unionByName(part)
    return out


def feed_freshness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity and league: latest load, latest landing, volume and lag behind the entity."""
    rows = _tag(feeds, lambda e: ["league_id", "ingestion_date", "landed_at", "file_path"])
    per_league = rows.groupBy("entity", "league_id").agg(
        F.max("ingestion_date").alias("last_load"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("file_path").alias("files"),
        F.count("*").alias("rows"),
    )
    newest = F.max("last_load").over(Window.partitionBy("entity"))
    return per_league.select(
        "entity", "league_id", "last_load", "last_landed_at", "files", "rows",
        days_between(newest, F.col("last_load")).cast("int").alias("lag_days"),
    )


def daily_load_volume(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity and load date: files, rows, distinct record ids and leagues."""
    rows = _tag(
        feeds,
        lambda e: ["ingestion_date", "file_path", "league_id", F.col(RECORD_ID[e]).alias("record_id")],
    )
    return rows.groupBy("entity", "ingestion_date").agg(
        F.count_distinct("file_path").alias("files"),
        F.count("*").alias("rows"),
        F.count_distinct("record_id").alias("distinct_ids"),
        F.count_distinct("league_id").alias("leagues"),
    )


def partition_values_from_paths(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Season, league and load date recovered from each file path, with disagreeing rows counted."""
    def cols(entity: str) -> list[Column]:
        payload = (
            F.col(PAYLOAD_SEASON[entity]) if entity in PAYLOAD_SEASON else F.lit(None).cast("bigint")
        )
        return ["file_path", "season", "league_id", "ingestion_date", payload.alias("payload_season")]

    rows = _tag(feeds, cols).select(
        "*",
        path_part(F.col("file_path"), "season").try_cast("bigint").alias("path_season"),
        path_part(F.col("file_path"), "league_id").try_cast("bigint").alias("path_league_id"),
        path_date(F.col("file_path")).alias("path_date"),
    )
    mismatch = (
        ~F.col("season").eqNullSafe(F.col("path_season"))
        | ~F.col("league_id").eqNullSafe(F.col("path_league_id"))
        | ~F.col("ingestion_date").eqNullSafe(F.col("path_date"))
        | F.coalesce(F.col("payload_season") != F.col("path_season"), F.lit(False))
    )
    entity = F.regexp_extract(F.col("file_path"), r"(?:^|/)raw/([^/]+)/", 1)
    return rows.groupBy("file_path", "path_season", "path_league_id", "path_date").agg(
        F.count("*").alias("rows"),
        F.count_if(mismatch).alias("mismatched_rows"),
    ).select(
        "file_path",
        F.when(entity == "", F.lit(None).cast("string")).otherwise(entity).alias("entity"),
        "path_season", "path_league_id", "path_date", "rows", "mismatched_rows",
    )
