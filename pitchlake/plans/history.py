"""Histories reconstructed from the raw feeds: names over time, match versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.text import normalize_name
from pitchlake.operators.dedup import latest_per_key, remaining_columns
from pitchlake.plans.analyses import PLAYED_STATUSES
from pitchlake.plans.staging import STG_FIXTURES_COLUMNS, fixture_rows


def team_name_history(raw_fixtures: DataFrame, raw_standings: DataFrame) -> DataFrame:
    """Every normalized name of each team id, with first and last sighting.

    Sightings are first counted per raw spelling (map-side combined), so the
    Unicode normalization runs once per distinct (team, spelling), not per row.
    """
    home = raw_fixtures.select(
        F.col("teams.home.id").alias("team_id"), F.col("teams.home.name").alias("name"),
        "ingestion_date",
    )
    away = raw_fixtures.select(
        F.col("teams.away.id").alias("team_id"), F.col("teams.away.name").alias("name"),
        "ingestion_date",
    )
    table = raw_standings.select(
        "ingestion_date", F.explode("league.standings").alias("g")
    ).select("ingestion_date", F.explode("g").alias("e")).select(
        F.col("e.team.id").alias("team_id"), F.col("e.team.name").alias("name"), "ingestion_date"
    )
    sightings = home.unionByName(away).unionByName(table).where(
        F.col("team_id").isNotNull() & F.col("name").isNotNull()
    )
    per_spelling = sightings.groupBy("team_id", "name").agg(
        F.min("ingestion_date").alias("first_seen"),
        F.max("ingestion_date").alias("last_seen"),
        F.count("*").alias("sightings"),
    )
    return per_spelling.withColumn("normalized_name", normalize_name(F.col("name"))).groupBy(
        "team_id", "normalized_name"
    ).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        F.count("*").alias("spellings"),
    )


def venue_name_history(raw_fixtures: DataFrame) -> DataFrame:
    """Every normalized name of each venue id, with sightings and distinct cities."""
    rows = raw_fixtures.select(
        F.col("fixture.venue.id").alias("venue_id"), F.col("fixture.venue.name").alias("name"),
        F.col("fixture.venue.city").alias("city"), "ingestion_date",
    ).where(F.col("venue_id").isNotNull() & F.col("name").isNotNull())
    per_spelling = rows.groupBy("venue_id", "name", "city").agg(
        F.min("ingestion_date").alias("first_seen"),
        F.max("ingestion_date").alias("last_seen"),
        F.count("*").alias("sightings"),
    )
    return per_spelling.withColumn("normalized_name", normalize_name(F.col("name"))).groupBy(
        "venue_id", "normalized_name"
    ).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
        F.count_distinct("city").alias("cities"),
    )


def fixture_version_history(raw_fixtures: DataFrame) -> DataFrame:
    """One version per fixture and load day, flagging loads that changed status or score.

    The day's version is the row staging's tie rule keeps; the change flag
    compares with the previous day's version null-safely.
    """
    rows = fixture_rows(raw_fixtures).where(F.col("fixture_id").isNotNull())
    ties = remaining_columns(STG_FIXTURES_COLUMNS, ["fixture_key", "fixture_id", "ingestion_date"])
    daily = latest_per_key(rows, ["fixture_id", "ingestion_date"], "ingestion_date", ties).select(
        "fixture_id", "ingestion_date", "match_status", "home_score", "away_score"
    )
    w = Window.partitionBy("fixture_id").orderBy("ingestion_date")
    prev = [F.lag(c).over(w) for c in ("match_status", "home_score", "away_score")]
    n = F.row_number().over(w)
    same = (
        F.col("match_status").eqNullSafe(prev[0])
        & F.col("home_score").eqNullSafe(prev[1])
        & F.col("away_score").eqNullSafe(prev[2])
    )
    return daily.select(
        "fixture_id", "ingestion_date", n.cast("int").alias("version"), "match_status",
        "home_score", "away_score", ((n == 1) | ~same).alias("changed"),
    )


def postponed_matches_report(raw_fixtures: DataFrame, stg_fixtures: DataFrame) -> DataFrame:
    """Matches ever reported postponed ('PST'), first report and final state."""
    pst = raw_fixtures.where(
        F.col("fixture.id").isNotNull() & (F.col("fixture.status.short") == "PST")
    ).groupBy(F.col("fixture.id").alias("fixture_id")).agg(
        F.min("ingestion_date").alias("first_postponed_on"),
        F.count("*").alias("postponed_loads"),
    )
    latest = stg_fixtures.select(
        "fixture_id", F.col("match_status").alias("latest_status"),
        F.col("match_date").alias("latest_match_date"), F.col("ingestion_date").alias("latest_load"),
    )
    return pst.join(latest, "fixture_id", "left").select(
        "fixture_id", "first_postponed_on", "postponed_loads", "latest_status",
        "latest_match_date", "latest_load",
        F.coalesce(F.col("latest_status").isin(*PLAYED_STATUSES), F.lit(False)).alias("played_later"),
    )


def audit_sample_fixtures(stg_fixtures: DataFrame, below: int = 656) -> DataFrame:
    """A stable ~1% sample: rows whose key's first four hex digits are below ``below``.

    Membership depends on the key alone, so reruns and growth never drop a
    sampled fixture whose key is unchanged.
    """
    bucket = F.conv(F.substring("fixture_key", 1, 4), 16, 10).cast("int")
    return stg_fixtures.where(bucket < below).select(
        "fixture_key", "fixture_id", "league_id", "season", "match_status", "ingestion_date"
    )
