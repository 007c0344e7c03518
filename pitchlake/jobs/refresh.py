"""Refresh jobs: full and incremental loads, marks, merges and history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators.dedup import latest_per_key, remaining_columns
from pitchlake.operators.merge import (
    apply_changes, high_water_mark, lookback, lookback_cutoff, mark_value, merge_batches, table_changes, upsert,
)
from pitchlake.jobs.warehouse import star_from_tables
from pitchlake.plans import ingest, marts, refresh, snapshot, staging
from pitchlake.plans.replay import replayed_matches
from pitchlake.plans.staging import STG_FIXTURES_COLUMNS, fixture_rows
from pitchlake.sources import api
from pitchlake.sources.lake import read_feed, read_feed_table, read_raw
from pitchlake.sources.schemas import PARTITION_COLUMNS, record_columns
from pitchlake.workspace import checkpoint_root, new_work_dir, stored

# Checks that unplayed matches and non-listed statuses fail by design; a
# refresh over real feeds reports them without blocking publication.
EXPECTED_FAILURES = {
    "not_null_total_goals": "warn",
    "accepted_values_match_status": "warn",
}


def landed_before(df: DataFrame, moment: dt.datetime) -> DataFrame:
    """Rows of a feed table that had landed before ``moment`` (an aware datetime)."""
    micros = int(moment.timestamp() * 1_000_000)
    return df.where(F.unix_micros("landed_at") < F.lit(micros))


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full refresh into a new warehouse folder, as of the newest player load.

    Tables are written to a run folder, the seven checks run, and the run is
    published only if no error-level check fails. Returns row counts.
    """
    players = read_feed_table(spark, tables_dir, "player_feed")
    as_of = players.agg(F.max("ingestion_date")).first()[0]
    warehouse = new_work_dir(spark, "warehouse")
    result = refresh.refresh(
        spark, lambda e, since: read_feed(spark, tables_dir, e, since), warehouse, as_of,
        full_refresh=True, severities=EXPECTED_FAILURES,
    )
    return result.tables.select("table_name", "row_count")


def refresh_from_lake(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    as_of: dt.date,
    full_refresh: bool = False,
    layout: str = "lines",
    severities: Mapping[str, str] | None = None,
) -> refresh.RefreshResult:
    """The scheduled refresh: the landed files of ``lake`` into the tables of ``warehouse``.

    An incremental run opens only fixture files whose load date lies within
    the lookback. An entity that has not landed anything yet gives empty tables.
    """
    return refresh.refresh(
        spark, lambda entity, since: read_raw(spark, lake, entity, layout, since),
        warehouse, as_of, full_refresh, severities,
    )


def answers_to_warehouse(
    spark: SparkSession, tables_dir: str, severities: Mapping[str, str] = EXPECTED_FAILURES
) -> DataFrame:
    """Land the recorded API answers, build the warehouse from that lake and report it.

    Only complete fetches land. Rejected answers are written to a table of
    their own. Returns each table's row count and the failures its checks
    counted, null for a table without checks.
    """
    work = new_work_dir(spark, "answers")
    responses = read_feed_table(spark, tables_dir, "api_responses")
    api.rejected_responses(responses).write.parquet(f"{work}/rejected")
    fetches = stored(ingest.complete_fetches(responses), "fetches")
    ingest.land_fetches(responses, fetches, f"{work}/lake")
    day = F.col("ingestion_date")
    players, latest = fetches.agg(F.max(F.when(F.col("endpoint") == "players", day)), F.max(day)).first()
    if latest is None:
        raise ValueError("no complete fetch among the answers")
    result = refresh_from_lake(
        spark, f"{work}/lake", f"{work}/warehouse", players or latest, full_refresh=True, severities=severities
    )
    failures = result.gate.groupBy("table_name").agg(F.sum("failures").alias("check_failures"))
    return result.tables.join(failures, "table_name", "left").select("table_name", "row_count", "check_failures")


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark and lookback cutoff of each incremental table after a full refresh."""
    tables = _star(spark, tables_dir)
    out = None
    for name in marts.INCREMENTAL_TABLES:
        part = high_water_mark(tables[name]).select(
            F.lit(name).alias("table_name"), "high_water_mark",
            F.date_sub("high_water_mark", refresh.LOOKBACK_DAYS).alias("cutoff"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return star_from_tables(spark, tables_dir).tables()


def lookback_fixture_rows(
    spark: SparkSession, tables_dir: str, mark: dt.date = dt.date(2024, 3, 1)
) -> DataFrame:
    """Raw fixture rows an incremental run reads for a target marked ``mark``."""
    feed = read_feed_table(spark, tables_dir, "fixture_feed")
    return lookback(feed, mark, days=refresh.LOOKBACK_DAYS).select(
        F.col("fixture.id").alias("fixture_id"), "ingestion_date", "file_path", "landed_at"
    )


def incremental_refresh_matches(
    spark: SparkSession,
    tables_dir: str,
    cut: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Match tables after a full run on files landed before ``cut`` and an
    incremental run (three-day lookback and merge) on everything landed.

    Run 1's tables are checkpointed to the shared checkpoint folder so their
    marks are read once and run 2 does not recompute them.
    """
    checkpoint_root(spark)
    fixtures = read_feed_table(spark, tables_dir, "fixture_feed")
    standings = read_feed_table(spark, tables_dir, "standing_feed")

    def shaped(df: DataFrame, entity: str) -> DataFrame:
        return df.select(*record_columns(entity), *PARTITION_COLUMNS)

    f1 = staging.stage_fixtures(shaped(landed_before(fixtures, cut), "fixtures"))
    s1 = staging.stage_standings(shaped(landed_before(standings, cut), "standings"))
    dl1 = marts.dim_leagues(f1).checkpoint()
    dt1 = marts.dim_teams(f1, s1).checkpoint()
    fm1 = marts.fct_matches(f1).checkpoint()

    cut_l = lookback_cutoff(mark_value(dl1))
    cut_t = lookback_cutoff(mark_value(dt1))
    cut_m = lookback_cutoff(mark_value(fm1))
    since = min(cut_l, cut_t, cut_m)
    raw_f = read_feed(spark, tables_dir, "fixtures", since)
    raw_s = read_feed(spark, tables_dir, "standings", since)

    def after(df: DataFrame, cutoff: dt.date) -> DataFrame:
        return df.where(F.col("ingestion_date") >= F.lit(cutoff))

    dl2 = upsert(dl1, marts.dim_leagues(staging.stage_fixtures(after(raw_f, cut_l))), "league_key")
    dt2 = upsert(
        dt1,
        marts.dim_teams(staging.stage_fixtures(after(raw_f, cut_t)),
                        staging.stage_standings(after(raw_s, cut_t))),
        "team_key",
    )
    new_facts = marts.fct_matches(staging.stage_fixtures(after(raw_f, cut_m)), dl2, dt2)
    return upsert(fm1, new_facts, "fixture_key")


def upsert_matches_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match facts after merging every load day's batch, newer loads winning.

    Each batch is one load date's rows staged alone; the newer-wins merge is
    order-independent, so merging all batches at once gives the result of
    any order: per fixture_key, the row of its latest load date. All rows of a
    match are brought together once, for both choices, and only the merged rows
    look up their dimension keys.
    """
    raw = read_feed(spark, tables_dir, "fixtures")
    rows = fixture_rows(raw).repartition("fixture_id")
    ties = remaining_columns(STG_FIXTURES_COLUMNS, ["fixture_key", "fixture_id", "ingestion_date"])
    batches = latest_per_key(rows, ["fixture_id", "ingestion_date"], "ingestion_date", ties)
    merged = merge_batches(batches, ["fixture_id", "league_id", "season"], "ingestion_date")
    stg_all = stored(staging.stage_fixtures(raw), "stg_fixtures")
    stg_s = staging.stage_standings(read_feed(spark, tables_dir, "standings"))
    dims_l = stored(marts.dim_leagues(stg_all), "dim_leagues")
    dims_t = stored(marts.dim_teams(stg_all, stg_s), "dim_teams")
    return marts.fct_matches(staging.keyed_fixture_rows(merged), dims_l, dims_t)


def players_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player identity history after a snapshot run on every player load date."""
    return snapshot.players_snapshot_replay(read_feed(spark, tables_dir, "players"))


def replay_daily_refreshes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match facts after a daily refresh on every landing day, full first,
    then incremental with a three-day lookback (closed form, see plans.replay)."""
    return replayed_matches(
        read_feed_table(spark, tables_dir, "fixture_feed"),
        read_feed_table(spark, tables_dir, "player_feed"),
        read_feed_table(spark, tables_dir, "standing_feed"),
    )


def repair_match_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the daily refreshed match facts that a full refresh would change.

    The repaired table is written to a new folder; the kept one stays as it
    is, so a repair that stopped midway can simply be run again.
    """
    kept = stored(replay_daily_refreshes(spark, tables_dir), "kept_matches")
    right = marts.fct_matches(staging.stage_fixtures(read_feed(spark, tables_dir, "fixtures")))
    changes = stored(table_changes(kept, right, "fixture_key"), "match_changes")
    stored(apply_changes(kept, changes, "fixture_key"), "repaired_matches")
    return changes.select(
        "fixture_key", "action", F.coalesce("new.fixture_id", "old.fixture_id").alias("fixture_id"),
        F.col("old.match_status").alias("old_status"), F.col("new.match_status").alias("new_status"),
        F.col("old.last_loaded_at").alias("old_loaded_at"), F.col("new.last_loaded_at").alias("new_loaded_at"),
    )
