"""Lake monitoring, player and history reports over the feed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.time import utc_date
from pitchlake.operators.bucketed import BucketedTables
from pitchlake.operators.merge import EMPTY_MARK
from pitchlake.plans import analyses, gatehistory, history, marts, monitoring, players, staging
from pitchlake.sources.lake import read_feed, read_feed_table
from pitchlake.sources.packed import pack, packing_report, read_packed
from pitchlake.sources.schemas import FEED_TABLES
from pitchlake.workspace import new_work_dir


def _feed_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three feed tables with every column (path and landing columns included)."""
    return {e: read_feed_table(spark, tables_dir, t) for e, t in FEED_TABLES.items()}


def late_partitions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.late_partitions_report(_feed_tables(spark, tables_dir))


def duplicate_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.duplicate_feed_records(_feed_tables(spark, tables_dir))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.feed_freshness(_feed_tables(spark, tables_dir))


def daily_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.daily_load_volume(_feed_tables(spark, tables_dir))


def partition_values_from_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.partition_values_from_paths(_feed_tables(spark, tables_dir))


def player_team_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_team_spells(read_feed(spark, tables_dir, "players"))


def player_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season totals per player and team over all competitions."""
    return players.player_season_totals(read_feed_table(spark, tables_dir, FEED_TABLES["players"]))


def player_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_moves(players.player_team_spells(read_feed(spark, tables_dir, "players")))


def top_scorers_per_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.top_scorers_per_league(staging.stage_players(read_feed(spark, tables_dir, "players")))


def player_rating_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_rating_leaders(staging.stage_players(read_feed(spark, tables_dir, "players")))


def similar_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five players of the same position whose performance is closest to each player's."""
    return players.similar_players(marts.dim_players(staging.stage_players(read_feed(spark, tables_dir, "players"))))


def orphan_team_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg_f = staging.stage_fixtures(read_feed(spark, tables_dir, "fixtures"))
    stg_s = staging.stage_standings(read_feed(spark, tables_dir, "standings"))
    stg_p = staging.stage_players(read_feed(spark, tables_dir, "players"))
    return players.orphan_team_ids(stg_p, marts.dim_teams(stg_f, stg_s))


def team_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.team_name_history(
        read_feed(spark, tables_dir, "fixtures"), read_feed(spark, tables_dir, "standings")
    )


def venue_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.venue_name_history(read_feed(spark, tables_dir, "fixtures"))


def fixture_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.fixture_version_history(read_feed(spark, tables_dir, "fixtures"))


def postponed_matches_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_feed(spark, tables_dir, "fixtures")
    return history.postponed_matches_report(raw, staging.stage_fixtures(raw))


def audit_sample_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.audit_sample_fixtures(staging.stage_fixtures(read_feed(spark, tables_dir, "fixtures")))


def compact_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the landed files of all feeds into few, and report both per entity, season and league."""
    root, report = new_work_dir(spark, "packed"), None
    for entity, table in FEED_TABLES.items():
        feed = read_feed_table(spark, tables_dir, table)
        pack(feed, root, entity)
        packed = read_packed(spark, root, entity)
        part = packing_report(feed if packed is None else packed, entity)
        report = part if report is None else report.unionByName(part)
    return report


def squads_on_match_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squad size and mean rating of both teams before every played match."""
    results = analyses.team_match_results(staging.stage_fixtures(read_feed(spark, tables_dir, "fixtures")))
    return players.squads_on_match_day(staging.player_rows(read_feed(spark, tables_dir, "players")), results)


def player_monthly_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.player_monthly_output(read_feed_table(spark, tables_dir, "player_feed"))


def transfer_market_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_feed(spark, tables_dir, "players")
    return players.transfer_market_trends(players.player_team_spells(raw), staging.stage_players(raw))


def quality_gate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures of every check after each landing day: past days in one run, the newest day in a daily one."""
    fixtures, standings = (read_feed_table(spark, tables_dir, FEED_TABLES[e]) for e in ("fixtures", "standings"))
    landed = fixtures.select("landed_at").unionByName(standings.select("landed_at"))
    last = landed.agg(utc_date(F.max("landed_at"))).first()[0] or EMPTY_MARK
    root = new_work_dir(spark, "check-history")
    for until in (last - dt.timedelta(days=1), last):
        gatehistory.add_landings(BucketedTables(spark, root), fixtures, standings, until)
    return gatehistory.quality_gate_history(BucketedTables(spark, root))
