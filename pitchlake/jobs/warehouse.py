"""Full-refresh warehouse tables, analyses and checks over the feed tables.

``build_star`` wires the whole star schema lazily; each job below returns one
of its tables. Within one job Spark reuses identical exchanges, so a staging
table used by several downstream tables is shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitchlake.plans import analyses, checks, marts, staging
from pitchlake.sources.lake import read_feed
from pitchlake.workspace import stored


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model under a name for SQL users without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@dataclass
class Star:
    """The lazily built tables of one full refresh."""

    stg_fixtures: DataFrame
    stg_players: DataFrame
    stg_standings: DataFrame
    dim_leagues: DataFrame
    dim_teams: DataFrame
    dim_players: DataFrame
    dim_venues: DataFrame
    fct_matches: DataFrame
    fct_season_standing: DataFrame
    fct_player_season_stats: DataFrame
    bridge_team_league: DataFrame
    fct_transfers: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)


def build_star(
    raw_fixtures: DataFrame, raw_players: DataFrame, raw_standings: DataFrame
) -> Star:
    """Every warehouse table of a full refresh from the three raw feeds."""
    return star_from_staging(
        staging.stage_fixtures(raw_fixtures), staging.stage_players(raw_players), staging.stage_standings(raw_standings)
    )


def star_from_staging(stg_fixtures: DataFrame, stg_players: DataFrame, stg_standings: DataFrame) -> Star:
    """Every warehouse table from the three staging tables."""
    stg_f, stg_p, stg_s = stg_fixtures, stg_players, stg_standings
    dl = marts.dim_leagues(stg_f)
    dt = marts.dim_teams(stg_f, stg_s)
    dp = marts.dim_players(stg_p)
    dv = marts.dim_venues(stg_f)
    fm = marts.fct_matches(stg_f)
    fs = marts.fct_season_standing(stg_s, dl, dt)
    fp = marts.fct_player_season_stats(stg_p, None, dt)
    br = marts.bridge_team_league(stg_s, dt, dl)
    ft = marts.fct_transfers(fp, dp, dt)
    return Star(stg_f, stg_p, stg_s, dl, dt, dp, dv, fm, fs, fp, br, ft)


def star_from_tables(spark: SparkSession, tables_dir: str) -> Star:
    return build_star(
        read_feed(spark, tables_dir, "fixtures"),
        read_feed(spark, tables_dir, "players"),
        read_feed(spark, tables_dir, "standings"),
    )


def _fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_fixtures(read_feed(spark, tables_dir, "fixtures"))


def _teams(spark: SparkSession, tables_dir: str, stg_f: DataFrame) -> DataFrame:
    stg_s = staging.stage_standings(read_feed(spark, tables_dir, "standings"))
    return marts.dim_teams(stg_f, stg_s)


def stg_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed matches, latest load per fixture, also exposed as view ``stg_fixtures``."""
    return as_view(_fixtures(spark, tables_dir), "stg_fixtures")


def stg_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player statistics entries, latest load per player and team, view ``stg_players``."""
    return as_view(staging.stage_players(read_feed(spark, tables_dir, "players")), "stg_players")


def stg_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League-table entries, latest load per league and team, view ``stg_standings``."""
    return as_view(
        staging.stage_standings(read_feed(spark, tables_dir, "standings")), "stg_standings"
    )


def dim_leagues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(marts.dim_leagues(_fixtures(spark, tables_dir)), "dim_leagues")


def dim_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(_teams(spark, tables_dir, _fixtures(spark, tables_dir)), "dim_teams")


def dim_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(marts.dim_players(staging.stage_players(read_feed(spark, tables_dir, "players"))), "dim_players")


def dim_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(marts.dim_venues(_fixtures(spark, tables_dir)), "dim_venues")


def fct_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(marts.fct_matches(_fixtures(spark, tables_dir)), "fct_matches")


def fct_season_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg_f = _fixtures(spark, tables_dir)
    stg_s = staging.stage_standings(read_feed(spark, tables_dir, "standings"))
    return stored(marts.fct_season_standing(
        stg_s, marts.dim_leagues(stg_f), marts.dim_teams(stg_f, stg_s)
    ), "fct_season_standing")


def fct_player_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg_f = _fixtures(spark, tables_dir)
    stg_p = staging.stage_players(read_feed(spark, tables_dir, "players"))
    return stored(
        marts.fct_player_season_stats(stg_p, None, _teams(spark, tables_dir, stg_f)),
        "fct_player_season_stats",
    )


def bridge_team_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg_f = _fixtures(spark, tables_dir)
    stg_s = staging.stage_standings(read_feed(spark, tables_dir, "standings"))
    return stored(
        marts.bridge_team_league(stg_s, marts.dim_teams(stg_f, stg_s), marts.dim_leagues(stg_f)),
        "bridge_team_league",
    )


def fct_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(star_from_tables(spark, tables_dir).fct_transfers, "fct_transfers")


def top_teams_by_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg_f = _fixtures(spark, tables_dir)
    return analyses.top_teams_by_goals(marts.fct_matches(stg_f), _teams(spark, tables_dir, stg_f))


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg_f = _fixtures(spark, tables_dir)
    return analyses.home_advantage(marts.fct_matches(stg_f), _teams(spark, tables_dir, stg_f))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg_f = _fixtures(spark, tables_dir)
    return checks.check_unique_keys(marts.fct_matches(stg_f), _teams(spark, tables_dir, stg_f))


def check_not_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg_f = _fixtures(spark, tables_dir)
    return checks.check_not_null_columns(marts.fct_matches(stg_f), _teams(spark, tables_dir, stg_f))


def check_match_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_match_status_values(marts.fct_matches(_fixtures(spark, tables_dir)))


def check_scores_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_scores_non_negative(marts.fct_matches(_fixtures(spark, tables_dir)))


def check_fact_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys without a dimension row; the checked tables are written first, each once."""
    star = star_from_tables(spark, tables_dir)
    staged = {name: stored(getattr(star, name), name) for name in ("stg_fixtures", "stg_players", "stg_standings")}
    tables = star_from_staging(**staged).tables()
    return checks.check_fact_relationships({
        name: table if name in staged else stored(table, name) for name, table in tables.items()
    })


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven checks at error level on a full refresh."""
    stg_f = _fixtures(spark, tables_dir)
    return checks.quality_gate(marts.fct_matches(stg_f), _teams(spark, tables_dir, stg_f))


def team_match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.team_match_results(_fixtures(spark, tables_dir))


def computed_league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.computed_league_table(analyses.team_match_results(_fixtures(spark, tables_dir)))


def standings_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = analyses.computed_league_table(analyses.team_match_results(_fixtures(spark, tables_dir)))
    stg_s = staging.stage_standings(read_feed(spark, tables_dir, "standings"))
    return analyses.standings_reconciliation(stg_s, table)


def league_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.league_season_summary(_fixtures(spark, tables_dir))


def venue_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg_f = _fixtures(spark, tables_dir)
    return analyses.venue_usage(stg_f, marts.dim_venues(stg_f))


def head_to_head_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.head_to_head_records(_fixtures(spark, tables_dir))


def points_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.points_progression(analyses.team_match_results(_fixtures(spark, tables_dir)))


def longest_unbeaten_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.longest_unbeaten_runs(analyses.team_match_results(_fixtures(spark, tables_dir)))


def form_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    results = analyses.team_match_results(_fixtures(spark, tables_dir))
    stg_s = staging.stage_standings(read_feed(spark, tables_dir, "standings"))
    return analyses.form_reconciliation(stg_s, results)
