"""Dimensions, facts and the bridge of the star schema.

Full-refresh builds derive keys directly where the dimension is built from
the very rows being looked up: a surrogate key is a pure function of the
natural key, and ``dim_teams`` / ``dim_leagues`` hold every team and
league-season of ``stg_fixtures`` by construction, so the lookup is a hit for
every non-null key. That removes three joins of the largest table. Where the
dimension may lack a key (other feeds, incremental runs), a real join is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.keys import surrogate_key
from pitchlake.operators.dedup import latest_per_key
from pitchlake.operators.lookup import lookup_key

UNKNOWN_TEAM_KEY = "-1"

DIM_LEAGUES_COLUMNS = ["league_key", "league_id", "league_name", "season", "last_loaded_at"]
DIM_TEAMS_COLUMNS = ["team_key", "team_id", "team_name", "last_loaded_at"]
DIM_PLAYERS_COLUMNS = [
    "player_key", "player_id", "App_name", "first_name", "last_name", "nationality", "age",
    "position", "goals", "assists", "rating", "minutes_played", "yellow_cards", "last_loaded_at",
]
DIM_VENUES_COLUMNS = ["venue_key", "venue_id", "venue_name", "venue_city", "last_loaded_at"]
FCT_MATCHES_COLUMNS = [
    "fixture_key", "fixture_id", "league_key", "home_team_key", "away_team_key", "home_score",
    "away_score", "total_goals", "match_status", "match_date", "last_loaded_at",
]
FCT_SEASON_STANDING_COLUMNS = [
    "standing_key", "league_key", "team_key", "rank", "points", "goal_diff", "form", "played",
    "wins", "draws", "losses", "last_loaded_at",
]
FCT_PLAYER_SEASON_STATS_COLUMNS = [
    "player_stat_key", "player_key", "team_key", "position", "goals", "assists", "yellow_cards",
    "minutes_played", "rating", "league_name", "last_loaded_at",
]
BRIDGE_COLUMNS = ["bridge_key", "team_key", "league_key", "season"]
FCT_TRANSFERS_COLUMNS = ["player_key", "first_name", "last_name", "teams_played_for", "team_count"]

# Tables refreshed incrementally (lookback plus merge on their first column).
INCREMENTAL_TABLES = [
    "dim_leagues", "dim_teams", "dim_players", "dim_venues",
    "fct_matches", "fct_season_standing", "fct_player_season_stats",
]


def dim_leagues(stg_fixtures: DataFrame) -> DataFrame:
    """One row per (league_id, season) seen in fixtures, name of the latest load."""
    rows = stg_fixtures.select(
        "league_id", "season", "league_name", F.col("ingestion_date").alias("last_loaded_at")
    )
    latest = latest_per_key(rows, ["league_id", "season"], "last_loaded_at", ["league_name"])
    return latest.select(
        surrogate_key("league_id", "season").alias("league_key"), *DIM_LEAGUES_COLUMNS[1:]
    )


def team_candidates(stg_fixtures: DataFrame, stg_standings: DataFrame) -> DataFrame:
    """Every (team_id, team_name, date) sighting: home, away and standings; repeats kept.

    Home and away sides come out of one pass over the fixtures (an explode of
    the two sides), not two scans.
    """
    sides = stg_fixtures.select(
        F.col("ingestion_date").alias("last_loaded_at"),
        F.explode(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team_name").alias("team_name")),
            F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team_name").alias("team_name")),
        )).alias("side"),
    ).select("side.team_id", "side.team_name", "last_loaded_at")
    table = stg_standings.select(
        "team_id", "team_name", F.col("ingestion_date").alias("last_loaded_at")
    )
    return sides.unionByName(table)


def dim_teams(stg_fixtures: DataFrame, stg_standings: DataFrame) -> DataFrame:
    """One row per team_id (a null id included) with its most recently loaded name."""
    latest = latest_per_key(
        team_candidates(stg_fixtures, stg_standings), ["team_id"], "last_loaded_at", ["team_name"]
    )
    return latest.select(surrogate_key("team_id").alias("team_key"), *DIM_TEAMS_COLUMNS[1:])


def dim_players(stg_players: DataFrame) -> DataFrame:
    """One row per player_id: the latest loaded entry's profile and measures.

    The measures are those of one team entry, not totals over teams.
    """
    rows = stg_players.withColumnRenamed("ingestion_date", "last_loaded_at")
    ties = DIM_PLAYERS_COLUMNS[2:-1]
    latest = latest_per_key(rows, ["player_id"], "last_loaded_at", ties)
    return latest.select(surrogate_key("player_id").alias("player_key"), *DIM_PLAYERS_COLUMNS[1:])


def dim_venues(stg_fixtures: DataFrame) -> DataFrame:
    """One row per non-null venue_id with the latest name and city.

    The null filter runs after the fixture choice, so a venue named only on
    superseded fixture versions is absent.
    """
    rows = stg_fixtures.where(F.col("venue_id").isNotNull()).select(
        "venue_id", "venue_name", "venue_city", F.col("ingestion_date").alias("last_loaded_at")
    )
    latest = latest_per_key(rows, ["venue_id"], "last_loaded_at", ["venue_name", "venue_city"])
    return latest.select(surrogate_key("venue_id").alias("venue_key"), *DIM_VENUES_COLUMNS[1:])


def _match_measures(df: DataFrame) -> DataFrame:
    return df.select(
        "fixture_key", "fixture_id", "league_key", "home_team_key", "away_team_key",
        "home_score", "away_score",
        (F.col("home_score") + F.col("away_score")).alias("total_goals"),
        "match_status", "match_date", F.col("ingestion_date").alias("last_loaded_at"),
    )


def fct_matches(
    stg_fixtures: DataFrame,
    dim_leagues_df: DataFrame | None = None,
    dim_teams_df: DataFrame | None = None,
) -> DataFrame:
    """One fact row per staged fixture with league and team keys and total goals.

    With dimensions given, keys come from joins: league on (league_id, season)
    else null, teams on id else ``'-1'``. Without them the dimensions are
    understood to be built from this same ``stg_fixtures`` and the keys are
    computed from the natural keys: identical results, no joins.
    """
    if dim_leagues_df is None and dim_teams_df is None:
        keyed = stg_fixtures.select(
            "*",
            F.when(
                F.col("league_id").isNotNull() & F.col("season").isNotNull(),
                surrogate_key("league_id", "season"),
            ).alias("league_key"),
            F.when(F.col("home_team_id").isNotNull(), surrogate_key("home_team_id"))
            .otherwise(F.lit(UNKNOWN_TEAM_KEY)).alias("home_team_key"),
            F.when(F.col("away_team_id").isNotNull(), surrogate_key("away_team_id"))
            .otherwise(F.lit(UNKNOWN_TEAM_KEY)).alias("away_team_key"),
        )
        return _match_measures(keyed)
    if dim_leagues_df is None or dim_teams_df is None:
        raise ValueError("give both dimensions or neither")
    keyed = lookup_key(
        stg_fixtures, dim_leagues_df, [("league_id", "league_id"), ("season", "season")],
        "league_key", "league_key",
    )
    keyed = lookup_key(
        keyed, dim_teams_df, [("home_team_id", "team_id")], "team_key", "home_team_key",
        default=UNKNOWN_TEAM_KEY,
    )
    keyed = lookup_key(
        keyed, dim_teams_df, [("away_team_id", "team_id")], "team_key", "away_team_key",
        default=UNKNOWN_TEAM_KEY,
    )
    return _match_measures(keyed)


def fct_season_standing(
    stg_standings: DataFrame, dim_leagues_df: DataFrame, dim_teams_df: DataFrame
) -> DataFrame:
    """One fact row per staged standing; a league-season without fixtures has a null league key."""
    keyed = lookup_key(
        stg_standings, dim_leagues_df, [("league_id", "league_id"), ("season", "season")],
        "league_key", "league_key",
    )
    keyed = lookup_key(keyed, dim_teams_df, [("team_id", "team_id")], "team_key", "team_key")
    return keyed.select(
        "standing_key", "league_key", "team_key", "rank", "points", "goal_diff", "form",
        "played", "wins", "draws", "losses", F.col("ingestion_date").alias("last_loaded_at"),
    )


def fct_player_season_stats(
    stg_players: DataFrame, dim_players_df: DataFrame | None, dim_teams_df: DataFrame
) -> DataFrame:
    """Player measures per team entry, unaggregated, with player and team keys.

    ``dim_players_df=None`` means the player dimension was built from this
    same ``stg_players``, so every non-null player_id has its row and the key
    is computed instead of joined. Teams always need the join: player
    statistics name clubs that fixtures and standings never mention.
    """
    if dim_players_df is None:
        keyed = stg_players.withColumn(
            "player_key",
            F.when(F.col("player_id").isNotNull(), surrogate_key("player_id")),
        )
    else:
        keyed = lookup_key(
            stg_players, dim_players_df, [("player_id", "player_id")], "player_key", "player_key"
        )
    keyed = lookup_key(keyed, dim_teams_df, [("team_id", "team_id")], "team_key", "team_key")
    return keyed.select(
        "player_stat_key", "player_key", "team_key", "position", "goals", "assists",
        "yellow_cards", "minutes_played", "rating", "league_name",
        F.col("ingestion_date").alias("last_loaded_at"),
    )


def bridge_team_league(
    stg_standings: DataFrame, dim_teams_df: DataFrame, dim_leagues_df: DataFrame
) -> DataFrame:
    """Membership of teams in league-seasons from the standings.

    Only pairs whose team and league-season both have a dimension row remain;
    a league-season without fixtures drops out. Rebuilt in full.
    """
    members = stg_standings.select("team_id", "league_id", "season").distinct()
    keyed = lookup_key(
        members, dim_teams_df, [("team_id", "team_id")], "team_key", "team_key", how="inner"
    )
    keyed = lookup_key(
        keyed, dim_leagues_df, [("league_id", "league_id"), ("season", "season")],
        "league_key", "league_key", how="inner",
    )
    return (
        keyed.select("team_key", "league_key", "season")
        .distinct()
        .select(surrogate_key("team_key", "league_key", "season").alias("bridge_key"), "*")
    )


def fct_transfers(
    fct_player_season_stats_df: DataFrame, dim_players_df: DataFrame, dim_teams_df: DataFrame
) -> DataFrame:
    """Players known at more than one team, with those teams' names.

    ``teams_played_for`` joins the names sorted by code point with ``' -> '``
    (the order carries no time meaning); duplicates stay, nulls are skipped.
    The collected list per player is bounded by that player's team entries.
    """
    facts = fct_player_season_stats_df.select("player_key", "team_key").where(
        F.col("player_key").isNotNull() & F.col("team_key").isNotNull()
    )
    players = dim_players_df.select("player_key", "first_name", "last_name")
    teams = dim_teams_df.select("team_key", "team_name")
    joined = facts.join(players, "player_key").join(teams, "team_key")
    names = F.sort_array(F.collect_list("team_name"))
    grouped = joined.groupBy("player_key").agg(
        F.max("first_name").alias("first_name"),
        F.max("last_name").alias("last_name"),
        names.alias("_names"),
        F.count_distinct("team_key").alias("team_count"),
    )
    return grouped.where(F.col("team_count") > 1).select(
        "player_key", "first_name", "last_name",
        F.when(F.size("_names") > 0, F.array_join("_names", " -> ")).alias("teams_played_for"),
        "team_count",
    )
