"""Staging: flatten raw feed records into typed rows, latest load per key.

Each function takes raw records in the declared shape (nested record columns
plus ``season``, ``league_id``, ``ingestion_date`` from the folder names) and
returns a lazy DataFrame. Season and league come from the payload, only the
load date from the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.keys import surrogate_key
from pitchlake.functions.text import decimal_or_null
from pitchlake.functions.time import utc_wall_clock
from pitchlake.operators.dedup import latest_per_key, remaining_columns

STG_FIXTURES_COLUMNS = [
    "fixture_key", "fixture_id", "match_date", "league_id", "season", "league_name",
    "league_country", "home_team_id", "home_team_name", "away_team_id", "away_team_name",
    "home_score", "away_score", "venue_id", "venue_name", "venue_city", "match_status",
    "ingestion_date",
]

STG_PLAYERS_COLUMNS = [
    "player_stat_key", "player_id", "App_name", "first_name", "last_name", "nationality",
    "age", "team_id", "team_name", "league_name", "league_country", "league_season",
    "position", "goals", "rating", "minutes_played", "yellow_cards", "assists",
    "ingestion_date",
]

STG_STANDINGS_COLUMNS = [
    "standing_key", "league_id", "league_name", "league_country", "season", "rank",
    "team_id", "team_name", "points", "goal_diff", "form", "played", "wins", "draws",
    "losses", "ingestion_date",
]


def fixture_rows(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per raw fixture record, before the latest-load choice.

    ``carry`` names extra raw columns to keep after the staging columns.
    """
    return keyed_fixture_rows(raw.select(
        F.col("fixture.id").alias("fixture_id"),
        utc_wall_clock(F.col("fixture.date")).alias("match_date"),
        F.col("league.id").alias("league_id"),
        F.col("league.season").alias("season"),
        F.col("league.name").alias("league_name"),
        F.col("league.country").alias("league_country"),
        F.col("teams.home.id").alias("home_team_id"),
        F.col("teams.home.name").alias("home_team_name"),
        F.col("teams.away.id").alias("away_team_id"),
        F.col("teams.away.name").alias("away_team_name"),
        F.col("goals.home").alias("home_score"),
        F.col("goals.away").alias("away_score"),
        F.col("fixture.venue.id").alias("venue_id"),
        F.col("fixture.venue.name").alias("venue_name"),
        F.col("fixture.venue.city").alias("venue_city"),
        F.col("fixture.status.short").alias("match_status"),
        F.col("ingestion_date"),
        *carry,
    ), carry)


def keyed_fixture_rows(flat: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add the fixture key to flat fixture rows (the columns of stg_fixtures after it)."""
    return flat.select(
        surrogate_key("fixture_id", "league_id", "season").alias("fixture_key"),
        *STG_FIXTURES_COLUMNS[1:], *carry,
    )


def stage_fixtures(raw: DataFrame) -> DataFrame:
    """stg_fixtures: one row per fixture_id, the most recently loaded version.

    Ties on the load date go to the smallest remaining columns in output
    order, nulls last, so exact repeats collapse.
    """
    return latest_fixtures(fixture_rows(raw))


def latest_fixtures(rows: DataFrame) -> DataFrame:
    """The latest-load choice of staging over flat fixture rows.

    Keys are computed for the chosen rows only: text that differs in every row
    would take much of the memory and traffic of the choice.
    """
    ties = remaining_columns(STG_FIXTURES_COLUMNS, ["fixture_key", "fixture_id", "ingestion_date"])
    return keyed_fixture_rows(latest_per_key(rows, ["fixture_id"], "ingestion_date", ties))


def player_rows(raw: DataFrame) -> DataFrame:
    """One flat row per statistics entry; an empty or null list drops the player."""
    entries = raw.select(
        F.col("player.id").alias("player_id"),
        F.col("player.name").alias("App_name"),
        F.col("player.firstname").alias("first_name"),
        F.col("player.lastname").alias("last_name"),
        F.col("player.nationality").alias("nationality"),
        F.col("player.age").alias("age"),
        F.col("ingestion_date"),
        F.explode("statistics").alias("s"),
    )
    flat = entries.select(
        "player_id", "App_name", "first_name", "last_name", "nationality", "age",
        F.col("s.team.id").alias("team_id"),
        F.col("s.team.name").alias("team_name"),
        F.col("s.league.name").alias("league_name"),
        F.col("s.league.country").alias("league_country"),
        F.col("s.league.season").alias("league_season"),
        F.col("s.games.position").alias("position"),
        F.col("s.goals.total").alias("goals"),
        decimal_or_null(F.col("s.games.rating")).alias("rating"),
        F.col("s.games.minutes").alias("minutes_played"),
        F.col("s.cards.yellow").alias("yellow_cards"),
        F.col("s.goals.assists").alias("assists"),
        F.col("ingestion_date"),
    )
    return keyed_player_rows(flat)


def keyed_player_rows(flat: DataFrame) -> DataFrame:
    """Add the player statistics key to flat player entry rows."""
    return flat.select(
        surrogate_key("player_id", "team_id", "league_name").alias("player_stat_key"),
        *STG_PLAYERS_COLUMNS[1:],
    )


def stage_players(raw: DataFrame) -> DataFrame:
    """stg_players: one row per (player_id, team_id), latest load.

    Other competitions of a player at the same club are dropped by design:
    the key holds no competition.
    """
    return latest_players(player_rows(raw))


def latest_players(rows: DataFrame) -> DataFrame:
    """The latest-load choice of staging over flat player entry rows; keys as in ``latest_fixtures``."""
    ties = remaining_columns(STG_PLAYERS_COLUMNS, ["player_stat_key", "ingestion_date"])
    return keyed_player_rows(latest_per_key(rows, ["player_id", "team_id"], "ingestion_date", ties))


def standing_rows(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per team entry of every group; null or empty groups add none.

    Two explode steps rather than ``flatten``: one null group would turn the
    whole flattened list null.
    """
    league = [
        F.col("league.id").alias("league_id"),
        F.col("league.name").alias("league_name"),
        F.col("league.country").alias("league_country"),
        F.col("league.season").alias("season"),
    ]
    scalars = ["league_id", "league_name", "league_country", "season", "ingestion_date", *carry]
    groups = raw.select(*league, "ingestion_date", *carry, F.explode("league.standings").alias("g"))
    entries = groups.select(*scalars, F.explode("g").alias("e"))
    flat = entries.select(
        "league_id", "league_name", "league_country", "season",
        F.col("e.rank").alias("rank"),
        F.col("e.team.id").alias("team_id"),
        F.col("e.team.name").alias("team_name"),
        F.col("e.points").alias("points"),
        F.col("e.goalsDiff").alias("goal_diff"),
        F.col("e.form").alias("form"),
        F.col("e.all.played").alias("played"),
        F.col("e.all.win").alias("wins"),
        F.col("e.all.draw").alias("draws"),
        F.col("e.all.lose").alias("losses"),
        F.col("ingestion_date"),
        *carry,
    )
    return keyed_standing_rows(flat, carry)


def keyed_standing_rows(flat: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add the standing key to flat standing rows."""
    return flat.select(
        surrogate_key("league_id", "team_id", "season").alias("standing_key"), *STG_STANDINGS_COLUMNS[1:], *carry,
    )


def stage_standings(raw: DataFrame) -> DataFrame:
    """stg_standings: one row per (league_id, team_id), latest load.

    Season is not part of the key, so a full rebuild keeps one season per
    league and team, while incremental merges accumulate seasons.
    """
    return latest_standings(standing_rows(raw))


def latest_standings(rows: DataFrame) -> DataFrame:
    """The latest-load choice of staging over keyed standing rows."""
    ties = remaining_columns(STG_STANDINGS_COLUMNS, ["standing_key", "ingestion_date"])
    return latest_per_key(rows, ["league_id", "team_id"], "ingestion_date", ties).select(
        *STG_STANDINGS_COLUMNS
    )
