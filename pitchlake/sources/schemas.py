"""Declared schemas of the raw feeds.

Only the fields the warehouse reads are declared, so JSON scans parse less
and Parquet scans prune nested columns. Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

FIXTURE_RECORD_DDL = """
fixture STRUCT<id: BIGINT, date: STRING,
               venue: STRUCT<id: BIGINT, name: STRING, city: STRING>,
               status: STRUCT<short: STRING>>,
league STRUCT<id: BIGINT, name: STRING, country: STRING, season: BIGINT>,
teams STRUCT<home: STRUCT<id: BIGINT, name: STRING>, away: STRUCT<id: BIGINT, name: STRING>>,
goals STRUCT<home: BIGINT, away: BIGINT>
"""

PLAYER_RECORD_DDL = """
player STRUCT<id: BIGINT, name: STRING, firstname: STRING, lastname: STRING,
              nationality: STRING, age: BIGINT>,
statistics ARRAY<STRUCT<
    team: STRUCT<id: BIGINT, name: STRING>,
    league: STRUCT<id: BIGINT, name: STRING, country: STRING, season: BIGINT>,
    games: STRUCT<position: STRING, rating: STRING, minutes: BIGINT>,
    goals: STRUCT<total: BIGINT, assists: BIGINT>,
    cards: STRUCT<yellow: BIGINT>>>
"""

STANDING_RECORD_DDL = """
league STRUCT<id: BIGINT, name: STRING, country: STRING, season: BIGINT,
    standings: ARRAY<ARRAY<STRUCT<
        rank: BIGINT, team: STRUCT<id: BIGINT, name: STRING>,
        points: BIGINT, goalsDiff: BIGINT, form: STRING,
        all: STRUCT<played: BIGINT, win: BIGINT, draw: BIGINT, lose: BIGINT>>>>>
"""

# Columns a landed file contributes through its folder names.
PARTITION_COLUMNS = ("season", "league_id", "ingestion_date")

RECORD_DDL = {
    "fixtures": FIXTURE_RECORD_DDL,
    "players": PLAYER_RECORD_DDL,
    "standings": STANDING_RECORD_DDL,
}

# Feed tables: one row per landed record, as they are kept in tabular form.
FEED_TABLES = {
    "fixtures": "fixture_feed",
    "players": "player_feed",
    "standings": "standing_feed",
}


def record_schema(entity: str) -> StructType:
    """The declared record schema of an entity's raw files."""
    return StructType.fromDDL(RECORD_DDL[entity])


def record_columns(entity: str) -> list[str]:
    return [f.name for f in record_schema(entity).fields]
