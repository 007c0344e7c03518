"""The warehouse's data checks and the quality gate that decides publishing.

Seven checks guard ``fct_matches`` and ``dim_teams``. Each check can be read
as its violating rows (for investigation) or counted (for the gate). The gate
counts all row-level checks of one table in a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, LongType, StringType, StructField, StructType,
)

from pitchlake.operators import quality

# Match status codes the match fact accepts; comparison is exact.
ACCEPTED_MATCH_STATUSES = ("AET", "FT", "PEN", "CANC", "ABD", "1H", "2H", "HT", "LIVE", "NS", "TBD")

# (table, check) in reporting order.
CHECKS = (
    ("fct_matches", "unique_fixture_id"),
    ("fct_matches", "not_null_fixture_id"),
    ("fct_matches", "not_null_total_goals"),
    ("fct_matches", "accepted_values_match_status"),
    ("fct_matches", "scores_non_negative"),
    ("dim_teams", "unique_team_id"),
    ("dim_teams", "not_null_team_id"),
)

# Checks of single match rows: what a row that fails looks like.
MATCH_RULES = {
    "not_null_fixture_id": "fixture_id is null",
    "not_null_total_goals": "total_goals is null",
    "accepted_values_match_status": f"match_status not in {ACCEPTED_MATCH_STATUSES}",
    "scores_non_negative": "home_score < 0 or away_score < 0",
}

GATE_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("check_name", StringType()),
    StructField("failures", LongType()),
    StructField("severity", StringType()),
    StructField("passed", BooleanType()),
    StructField("publish", BooleanType()),
])


def check_unique_keys(fct_matches: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Repeated non-null fixture ids of the match fact and team ids of the team dimension."""
    def one(df: DataFrame, table: str, col: str) -> DataFrame:
        return quality.duplicate_values(df, col).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).alias("value"), "occurrences",
        )
    return one(fct_matches, "fct_matches", "fixture_id").unionByName(
        one(dim_teams, "dim_teams", "team_id")
    )


def check_not_null_columns(fct_matches: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Rows with a null match id, total goals or team id, by row key."""
    parts = [
        ("fct_matches", "fixture_id", fct_matches, "fixture_key"),
        ("fct_matches", "total_goals", fct_matches, "fixture_key"),
        ("dim_teams", "team_id", dim_teams, "team_key"),
    ]
    out = None
    for table, col, df, key in parts:
        part = quality.null_rows(df, col).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(key).alias("row_key"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_match_status_values(fct_matches: DataFrame) -> DataFrame:
    """Status codes outside the accepted list, with counts; null passes."""
    return quality.values_outside(fct_matches, "match_status", ACCEPTED_MATCH_STATUSES)


def check_scores_non_negative(fct_matches: DataFrame) -> DataFrame:
    """Matches with a negative home or away score."""
    bad = (F.col("home_score") < 0) | (F.col("away_score") < 0)
    return quality.violations(fct_matches, bad).select(
        "fixture_key", "fixture_id", "home_score", "away_score"
    )


RELATIONSHIPS = (
    ("fct_matches", "league_key", "dim_leagues", "league_key"),
    ("fct_matches", "home_team_key", "dim_teams", "team_key"),
    ("fct_matches", "away_team_key", "dim_teams", "team_key"),
    ("fct_season_standing", "league_key", "dim_leagues", "league_key"),
    ("fct_season_standing", "team_key", "dim_teams", "team_key"),
    ("fct_player_season_stats", "player_key", "dim_players", "player_key"),
    ("fct_player_season_stats", "team_key", "dim_teams", "team_key"),
)


def check_fact_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fact key values with no dimension row, with the number of fact rows carrying each."""
    out = None
    for fact, col, dim, key in RELATIONSHIPS:
        part = quality.orphan_keys(tables[fact], col, tables[dim], key).select(
            F.lit(fact).alias("fact_table"), F.lit(col).alias("column_name"),
            "key_value", "orphan_rows",
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_failures(fct_matches: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Failure count of each of the seven checks as (table_name, check_name, failures).

    Row predicates of a table share one aggregation; uniqueness counts rows
    whose non-null value occurs more than once.
    """
    m = fct_matches.agg(*[F.count_if(F.expr(rule)).alias(name) for name, rule in MATCH_RULES.items()])
    t = dim_teams.agg(F.count_if(F.col("team_id").isNull()).alias("not_null_team_id"))

    def dup_rows(df: DataFrame, col: str, name: str) -> DataFrame:
        return quality.duplicate_values(df, col).agg(
            F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias(name)
        )

    row = (
        m.crossJoin(t)
        .crossJoin(dup_rows(fct_matches, "fixture_id", "unique_fixture_id"))
        .crossJoin(dup_rows(dim_teams, "team_id", "unique_team_id"))
    )
    stack = ", ".join(f"'{table}', '{name}', {name}" for table, name in CHECKS)
    return row.selectExpr(f"stack({len(CHECKS)}, {stack}) as (table_name, check_name, failures)")


def quality_gate(
    fct_matches: DataFrame,
    dim_teams: DataFrame,
    severities: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per check with failures, severity, passed and the publish verdict.

    Every check is an ``error`` unless ``severities`` lowers it to ``warn``.
    ``publish`` is false on every row when any error-level check fails. The
    cross joins above combine single-row aggregates only.
    """
    severities = dict(severities or {})
    unknown = set(severities) - {name for _, name in CHECKS}
    if unknown:
        raise ValueError(f"unknown checks: {sorted(unknown)}")
    sev = F.create_map(*[
        x for _, name in CHECKS for x in (F.lit(name), F.lit(severities.get(name, "error")))
    ])
    rows = check_failures(fct_matches, dim_teams).select(
        "table_name", "check_name", F.col("failures").cast("bigint").alias("failures"),
        sev[F.col("check_name")].alias("severity"),
        (F.col("failures") == 0).alias("passed"),
    )
    blocking = F.max(
        ((F.col("severity") == "error") & ~F.col("passed")).cast("int")
    ).over(Window.partitionBy())
    return rows.select("*", (F.coalesce(blocking, F.lit(0)) == 0).alias("publish"))


def gate_allows_publish(gate_rows: list) -> bool:
    """Read the verdict from collected gate rows (seven rows, bounded)."""
    return all(r["publish"] for r in gate_rows)
