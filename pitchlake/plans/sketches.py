"""Approximate monitoring of the feeds: distinct players, goal quantiles, busiest teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ITEMS = 10_000  # counters of the frequent-items sketch
SUMMARY_BITS = 14  # a distinct count is off by about 0.8 percent


def approx_distinct_players_by_league(raw_players: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per (league_id, season) of the path."""
    rows = raw_players.where(F.col("player.id").isNotNull())
    return rows.groupBy("league_id", "season").agg(
        F.approx_count_distinct("player.id", rsd).alias("players_estimate"),
        F.count("*").alias("rows"),
    )


def approx_total_goals_quantiles(
    fct_matches: DataFrame, dim_leagues: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of total goals per league.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with
    accuracy 10,000 the rank error is at most n/10,000.
    """
    goals = fct_matches.where(F.col("total_goals").isNotNull()).select("league_key", "total_goals")
    leagues = dim_leagues.select("league_key", "league_id")
    joined = goals.join(leagues, "league_key")
    q = F.percentile_approx("total_goals", [0.5, 0.9], accuracy)
    return joined.groupBy("league_id").agg(F.count("*").alias("matches"), q.alias("_q")).select(
        "league_id", "matches", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_busiest_teams(raw_fixtures: DataFrame, support: float = 0.01) -> DataFrame:
    """Teams in at least ``support`` of all raw fixture rows (home or away), in one pass.

    The frequent-items sketch overstates a team by less than a thousandth of
    the rows, and never understates it.
    """
    most = int(2 / support)  # each row names two teams
    sides = raw_fixtures.select(F.explode(F.array("teams.home.id", "teams.away.id")).alias("team_id"))
    top = sides.agg(
        F.expr(f"approx_top_k(team_id, {most + 1}, {SKETCH_ITEMS})").alias("top"), (F.count("*") / 2).alias("rows")
    )
    return top.select("rows", F.inline("top")).where(
        F.col("item").isNotNull() & (F.col("count") >= support * F.col("rows"))
    ).select(F.col("item").alias("team_id"), F.col("count").alias("appearances_estimate"))


def add_player_summaries(raw_players: DataFrame, path: str) -> None:
    """Add one summary of the players seen per league and load date to the table at ``path``.

    Only the given records are read. Later ones for the same day, also repeated
    ones, simply add another summary: a player who is in several counts once.
    """
    rows = raw_players.where(F.col("player.id").isNotNull())
    rows.groupBy("league_id", "ingestion_date").agg(
        F.hll_sketch_agg("player.id", F.lit(SUMMARY_BITS)).alias("players")
    ).write.mode("append").parquet(path)


def rolling_player_counts(summaries: DataFrame, windows: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """Players seen in the days up to every month's end, per league and over all (null ``league_id``).

    Every load date is assigned to the windows that hold it, at most one month's end
    per month of the longest window, so this is one aggregation without a join.
    """
    day, last = F.col("ingestion_date"), summaries.agg(F.last_day(F.max("ingestion_date"))).first()[0]
    months = F.sequence(F.lit(0), F.lit(max(windows) // 28 + 1))
    placed = (
        summaries.withColumn("window_days", F.explode(F.array(*map(F.lit, windows))))
        .withColumn("as_of", F.explode(F.transform(months, lambda k: F.last_day(F.add_months(F.trunc(day, "month"), k)))))
        .where((F.datediff("as_of", day) < F.col("window_days")) & (F.col("as_of") <= F.lit(last)))
        .withColumn("league_id", F.explode(F.array("league_id", F.lit(None))))
    )
    return placed.groupBy("league_id", "as_of", "window_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players_estimate"),
        F.count_distinct("ingestion_date").alias("load_days"),
    )
