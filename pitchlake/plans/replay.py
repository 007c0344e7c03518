"""The match facts after replaying the daily refresh over every landing day.

A literal replay runs the whole refresh once per landing day, a thousand
jobs for three years. The result has a closed form, computed here in a few
shuffles.

Let run k happen at the end of landing day d_k and see the rows landed up
to then (V_k). Run 1 is a full refresh. Later runs read the rows dated on or
after a cutoff, the table's mark minus three days. The match facts and the
league dimension share their mark: the largest load date seen up to the
previous run, because the newest row always falls inside the last slice. The
team dimension's mark also counts standings. So each raw row takes part in
a contiguous range of runs: from the run of its landing day to the last run
whose cutoff is not after its load date. Late files may get no run at all.

Within run k, staging keeps one winner per fixture_id among the slice rows: the
first by load date, newest first, then by staging's tie rule. Cutoffs never go
back, so a row that comes before another in this order also stays in the slices
at least as long. From its first run on, a row therefore wins until one that
comes before it lands, and rows need not be repeated for each of their runs.
A fixture_key's final row is its winner in the last run that produced that
key. Its league key always exists, because the league dimension merges the
same slice. A team key exists once the team has entered the team
dimension: at the first run whose team slice has it in a winning fixture or
standing. Otherwise the key is '-1'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.keys import surrogate_key
from pitchlake.functions.time import utc_date
from pitchlake.operators.dedup import remaining_columns
from pitchlake.operators.merge import EMPTY_MARK
from pitchlake.plans.marts import FCT_MATCHES_COLUMNS, UNKNOWN_TEAM_KEY
from pitchlake.plans.staging import (
    STG_FIXTURES_COLUMNS, STG_STANDINGS_COLUMNS, fixture_rows, standing_rows,
)
from pitchlake.workspace import Scratch

LOOKBACK_DAYS = 3
_EVERYTHING = dt.date(1, 1, 1)


def run_calendar(
    spark: SparkSession, fixtures: DataFrame, players: DataFrame, standings: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """One row per run: k, day, the fixture-slice cutoff and the team-slice cutoff.

    Feeds carry ``landed_at`` and ``ingestion_date``; standings rows without
    any entry do not count for marks. The calendar has one row per landing
    day, so it is small and is collected to compute the running marks.
    """
    def landed(df: DataFrame) -> DataFrame:
        return df.select(utc_date(F.col("landed_at")).alias("day"))

    days = [r[0] for r in landed(fixtures).unionByName(landed(players)).unionByName(landed(standings))
            .distinct().orderBy("day").collect()]
    f_max = dict(fixtures.groupBy(utc_date(F.col("landed_at")).alias("day")).agg(F.max("ingestion_date")).collect())
    s_max = dict(standings.where(F.size(F.flatten(F.filter(
        F.coalesce(F.col("league.standings"), F.array()), lambda g: g.isNotNull()
    ))) > 0).groupBy(utc_date(F.col("landed_at")).alias("day")).agg(F.max("ingestion_date")).collect())
    rows = []
    seen_f = seen_s = None
    for k, day in enumerate(days, start=1):
        if k == 1:
            cut_f = cut_t = _EVERYTHING
        else:
            mark_f = seen_f or EMPTY_MARK
            mark_t = max(d for d in (seen_f, seen_s, EMPTY_MARK) if d is not None)
            cut_f = mark_f - dt.timedelta(days=lookback_days)
            cut_t = mark_t - dt.timedelta(days=lookback_days)
        rows.append((k, day, cut_f, cut_t))
        if day in f_max and f_max[day] is not None:
            seen_f = max(seen_f or f_max[day], f_max[day])
        if day in s_max and s_max[day] is not None:
            seen_s = max(seen_s or s_max[day], s_max[day])
    return spark.createDataFrame(rows, "k int, day date, cut_f date, cut_t date")


def _with_runs(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the run that first sees a row (``k_start``) and the last ones whose fixture and team slices hold it.

    ``rows`` carry ``landed_day`` and ``ingestion_date``; those that no run ever reads drop out.
    """
    start = calendar.select(F.col("day").alias("landed_day"), F.col("k").alias("k_start"))
    last = rows.select("ingestion_date").distinct().join(
        F.broadcast(calendar), F.col("cut_f") <= F.col("ingestion_date")
    ).groupBy("ingestion_date").agg(
        F.max("k").alias("k_end"), F.max(F.when(F.col("cut_t") <= F.col("ingestion_date"), F.col("k"))).alias("k_end_teams")
    )
    return rows.join(F.broadcast(start), "landed_day").join(F.broadcast(last), "ingestion_date").where("k_start <= k_end")


def latest_winners(rows: DataFrame, keys: list[str], ties: list[str]) -> DataFrame:
    """The rows that staging chooses in some run, with ``k``, the last such run; the first one is ``k_start``."""
    order = [F.col("ingestion_date").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties]]
    ahead = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.min("k_start").over(ahead)
    return rows.withColumn("_beaten", beaten).withColumn(
        "k", F.least("k_end", F.col("_beaten") - 1)
    ).where("k_start <= k").drop("_beaten", "k_end")


def _with_landed_day(raw: DataFrame) -> DataFrame:
    return raw.withColumn("landed_day", utc_date(F.col("landed_at")))


def _team_entry_runs(fixture_winners: DataFrame, standings: DataFrame, calendar: DataFrame) -> DataFrame:
    """First run at which each team id enters the team dimension."""
    entering = fixture_winners.where("k_start <= k_end_teams")
    f_teams = entering.select("k_start", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    s_ties = remaining_columns(STG_STANDINGS_COLUMNS, ["standing_key", "ingestion_date"])
    s_rows = _with_runs(standing_rows(_with_landed_day(standings), carry=("landed_day",)), calendar)
    s_rows = s_rows.withColumn("k_end", F.col("k_end_teams")).where("k_start <= k_end")
    s_teams = latest_winners(s_rows, ["league_id", "team_id"], s_ties).select("k_start", "team_id")
    teams = f_teams.unionByName(s_teams).where(F.col("team_id").isNotNull())
    return teams.groupBy("team_id").agg(F.min("k_start").alias("first_run"))


def replayed_matches(fixtures: DataFrame, players: DataFrame, standings: DataFrame) -> DataFrame:
    """fct_matches after the replay; the inputs are feed tables with ``landed_at``."""
    spark = fixtures.sparkSession
    scratch = Scratch(spark, "replay")
    calendar = run_calendar(spark, fixtures, players, standings)
    ties = remaining_columns(STG_FIXTURES_COLUMNS, ["fixture_key", "fixture_id", "ingestion_date"])
    rows = _with_runs(fixture_rows(_with_landed_day(fixtures), carry=("landed_day",)), calendar)
    same_key = Window.partitionBy("fixture_id", "league_id", "season").orderBy(F.col("k").desc())
    winners = scratch.keep(latest_winners(rows, ["fixture_id"], ties).select(
        "fixture_id", "league_id", "season", "home_team_id", "away_team_id", "home_score", "away_score",
        "match_status", "match_date", "ingestion_date", "k_start", "k_end_teams", "k",
        (F.row_number().over(same_key) == 1).alias("final"),
    ), "winners")
    final = winners.where("final").withColumn("fixture_key", surrogate_key("fixture_id", "league_id", "season"))
    # Written first, so that its size is known and a small table is not joined by shuffling the matches.
    team_runs = scratch.keep(_team_entry_runs(winners, standings, calendar), "teams")
    home = team_runs.select(F.col("team_id").alias("home_team_id"), F.col("first_run").alias("home_first"))
    away = team_runs.select(F.col("team_id").alias("away_team_id"), F.col("first_run").alias("away_first"))
    keyed = final.join(home, "home_team_id", "left").join(away, "away_team_id", "left")

    def team_key(id_col: str, first_col: str):
        return F.when(
            F.col(id_col).isNotNull() & (F.col(first_col) <= F.col("k")), surrogate_key(id_col)
        ).otherwise(F.lit(UNKNOWN_TEAM_KEY))

    out = keyed.select(
        "*",
        F.when(F.col("league_id").isNotNull() & F.col("season").isNotNull(),
               surrogate_key("league_id", "season")).alias("league_key"),
        team_key("home_team_id", "home_first").alias("home_team_key"),
        team_key("away_team_id", "away_first").alias("away_team_key"),
        (F.col("home_score") + F.col("away_score")).alias("total_goals"),
        F.col("ingestion_date").alias("last_loaded_at"),
    )
    return out.select(*FCT_MATCHES_COLUMNS)
