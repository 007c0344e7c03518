"""Team and match analyses on top of the star schema and the staged fixtures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.lookup import keys_of_either_side

PLAYED_STATUSES = ("FT", "AET", "PEN")


def is_played(status: Column, home: Column, away: Column) -> Column:
    """A match counts as played when finished (FT, AET, PEN) with both scores known."""
    return status.isin(*PLAYED_STATUSES) & home.isNotNull() & away.isNotNull()


def top_teams_by_goals(fct_matches: DataFrame, dim_teams: DataFrame, k: int = 10) -> DataFrame:
    """The k team names whose home matches saw the most goals (both sides' goals).

    Goals are summed per home team key first (map-side combined), so the join
    to the team dimension sees one row per team, not one per match.
    """
    per_key = fct_matches.groupBy("home_team_key").agg(F.sum("total_goals").alias("goals"))
    named = per_key.join(
        dim_teams.select("team_key", "team_name"), per_key.home_team_key == F.col("team_key")
    )
    by_name = named.groupBy("team_name").agg(F.sum("goals").alias("goals"))
    return by_name.orderBy(F.col("goals").desc_nulls_last(), F.col("team_name").asc_nulls_last()).limit(k)


def home_advantage(fct_matches: DataFrame, dim_teams: DataFrame, more_than: int = 10) -> DataFrame:
    """Per team name: home wins, away wins and their difference, best first.

    The "home OR away key" pairing becomes an equi-join on the exploded,
    de-duplicated key pair, pre-aggregated per team key before the join.
    """
    pairs = keys_of_either_side(fct_matches, ["home_team_key", "away_team_key"], "team_key")
    home_win = F.col("home_score") > F.col("away_score")
    away_win = F.col("away_score") > F.col("home_score")
    per_key = pairs.groupBy("team_key").agg(
        F.count_if((F.col("team_key") == F.col("home_team_key")) & home_win).alias("home_wins"),
        F.count_if((F.col("team_key") == F.col("away_team_key")) & away_win).alias("away_wins"),
        F.count("fixture_id").alias("matches"),
    )
    named = per_key.join(dim_teams.select("team_key", "team_name"), "team_key")
    by_name = named.groupBy("team_name").agg(
        F.sum("home_wins").alias("home_wins"),
        F.sum("away_wins").alias("away_wins"),
        F.sum("matches").alias("matches"),
    )
    return (
        by_name.where(F.col("matches") > more_than)
        .select(
            "team_name", "home_wins", "away_wins",
            (F.col("home_wins") - F.col("away_wins")).alias("home_advantage_score"),
        )
        .orderBy(F.col("home_advantage_score").desc(), F.col("team_name").asc_nulls_last())
    )


def team_match_results(stg_fixtures: DataFrame) -> DataFrame:
    """Two rows per match, one per side with a known team: goals for, against, result."""
    base = stg_fixtures.where(F.col("fixture_id").isNotNull())
    played = is_played(F.col("match_status"), F.col("home_score"), F.col("away_score"))
    sides = F.explode(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                 F.col("away_team_id").alias("opponent_id"),
                 F.col("home_score").alias("goals_for"), F.col("away_score").alias("goals_against")),
        F.struct(F.lit("away").alias("side"), F.col("away_team_id").alias("team_id"),
                 F.col("home_team_id").alias("opponent_id"),
                 F.col("away_score").alias("goals_for"), F.col("home_score").alias("goals_against")),
    ))
    rows = base.select(
        "fixture_id", "league_id", "season", "match_date", played.alias("_played"), sides.alias("s")
    ).where(F.col("s.team_id").isNotNull())
    result = (
        F.when(~F.col("_played"), F.lit(None).cast("string"))
        .when(F.col("s.goals_for") > F.col("s.goals_against"), F.lit("W"))
        .when(F.col("s.goals_for") == F.col("s.goals_against"), F.lit("D"))
        .otherwise(F.lit("L"))
    )
    return rows.select(
        "fixture_id", F.col("s.side").alias("side"), F.col("s.team_id").alias("team_id"),
        F.col("s.opponent_id").alias("opponent_id"), "league_id", "season", "match_date",
        F.col("s.goals_for").alias("goals_for"), F.col("s.goals_against").alias("goals_against"),
        result.alias("result"),
    )


def computed_league_table(team_results: DataFrame) -> DataFrame:
    """League table per league-season from played results, with distinct positions."""
    rows = team_results.where(
        F.col("result").isNotNull() & F.col("league_id").isNotNull() & F.col("season").isNotNull()
    )
    table = rows.groupBy("league_id", "season", "team_id").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "L").alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
    )
    table = table.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", 3 * F.col("wins") + F.col("draws")
    )
    w = Window.partitionBy("league_id", "season").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(),
        F.col("team_id").asc_nulls_last(),
    )
    return table.withColumn("position", F.row_number().over(w))


def standings_reconciliation(stg_standings: DataFrame, league_table: DataFrame) -> DataFrame:
    """Feed standings next to the table computed from results; flags disagreement."""
    feed = stg_standings.where(
        F.col("league_id").isNotNull() & F.col("season").isNotNull() & F.col("team_id").isNotNull()
    ).select(
        "league_id", "season", "team_id", F.col("played").alias("feed_played"),
        F.col("points").alias("feed_points"), F.col("goal_diff").alias("feed_goal_diff"),
    )
    computed = league_table.select(
        "league_id", "season", "team_id", F.col("played").alias("computed_played"),
        F.col("points").alias("computed_points"), F.col("goal_diff").alias("computed_goal_diff"),
    )
    joined = feed.join(computed, ["league_id", "season", "team_id"], "left").fillna(
        0, ["computed_played", "computed_points", "computed_goal_diff"]
    )
    agrees = F.coalesce(
        (F.col("feed_played") == F.col("computed_played"))
        & (F.col("feed_points") == F.col("computed_points"))
        & (F.col("feed_goal_diff") == F.col("computed_goal_diff")),
        F.lit(False),
    )
    return joined.select(
        "league_id", "season", "team_id", "feed_played", "computed_played", "feed_points",
        "computed_points", "feed_goal_diff", "computed_goal_diff", agrees.alias("agrees"),
    )


def league_season_summary(stg_fixtures: DataFrame) -> DataFrame:
    """Per league-season: matches, played, postponed, goals, home win share, date range."""
    played = is_played(F.col("match_status"), F.col("home_score"), F.col("away_score"))
    rows = stg_fixtures.where(F.col("league_id").isNotNull() & F.col("season").isNotNull())
    agg = rows.groupBy("league_id", "season").agg(
        F.count("*").alias("matches"),
        F.count_if(played).alias("played"),
        F.count_if(F.col("match_status") == "PST").alias("postponed"),
        F.coalesce(
            F.sum(F.when(played, F.col("home_score") + F.col("away_score"))), F.lit(0)
        ).cast("bigint").alias("goals"),
        F.count_if(played & (F.col("home_score") > F.col("away_score"))).alias("_home_wins"),
        F.min("match_date").alias("first_match"),
        F.max("match_date").alias("last_match"),
    )
    return agg.select(
        "league_id", "season", "matches", "played", "postponed", "goals",
        F.when(F.col("played") > 0, F.col("goals") / F.col("played")).alias("avg_goals"),
        F.when(F.col("played") > 0, F.col("_home_wins") / F.col("played")).alias("home_win_share"),
        "first_match", "last_match",
    )


def venue_usage(stg_fixtures: DataFrame, dim_venues: DataFrame) -> DataFrame:
    """Per venue: matches hosted, distinct home teams, first and last match, current name."""
    agg = (
        stg_fixtures.where(F.col("venue_id").isNotNull())
        .groupBy("venue_id")
        .agg(
            F.count("*").alias("matches"),
            F.count_distinct("home_team_id").alias("home_teams"),
            F.min("match_date").alias("first_match"),
            F.max("match_date").alias("last_match"),
        )
    )
    names = dim_venues.select("venue_id", "venue_name", "venue_city")
    return agg.join(names, "venue_id", "left").select(
        "venue_id", "venue_name", "venue_city", "matches", "home_teams", "first_match", "last_match"
    )


def head_to_head_records(stg_fixtures: DataFrame) -> DataFrame:
    """Per unordered pair of teams that met in played matches: record and goals."""
    played = is_played(F.col("match_status"), F.col("home_score"), F.col("away_score"))
    rows = stg_fixtures.where(
        played & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & (F.col("home_team_id") != F.col("away_team_id"))
    )
    home_is_a = F.col("home_team_id") < F.col("away_team_id")
    a_goals = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    oriented = rows.select(
        F.least("home_team_id", "away_team_id").alias("team_a"),
        F.greatest("home_team_id", "away_team_id").alias("team_b"),
        a_goals.alias("a"), b_goals.alias("b"),
    )
    return oriented.groupBy("team_a", "team_b").agg(
        F.count("*").alias("meetings"),
        F.count_if(F.col("a") > F.col("b")).alias("team_a_wins"),
        F.count_if(F.col("b") > F.col("a")).alias("team_b_wins"),
        F.count_if(F.col("a") == F.col("b")).alias("draws"),
        F.sum("a").alias("team_a_goals"),
        F.sum("b").alias("team_b_goals"),
    )


def _team_season_order() -> Window:
    """Matches of a team in time order; a match against itself lists home first."""
    return Window.partitionBy("league_id", "season", "team_id").orderBy(
        "match_date", "fixture_id", F.col("side").desc()
    )


def _played_results(team_results: DataFrame) -> DataFrame:
    return team_results.where(
        F.col("result").isNotNull() & F.col("league_id").isNotNull()
        & F.col("season").isNotNull() & F.col("match_date").isNotNull()
    )


def points_progression(team_results: DataFrame) -> DataFrame:
    """Running points and goal difference of each team through its league-season."""
    rows = _played_results(team_results)
    w = _team_season_order()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = F.when(F.col("result") == "W", 3).when(F.col("result") == "D", 1).otherwise(0)
    rows = rows.withColumn("points", points.cast("int"))
    return rows.select(
        "league_id", "season", "team_id",
        F.row_number().over(w).alias("matchday"),
        "fixture_id", "points",
        F.sum(F.col("points").cast("bigint")).over(running).alias("cumulative_points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).over(running).alias("cumulative_goal_diff"),
    )


def longest_unbeaten_runs(team_results: DataFrame) -> DataFrame:
    """Longest and current unbeaten run and longest winning run per team and league-season.

    Runs are gaps-and-islands: a run id is the count of breaking results so
    far, so run lengths are plain group counts, no per-team Python.
    """
    rows = _played_results(team_results)
    w = _team_season_order()
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbeaten = F.col("result").isin("W", "D")
    won = F.col("result") == "W"
    rows = rows.select(
        "league_id", "season", "team_id", "result",
        F.row_number().over(w).alias("_n"),
        F.sum((~unbeaten).cast("int")).over(upto).alias("_loss_run"),
        F.sum((~won).cast("int")).over(upto).alias("_win_run"),
    )
    keys = ["league_id", "season", "team_id"]
    unbeaten_runs = (
        rows.where(unbeaten).groupBy(*keys, "_loss_run")
        .agg(F.count("*").alias("len"), F.max("_n").alias("end"))
    )
    winning_runs = rows.where(won).groupBy(*keys, "_win_run").agg(F.count("*").alias("len"))
    totals = rows.groupBy(*keys).agg(F.count("*").alias("played"))
    best_unbeaten = unbeaten_runs.groupBy(*keys).agg(
        F.max("len").alias("longest_unbeaten"),
        F.max(F.struct("end", "len")).alias("_last"),
    )
    best_winning = winning_runs.groupBy(*keys).agg(F.max("len").alias("longest_winning"))
    out = totals.join(best_unbeaten, keys, "left").join(best_winning, keys, "left")
    current = F.when(F.col("_last.end") == F.col("played"), F.col("_last.len")).otherwise(0)
    return out.select(
        *keys, "played",
        F.coalesce(F.col("longest_unbeaten"), F.lit(0)).cast("int").alias("longest_unbeaten"),
        F.coalesce(current, F.lit(0)).cast("int").alias("current_unbeaten"),
        F.coalesce(F.col("longest_winning"), F.lit(0)).cast("int").alias("longest_winning"),
    )


def form_reconciliation(stg_standings: DataFrame, team_results: DataFrame) -> DataFrame:
    """Feed form strings next to the last five results before the load date.

    Each standing takes its team's results in the same league-season dated
    before its load date. The candidate results are joined on the
    (league, season, team) key and the five latest kept with a top-k window,
    so no team's whole history is collected in one place.
    """
    standings = stg_standings.where(
        F.col("league_id").isNotNull() & F.col("season").isNotNull() & F.col("team_id").isNotNull()
    ).select("league_id", "season", "team_id", F.col("form").alias("feed_form"), "ingestion_date")
    results = team_results.where(
        F.col("result").isNotNull() & F.col("match_date").isNotNull()
        & F.col("league_id").isNotNull() & F.col("season").isNotNull()
    ).select("league_id", "season", "team_id", "match_date", "fixture_id", "side", "result")
    keys = ["league_id", "season", "team_id"]
    s = standings.alias("s")
    r = results.alias("r")
    cond = [F.col(f"s.{k}") == F.col(f"r.{k}") for k in keys] + [
        F.col("r.match_date") < F.col("s.ingestion_date").cast("timestamp_ntz")
    ]
    cand = s.join(r, cond).select(
        *[F.col(f"s.{k}").alias(k) for k in keys], F.col("s.ingestion_date").alias("ingestion_date"),
        "r.match_date", "r.fixture_id", "r.side", "r.result",
    )
    w = Window.partitionBy(*keys, "ingestion_date").orderBy(
        F.col("match_date").desc(), F.col("fixture_id").desc(), F.col("side").asc()
    )
    last5 = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 5)
    form = last5.groupBy(*keys, "ingestion_date").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("_rn", "result"))), lambda x: x["result"]),
            "",
        ).alias("computed_form")
    )
    out = standings.join(form, keys + ["ingestion_date"], "left")
    return out.select(
        *keys, "feed_form", "computed_form",
        F.col("feed_form").eqNullSafe(F.col("computed_form")).alias("agrees"),
    )
