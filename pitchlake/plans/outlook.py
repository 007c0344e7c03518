"""How a league-season may end: its open matches played out from Poisson goal rates.

Expected points are exact sums over the scores of each open match. The chance of
the title depends on all matches of a season at once, so it comes from joint
draws: every open match is drawn thousands of times, and the first team of each
draw's final table gets one vote. The draws of a season are shared out among
tasks and stay in them; only matches go in and votes come out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.plans.analyses import computed_league_table

OPEN_STATUSES = ("NS", "TBD", "PST")
DRAWS_OF_A_TASK, TASKS_OF_A_SEASON = 2048, 4  # with 8,192 draws a chance has a standard error of 0.0055 at most

# Points, goal difference and goals in one number, which adds up and sorts like the three of them.
_POINT = 1 << 42
_GOAL_DIFFERENCE = 1 << 20
HIGHEST_TABLED_RATE = 10  # tables of all scores are small up to here
MANY_MATCHES = 100
_SEASON = ["league_id", "season"]
_TEAM = [*_SEASON, "team_id"]


def _means() -> list[Column]:
    return [F.avg("goals_for").alias("scored"), F.avg("goals_against").alias("conceded")]


def _usual_goals(team_results: DataFrame) -> DataFrame:
    """Mean goals over all teams, at home and away, of every league-season with played matches of both sides."""
    played = team_results.where("result is not null and league_id is not null and season is not null")
    return played.groupBy(*_SEASON).pivot("side", ["home", "away"]).agg(*_means()).where(
        "home_scored is not null and away_scored is not null"
    )


def open_matches(stg_fixtures: DataFrame, team_results: DataFrame) -> DataFrame:
    """Matches still to be played, with the goals that either side may expect.

    A side's rate is the mean of what it scores there and what its opponent lets in
    there, in this league-season. A team without such matches takes the mean over
    all teams. Seasons without played matches of both sides are left out.
    """
    teams = team_results.where("result is not null").groupBy(*_TEAM, "side").agg(*_means())
    games = stg_fixtures.where(
        F.col("match_status").isin(*OPEN_STATUSES) & F.col("fixture_id").isNotNull() & (F.col("home_team_id") != F.col("away_team_id"))
    ).select("fixture_id", *_SEASON, "home_team_id", "away_team_id").join(_usual_goals(team_results), _SEASON)
    for side in ("home", "away"):
        own = teams.where(F.col("side") == side).select(
            *_SEASON, F.col("team_id").alias(f"{side}_team_id"), F.col("scored").alias(f"{side}_for"), F.col("conceded").alias(f"{side}_against")
        )
        games = games.join(own, [*_SEASON, f"{side}_team_id"], "left")

    def rate(scorer: str, other: str) -> Column:
        scored = F.coalesce(f"{scorer}_for", f"{scorer}_scored")
        return F.greatest((scored + F.coalesce(f"{other}_against", f"{other}_conceded")) / 2, F.lit(0.0))

    return games.select(
        "fixture_id", *_SEASON, "home_team_id", "away_team_id",
        rate("home", "away").alias("home_rate"), rate("away", "home").alias("away_rate"),
    )


def expected_match_points(home_rate: np.ndarray, away_rate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points that each side may expect of a match with independent Poisson goals."""
    most = max(home_rate.max(initial=0), away_rate.max(initial=0))
    home_wins, away_wins, draws, home_below, away_below = np.zeros((5, len(home_rate)))
    log_factorial = 0.0
    with np.errstate(divide="ignore"):
        logs = np.log(home_rate), np.log(away_rate)
    for goals in range(int(most + 12 * most**0.5) + 20):
        log_factorial += np.log(max(goals, 1))
        home, away = (
            np.exp((goals * log if goals else 0) - rate - log_factorial) for log, rate in zip(logs, (home_rate, away_rate))
        )
        home_wins += home * away_below
        away_wins += away * home_below
        draws += home * away
        home_below += home
        away_below += away
    return 3 * home_wins + draws, 3 * away_wins + draws


def _expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for games in batches:
        points = expected_match_points(games.home_rate.to_numpy(), games.away_rate.to_numpy())
        for side, expected in zip(("home", "away"), points):
            yield pd.DataFrame({
                "league_id": games.league_id, "season": games.season, "team_id": games[f"{side}_team_id"], "expected": expected,
            })


def _gains(home: np.ndarray, away: np.ndarray) -> np.ndarray:
    """What scores add to the totals of the home side and of the away side."""
    return np.stack([
        (3 * (own > other) + (own == other)) * _POINT + (own - other) * _GOAL_DIFFERENCE + own
        for own, other in ((home, away), (away, home))
    ])


@lru_cache
def _scores(most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All scores with fewer than ``most`` goals a side, few goals first: home goals, away goals, gains; and factorials."""
    home, away = np.divmod(np.arange(most * most), most)
    order = np.argsort(home + away, kind="stable")
    return home[order], away[order], _gains(home[order], away[order]), np.maximum(np.arange(most), 1.0).cumprod()


def drawn_gains(rng: np.random.Generator, home_rate: float, away_rate: float, matches: int, draws: int) -> np.ndarray:
    """What the matches of a pair at one ground add to the totals of both sides, in each draw.

    For one match, the number of draws that each score gets is drawn, and the scores
    are then dealt to the draws in random order. For many matches, each draw gets the
    number of matches that end with each score. Both have the same distribution as
    goals drawn match by match, which takes several times as long.
    """
    highest = max(home_rate, away_rate)
    if highest > HIGHEST_TABLED_RATE:
        return sum(_gains(rng.poisson(home_rate, draws), rng.poisson(away_rate, draws)) for _ in range(matches))
    most = int(highest + 8 * highest**0.5) + 8  # more goals have a chance below 1e-12
    home, away, gains, factorials = _scores(most)
    goals = np.arange(most)
    chances = (home_rate**goals / factorials)[home] * (away_rate**goals / factorials)[away]
    chances /= chances.sum()
    if matches > MANY_MATCHES:
        return gains @ rng.multinomial(matches, chances, size=draws).T
    total = np.zeros((2, draws), dtype=np.int64)
    for _ in range(matches):
        dealt = np.repeat(np.arange(len(chances)), rng.multinomial(draws, chances))
        rng.shuffle(dealt)
        total += gains.take(dealt, axis=1)
    return total


def _votes(key: tuple[int, int, int], pairs: pd.DataFrame, teams: pd.DataFrame) -> pd.DataFrame:
    """How many of a task's draws each team of a season finishes first in.

    The key seeds the draws, so a task that runs again gives the same ones.
    """
    teams = teams.sort_values("team_id")  # of equal teams, the first one wins
    place = {team: k for k, team in enumerate(teams.team_id)}
    totals = np.repeat(teams.now.to_numpy()[:, None], DRAWS_OF_A_TASK, axis=1)
    rng = np.random.default_rng([int(part) % (1 << 63) for part in key])
    for pair in pairs.sort_values(["home_team_id", "away_team_id"]).itertuples():
        gains = drawn_gains(rng, pair.home_rate, pair.away_rate, pair.matches, DRAWS_OF_A_TASK)
        totals[place[pair.home_team_id]] += gains[0]
        totals[place[pair.away_team_id]] += gains[1]
    votes = np.bincount(totals.argmax(axis=0), minlength=len(teams))
    return pd.DataFrame({"league_id": key[0], "season": key[1], "team_id": teams.team_id.to_numpy(), "votes": votes})


def season_outlook(stg_fixtures: DataFrame, team_results: DataFrame) -> DataFrame:
    """Points now and expected at the end, and the chance to finish first, per team of a league-season.

    Final tables are ordered by points, goal difference, goals and the smaller id.
    """
    ids = "league_id long, season long, team_id long"
    matches = open_matches(stg_fixtures, team_results)
    sides = F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    ahead = matches.select(*_SEASON, sides).groupBy(*_TEAM).agg(F.count("*").alias("open_matches"))
    gained = matches.mapInPandas(_expected, f"{ids}, expected double").groupBy(*_TEAM).agg(F.sum("expected").alias("expected"))
    table = computed_league_table(team_results).join(_usual_goals(team_results), _SEASON, "left_semi")
    teams = table.select(*_TEAM, "points", "goal_diff", "goals_for").join(ahead.join(gained, _TEAM), _TEAM, "full").fillna(0)
    now = F.col("points") * _POINT + F.col("goal_diff") * _GOAL_DIFFERENCE + F.col("goals_for")
    task = F.explode(F.sequence(F.lit(1), F.lit(TASKS_OF_A_SEASON))).alias("task")
    # All matches of one pair at one ground have the same rates: a row for each pair is enough.
    pairs = matches.groupBy(*_SEASON, "home_team_id", "away_team_id").agg(
        F.first("home_rate").alias("home_rate"), F.first("away_rate").alias("away_rate"), F.count("*").alias("matches")
    )
    # A few bytes make much work here. With a number of partitions given, Spark doesn't merge them by size.
    partitions = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = [
        rows.repartition(partitions, *_SEASON, "task").groupBy(*_SEASON, "task")
        for rows in (pairs.select("*", task), teams.select(*_TEAM, now.alias("now"), task))
    ]
    titles = dealt[0].cogroup(dealt[1]).applyInPandas(_votes, f"{ids}, votes long").groupBy(*_TEAM).agg(
        (F.sum("votes") / (DRAWS_OF_A_TASK * TASKS_OF_A_SEASON)).alias("title_chance")
    )
    return teams.join(titles, _TEAM).select(
        *_TEAM, "points", "open_matches", (F.col("points") + F.col("expected")).alias("expected_points"), "title_chance"
    )
