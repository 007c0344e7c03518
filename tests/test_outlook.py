"""Season forecasts against a small season worked out in full."""

from __future__ import annotations

import datetime as dt
import math
import time
from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pitchlake.plans import analyses, outlook

PLAYED = [(1, 2, 2, 0), (2, 3, 1, 1), (3, 1, 0, 1), (1, 3, 3, 2), (2, 1, 2, 1)]
OPEN = [(3, 2, "NS"), (4, 1, "PST"), (2, 4, "TBD")]
COLUMNS = (
    "fixture_id long, league_id long, season long, match_date timestamp_ntz, home_team_id long, away_team_id long, "
    "home_score long, away_score long, match_status string"
)


def season(spark, extra=()):
    day = dt.datetime(2024, 5, 1)
    rows = [(k, 39, 2024, day, h, a, x, y, "FT") for k, (h, a, x, y) in enumerate(PLAYED)]
    rows += [(100 + k, 39, 2024, day, h, a, None, None, status) for k, (h, a, status) in enumerate(OPEN)]
    fixtures = spark.createDataFrame([*rows, *extra], COLUMNS)
    return outlook.season_outlook(fixtures, analyses.team_match_results(fixtures))


def worked_out():
    """Expected points and title chances over all scores of the three open matches up to ten goals."""
    mean = lambda values: sum(values) / len(values)
    scored, conceded = defaultdict(list), defaultdict(list)
    table = {team: [0, 0, 0] for team in (1, 2, 3, 4)}

    def play(table, home, away, x, y):
        for team, own, other in ((home, x, y), (away, y, x)):
            table[team][0] += 3 * (own > other) + (own == other)
            table[team][1] += own - other
            table[team][2] += own

    for home, away, x, y in PLAYED:
        play(table, home, away, x, y)
        for key in ((home, "home"), (None, "home")):
            scored[key].append(x)
            conceded[key].append(y)
        for key in ((away, "away"), (None, "away")):
            scored[key].append(y)
            conceded[key].append(x)
    known = lambda goals, team, side: mean(goals.get((team, side)) or goals[None, side])
    odds = []
    for home, away, _ in OPEN:
        rates = [(known(scored, home, "home") + known(conceded, away, "away")) / 2,
                 (known(scored, away, "away") + known(conceded, home, "home")) / 2]
        pmf = [[math.exp(-r) * r**k / math.factorial(k) for k in range(11)] for r in rates]
        # Only who wins, the difference and the goals matter, and unlikely scores hardly do.
        odds.append([(x, y, p * q) for (x, p), (y, q) in product(*map(enumerate, pmf)) if p * q > 1e-4])
    points, titles = defaultdict(float), defaultdict(float)
    for scores in product(*odds):
        final = {team: list(values) for team, values in table.items()}
        chance = 1.0
        for (home, away, _), (x, y, p) in zip(OPEN, scores):
            play(final, home, away, x, y)
            chance *= p
        for team in final:
            points[team] += chance * final[team][0]
        titles[max(final, key=lambda t: (*final[t], -t))] += chance
    return points, titles


def test_small_season(spark):
    points, titles = worked_out()
    found = {r.team_id: r for r in season(spark).collect()}
    assert {t: (r.points, r.open_matches) for t, r in found.items()} == {1: (9, 1), 2: (4, 2), 3: (1, 1), 4: (0, 2)}
    for team, row in found.items():
        assert row.expected_points == pytest.approx(points[team], rel=0.01)
        assert row.title_chance == pytest.approx(titles[team], abs=0.03)
    assert sum(r.title_chance for r in found.values()) == pytest.approx(1)


def test_odd_matches_and_seasons(spark):
    day = dt.datetime(2024, 5, 1)
    extra = [
        (200, 39, 2024, day, 1, 1, None, None, "NS"), (201, 39, 2024, day, None, 2, None, None, "NS"),
        (None, 39, 2024, day, 1, 2, None, None, "NS"), (202, None, 2024, day, 1, 2, None, None, "NS"),
        (203, 40, 2024, day, 5, 6, None, None, "NS"),  # nothing played yet
        (204, 41, 2024, day, 7, None, 1, 0, "FT"),     # no away team has played
        (205, 42, 2024, day, 8, 9, 0, 0, "FT"),        # nothing left to play: the smaller id is first
    ]
    rows = season(spark, extra).collect()
    assert sorted((r.league_id, r.team_id, r.open_matches) for r in rows) == [
        (39, 1, 1), (39, 2, 2), (39, 3, 1), (39, 4, 2), (42, 8, 0), (42, 9, 0)]
    assert {r.team_id: (r.expected_points, r.title_chance) for r in rows if r.league_id == 42} == {8: (1, 1), 9: (1, 0)}


def test_goalless_sides_and_high_rates():
    home, away = outlook.expected_match_points(np.array([0.0, 0.0, 30.0]), np.array([0.0, 2.0, 30.0]))
    assert home[:2] == pytest.approx([1, math.exp(-2)]) and away[1] == pytest.approx(3 - 2 * math.exp(-2))
    assert home[2] == pytest.approx(away[2]) and 1.4 < home[2] < 1.5


@pytest.mark.parametrize("matches", [1, 3, outlook.MANY_MATCHES + 1])
@pytest.mark.parametrize("rates", [(1.5, 0.8), (0.0, 2.0), (outlook.HIGHEST_TABLED_RATE + 2.0, 11.0)])
def test_draws_have_the_distribution_of_single_matches(rates, matches):
    draws = 20_000
    found = outlook.drawn_gains(np.random.default_rng(5), *rates, matches, draws)
    rng = np.random.default_rng(6)
    singly = sum(outlook._gains(rng.poisson(rates[0], draws), rng.poisson(rates[1], draws)) for _ in range(matches))
    assert found.shape == (2, draws)
    for side in (0, 1):
        both = np.sort(np.concatenate([found[side], singly[side]]))
        shares = [np.searchsorted(np.sort(x), both, side="right") / draws for x in (found[side], singly[side])]
        assert np.abs(shares[0] - shares[1]).max() < 0.025
    # What one side gains depends on the other's score in the same draw.
    assert np.mean(found[0] > found[1]) == pytest.approx(np.mean(singly[0] > singly[1]), abs=0.025)


def test_many_matches_of_one_pair_take_no_longer():
    pairs = pd.DataFrame({"home_team_id": [1], "away_team_id": [2], "home_rate": [1.0], "away_rate": [1.0], "matches": [300_000]})
    start = time.process_time()
    votes = outlook._votes((39, 2024, 1), pairs, pd.DataFrame({"team_id": [1, 2], "now": [0, 0]})).votes
    assert time.process_time() - start < 10  # drawn one by one, they take over a minute
    assert votes.sum() == outlook.DRAWS_OF_A_TASK and votes[0] / votes.sum() == pytest.approx(0.5, abs=0.06)
