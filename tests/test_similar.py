"""Nearest neighbours and similar players against a plain search over all pairs."""

from __future__ import annotations

import numpy as np

from pitchlake.jobs import reports, warehouse
from pitchlake.operators.nearest import nearest_points
from pitchlake.plans.players import similar_players


def test_nearest_points_equal_a_plain_search(spark):
    rng = np.random.default_rng(5)
    points = np.round(rng.gamma(1.0, 1.0, (600, 3)), 2)
    points[:, 2][rng.random(600) < 0.6] = 0.0
    spaces = np.where(np.arange(600) < 597, "a", "b")
    rows = [(i, spaces[i].item(), points[i].tolist()) for i in range(600)]
    got = nearest_points(spark.createDataFrame(rows, "id long, space string, point array<double>"), 4, per_cell=20)
    found = {r.id: [n.distance for n in r.near] for r in got.collect()}
    for i in range(600):
        same = (spaces == spaces[i]) & (np.arange(600) != i)
        want = np.sort(np.linalg.norm(points[same] - points[i], axis=1))[:4]
        assert np.allclose(found[i], want)


def exact(rows):
    """Per player the sorted distances to all others of the position, worked out pair by pair."""
    out = {}
    for position in {r.position for r in rows}:
        here = [r for r in rows if r.position == position]
        table = np.array([[90 * (v or 0) / r.minutes_played for v in (r.goals, r.assists, r.yellow_cards)] + [r.rating] for r in here])
        spread = table.std(axis=0)
        table = np.where(spread > 1e-12, table / np.where(spread > 1e-12, spread, 1), 0)
        for r, own in zip(here, table):
            out[r.player_id] = {o.player_id: d for o, d in zip(here, np.linalg.norm(table - own, axis=1)) if o is not r}
    return out


def check(result, players):
    want = exact(players.where("player_id is not null and position is not null and rating is not null and minutes_played >= 900").collect())
    got = {}
    for r in sorted(result.collect(), key=lambda r: (r.player_id, r.rank)):
        got.setdefault(r.player_id, []).append(r)
    assert set(got) == {p for p, others in want.items() if others}
    for player, found in got.items():
        others = want[player]
        assert [r.rank for r in found] == list(range(1, min(5, len(others)) + 1))
        assert len({r.similar_player_id for r in found}) == len(found)
        assert np.allclose([r.distance for r in found], [others[r.similar_player_id] for r in found])
        assert np.allclose([r.distance for r in found], sorted(others.values())[:len(found)])


def test_similar_players_with_many_equal_ones(spark):
    columns = "player_id long, position string, goals long, assists long, yellow_cards long, rating double, minutes_played long"
    rows = [(i, "M", i % 3, None, 1, 6.5, 900) for i in range(30)]
    rows += [(100, "G", 0, 0, 0, 7.0, 2000), (101, "G", 1, 0, 0, 7.0, 2000), (102, "D", 1, 1, 1, 7.0, 1000)]
    rows += [(None, "M", 1, 1, 1, 7.0, 1000), (103, None, 1, 1, 1, 7.0, 1000), (104, "M", 1, 1, 1, 7.0, 899), (105, "M", 1, 1, 1, None, 950)]
    players = spark.createDataFrame(rows, columns)
    check(similar_players(players), players)


def test_similar_players_of_the_feed(spark, medium_dir):
    check(reports.similar_players(spark, medium_dir), warehouse.dim_players(spark, medium_dir))
