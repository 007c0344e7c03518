"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from pitchlake.operators.graph import connected_components


def _expected(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {n: root(n) for n in nodes}


def test_chains_stars_loops_and_null_ends(spark):
    rng = random.Random(3)
    order = list(range(300))
    rng.shuffle(order)
    edges = list(zip(order[:200], order[1:200]))              # one long chain in random order
    edges += [(order[200], n) for n in order[201:260]]         # a star
    edges += [(order[270], order[270]), (order[271], None)]    # a loop and a missing end
    got = connected_components(
        spark.createDataFrame(edges, "src long, dst long"),
        spark.createDataFrame([(n,) for n in order], "id long"),
    ).collect()
    assert {r.id: r.component for r in got} == _expected(order, edges)


def test_groups_are_separate_graphs(spark):
    edges = spark.createDataFrame([("a", 1, 2), ("b", 2, 3)], "g string, src long, dst long")
    nodes = spark.createDataFrame([(g, n) for g in "ab" for n in (1, 2, 3)], "g string, id long")
    got = {(r.g, r.id): r.component for r in connected_components(edges, nodes, ["g"]).collect()}
    assert got == {("a", 1): 1, ("a", 2): 1, ("a", 3): 3, ("b", 1): 1, ("b", 2): 2, ("b", 3): 2}


def test_no_edges(spark):
    nodes = spark.createDataFrame([(5,), (5,), (6,)], "id long")
    edges = spark.createDataFrame([], "src long, dst long")
    assert sorted(map(tuple, connected_components(edges, nodes).collect())) == [(5, 5), (6, 6)]
