"""The nearest other points of every point, exactly, without comparing all pairs.

Space is cut into cells that hold about equally many points. A point is first
compared with its own cell. Its k-th neighbour there bounds the search, so it
then visits only the other cells within that distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.workspace import Scratch

# The cells are cut along a sample of at most about this many points.
SAMPLE_POINTS = 100_000
POINTS_PER_CELL = 1_000
_FOUND = "id long, near array<struct<distance: double, id: long>>"


def _cut(points: np.ndarray, per_cell: int, first: int = 0):
    """A tree of (axis, value, left, right) with numbered cells as leaves, and the next free number."""
    axis = int(np.argmax(np.ptp(points, axis=0)))
    values = np.sort(points[:, axis])
    below = values[values < values[-1]]
    if len(points) <= per_cell or not len(below):
        return first, first + 1
    value = min(values[len(values) // 2], below[-1])
    left, free = _cut(points[points[:, axis] <= value], per_cell, first)
    right, free = _cut(points[points[:, axis] > value], per_cell, free)
    return (axis, float(value), left, right), free


def _cells_within(tree, points: np.ndarray, radius: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with those ``rows`` of ``points`` that lie in it or within their radius of it."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    axis, value, left, right = tree
    at, reach = points[rows, axis], radius[rows]
    yield from _cells_within(left, points, radius, rows[at - reach <= value])
    yield from _cells_within(right, points, radius, rows[at + reach > value])


def _nearest(asking: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    ids, there = points["id"].to_numpy(), np.stack(points["point"].to_numpy())
    near = []
    for start in range(0, len(asking), 256):
        part = asking.iloc[start:start + 256]
        gaps = np.stack(part["point"].to_numpy())[:, None, :] - there
        distance = np.sqrt((gaps ** 2).sum(axis=2))
        distance[part["id"].to_numpy()[:, None] == ids] = np.inf
        best = np.argsort(distance, axis=1, kind="stable")[:, :k]
        for row, order in zip(distance, best):
            near.append([{"distance": row[i], "id": ids[i]} for i in order if row[i] < np.inf])
    return pd.DataFrame({"id": asking["id"].to_numpy(), "near": pd.Series(near, dtype=object)})


def nearest_points(points: DataFrame, k: int, per_cell: int = POINTS_PER_CELL) -> DataFrame:
    """``id`` and ``near``: up to ``k`` structs (distance, id), closest first.

    ``points`` has ``id`` (unique), ``space`` (text; only points of one space
    are compared) and ``point`` (numbers, equally many everywhere). Points
    must differ within a space, or equal ones may crowd a cell.
    """
    scratch = Scratch(points.sparkSession, "nearest")
    points = scratch.keep(points.select("id", "space", "point"), "points")
    total = points.count()
    share = max(1, -(-total // SAMPLE_POINTS))
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).toPandas()
    trees = {
        space: _cut(np.stack(part["point"].to_numpy()), max(2 * (k + 1), per_cell // share))[0]
        for space, part in sample.groupby("space")
    }

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, part in batch.groupby("space"):
                at, radius = np.stack(part["point"].to_numpy()), part["radius"].to_numpy()
                for cell, rows in _cells_within(trees.get(space, 0), at, radius, np.arange(len(part))):
                    yield part.iloc[rows].assign(cell=cell)

    visits = "id long, space string, point array<double>, radius double, cell int"
    home = scratch.keep(points.withColumn("radius", F.lit(0.0)).mapInPandas(visit, visits), "home")
    cell = ["space", "cell"]
    first = scratch.keep(home.groupBy(*cell).applyInPandas(lambda here: _nearest(here, here, k), _FOUND), "first")
    # The bound is widened a little against rounding.
    bound = F.when(F.size("near") == k, F.element_at("near", -1)["distance"] * (1 + 1e-9)).otherwise(float("inf"))
    away = points.join(first.select("id", bound.alias("radius")), "id").select("id", "space", "point", "radius").mapInPandas(
        visit, visits
    ).join(home.select("id", *cell), ["id", *cell], "left_anti")

    # Every cell was cut around points, so none that is visited is empty.
    more = away.groupBy(*cell).cogroup(home.groupBy(*cell)).applyInPandas(
        lambda asking, here: _nearest(asking, here, k), _FOUND
    )
    return first.unionByName(more).groupBy("id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near")
    )
