"""Nearest neighbours against brute force, with copies, several shards and odd vectors."""

from __future__ import annotations

import math

import numpy as np

from pitchlake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>"


def _expected(rows, k, asks):
    sound = {(i, tuple(np.float32(v).tolist())) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for i, v in sound:
        if asks(i):
            near = sorted((-float(np.dot(v, w)), j) for j, w in sound if j != i and len(w) == len(v))
            out[i] = [(j, -s) for s, j in near[:k]]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def _same(got, want):
    return [i for i, _ in got] == [i for i, _ in want] and np.allclose([s for _, s in got], [s for _, s in want])


def test_recall_over_shards_and_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 60)
    rng = np.random.default_rng(5)
    # Lengths differ, so that the largest product isn't the smallest angle.
    vectors = rng.normal(size=(2000, 32)) * rng.uniform(0.5, 2, (2000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000 + i, vectors[7].tolist()) for i in range(400)]
    want = _expected(rows, 20, lambda i: i % 20 == 0)
    got = _found(neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0"))
    assert got.keys() == want.keys()
    shared = [len(dict(got[q]).keys() & dict(want[q]).keys()) / 20 for q in want]
    assert np.mean(shared) >= 0.95
    assert all(len(hits) == 20 and q not in dict(hits) for q, hits in got.items())
    vector = dict(rows)
    for q, hits in got.items():
        near = [np.float32(vector[i]).astype(float) @ np.float32(vector[q]).astype(float) for i, _ in hits]
        assert np.allclose([s for _, s in hits], near, rtol=1e-12) and hits == sorted(hits, key=lambda h: (-h[1], h[0]))


def test_few_and_odd_vectors_are_exact(spark):
    rows = [(i, [float(i % 7 - 3), 1.0, float(i % 3)]) for i in range(60)]
    rows += [rows[20], rows[20], (100, None), (120, []), (140, [0.0, 0.0, 0.0]), (160, [None, 1.0, 1.0]),
             (180, [math.nan, 1.0, 1.0]), (200, [math.inf, 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (220, [1.0, 2.0]),
             (221, [3.0, 1.0]), (240, [5.0])]
    got = _found(neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", k=20))
    want = {q: hits for q, hits in _expected([r for r in rows if r[0] is not None], 20, lambda i: i % 20 == 0).items() if hits}
    assert got.keys() == want.keys() and all(_same(got[q], want[q]) for q in want)


def test_empty_table(spark):
    assert neighbours.nearest_neighbours(spark.createDataFrame([], SCHEMA), "true").count() == 0


def test_every_point_can_be_reached():
    rng = np.random.default_rng(1)
    points = np.vstack([rng.normal(size=(40, 4)) + 50 * k for k in range(6)])
    graph = neighbours.build_graph(points, degree=neighbours.DEGREE)
    found, _ = neighbours.beam_search(graph, points[:5].astype(np.float32), beam=len(points))
    assert (np.sort(found, axis=1) == np.arange(len(points))).all()
