"""Linked embeddings against all pairs, with copies, crowded buckets and odd vectors."""

from __future__ import annotations

import math

import numpy as np

from pitchlake.llm import embeddings


def _expected(rows, threshold=0.98):
    ok = [i for i, v, label in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    by_id = {i: (np.array(v, np.float32).astype(float), label) for i, v, label in rows if i in ok}
    parent = {i: i for i, _, _ in rows}
    links = dict.fromkeys(parent, 0)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for x, a in enumerate(ok):
        for b in ok[x + 1:]:
            (u, k), (v, m) = by_id[a], by_id[b]
            if k == m and len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= threshold:
                links[a] += 1
                links[b] += 1
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (links[i], root(i), root(i) == i) for i in parent}


def test_links_and_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)  # crowded buckets are split into blocks
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 48))
    vectors = [centres[k % 12] + rng.normal(size=48) * (0.05 if k % 2 else 0.12) for k in range(260)]
    vectors += vectors[:30] + [vectors[0]] * 20 + list(rng.normal(size=(60, 48)))
    rows = [(i + 1, [float(x) for x in v], int(i % 7 == 0)) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 48, 1), (903, [None] * 48, 1), (904, [math.nan] * 48, 1),
             (905, rows[0][1], None), (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1), (908, [3.0], 1)]
    got = embeddings.near_duplicate_embeddings(
        spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, links int")
    ).collect()
    want = _expected(rows)
    assert len(got) == len(rows)
    found, true = sum(r.n_links for r in got), sum(w[0] for w in want.values())
    assert all(r.n_links <= want[r.vec_id][0] for r in got) and found >= 0.98 * true > 1000
    assert sum((r.component_id, r.kept) == want[r.vec_id][1:] for r in got) >= 0.98 * len(rows)


def test_empty_table_and_rows_without_id(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert embeddings.near_duplicate_embeddings(spark.createDataFrame([], schema)).count() == 0
    got = embeddings.near_duplicate_embeddings(spark.createDataFrame([(None, [1.0], 1), (1, [1.0], 1)], schema)).collect()
    assert {tuple(r) for r in got} == {(None, 0, None, False), (1, 0, 1, True)}
