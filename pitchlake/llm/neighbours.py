"""Approximate nearest neighbours by a robust-pruned directed graph in every shard.

Vectors are dealt into shards of bounded size. In each, points join a graph one
batch after another: a greedy search of the graph built so far proposes
neighbours, and pruning with a relaxed distance keeps edges that lead in
different directions. A query walks every shard's graph with a beam, and the
best hits of all shards are its answer.

The measure is the inner product. One more coordinate brings all vectors to the
same length, so that the largest inner product is the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.workspace import Scratch

DEGREE = 32
BUILD_BEAM = 64
RELAXATION = 1.2
SHARD_ROWS = 16_384
QUERY_ROWS = 16_384
BATCH = 512
EXPAND = 8


@dataclass
class Graph:
    """Points, up to ``DEGREE`` edges of each (padded with the number of points) and the entry point."""

    points: np.ndarray
    edges: np.ndarray
    entry: int


def _distances(points: np.ndarray, at: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances, less the query's own square, of each query to its row of point numbers."""
    near = points[at]
    return np.einsum("bcd,bcd->bc", near, near) - 2 * np.matmul(near, queries[:, :, None])[:, :, 0]


def beam_search(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points met for each query, nearest first, and their distances.

    Missing hits have the number of points and an infinite distance. Every
    round follows the edges of the nearest points not yet followed; a search
    ends when the whole beam has been.
    """
    n, rows = len(graph.points) - 1, np.arange(len(queries))[:, None]
    met = np.zeros((len(queries), n + 1), bool)
    met[:, [graph.entry, n]] = True
    ids = np.full((len(queries), beam), n)
    ids[:, 0] = graph.entry
    dists = np.full((len(queries), beam), np.inf, np.float32)
    dists[:, 0] = _distances(graph.points, ids[:, :1], queries)[:, 0]
    followed = ids == n
    while len(live := np.flatnonzero(~followed.all(axis=1))):
        at = rows[:len(live)]
        # The beam is sorted, so the first open places are the nearest.
        order = np.argsort(followed[live], axis=1, kind="stable")[:, :EXPAND]
        source = np.where(np.take_along_axis(followed[live], order, axis=1), n, ids[live[:, None], order])
        followed[live[:, None], order] = True
        new = np.sort(graph.edges[source].reshape(len(live), -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        new[met[live[:, None], new]] = n
        width = max(1, int((new < n).sum(axis=1).max()))
        new = np.partition(new, width - 1, axis=1)[:, :width] if width < new.shape[1] else new
        met[live[:, None], new] = True
        far = np.where(new == n, np.inf, _distances(graph.points, new, queries[live]))
        all_ids, all_dists = np.hstack([ids[live], new]), np.hstack([dists[live], far.astype(np.float32)])
        done = np.hstack([followed[live], new == n])
        best = np.argpartition(all_dists, beam - 1, axis=1)[:, :beam]
        best = best[at, np.argsort(all_dists[at, best], axis=1, kind="stable")]
        ids[live], dists[live], followed[live] = all_ids[at, best], all_dists[at, best], done[at, best]
    return ids, dists


def robust_prune(points: np.ndarray, centres: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Diverse neighbours of each centre out of its row of candidates.

    The nearest candidate is kept, and those go that lie closer to it, by the
    factor ``RELAXATION``, than to the centre; then the nearest of the rest is kept.
    """
    n, rows = len(points) - 1, np.arange(len(centres))
    vectors = points[near]
    squares = np.einsum("bcd,bcd->bc", vectors, vectors)
    own = ((vectors - points[centres][:, None]) ** 2).sum(axis=2)
    own[(near == n) | (near == centres[:, None])] = np.inf
    between = squares[:, :, None] + squares[:, None] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    kept = np.full((len(centres), degree), n)
    left = own.copy()
    for k in range(degree):
        best = left.argmin(axis=1)
        some = left[rows, best] < np.inf
        if not some.any():
            break
        kept[some, k] = near[rows, best][some]
        left[RELAXATION ** 2 * between[rows, best] <= own] = np.inf
        left[rows, best] = np.inf
    return kept


def _add_back_edges(graph: Graph, sources: np.ndarray) -> None:
    """Let every neighbour of ``sources`` point back at them; full rows are pruned again."""
    n, degree = len(graph.points) - 1, graph.edges.shape[1]
    targets, new = graph.edges[sources].ravel(), np.repeat(sources, degree)
    order = np.argsort(targets[targets < n], kind="stable")
    targets, new = targets[targets < n][order], new[targets < n][order]
    rows, first, counts = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(first, counts)
    for lo in range(0, int(counts.max(initial=0)), degree):
        # A point that many new ones chose takes them in turns.
        turn = (place >= lo) & (place < lo + degree)
        some = rows[counts > lo]
        both = np.full((len(some), 2 * degree), n)
        both[:, :degree] = graph.edges[some]
        both[np.searchsorted(some, targets[turn]), degree + place[turn] - lo] = new[turn]
        both.sort(axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = n
        both.sort(axis=1)
        full = both[:, degree] < n
        graph.edges[some[~full]] = both[~full, :degree]
        for part in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // BATCH) or 1):
            graph.edges[some[part]] = robust_prune(graph.points, some[part], both[part], degree)


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> Graph:
    """A graph over distinct vectors (rows), in which beam searches find near points."""
    n = len(vectors)
    points = np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)
    entry = int(((points[:n] - points[:n].mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = Graph(points, np.full((n + 1, degree), n), entry)
    order = np.random.default_rng(n).permutation(n)
    order = order[order != entry]
    done = 0
    while done < len(order):
        batch = order[done:done + min(max(done, 1), BATCH)]
        near, _ = beam_search(graph, points[batch], beam)
        graph.edges[batch] = robust_prune(points, batch, near, degree)
        _add_back_edges(graph, batch)
        done += len(batch)
    return Graph(points, np.hstack([graph.edges, _chain(graph)[:, None]]), entry)


def _chain(graph: Graph) -> np.ndarray:
    """One more edge per point: a chain from the entry through all points that its edges don't lead to."""
    n = len(graph.points) - 1
    met = np.zeros(n + 1, bool)
    met[[graph.entry, n]] = True
    front = np.array([graph.entry])
    while len(front):
        front = np.unique(graph.edges[front])
        front = front[~met[front]]
        met[front] = True
    links = np.r_[graph.entry, np.flatnonzero(~met)]
    chain = np.full(n + 1, n)
    chain[links[:-1]] = links[1:]
    return chain


def _aligned(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled alike and given one more coordinate, after which all have length one."""
    vectors = vectors / np.abs(vectors).max()
    squares = (vectors ** 2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(squares.max() - squares)[:, None]]) / np.sqrt(squares.max())


def _index_shard(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The vectors of a shard with their edges; vectors of each length have a graph of their own."""
    frames = list(frames)
    if not frames:
        return
    rows = pd.concat(frames)
    for _, same in rows.groupby(rows["embedding"].map(len)):
        same = same.sort_values(["a", "b"]).reset_index(drop=True)
        graph = build_graph(_aligned(np.stack(same["embedding"]).astype(float)))
        same["place"], same["entry"] = same.index, graph.entry
        same["edges"] = list(graph.edges[:-1].astype(np.int32))
        for lo in range(0, len(same), BATCH):
            yield same[lo:lo + BATCH]


def _search_shard(frames: Iterator[pd.DataFrame], k: int, beam: int) -> Iterator[pd.DataFrame]:
    """For every query vector its best ``k`` ids in the shard, by the exact inner product."""
    frames = list(frames)
    if not frames:
        return
    rows = pd.concat(frames)
    for _, same in rows.groupby(rows["embedding"].map(len)):
        queries, indexed = same[same["place"].isna()], same[same["place"].notna()].sort_values("place")
        if not len(indexed):
            continue
        vectors = np.stack(indexed["embedding"]).astype(float)
        points = np.vstack([_aligned(vectors), np.zeros(vectors.shape[1] + 1)]).astype(np.float32)
        edges = np.vstack([np.stack(indexed["edges"]), np.full(DEGREE + 1, len(indexed))])
        graph = Graph(points, edges, int(indexed["entry"].iat[0]))
        ids = indexed["ids"].to_numpy()
        for lo in range(0, len(queries), BATCH):
            part = queries[lo:lo + BATCH]
            asked = np.stack(part["embedding"]).astype(float)
            turned = np.hstack([asked / np.abs(asked).max(axis=1, keepdims=True), np.zeros((len(asked), 1))])
            found, _ = beam_search(graph, turned.astype(np.float32), beam)
            hits = []
            for vector, near in zip(asked, found):
                near = near[near < len(vectors)]
                scores = vectors[near] @ vector
                order = np.argsort(-scores, kind="stable")
                order = order[scores[order] >= scores[order][:k][-1]]
                pairs = sorted((-scores[o], i) for o in order for i in ids[near[o]])[:k]
                hits.append([{"score": -score, "vec_id": i} for score, i in pairs])
            yield pd.DataFrame({"a": part["a"], "b": part["b"], "hits": hits})


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, beam: int = 128) -> DataFrame:
    """The ``k`` vectors with the largest inner product, for every row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, nearest first and the smaller id first
    among equals. A query is not its own neighbour, but copies of it are; it
    meets vectors of its own length only. Rows without id take no part, nor do
    vectors that are null, empty, zero or hold null or non-finite numbers. A
    repeated row counts once. Scores are exact; a search can miss neighbours, fewer
    with a wider ``beam``. Where a shard has no more points than ``beam``, it misses none.

    Every shard meets every query. Larger shards (``SHARD_ROWS``) take longer to
    index and more memory, but mean fewer searches.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0
    )
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.expr(is_query).alias("asks"),
        F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit("b"), "embedding").alias("b"),
    )
    # Equal vectors are one point. Of their ids, no answer needs more than the k + 1 smallest.
    smallest = F.dense_rank().over(Window.partitionBy("a", "b").orderBy("vec_id"))
    points = scratch.keep(
        rows.withColumn("at", smallest).where(F.col("at") <= k + 1).groupBy("a", "b").agg(
            F.first("embedding").alias("embedding"), F.collect_set("vec_id").alias("ids")
        ), "points",
    )
    kind = points.schema["embedding"].dataType.simpleString()
    shards = max(1, -(-points.count() // SHARD_ROWS))
    index = scratch.keep(
        points.withColumn("shard", F.pmod("a", F.lit(shards)).cast("int")).repartitionById(shards, "shard").mapInPandas(
            _index_shard,
            f"a long, b long, embedding {kind}, ids array<long>, shard int, place int, entry int, edges array<int>",
        ), "index",
    )
    asked = scratch.keep(rows.where("asks").select("vec_id", "a", "b").distinct(), "asked")
    queries = scratch.keep(points.join(asked.select("a", "b").distinct(), ["a", "b"]).drop("ids"), "queries")
    blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    meeting = index.withColumn("block", every(blocks)).unionByName(
        queries.withColumns({"block": F.pmod("b", F.lit(blocks)).cast("int"), "shard": every(shards)}),
        allowMissingColumns=True,
    ).withColumn("task", F.col("shard") * blocks + F.col("block"))
    hits = meeting.repartitionById(shards * blocks, "task").mapInPandas(
        lambda frames: _search_shard(frames, k + 1, beam), "a long, b long, hits array<struct<score double, vec_id long>>"
    )
    best = Window.partitionBy("a", "b").orderBy(F.desc("score"), "vec_id")
    answers = (
        hits.select("a", "b", F.inline("hits")).withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1)
        .groupBy("a", "b").agg(F.sort_array(F.collect_list(F.struct("at", "vec_id", "score"))).alias("hits"))
    )
    others = F.slice(F.filter("hits", lambda h: h.vec_id != F.col("query_id")), 1, k)
    return asked.withColumnRenamed("vec_id", "query_id").join(answers, ["a", "b"]).select(
        "query_id", F.posexplode(others).alias("at", "hit")
    ).select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
