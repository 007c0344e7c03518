"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random sign flips and fast Hadamard transforms; its hash
is the axis it then lies nearest to. Several hashes make a bucket key, and next
to its own bucket a vector also visits the likeliest others. Vectors that meet
in a bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.graph import connected_components
from pitchlake.workspace import Scratch

TABLES_PER_HASH = 3
PROBES = 3
BLOCK = 512
ROWS_PER_TASK = 20_000


def _rotate(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and Hadamard transform; the row length is a power of two."""
    n, size = rows.shape
    for flips in signs:
        rows = rows * flips
        width = 1
        while width < size:
            pairs = rows.reshape(n, -1, 2, width)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            width *= 2
    return rows


def bucket_keys(vectors: np.ndarray, hashes: int) -> np.ndarray:
    """Bucket keys (uint64) of every vector: for each table its own bucket and ``PROBES`` others."""
    n, given = vectors.shape
    size = 1 << max(1, (given - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :given] = vectors
    rng = np.random.default_rng(size * 1000 + hashes)
    keys = []
    for table in range(TABLES_PER_HASH * hashes):
        best, second, gap = (np.empty((n, hashes), t) for t in (np.uint64, np.uint64, float))
        for k in range(hashes):
            turned = _rotate(padded, rng.choice([-1.0, 1.0], (3, size)))
            near = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            value = np.take_along_axis(turned, near, axis=1)
            swap = np.abs(value[:, 0]) < np.abs(value[:, 1])
            near[swap], value[swap] = near[swap][:, ::-1], value[swap][:, ::-1]
            axis = (2 * near + (value < 0)).astype(np.uint64)
            best[:, k], second[:, k] = axis[:, 0], axis[:, 1]
            gap[:, k] = np.abs(value[:, 0]) - np.abs(value[:, 1])
        places = np.uint64(2 * size) ** np.arange(hashes, dtype=np.uint64)
        own = (best * places).sum(1, dtype=np.uint64)
        change = (second * places) - (best * places)  # wraps around, as does the sum
        order = np.argsort(gap, axis=1)[:, :PROBES]
        probes = own[:, None] + np.take_along_axis(change, order, axis=1)
        both = np.concatenate([own[:, None], probes], axis=1)
        keys.append(both * np.uint64(0x9E3779B97F4A7C15) + np.uint64(table))
    return np.concatenate(keys, axis=1)


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame | None:
    """Links within one bucket, or between two of its blocks.

    Per vector: ``links``, the copies of others that are linked and share no
    smaller bucket (where they are counted instead), and ``root``, the smallest
    id reachable over links found here.
    """
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    vectors = np.stack(group["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= threshold
    block = group["block"].to_numpy()
    if block.min() != block.max():
        linked &= block[:, None] != block
    np.fill_diagonal(linked, False)
    if not linked.any():
        return None
    left, right = np.nonzero(linked)
    keys = np.stack(group["buckets"].to_numpy())
    bucket = group["bucket"].iat[0]
    counted = np.empty(len(left), bool)
    for first in range(0, len(left), 20_000):
        part = slice(first, first + 20_000)
        a, b = keys[left[part]], keys[right[part]]
        shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
        counted[part] = np.where(shared, a, np.iinfo(np.int64).max).min(axis=1) == bucket
    links = np.bincount(left[counted], weights=copies[right[counted]], minlength=len(ids)).astype(np.int64)
    root = ids.copy()
    while True:
        lower = root.copy()
        np.minimum.at(lower, left, root[right])
        if (lower == root).all():
            break
        root = lower
    return pd.DataFrame({"id": ids, "links": links, "root": root})[linked.any(axis=1)]


def embedding_links(classes: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``links``, ``root`` found in the buckets; several rows per id.

    ``classes`` has distinct vectors: ``id``, ``label``, ``embedding``, ``copies``.
    A bucket of any size is compared in blocks by separate tasks; only one row
    per vector and block leaves a task, never its pairs.
    """
    scratch = Scratch(classes.sparkSession, "embeddings")
    total, longest = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    hashes = max(2, math.ceil(math.log(total + 1) / math.log(4 * max(longest or 1, 2))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.asarray(v.values, np.float64) for v in batch.column(1)]
            keys: list = [None] * len(rows)
            for size in {len(r) for r in rows}:
                at = [k for k, r in enumerate(rows) if len(r) == size]
                unit = np.stack([rows[k] for k in at])
                for k, own in zip(at, bucket_keys(unit / np.linalg.norm(unit, axis=1, keepdims=True), hashes)):
                    keys[k] = own.view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["id", "keys"])

    keyed = classes.select("id", "embedding").mapInArrow(run, "id long, keys array<long>").join(classes, "id")
    # Only vectors of one label and length meet.
    keyed = scratch.keep(keyed.withColumn("buckets", F.array_distinct(F.transform(
        "keys", lambda k: F.xxhash64(k, F.col("label"), F.size("embedding"))
    ))).withColumn("buckets", F.concat("buckets", F.array_repeat(
        F.element_at("buckets", 1), F.size("keys") - F.size("buckets")
    ))).drop("keys", "label"), "keyed")
    visits = keyed.select("id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    shared = visits.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK)
    members = scratch.keep(
        visits.join(shared, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("id", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")),
        "members",
    )
    tasks = max(1, -(-members.count() // ROWS_PER_TASK))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [_compare(group, threshold) for _, group in rows.groupby(["bucket", "low", "high"]) if len(group) > 1]
        found = [part for part in found if part is not None]
        return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")

    return members.join(keyed, "id").groupBy(
        F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(tasks)).alias("task")
    ).applyInPandas(compare, "id long, links long, root long")


def near_duplicate_embeddings(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding``, ``label``. Returns a row for each
    row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable over links) and ``kept`` (whether that is its own).
    A row without id or label, and a vector that is null, empty, zero or not
    finite throughout, links with nothing. Links found are exact; the hashing
    may miss a few close to the threshold.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    sound = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(sound, F.lit(False)).alias("sound"))
    keys = [F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit("b"), "label", "embedding").alias("b")]
    classes = scratch.keep(
        rows.where("sound").groupBy(*keys).agg(
            F.min("vec_id").alias("id"), F.first("label").alias("label"), F.first("embedding").alias("embedding"),
            F.count(F.lit(1)).alias("copies"),
        ), "classes",
    )
    found = scratch.keep(embedding_links(classes.dropDuplicates(["id"]), threshold), "links")
    components = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")), classes)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(components, "id").join(links, "id", "left").select("a", "b", "component", "copies", "links")
    return rows.withColumns({"a": F.when(F.col("sound"), keys[0]), "b": F.when(F.col("sound"), keys[1])}).join(
        known, ["a", "b"], "left"
    ).select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(False)).alias("kept"),
    )
