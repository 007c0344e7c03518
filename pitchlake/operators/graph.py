"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.workspace import Scratch


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy(*keys, "src").agg(F.min("dst").alias("least"))
    return (
        both.where("dst > src").join(least, [*keys, "src"])
        .select(*keys, F.col("dst").alias("src"), F.least("src", "least").alias("dst"))
    )


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy(*keys, "src").agg(F.min("dst").alias("least"))
    moved = edges.join(least, [*keys, "src"]).where("dst > least").select(
        *keys, F.col("dst").alias("src"), F.col("least").alias("dst")
    )
    return moved.unionByName(least.withColumnRenamed("least", "dst")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has ``src`` and ``dst`` (and ``group_cols``), ``nodes`` has
    ``id`` (and ``group_cols``); with group columns, each group is its own
    graph and all groups are solved together. Edges with a null end are
    ignored. Returns ``group_cols``, ``id``, ``component``.

    Alternating large-star and small-star steps turn every component into a
    star around its smallest node. They never gather a node's neighbours in
    one row: minima combine before the shuffle, and the joins back have one
    row per node on one side, so a skewed node can be split. The number of
    edges never grows. The loop ends when a full round changes nothing.
    """
    scratch = Scratch(edges.sparkSession, "components")
    keys = list(group_cols)
    links = scratch.keep(
        edges.where("src <> dst")
        .select(*keys, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        now = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64(*keys, "src", "dst").cast("decimal(38,0)"))
        ).first()
        if now == state or now[0] == 0:
            break
        state = now
        before, links = links, scratch.keep(_small_star(_large_star(links, keys), keys), "links")
        scratch.drop(before)
    labels = links.select(*keys, F.col("src").alias("id"), F.col("dst").alias("component"))
    return nodes.select(*keys, "id").distinct().join(labels, [*keys, "id"], "left").select(
        *keys, "id", F.coalesce("component", "id").alias("component")
    )
