"""The prefix trie of a table of conversations, by vertical bitmaps.

Conversations that begin with the same turns share a path of the trie, so their
common part needs to be processed once. In a shard of conversations, an index
maps every (position, turn) to the set of conversations that have that turn
there, as the bits of a number. Going down from the root, the members of a node
intersected with these sets give its children. Nodes that several shards hold
are then put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.workspace import Scratch

SHARD_ROWS = 20_000

_PARTS = (
    "shard long, place int, parent int, last int, node binary, depth int, owner long, members long, bytes long, ends array<long>"
)
_SUMS = (
    "node binary, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
)


class Trie(NamedTuple):
    """``nodes``: a row per node, known by ``node``. ``ends``: the conversations that end at a node.

    ``ends`` has ``node``, ``part`` and ``conv_ids``. Ids ascend within a row, and
    from one part of a node to the next, so lists of any length come in bounded rows.
    """

    nodes: DataFrame
    ends: DataFrame


def _shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole conversations, about ``SHARD_ROWS`` rows at a time; one conversation is never split."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        held.append(frame)
        last = frame["conv_id"].iat[-1]
        if sum(map(len, held)) >= SHARD_ROWS and held[0]["conv_id"].iat[0] != last:
            rows = pd.concat(held, ignore_index=True)
            cut = int(rows["conv_id"].searchsorted(last))
            yield rows[:cut]
            held = [rows[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The trie of one shard, depth first.

    ``place`` numbers the nodes in that order, ``parent`` and ``last`` are the
    places of a node's parent (-1 for the root) and of its last descendant.
    """
    conversations, first = np.unique(rows["conv_id"].to_numpy(), return_index=True)
    turns = rows[rows["a"].notna()]
    start = np.append(np.searchsorted(turns["conv_id"], conversations), len(turns))
    lengths = np.diff(start)
    position = np.arange(len(turns)) - np.repeat(start[:-1], lengths)
    kinds = turns.groupby([position, "a", "b"], sort=False).ngroup().to_numpy()
    holder = np.repeat(np.arange(len(conversations)), lengths).tolist()
    shared = (np.bincount(kinds) > 1)[kinds].tolist() if len(kinds) else []
    kinds, start, ids = kinds.tolist(), start.tolist(), conversations.tolist()
    postings: dict[int, int] = {}
    for kind, who, often in zip(kinds, holder, shared):
        if often:
            postings[kind] = postings.get(kind, 0) | 1 << who
    ending: dict[int, int] = {}
    for who, length in enumerate(lengths.tolist()):
        ending[length] = ending.get(length, 0) | 1 << who
    keys = turns[["a", "b"]].to_numpy("int64").tobytes()
    sizes = turns["bytes"].to_numpy("int64").tolist()

    out = []
    todo = [((1 << len(ids)) - 1, 0, -1, b"", 0)]
    while todo:
        members, depth, parent, node, size = todo.pop()
        place = len(out)
        ends = members & ending.get(depth, 0)
        owner = (members & -members).bit_length() - 1
        out.append([place, parent, place, node, depth, ids[owner], members.bit_count(), size, _listed(ends, ids)])
        rest = members ^ ends
        while rest:
            who = (rest & -rest).bit_length() - 1
            turn = start[who] + depth
            child = rest & postings.get(kinds[turn], 1 << who)
            rest ^= child
            path = blake2b(node + keys[16 * turn:16 * turn + 16], digest_size=16).digest()
            todo.append((child, depth + 1, place, path, sizes[turn]))
    for row in reversed(out):
        if row[1] >= 0:
            out[row[1]][2] = max(out[row[1]][2], row[2])
    found = pd.DataFrame(out, columns=["place", "parent", "last", "node", "depth", "owner", "members", "bytes", "ends"])
    found.insert(0, "shard", ids[0])
    return found


def _listed(members: int, ids: list[int]) -> list[int]:
    found = []
    while members:
        low = members & -members
        found.append(ids[low.bit_length() - 1])
        members ^= low
    return found


def _sum_subtrees(rows: pd.DataFrame) -> pd.DataFrame:
    """What a shard adds to each of its nodes. A node counts in the shard of its smallest member only."""
    rows = rows.sort_values("place")
    place, parent, last = (rows[c].to_numpy() for c in ("place", "parent", "last"))
    here = (rows["owner"] == rows["conv_id"]).to_numpy()
    size = rows["bytes"].to_numpy()

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[last + 1] - total[place]

    owners = rows["conv_id"].astype("Int64")
    above = owners.iloc[parent].reset_index(drop=True)
    above[parent < 0] = pd.NA
    return pd.DataFrame({
        "node": rows["node"].to_numpy(), "conv_id": owners.to_numpy(), "depth": rows["depth"].to_numpy(),
        "parent_conv_id": above, "n_convs": rows["n_convs"].to_numpy(),
        "n_children": np.bincount(parent[here & (parent >= 0)], minlength=len(rows)),
        "n_leaves": below(here & rows["leaf"].to_numpy(bool)),
        "saved_tokens": below(rows["members"].to_numpy() * size - here * size),
    })


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie over the turns (``role``, ``text``) of every conversation, in the order of ``turn``.

    A node stands for the first ``depth`` turns of ``conv_id``, the smallest of
    its ``n_convs`` members; the root has depth 0. ``parent_conv_id`` is that of
    its parent, null for the root. ``n_children`` counts its children and ``n_leaves`` the childless nodes in its
    subtree, itself included. ``saved_tokens`` are the bytes that its subtree
    spares when every node's last text is processed once instead of for each member.

    A null turn comes first, turns of equal number in a fixed order, a repeated
    row is a further turn. Null role or text is empty. Rows without ``conv_id`` are
    ignored. ``conversations`` adds ids (``conv_id``) that may have no turns at all.
    A task holds the turn keys of one whole conversation at least.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("b"), role, text).alias("b"), F.octet_length(text).cast("long").alias("bytes"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    rows = scratch.keep(rows.where("conv_id is not null"), "turns")
    parts = scratch.keep(
        rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "a", "b")
        .drop("turn").mapInPandas(lambda frames: map(shard_nodes, _shards(frames)), _PARTS), "parts",
    )
    whole = parts.groupBy("node").agg(
        F.min("owner").alias("conv_id"), F.sum("members").alias("n_convs"), F.min(F.col("last") == F.col("place")).alias("leaf")
    )
    sums = parts.drop("ends").join(whole, "node").groupBy("shard").applyInPandas(_sum_subtrees, _SUMS)
    nodes = sums.groupBy("node", "conv_id", "depth", "parent_conv_id", "n_convs").agg(
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    )
    ends = parts.where("size(ends) > 0").select("node", F.col("shard").alias("part"), F.col("ends").alias("conv_ids"))
    return Trie(nodes, ends)


def id_list_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ids_sha256``: the hash of all its ids, joined by commas, read part by part."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, sha256()
        for frame in frames:
            done = []
            for key, ids in zip(frame["node"], frame["conv_ids"]):
                text = ",".join(map(str, ids)).encode()
                if key == node:
                    digest.update(b"," + text)
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, sha256(text)
            yield pd.DataFrame(done, columns=["node", "ids_sha256"])
        if node is not None:
            yield pd.DataFrame({"node": [node], "ids_sha256": [digest.hexdigest()]})

    return ends.repartition("node").sortWithinPartitions("node", "part").select("node", "conv_ids").mapInPandas(
        run, "node binary, ids_sha256 string"
    )
