"""The trie against one built by plain loops over all prefixes."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from pitchlake.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string"


def _expected(rows, more_ids=()):
    talks = {i: [] for i in more_ids}
    for i, turn, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or 0)):
        if i is not None:
            talks.setdefault(i, []).append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for i in sorted(talks):
        for d in range(len(talks[i]) + 1):
            members[tuple(talks[i][:d])].append(i)
        ends[tuple(talks[i])].append(i)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, who in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (who[0], len(node), members[node[:-1]][0] if node else None, len(who), children[node], leaves[node], saved[node],
         sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, who in members.items()
    }


def _found(trie):
    digests = {bytes(r.node): r.ids_sha256 for r in conversations.id_list_digests(trie.ends).collect()}
    return [
        (r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
         digests.get(bytes(r.node), sha256(b"").hexdigest()))
        for r in trie.nodes.collect()
    ]


def test_trie_matches_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SHARD_ROWS", 300)  # several shards hold parts of the same nodes
    rng = random.Random(4)
    # Made-up turns from a small set, so that many conversations share openings.
    rows = [
        (i * 3 - 50, turn, rng.choice(["user", None]), rng.choice(["yes", "nö", "", None, "a longer turn"]))
        for i in range(700) for turn in range(rng.choice([1, 2, 4, 9]))
    ]
    rows += [(5000 + i, turn, "user", f"copied {turn}") for i in range(400) for turn in range(3)]
    rows += [(9000, turn, "user", "again") for turn in range(400)]
    rows += [(9001, None, "user", "first"), (9001, 0, "user", "second"), (None, 0, "user", "belongs nowhere")]
    extra = [7, 8, 5000]
    turns = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", node int").repartition(9)
    got = _found(conversations.prefix_trie(turns, spark.createDataFrame([(i,) for i in extra], "conv_id long")))
    assert set(got) == _expected(rows, extra) and len(set(got)) == len(got)


def test_empty_table(spark):
    assert _found(conversations.prefix_trie(spark.createDataFrame([], SCHEMA))) == []
