"""Line counts, the cuckoo filters, and removal against a plain version."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from pitchlake.llm.lines import CuckooFilter, LineIndex, line_keys

SCHEMA = "doc_id long, text string, n_lines string"
WHITE = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def _expected(rows, counted, limit):
    counts = Counter(k for _, t, _ in counted for k in {_key(x) for x in (t or "").split("\n")})
    out = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not _key(x) or counts[_key(x)] < limit]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def _cut(index, docs):
    out = index.drop_lines(docs, line_keys(docs)).collect()
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in out), key=str)


def _rows(seed, n):
    rng = random.Random(seed)
    pool = [f"Common line {k} é" for k in range(30)]
    rows = [(i, "\n".join(rng.choice([" ", "\t"]) * rng.randint(0, 2) + rng.choice(pool + [f"own {i}", ""]).upper()
                          for _ in range(rng.randint(1, 12))), None) for i in range(n)]
    return rows


def test_insert_delete_and_drop(spark, scratch):
    first, second = _rows(1, 40), _rows(2, 30) + [(None, None, "x"), (7, "", "x"), (7, "same id\nCOMMON LINE 1 é", "y"), (8, "\n" * 3000, "z")]
    a, b = (spark.createDataFrame(x, SCHEMA) for x in (first, second))
    index = LineIndex(spark, scratch + "/index", min_docs=8, shard_keys=10)
    index.insert(line_keys(a))
    assert _cut(index, a) == _expected(first, first, 8)
    index.insert(line_keys(b))
    assert _cut(index, b) == _expected(second, first + second, 8)
    index = LineIndex(spark, scratch + "/index", min_docs=8, shard_keys=10)  # opened again
    index.delete(line_keys(b))
    assert _cut(index, b) == _expected(second, first, 8)


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    index = LineIndex(spark, scratch + "/index")
    index.insert(line_keys(none))
    assert _cut(index, none) == []


def test_cuckoo_filter_keeps_what_was_added_and_forgets_what_was_removed():
    rng = random.Random(4)
    inside, outside = ([rng.getrandbits(64) for _ in range(5000)] for _ in range(2))
    made = CuckooFilter.from_bytes(CuckooFilter.build(inside).to_bytes())
    assert made.holds(np.array(inside, np.uint64)).all()
    assert made.holds(np.array(outside, np.uint64)).mean() < 0.01
    for h in inside[:2500]:
        made.remove(h)
    assert made.holds(np.array(inside[2500:], np.uint64)).all()
    assert made.holds(np.array(inside[:2500], np.uint64)).mean() < 0.01
