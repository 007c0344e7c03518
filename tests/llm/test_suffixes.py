"""Repeated passages against a plain search for repeated runs of words."""

from __future__ import annotations

import random
from collections import defaultdict

from pitchlake.llm import suffixes


def _covered(rows, size):
    """Words of each document inside a run of ``size`` words that another document has."""
    words = {i: (t or "").lower().split() for i, t in rows if i is not None}
    owners = defaultdict(set)
    for i, w in words.items():
        for k in range(len(w) - size + 1):
            owners[tuple(w[k:k + size])].add(i)
    return {i: {k + j for k in range(len(w) - size + 1) if len(owners[tuple(w[k:k + size])]) > 1 for j in range(size)}
            for i, w in words.items()}


def _check(spark, rows):
    """Rows of the result are true, and cover exactly the words that a plain search finds."""
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, at int")
    words = {i: (t or "").lower().split() for i, t in rows}
    covered = defaultdict(set)
    for r in suffixes.repeated_passages(docs, 50).collect():
        assert r.doc_id != r.other_id and r.n_words >= 50
        own = words[r.doc_id][r.start_word:r.start_word + r.n_words]
        assert len(own) == r.n_words and own == words[r.other_id][r.other_start:r.other_start + r.n_words]
        covered[r.doc_id].update(range(r.start_word, r.start_word + r.n_words))
    assert covered == {i: c for i, c in _covered(rows, 50).items() if c}


def test_finds_all_repeated_passages(spark):
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(n))
    shared = [text(n) for n in (50, 51, 60, 200, 49)]
    rows = [(i, f"{text(rng.randint(0, 90))} {shared[i % 5]}\n{text(rng.randint(0, 90))}") for i in range(60)]
    rows += [(100 + i, rows[3][1].upper() if i % 2 else rows[3][1]) for i in range(8)]
    rows += [(200, None), (201, ""), (None, rows[3][1]), (202, "same " * 400), (203, text(3000))]
    _check(spark, rows)


def test_near_copies_and_shared_templates(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    base, template = words(400), words(40)
    rows = [(i, " ".join(w if rng.random() > 0.05 else f"x{rng.randrange(10**6)}" for w in base)) for i in range(300)]
    for i in range(240):
        passage = template + words(12)
        rows += [(1000 + 2 * i + k, " ".join(words(30) + passage + words(30))) for k in range(2)]
    _check(spark, rows)


def test_pairs_behind_a_frequent_opening(spark):
    opening = " ".join(f"o{k}" for k in range(45))
    rows = [(i, f"{opening} " + " ".join(f"p{i % 3000}x{k}" for k in range(15))) for i in range(6000)]
    rows += [(6000, f"{opening} often said " * 3000)]
    rows += [(6001, f"{opening} often said {opening}")]
    _check(spark, rows)


def test_empty_table(spark):
    assert suffixes.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
