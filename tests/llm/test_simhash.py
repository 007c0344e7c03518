"""SimHash fingerprints and groups against a plain version, pair by pair."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from pitchlake.llm import simhash
from pitchlake.operators.graph import connected_components


def _fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] if len(words) >= k else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, max_bits=3):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 12))) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one", "Two words", "ÄÖ\x0bx y z", "w" * 5000 + " a b"]
    base = [rng.choice(vocabulary) for _ in range(400)]
    for _ in range(40):
        words = list(base)
        words[rng.randrange(400)] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(3, 60))).upper() for _ in range(60)] + texts[-5:]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    got = simhash.simhash_components(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect()
    prints = {i: _fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == _components(prints)


@pytest.mark.parametrize("crowd", [1, 1024])
def test_crowded_buckets_link_the_same_fingerprints(spark, crowd):
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    prints = {}
    for i in range(60):
        value = centre if i % 3 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 5)):
            value ^= 1 << rng.randrange(64)
        prints[i] = value
    prints = {i: p for i, p in prints.items() if p not in list(prints.values())[:i]}
    table = spark.createDataFrame([(i, simhash._signed(p)) for i, p in prints.items()], "id long, fingerprint long")
    got = connected_components(simhash.fingerprint_links(table, 3, crowd), table).collect()
    assert {r.id: r.component for r in got} == _components(prints)


def test_null_ids_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "quite another text here")]
    got = simhash.simhash_components(spark.createDataFrame(rows, schema)).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == sorted(
        [(None, 4), (4, 4), (4, 4), (None, None)], key=str
    )
    assert simhash.simhash_components(spark.createDataFrame([], schema)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "x y z w", "en"), (1, "X Y Z W", "de"), (2, "not the same at all", None)],
                                 "doc_id long, text string, lang string")
    assert {tuple(r) for r in simhash.drop_near_duplicates(docs).collect()} == {
        (1, "X Y Z W", "de"), (2, "not the same at all", None)
    }


def test_one_row_stays_of_null_and_repeated_ids(spark):
    rows = [(None, "only here without an id"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (5, "A b c d"),
            (4, "another text of the same id"), (None, "twice and no id"), (None, "twice and no id")]
    got = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (None, "only here without an id"), (4, "a b c d"), (4, "another text of the same id"), (None, "twice and no id")
    ], key=str)
