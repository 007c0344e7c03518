"""Benchmark passages found in documents, against a plain search."""

from __future__ import annotations

import random
import re

from pitchlake.llm import decontaminate


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text, items, size=10):
    words, hit, found = _words(text), set(), set()
    for item, body in items:
        item_words = _words(body)
        n = min(size, len(item_words))
        windows = {tuple(item_words[i:i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(found - {None}), bool(hit)


def test_windows_match_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "WINDOWS_PER_BLOCK", 7)  # several blocks
    rng = random.Random(8)
    vocabulary = ["the", "a", "of", "É", "é", "x1"] + [f"w{k}" for k in range(12)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randint(1, 25))) for i in range(12)] + [(90, None), (91, "?!"), (None, text(11)), (3, "a a a")]
    docs = [(1, None, 5), (2, "", 5), (None, "...", 5), (2, items[4][1].upper() + "!", 5)]
    docs += [(i, text(30) + ", " + rng.choice(items[:12])[1] + "-" + text(30), 5) for i in range(30)] + [(7, "a " * 3000, 5)]
    got = decontaminate.contamination(
        spark.createDataFrame(docs, "doc_id long, text string, n_hit int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).select("doc_id", "text", "n_words", "n_hit", "item_ids", "contaminated").collect()
    assert len(got) == len(docs)
    for row in got:
        assert (row.n_words, row.n_hit, sorted(row.item_ids), row.contaminated) == _expected(row.text, items), row.text


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    row = decontaminate.contamination(docs, none).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
    assert decontaminate.contamination(docs.limit(0), none).count() == 0
