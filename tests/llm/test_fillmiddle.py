"""Cuts and forms against a plain loop over regular expression matches."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from pitchlake.llm.fillmiddle import WaveletMatrix, fill_in_middle, restored_text

WORDS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    None, "", " ", "one", "one ", " one  two\n\nthree\t", "é 漢字 wörd 👍🏽 x", "   ", "has <M> inside", "<P", "<S <S> x",
    "a<\nb<P c< <", "word " * 50_000, "\n" * 300, "x" * 70_000, "\x00 \x0b nul",
]


def _expected(doc_id, text):
    text = text or ""
    tokens = WORDS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    low, high = sorted([h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)])
    p, m, s = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h4 % 100 < 80:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_every_text_is_cut_and_restored(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS * 12)] + [(None, "no id at all"), (3, "one"), (-5, "minus five")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, n string")
    got = fill_in_middle(docs, seed=42).select("*", restored_text("output", "form").alias("restored")).collect()
    assert len(got) == len(rows)
    want = {(i, text or ""): _expected(i, text) for i, text in rows}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == want[r.doc_id, r.text]
        assert r.restored == r.text
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), seed=1).count() == 0


def test_ranks_and_selection_match_plain_counts():
    classes = np.random.default_rng(2).integers(0, 6, 500).astype(np.uint8)
    matrix = WaveletMatrix(classes)
    places = np.arange(501)
    for kinds in ((0,), (2, 3), (1, 3, 5)):
        before = np.concatenate([[0], np.cumsum(np.isin(classes, kinds))])
        assert (matrix.count(kinds, places) == before).all()
        assert (matrix.select(kinds, np.arange(before[-1] + 1)) == np.searchsorted(before, np.arange(before[-1] + 1))).all()
