"""Encoding and decoding against the tokenizers library, and the boundary rule's odd cases."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitchlake.llm.bpe import BpeTokenizer, encode_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="TOKENIZER_DIR has no word_bpe_49k.json")


def _texts():
    rng = random.Random(2)
    texts = [
        None, "", " \n", "Hello <|startoftext|>World<|endoftext|>x", "< |endoftext|>", "ΑΣΑΣ Σ İi ǅ", "café café",
        "a b\u0085c​d", "12345 ½ ² Ⅷ", "a" * 500, "ab" * 300, "it's we'VE DON'T ''s", "日本語 한국어 🙂🙂👩‍👩‍👧",
        "ß ẞ ﬁ _a_b__", "\x01 �", "word " * 20000,
    ]
    return texts + ["".join(rng.choice("abcdeiinthanor'. \n1é") for _ in range(60)) for _ in range(500)]


def test_same_ids_and_text_as_the_library(spark):
    texts = _texts() + ["again", "again"]
    rows = [(i, t, "en", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, n_tokens int")
    got = {r.doc_id: r for r in encode_documents(docs, PATH).collect()}
    library = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids, text
        assert (got[i].n_tokens, got[i].decoded) == (len(ids), library.decode(ids, skip_special_tokens=False))


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_other_kinds_of_files_are_refused():
    with pytest.raises(ValueError):
        BpeTokenizer('{"model": {"type": "BPE"}, "normalizer": {"normalizers": [{"type": "NFD"}]}, "decoder": null}')
