"""Byte-pair encoding of whole corpora, sharing the work on common word prefixes.

The distinct new words of a batch go into a trie. One depth-first walk gives
every node the last token of the encoding of the text from the root to it. That
token, and the node where it begins, are all that is needed to encode longer
words, so a prefix is encoded once however many words begin with it.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

END = float("inf")
BYTES = [bytes([b]) for b in range(256)]
CACHED_WORDS = 300_000
CACHED_STEPS = 1_000_000
SLICE_ROWS = 256


def _byte_characters() -> str:
    """The printable stand-in of every byte: itself where printable, else from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b) if b in printable else chr(next(others)) for b in range(256))


class BpeTokenizer:
    """Encodes and decodes by a tokenizer file (JSON) of a byte-level BPE with word ends.

    Only what such files hold is supported: NFC, white space and lower-case
    normalisation, a split pattern, and special tokens found in the raw text.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("not a lower-casing BPE tokenizer with word ends")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"]
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {s: i.to_bytes(4, "little") for s, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.names = [""] * (1 + max([*self.vocabulary.values(), *special.values()]))
        for name, token in [*self.vocabulary.items(), *special.items()]:
            self.names[token] = name
        self.packed = [token.to_bytes(4, "little") for token in range(len(self.names))]
        self._match_tokens()

        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for order, (left, right) in enumerate(model["merges"]):
            pair = self.vocabulary[left], self.vocabulary[right]
            self.rank[pair] = order
            self.parts[self.vocabulary[left + right]] = (*pair, order)
        self.edges: tuple[dict, dict] = ({}, {})
        self.fitting: dict[int, bool] = {}
        self.steps: dict[int, int] = {}
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}

    def _match_tokens(self) -> None:
        """An automaton that reads bytes and knows all tokens that end at each.

        A state is the longest run of bytes just read with which a token begins.
        ``follow`` holds its next states by byte, ``shorter`` the state of the next
        shorter such run; ``inner`` and ``final`` have (length, token) for the tokens that end
        there inside a word and at its end, longest first.
        """
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        self.follow: list[dict[int, int]] = [{}]
        self.shorter, self.inner, self.final = [0], [()], [()]
        for name, token in self.vocabulary.items():
            text = name.removesuffix(self.word_end)
            state = 0
            for character in text:
                byte = byte_of[character]
                if byte not in self.follow[state]:
                    self.follow[state][byte] = len(self.follow)
                    self.follow.append({})
                    self.shorter.append(0)
                    self.inner.append(())
                    self.final.append(())
                state = self.follow[state][byte]
            (self.inner if text == name else self.final)[state] = ((len(text), token),)
        level = list(self.follow[0].values())
        while level:
            below = []
            for state in level:
                shorter = self.shorter[state]
                self.inner[state] += self.inner[shorter]
                self.final[state] += self.final[shorter]
                for byte, longer in self.follow[state].items():
                    self.shorter[longer] = self._next(shorter, byte)
                    below.append(longer)
            level = below

    def _next(self, state: int, byte: int) -> int:
        """The state after one more byte."""
        while byte not in self.follow[state]:
            if not state:
                return 0
            state = self.shorter[state]
        return self.follow[state][byte]

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge of ``token`` while it is built up, each with the
        order of the merge that ends it; side 0 is the left edge, 1 the right."""
        known = self.edges[side].get(token)
        if known is None:
            if token in self.parts:
                *children, order = self.parts[token]
                inner = self._edge(children[side], side)
                known = [*inner[:-1], (inner[-1][0], order), (token, END)]
            else:
                known = [(token, END)]
            self.edges[side][token] = known
        return known

    def _fits(self, pair: int) -> bool:
        """Whether merging the text of two tokens leaves them as these two; kept in ``fitting``.

        ``pair`` is the first token shifted by 32 bits, plus the second. Follows
        the merges in order on both sides of the boundary; the tokens stand if no
        pair across the boundary would have merged earlier.
        """
        before, after = self._edge(pair >> 32, 1), self._edge(pair & 0xFFFFFFFF, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = before[i], after[j]
            across = self.rank.get((a, b), END)
            stands = across >= a_until or across > b_until
            if not stands or a_until == b_until == END:
                self.fitting[pair] = stands
                return stands
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _learn(self, words: Iterable[str]) -> None:
        """Encode new words by one depth-first walk through their trie.

        A word alone below a node is kept there whole. Of the tokens that end a
        text, exactly one fits the last token of the text before it.
        """
        root: dict = {}
        longest = 0
        for word in words:
            node = root
            text = word.encode()
            for depth, byte in enumerate(text, 1):
                below = node.get(byte)
                if below is None:
                    node[byte] = text, word
                    break
                if type(below) is tuple:
                    other = below[0]
                    below = node[byte] = {-1: below[1]} if len(other) == depth else {other[depth]: below}
                node = below
            else:
                node[-1] = word
            longest = max(longest, len(text))
        # last[d], ids[d]: the last token and all tokens of the path's first d bytes.
        last, ids, packed = [0] * (longest + 1), [b""] * (longest + 1), self.packed
        known_step, inner, final, fitting = self.steps.get, self.inner, self.final, self.fitting
        stack: list = [(0, 0, b"", root)]
        while stack:
            depth, state, run, node = stack.pop()
            for byte in run:
                step = state << 8 | byte
                state = known_step(step)
                if state is None:
                    state = self.steps[step] = self._next(step >> 8, byte)
                depth += 1
                for size, token in inner[state]:
                    begin = depth - size
                    pair = last[begin] << 32 | token
                    if not begin or (fitting[pair] if pair in fitting else self._fits(pair)):
                        last[depth] = token
                        ids[depth] = ids[begin] + packed[token]
                        break
                else:
                    raise ValueError(f"no encoding for a word of {depth} bytes or more")
            if type(node) is tuple:
                text, word = node
                state = self._next(state, text[-1])
                depth += 1
            else:
                word = node.pop(-1, None)
                for byte, below in node.items():
                    stack.append((depth, state, below[0][depth:-1] if type(below) is tuple else BYTES[byte], below))
            if word is not None:
                for size, token in final[state]:
                    begin = depth - size
                    pair = last[begin] << 32 | token
                    if not begin or (fitting[pair] if pair in fitting else self._fits(pair)):
                        self.words[word] = ids[begin] + packed[token]
                        break
                else:
                    raise ValueError(f"no encoding for {word!r}")

    def _split_words(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # Capital sigma lower-cases by itself, not by its place in the word.
        return self.split.findall(text.replace("Σ", "σ").lower())

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text as little-endian unsigned 32-bit numbers."""
        split: list[list[str]] = []
        for text in texts:
            if self.special_pattern and "<" in text:
                pieces = self.special_pattern.split(text)
            else:
                pieces = [text]
            words: list[str] = []
            for k, piece in enumerate(pieces):
                words += [piece] if k % 2 else self._split_words(piece)
            split.append(words)
        if len(self.words) > CACHED_WORDS:
            # Words that are still in use come back from here one by one.
            self.older_words, self.words = self.words, {}
        for cache in (self.fitting, self.steps):
            if len(cache) > CACHED_STEPS:
                cache.clear()
        if not self.words:
            self.words.update(self.special)
        new = {w for words in split for w in words}.difference(self.words)
        again = new.intersection(self.older_words)
        self.words.update(zip(again, map(self.older_words.__getitem__, again)))
        self._learn(new - again)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' texts joined by spaces, as the file, which names no decoder, implies."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_loaded: dict[int, BpeTokenizer] = {}


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids and the text decoded from them, for every row.

    Returns ``id_col``, ``n_tokens``, ``token_ids`` (binary, little-endian
    unsigned 32-bit) and ``decoded``. Null and empty texts have no tokens.
    Rows stay as they are, repeated or not; other columns are ignored. The
    tokenizer file is read once, here, and sent to the executors.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _loaded:
            _loaded[key] = BpeTokenizer(definition.value)
        tokenizer = _loaded[key]
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(first, SLICE_ROWS)
                ids = tokenizer.encode_batch([t or "" for t in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(map(tokenizer.decode, ids), pa.string())],
                    [id_col, "n_tokens", "token_ids", "decoded"],
                )

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(
        run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_tokens long, token_ids binary, decoded string"
    )
