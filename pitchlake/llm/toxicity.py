"""Toxicity by a factorization machine over hashed terms.

Terms are whole words, word beginnings, and characters and pairs of characters
in scripts that may be written without spaces; each is present or not. Besides a weight,
each term has a short vector, and two terms that occur together add the product
of their vectors. So a pair can count for more, or less, than its two words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.llm.arrowtext import LOWER, WORD_BYTE, find_words, text_slices, xxh64_of_ranges
from pitchlake.workspace import Scratch

SAMPLE_ROWS = 12_288  # bound of the labelled sample
HASH_BITS = 18
KEPT_TERMS = 512
FACTORS = 6
STEPS = 200
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _blank_punctuation(data: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """``data`` in lower case, with blanks for typographic and full-width punctuation among the characters at ``wide``."""
    lower = LOWER[data]
    one, two, three = (data[wide + k] for k in range(3))
    full_width = (one == 0xEF) & (two == 0xBC) & ((three < 0x90) | (three > 0x99) & (three < 0xA1))
    marks = wide[(two == 0x80) & ((one == 0xE2) | (one == 0xE3)) | full_width]
    for k in range(3):
        lower[marks + k] = 32
    return lower


def hashed_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every slice: number of rows, and the distinct (row, term) pairs as two arrays.

    A word gives itself and, if it is longer, its first eight and first four
    bytes. Characters of three bytes or more, as in Chinese, Japanese or Thai,
    also give a term each, and one with the character that follows.
    """
    shift = np.uint64(64 - HASH_BITS)
    for piece in text_slices(column):
        wide = np.flatnonzero(piece.data >= 0xE0)
        piece = replace(piece, data=_blank_punctuation(piece.data, wide))
        words = find_words(piece, WORD_BYTE)
        row = np.repeat(np.arange(piece.last - piece.first), np.diff(words.bounds))
        sizes = words.ends - words.starts
        padded = np.concatenate([piece.data, np.zeros(8, np.uint8)])
        first8 = np.ndarray((len(piece.data) + 1,), "<u8", padded, strides=(1,))[words.starts]
        eight, four = np.flatnonzero(sizes > 8), np.flatnonzero(sizes > 4)

        wide = wide[piece.data[wide] >= 0xE0]
        ends = wide + 3 + (piece.data[wide] >= 0xF0)
        wide_row = np.searchsorted(piece.offsets, wide, "right") - 1
        joined = np.flatnonzero((ends[:-1] == wide[1:]) & (wide_row[:-1] == wide_row[1:]))
        starts = np.concatenate([words.starts, wide, wide[joined]])
        whole = xxh64_of_ranges(piece.data, starts, np.concatenate([words.ends, ends, ends[joined + 1]]))

        terms = np.concatenate([
            whole >> shift, (first8[eight] * _MIX[0]) >> shift, ((first8[four] & np.uint64(0xFFFFFFFF)) * _MIX[1]) >> shift
        ]).astype(np.int64)
        rows = np.concatenate([row, wide_row, wide_row[joined], row[eight], row[four]])
        pairs = np.unique((rows << HASH_BITS) | terms)
        yield piece.last - piece.first, pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


@dataclass
class FactorizationMachine:
    """Weights and vectors of the kept terms; ``place[term]`` is a kept term's row, else -1."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: int, row: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each of ``rows`` texts."""
        at = self.place[term]
        present = np.zeros((rows, len(self.weights)), np.float32)
        present[row[at >= 0], at[at >= 0]] = 1.0
        return _sigmoid(_raw(present, self.bias, self.weights, self.factors)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def _raw(present: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = present @ factors
    return bias + present @ weights + 0.5 * ((sums**2).sum(1) - present @ (factors**2).sum(1)), sums


def train(present: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors that fit 0/1 labels, by Adam on the log loss with weight decay."""
    n, terms = present.shape
    rng = np.random.default_rng(0)
    params = [np.zeros(1, np.float32), np.zeros(terms, np.float32),
              rng.normal(0, 0.02, (terms, FACTORS)).astype(np.float32)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    for step in range(1, STEPS + 1):
        raw, sums = _raw(present, params[0][0], params[1], params[2])
        error = ((_sigmoid(raw) - labels) / n).astype(np.float32)
        by_term = present.T @ error
        gradients = [
            np.array([error.sum()], np.float32),
            by_term + 1e-4 * params[1],
            present.T @ (error[:, None] * sums) - by_term[:, None] * params[2] + 1e-3 * params[2],
        ]
        for p, g, (m, v) in zip(params, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return float(params[0][0]), params[1], params[2]


def fit_toxicity(sample: DataFrame) -> FactorizationMachine:
    """Fit on a bounded sample with ``text`` and ``label``.

    Only the terms whose frequency differs most between the labels are kept,
    so what reaches the driver is a few hundred bits per sample row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists: list[np.ndarray] = []
            for rows, row, term in hashed_terms(batch.column(0)):
                lists += np.split(term.astype(np.int32), np.searchsorted(row, np.arange(1, rows)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.list_(pa.int32())), batch.column(1)], ["terms", "label"]
            )

    rows = Scratch(sample.sparkSession, "toxicity").keep(
        sample.select("text", F.col("label").cast("int")).mapInArrow(run, "terms array<int>, label int"), "terms"
    )
    place = np.full(1 << HASH_BITS, -1, np.int64)
    total, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not total or positive in (0, total):  # nothing to tell apart: the share of label 1, or one half
        rate = np.clip(positive / total if total else 0.5, 0.001, 0.999)
        return FactorizationMachine(
            place, float(np.log(rate / (1 - rate))), np.zeros(1, np.float32), np.zeros((1, FACTORS), np.float32)
        )
    share, with_one, without = F.col("n") / total, F.col("ones") / positive, (F.col("n") - F.col("ones")) / (total - positive)
    kept = [r.term for r in rows.select(F.explode("terms").alias("term"), "label").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("ones")
    ).orderBy(F.desc(F.abs(with_one - without) / F.sqrt(share * (1 - share) + 1e-4)), "term").limit(KEPT_TERMS).collect()]
    place[kept] = np.arange(len(kept))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for terms in batch.column(0):
                at = place[np.asarray(terms.values)]
                present = np.zeros(len(kept), np.uint8)
                present[at[at >= 0]] = 1
                bits.append(np.packbits(present).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), batch.column(1)], ["bits", "label"])

    got = rows.mapInArrow(select, "bits binary, label int").orderBy("bits", "label").toArrow()
    packed = np.frombuffer(b"".join(got["bits"].to_pylist()), np.uint8).reshape(total, -1)
    present = np.unpackbits(packed, axis=1)[:, :len(kept)].astype(np.float32)
    return FactorizationMachine(place, *train(present, got["label"].to_numpy()))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) added; null and empty texts get the score of no terms.

    Rows stay as they are, repeated or not. A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the constants above alone
    rows = docs.drop("score")
    place = rows.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            scores = [shared.value.score(*terms) for terms in hashed_terms(column)]
            yield batch.append_column("score", pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64()))

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("score", T.DoubleType())]))
