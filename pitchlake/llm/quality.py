"""Document quality by a vote of the nearest labelled documents in a latent space.

Terms describe the surface of a text: pairs of neighbouring character kinds,
and words that repeat. A truncated singular value decomposition of the weighted
terms of a labelled sample gives the latent space. Every document is compared
with every sample document there, in blocks, by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.llm.arrowtext import WHITE_SPACE, find_words, text_slices, xxh64_of_ranges

SAMPLE_ROWS = 4096  # bound of the labelled sample that is fitted and broadcast
DIMENSIONS = 48
NEIGHBOURS = 15
BLOCK_ROWS = 1024

# Kinds of bytes: letters, capitals, digits, blanks, line ends, each punctuation mark, the rest.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
KINDS = len(_MARKS) + 6
KIND = np.zeros(256, np.int64)
KIND[97:123] = KIND[128:] = 1
KIND[65:91], KIND[48:58], KIND[[32, 9]], KIND[[10, 13]] = 2, 3, 4, 5
KIND[_MARKS] = np.arange(6, KINDS)
TERMS = KINDS * KINDS + 2


def term_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Counts of the surface terms (float32, one row per text), slice by slice."""
    for piece in text_slices(column):
        rows = piece.last - piece.first
        counts = np.zeros((rows, TERMS), np.float32)
        kinds = KIND[piece.data]
        if len(kinds) > 1:
            owner = np.repeat(np.arange(rows), np.diff(piece.offsets))
            within = owner[1:] == owner[:-1]
            pairs = (owner[1:] * (KINDS * KINDS) + kinds[:-1] * KINDS + kinds[1:])[within]
            counts[:, :-2] = np.bincount(pairs, minlength=rows * KINDS * KINDS).reshape(rows, -1)
        words = find_words(piece, ~WHITE_SPACE)
        if len(words.starts):
            hashes = xxh64_of_ranges(piece.data, words.starts, words.ends)
            row = np.repeat(np.arange(rows), np.diff(words.bounds))
            twice = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
            counts[:, -2] = np.bincount(row[1:][twice], minlength=rows)
            distinct = np.unique(hashes ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
            counts[:, -1] = np.bincount(row, minlength=rows) - np.bincount(row[distinct], minlength=rows)
        yield counts


@dataclass
class NeighbourVote:
    """Weights of the terms, the latent axes, and the labelled sample in that space."""

    weights: np.ndarray
    axes: np.ndarray
    sample: np.ndarray
    labels: np.ndarray
    base: float

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> NeighbourVote:
        """Fit on term counts and 0/1 labels; without any rows every score is one half."""
        n = len(labels)
        if not n:
            none = np.zeros((0, 1), np.float32)
            return cls(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), none, np.zeros(0, np.float32), 0.5)
        weights = np.log((n + 1) / ((counts > 0).sum(0) + 1)).astype(np.float32)
        terms = _unit(np.log1p(counts) * weights)
        values, vectors = np.linalg.eigh(terms.T @ terms)
        axes = np.ascontiguousarray(vectors[:, ::-1][:, :DIMENSIONS], np.float32)
        return cls(weights, axes, _unit(terms @ axes), labels.astype(np.float32), float(labels.mean()))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Mean label of the nearest sample documents, weighted by cosine; with the base rate as one weak vote."""
        if not len(self.labels):
            return np.full(len(counts), self.base)
        out = []
        for first in range(0, len(counts), BLOCK_ROWS):
            places = _unit(_unit(np.log1p(counts[first:first + BLOCK_ROWS]) * self.weights) @ self.axes)
            cosines = places @ self.sample.T
            near = np.argpartition(-cosines, min(NEIGHBOURS, cosines.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
            votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 0.0) ** 4
            out.append((votes * self.labels[near]).sum(1) + 0.1 * self.base)
            out[-1] = out[-1] / (votes.sum(1) + 0.1)
        return np.clip(np.concatenate(out), 0.0, 1.0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality(sample: DataFrame) -> NeighbourVote:
    """Fit on a bounded sample with ``text`` and ``label``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.uint32).tobytes() for counts in term_counts(batch.column(0)) for row in counts]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["counts", "label"])

    got = sample.select("text", F.col("label").cast("int")).mapInArrow(run, "counts binary, label int").toArrow()
    counts = np.frombuffer(b"".join(got["counts"].to_pylist()), np.uint32).reshape(-1, TERMS).astype(np.float32)
    order = np.lexsort((*counts.T[-8:], counts.sum(1)))  # a fixed order, whatever order tasks end in
    return NeighbourVote.fit(counts[order], got["label"].to_numpy()[order])


def score_quality(docs: DataFrame, model: NeighbourVote, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) added; null and empty texts get the base rate.

    Rows stay as they are, repeated or not. A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by SAMPLE_ROWS
    rows = docs.drop("score")
    place = rows.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            scores = [shared.value.score(counts) for counts in term_counts(column)]
            yield batch.append_column("score", pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64()))

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("score", T.DoubleType())]))
