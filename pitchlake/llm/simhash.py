"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it. Two fingerprints that differ in at most ``max_bits`` of 64
bits agree on at least three of ``max_bits + 3`` blocks, so only fingerprints
that share three blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.arrowtext import LOWER, WHITE_SPACE, find_words, text_slices, xxh64_of_ranges
from pitchlake.operators.graph import connected_components
from pitchlake.workspace import Scratch

SHARED_BLOCKS = 3


def fingerprint_texts(column: pa.Array, shingle_words: int) -> np.ndarray:
    """The 64-bit fingerprint of every text; zero for a text without words."""
    out = np.zeros(len(column), np.uint64)
    for piece in text_slices(column):
        words = find_words(piece, ~WHITE_SPACE)
        n = len(words.starts)
        if not n:
            continue
        # The words again, each followed by one space, so that a shingle is one range of bytes.
        sizes = words.ends - words.starts
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        joined = np.full(ends[-1] + 1, 32, np.uint8)
        place = np.arange(sizes.sum()) + np.repeat(np.arange(n), sizes)
        source = place + np.repeat(words.starts - starts, sizes)
        joined[place] = LOWER[piece.data[source]]

        per_row = np.diff(words.bounds)
        last = np.repeat(words.bounds[1:] - 1, per_row)
        index = np.arange(n)
        short = np.repeat(per_row < shingle_words, per_row)
        opens = np.where(short, index == np.repeat(words.bounds[:-1], per_row), index + shingle_words - 1 <= last)
        first = np.flatnonzero(opens)
        hashes = xxh64_of_ranges(joined, starts[first], ends[np.minimum(first + shingle_words - 1, last[first])])

        begins = np.searchsorted(first, words.bounds)
        counts = np.diff(begins)
        rows = np.flatnonzero(counts)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums = np.add.reduceat(bits, begins[rows], axis=0, dtype=np.int32)
        majority = np.packbits(2 * sums > counts[rows, None], axis=1, bitorder="little")
        out[piece.first + rows] = majority.view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (64 bits in a bigint) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprint_texts(batch.column(1), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], [id_col, "fingerprint"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, fingerprint bigint")


def block_masks(max_bits: int) -> list[int]:
    """A mask for every choice of three blocks, as signed 64-bit numbers."""
    n = max_bits + SHARED_BLOCKS
    cuts = [64 * k // n for k in range(n + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, SHARED_BLOCKS)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _flips(masks: list[int], radius: int) -> list[tuple[int, int, int]]:
    """(mask number, bits to flip, how many) for up to ``radius`` bits outside each mask."""
    return [
        (k, _signed(sum(1 << b for b in chosen)), size)
        for k, mask in enumerate(masks)
        for size in range(radius + 1)
        for chosen in combinations([b for b in range(64) if not mask >> b & 1], size)
    ]


def fingerprint_links(prints: DataFrame, max_bits: int = 3, crowd: int = 1024) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct ``fingerprint`` with its ``id``. In a
    bucket (one value of three blocks) of up to ``crowd`` fingerprints every
    pair is compared. A larger bucket is linked without pairs: every member
    names the bit patterns near it, and members that name one pattern are
    linked to a member at most half the distance from it. That gives the same
    components, with work in proportion to the bucket's size.
    """
    spark = prints.sparkSession
    masks = block_masks(max_bits)
    keys = prints.select("id", "fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks
    ])).alias("mask", "block"))
    shared = keys.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = Scratch(spark, "simhash").keep(keys.join(shared, ["mask", "block"]), "buckets")

    small = members.where(F.col("size") <= crowd).drop("size")
    other = small.select("mask", "block", F.col("id").alias("other_id"), F.col("fingerprint").alias("other"))
    pairs = small.join(other, ["mask", "block"]).where(
        (F.col("fingerprint") < F.col("other"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits)
    ).select(F.col("id").alias("src"), F.col("other_id").alias("dst"))

    near = max_bits // 2
    flips = spark.createDataFrame(_flips(masks, max_bits - near), "mask int, flip long, flipped int")
    patterns = (
        members.where(F.col("size") > crowd)
        .join(F.broadcast(flips), "mask")  # a constant table: it depends on max_bits alone
        .groupBy("mask", "block", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("pattern"))
        .agg(F.min(F.when(F.col("flipped") <= near, F.col("id"))).alias("src"), F.collect_list("id").alias("ids"))
        .where(F.col("src").isNotNull() & (F.size("ids") > 1))
        .select("src", F.explode("ids").alias("dst"))
    )
    return pairs.unionByName(patterns).where("src <> dst").distinct()


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Texts are split at ASCII white space with A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; a text without words, empty or null
    has fingerprint zero and is linked like any other. Documents link when
    their fingerprints differ in at most ``max_bits`` bits.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``:
    the smallest id that can be reached over links. Repeated rows stay
    repeated. A row with a null id gets the component of its fingerprint, null
    if no row with an id has that fingerprint. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.keep(
        fingerprints(docs, shingle_words, id_col, text_col).withColumnRenamed(id_col, "id"), "fingerprints"
    )
    prints = scratch.keep(
        rows.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct"
    )
    components = connected_components(fingerprint_links(prints, max_bits), prints)
    by_print = prints.join(components, "id").select("fingerprint", "component")
    return rows.join(by_print, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``doc_id``.

    Rows without an id are grouped like all others, and one stays where no row
    of the group has an id. Of repeated rows, and of rows that share an id and
    are near-duplicates, one stays.
    """
    keyed = docs.withColumn("row_key", F.xxhash64(*docs.columns))
    groups = simhash_components(keyed.select("row_key", "text"), shingle_words, max_bits, id_col="row_key")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key"))
    kept = (
        keyed.select("row_key", "doc_id").join(groups.dropDuplicates(["row_key"]), "row_key")
        .groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    )
    same = Window.partitionBy("row_key", "doc_id").orderBy("row_key")
    return (
        keyed.join(kept, "row_key", "left_semi")
        .withColumn("copy", F.row_number().over(same)).where("copy = 1").select(docs.columns)
    )
