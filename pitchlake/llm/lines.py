"""Reversible removal of lines that many documents repeat.

A line index counts, exactly, how many documents hold each line. Next to the
counts it keeps one cuckoo filter per shard of the keys, holding the lines
that reached the limit. A filter settles most lookups from a few kilobytes;
only the lines it lets through are looked up in the counts. Cuckoo filters
allow deletions, so documents can be taken out again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.llm.textkeys import text_key
from pitchlake.workspace import list_subdirs, path_exists

WHITE = b" \t\n\x0b\x0c\r"
UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SLOTS = 4
MAX_MOVES = 500
CUT_COLUMNS = ("n_lines", "n_dropped", "kept_text")


class CuckooFilter:
    """A set of 64-bit hashes with deletion; may wrongly report about one in 8,000 others.

    Each hash leaves a 16-bit mark in one of two buckets of four slots.
    """

    def __init__(self, slots: list[int]) -> None:
        self.slots = slots
        self.mask = len(slots) // SLOTS - 1

    @classmethod
    def sized_for(cls, n: int) -> CuckooFilter:
        buckets = 1
        while buckets * SLOTS * 0.85 < max(n, 1):
            buckets *= 2
        return cls([0] * (buckets * SLOTS))

    @classmethod
    def build(cls, hashes: list[int]) -> CuckooFilter:
        n = len(hashes)
        while True:
            made = cls.sized_for(n)
            if all(map(made.add, hashes)):
                return made
            n = len(made.slots)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").tolist())

    def to_bytes(self) -> bytes:
        return np.array(self.slots, "<u2").tobytes()

    def _places(self, h: int) -> tuple[int, int, int]:
        mark = (h >> 48) & 0xFFFF or 1
        bucket = h & self.mask
        return mark, bucket, bucket ^ (mark * 0x9E3779B1 & self.mask)

    def add(self, h: int) -> bool:
        """Add a hash; false if the filter is too full, which leaves it unusable."""
        mark, bucket, other = self._places(h)
        for b in (bucket, other):
            for s in range(b * SLOTS, b * SLOTS + SLOTS):
                if not self.slots[s]:
                    self.slots[s] = mark
                    return True
        bucket = other
        for move in range(MAX_MOVES):
            s = bucket * SLOTS + move % SLOTS
            mark, self.slots[s] = self.slots[s], mark
            bucket ^= mark * 0x9E3779B1 & self.mask
            for s in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.slots[s]:
                    self.slots[s] = mark
                    return True
        return False

    def remove(self, h: int) -> None:
        """Take out a hash that was added."""
        mark, bucket, other = self._places(h)
        for b in (bucket, other):
            for s in range(b * SLOTS, b * SLOTS + SLOTS):
                if self.slots[s] == mark:
                    self.slots[s] = 0
                    return

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """For every hash (uint64), whether it may be in the set."""
        table = np.array(self.slots, np.uint16).reshape(-1, SLOTS)
        mark = (hashes >> np.uint64(48)).astype(np.uint16)
        mark[mark == 0] = 1
        bucket = (hashes & np.uint64(self.mask)).astype(np.int64)
        other = bucket ^ (mark.astype(np.int64) * 0x9E3779B1 & self.mask)
        return ((table[bucket] == mark[:, None]) | (table[other] == mark[:, None])).any(axis=1)


def line_keys(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per non-blank line of every document.

    ``text_a``, ``text_b`` identify the text, ``line`` is the position,
    ``key_a``, ``key_b`` a 128-bit hash of the line without ASCII white space
    at its ends and with A-Z lower-cased, and ``first`` marks the line's first
    occurrence in its document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, numbers, firsts, digests = [], [], [], []
            for row, text in enumerate(batch.column(2).cast(pa.large_binary())):
                seen = set()
                for number, line in enumerate((text.as_py() or b"").split(b"\n")):
                    key = line.strip(WHITE)
                    if key:
                        digest = xxhash.xxh3_128_digest(key.translate(UPPER_TO_LOWER))
                        owners.append(row)
                        numbers.append(number)
                        firsts.append(digest not in seen)
                        digests.append(digest)
                        seen.add(digest)
            keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            owner = pa.array(owners, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(numbers, pa.int32()),
                 pa.array(firsts, pa.bool_()), pa.array(keys[:, 0]), pa.array(keys[:, 1])],
                ["text_a", "text_b", "line", "first", "key_a", "key_b"],
            )

    return docs.select(*text_key(text_col), text_col).mapInArrow(
        run, "text_a long, text_b long, line int, first boolean, key_a long, key_b long"
    )


class LineIndex:
    """Document counts of lines in a folder, with ``insert``, ``delete`` and ``drop_lines``.

    Every change writes a new version of the two tables, ``counts`` and then
    ``filters``. A version without complete filters is ignored, so a run that
    broke off can simply be repeated. Keys are spread over as many shards as
    keep about ``shard_keys`` keys each.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int = 10, shard_keys: int = 100_000) -> None:
        self.spark, self.path, self.min_docs, self.shard_keys = spark, path, min_docs, shard_keys
        done = [v for v in list_subdirs(spark, path) if path_exists(spark, f"{path}/{v}/filters/_SUCCESS")]
        self.version = max(map(int, done), default=0)

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{self.version}/{table}")

    def insert(self, keys: DataFrame) -> None:
        """Count the documents whose ``line_keys`` are given."""
        self._change(keys, 1)

    def delete(self, keys: DataFrame) -> None:
        """Take out documents that were inserted before."""
        self._change(keys, -1)

    def _change(self, keys: DataFrame, sign: int) -> None:
        change = keys.where("first").groupBy("key_a", "key_b").agg((sign * F.count(F.lit(1))).alias("docs"))
        change = change.withColumn("before", F.lit(0).cast("long"))
        if self.version:
            old = self._read("counts").select("key_a", "key_b", "docs", F.col("docs").alias("before"))
            change = old.unionByName(change).groupBy("key_a", "key_b").agg(
                F.sum("docs").alias("docs"), F.sum("before").alias("before")
            )
        folder = f"{self.path}/{self.version + 1}"
        change.where("docs > 0 or before > 0").write.mode("overwrite").parquet(f"{folder}/counts")
        counts = self.spark.read.parquet(f"{folder}/counts")

        shards = max(1, -(-counts.count() // self.shard_keys))
        old_shards = self._read("filters").agg(F.max("shards")).first()[0] if self.version else None
        if old_shards is None or shards > 2 * old_shards:
            filters = self._build(counts, shards)
        else:
            filters = self._update(counts, old_shards)
        filters.write.mode("overwrite").parquet(f"{folder}/filters")
        self.version += 1

    def _shard(self, shards: int) -> Column:
        return F.pmod("key_a", F.lit(shards)).alias("shard")

    def _build(self, counts: DataFrame, shards: int) -> DataFrame:
        """New filters of all keys at the limit, from the counts."""

        def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            made = CuckooFilter.build(group["key_b"].to_numpy().view(np.uint64).tolist())
            return pd.DataFrame({"shard": [key[0]], "shards": [shards], "slots": [made.to_bytes()]})

        return counts.where(F.col("docs") >= self.min_docs).select(self._shard(shards), "key_b").groupBy(
            "shard"
        ).applyInPandas(build, "shard long, shards long, slots binary")

    def _update(self, counts: DataFrame, shards: int) -> DataFrame:
        """The old filters with the keys that crossed the limit put in or taken out."""
        now, was = F.col("docs") >= self.min_docs, F.col("before") >= self.min_docs
        moved = counts.where(now != was).select(self._shard(shards), "key_b", now.alias("enters"))

        def update(key: tuple, old: pd.DataFrame, moves: pd.DataFrame) -> pd.DataFrame:
            made = CuckooFilter.from_bytes(old["slots"][0]) if len(old) else CuckooFilter.sized_for(len(moves))
            hashes = moves["key_b"].to_numpy().view(np.uint64)
            enters = moves["enters"].to_numpy(bool)
            for h in hashes[~enters].tolist():
                made.remove(h)
            fits = all(map(made.add, hashes[enters].tolist()))
            return pd.DataFrame({"shard": [key[0]], "shards": [shards], "slots": [made.to_bytes() if fits else None]})

        updated = self._read("filters").groupBy("shard").cogroup(moved.groupBy("shard")).applyInPandas(
            update, "shard long, shards long, slots binary"
        )
        full = updated.where("slots is null").select("shard")
        rebuilt = self._build(
            counts.withColumn("shard", self._shard(shards)).join(full, "shard", "left_semi"), shards
        )
        return updated.where("slots is not null").unionByName(rebuilt)

    def frequent(self, keys: DataFrame) -> DataFrame:
        """The distinct ``key_a``, ``key_b`` among ``keys`` that at least ``min_docs`` documents hold."""
        filters = self._read("filters")
        shards = filters.agg(F.max("shards")).first()[0]
        if shards is None:  # no line has reached the limit
            return keys.select("key_a", "key_b").limit(0)
        asked = keys.where("first").select("key_a", "key_b").distinct().withColumn("shard", self._shard(shards))

        def probe(rows: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
            if not len(shard) or not len(rows):
                return rows[["key_a", "key_b"]][:0]
            held = CuckooFilter.from_bytes(shard["slots"][0]).holds(rows["key_b"].to_numpy().view(np.uint64))
            return rows.loc[held, ["key_a", "key_b"]]

        passed = asked.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(
            probe, "key_a long, key_b long"
        )
        counts = self._read("counts").where(F.col("docs") >= self.min_docs)
        return passed.join(counts, ["key_a", "key_b"], "left_semi")

    def drop_lines(self, docs: DataFrame, keys: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text`` added.

        ``keys`` are the ``line_keys`` of ``docs``. A null text counts as one
        empty line and its kept text is empty. Rows are matched by their text,
        so ids may repeat or be null. Columns of these three names are replaced.
        """
        dropped = (
            keys.join(self.frequent(keys), ["key_a", "key_b"], "left_semi")
            .select("text_a", "text_b", "line").distinct()
            .groupBy("text_a", "text_b").agg(F.collect_list("line").alias("lines"))
        )

        @F.pandas_udf("n_lines long, n_dropped long, kept_text string")
        def cut(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
            out = []
            for text, drop in zip(texts, drops):
                lines = (text or "").split("\n")
                gone = set() if drop is None else set(drop)
                kept = "\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text or ""
                out.append((len(lines), len(gone), kept))
            return pd.DataFrame(out, columns=list(CUT_COLUMNS))

        names = docs.columns
        left = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), *text_key(text_col))
        return left.join(dropped, ["text_a", "text_b"], "left").withColumn(
            "cut", cut(F.col("row").getField(text_col), "lines")
        ).select(*[F.col("row").getField(c).alias(c) for c in names if c not in CUT_COLUMNS], "cut.*")


def with_kept_text(cut: DataFrame, columns: list[str]) -> DataFrame:
    """The result of ``drop_lines`` as documents: kept text as ``text``, ``n_chars`` to match."""
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast(T.LongType())}
    return cut.select(*[new[c].alias(c) if c in new else F.col(c) for c in columns])
