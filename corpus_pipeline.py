"""Clean a raw corpus and turn it into tokens, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything that the
stage before it kept. All but the last return the columns of ``documents``.
Null and empty texts, null and repeated ids, repeated rows and an empty table are
treated as each stage's operator says; none of them stops the pipeline.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import decontaminate, jobs, quality, simhash
from pitchlake.llm.lines import with_kept_text
from pitchlake.workspace import Scratch

QUALITY_LIMIT = 0.3

# Columns that the stages read or bring up to date.
OWN_COLUMNS = ("doc_id", "text", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_all_columns(stage: Stage) -> Stage:
    """A stage that returns every column of ``documents``, whatever its name: all but ``OWN_COLUMNS``
    pass it as one value, so that none can clash with a column that an operator adds."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [F.col(f"`{c}`") for c in docs.columns if c not in OWN_COLUMNS]
        if not others:
            return stage(spark, docs, tables_dir)
        own = [c for c in docs.columns if c in OWN_COLUMNS]
        kept = stage(spark, docs.select(*own, F.struct(*others).alias("others")), tables_dir)
        return kept.select(*[F.col(c) if c in own else F.col("others").getField(c).alias(c) for c in docs.columns])

    return run


@carrying_all_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scores = quality.score_quality(docs, jobs.quality_model(spark, tables_dir))
    return scores.where(f"score >= {QUALITY_LIMIT}").select(docs.columns)


@carrying_all_columns
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them hold."""
    return with_kept_text(jobs.cut_repeated_lines(docs, min_docs=10), docs.columns)


@carrying_all_columns
def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


@carrying_all_columns
def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any ten-word passage of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontaminate.contamination(docs, items, window_words=10).where("not contaminated").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts, and digests of the token ids and of the text decoded from them."""
    return jobs.token_digest(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_documents),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, tables_dir), name)
    return docs
