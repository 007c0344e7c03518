"""The corpus pipeline end to end on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns, name
        assert 0.3 * before < docs.count() <= before, name
    assert corpus_pipeline.run(spark, small_dir).count() == docs.count()


def test_columns_with_the_operators_own_names_come_through(spark, small_dir):
    names = ("row_key", "copy", "score", "n_words", "item_ids", "contaminated", "kept_text", "a.b")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names]
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns, name
    same = [F.count_if(F.col(f"`{name}`") == F.concat(F.lit(name), "doc_id")) for name in names]
    assert set(docs.agg(*same).first()) == {docs.count()} and docs.count() > 0


def test_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.count() == 0
