"""The corpus operators applied to a folder of tables (``<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import bpe, decontaminate, quality, simhash, toxicity
from pitchlake.llm.embeddings import near_duplicate_embeddings
from pitchlake.llm.fillmiddle import fill_in_middle, restored_text
from pitchlake.llm.html import extract_text
from pitchlake.llm.labelled import held_out, training_sample
from pitchlake.llm.lines import LineIndex, line_keys
from pitchlake.llm.neighbours import nearest_neighbours
from pitchlake.llm.suffixes import repeated_passages
from pitchlake.llm.urls import SiteRule, judge_urls
from pitchlake.workspace import Scratch

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut_repeated_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of them hold; see ``LineIndex.drop_lines``."""
    scratch = Scratch(docs.sparkSession, "lines")
    keys = scratch.keep(line_keys(docs), "keys")
    index = LineIndex(docs.sparkSession, f"{scratch.root}/index", min_docs)
    index.insert(keys)
    return index.drop_lines(docs, keys)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines kept and dropped per document, when lines found in ten documents go everywhere."""
    return cut_repeated_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_components(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def token_digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens per document, with digests of its token ids and of the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(docs, path).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the word-level BPE vocabulary and decoded again."""
    return token_digest(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words inside ten-word passages of benchmark items, and those items."""
    found = decontaminate.contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window_words=10
    )
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), "contaminated",
    )


def _judged(scored: DataFrame, parts: int, part: int) -> DataFrame:
    return scored.select(
        "doc_id", held_out("doc_id", parts, part).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )


def quality_model(spark: SparkSession, tables_dir: str) -> quality.NeighbourVote:
    """The quality classifier, fitted on labelled documents outside the test fifth."""
    return quality.fit_quality(training_sample(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), "quality",
        held_out("doc_id", 5, 0), quality.SAMPLE_ROWS,
    ))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one fifth of the ids is never trained on."""
    scored = quality.score_quality(_table(spark, tables_dir, "documents").select("doc_id", "text"), quality_model(spark, tables_dir))
    return _judged(scored, 5, 0)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one quarter of the ids is never trained on."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(training_sample(
        docs, _table(spark, tables_dir, "labels"), "toxic", held_out("doc_id", 4, 2), toxicity.SAMPLE_ROWS
    ))
    return _judged(toxicity.score_toxicity(docs.select("doc_id", "text"), model), 4, 2)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by which site rule."""
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.98 or more."""
    return near_duplicate_embeddings(_table(spark, tables_dir, "embeddings"), threshold=0.98)


def passages_in_several_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that a document shares with another."""
    return repeated_passages(_table(spark, tables_dir, "documents"), passage_words=50)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the twenty others with the largest inner product."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def fill_in_middle_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged for infilling, with digests of the result and of the text rebuilt from it."""
    cut = fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text"), seed=42)
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )
