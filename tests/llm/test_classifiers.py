"""Quality and toxicity scores: accuracy on documents held out of training, and odd tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pitchlake.llm import jobs
from pitchlake.llm.labelled import training_sample
from pitchlake.llm.quality import fit_quality, score_quality
from pitchlake.llm.toxicity import fit_toxicity, score_toxicity


@pytest.mark.parametrize("job, label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, medium_dir, job, label):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored = job(spark, medium_dir)
    assert scored.count() == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", F.col(label).alias("truth")).collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.truth for r in rows) / len(rows) > 0.9


def test_a_pair_of_words_can_matter_more_than_either(spark):
    """Made-up texts: toxic only where the two words meet."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = [rng.choice(["calm", "plain", "green", "river"]) for _ in range(5)]
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["dreadful"] * insult + ["neighbours"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = score_toxicity(table, fit_toxicity(table)).collect()
    assert sum((r.score > 0.5) == (r.label == 1) for r in scored) > 590


def test_whole_words_and_text_without_spaces_count(spark):
    """Made-up texts: toxic by the end of a long word, by a word in quotes, or by two characters amid others."""
    rng = random.Random(2)
    rows = []
    for i in range(900):
        toxic = rng.random() < 0.5
        run = lambda: "".join(rng.choices("天地人山水火木金土日月年", k=rng.randint(3, 12)))
        text = [
            f"plain {rng.choice(['green', 'river'])} {'understatement' if toxic else 'understanding'}",
            f"{run()}，{run()}{'坏蛋' if toxic else '好友'}{run()}。",
            f"calm \u201c{'dreadful' if toxic else 'splendid'}\u201d{run()}",
        ][i % 3]
        rows.append((i, text, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = score_toxicity(table, fit_toxicity(table.where("doc_id < 600"))).where("doc_id >= 600").collect()
    assert sum((r.score > 0.5) == (r.label == 1) for r in scored) > 290


@pytest.mark.parametrize("fit, score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_odd_tables(spark, fit, score):
    docs = spark.createDataFrame(
        [(None, "Some text.", 1), (1, None, 1), (1, "", 2), (2, "é" * 300_000, 3), (2, "a b " * 5000, 3)],
        "doc_id long, text string, score int",
    )
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, label int")
    for sample in (training_sample(docs, labels, "label", F.lit(False), 10),
                   training_sample(docs, labels.limit(0), "label", F.lit(False), 10)):
        got = [r.score for r in score(docs, fit(sample)).collect()]
        assert len(got) == 5 and all(0 <= s <= 1 for s in got)
    assert score(docs.limit(0), fit(sample)).count() == 0
