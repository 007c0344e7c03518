"""Merges, marks, lookback and history on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchlake.jobs.refresh import upsert_matches_by_load
from pitchlake.operators.merge import (
    EMPTY_MARK, lookback, mark_value, merge_batches, upsert,
)
from pitchlake.plans import marts
from pitchlake.plans.staging import stage_fixtures
from tests.test_replay import feeds

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_replaces_inserts_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k bigint, v string")
    assert rows(upsert(target, source, "k"), "k", "v") == [(1, "a"), (2, None), (3, "c")]
    # Merging the same source again changes nothing.
    again = upsert(upsert(target, source, "k"), source, "k")
    assert rows(again, "k", "v") == [(1, "a"), (2, None), (3, "c")]


def test_upsert_newer_by_keeps_newer_target_and_source_wins_ties(spark):
    target = spark.createDataFrame(
        [(1, "old", D(2024, 1, 5)), (2, "t", D(2024, 1, 5))], "k bigint, v string, d date"
    )
    source = spark.createDataFrame(
        [(1, "older", D(2024, 1, 4)), (2, "s", D(2024, 1, 5)), (3, "new", D(2024, 1, 1))],
        "k bigint, v string, d date",
    )
    got = rows(upsert(target, source, "k", newer_by="d"), "k", "v")
    assert got == [(1, "old"), (2, "s"), (3, "new")]


def test_merge_batches_is_order_independent(spark):
    batches = spark.createDataFrame(
        [(1, "a", D(2024, 1, 1)), (1, "b", D(2024, 1, 3)), (1, "c", D(2024, 1, 2)), (2, "x", D(2024, 1, 1))],
        "k bigint, v string, d date",
    )
    merged = merge_batches(batches, "k", "d")
    assert rows(merged, "k", "v") == [(1, "b"), (2, "x")]
    one_by_one = None
    for day in (D(2024, 1, 3), D(2024, 1, 1), D(2024, 1, 2)):
        batch = batches.where(F.col("d") == F.lit(day))
        one_by_one = upsert(one_by_one, batch, "k", newer_by="d")
    assert rows(one_by_one, "k", "v") == [(1, "b"), (2, "x")]


def test_marks_and_lookback(spark):
    empty = spark.createDataFrame([], "last_loaded_at date")
    assert mark_value(empty) == EMPTY_MARK
    target = spark.createDataFrame([(D(2024, 1, 10),)], "last_loaded_at date")
    assert mark_value(target) == D(2024, 1, 10)
    src = spark.createDataFrame([(D(2024, 1, 6),), (D(2024, 1, 7),)], "ingestion_date date")
    assert rows(lookback(src, D(2024, 1, 10)), "ingestion_date") == [(D(2024, 1, 7),)]
    assert len(lookback(src, None).collect()) == 2


HISTORY_SOURCE = "player_id bigint, nationality string, age bigint"


def test_only_merged_rows_look_up_their_keys(spark, scratch, monkeypatch):
    tables, looked_up, real = f"{scratch}/tables", [], marts.fct_matches
    for name, df in zip(("fixture_feed", "player_feed", "standing_feed"), feeds(spark)):
        df.write.parquet(f"{tables}/{name}.parquet")
    monkeypatch.setattr(marts, "fct_matches", lambda rows, *dims: looked_up.append(rows.count()) or real(rows, *dims))
    merged = {(r.fixture_id, r.last_loaded_at.day): r.away_score for r in upsert_matches_by_load(spark, tables).collect()}
    assert looked_up == [8] and merged == {(1, 4): 2, (2, 2): 1, (3, 3): 0, (4, 5): 1, (5, 6): 0, (5, 9): 0, (6, 7): None, (7, 12): 2}


def test_staging_computes_keys_for_chosen_rows_only(spark):
    plan = stage_fixtures(feeds(spark)[0])._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Window")
    assert "md5(" in above and "md5(" not in below
