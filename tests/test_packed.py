"""Packing the small files of a lake keeps every record, at any moment and after new landings."""

from __future__ import annotations

import os

import pytest

from pitchlake.sources import packed
from pitchlake.sources.lake import read_raw
from tests.test_lake_refresh import D, land, match


def content(table):
    return sorted(map(str, table.collect()))


def parquet_files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(f"{root}/fixtures/data") for f in names if f.endswith(".parquet")}


def test_packed_lake_reads_like_the_landed_files(spark, scratch, monkeypatch):
    lake, root = f"{scratch}/lake", f"{scratch}/packed"
    for day in range(1, 13):
        land(spark, lake, "fixtures", D(2024, 1, day), [match(day, 1, 0), match(day, 1, 0), match(None, 0, 0)])
    assert packed.read_packed(spark, root, "fixtures") is None
    assert packed.pack_lake(spark, lake, root, "fixtures") == 1
    before = packed.read_packed_raw(spark, root, "fixtures")
    assert content(before) == content(read_raw(spark, lake, "fixtures", "lines"))
    [report] = packed.packing_report(packed.read_packed(spark, root, "fixtures"), "fixtures").collect()
    assert (report.files_before, report.files_after, report.rows) == (12, 1, 36)
    assert (report.first_load, report.last_load) == (D(2024, 1, 1), D(2024, 1, 12))
    files = parquet_files(root)
    assert packed.pack_lake(spark, lake, root, "fixtures") == 0 and parquet_files(root) == files

    # More records than a file takes: they are split by load date, so that a read of some days skips files.
    monkeypatch.setattr(packed, "ROWS_PER_FILE", 10)
    land(spark, lake, "fixtures", D(2024, 1, 20), [match(99, 2, 2)])
    assert packed.pack_lake(spark, lake, root, "fixtures") == 1
    assert len(content(before)) == 36  # who read before goes on with the old files
    assert content(packed.read_packed_raw(spark, root, "fixtures")) == content(read_raw(spark, lake, "fixtures", "lines"))
    recent = packed.read_packed_raw(spark, root, "fixtures", since=D(2024, 1, 12))
    assert content(recent) == content(read_raw(spark, lake, "fixtures", "lines", since=D(2024, 1, 12)))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ingestion_date,2024-01-12)" in plan
    [report] = packed.packing_report(packed.read_packed(spark, root, "fixtures"), "fixtures").collect()
    assert 1 <= report.files_after <= 1 + 37 // 10 and report.rows == 37


def test_packing_stopped_before_its_log_entry_is_not_seen(spark, scratch, monkeypatch):
    lake, root = f"{scratch}/lake", f"{scratch}/packed"
    land(spark, lake, "fixtures", D(2024, 1, 1), [match(1, 1, 0)])
    packed.pack_lake(spark, lake, root, "fixtures")
    land(spark, lake, "fixtures", D(2024, 1, 2), [match(2, 1, 0)])
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(packed, "_publish", stop)
        with pytest.raises(RuntimeError):
            packed.pack_lake(spark, lake, root, "fixtures")
    assert packed.read_packed_raw(spark, root, "fixtures").count() == 1
    assert packed.pack_lake(spark, lake, root, "fixtures") == 1
    assert content(packed.read_packed_raw(spark, root, "fixtures")) == content(read_raw(spark, lake, "fixtures", "lines"))


def test_records_move_once_however_many_there_are(spark, scratch, monkeypatch):
    lake, root, plans = f"{scratch}/lake", f"{scratch}/packed", []
    for day in (1, 2, 3):
        land(spark, lake, "fixtures", D(2024, 1, day), [match(day, 1, 0)])
    frame = type(spark.range(1))
    real = frame.sortWithinPartitions

    def sort(df, *columns):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, *columns)

    monkeypatch.setattr(frame, "sortWithinPartitions", sort)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a lake whose size Spark does not take for small
    try:
        assert packed.pack_lake(spark, lake, root, "fixtures") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
