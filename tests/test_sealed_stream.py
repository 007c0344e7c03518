"""Records that land after their load date is sealed are set aside, whatever the batches."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchlake.sources.schemas import FIXTURE_RECORD_DDL
from pitchlake.streaming.sealed import sealed_matches, stream_until_sealed

D = dt.date
SCHEMA = FIXTURE_RECORD_DDL + ", ingestion_date DATE, landed_at TIMESTAMP"


def record(fixture_id, load, landed_hour, goals):
    """A made-up fixture record that landed at an hour of 20 January."""
    return (
        {"id": fixture_id, "status": {"short": "FT"}}, {"id": 39, "season": 2023}, {"home": {"id": 1}, "away": {"id": 2}},
        {"home": goals, "away": 0}, load, dt.datetime(2024, 1, 20, landed_hour),
    )


RECORDS = [
    record(1, D(2024, 1, 1), 1, 0),  # nothing landed before: in time
    record(1, D(2024, 1, 9), 2, 1), record(2, D(2024, 1, 5), 2, 1),  # land together: both judged by 1 January
    record(2, D(2024, 1, 6), 3, 2),  # three days before the mark: in time
    record(2, D(2024, 1, 5), 4, 9), record(2, D(2024, 1, 5), 4, 9), record(3, D(2024, 1, 2), 5, 9),  # late
    record(1, D(2024, 1, 10), 6, 3),
]


@pytest.mark.parametrize("batches", [[8], [1, 1, 2, 1, 2, 1], [2, 6]])
def test_late_records_are_set_aside(spark, scratch, batches):
    first = 0
    for size in batches:
        part = spark.createDataFrame(RECORDS[first:first + size], SCHEMA)
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        stream = spark.readStream.schema(part.schema).parquet(f"{scratch}/inbox")
        stream_until_sealed(stream, f"{scratch}/tables", f"{scratch}/checkpoint").awaitTermination()
        first += size
    got = {(r.fixture_id, r.total_goals, r.last_loaded_at, r.late_rows) for r in sealed_matches(spark, f"{scratch}/tables").collect()}
    assert got == {(1, 3, D(2024, 1, 10), 0), (2, 2, D(2024, 1, 6), 2), (3, None, None, 1)}


def test_a_batch_is_not_held_in_memory(spark, scratch, monkeypatch):
    part = spark.createDataFrame(RECORDS, SCHEMA)
    part.write.parquet(f"{scratch}/inbox")

    def persist(*_):
        raise AssertionError("whole records of a batch must not be cached")

    monkeypatch.setattr(type(part), "persist", persist)
    stream = spark.readStream.schema(part.schema).parquet(f"{scratch}/inbox")
    stream_until_sealed(stream, f"{scratch}/tables", f"{scratch}/checkpoint").awaitTermination()
    assert sealed_matches(spark, f"{scratch}/tables").count() == 3
