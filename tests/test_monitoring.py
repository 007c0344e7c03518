"""Reports on what landed in the lake."""

from __future__ import annotations

import datetime as dt
import re

from pitchlake.plans import monitoring


def test_repeats_are_found_without_moving_whole_records(spark):
    schema = "item struct<id: long, name: string, tags: array<string>>, landed_at timestamp, file_path string"
    at = [dt.datetime(2024, 1, 1, 0, 0, 0, micros) for micros in (1, 2)]
    items = [(1, None, ["a", None]), (1, None, ["a", None]), (1, "null", ["a", None]), (1, None, ["a"]), (None, None, None), None, None]
    feed = spark.createDataFrame([(item, at[0], "f") for item in items] + [(None, moment, "g") for moment in at], schema)
    found = monitoring.duplicate_feed_records({entity: feed for entity in monitoring.ENTITIES})
    assert sorted(map(tuple, found.collect())) == [(entity, "f", 7, 5, 2) for entity in monitoring.ENTITIES]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any("item#" in keys for keys in re.findall(r"keys=\[(.*?)\]", plan))
