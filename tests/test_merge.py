"""Repairing a kept table: made-up rows with written-out changes."""

from __future__ import annotations

from pitchlake.operators.merge import apply_changes, changed_keys, table_changes


def test_changes_turn_the_kept_table_into_the_right_one(spark):
    kept = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("c", 3, "y")], "k string, n int, s string")
    right = spark.createDataFrame([("a", 1, None), ("b", 2, None), ("d", 4, "z")], "k string, n int, s string")
    changes = table_changes(kept, right, "k")
    assert {(r.k, r.action) for r in changes.collect()} == {("b", "update"), ("c", "delete"), ("d", "insert")}
    repaired = apply_changes(kept, changes, "k")
    assert sorted(map(tuple, repaired.collect()), key=str) == sorted(map(tuple, right.collect()), key=str)
    assert table_changes(repaired, right, "k").isEmpty()
    assert table_changes(apply_changes(repaired, changes, "k"), right, "k").isEmpty()


def test_changes_are_also_found_by_digest(spark):
    columns = "k string, n int, m int, s string"
    kept = spark.createDataFrame([("a", 1, None, "x"), ("b", 2, 2, None), ("c", 3, 3, "y"), ("e", None, None, None)], columns)
    right = spark.createDataFrame([("a", None, 1, "x"), ("b", 2, 2, None), ("d", 4, 4, "z"), ("e", None, None, "")], columns)
    found = {(r.k, r.action) for r in changed_keys(kept, right, "k").collect()}
    assert found == {("a", "update"), ("c", "delete"), ("d", "insert"), ("e", "update")}
    assert found == {(r.k, r.action) for r in table_changes(kept, right, "k").collect()}
