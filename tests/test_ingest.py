"""Fetching, judging and landing API answers, with an in-process transport.

Every body below is made up for the test; no network is used.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from pitchlake.plans import ingest
from pitchlake.plans.staging import stage_fixtures
from pitchlake.sources.lake import read_raw, read_raw_variant


def fixture_element(fid, home, away):
    return {
        "fixture": {"id": str(fid), "date": "2024-01-01T15:00:00+01:00",
                    "venue": {"id": 9, "name": "Park", "city": "Town"}, "status": {"short": "FT"}},
        "league": {"id": 39, "name": "League 39", "country": "X", "season": 2023},
        "teams": {"home": {"id": home, "name": f"Team {home}"}, "away": {"id": away, "name": f"Team {away}"}},
        "goals": {"home": 1, "away": "0"},
    }


class FakeApi:
    """Answers by endpoint and page; players need a retry and have two pages."""

    def __init__(self):
        self.calls = []

    def __call__(self, endpoint, params):
        self.calls.append((endpoint, params["page"]))
        if endpoint == "fixtures":
            body = {"errors": [], "paging": {"total": 1}, "response": [fixture_element(1, 1, 2), fixture_element(2, 3, 4)]}
            return 200, json.dumps(body)
        if endpoint == "players":
            if params["page"] == 1 and self.calls.count(("players", 1)) == 1:
                return 503, "<html>busy</html>"
            body = {"errors": {}, "paging": {"total": "2"}, "response": [{"player": {"id": params["page"]}}]}
            return 200, json.dumps(body)
        return 200, json.dumps({"errors": {"token": "bad"}, "response": []})


def answer(endpoint, page, day, response, total=1, status=200):
    """A made-up recorded answer for league 39 in season 2023."""
    body = json.dumps({"errors": [], "paging": {"total": total}, "response": response})
    return (day * 100 + page, endpoint, 39, 2023, page, 1, dt.datetime(2024, 1, day, 12), status, 5, body)


def test_lake_round_trip_equals_body_staging(spark, small_dir, scratch):
    responses = spark.read.parquet(f"{small_dir}/api_responses.parquet")
    lake = f"file://{scratch}/lake"
    accepted = responses.where(F.col("endpoint") == "fixtures")
    ingest.land(accepted, lake, "fixtures")
    from_lake = stage_fixtures(read_raw(spark, lake, "fixtures", layout="lines"))
    from_bodies = ingest.stage_fixtures_from_bodies(accepted)
    assert sorted(map(tuple, from_lake.collect())) == sorted(map(tuple, from_bodies.collect()))


def test_typed_and_variant_lake_scans_stage_alike(spark, odd_dir, scratch):
    from pitchlake.plans.ingest import stage_fixtures_from_elements
    from pitchlake.sources.lake import read_feed, read_raw_variant, write_raw

    lake = f"file://{scratch}/lake"
    write_raw(read_feed(spark, odd_dir, "fixtures"), lake, "fixtures")
    typed = stage_fixtures(read_raw(spark, lake, "fixtures", layout="lines"))
    untyped = stage_fixtures_from_elements(read_raw_variant(spark, lake, "fixtures", layout="lines"))
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, untyped.collect()))
    from_table = stage_fixtures(read_feed(spark, odd_dir, "fixtures"))
    assert sorted(map(tuple, typed.collect())) == sorted(map(tuple, from_table.collect()))


def test_pretty_printed_arrays_read_alike_on_both_paths(spark, scratch):
    """Made-up records in one indented array, as a person would save them."""
    folder = os.path.join(scratch, "fixtures", "season=2023", "league_id=1", "ingestion_date=2024-01-05")
    os.makedirs(folder)
    records = [{"fixture": {"id": k, "date": f"2024-01-0{k}T19:00:00+02"}, "goals": {"home": str(k)}} for k in (1, 2)]
    with open(os.path.join(folder, "data.json"), "w") as file:
        json.dump(records, file, indent=2)
    typed = stage_fixtures(read_raw(spark, scratch, "fixtures")).collect()
    untyped = ingest.stage_fixtures_from_elements(read_raw_variant(spark, scratch, "fixtures")).collect()
    assert sorted(typed, key=str) == sorted(untyped, key=str)
    assert {(r.fixture_id, r.home_score, r.match_date) for r in typed} == {
        (k, k, dt.datetime(2024, 1, k, 17)) for k in (1, 2)
    }
