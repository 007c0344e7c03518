"""The scheduled refresh over landed files, and the run from API answers to tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pitchlake.jobs import refresh as jobs
from pitchlake.jobs.warehouse import star_from_staging
from pitchlake.plans import checks, ingest
from pitchlake.plans.refresh import read_table
from pitchlake.sources.lake import read_raw, write_raw
from pitchlake.workspace import list_subdirs

D = dt.date
ONLY_WARN = {name: "warn" for _, name in checks.CHECKS}


def land(spark, lake, entity, day, records):
    rows = [(json.dumps(r), 2023, 39, day) for r in records]
    write_raw(spark.createDataFrame(rows, "value string, season bigint, league_id bigint, ingestion_date date"), lake, entity)


def match(fixture_id, home, away, status="FT"):
    """A made-up match record."""
    return {
        "fixture": {"id": fixture_id, "date": "2023-08-11T19:00:00+00:00", "venue": {"id": 5, "name": "Park"}, "status": {"short": status}},
        "league": {"id": 39, "name": "Premier", "season": 2023},
        "teams": {"home": {"id": 1, "name": "Reds"}, "away": {"id": 2, "name": "Blues"}},
        "goals": {"home": home, "away": away},
    }


def player(player_id, nationality):
    """A made-up player record."""
    return {"player": {"id": player_id, "name": "P", "nationality": nationality}, "statistics": [{"team": {"id": 1}}]}


def state(result):
    return {r.table_name: (r.row_count, r.high_water_mark) for r in result.tables.collect()}


def test_full_then_incremental_refresh_of_a_lake(spark, scratch):
    lake, warehouse = f"{scratch}/lake", f"{scratch}/warehouse"
    land(spark, lake, "fixtures", D(2024, 1, 1), [match(10, 1, 0)])
    land(spark, lake, "fixtures", D(2024, 1, 10), [match(11, None, None, "NS")])
    land(spark, lake, "players", D(2024, 1, 10), [player(7, "A")])
    first = jobs.refresh_from_lake(spark, lake, warehouse, D(2024, 1, 10), full_refresh=True, severities=ONLY_WARN)
    assert state(first) == {
        "dim_leagues": (1, D(2024, 1, 10)), "dim_teams": (2, D(2024, 1, 10)), "dim_players": (1, D(2024, 1, 10)),
        "dim_venues": (1, D(2024, 1, 10)), "fct_matches": (2, D(2024, 1, 10)), "fct_season_standing": (0, None),
        "fct_player_season_stats": (1, D(2024, 1, 10)), "bridge_team_league": (0, None), "fct_transfers": (0, None),
        "players_snapshot": (1, None),
    }
    land(spark, lake, "fixtures", D(2024, 1, 11), [match(11, 2, 2)])
    # Landed after the lookback of three days: an incremental run does not see it.
    land(spark, lake, "fixtures", D(2024, 1, 2), [match(12, 0, 0)])
    land(spark, lake, "players", D(2024, 1, 11), [player(7, "B"), player(8, "C")])
    for _ in range(2):  # the second run of the day changes nothing
        second = jobs.refresh_from_lake(spark, lake, warehouse, D(2024, 1, 11), severities=ONLY_WARN)
        got = state(second)
        assert got["fct_matches"] == (2, D(2024, 1, 11)) and got["players_snapshot"] == (3, None)
        matches = read_table(spark, warehouse, "fct_matches").orderBy("fixture_id").collect()
        assert [(m.fixture_id, m.total_goals, m.match_status) for m in matches] == [(10, 1, "FT"), (11, 4, "FT")]
    full = jobs.refresh_from_lake(spark, lake, warehouse, D(2024, 1, 12), full_refresh=True, severities=ONLY_WARN)
    assert state(full)["fct_matches"][0] == 3 and state(full)["players_snapshot"][0] == 3


def test_load_date_filter_prunes_folders(spark, scratch):
    land(spark, scratch, "fixtures", D(2024, 1, 1), [match(10, 1, 0)])
    land(spark, scratch, "fixtures", D(2024, 1, 5), [match(11, 1, 0)])
    recent = read_raw(spark, scratch, "fixtures", layout="lines", since=D(2024, 1, 4))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "ingestion_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.fixture.id for r in recent.collect()] == [11]


def test_compressed_files_read_like_plain_ones(spark, scratch):
    rows = spark.createDataFrame([(json.dumps(match(k, k, 0)), D(2024, 1, k)) for k in (1, 2)], "value string, ingestion_date date")
    for name, compressed in (("plain", False), ("small", True)):
        write_raw(rows, f"{scratch}/{name}", "fixtures", compressed=compressed)
    plain, small = (read_raw(spark, f"{scratch}/{name}", "fixtures", layout="lines") for name in ("plain", "small"))
    assert all(path.endswith(".gz") for path in small.inputFiles()) and small.count() == 2
    assert sorted(small.collect(), key=str) == sorted(plain.collect(), key=str)


def test_tables_with_the_same_cutoff_share_staged_records(spark, scratch):
    lake, warehouse = f"{scratch}/lake", f"{scratch}/warehouse"
    land(spark, lake, "fixtures", D(2024, 1, 1), [match(10, 1, 0)])
    jobs.refresh_from_lake(spark, lake, warehouse, D(2024, 1, 1), full_refresh=True, severities=ONLY_WARN)
    second = jobs.refresh_from_lake(spark, lake, warehouse, D(2024, 1, 2), severities=ONLY_WARN)
    staged = [name for name in list_subdirs(spark, f"{second.run_dir}/staging") if name.startswith("fixtures_since")]
    assert staged == ["fixtures_since_2023-12-29"]


def test_warehouse_from_answers_equals_staging_their_complete_fetches(spark, small_dir):
    got = {r.table_name: (r.row_count, r.check_failures) for r in jobs.answers_to_warehouse(spark, small_dir).collect()}
    answers = spark.read.parquet(f"{small_dir}/api_responses.parquet").withColumn(
        "ingestion_date", F.to_date("requested_at")
    )
    fetch = ["endpoint", "season", "league_id", "ingestion_date"]
    complete = answers.join(ingest.complete_fetches(answers), fetch, "left_semi")
    star = star_from_staging(
        ingest.stage_fixtures_from_bodies(complete), ingest.stage_players_from_bodies(complete),
        ingest.stage_standings_from_bodies(complete),
    )
    failures = {}
    for row in checks.quality_gate(star.fct_matches, star.dim_teams).collect():
        failures[row.table_name] = failures.get(row.table_name, 0) + row.failures
    want = {name: (table.count(), failures.get(name)) for name, table in star.tables().items() if not name.startswith("stg_")}
    want["players_snapshot"] = (star.dim_players.count(), None)
    assert got == want and got["fct_matches"][0] > 0
