"""Failures per landing day against the gate of a full refresh on that day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitchlake.functions.time import utc_date
from pitchlake.jobs import reports
from pitchlake.plans import checks, marts, staging
from pitchlake.sources.lake import read_feed_table


def full_gate(fixtures, standings, day):
    seen = [feed.where(utc_date(F.col("landed_at")) <= F.lit(day)) for feed in (fixtures, standings)]
    stg_f = staging.stage_fixtures(seen[0])
    gate = checks.quality_gate(marts.fct_matches(stg_f), marts.dim_teams(stg_f, staging.stage_standings(seen[1])))
    return {r.check_name: r.failures for r in gate.collect()}


def by_day(history):
    out = {}
    for r in history.collect():
        out.setdefault(r.landed_on, {})[r.check_name] = (r.failures, r.change)
    return out


def test_every_day_equals_a_full_refresh(spark, odd_dir):
    fixtures, standings = (read_feed_table(spark, odd_dir, t) for t in ("fixture_feed", "standing_feed"))
    found = by_day(reports.quality_gate_history(spark, odd_dir))
    days = sorted(found)
    assert days == sorted({r[0] for r in fixtures.select("landed_at").union(standings.select("landed_at")).select(
        utc_date(F.col("landed_at"))).distinct().collect()})
    for day in (days[0], days[1], days[len(days) // 2], days[-2], days[-1]):
        assert {name: failures for name, (failures, _) in found[day].items()} == full_gate(fixtures, standings, day)
    for name in found[days[0]]:
        before = 0
        for day in days:
            failures, change = found[day][name]
            assert change == failures - before
            before = failures
