"""Rolling player counts from daily summaries against exact counts."""

from __future__ import annotations

import calendar
import datetime as dt
from pitchlake.plans import sketches


def exact(rows, last):
    """Distinct players and load days per league (None: all), month's end and window."""
    ends, day = [], min(d for _, d, _ in rows)
    while day <= last:
        ends.append(day.replace(day=calendar.monthrange(day.year, day.month)[1]))
        day = ends[-1] + dt.timedelta(days=1)
    out = {}
    for end in ends:
        for window in (30, 90, 365):
            for league, day, player in rows:
                if end - dt.timedelta(days=window) < day <= end:
                    for key in (league, None):
                        players, days = out.setdefault((key, end, window), (set(), set()))
                        players.add(player)
                        days.add(day)
    return {key: (len(players), len(days)) for key, (players, days) in out.items()}


def assert_close(got, want):
    got = {(r.league_id, r.as_of, r.window_days): (r.players_estimate, r.load_days) for r in got.collect()}
    assert got.keys() == want.keys()
    for key, (players, days) in want.items():
        assert got[key][1] == days
        assert abs(got[key][0] - players) <= (2 if players < 40 else 0.05 * players)


def test_late_and_repeated_loads_add_summaries(spark, scratch):
    day = dt.date(2024, 1, 31)
    loads = [
        [(39, day, k) for k in range(50)],
        [(39, day, k) for k in range(40, 60)] + [(39, dt.date(2024, 1, 1), 99), (61, dt.date(2023, 12, 31), 1)],
    ]
    for load in loads:
        raw = spark.createDataFrame([(league, d, (k,)) for league, d, k in load], "league_id long, ingestion_date date, player struct<id: long>")
        sketches.add_player_summaries(raw, f"{scratch}/summaries")
    assert_close(sketches.rolling_player_counts(spark.read.parquet(f"{scratch}/summaries")), exact(set(loads[0] + loads[1]), day))
