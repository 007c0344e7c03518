"""The closed-form daily replay equals running the refresh job day by day.

The feeds are small rows made up for the test: a score correction, a late
file, a league change, a team first named by standings, a null team and a
repeated row.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchlake.plans import refresh, replay
from pitchlake.plans.checks import CHECKS
from pitchlake.plans.replay import replayed_matches
from pitchlake.sources.schemas import PARTITION_COLUMNS, record_columns

FIXTURE_DDL = (
    "fixture struct<id: bigint, date: string, venue: struct<id: bigint, name: string, city: string>, "
    "status: struct<short: string>>, league struct<id: bigint, name: string, country: string, season: bigint>, "
    "teams struct<home: struct<id: bigint, name: string>, away: struct<id: bigint, name: string>>, "
    "goals struct<home: bigint, away: bigint>, season bigint, league_id bigint, ingestion_date date, "
    "file_path string, landed_at timestamp"
)
STANDING_DDL = (
    "league struct<id: bigint, name: string, country: string, season: bigint, standings: array<array<"
    "struct<rank: bigint, team: struct<id: bigint, name: string>, points: bigint, goalsDiff: bigint, "
    "form: string, all: struct<played: bigint, win: bigint, draw: bigint, lose: bigint>>>>>, "
    "season bigint, league_id bigint, ingestion_date date, file_path string, landed_at timestamp"
)
PLAYER_DDL = (
    "player struct<id: bigint, name: string, firstname: string, lastname: string, nationality: string, "
    "age: bigint>, statistics array<struct<team: struct<id: bigint, name: string>, league: struct<id: bigint, "
    "name: string, country: string, season: bigint>, games: struct<position: string, rating: string, "
    "minutes: bigint>, goals: struct<total: bigint, assists: bigint>, cards: struct<yellow: bigint>>>, "
    "season bigint, league_id bigint, ingestion_date date, file_path string, landed_at timestamp"
)

D = dt.date


def at(day: dt.date, hour: int = 1) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


def fixture(fid, league, home, away, score, status, loaded, landed):
    goals = {"home": score[0], "away": score[1]} if score else {"home": None, "away": None}
    return (
        {"id": fid, "date": "2024-01-02T15:00:00+00:00", "venue": {"id": 9, "name": "Park", "city": "Town"},
         "status": {"short": status}},
        {"id": league, "name": f"League {league}", "country": "X", "season": 2023},
        {"home": {"id": home, "name": f"Team {home}"} if home else {"id": None, "name": None},
         "away": {"id": away, "name": f"Team {away}"} if away else {"id": None, "name": None}},
        goals, 2023, league, loaded, f"raw/fixtures/season=2023/league_id={league}/ingestion_date={loaded}/data.json",
        at(landed),
    )


def feeds(spark):
    d = [D(2024, 1, i) for i in range(1, 15)]
    fixtures = [
        fixture(1, 39, 1, 2, None, "NS", d[0], d[0]),
        fixture(1, 39, 1, 2, (2, 1), "FT", d[2], d[2]),
        fixture(1, 39, 1, 2, (2, 2), "FT", d[3], d[3]),       # score correction
        fixture(2, 39, 2, 3, (0, 1), "FT", d[1], d[1]),
        fixture(2, 39, 2, 3, (0, 1), "FT", d[1], d[1]),       # exact repeat
        fixture(3, 39, 3, 1, (1, 0), "FT", d[2], d[9]),       # late file, dated long before landing
        fixture(4, 39, 7, None, (1, 1), "FT", d[4], d[4]),    # null away team
        fixture(5, 39, 8, 1, (3, 0), "FT", d[5], d[5]),
        fixture(5, 40, 8, 1, (3, 0), "FT", d[8], d[8]),       # league changed: a second key
        fixture(6, 39, 9, 2, None, "PST", d[6], d[7]),        # lands one day late
        fixture(7, 39, 10, 2, (1, 2), "FT", d[11], d[11]),
    ]
    standings = [
        ({"id": 39, "name": "League 39", "country": "X", "season": 2023, "standings": [[
            {"rank": 1, "team": {"id": 10, "name": "Team 10"}, "points": 3, "goalsDiff": 1, "form": "W",
             "all": {"played": 1, "win": 1, "draw": 0, "lose": 0}}], None, []]},
         2023, 39, d[10], "raw/standings/season=2023/league_id=39/ingestion_date=2024-01-11/data.json", at(d[10])),
    ]
    players = [
        ({"id": 5, "name": "P. Five", "firstname": "P", "lastname": "Five", "nationality": "X", "age": 20},
         [{"team": {"id": 1, "name": "Team 1"}, "league": {"id": 39, "name": "League 39", "country": "X",
           "season": 2023}, "games": {"position": "G", "rating": "7.0", "minutes": 90},
           "goals": {"total": 0, "assists": 0}, "cards": {"yellow": 0}}],
         2023, 39, d[12], "raw/players/season=2023/league_id=39/ingestion_date=2024-01-13/data.json", at(d[12])),
    ]
    return (
        spark.createDataFrame(fixtures, FIXTURE_DDL),
        spark.createDataFrame(players, PLAYER_DDL),
        spark.createDataFrame(standings, STANDING_DDL),
    )


def test_closed_form_replay_equals_daily_runs(spark, scratch):
    fixtures, players, standings = feeds(spark)
    frames = {"fixtures": fixtures, "players": players, "standings": standings}
    days = sorted({r[0] for f in frames.values() for r in f.select(F.to_date("landed_at")).collect()})
    warehouse = f"file://{scratch}/warehouse"
    lenient = {name: "warn" for _, name in CHECKS}
    for k, day in enumerate(days):
        end = at(day + dt.timedelta(days=1), 0)

        def read(entity, since, end=end):
            df = frames[entity].where(F.col("landed_at") < F.lit(end))
            if since is not None:
                df = df.where(F.col("ingestion_date") >= F.lit(since))
            return df.select(*record_columns(entity), *PARTITION_COLUMNS)

        result = refresh.refresh(spark, read, warehouse, day, full_refresh=(k == 0), severities=lenient)
        assert result.published
    stepwise = refresh.read_table(spark, warehouse, "fct_matches")
    closed = replayed_matches(fixtures, players, standings)
    cols = closed.columns
    assert sorted(map(tuple, stepwise.select(*cols).collect())) == sorted(map(tuple, closed.collect()))


def test_incremental_job_equals_two_refresh_runs(spark, scratch):
    from pitchlake.jobs.refresh import incremental_refresh_matches

    fixtures, players, standings = feeds(spark)
    frames = {"fixtures": fixtures, "players": players, "standings": standings}
    tables = f"{scratch}/tables"
    for name, df in (("fixture_feed", fixtures), ("player_feed", players), ("standing_feed", standings)):
        df.write.parquet(f"{tables}/{name}.parquet")
    cut = dt.datetime(2024, 1, 7, tzinfo=dt.timezone.utc)
    warehouse = f"file://{scratch}/warehouse"
    lenient = {name: "warn" for _, name in CHECKS}

    def reader(before):
        def read(entity, since):
            df = frames[entity]
            if before is not None:
                df = df.where(F.unix_micros("landed_at") < F.lit(int(before.timestamp() * 1_000_000)))
            if since is not None:
                df = df.where(F.col("ingestion_date") >= F.lit(since))
            return df.select(*record_columns(entity), *PARTITION_COLUMNS)
        return read

    refresh.refresh(spark, reader(cut), warehouse, D(2024, 1, 6), full_refresh=True, severities=lenient)
    refresh.refresh(spark, reader(None), warehouse, D(2024, 1, 14), severities=lenient)
    stepwise = refresh.read_table(spark, warehouse, "fct_matches")
    job = incremental_refresh_matches(spark, tables, cut=cut)
    cols = job.columns
    assert sorted(map(tuple, stepwise.select(*cols).collect())) == sorted(map(tuple, job.collect()))


def test_a_row_is_not_repeated_for_each_run_that_reads_it(spark):
    day = D(2024, 1, 1)
    # Made up: the only newer load date comes with the last landing, so that every run reads all matches.
    fixtures = spark.createDataFrame([
        fixture(1, 39, 1, 2, None, "NS", day, day),
        *[fixture(i, 39, 1, 2, (1, 0), "FT", day, day + dt.timedelta(days=i)) for i in range(1, 41)],
    ], FIXTURE_DDL)
    players, standings = spark.createDataFrame([], PLAYER_DDL), spark.createDataFrame([], STANDING_DDL)
    seen = []
    real = replay.latest_winners

    def counted(rows, keys, ties):
        seen.append(rows.count())
        return real(rows, keys, ties)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "latest_winners", counted)
        matches = {r.fixture_id: r for r in replayed_matches(fixtures, players, standings).collect()}
    assert seen == [41, 0]
    assert len(matches) == 40 and matches[1].match_status == "FT"
