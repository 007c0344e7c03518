"""Ingestion: the rotation plan, landing accepted answers, and staging straight
from response bodies."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import decimal_or_null
from pitchlake.functions.time import utc_date, utc_wall_clock
from pitchlake.plans.staging import (
    keyed_fixture_rows, keyed_player_rows, latest_fixtures, latest_players, stage_standings,
)
from pitchlake.sources import api
from pitchlake.sources.lake import entity_path, typed_record, write_raw
from pitchlake.workspace import checkpoint_root, path_exists
from pitchlake.sources.schemas import PARTITION_COLUMNS

ENTITIES = ("fixtures", "players", "standings")


def rotation_plan(tracked_leagues: DataFrame, first_day, last_day) -> DataFrame:
    """The league each entity's daily fetch takes on every day of a period.

    A day takes the tracked league whose slot equals its day of year
    (1 for January 1) modulo the number of tracked leagues.
    """
    n = tracked_leagues.count()
    if n == 0:
        raise ValueError("the rotation needs at least one tracked league")
    days = tracked_leagues.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("plan_date")
    )
    slots = tracked_leagues.select("slot", "league_id")
    plan = days.join(slots, F.pmod(F.dayofyear("plan_date"), F.lit(n)) == F.col("slot"))
    return plan.select(
        "plan_date", F.explode(F.array(*[F.lit(e) for e in ENTITIES])).alias("entity"), "league_id"
    )


def landed_partitions(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct (entity, league_id, ingestion_date) present in the lake."""
    out = None
    for entity in ENTITIES:
        part = feeds[entity].select(
            F.lit(entity).alias("entity"), "league_id", F.col("ingestion_date").alias("plan_date")
        ).distinct()
        out = part if out is None else out.unionByName(part)
    return out


def missing_partitions(plan: DataFrame, landed: DataFrame) -> DataFrame:
    """Planned (day, entity, league) partitions that never landed."""
    return plan.join(landed, ["plan_date", "entity", "league_id"], "left_anti")


def _v(path: str, type_: str):
    return api.get(F.col("e"), path, type_)


def fixture_elements(responses: DataFrame) -> DataFrame:
    """Elements of accepted fixtures answers with their identifying values."""
    el = api.accepted_elements(responses, "fixtures")
    return el.select(
        "request_id", F.col("position").cast("int").alias("position"), "season", "league_id",
        "ingestion_date",
        _v("$.fixture.id", "bigint").alias("fixture_id"),
        _v("$.teams.home.id", "bigint").alias("home_team_id"),
        _v("$.teams.away.id", "bigint").alias("away_team_id"),
        _v("$.goals.home", "bigint").alias("home_score"),
        _v("$.goals.away", "bigint").alias("away_score"),
        _v("$.fixture.status.short", "string").alias("match_status"),
    )


def player_elements(responses: DataFrame) -> DataFrame:
    """Elements of accepted players answers of every page."""
    el = api.accepted_elements(responses, "players")
    return el.select(
        "request_id", F.col("position").cast("int").alias("position"), "season", "league_id",
        "page", "ingestion_date",
        _v("$.player.id", "bigint").alias("player_id"),
        F.coalesce(F.array_size(_v("$.statistics", "array<variant>")), F.lit(0)).cast("int").alias("stat_entries"),
    )


def standing_elements(responses: DataFrame) -> DataFrame:
    """Elements of accepted standings answers with group and entry counts."""
    el = api.accepted_elements(responses, "standings")
    groups = _v("$.league.standings", "array<array<variant>>")
    entries = F.aggregate(
        F.coalesce(groups, F.array().cast("array<array<variant>>")), F.lit(0),
        lambda acc, g: acc + F.coalesce(F.array_size(g), F.lit(0)),
    )
    return el.select(
        "request_id", F.col("position").cast("int").alias("position"), "season", "league_id",
        "ingestion_date",
        _v("$.league.id", "bigint").alias("payload_league_id"),
        F.coalesce(F.array_size(_v("$.league.standings", "array<variant>")), F.lit(0)).cast("int").alias("groups"),
        entries.cast("int").alias("entries"),
    )


def landing_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """Accepted elements as JSON text (``value``), with every field the API sent,
    and their partition columns."""
    return api.accepted_elements(responses, endpoint).select(
        F.to_json("e").alias("value"), *PARTITION_COLUMNS, "page"
    )


def blocked_partitions(responses: DataFrame, endpoint: str) -> DataFrame:
    """Partitions (season, league_id, ingestion_date) that must not be landed:
    a page (the first one always) without any accepted answer, or a page
    announced but never fetched."""
    judged = api.judge(responses.where(F.col("endpoint") == endpoint)).select(
        "season", "league_id", api.load_date(responses).alias("ingestion_date"),
        "page", "accepted",
    )
    per_page = judged.groupBy(*PARTITION_COLUMNS, "page").agg(F.max("accepted").alias("ok"))
    failed = per_page.groupBy(*PARTITION_COLUMNS).agg(
        F.min("ok").alias("all_ok"), F.max(F.col("ok") & (F.col("page") == 1)).alias("first_ok")
    ).where(~F.col("all_ok") | ~F.col("first_ok")).select(*PARTITION_COLUMNS)
    pending = api.pending_pages(responses.where(F.col("endpoint") == endpoint)).select(
        "season", "league_id", F.col("request_date").alias("ingestion_date")
    )
    return failed.unionByName(pending).distinct()


def land(responses: DataFrame, lake_root: str, endpoint: str) -> None:
    """Write the accepted records of an endpoint into the raw lake.

    Partitions with a failed or missing page are left out; each landed
    partition is replaced as a whole, others are untouched; nothing is
    written for empty input; write errors fail the job.
    """
    records = landing_records(responses, endpoint).join(
        blocked_partitions(responses, endpoint), list(PARTITION_COLUMNS), "left_anti"
    )
    write_raw(records, lake_root, api.ENDPOINT_ENTITY[endpoint])


def stage_fixtures_from_bodies(responses: DataFrame) -> DataFrame:
    """stg_fixtures built straight from fixtures answer bodies read by path."""
    return stage_fixtures_from_elements(api.accepted_elements(responses, "fixtures"))


def stage_fixtures_from_elements(el: DataFrame) -> DataFrame:
    """stg_fixtures from untyped fixture records (variant ``e`` plus
    ``ingestion_date``), read by path: quoted numbers are read as numbers and
    unreadable values become null."""
    flat = el.select(
        _v("$.fixture.id", "bigint").alias("fixture_id"),
        utc_wall_clock(_v("$.fixture.date", "string")).alias("match_date"),
        _v("$.league.id", "bigint").alias("league_id"),
        _v("$.league.season", "bigint").alias("season"),
        _v("$.league.name", "string").alias("league_name"),
        _v("$.league.country", "string").alias("league_country"),
        _v("$.teams.home.id", "bigint").alias("home_team_id"),
        _v("$.teams.home.name", "string").alias("home_team_name"),
        _v("$.teams.away.id", "bigint").alias("away_team_id"),
        _v("$.teams.away.name", "string").alias("away_team_name"),
        _v("$.goals.home", "bigint").alias("home_score"),
        _v("$.goals.away", "bigint").alias("away_score"),
        _v("$.fixture.venue.id", "bigint").alias("venue_id"),
        _v("$.fixture.venue.name", "string").alias("venue_name"),
        _v("$.fixture.venue.city", "string").alias("venue_city"),
        _v("$.fixture.status.short", "string").alias("match_status"),
        "ingestion_date",
    )
    return latest_fixtures(keyed_fixture_rows(flat))


def stage_players_from_bodies(responses: DataFrame) -> DataFrame:
    """stg_players built straight from players answer bodies of every page."""
    return stage_players_from_elements(api.accepted_elements(responses, "players"))


def stage_players_from_elements(el: DataFrame) -> DataFrame:
    """stg_players from untyped player records (variant ``e`` plus ``ingestion_date``)."""
    entries = el.select(
        _v("$.player.id", "bigint").alias("player_id"),
        _v("$.player.name", "string").alias("App_name"),
        _v("$.player.firstname", "string").alias("first_name"),
        _v("$.player.lastname", "string").alias("last_name"),
        _v("$.player.nationality", "string").alias("nationality"),
        _v("$.player.age", "bigint").alias("age"),
        "ingestion_date",
        F.explode(_v("$.statistics", "array<variant>")).alias("s"),
    )

    def s(path: str, type_: str):
        return api.get(F.col("s"), path, type_)

    flat = entries.select(
        "player_id", "App_name", "first_name", "last_name", "nationality", "age",
        s("$.team.id", "bigint").alias("team_id"),
        s("$.team.name", "string").alias("team_name"),
        s("$.league.name", "string").alias("league_name"),
        s("$.league.country", "string").alias("league_country"),
        s("$.league.season", "bigint").alias("league_season"),
        s("$.games.position", "string").alias("position"),
        s("$.goals.total", "bigint").alias("goals"),
        decimal_or_null(s("$.games.rating", "string")).alias("rating"),
        s("$.games.minutes", "bigint").alias("minutes_played"),
        s("$.cards.yellow", "bigint").alias("yellow_cards"),
        s("$.goals.assists", "bigint").alias("assists"),
        "ingestion_date",
    )
    return latest_players(keyed_player_rows(flat))


def stage_standings_from_bodies(responses: DataFrame) -> DataFrame:
    """stg_standings built straight from standings answer bodies read by path."""
    return stage_standings_from_elements(api.accepted_elements(responses, "standings"))


def stage_standings_from_elements(el: DataFrame) -> DataFrame:
    """stg_standings from untyped league records (variant ``e`` plus ``ingestion_date``).

    Null, empty and missing groups add no entry."""
    return stage_standings(el.select(*typed_record(F.col("e"), "standings"), "ingestion_date"))


def fetch_outcomes(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """What became of each fetch, given what the lake held before.

    A fetch is an endpoint, league, season and day. ``landed`` has the fetches
    found in the lake (``endpoint`` and the partition columns): they are
    ``skipped`` without a call. The others are ``landed`` or ``empty`` when
    page 1 and every announced page were accepted, else ``failed``.
    """
    fetch = ["endpoint", *PARTITION_COLUMNS]
    asked = responses.where(F.col("endpoint").isin(*ENTITIES))
    answers = api.judge(asked).select(
        "endpoint", "season", "league_id", api.load_date(responses).alias("ingestion_date"),
        F.lit(1).alias("calls"), (F.col("accepted") & (F.col("page") == 1)).alias("first_page"), F.lit(False).alias("pending"),
        F.when(F.col("accepted"), F.array_size(api.get(F.col("v"), "$.response", "array<variant>"))).alias("records"),
    )
    pending = api.pending_pages(asked).select(
        "endpoint", "season", "league_id", F.col("request_date").alias("ingestion_date"),
        F.lit(0).alias("calls"), F.lit(False).alias("first_page"), F.lit(True).alias("pending"), F.lit(0).alias("records"),
    )
    fetches = answers.unionByName(pending).groupBy(*fetch).agg(
        F.sum("calls").alias("calls"), F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        (F.max("first_page") & ~F.max("pending")).alias("complete"),
    ).join(landed.select(*fetch, F.lit(True).alias("found")).distinct(), fetch, "left")
    outcome = (
        F.when(F.col("found"), "skipped")
        .when(F.col("complete") & (F.col("records") > 0), "landed")
        .when(F.col("complete"), "empty").otherwise("failed")
    )
    return fetches.withColumn("outcome", outcome).select(
        "endpoint", "league_id", "season", "ingestion_date", "outcome",
        F.when(F.col("outcome") == "skipped", 0).otherwise(F.col("calls")).cast("bigint").alias("calls"),
        F.when(F.col("outcome") == "landed", F.col("records")).otherwise(0).cast("bigint").alias("records"),
    )


def complete_fetches(responses: DataFrame) -> DataFrame:
    """Fetches (``endpoint`` and the partition columns) with every page accepted."""
    nothing = responses.sparkSession.createDataFrame(
        [], "endpoint string, season bigint, league_id bigint, ingestion_date date"
    )
    return fetch_outcomes(responses, nothing).where(F.col("outcome").isin("landed", "empty")).select(*nothing.columns)


def land_fetches(responses: DataFrame, fetches: DataFrame, lake_root: str) -> None:
    """Write the accepted records of the given fetches into the raw lake, each fetch whole."""
    for endpoint, entity in api.ENDPOINT_ENTITY.items():
        wanted = fetches.where(F.col("endpoint") == endpoint).select(*PARTITION_COLUMNS)
        records = landing_records(responses, endpoint)
        write_raw(records.join(wanted, list(PARTITION_COLUMNS), "left_semi"), lake_root, entity)


def daily_ingest(
    tracked_leagues: DataFrame,
    day,
    season: int,
    transport: api.Transport,
    lake_root: str,
    clock=None,
    last_day=None,
) -> DataFrame:
    """The daily ingestion job: the day's league by rotation, every page of the
    three entities fetched from executors, answers judged and landed.

    ``day`` may lie in the past, and ``last_day`` makes one run catch up on all
    days up to it. Whenever its requests are made, a fetch lands whole under
    its planned day. Fetches whose partition is already in the lake are
    skipped, so a rerun calls the API only for what is missing. Returns the summary of the rest
    (see ``daily_run_summary``). Answers are written out once (checkpointed
    inside the fetch) before they are judged and landed.
    """
    spark = tracked_leagues.sparkSession
    checkpoint_root(spark)
    plan = rotation_plan(tracked_leagues, day, last_day or day)
    folder = f"season={season}/league_id={{}}/ingestion_date={{}}"
    open_fetches = [  # the plan has one row per entity and day
        row for row in plan.collect()
        if not path_exists(spark, f"{entity_path(lake_root, row.entity)}/{folder.format(row.league_id, row.plan_date)}")
    ]
    plan = spark.createDataFrame(open_fetches, plan.schema)
    requests = plan.select(
        F.col("entity").alias("endpoint"), "league_id", F.lit(season).cast("bigint").alias("season"),
        F.col("plan_date").alias("ingestion_date"),
    )
    answers = api.fetch_all_pages(requests, transport, clock=clock or time.time).checkpoint()
    for endpoint in api.ENDPOINT_ENTITY:
        land(answers, lake_root, endpoint)
    return daily_run_summary(plan, answers)


def season_of(day: Column) -> Column:
    """The season that runs on a day: from July on the year itself, before that the last one."""
    return (F.year(day) - F.when(F.month(day) <= 6, 1).otherwise(0)).cast("bigint")


def backfill(missing: DataFrame, responses: DataFrame) -> DataFrame:
    """Which recorded fetch answers each missing partition (``plan_date``, ``entity``, ``league_id``).

    That is the complete fetch of its entity, league and season with the latest
    date. Adds ``season``, ``answered_on``, ``records`` and ``outcome``: "landed" with records,
    "empty" without any, "failed" where no such fetch exists.
    """
    nothing = responses.sparkSession.createDataFrame(
        [], "endpoint string, season bigint, league_id bigint, ingestion_date date"
    )
    complete = fetch_outcomes(responses, nothing).where(F.col("outcome") != "failed")
    latest = complete.groupBy(F.col("endpoint").alias("entity"), "league_id", "season").agg(
        F.max("ingestion_date").alias("answered_on"), F.max_by("records", "ingestion_date").alias("records")
    )
    found = missing.withColumn("season", season_of(F.col("plan_date"))).join(latest, ["entity", "league_id", "season"], "left")
    return found.select(
        "plan_date", "entity", "league_id", "season", "answered_on", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.when(F.col("answered_on").isNull(), "failed").when(F.col("records") > 0, "landed").otherwise("empty").alias("outcome"),
    )


def land_backfill(found: DataFrame, responses: DataFrame, lake_root: str) -> None:
    """Land what ``backfill`` found, each fetch whole under the planned day it answers."""
    answers = responses.withColumn("answered_on", api.load_date(responses)).drop("ingestion_date").join(
        found.where("outcome = 'landed'").select(
            F.col("entity").alias("endpoint"), "league_id", "season", "answered_on", F.col("plan_date").alias("ingestion_date")
        ), ["endpoint", "league_id", "season", "answered_on"],
    )
    for endpoint, entity in api.ENDPOINT_ENTITY.items():
        write_raw(landing_records(answers, endpoint), lake_root, entity)


def answers_for_plan(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Recorded answers to the requests of a rotation plan (same entity,
    league and UTC request day), every attempt and page."""
    wanted = plan.select(
        F.col("entity").alias("endpoint"), "league_id", F.col("plan_date").alias("_day")
    )
    return responses.withColumn("_day", utc_date(F.col("requested_at"))).join(
        wanted, ["endpoint", "league_id", "_day"], "left_semi"
    ).drop("_day")


def daily_run_summary(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """What a daily ingestion run got for each planned (day, entity, league).

    ``responses`` are the answers of the run (every attempt and page). Per
    planned fetch: answers received, accepted and rejected, records in the
    accepted answers, and whether its partition may be landed (every page
    has an accepted answer and no announced page is missing).
    """
    judged = api.judge(responses).select(
        F.col("endpoint").alias("entity"), "league_id", "season",
        api.load_date(responses).alias("plan_date"), "accepted",
        F.coalesce(F.array_size(api.get(F.col("v"), "$.response", "array<variant>")), F.lit(0)).alias("n"),
    )
    per_fetch = judged.groupBy("plan_date", "entity", "league_id", "season").agg(
        F.count("*").alias("answers"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).cast("bigint").alias("records"),
    )
    blocked = None
    for endpoint in api.ENDPOINT_ENTITY:
        part = blocked_partitions(responses, endpoint).select(
            F.lit(endpoint).alias("entity"), "season", "league_id",
            F.col("ingestion_date").alias("plan_date"), F.lit(True).alias("blocked"),
        )
        blocked = part if blocked is None else blocked.unionByName(part)
    out = plan.join(per_fetch, ["plan_date", "entity", "league_id"], "left").join(
        blocked, ["plan_date", "entity", "league_id", "season"], "left"
    )
    return out.select(
        "plan_date", "entity", "league_id", "season",
        F.coalesce("answers", F.lit(0)).alias("answers"),
        F.coalesce("accepted", F.lit(0)).alias("accepted"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        ((F.coalesce(F.col("accepted"), F.lit(0)) > 0) & F.col("blocked").isNull()).alias("landed"),
    )
