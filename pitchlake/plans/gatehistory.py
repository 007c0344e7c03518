"""When data quality broke: the failures of every data check after each day's landings.

A newly landed row can only change what is known about its own match or
standing. So a run compares the staged row of each key that landed with the one
kept before, and stores by how much each landing day changed the number of
violations. Running totals over the days give the failures that a full refresh
and its checks would find on each of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.time import utc_date
from pitchlake.operators.bucketed import BucketedTables
from pitchlake.operators.dedup import latest_per_key, remaining_columns
from pitchlake.plans import checks, staging
from pitchlake.workspace import Scratch

# Staged rows without a team. However many there are, they make one row of the team dimension.
_TEAMLESS = "teamless"
_COUNTS = [*checks.MATCH_RULES, _TEAMLESS]


def _with_changes(rows: DataFrame, keys: Sequence[str], ties: Sequence[str], rules: Mapping[str, str]) -> DataFrame:
    """The latest row of each key and landing day, and by how much that day changed the number of rows breaking each rule.

    ``landed_on`` is null for the row kept from earlier runs. ``place`` is 1 for the row that staging chooses. All rows
    of a key are brought together once.
    """
    per_day = latest_per_key(rows.repartition(*keys), [*keys, "landed_on"], "ingestion_date", ties)
    best_first = [F.col("ingestion_date").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties]]
    counts = [F.coalesce(F.expr(rule), F.lit(False)).cast("int").alias(name) for name, rule in rules.items()]
    ranked = per_day.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first)))
    days = Window.partitionBy(*keys).orderBy(F.col("landed_on").asc_nulls_first())
    chosen = ranked.withColumn("now", F.min(F.struct("place", *counts)).over(days)).withColumn("before", F.lag("now").over(days))
    return chosen.select(*ranked.columns, *[
        (F.col(f"now.{name}") - F.coalesce(F.col(f"before.{name}"), F.lit(0))).alias(name) for name in rules
    ])


def add_landings(store: BucketedTables, fixtures: DataFrame, standings: DataFrame, until: dt.date) -> None:
    """Count the violations that rows landed since the last run, up to the end of ``until``, brought or mended.

    The feeds have ``landed_at`` next to their records. ``until`` is a UTC day that is
    over; a run for a day that was counted before changes nothing.
    """
    if store.as_of and until <= store.as_of:
        return
    scratch = Scratch(store.spark, "check-history")
    midnight = dt.datetime(until.year, until.month, until.day, tzinfo=dt.timezone.utc)
    staged = {
        "stg_fixtures": (
            fixtures, staging.fixture_rows, staging.keyed_fixture_rows, ["fixture_id"], staging.STG_FIXTURES_COLUMNS,
            {
                **checks.MATCH_RULES, "not_null_total_goals": "home_score + away_score is null",
                _TEAMLESS: "home_team_id is null or away_team_id is null",
            },
        ),
        "stg_standings": (
            standings, staging.standing_rows, staging.keyed_standing_rows, ["league_id", "team_id"],
            staging.STG_STANDINGS_COLUMNS, {_TEAMLESS: "team_id is null"},
        ),
    }
    days = None
    for name, (feed, flatten, with_key, keys, columns, rules) in staged.items():
        new = feed.where(F.col("landed_at") < F.lit(midnight + dt.timedelta(days=1)))
        if store.as_of:
            new = new.where(F.col("landed_at") >= F.lit(midnight - (until - store.as_of) + dt.timedelta(days=1)))
        new = new.withColumn("landed_on", utc_date(F.col("landed_at")))
        ties = remaining_columns(columns, [columns[0], *keys, "ingestion_date"])
        rows = flatten(new, ("landed_on",))
        if name in store:
            rows = rows.unionByName(store.read(name).withColumn("landed_on", F.lit(None).cast("date")))
        rows = scratch.keep(_with_changes(rows.drop(columns[0]), keys, ties, rules), name)
        changed = rows.where("landed_on is not null").groupBy("landed_on").agg(*[F.sum(rule).alias(rule) for rule in rules])
        # A day counts also if none of its files held a record.
        found = changed.unionByName(new.select("landed_on").distinct(), allowMissingColumns=True)
        days = found if days is None else days.unionByName(found, allowMissingColumns=True)
        store.replace(name, with_key(rows.where("place = 1")))
    changes = days.groupBy("landed_on").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS])
    if "check_changes" in store:
        changes = store.read("check_changes").unionByName(changes)
    store.replace("check_changes", changes)
    store.publish(until)


def quality_gate_history(store: BucketedTables) -> DataFrame:
    """Failures of each data check after every landing day, and their change since the day before.

    Staging and the team dimension hold one row per id, so the checks for repeated ids never fail.
    """
    counted = {**{name: name for name in checks.MATCH_RULES}, "not_null_team_id": _TEAMLESS}
    stack = ", ".join(f"'{table}', '{check}', {counted.get(check, '0L')}" for table, check in checks.CHECKS)
    changes = store.read("check_changes").selectExpr(
        "landed_on", f"stack({len(checks.CHECKS)}, {stack}) as (table_name, check_name, added)"
    )
    days = Window.partitionBy("check_name").orderBy("landed_on")
    total = F.sum("added").over(days)
    failures = F.when(F.col("check_name") == "not_null_team_id", F.least(total, F.lit(1))).otherwise(total)
    return changes.withColumn("failures", failures).select(
        "landed_on", "table_name", "check_name", "failures",
        (F.col("failures") - F.coalesce(F.lag("failures").over(days), F.lit(0))).alias("change"),
    )
