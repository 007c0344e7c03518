"""The warehouse refresh: raw lake to every table, checked, then published.

Storage is plain Parquet. Each run writes every table into a new run folder
and appends a row to the ``published`` log only after the quality gate
passes; readers take the newest published run. A stopped run leaves an
unpublished folder behind and a rerun starts a new folder from the same
published inputs, so it produces the same tables. Incremental runs read only
the lake partitions on or after the earliest lookback cutoff, stage them, and
merge each table's new rows into its previous published version by key.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from pitchlake.operators.merge import lookback_cutoff, mark_value, upsert
from pitchlake.plans import checks, marts, snapshot, staging

# Reads raw records of an entity loaded on or after a date (None: all).
FeedReader = Callable[[str, "dt.date | None"], DataFrame]

LOOKBACK_DAYS = 3

BUILT_TABLES = [
    "dim_leagues", "dim_teams", "dim_players", "dim_venues", "fct_matches",
    "fct_season_standing", "fct_player_season_stats", "bridge_team_league", "fct_transfers",
    "players_snapshot",
]

_PUBLISHED_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("as_of", DateType()),
    StructField("published_at", TimestampType()),
])

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("row_count", LongType()),
    StructField("high_water_mark", DateType()),
])


@dataclass
class RefreshResult:
    """What a run wrote: ``tables`` has each table's row count and newest load
    date (null where a table keeps none), ``gate`` the outcome of each check."""

    run_id: str
    run_dir: str
    published: bool
    tables: DataFrame
    gate: DataFrame


def _published_path(warehouse: str) -> str:
    return warehouse.rstrip("/") + "/published"


def _table_path(run_dir: str, table: str) -> str:
    return run_dir.rstrip("/") + "/" + table


def current_run(spark: SparkSession, warehouse: str) -> str | None:
    """The run folder of the newest published run, or None for an empty warehouse."""
    try:
        log = spark.read.schema(_PUBLISHED_SCHEMA).parquet(_published_path(warehouse))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    row = log.orderBy(F.col("as_of").desc(), F.col("published_at").desc()).select("run_id").first()
    if row is None:
        return None
    return warehouse.rstrip("/") + "/runs/" + row["run_id"]


def read_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame | None:
    """A table of the newest published run, or None."""
    run = current_run(spark, warehouse)
    return None if run is None else spark.read.parquet(_table_path(run, table))


def _write(df: DataFrame, run_dir: str, table: str) -> DataFrame:
    path = _table_path(run_dir, table)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _report(name: str, table: DataFrame) -> tuple:
    mark = F.max("last_loaded_at") if "last_loaded_at" in table.columns else F.lit(None)
    return (name, *table.agg(F.count("*"), mark).first())


def refresh(
    spark: SparkSession,
    read_feed: FeedReader,
    warehouse: str,
    as_of: dt.date,
    full_refresh: bool = False,
    severities: Mapping[str, str] | None = None,
) -> RefreshResult:
    """Build every warehouse table for ``as_of`` and publish if the gate allows.

    ``read_feed(entity, since)`` returns raw records in the declared shape.
    On a full refresh (or an empty warehouse) every table is rebuilt from all
    records; otherwise the seven incremental tables merge their lookback
    slice into the previous published version, and the bridge and transfers
    are rebuilt. A player snapshot run at ``as_of`` always reads the whole
    player staging table. Written tables stay even when the gate blocks.
    """
    last_run = current_run(spark, warehouse)
    prev_run = None if full_refresh else last_run
    run_id = f"{as_of.isoformat()}-{uuid.uuid4().hex[:8]}"
    run_dir = warehouse.rstrip("/") + "/runs/" + run_id

    def prev(table: str) -> DataFrame | None:
        return None if prev_run is None else spark.read.parquet(_table_path(prev_run, table))

    # Whole staging tables are used by several tables each: parse and shuffle once.
    stg_p_all = _write(staging.stage_players(read_feed("players", None)), run_dir, "staging/stg_players")
    stg_s_all = _write(staging.stage_standings(read_feed("standings", None)), run_dir, "staging/stg_standings")
    out: dict[str, DataFrame] = {}
    if prev_run is None:
        stg_f = _write(staging.stage_fixtures(read_feed("fixtures", None)), run_dir, "staging/stg_fixtures")
        out["dim_leagues"] = _write(marts.dim_leagues(stg_f), run_dir, "dim_leagues")
        out["dim_teams"] = _write(marts.dim_teams(stg_f, stg_s_all), run_dir, "dim_teams")
        out["dim_players"] = _write(marts.dim_players(stg_p_all), run_dir, "dim_players")
        out["dim_venues"] = _write(marts.dim_venues(stg_f), run_dir, "dim_venues")
        out["fct_matches"] = _write(marts.fct_matches(stg_f), run_dir, "fct_matches")
        out["fct_season_standing"] = _write(
            marts.fct_season_standing(stg_s_all, out["dim_leagues"], out["dim_teams"]),
            run_dir, "fct_season_standing",
        )
        out["fct_player_season_stats"] = _write(
            marts.fct_player_season_stats(stg_p_all, None, out["dim_teams"]),
            run_dir, "fct_player_season_stats",
        )
    else:
        marks = {t: mark_value(prev(t)) for t in marts.INCREMENTAL_TABLES}
        cut = {t: lookback_cutoff(m, LOOKBACK_DAYS) for t, m in marks.items()}
        since = min(cut.values())
        # Several tables take their own part of a slice: read and parse it once.
        raw = {
            entity: _write(read_feed(entity, since), run_dir, f"staging/new_{entity}")
            for entity in ("fixtures", "players", "standings")
        }
        stage = {"fixtures": staging.stage_fixtures, "players": staging.stage_players, "standings": staging.stage_standings}
        staged: dict[tuple[str, dt.date], DataFrame] = {}

        def sliced(entity: str, table: str) -> DataFrame:
            """The staged records from the table's cutoff on; tables with the same cutoff share them."""
            part = entity, cut[table]
            if part not in staged:
                rows = stage[entity](raw[entity].where(F.col("ingestion_date") >= F.lit(cut[table])))
                staged[part] = _write(rows, run_dir, f"staging/{entity}_since_{cut[table]}")
            return staged[part]

        def merged(table: str, new: DataFrame) -> DataFrame:
            key = new.columns[0]
            return _write(upsert(prev(table), new, key), run_dir, table)

        f_l = sliced("fixtures", "dim_leagues")
        out["dim_leagues"] = merged("dim_leagues", marts.dim_leagues(f_l))
        f_t = sliced("fixtures", "dim_teams")
        s_t = sliced("standings", "dim_teams")
        out["dim_teams"] = merged("dim_teams", marts.dim_teams(f_t, s_t))
        p_p = sliced("players", "dim_players")
        out["dim_players"] = merged("dim_players", marts.dim_players(p_p))
        f_v = sliced("fixtures", "dim_venues")
        out["dim_venues"] = merged("dim_venues", marts.dim_venues(f_v))
        f_m = sliced("fixtures", "fct_matches")
        out["fct_matches"] = merged(
            "fct_matches", marts.fct_matches(f_m, out["dim_leagues"], out["dim_teams"])
        )
        s_s = sliced("standings", "fct_season_standing")
        out["fct_season_standing"] = merged(
            "fct_season_standing",
            marts.fct_season_standing(s_s, out["dim_leagues"], out["dim_teams"]),
        )
        p_s = sliced("players", "fct_player_season_stats")
        out["fct_player_season_stats"] = merged(
            "fct_player_season_stats",
            marts.fct_player_season_stats(p_s, out["dim_players"], out["dim_teams"]),
        )
    out["bridge_team_league"] = _write(
        marts.bridge_team_league(stg_s_all, out["dim_teams"], out["dim_leagues"]),
        run_dir, "bridge_team_league",
    )
    out["fct_transfers"] = _write(
        marts.fct_transfers(out["fct_player_season_stats"], out["dim_players"], out["dim_teams"]),
        run_dir, "fct_transfers",
    )
    # Past versions cannot be rebuilt from current data: a full refresh keeps them too.
    history = None if last_run is None else spark.read.parquet(_table_path(last_run, "players_snapshot"))
    out["players_snapshot"] = _write(
        snapshot.snapshot_run(history, stg_p_all, as_of), run_dir, "players_snapshot"
    )
    gate = checks.quality_gate(out["fct_matches"], out["dim_teams"], severities)
    gate_rows = gate.collect()
    published = checks.gate_allows_publish(gate_rows)
    if published:
        spark.createDataFrame(
            [(run_id, as_of, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            _PUBLISHED_SCHEMA,
        ).write.mode("append").parquet(_published_path(warehouse))
    report = spark.createDataFrame([_report(t, out[t]) for t in BUILT_TABLES], REPORT_SCHEMA)
    return RefreshResult(run_id, run_dir, published, report, spark.createDataFrame(gate_rows, checks.GATE_SCHEMA))
