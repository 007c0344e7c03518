"""Player analyses over the raw player feed and the staged statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.nearest import nearest_points
from pitchlake.workspace import Scratch


def player_team_spells(raw_players: DataFrame) -> DataFrame:
    """Per player and team: first and last sighting, loads, seasons and competitions."""
    entries = raw_players.select(
        F.col("player.id").alias("player_id"), "ingestion_date", F.explode("statistics").alias("s")
    ).select(
        "player_id", "ingestion_date", F.col("s.team.id").alias("team_id"),
        F.col("s.league.season").alias("season"), F.col("s.league.name").alias("competition"),
    ).where(F.col("player_id").isNotNull() & F.col("team_id").isNotNull())
    return entries.groupBy("player_id", "team_id").agg(
        F.min("ingestion_date").alias("first_seen"),
        F.max("ingestion_date").alias("last_seen"),
        F.count("*").alias("loads"),
        F.count_distinct("season").alias("seasons"),
        F.count_distinct("competition").alias("competitions"),
    )


_COMPETITION = ["player_id", "team_id", "season", "league_id"]


def _competition_entries(raw_players: DataFrame) -> DataFrame:
    """Statistics entries ``s`` of every load, with the ids of player, team, season and competition."""
    return raw_players.select(
        F.col("player.id").alias("player_id"), "ingestion_date", F.explode("statistics").alias("s")
    ).select(
        "player_id", F.col("s.team.id").alias("team_id"), F.col("s.league.season").alias("season"),
        F.col("s.league.id").alias("league_id"), "ingestion_date", "s",
    ).dropna(subset=_COMPETITION)


def player_season_totals(raw_players: DataFrame) -> DataFrame:
    """Totals per player, team and season over all competitions.

    Every load repeats the season so far, so of each competition only the
    latest load counts, and entries repeated in it count once. ``raw_players``
    has whole statistics entries.
    """
    latest = Window.partitionBy(*_COMPETITION).orderBy(F.col("ingestion_date").desc_nulls_last())
    entries = _competition_entries(raw_players)
    counted = entries.withColumn("_age", F.rank().over(latest)).where("_age = 1").drop("_age").distinct()
    return counted.groupBy("player_id", "team_id", "season").agg(
        F.count_distinct("league_id").alias("competitions"),
        F.sum("s.games.appearences").alias("appearances"),
        F.sum("s.games.minutes").alias("minutes_played"),
        F.sum("s.goals.total").alias("goals"),
        F.sum("s.goals.assists").alias("assists"),
        F.sum("s.cards.yellow").alias("yellow_cards"),
        F.sum("s.cards.red").alias("red_cards"),
        F.max("ingestion_date").alias("last_loaded_at"),
    )


def player_monthly_output(raw_players: DataFrame) -> DataFrame:
    """Minutes, goals and assists that each player added per team, season and month.

    The feed gives season totals so far. Of each competition the last load of a
    month counts, less the last load of an earlier month; a total that was
    corrected downwards gives a negative figure. Unknown figures count as zero.
    """
    measures = {"minutes_played": "s.games.minutes", "goals": "s.goals.total", "assists": "s.goals.assists"}
    monthly = [*_COMPETITION, "month"]
    last = Window.partitionBy(*monthly).orderBy(F.desc("ingestion_date"))
    counted = _competition_entries(raw_players).withColumn("month", F.trunc("ingestion_date", "month")).withColumn(
        "_age", F.rank().over(last)
    ).where("_age = 1").drop("_age").distinct()
    totals = counted.groupBy(*monthly).agg(*[F.coalesce(F.sum(path), F.lit(0)).alias(name) for name, path in measures.items()])
    before = Window.partitionBy(*_COMPETITION).orderBy("month")
    added = totals.select(*monthly, *[(F.col(c) - F.lag(c, 1, 0).over(before)).alias(c) for c in measures])
    return added.groupBy("player_id", "team_id", "season", "month").agg(*[F.sum(c).alias(c) for c in measures])


def player_moves(spells: DataFrame) -> DataFrame:
    """Consecutive team pairs of each player in order of first sighting (then team id)."""
    w = Window.partitionBy("player_id").orderBy("first_seen", "team_id")
    ordered = spells.select(
        "player_id", "team_id", "first_seen",
        F.lag("team_id").over(w).alias("from_team_id"),
        F.row_number().over(w).alias("_n"),
    )
    return ordered.where(F.col("_n") > 1).select(
        "player_id", (F.col("_n") - 1).cast("int").alias("move_number"), "from_team_id",
        F.col("team_id").alias("to_team_id"), F.col("first_seen").alias("moved_on"),
    )


def transfer_market_trends(spells: DataFrame, stg_players: DataFrame) -> DataFrame:
    """Moves between countries per year, with the players' mean age and their mean rating at the old club.

    Each spell takes its staged statistics once; a move then finds those of the
    old club in the player's spell before, without a second join.
    """
    entries = stg_players.select("player_id", "team_id", F.struct("league_country", "age", "rating").alias("entry"))
    order = Window.partitionBy("player_id").orderBy("first_seen", "team_id")
    moves = spells.join(entries, ["player_id", "team_id"], "left").select(
        "player_id", "first_seen", "entry", F.lag("entry").over(order).alias("old"), F.row_number().over(order).alias("n")
    ).where("n > 1")
    return moves.groupBy(
        F.year("first_seen").alias("year"), F.col("old.league_country").alias("from_country"),
        F.col("entry.league_country").alias("to_country"),
    ).agg(
        F.count("*").alias("moves"), F.count_distinct("player_id").alias("players"),
        F.avg("entry.age").alias("mean_age"), F.avg("old.rating").alias("mean_rating"),
    )


def top_scorers_per_league(stg_players: DataFrame, k: int = 5) -> DataFrame:
    """The k best scorers per competition and season (ties by player id, then team id)."""
    rows = stg_players.where(
        F.col("goals").isNotNull() & F.col("league_name").isNotNull()
        & F.col("league_season").isNotNull()
    )
    w = Window.partitionBy("league_name", "league_season").orderBy(
        F.col("goals").desc(), F.col("player_id").asc_nulls_last(), F.col("team_id").asc_nulls_last()
    )
    return rows.select(
        "league_name", "league_season", F.row_number().over(w).alias("rank"),
        "player_id", "team_id", "App_name", "goals",
    ).where(F.col("rank") <= k)


def player_rating_leaders(stg_players: DataFrame, k: int = 10, min_minutes: int = 900) -> DataFrame:
    """The k best-rated entries per position among those with enough minutes."""
    rows = stg_players.where(
        F.col("position").isNotNull() & F.col("rating").isNotNull()
        & (F.col("minutes_played") >= min_minutes)
    )
    w = Window.partitionBy("position").orderBy(
        F.col("rating").desc(), F.col("player_id").asc_nulls_last(), F.col("team_id").asc_nulls_last()
    )
    return rows.select(
        "position", F.row_number().over(w).alias("rank"), "player_id", "team_id", "App_name",
        "rating", "minutes_played",
    ).where(F.col("rank") <= k)


def orphan_team_ids(stg_players: DataFrame, dim_teams: DataFrame) -> DataFrame:
    """Teams named in player statistics that the team dimension lacks."""
    per_team = stg_players.where(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.min("team_name").alias("team_name"),
        F.count_distinct("player_id").alias("players"),
        F.count("*").alias("entries"),
    )
    known = dim_teams.select("team_id").where(F.col("team_id").isNotNull())
    return per_team.join(known, "team_id", "left_anti")


def similar_players(dim_players: DataFrame, k: int = 5, min_minutes: int = 900) -> DataFrame:
    """The ``k`` players of the same position with the closest performance to each player's.

    Performance is goals, assists and yellow cards per 90 minutes and the
    rating, each in standard deviations of the position. Players with equal
    figures are compared as one, so any number of them costs one comparison.
    """
    per_90 = [(F.coalesce(c, F.lit(0)) * 90 / F.col("minutes_played")).alias(c) for c in ("goals", "assists", "yellow_cards")]
    measures = ["goals", "assists", "yellow_cards", "rating"]
    known = dim_players.dropna(subset=["player_id", "position", "rating"]).where(
        F.col("minutes_played") >= min_minutes
    ).select("player_id", F.col("position").alias("space"), *per_90, F.col("rating").cast("double").alias("rating"))
    spread = known.groupBy("space").agg(*[F.stddev_pop(c).alias(f"{c}_spread") for c in measures])
    scaled = [F.when(F.col(f"{c}_spread") > 0, F.col(c) / F.col(f"{c}_spread")).otherwise(0.0) for c in measures]
    scratch = Scratch(dim_players.sparkSession, "similar")
    players = scratch.keep(known.join(spread, "space").select("player_id", "space", F.array(*scaled).alias("point")), "players")
    alike = Window.partitionBy("space", "point").orderBy("player_id")
    # A player needs k others, so k + 1 of those with equal figures are enough.
    groups = scratch.keep(
        players.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1)
        .groupBy("space", "point").agg(F.min("player_id").alias("id"), F.collect_list("player_id").alias("members")), "groups",
    )
    near = nearest_points(groups, k).select("id", F.explode("near").alias("n")).select("id", "n.distance", F.col("n.id").alias("other"))
    near = near.unionByName(groups.select("id", F.lit(0.0).alias("distance"), F.col("id").alias("other")))
    candidates = near.join(groups.select(F.col("id").alias("other"), "members"), "other").select(
        "id", F.transform("members", lambda m: F.struct("distance", m.alias("player_id"))).alias("found")
    ).groupBy("id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k + 1).alias("found"))
    others = F.slice(F.filter("found", lambda c: c["player_id"] != F.col("player_id")), 1, k)
    return players.join(groups.select("space", "point", "id"), ["space", "point"]).join(candidates, "id").select(
        "player_id", F.posexplode(others).alias("rank", "other")
    ).select(
        "player_id", (F.col("rank") + 1).cast("int").alias("rank"),
        F.col("other.player_id").alias("similar_player_id"), "other.distance",
    )


def squads_on_match_day(entries: DataFrame, results: DataFrame) -> DataFrame:
    """Size and mean rating of each team's squad on the day of every played match, as known before it.

    ``entries`` are staged player rows of all loads, ``results`` rows of ``team_match_results``.
    A player belongs to the teams of their latest load of that season before the match day.

    A load holds from the day after it until the player's next load. Its start and
    end change the squad's figures on a given day, and a running total per team and
    season gives them for every match: no join over ranges of days. Ratings are
    added as decimals, so what comes and goes leaves no rounding error.
    """
    squad = ["team_id", "season"]
    known = entries.where("player_id is not null and team_id is not null and league_season is not null").groupBy(
        "player_id", "team_id", F.col("league_season").alias("season"), F.unix_date("ingestion_date").alias("loaded")
    ).agg(F.max("rating").cast("decimal(20,10)").alias("rating"))
    later = Window.partitionBy("player_id", "season").orderBy("loaded").rangeBetween(1, Window.unboundedFollowing)
    held = known.withColumn("next", F.min("loaded").over(later))
    change = F.explode(F.array(
        F.struct((F.col("loaded") + 1).alias("day"), F.lit(1).alias("sign")),
        F.struct((F.col("next") + 1).alias("day"), F.lit(-1).alias("sign")),
    ))
    changes = held.select("*", change.alias("c")).where("c.day is not null").groupBy(*squad, "c.day").agg(
        F.sum("c.sign").alias("players"), F.sum(F.when(F.col("rating").isNotNull(), F.col("c.sign"))).alias("rated"),
        F.sum(F.col("rating") * F.col("c.sign")).alias("ratings"),
    )
    matches = results.where("result is not null and season is not null and match_date is not null").select(
        "fixture_id", "side", *squad, "match_date", F.unix_date(F.to_date("match_date")).alias("day")
    )
    so_far = Window.partitionBy(*squad).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0))

    return matches.unionByName(changes, allowMissingColumns=True).select(
        "fixture_id", "side", "team_id", "match_date", total("players").alias("squad_size"),
        total("rated").alias("rated_players"), total("ratings").alias("ratings"),
    ).where("side is not null").select(
        "fixture_id", "side", "team_id", "match_date", "squad_size", "rated_players",
        F.when(F.col("rated_players") > 0, F.col("ratings").cast("double") / F.col("rated_players")).alias("mean_rating"),
    )
