"""Predictive models on match results: outcome probabilities and expected goals."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.plans.ratings import START_RATING
from pitchlake.workspace import Scratch, checkpoint_root

FEATURES = ["elo_diff", "elo_gap", "form_diff", "attack_diff", "defence_diff"]

# Prior matches a team's running averages are shrunk toward zero by.
SHRINK_MATCHES = 5.0

# Goals that every team is taken to have scored and conceded against an average one.
PRIOR_GOALS = 0.5


def team_strength_before_day(matches: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each team's Elo rating and goal averages before every day it plays on.

    Goals are summed per team and day, then accumulated over the team's
    earlier days only, so a match never sees its own day. Averages are shrunk
    toward zero for teams with few matches.
    """
    day = F.to_date("match_date").alias("day")
    sides = [
        matches.select(
            F.col(f"{own}_team_id").alias("team_id"), day,
            F.col(f"{own}_score").alias("gf"), F.col(f"{other}_score").alias("ga"),
        )
        for own, other in (("home", "away"), ("away", "home"))
    ]
    goals = sides[0].unionByName(sides[1]).where("team_id is not null").groupBy("team_id", "day").agg(
        F.count("*").alias("n"), F.sum("gf").alias("gf"), F.sum("ga").alias("ga")
    )
    rated = timeline.groupBy("team_id", day).agg(
        F.max_by("rating_after", F.struct("match_date", "fixture_id")).alias("rating")
    )
    before = Window.partitionBy("team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    so_far = {c: F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("n", "gf", "ga")}
    return goals.join(rated, ["team_id", "day"], "left").select(
        "team_id", "day",
        F.coalesce(F.last("rating", ignorenulls=True).over(before), F.lit(START_RATING)).alias("rating"),
        (so_far["gf"] / (so_far["n"] + SHRINK_MATCHES)).alias("gf_pg"),
        (so_far["ga"] / (so_far["n"] + SHRINK_MATCHES)).alias("ga_pg"),
    )


def outcome_features(matches: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per match with a result: label (0 home win, 1 draw, 2 away win) and
    features known before the match day.

    No match is left out: an unknown team has the start rating and no form.
    """
    strength = team_strength_before_day(matches, timeline)
    known = matches.withColumn("day", F.to_date("match_date"))
    for side in ("home", "away"):
        known = known.join(strength.select(
            F.col("team_id").alias(f"{side}_team_id"), "day", F.col("rating").alias(f"{side}_elo"),
            F.col("gf_pg").alias(f"{side}_gf"), F.col("ga_pg").alias(f"{side}_ga"),
        ), [f"{side}_team_id", "day"], "left")
    known = known.fillna(START_RATING, ["home_elo", "away_elo"]).fillna(
        0.0, ["home_gf", "home_ga", "away_gf", "away_ga"]
    )
    elo_diff = (F.col("home_elo") - F.col("away_elo")) / 100.0
    return known.select(
        "fixture_id", "match_date",
        F.when(F.col("home_score") > F.col("away_score"), 0.0)
        .when(F.col("home_score") == F.col("away_score"), 1.0).otherwise(2.0).alias("label"),
        elo_diff.alias("elo_diff"), F.abs(elo_diff).alias("elo_gap"),
        ((F.col("home_gf") - F.col("home_ga")) - (F.col("away_gf") - F.col("away_ga"))).alias("form_diff"),
        (F.col("home_gf") - F.col("away_gf")).alias("attack_diff"),
        (F.col("away_ga") - F.col("home_ga")).alias("defence_diff"),
    )


# Candidate (features, regularization) pairs; the fit keeps the one with the
# lowest log-loss on the latest fifth of the training period. The first is held
# so close to zero that it predicts the class shares of the training set.
CANDIDATES = (
    (("elo_diff",), 1000.0),
    (("elo_diff",), 0.2),
    (("form_diff",), 0.05),
    (("elo_diff", "form_diff"), 0.2),
    (tuple(FEATURES), 0.2),
)


def fit_outcome_model(features: DataFrame, before: dt.date, model_path: str | None = None) -> PipelineModel:
    """Multinomial logistic regression on matches that kicked off before ``before``.

    Feature set and regularization are chosen on a time-ordered validation
    split (the last fifth of the training period), then the chosen model is
    refitted on the whole training period and saved to ``model_path``.
    """
    train = features.where(F.col("match_date") < F.lit(before).cast("timestamp_ntz"))
    bounds = train.agg(F.min("match_date"), F.max("match_date")).first()
    split = bounds[0] + (bounds[1] - bounds[0]) * 0.8
    fit_part = train.where(F.col("match_date") < F.lit(split))
    check_part = train.where(F.col("match_date") >= F.lit(split))

    def pipeline(cols, reg):
        return Pipeline(stages=[
            VectorAssembler(inputCols=list(cols), outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=100, regParam=reg),
        ])

    best = None
    for cols, reg in CANDIDATES:
        model = pipeline(cols, reg).fit(fit_part)
        loss = log_loss(predict_outcomes(model, check_part), check_part).first()[0]
        if best is None or loss < best[0]:
            best = (loss, cols, reg)
    model = pipeline(best[1], best[2]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def predict_outcomes(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Home, draw and away probabilities per match."""
    p = vector_to_array(F.col("probability"))
    return model.transform(features).select(
        "fixture_id", p[0].alias("p_home"), p[1].alias("p_draw"), p[2].alias("p_away")
    )


def log_loss(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean log-loss of predicted outcome probabilities (one row)."""
    joined = predictions.join(labels.select("fixture_id", "label"), "fixture_id")
    p = (
        F.when(F.col("label") == 0, F.col("p_home"))
        .when(F.col("label") == 1, F.col("p_draw"))
        .otherwise(F.col("p_away"))
    )
    return joined.agg(F.avg(-F.log(F.greatest(p, F.lit(1e-15)))).alias("log_loss"))


def model_folder(spark, name: str) -> str:
    return checkpoint_root(spark).rstrip("/") + f"/pitchlake-models/{name}"


def expected_goals_strengths(matches: DataFrame, tolerance: float = 1e-3, max_rounds: int = 200) -> DataFrame:
    """Per-team attack and defence strengths of a Poisson scoring model.

    Home goals ~ Poisson(gamma * attack_home / defence_away) and away goals
    ~ Poisson(attack_away / defence_home), fitted by updating attack, defence
    and the home factor gamma in turn. Each team also has ``PRIOR_GOALS``
    scored and conceded against a team of strength 1, which keeps every
    strength finite. Rounds end once no strength moves by more than
    ``tolerance`` (as a logarithm); after ``max_rounds`` the job fails instead
    of returning unsettled figures. Every update is a per-team sum over the
    pairings of teams. Returns team_id, matches, attack and defence as log
    strengths (larger is better for both) and the log home advantage.
    """
    scratch = Scratch(matches.sparkSession, "expected-goals")
    pairs = scratch.keep(matches.groupBy("home_team_id", "away_team_id").agg(
        F.count("*").alias("n"), F.sum("home_score").alias("hg"), F.sum("away_score").alias("ag"),
    ), "pairs")

    def per_team(rows: DataFrame, home: dict[str, Column], away: dict[str, Column]) -> DataFrame:
        """Sums per team over its home and away pairings."""
        sides = [
            rows.select(F.col(f"{side}_team_id").alias("team_id"), *[c.alias(name) for name, c in values.items()])
            for side, values in (("home", home), ("away", away))
        ]
        return sides[0].unionByName(sides[1]).groupBy("team_id").agg(*[F.sum(name).alias(name) for name in home])

    def with_both(column: str) -> DataFrame:
        """Pairings with a strength of the home and of the away team."""
        rows = pairs
        for side in ("home", "away"):
            rows = rows.join(state.select(
                F.col("team_id").alias(f"{side}_team_id"), F.col(column).alias(side)
            ), f"{side}_team_id")
        return rows

    n, hg, ag = F.col("n"), F.col("hg"), F.col("ag")
    totals = per_team(
        pairs, {"matches": n, "scored": hg, "conceded": ag}, {"matches": n, "scored": ag, "conceded": hg}
    )
    state = scratch.keep(totals.select("*", F.lit(1.0).alias("attack"), F.lit(1.0).alias("defence")), "strengths")
    home_goals = pairs.agg(F.sum("hg")).first()[0] or 0
    gamma = 1.0
    for _ in range(max_rounds):
        chances = per_team(with_both("defence"), {"chances": n * gamma / F.col("away")}, {"chances": n / F.col("home")})
        last = state
        state = scratch.keep(state.join(chances, "team_id").select(
            "team_id", "matches", "scored", "conceded", "defence",
            ((F.col("scored") + PRIOR_GOALS) / (F.col("chances") + PRIOR_GOALS)).alias("attack"),
        ), "attack")
        threats = per_team(with_both("attack"), {"threats": n * F.col("away")}, {"threats": n * gamma * F.col("home")})
        state = scratch.keep(state.join(threats, "team_id").select(
            "team_id", "matches", "scored", "conceded", "attack",
            ((F.col("threats") + PRIOR_GOALS) / (F.col("conceded") + PRIOR_GOALS)).alias("defence"),
        ), "strengths")
        expected = with_both("attack").drop("away").join(
            state.select(F.col("team_id").alias("away_team_id"), F.col("defence").alias("away")), "away_team_id"
        ).agg(F.sum(n * F.col("home") / F.col("away"))).first()[0]
        gamma = home_goals / expected if home_goals and expected else 1.0
        moved = state.alias("new").join(last.alias("old"), "team_id").agg(F.max(F.greatest(*[
            F.abs(F.log(F.col(f"new.{c}") / F.col(f"old.{c}"))) for c in ("attack", "defence")
        ]))).first()[0]
        if moved is None or moved < tolerance:
            break
    else:
        raise RuntimeError(f"team strengths still move by {moved:.2g} after {max_rounds} rounds")
    return state.select(
        "team_id", "matches", F.log("attack").alias("attack"), F.log("defence").alias("defence"),
        F.lit(math.log(gamma)).alias("home_advantage"),
    )


def expected_goals(strengths: DataFrame, pairings: DataFrame) -> DataFrame:
    """Expected home and away goals for (home_team_id, away_team_id) pairings."""
    h = strengths.select(F.col("team_id").alias("home_team_id"), F.col("attack").alias("ha"),
                         F.col("defence").alias("hd"), "home_advantage")
    a = strengths.select(F.col("team_id").alias("away_team_id"), F.col("attack").alias("aa"),
                         F.col("defence").alias("ad"))
    return pairings.join(h, "home_team_id").join(a, "away_team_id").select(
        "home_team_id", "away_team_id",
        F.exp(F.col("home_advantage") + F.col("ha") - F.col("ad")).alias("expected_home_goals"),
        F.exp(F.col("aa") - F.col("hd")).alias("expected_away_goals"),
    )
