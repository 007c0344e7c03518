"""Sketches, clusters, ratings and models against exact or brute-force answers."""

from __future__ import annotations

import math

import pytest
from pitchlake.plans.sql import reference_sql

PLAYED = """
SELECT fixture_id, match_date, home_team_id, away_team_id, home_score, away_score
FROM stg_fixtures
WHERE match_status IN ('FT', 'AET', 'PEN') AND home_score IS NOT NULL AND away_score IS NOT NULL
  AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND home_team_id <> away_team_id
  AND match_date IS NOT NULL
ORDER BY match_date, fixture_id
"""


def stg_sql(body: str) -> str:
    return f"WITH stg_fixtures AS ({reference_sql('stg_fixtures')}) {body}"


FINISHED = """
SELECT fixture_id, match_date, home_score, away_score FROM stg_fixtures
WHERE match_status IN ('FT', 'AET', 'PEN') AND home_score IS NOT NULL AND away_score IS NOT NULL AND match_date IS NOT NULL
"""


def dt_(*parts):
    import datetime as dt

    return dt.datetime(*parts)


def test_expected_goals_of_a_pairing(spark):
    """Made-up results of two pairs of teams: the stronger scores 3 goals a match, the weaker 1, home or away."""
    from pitchlake.plans.models import expected_goals, expected_goals_strengths

    rows = [(h, a, 3 if h % 2 else 1, 3 if a % 2 else 1) for h, a in ((1, 2), (2, 1), (3, 4), (4, 3)) for _ in range(200)]
    matches = spark.createDataFrame(rows, "home_team_id bigint, away_team_id bigint, home_score bigint, away_score bigint")
    strengths = expected_goals_strengths(matches)
    got = expected_goals(strengths, spark.createDataFrame([(1, 2)], "home_team_id bigint, away_team_id bigint")).first()
    assert got.expected_home_goals == pytest.approx(3, rel=0.02)
    assert got.expected_away_goals == pytest.approx(1, rel=0.02)
