"""Ratings solve their equations, and estimates of expected goals are close."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from matchmart.operators.current import current_appearance_rows
from matchmart.plans.expected_goals import COMPARED_FROM, expected_goals_backfill, expected_goals_backfill_job
from matchmart.plans.star import current_feed
from tests.conftest import data_dir, feed_rows, utc


def _solved(games: list[tuple]) -> dict:
    """The plain way: (season, club, opponent, goals) rows, many turns, season by season."""
    solved = {}
    for season in {g[0] for g in games}:
        own = [g for g in games if g[0] == season]
        mean = sum(g[3] for g in own) / len(own)
        clubs = {g[1] for g in own} | {g[2] for g in own}
        attack, weakness = dict.fromkeys(clubs, 1.0), dict.fromkeys(clubs, 1.0)
        for _ in range(3000):
            for mine, other, at, met in ((attack, weakness, 1, 2), (weakness, attack, 2, 1)):
                goals, faced = defaultdict(float), defaultdict(float)
                for g in own:
                    goals[g[at]] += g[3]
                    faced[g[at]] += other[g[met]]
                mine.update({c: (1 + goals[c]) / (1 + mean * faced[c]) for c in clubs})
        solved |= {(season, c): (attack[c], weakness[c], sum(g[1] == c for g in own)) for c in clubs}
    return solved


def test_expected_goals_are_close(spark):
    players = current_feed(spark, data_dir("sf0.01"), "player_apps")
    rows = expected_goals_backfill_job(spark, data_dir("sf0.01"))
    wanted = players.where(F.col("xG").isNull() | (F.col("MatchDate") >= F.lit(COMPARED_FROM)))
    assert rows.count() == wanted.count() and rows.where("xg_est is null or isnan(xg_est) or xg_est < 0").count() == 0
    mean = players.where(F.col("MatchDate") < F.lit(COMPARED_FROM)).agg(F.avg("xG")).first()[0]
    errors = rows.agg(F.avg((F.col("xG") - F.col("xg_est")) ** 2), F.avg((F.col("xG") - mean) ** 2)).first()
    assert errors[0] <= 0.25 * errors[1]


def test_expected_goals_with_missing_inputs(spark):
    def rows(xg):
        made = [{"Club": "A", "LastName": str(i), "Date": f"3/{1 + i % 28}/2021", "S": i % 5 if i % 7 else None, "G": i % 2,
                 "xG": xg and (i % 5) / 10 if i else None, "Loaded": utc(2021, 5, 1)} for i in range(60)]
        return current_appearance_rows(feed_rows(spark, "player_apps", made), "player_apps")

    found = {r.LastName: r.xg_est for r in expected_goals_backfill(rows(1.0)).collect()}
    assert set(found) == {"0"} and 0 <= found["0"] <= 0.5
    untrained = {r.LastName: r.xg_est for r in expected_goals_backfill(rows(None)).collect()}
    assert len(untrained) == 60 and untrained["1"] == 1.0
