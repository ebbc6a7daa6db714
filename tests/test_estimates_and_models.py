"""Sketches stay within their stated error of the exact answers; the outcome
model beats the base rates on later seasons; person queries behave."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from matchmart.functions.names import full_name
from matchmart.plans.estimates import approx_distinct_players_per_season, approx_minutes_quantiles
from matchmart.plans.model import match_features, match_outcome_model
from matchmart.plans.people import player_role_clusters
from matchmart.plans.reports import with_season
from matchmart.plans.star import current_feed
from tests.conftest import data_dir


def test_distinct_estimate_within_five_percent(spark):
    folder = data_dir("sf0.01")
    players, matches = current_feed(spark, folder, "player_apps"), current_feed(spark, folder, "match_feed")
    est = {r.Season: (r.players_est, r.rows) for r in approx_distinct_players_per_season(players, matches).collect()}
    rows = with_season(players, matches).withColumn("fullname", full_name())
    exact = {r.Season: (r.n, r.rows) for r in rows.groupBy("Season").agg(
        F.count_distinct("fullname").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert est.keys() == exact.keys()
    for season, (n, count) in exact.items():
        assert abs(est[season][0] - n) <= 0.05 * n and est[season][1] == count


def test_quantiles_within_rank_error(spark):
    players = current_feed(spark, data_dir("sf0.01"), "player_apps")
    got = {r.Line: r for r in approx_minutes_quantiles(players).collect()}
    for line, pdf in players.filter(F.col("Min").isNotNull()).select("Line", "Min").toPandas().groupby(
            "Line", dropna=False):
        values = sorted(pdf["Min"])
        row = got[None if isinstance(line, float) else line]
        assert row.n == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(values))
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values and lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_outcome_model_beats_base_rates(spark):
    matches = current_feed(spark, data_dir("sf0.01"), "match_feed")
    pred = match_outcome_model(matches)
    feats = match_features(matches)
    train = feats.filter(F.col("Season") < "2021/22").groupBy("result").count().collect()
    total = sum(r["count"] for r in train)
    base = {r.result: r["count"] / total for r in train}
    test = feats.filter(F.col("Season") >= "2021/22").select("Club", "MatchDate", "result")
    joined = pred.join(test, ["Club", "MatchDate"]).collect()
    assert len(joined) == test.count() == pred.count()
    ll = sum(-math.log({"W": r.p_win, "D": r.p_draw, "L": r.p_loss}[r.result]) for r in joined) / len(joined)
    ll0 = sum(-math.log(base[r.result]) for r in joined) / len(joined)
    assert ll <= 0.98 * ll0
    assert all(abs(r.p_win + r.p_draw + r.p_loss - 1) < 1e-6 for r in joined)


def test_role_clusters_cover_every_name_with_minutes(spark):
    players = current_feed(spark, data_dir("sf0.01"), "player_apps")
    rows = player_role_clusters(players, k=4).collect()
    played = players.where("Min > 0")
    assert {r.cluster for r in rows} <= set(range(4))
    assert len({r.fullname for r in rows}) == len(rows) == played.select(full_name()).distinct().count()
    assert min(r.minutes for r in rows) < 30
    early = {r[0] for r in played.groupBy(full_name()).agg(F.max("MatchDate")).collect() if r[1].year < 2010}
    assert early and early <= {r.fullname for r in rows}
