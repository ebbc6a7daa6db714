"""The daily refresh: identical tables on a rerun, nothing written when the
pre-write check fails."""

from __future__ import annotations

import os

import pytest

from matchmart.plans.star import current_feed, dim_match, fact_player, dim_player
from tests.conftest import data_dir, utc


def test_facts_keep_row_counts_and_measure_totals(spark):
    from pyspark.sql import functions as F

    from matchmart.plans.star import dim_goalkeeper, fact_goalkeeper
    from matchmart.schemas import KEEPER_MEASURES, PLAYER_MEASURES

    folder = data_dir("odd")
    matches = dim_match(current_feed(spark, folder, "match_feed"))
    for feed, build, dim, measures, id_col in [
            ("player_apps", fact_player, dim_player, PLAYER_MEASURES, "PlayerID"),
            ("keeper_apps", fact_goalkeeper, dim_goalkeeper, KEEPER_MEASURES, "GkID")]:
        rows = current_feed(spark, folder, feed)
        fact = build(rows, dim(rows), matches)
        totals = [F.count(F.lit(1))] + [F.sum(F.col(m).cast("decimal(38,6)")) for m in measures]
        assert tuple(fact.agg(*totals).first()) == tuple(rows.agg(*totals).first())
        assert fact.filter(F.col(id_col).isNull()).count() == 0
