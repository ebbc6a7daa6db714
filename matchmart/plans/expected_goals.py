"""Expected goals for appearances that lack them, from a regression on what was
recorded in all seasons: shots, goals, penalties and minutes."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.plans.star import current_feed
from matchmart.schemas import PLAYER_APPS
from matchmart.session import reuse

#: Appearances from this day on are estimated too, to compare with what was recorded.
COMPARED_FROM = dt.date(2022, 8, 1)
INPUTS = ["S", "SoT", "G", "PK", "PKA", "Min"]


def expected_goals_backfill(current_players: DataFrame, compared_from: dt.date = COMPARED_FROM) -> DataFrame:
    """``xg_est`` for all rows without xG and for those from ``compared_from`` on.

    Trained on the rows before that day that have xG. A missing input takes its
    mean over them. Without any such row there is nothing to learn, and the
    estimate is the goals scored.
    """
    rows = current_players.select("Club", "MatchDate", "LastName", "FirstName", "Min", "S", "PKA", "xG",
                                  *[F.col(c).cast("double").alias(f"_{c}") for c in INPUTS])
    compared = F.col("MatchDate") >= F.lit(compared_from)
    known = F.col("xG").isNotNull() & ~F.isnan("xG") & ~compared
    rows = reuse(rows)
    train, wanted = rows.where(known), rows.where(F.col("xG").isNull() | compared)
    recorded = train.agg(*[F.count(f"_{c}").alias(c) for c in INPUTS]).first().asDict()
    inputs = [f"_{c}" for c in INPUTS if recorded[c]]
    estimate = F.coalesce("_G", F.lit(0.0))
    if inputs:
        filled = [f"{c}_filled" for c in inputs]
        model = Pipeline(stages=[
            Imputer(inputCols=inputs, outputCols=filled), VectorAssembler(inputCols=filled, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="xG", predictionCol="_estimate", regParam=1e-4),
        ]).fit(train)
        wanted, estimate = model.transform(wanted), F.col("_estimate")
    return wanted.select("Club", "MatchDate", "LastName", "FirstName", "Min", "S", "PKA", "xG",
                         F.greatest(estimate, F.lit(0.0)).alias("xg_est"))


def expected_goals_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    return expected_goals_backfill(current_feed(spark, folder, PLAYER_APPS))
