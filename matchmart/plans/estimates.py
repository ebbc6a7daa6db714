"""Approximate summaries for dashboards: sketches instead of exact counts.

Both use Spark's mergeable sketches, so each task builds a small sketch and
only sketches cross the shuffle: HyperLogLog++ for distinct names and a
quantile summary for minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions.names import full_name
from matchmart.plans.reports import with_season
from matchmart.plans.star import current_feed
from matchmart.schemas import MATCH_FEED, PLAYER_APPS

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_players_per_season(current_players: DataFrame,
                                       current_matches: DataFrame) -> DataFrame:
    """Estimated distinct names per season, with the exact row count."""
    rows = with_season(current_players, current_matches).withColumn("fullname", full_name())
    return rows.groupBy("Season").agg(
        F.approx_count_distinct("fullname", DISTINCT_RSD).cast("double").alias("players_est"),
        F.count(F.lit(1)).alias("rows"))


def approx_distinct_players_per_season_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_players_per_season(current_feed(spark, folder, PLAYER_APPS),
                                              current_feed(spark, folder, MATCH_FEED))


def approx_minutes_quantiles(current_players: DataFrame) -> DataFrame:
    """Median and 90th percentile of minutes per line (values that occur)."""
    q = F.percentile_approx("Min", [0.5, 0.9], QUANTILE_ACCURACY)
    return (current_players.filter(F.col("Min").isNotNull()).groupBy("Line")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("Line", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def approx_minutes_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_minutes_quantiles(current_feed(spark, folder, PLAYER_APPS))
