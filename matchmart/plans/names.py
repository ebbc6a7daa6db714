"""Name queries: display names, spelling-variant groups, opponent texts that
match no club, and per-name date ranks.

Name folding (Unicode NFC, simple lower case, trimmed, white-space runs made
one space) runs in a vectorised UDF, and only on distinct names: rows are
first reduced to one per name by Spark, so the Python work grows with the
number of names, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.functions.dates import normalize_date, parse_feed_date
from matchmart.functions.names import full_name, full_name_strict, name_key
from matchmart.plans.star import current_feed
from matchmart.schemas import FEEDS, MATCH_FEED, PLAYER_APPS
from matchmart.sources.feeds import read_feed


def name_pairs(players: DataFrame) -> DataFrame:
    """Distinct (LastName, FirstName) pairs; a null part counts as a value."""
    return players.select("LastName", "FirstName").distinct()


def full_name_job(spark: SparkSession, folder: str) -> DataFrame:
    pairs = name_pairs(read_feed(spark, folder, PLAYER_APPS))
    return pairs.withColumn("fullname", full_name())


def full_name_strict_job(spark: SparkSession, folder: str) -> DataFrame:
    pairs = name_pairs(read_feed(spark, folder, PLAYER_APPS))
    return pairs.withColumn("fullname_strict", full_name_strict())


def distinct_keys(players: DataFrame) -> DataFrame:
    """The distinct display names of a feed, with the rows carrying each."""
    return (players.withColumn("fullname", full_name()).groupBy("fullname")
            .agg(F.count(F.lit(1)).alias("rows")))


def distinct_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_keys(read_feed(spark, folder, PLAYER_APPS))


def name_variant_groups(players: DataFrame) -> DataFrame:
    """Names that differ only in case, spacing or Unicode composition."""
    per_name = (players.withColumn("fullname", full_name())
                .groupBy("fullname").agg(F.count(F.lit(1)).alias("_rows")))
    keyed = per_name.withColumn("name_key", name_key("fullname"))
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("bigint").alias("rows"))
            .filter(F.col("variants") >= 2))


def name_variant_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return name_variant_groups(read_feed(spark, folder, PLAYER_APPS))


def opponent_name_mismatches(matches: DataFrame) -> DataFrame:
    """Opponent texts equal to no Club text, with the one club they fold to.

    The candidate is the single Club text with the same folded key; null when
    none or several clubs fold to it.
    """
    clubs = matches.select("Club").distinct()
    opponents = (matches.filter(F.col("Opponent").isNotNull())
                 .groupBy("Opponent").agg(F.count(F.lit(1)).alias("rows")))
    unknown = opponents.join(clubs, opponents["Opponent"] == clubs["Club"], "left_anti")
    folded_clubs = (clubs.withColumn("_key", name_key("Club")).groupBy("_key")
                    .agg(F.count(F.lit(1)).alias("_n"), F.min("Club").alias("candidate")))
    return (unknown.withColumn("_key", name_key("Opponent"))
            .join(folded_clubs, "_key", "left")
            .select("Opponent", "rows",
                    F.when(F.col("_n") == 1, F.col("candidate")).alias("candidate")))


def opponent_name_mismatches_job(spark: SparkSession, folder: str) -> DataFrame:
    return opponent_name_mismatches(read_feed(spark, folder, MATCH_FEED))


def parse_feed_dates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct Date text of each feed, parsed with the feed's layout."""
    frames = []
    for feed, df in feeds.items():
        texts = df.select("Date").distinct()
        parsed = parse_feed_date(feed, "Date")
        frames.append(texts.select(F.lit(feed).alias("feed"), "Date", parsed.alias("parsed"),
                                   normalize_date(parsed).alias("FormattedDate")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def parse_feed_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_feed_dates({f: read_feed(spark, folder, f) for f in FEEDS})


def rank_dates_within_player(current_players: DataFrame) -> DataFrame:
    """Each name's distinct match dates numbered 1, 2, ... in date order.

    Repeated dates go first, so even a name that holds a large share of all
    rows brings no more than one row per match day to its window.
    """
    dates = current_players.select(full_name().alias("fullname"), "MatchDate").distinct()
    order = Window.partitionBy("fullname").orderBy("MatchDate")
    return dates.withColumn("date_rank", F.row_number().over(order))


def rank_dates_within_player_job(spark: SparkSession, folder: str) -> DataFrame:
    return rank_dates_within_player(current_feed(spark, folder, PLAYER_APPS))
