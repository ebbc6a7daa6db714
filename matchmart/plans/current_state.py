"""Current state of the feeds, its history, and point-in-time views.

``current_*_rows`` reduce a feed to the latest delivery of each club match.
``match_row_history`` keeps every delivered version with the span in which it
was the latest, so any past state can be restated; ``current_rows_as_of``
rebuilds the state as it stood at a given instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.operators.current import (
    KEY,
    current_appearance_rows,
    current_match_rows,
    delivered_by,
    valid_rows,
)
from matchmart.operators.keys import sequence_ids
from matchmart.schemas import KEEPER_APPS, MATCH_FEED, PLAYER_APPS, columns
from matchmart.sources.feeds import read_feed

# The instant at which the point-in-time example is taken.
DEFAULT_AS_OF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def current_match_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_match_rows(read_feed(spark, folder, MATCH_FEED))


def current_player_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_appearance_rows(read_feed(spark, folder, PLAYER_APPS), PLAYER_APPS)


def current_keeper_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_appearance_rows(read_feed(spark, folder, KEEPER_APPS), KEEPER_APPS)


def current_rows_as_of(matches: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The current match rows using only deliveries made by ``as_of``."""
    return current_match_rows(delivered_by(matches, as_of))


def current_rows_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_rows_as_of(read_feed(spark, folder, MATCH_FEED), DEFAULT_AS_OF)


def match_row_history(matches: DataFrame) -> DataFrame:
    """Every distinct delivered version of each club match.

    ``version`` numbers the key's distinct Loaded values from 1 (equal Loaded
    share a number), ``valid_to`` is the key's next greater Loaded and
    ``is_current`` marks versions with no successor. The history only grows:
    adding an older delivery renumbers versions but never loses one.
    """
    versions = valid_rows(matches, MATCH_FEED).repartition(*KEY).dropDuplicates()
    order = Window.partitionBy(*KEY).orderBy(F.unix_micros("Loaded"))
    later = order.rangeBetween(1, Window.unboundedFollowing)
    return (versions.withColumns({"version": F.dense_rank().over(order), "valid_to": F.min("Loaded").over(later)})
            .select(*columns(MATCH_FEED), "MatchDate", "version", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def match_row_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return match_row_history(read_feed(spark, folder, MATCH_FEED))


def row_ids(current_matches: DataFrame) -> DataFrame:
    """Current match rows numbered from 0 by date, then Club by code point."""
    rows = current_matches.select("Club", "MatchDate")
    return sequence_ids(rows, ["MatchDate", "Club"], "row_id", start=0)


def row_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return row_ids(current_match_rows(read_feed(spark, folder, MATCH_FEED)))


def dense_rank_global(current_matches: DataFrame) -> DataFrame:
    """Each current match row with its match day's number: distinct dates
    numbered 1, 2, ... in order, rows on one date sharing the number.

    Distinct dates are numbered and joined back, so no window sees every row.
    """
    days = current_matches.select("MatchDate").distinct()
    numbered = sequence_ids(days, ["MatchDate"], "day_number")
    return current_matches.select("Club", "MatchDate").join(numbered, "MatchDate").select(
        "Club", "MatchDate", "day_number")


def dense_rank_global_job(spark: SparkSession, folder: str) -> DataFrame:
    return dense_rank_global(current_match_rows(read_feed(spark, folder, MATCH_FEED)))


def first_rows(current_matches: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` current match rows by date, then Club, numbered.

    ``orderBy().limit()`` plans a top-n per task and a merge of those, so only
    ``n`` rows per task move.
    """
    head = (current_matches.orderBy("MatchDate", "Club").limit(n)
            .select("Club", "MatchDate", "Opponent", "TeamScore", "OpponentScore"))
    return head.select(F.row_number().over(Window.orderBy("MatchDate", "Club")).alias("position"),
                       "Club", "MatchDate", "Opponent", "TeamScore", "OpponentScore")


def first_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_rows(current_match_rows(read_feed(spark, folder, MATCH_FEED)))
