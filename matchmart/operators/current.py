"""Reduce a delivered feed to its current state.

Feeds arrive late, repeated and corrected. A club's match is keyed by
``(Club, MatchDate)`` where MatchDate is the parsed Date; rows whose Date is
not a valid date are dropped. The latest ``Loaded`` of a key wins:

* match feed: one row per key. Ties on ``Loaded`` between different rows are
  broken by taking the greatest row (columns compared in feed order, nulls
  lowest), so the result never depends on partitioning.
* appearance feeds: a later delivery replaces the whole club match, so every
  row carrying the key's latest ``Loaded`` stays; exact repeats count once.

Plans: the match reduction is a single aggregate, whose partial (map-side)
step already drops repeats and superseded versions before the shuffle. The
appearance reduction is one shuffle on the key and one sort, which puts the latest
delivery first and repeats side by side, so no task holds its rows in a hash table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.dates import parse_feed_date
from matchmart.schemas import MATCH_FEED, columns

KEY = ["Club", "MatchDate"]


def with_match_date(df: DataFrame, feed: str) -> DataFrame:
    """Add MatchDate, the feed's Date parsed with its own layout."""
    return df.withColumn("MatchDate", parse_feed_date(feed))


def valid_rows(df: DataFrame, feed: str) -> DataFrame:
    """Rows with a valid date, with MatchDate added."""
    return with_match_date(df, feed).filter(F.col("MatchDate").isNotNull())


def delivered_by(df: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Only rows delivered at or before ``as_of`` (an aware datetime or column)."""
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return df.filter(F.col("Loaded") <= bound)


def current_match_rows(matches: DataFrame) -> DataFrame:
    """The latest delivered row for each club's match, with MatchDate."""
    cols = columns(MATCH_FEED)
    rest = [c for c in cols if c not in ("Club", "Loaded")]
    latest = (
        valid_rows(matches, MATCH_FEED)
        .groupBy(*KEY)
        .agg(F.max(F.struct("Loaded", *rest)).alias("_row"))
    )
    return latest.select(
        *[F.col(c) if c == "Club" else F.col(f"_row.{c}").alias(c) for c in cols],
        "MatchDate",
    )


def current_appearance_rows(apps: DataFrame, feed: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Every row of each club match's latest delivery, exact repeats once.

    With ``keep``, the rows come with the key, Loaded and these columns alone. All
    others are replaced before the shuffle by a 64-bit digest, which tells apart rows
    that are equal in what is kept.
    """
    rest = [c for c in apps.columns if c not in ("Club", "Loaded")]
    rows = valid_rows(apps, feed)
    if keep is not None:
        rows = rows.select(*KEY, "Loaded", *keep, _digest(rest).alias("_digest"))
        rest = ["_digest", *keep]
    ordered = Window.partitionBy(*KEY).orderBy(F.desc("Loaded"), *rest)
    row = F.struct("Loaded", *rest)
    return (
        rows
        .withColumn("_latest", F.first("Loaded").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_before", F.lag(row).over(ordered))
        .filter((F.col("Loaded") == F.col("_latest")) & ~row.eqNullSafe(F.col("_before")))
        .drop("_latest", "_before", "_digest")
    )


def _digest(names: Sequence[str]) -> Column:
    """A digest of some columns. Nulls leave a hash as it is, so it is told where they stand."""
    return F.xxhash64(*names, *[F.col(c).isNull() for c in names])


def current_rows(df: DataFrame, feed: str) -> DataFrame:
    if feed == MATCH_FEED:
        return current_match_rows(df)
    return current_appearance_rows(df, feed)
