"""Read the three feeds from a folder of Parquet tables.

Each feed is ``<folder>/<feed>.parquet``. Columns are selected by name and cast
to the declared types, so an extra column in a delivery never leaks into the
warehouse, and the scan reads only what later steps ask for (Catalyst prunes
the projection down to the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.schemas import FEEDS, REGISTRATION_SCHEMA, REGISTRATIONS, SCHEMAS


def feed_path(folder: str, feed: str) -> str:
    return f"{folder.rstrip('/')}/{feed}.parquet"


def conform(df: DataFrame, feed: str) -> DataFrame:
    """Select the feed's declared columns, in order, with declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[feed].fields])


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {FEEDS}")
    return conform(spark.read.parquet(feed_path(folder, feed)), feed)


def read_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """The register of players, which lies beside the feeds."""
    rows = spark.read.parquet(feed_path(folder, REGISTRATIONS))
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in REGISTRATION_SCHEMA.fields])


def read_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {feed: read_feed(spark, folder, feed) for feed in FEEDS}
