"""Structured Streaming jobs that keep the warehouse's current tables fresh.

Deliveries stream in (a file source in delivery order, in the real world the
landing folder of the feed). Each micro-batch is merged into a persisted
current table by :class:`matchmart.operators.merge.CurrentTable`, which
replaces whole ``(Club, MatchDate)`` groups by their latest delivery and is
idempotent per batch id. Spark's checkpoint records which batches have been
committed, so a restart replays at most the last batch, and the merge skips or
finishes it: no delivery is lost and none is applied twice. Rows whose Date is
not a valid date go to a quarantine table, one folder per batch id.

Season points are maintained as a change log: each batch logs, per club and
season, the points of its rows minus those of the rows they replace, so a
corrected row retracts its old contribution. The running totals are the sum
of the log.

Late-delivery alerts keep a table of the club matches seen so far: only the first
sighting of a club match can raise an alert, also across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchmart.functions.dates import days_late
from matchmart.functions.results import played, points
from matchmart.operators.current import with_match_date
from matchmart.operators.keys import join_null_safe
from matchmart.operators.merge import CurrentTable
from matchmart.schemas import SCHEMAS
from matchmart.sources.tables import TableStore


def read_delivery_stream(spark: SparkSession, folder: str, feed: str,
                         files_per_batch: int = 1) -> DataFrame:
    """A feed's landing folder of Parquet files as an unbounded stream."""
    return (spark.readStream.schema(SCHEMAS[feed])
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def season_points_change(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Per club and season: played, points and rows of the staged rows minus the
    same figures of the stored rows they replace."""
    def totals(df: DataFrame, sign: int) -> DataFrame:
        return df.groupBy("Club", "Season").agg(
            (F.count_if(played()) * sign).cast("bigint").alias("played"),
            (F.coalesce(F.sum(points()), F.lit(0)) * sign).cast("bigint").alias("points"),
            (F.count(F.lit(1)) * sign).cast("bigint").alias("rows"))
    change = totals(staged, 1).unionByName(totals(stored, -1))
    return change.groupBy("Club", "Season").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("played", "points", "rows")])


class UpsertStream:
    """A streaming upsert of one feed into a current table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, feed: str, season_points: bool = False):
        self.spark = spark
        self.feed = feed
        self.root = root.rstrip("/")
        derived = {"season_points": season_points_change} if season_points else None
        self.table = CurrentTable(spark, f"{self.root}/table", feed, derived)
        self.quarantine = TableStore(spark, f"{self.root}/quarantine")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Quarantine the batch's rows without a valid date, merge the rest."""
        bad = (with_match_date(batch, self.feed).filter(F.col("MatchDate").isNull())
               .drop("MatchDate"))
        self.quarantine.write(bad, f"batch={batch_id}")
        self.table.merge(str(batch_id), batch)

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (source.writeStream.foreachBatch(self.apply_batch)
                  .option("checkpointLocation", f"{self.root}/checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current(self) -> DataFrame:
        return self.table.read()

    def quarantined(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[self.feed]).parquet(self.quarantine.root)

    def season_points(self) -> DataFrame:
        """Running played and points per club and season of current rows."""
        totals = self.table.log("season_points").groupBy("Club", "Season").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("played", "points", "rows")])
        return totals.filter(F.col("rows") > 0).select("Club", "Season", "played", "points")


# ----------------------------------------------------------------- alerts

SIGHTINGS = "feed string, Club string, MatchDate date, first_loaded timestamp, days_late int, batch string"
SIGHTED = ["feed", "Club", "MatchDate"]


class LateAlerts:
    """One alert per feed and club match whose first delivery came late.

    Each batch stores the club matches that no earlier batch had, with the
    earliest delivery in the batch; alerts are those that came too late. A batch that
    is processed again replaces its own rows.
    """

    def __init__(self, spark: SparkSession, root: str, threshold_days: int = 7):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, self.root)
        self.threshold_days = threshold_days

    def _sightings(self) -> DataFrame:
        if not self.store.exists("started"):
            return self.spark.createDataFrame([], SIGHTINGS)
        return self.spark.read.schema(SIGHTINGS).parquet(self.store.path("sightings"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        first = (batch.groupBy(*SIGHTED).agg(F.min("Loaded").alias("first_loaded"))
                 .withColumn("days_late", days_late("MatchDate", "first_loaded")))
        known = self._sightings().where(F.col("batch") != str(batch_id)).select(*SIGHTED)
        self.store.write(join_null_safe(first, known, SIGHTED, "left_anti"), f"sightings/batch={batch_id}")
        if not self.store.exists("started"):
            self.store.write(self.spark.createDataFrame([], "started boolean"), "started")

    def start(self, streams: dict[str, DataFrame], available_now: bool = True) -> StreamingQuery:
        """Watch the feeds' delivery streams, all in one query."""
        keyed = None
        for feed, stream in streams.items():
            rows = (with_match_date(stream, feed).filter(F.col("MatchDate").isNotNull())
                    .select(F.lit(feed).alias("feed"), "Club", "MatchDate", "Loaded"))
            keyed = rows if keyed is None else keyed.unionByName(rows)
        writer = keyed.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def read(self) -> DataFrame:
        """All alerts so far."""
        return self._sightings().where(F.col("days_late") > self.threshold_days).drop("batch")
