"""A persisted current-state table kept up to date by merging delivery batches.

Rows are stored batch by batch, and a batch replaces whole ``(Club, MatchDate)``
groups. What is stored is never written again, so a merge costs what its batch
holds, not what the table holds:

1. locate: the places of the stored groups that the batch carries too are
   written to ``replaced/by=<id>``. Only keys are read for this;
2. stage: the rows of these groups plus the batch's valid rows are reduced to
   current rows and written to ``staged/batch=<id>``;
3. derive (optional): change logs computed from the staged rows against those
   they replace are written to ``<log>/batch=<id>``;
4. record: the staged groups are listed in ``groups/batch=<id>``, where later merges
   look them up, and a marker ``merged/batch=<id>`` says the batch is in. From then on its
   rows count, and the groups it replaced no longer do.

A batch with a marker is skipped, so merging it twice changes nothing. A stop
at any step is repaired by running ``merge`` again with the same id: what lacks a
marker is not part of the table. Replacing whole groups by their latest delivery
is associative, so merging batches one by one gives the same table as reducing
all deliveries at once, late ones included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.operators.current import KEY, current_rows, valid_rows
from matchmart.operators.keys import join_null_safe
from matchmart.schemas import SCHEMAS, columns
from matchmart.session import reuse
from matchmart.sources.tables import TableStore

#: Where a group of rows is stored.
PLACE = [*KEY, "batch"]
PLACES = "Club string, MatchDate date, batch string"

# (staged rows, stored rows they replace) -> change rows to log for the batch
Deriver = Callable[[DataFrame, DataFrame], DataFrame]


def of_months(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` in the match months of ``keys``: a few, whatever its size."""
    month = F.trunc("MatchDate", "month")
    months = F.broadcast(keys.select(month.alias("_month")).distinct())
    return df.join(months, month == F.col("_month"), "left_semi")


class GroupTable:
    """Rows under ``root`` in whole ``(Club, MatchDate)`` groups, replaced batch by batch."""

    def __init__(self, spark: SparkSession, root: str, fields: Sequence[T.StructField]):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.schema = T.StructType([*fields, T.StructField("batch", T.StringType())])

    def stored(self, batches: Sequence[str]) -> DataFrame:
        """The rows written by some batches, replaced ones too."""
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.store.path("staged")).where(F.col("batch").isin(batches))

    def live(self) -> DataFrame:
        """The table's rows, with the batch that wrote them."""
        merged = self._merged()
        return self._kept(self.stored(merged), merged)

    def rows_of(self, places: DataFrame) -> DataFrame:
        """The rows at some stored ``places``."""
        batches = [r.batch for r in places.select("batch").distinct().collect()]
        return join_null_safe(self.stored(batches), places, PLACE, "left_semi")

    def places(self, keys: DataFrame) -> DataFrame:
        """Where the table has groups of these ``keys``."""
        merged = self._merged()
        if not merged:
            return self.spark.createDataFrame([], PLACES)
        keys = reuse(keys.distinct())
        groups = self.spark.read.schema(PLACES).parquet(self.store.path("groups")).where(F.col("batch").isin(merged))
        return join_null_safe(self._kept(of_months(groups, keys), merged), keys, KEY, "left_semi")

    def is_merged(self, batch_id: str) -> bool:
        return self.store.exists(f"merged/batch={batch_id}")

    def replace(self, batch_id: str, keys: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in place of all groups of ``keys``."""
        self.store.write(self.places(keys), f"replaced/by={batch_id}")
        self.store.write(rows, f"staged/batch={batch_id}")
        self._record(batch_id)

    def _replaced(self, by: Sequence[str]) -> DataFrame:
        return (self.spark.read.schema(f"{PLACES}, by string").parquet(self.store.path("replaced"))
                .where(F.col("by").isin(by)).select(*PLACE))

    def _merged(self) -> list[str]:
        if not self.store.exists("ready"):
            return []
        markers = self.spark.read.schema("id long, batch string").parquet(self.store.path("merged"))
        return [r.batch for r in markers.select("batch").collect()]

    def _kept(self, rows: DataFrame, merged: Sequence[str]) -> DataFrame:
        """``rows`` without those that a merged batch replaced."""
        return join_null_safe(rows, self._replaced(merged), PLACE, "left_anti") if merged else rows

    def _record(self, batch_id: str) -> None:
        self.store.write(self.stored([batch_id]).select(*KEY).distinct(), f"groups/batch={batch_id}")
        self.store.write(self.spark.range(1), f"merged/batch={batch_id}")
        if not self.store.exists("ready"):
            self.store.write(self.spark.range(1), "ready")


class CurrentTable(GroupTable):
    """The current rows of ``feed`` maintained under ``root``."""

    def __init__(self, spark: SparkSession, root: str, feed: str,
                 derived: dict[str, Deriver] | None = None):
        super().__init__(spark, root, [*SCHEMAS[feed].fields, T.StructField("MatchDate", T.DateType())])
        self.feed = feed
        self.derived = derived or {}

    def read(self) -> DataFrame:
        """The current rows: the feed's columns plus MatchDate."""
        return self.live().drop("batch")

    def log(self, name: str) -> DataFrame:
        """All change rows logged by deriver ``name`` so far."""
        return self.store.read(name).drop("batch")

    def merge(self, batch_id: str, batch: DataFrame) -> bool:
        """Merge one delivery batch; returns False if it was already merged."""
        if self.is_merged(batch_id):
            return False
        staged_name = f"staged/batch={batch_id}"
        if not self.store.exists(staged_name):
            self._stage(batch, staged_name)
        for name, derive in self.derived.items():
            target = f"{name}/batch={batch_id}"
            if not self.store.exists(target):
                self.store.write(derive(self.stored([batch_id]), self.rows_of(self._replaced([batch_id]))), target)
        self._record(batch_id)
        return True

    def _stage(self, batch: DataFrame, staged_name: str) -> None:
        cols = columns(self.feed)
        batch_id = staged_name.partition("=")[2]
        incoming = valid_rows(batch.select(*cols), self.feed)
        self.store.write(self.places(incoming.select(*KEY)), f"replaced/by={batch_id}")
        previous = self.rows_of(self._replaced([batch_id]))
        self.store.write(current_rows(previous.select(*cols).unionByName(incoming.select(*cols)), self.feed), staged_name)
