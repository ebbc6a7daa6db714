"""The player fact kept up to date delivery by delivery, with keys that never change.

Under one root lie the current rows of both feeds and the fact
(``operators.merge``), and the keys given so far, one folder per batch.
Loading a batch

1. gives keys to names and matches that no earlier batch carried, counting on
   from the last key,
2. merges its rows into the stored current rows,
3. replaces the facts of the club matches it carries in either feed, so a match that
   arrives late or corrected reaches the appearances loaded before it,
4. marks the batch as loaded.

A marked batch is skipped. Each step leaves complete tables or can be repeated with
the same result, so after a stop the batch is simply loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.functions.names import full_name
from matchmart.operators.current import KEY, valid_rows
from matchmart.operators.keys import join_null_safe, sequence_ids
from matchmart.operators.merge import CurrentTable, GroupTable, of_months
from matchmart.plans.star import MATCH_MEASURES
from matchmart.schemas import MATCH_FEED, PLAYER_APPS, PLAYER_MEASURES, SCHEMAS
from matchmart.session import reuse
from matchmart.sources.tables import TableStore

FACT = ["PlayerKey", "MatchKey", *KEY, "Start", "Pos", "Min", *PLAYER_MEASURES, "C", *MATCH_MEASURES]
_TYPES = {f.name: f.dataType for feed in (PLAYER_APPS, MATCH_FEED) for f in SCHEMAS[feed].fields} | {
    "PlayerKey": T.LongType(), "MatchKey": T.LongType(), "MatchDate": T.DateType()}
PLAYER_KEYS = "fullname string, PlayerKey long, batch string"
MATCH_KEYS = "MatchDate date, Club string, MatchKey long, batch string"


class IncrementalWarehouse:
    """The stored tables of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.matches = CurrentTable(spark, f"{root}/matches", MATCH_FEED)
        self.players = CurrentTable(spark, f"{root}/players", PLAYER_APPS)
        self.facts = GroupTable(spark, f"{root}/facts", [T.StructField(c, _TYPES[c]) for c in FACT])

    def fact(self) -> DataFrame:
        """The stored player fact."""
        return self.facts.live().select(*FACT)

    def keys(self, table: str, schema: str) -> DataFrame:
        """All keys of ``player_keys`` or ``match_keys`` given so far."""
        if not self.store.exists(f"{table}_ready"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.store.path(table))

    def load(self, batch_id: str, players: DataFrame, matches: DataFrame) -> bool:
        """Load one delivery of both feeds; False if it was loaded before."""
        if self.facts.is_merged(batch_id):
            return False
        new_players, new_matches = valid_rows(players, PLAYER_APPS), valid_rows(matches, MATCH_FEED)
        self._give_keys(batch_id, new_players.select(full_name().alias("fullname")), "player_keys", PLAYER_KEYS)
        self._give_keys(batch_id, new_matches.select("MatchDate", "Club"), "match_keys", MATCH_KEYS)
        self.matches.merge(batch_id, matches)
        self.players.merge(batch_id, players)
        played, listed = new_players.select(*KEY), new_matches.select(*KEY)
        carried = reuse(played.union(listed).distinct())
        late = join_null_safe(carried, played, KEY, "left_anti")
        earlier = self.players.rows_of(reuse(self.players.places(late)))
        self.facts.replace(batch_id, carried, self._fact_of(self.players.stored([batch_id]).unionByName(earlier), carried))
        return True

    def _mark(self, name: str) -> None:
        if not self.store.exists(name):
            self.store.write(self.spark.createDataFrame([], "ready boolean"), name)

    def _give_keys(self, batch_id: str, carried: DataFrame, table: str, schema: str) -> None:
        """Number what no other batch has a key for yet, in the order of its columns."""
        target = f"{table}/batch={batch_id}"
        if self.store.exists(target):
            return
        known = self.keys(table, schema).where(F.col("batch") != batch_id).drop("batch")
        key, order = known.columns[-1], carried.columns
        last = known.agg(F.max(key)).first()[0] or 0
        new = join_null_safe(carried.distinct(), known, order, "left_anti")
        self.store.write(sequence_ids(new, order, key, start=last + 1), target)
        self._mark(f"{table}_ready")

    def _fact_of(self, players: DataFrame, carried: DataFrame) -> DataFrame:
        """The facts of some current player rows, whose matches are among those ``carried``."""
        matches = (of_months(self.matches.read(), carried).select(*KEY, *MATCH_MEASURES)
                   .join(of_months(self.keys("match_keys", MATCH_KEYS), carried).drop("batch"), KEY))
        names = self.keys("player_keys", PLAYER_KEYS).drop("batch")
        return (players.join(matches, KEY, "left").withColumn("fullname", full_name())
                .join(names, "fullname").select(*FACT))
