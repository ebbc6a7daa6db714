"""Person-level analytics: resolving names into persons and playing roles.

Identity. The feeds identify a person only by name, so namesakes merge and
spelling variants split. ``player_identity_resolution`` rebuilds persons:

* names with the same folded key (Unicode NFC, lower case, spaces normalised)
  that play in the same line are one name; where it stands several times in one
  club's match, it stands for that many persons;
* a stint is such a name's time at one club, and ends when the name misses more
  than a year and a season's worth of the club's matches;
* a stint follows another if, of all the name's stints, only one ended in that
  year and only one began in the year of the move. Where several did, nobody can
  tell who went where, and they stay apart.

No step gathers a name's clubs in one task: stints are formed club by club, moves
are found from counts, and persons by following moves back.

Roles. ``player_role_clusters`` groups all names with minutes by their
per-90-minute profile, with k-means over
standardised features (Spark ML).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.functions.names import full_name, name_key
from matchmart.operators.current import current_appearance_rows
from matchmart.operators.keys import join_null_safe
from matchmart.plans.star import current_feed
from matchmart.schemas import KEEPER_APPS, PLAYER_APPS
from matchmart.session import reuse
from matchmart.sources.feeds import read_feed

#: Days, and matches of the club, that a name has to miss to have left it. Days
#: alone would end a stint wherever the feed holds few matches of a club.
ABSENCE, MISSED = 400, 40
#: Years after the one in which a stint ended that its successor may begin in.
MOVE_YEARS = 3
NAME = ["name_key", "Line"]


def with_names(apps: DataFrame) -> DataFrame:
    """Appearances with ``fullname`` and its folded form."""
    return apps.withColumn("fullname", full_name()).withColumn("name_key", name_key("fullname"))


def named_appearances(current_apps: DataFrame) -> DataFrame:
    """Appearances with their folded name, and with ``place`` to tell apart
    namesakes in one match. Rows that got their names before they were reduced to
    current ones are still partitioned by match."""
    named = current_apps if "name_key" in current_apps.columns else with_names(current_apps)
    namesakes = Window.partitionBy("Club", "MatchDate", *NAME).orderBy("fullname")
    return (named.select("Club", "MatchDate", F.coalesce("Line", F.lit("")).alias("Line"), "fullname", "name_key")
            .withColumn("place", F.row_number().over(namesakes)))


def player_stints(appearances: DataFrame) -> DataFrame:
    """One row per stint: its dates, appearances and the spellings used."""
    at_club = [*NAME, "Club", "place"]
    games = (appearances.select("Club", "MatchDate").distinct()
             .withColumn("game", F.row_number().over(Window.partitionBy("Club").orderBy("MatchDate"))))
    matches = (join_null_safe(appearances, games, ["Club", "MatchDate"]).repartition(*at_club)
               .groupBy(*at_club, "MatchDate", "game").agg(F.collect_set("fullname").alias("spellings")))
    order = Window.partitionBy(*at_club).orderBy("MatchDate")
    back = ((F.datediff("MatchDate", F.lag("MatchDate").over(order)) > ABSENCE)
            & (F.col("game") - F.lag("game").over(order) > MISSED))
    return (matches.withColumn("_back", back).withColumn("_stint", F.count_if("_back").over(order))
            .groupBy(*at_club, "_stint")
            .agg(F.min("MatchDate").alias("first_date"), F.max("MatchDate").alias("last_date"),
                 F.count(F.lit(1)).alias("appearances"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("spellings")))).alias("spellings"))
            .withColumn("stint", F.concat_ws("|", *NAME, "Club", "place", "first_date"))
            .drop("_stint"))


def find_moves(stints: DataFrame) -> DataFrame:
    """(stint, first): each stint that follows another, and that other one."""
    def only_one(date: str, alias: str) -> DataFrame:
        return (stints.groupBy(*NAME, F.year(date).alias("year"))
                .agg(F.count(F.lit(1)).alias("_n"), F.max(date).alias(date), F.max("stint").alias(alias))
                .where("_n = 1").drop("_n"))

    left = only_one("last_date", "first").withColumn(
        "year", F.explode(F.sequence("year", F.col("year") + MOVE_YEARS)))
    pairs = left.join(only_one("first_date", "stint"), [*NAME, "year"]).where("first_date > last_date")
    return (pairs.withColumn("_next", F.min("first_date").over(Window.partitionBy("first")))
            .withColumn("_latest", F.max("last_date").over(Window.partitionBy("stint")))
            .where("first_date = _next and last_date = _latest").select("stint", "first"))


def follow_back(moves: DataFrame) -> DataFrame:
    """(stint, first) with the first stint of the whole chain of moves. Each pass
    doubles the distance covered, so a long career takes a few passes."""
    moves = reuse(moves)
    while True:
        earlier = moves.select(F.col("stint").alias("first"), F.col("first").alias("_before"))
        further = reuse(moves.join(earlier, "first", "left")
                        .select("stint", F.coalesce("_before", "first").alias("first"), "_before"))
        moves = further.drop("_before")
        if further.where("_before is not null").isEmpty():
            return moves


def player_identity_resolution(current_players: DataFrame, current_keepers: DataFrame) -> DataFrame:
    """Every stint with the person it belongs to.

    ``person`` names the person's first stint, so it is the same for the same
    feeds. A goalkeeper's match counts once, though both feeds list it.
    """
    keepers = current_keepers.withColumn("Line", F.lit("GK"))
    stints = reuse(player_stints(named_appearances(current_players).unionByName(named_appearances(keepers))))
    return (stints.join(follow_back(find_moves(stints)), "stint", "left")
            .select(F.coalesce("first", "stint").alias("person"), *NAME, "spellings", "Club", "first_date",
                    "last_date", "appearances"))


def player_identity_resolution_job(spark: SparkSession, folder: str) -> DataFrame:
    def current(feed: str, *keep: str) -> DataFrame:
        return current_appearance_rows(with_names(read_feed(spark, folder, feed)), feed, ["fullname", "name_key", *keep])

    return player_identity_resolution(current(PLAYER_APPS, "Line"), current(KEEPER_APPS))


# ------------------------------------------------------------------- roles

ROLE_MEASURES = ["G", "A", "S", "SoT", "Touches", "Tackles", "Ints", "Blocks", "Passes",
                 "PrgPas", "Carries", "PrgCar"]


#: Minutes of the line's average play that are mixed into every name's rates.
PRIOR_MINUTES = 900


def per90_profiles(current_players: DataFrame) -> DataFrame:
    """Per name with minutes: its minutes, usual line and per-90 rates.

    Each rate counts only the minutes for which its measure was recorded and is
    drawn towards the average of the line, so that few minutes say little and a
    measure that was never recorded takes the line's average.
    """
    played = current_players.filter(F.col("Min") > 0).withColumn("fullname", full_name())
    totals = played.groupBy("fullname").agg(
        F.sum("Min").cast("bigint").alias("minutes"), F.mode("Line", True).alias("line"),
        *[F.sum(m).alias(f"_{m}") for m in ROLE_MEASURES],
        *[F.coalesce(F.sum(F.when(F.col(m).isNotNull(), F.col("Min"))), F.lit(0)).alias(f"_min_{m}")
          for m in ROLE_MEASURES])
    lines = totals.groupBy(F.col("line").alias("_line")).agg(*[
        F.coalesce(F.try_divide(F.sum(f"_{m}"), F.sum(f"_min_{m}")), F.lit(0.0)).alias(f"_mean_{m}")
        for m in ROLE_MEASURES])
    rates = {f"{m}_90": 90.0 * (F.coalesce(f"_{m}", F.lit(0)) + PRIOR_MINUTES * F.col(f"_mean_{m}"))
             / (F.col(f"_min_{m}") + PRIOR_MINUTES) for m in ROLE_MEASURES}
    return (totals.join(lines, F.col("line").eqNullSafe(F.col("_line"))).withColumns(rates)
            .select("fullname", "minutes", "line", *rates))


def player_role_clusters(current_players: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Names grouped into ``k`` playing roles by their per-90 profile."""
    profiles = reuse(per90_profiles(current_players))
    cols = [f"{m}_90" for m in ROLE_MEASURES]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    clustered = pipeline.fit(profiles).transform(profiles)
    return clustered.select("fullname", "line", "minutes", *cols, F.col("cluster").cast("int"))


def player_role_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return player_role_clusters(current_feed(spark, folder, PLAYER_APPS))
