"""Games and who played them together: rows rebuilt from the opponent's view,
partnerships of starters, and totals that corrections changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.functions.names import full_name, name_key
from matchmart.functions.results import played, points
from matchmart.operators.current import KEY, current_appearance_rows, valid_rows
from matchmart.plans.star import current_feed
from matchmart.schemas import MATCH_FEED, PLAYER_APPS
from matchmart.session import reuse
from matchmart.sources.feeds import read_feed

GAME = ["Club", "MatchDate", "Season", "Opponent", "HoAw", "TeamScore", "OpponentScore", "Stadium", "Attendance", "Referee"]

#: Years of a club's matches whose partnerships are counted together first.
PERIOD = 5


def club_names(matches: DataFrame) -> DataFrame:
    """(name_key, name): the folded names that mean exactly one Club text."""
    return (matches.select(F.col("Club").alias("name")).where("name is not null").distinct()
            .groupBy(name_key("name").alias("name_key")).agg(F.max("name").alias("name"), F.count(F.lit(1)).alias("_n"))
            .where("_n = 1").drop("_n"))


def complete_match_rows(current_matches: DataFrame, clubs: DataFrame) -> DataFrame:
    """All current rows (``source`` 'own'), and for games whose other club has no
    row of its own a mirrored one. Where several rows would give the same club
    and date, they contradict each other and none is taken.

    ``clubs`` is as ``club_names`` returns it.
    """
    own = reuse(current_matches.select(*GAME))
    venue = F.lower(F.trim("HoAw"))
    mirrored = (own.withColumn("name_key", name_key("Opponent")).join(clubs, "name_key").select(
        F.col("name").alias("Club"), "MatchDate", "Season", F.col("Club").alias("Opponent"),
        F.when(venue == "home", "away").when(venue == "away", "home").alias("HoAw"),
        F.col("OpponentScore").alias("TeamScore"), F.col("TeamScore").alias("OpponentScore"),
        "Stadium", "Attendance", "Referee"))
    missing = mirrored.join(own.select(*KEY), KEY, "left_anti")
    single = (missing.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
              .where("_rows = 1").drop("_rows"))
    return own.withColumn("source", F.lit("own")).unionByName(single.withColumn("source", F.lit("mirrored")))


def starting_partnerships(current_players: DataFrame, current_matches: DataFrame) -> DataFrame:
    """How each club fared when two names started together.

    A club match's starters are gathered in one array, and its pairs are made
    inside that row, so no appearance is joined with another. A club's matches of a
    few years meet before that: its pairs recur there, and are summed up on the spot.
    """
    starters = (current_players.where(F.col("Start") == 1).groupBy(*KEY)
                .agg(F.array_sort(F.collect_set(full_name())).alias("names")))
    pairs = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("name_a"), b.alias("name_b")))))

    def over_played(value: str | Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_played"), value if isinstance(value, Column) else F.col(value))), F.lit(0))

    scores = current_matches.select(*KEY, "TeamScore", "OpponentScore", points().alias("_points"), played().alias("_played"))
    return (starters.join(scores, KEY, "left").repartition("Club", F.floor(F.year("MatchDate") / PERIOD))
            .select("*", F.explode(pairs).alias("_pair"))
            .groupBy("Club", "_pair.name_a", "_pair.name_b")
            .agg(F.count(F.lit(1)).alias("together"), F.count_if("_played").alias("played"),
                 over_played("_points").alias("points"), over_played("TeamScore").alias("goals_for"),
                 over_played("OpponentScore").alias("goals_against")))


def correction_impact(players: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Season totals per name as first delivered and now, where they differ.

    ``players`` are all delivered rows. Each goes to the totals of the first
    delivery, of the latest or of both, so both come from one pass.
    """
    match = Window.partitionBy(*KEY)
    rows = (valid_rows(players, PLAYER_APPS)
            .withColumn("_first", F.col("Loaded").eqNullSafe(F.min("Loaded").over(match)))
            .withColumn("_now", F.col("Loaded").eqNullSafe(F.max("Loaded").over(match)))
            .where("_first or _now").dropDuplicates())
    totals = {}
    for state in ("first", "now"):
        held = F.col(f"_{state}")
        totals[f"appearances_{state}"] = F.count_if(held)
        for name, measure in {"minutes": "Min", "goals": "G", "assists": "A"}.items():
            totals[f"{name}_{state}"] = F.sum(F.when(held, F.col(measure)))
    same = [F.col(c).eqNullSafe(F.col(c.replace("_first", "_now"))) for c in totals if c.endswith("_first")]
    return (rows.join(current_matches.select(*KEY, "Season"), KEY, "left")
            .groupBy(full_name().alias("fullname"), "Season").agg(*[total.alias(name) for name, total in totals.items()])
            .where(~(same[0] & same[1] & same[2] & same[3])))


def complete_match_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return complete_match_rows(current_feed(spark, folder, MATCH_FEED), club_names(read_feed(spark, folder, MATCH_FEED)))


def starting_partnerships_job(spark: SparkSession, folder: str) -> DataFrame:
    # A name counts once per match, so repeated rows need no other columns to be told apart.
    starts = read_feed(spark, folder, PLAYER_APPS).select("Club", "LastName", "FirstName", "Date", "Start", "Loaded")
    return starting_partnerships(current_appearance_rows(starts, PLAYER_APPS), current_feed(spark, folder, MATCH_FEED))


def correction_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return correction_impact(read_feed(spark, folder, PLAYER_APPS), current_feed(spark, folder, MATCH_FEED))
