"""Star-schema builders: match, player, goalkeeper and calendar dimensions,
the two appearance facts, and the wide variants of both.

Every builder takes DataFrames and returns a DataFrame. Those that number rows
store these once under the checkpoint directory; none collects. The ``*_job`` functions at the bottom read a folder of feeds and run
one builder end to end.

Identity rules:

* A club's match is ``(Club, MatchDate)``; ``MatchID`` numbers current match
  rows from 1 in order of date, then Club by code point.
* A person is a ``fullname`` (FirstName and LastName joined by a space, null
  parts skipped). The id ranks fullnames by code point from 1. Namesakes merge.

The ids depend only on the data, so a second run over the same feeds gives the
same ids, and facts and dimensions built together always agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.functions.dates import calendar_parts, normalize_date
from matchmart.functions.names import full_name
from matchmart.operators.current import current_appearance_rows, current_match_rows
from matchmart.operators.keys import sequence_ids
from matchmart.schemas import (
    KEEPER_APPS,
    KEEPER_MEASURES,
    MATCH_FEED,
    PLAYER_APPS,
    PLAYER_MEASURES,
    columns,
)
from matchmart.sources.feeds import read_feed

MATCH_MEASURES = ["TeamScore", "OpponentScore", "Attendance"]


@dataclass(frozen=True)
class AppearanceSpec:
    """How one appearance feed maps onto its dimension and fact."""

    feed: str
    id_col: str
    fact_cols: tuple[str, ...]  # feed columns kept in the fact, in order
    keep_pos: bool  # whether the dimension carries the latest position


PLAYERS = AppearanceSpec(
    feed=PLAYER_APPS,
    id_col="PlayerID",
    fact_cols=("Club", "Start", "Pos", "Min", *PLAYER_MEASURES, "C"),
    keep_pos=False,
)
KEEPERS = AppearanceSpec(
    feed=KEEPER_APPS,
    id_col="GkID",
    fact_cols=("Club", "Start", "Min", *KEEPER_MEASURES, "C"),
    keep_pos=True,
)
SPECS = {PLAYER_APPS: PLAYERS, KEEPER_APPS: KEEPERS}


# --------------------------------------------------------------- dimensions


def dim_match(current_matches: DataFrame) -> DataFrame:
    """One row per current match row with MatchID and FormattedDate.

    The feed's columns are kept except Loaded; Date becomes the parsed date.
    """
    cols = [c for c in columns(MATCH_FEED) if c not in ("Date", "Loaded")]
    rows = current_matches.select(*cols, F.col("MatchDate").alias("Date"))
    numbered = sequence_ids(rows, ["Date", "Club"], "MatchID")
    ordered = [c for c in columns(MATCH_FEED) if c != "Loaded"]
    return numbered.select(*ordered, "MatchID", normalize_date("Date").alias("FormattedDate"))


def dim_club(current_matches: DataFrame) -> DataFrame:
    """One row per club text: first and last season and match date, seasons
    and matches in the feed, and its home ground - the Stadium text of most of
    its home rows, the smallest text winning a tie. The ground is ranked over
    per-(club, stadium) counts, a table of a few rows per club."""
    spans = current_matches.groupBy("Club").agg(
        F.min("Season").alias("first_season"), F.max("Season").alias("last_season"),
        F.min("MatchDate").alias("first_date"), F.max("MatchDate").alias("last_date"),
        F.count_distinct("Season").alias("seasons"), F.count(F.lit(1)).alias("matches"))
    home = current_matches.filter((F.col("HoAw") == "home") & F.col("Stadium").isNotNull())
    counts = home.groupBy("Club", "Stadium").agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy("Club").orderBy(F.col("_n").desc(), F.col("Stadium"))
    grounds = (counts.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") == 1)
               .select("Club", F.col("Stadium").alias("home_ground")))
    return spans.join(grounds, "Club", "left").select(
        "Club", "first_season", "last_season", "first_date", "last_date", "seasons", "matches",
        "home_ground")


def with_fullname(apps: DataFrame) -> DataFrame:
    return apps.withColumn("fullname", full_name())


def dim_person(current_apps: DataFrame, spec: AppearanceSpec) -> DataFrame:
    """One row per distinct fullname with its id.

    LastName and FirstName are the smallest pair (nulls first) among the
    name's rows. For keepers, Pos is taken from the latest-dated row, the
    greatest non-null Pos winning on that date. Repeated name parts are dropped
    by hash before the shuffle, so only distinct ones are ever sorted.
    """
    named = with_fullname(current_apps)
    first = Window.partitionBy("fullname").orderBy("LastName", "FirstName")
    people = (named.select("LastName", "FirstName", "fullname").distinct()
              .withColumn("_place", F.row_number().over(first)).filter("_place = 1").drop("_place"))
    if spec.keep_pos:
        latest = (named.groupBy("fullname", "MatchDate").agg(F.max("Pos").alias("Pos"))
                  .groupBy("fullname").agg(F.max_by("Pos", "MatchDate").alias("Pos")))
        people = people.join(latest, people["fullname"].eqNullSafe(latest["fullname"])).select(
            "LastName", "FirstName", "Pos", people["fullname"])
    return sequence_ids(people, ["fullname"], spec.id_col)


def dim_player(current_players: DataFrame) -> DataFrame:
    return dim_person(current_players, PLAYERS)


def dim_goalkeeper(current_keepers: DataFrame) -> DataFrame:
    return dim_person(current_keepers, KEEPERS)


def dim_date(current_matches: DataFrame) -> DataFrame:
    """Every day from the first to the last match date, both included.

    The bounds are one lazy aggregate; the days are generated from them, so
    nothing passes through the driver. No match rows give no days.
    """
    bounds = current_matches.agg(F.min("MatchDate").alias("lo"), F.max("MatchDate").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("Date"))
    return days.select("Date", *[c.alias(n) for n, c in calendar_parts("Date").items()])


def day_offsets(current_matches: DataFrame) -> DataFrame:
    """The integers 0..n, n being the days from the first to the last current
    match date, each with its date (first date plus the offset). The bounds
    are one aggregate; the offsets are generated from it, never collected."""
    bounds = current_matches.agg(F.min("MatchDate").alias("lo"), F.max("MatchDate").alias("hi"))
    offsets = bounds.select("lo", F.explode(F.sequence(F.lit(0), F.datediff("hi", "lo"))).alias("day_offset"))
    return offsets.select(F.col("day_offset").cast("bigint"),
                          F.date_add("lo", F.col("day_offset")).alias("Date"))


def dim_date_observed(current_matches: DataFrame) -> DataFrame:
    """Calendar rows for the days on which some club played."""
    days = current_matches.select(F.col("MatchDate").alias("Date")).distinct()
    return days.select("Date", *[c.alias(n) for n, c in calendar_parts("Date").items()])


# -------------------------------------------------------------------- facts


def _match_keys(dim: DataFrame) -> DataFrame:
    return dim.select("Club", F.col("Date").alias("MatchDate"), *MATCH_MEASURES, "MatchID")


def fact_appearances(
    current_apps: DataFrame, people: DataFrame, matches: DataFrame, spec: AppearanceSpec
) -> DataFrame:
    """One row per current appearance with person id and match measures.

    The match join comes first: current rows are already partitioned by
    ``(Club, MatchDate)``, so only the match dimension moves. An appearance
    with no match keeps null match columns.
    """
    with_match = current_apps.join(_match_keys(matches), ["Club", "MatchDate"], "left")
    ids = people.select("fullname", spec.id_col)
    keyed = with_fullname(with_match).join(ids, "fullname", "left")
    return keyed.select(
        normalize_date("MatchDate").alias("FormattedDate"),
        *spec.fact_cols,
        spec.id_col,
        *MATCH_MEASURES,
        "MatchID",
    )


def fact_player(current_players: DataFrame, players: DataFrame, matches: DataFrame) -> DataFrame:
    return fact_appearances(current_players, players, matches, PLAYERS)


def fact_goalkeeper(current_keepers: DataFrame, keepers: DataFrame, matches: DataFrame) -> DataFrame:
    return fact_appearances(current_keepers, keepers, matches, KEEPERS)


def keyed_appearances(current_apps: DataFrame, people: DataFrame, spec: AppearanceSpec) -> DataFrame:
    """Every current appearance with all feed columns, fullname and person id."""
    ids = people.select("fullname", spec.id_col)
    return (
        with_fullname(current_apps)
        .join(ids, "fullname", "left")
        .select(*columns(spec.feed), "fullname", spec.id_col)
    )


def fact_all_matches(
    matches: DataFrame, current_apps: DataFrame, people: DataFrame, spec: AppearanceSpec
) -> DataFrame:
    """Every match expanded to its appearances; a match with none gives one
    row of nulls. Appearances without a match are left out.

    Matches are joined first, while the current rows still have that
    partitioning, so the appearances move once, to meet the person ids.
    """
    person_cols = [c for c in spec.fact_cols if c != "Club"]
    apps = with_fullname(current_apps).select("Club", "MatchDate", "fullname", *person_cols)
    games = matches.select("MatchID", "Club", F.col("Date").alias("MatchDate"), "FormattedDate", *MATCH_MEASURES)
    keyed = games.join(apps, ["Club", "MatchDate"], "left").join(people.select("fullname", spec.id_col), "fullname", "left")
    last = [spec.id_col, *person_cols] if spec is PLAYERS else [*person_cols, spec.id_col]
    return keyed.select("MatchID", "Club", "FormattedDate", *MATCH_MEASURES, *last)


# --------------------------------------------------------------------- jobs


def current_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    raw = read_feed(spark, folder, feed)
    return current_match_rows(raw) if feed == MATCH_FEED else current_appearance_rows(raw, feed)


def dim_match_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_match(current_feed(spark, folder, MATCH_FEED))


def dim_club_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_club(current_feed(spark, folder, MATCH_FEED))


def dim_player_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_player(current_feed(spark, folder, PLAYER_APPS))


def dim_goalkeeper_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_goalkeeper(current_feed(spark, folder, KEEPER_APPS))


def dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_date(current_feed(spark, folder, MATCH_FEED))


def range_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return day_offsets(current_feed(spark, folder, MATCH_FEED))


def dim_date_observed_job(spark: SparkSession, folder: str) -> DataFrame:
    return dim_date_observed(current_feed(spark, folder, MATCH_FEED))


def _fact_job(spark: SparkSession, folder: str, spec: AppearanceSpec) -> DataFrame:
    apps = current_feed(spark, folder, spec.feed)
    matches = dim_match(current_feed(spark, folder, MATCH_FEED))
    return fact_appearances(apps, dim_person(apps, spec), matches, spec)


def fact_player_job(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_job(spark, folder, PLAYERS)


def fact_goalkeeper_job(spark: SparkSession, folder: str) -> DataFrame:
    return _fact_job(spark, folder, KEEPERS)


def keyed_player_appearances_job(spark: SparkSession, folder: str) -> DataFrame:
    apps = current_feed(spark, folder, PLAYER_APPS)
    return keyed_appearances(apps, dim_player(apps), PLAYERS)


def keyed_keeper_appearances_job(spark: SparkSession, folder: str) -> DataFrame:
    apps = current_feed(spark, folder, KEEPER_APPS)
    return keyed_appearances(apps, dim_goalkeeper(apps), KEEPERS)


def _all_matches_job(spark: SparkSession, folder: str, spec: AppearanceSpec) -> DataFrame:
    matches = dim_match(current_feed(spark, folder, MATCH_FEED))
    apps = current_feed(spark, folder, spec.feed)
    return fact_all_matches(matches, apps, dim_person(apps, spec), spec)


def fact_player_all_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    return _all_matches_job(spark, folder, PLAYERS)


def fact_keeper_all_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    return _all_matches_job(spark, folder, KEEPERS)
