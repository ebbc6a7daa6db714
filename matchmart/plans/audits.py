"""Feed audits and data-quality jobs.

These read the raw feeds (all rows, or current rows where stated) and report
what is wrong with them: null rows, key uniqueness, coverage between feeds,
late and repeated deliveries, disagreements between the two clubs' views of
a game, and score, captain and goalkeeper consistency. Validation rules route
each bad row to quarantine with the first rule it breaks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.functions.dates import days_late, parse_feed_date
from matchmart.functions.names import full_name
from matchmart.operators.current import KEY, current_match_rows, valid_rows, with_match_date
from matchmart.operators.quality import (
    column_profile,
    first_failed_rule,
    key_check,
    key_coverage,
    rows_with_nulls,
)
from matchmart.plans.star import current_feed, dim_goalkeeper, fact_goalkeeper, dim_match
from matchmart.schemas import FEEDS, KEEPER_APPS, MATCH_FEED, PLAYER_APPS
from matchmart.session import run_folder
from matchmart.sources.feeds import read_feed
from matchmart.sources.tables import write_cut


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------ row-level checks


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; nulls equal nulls, text compared exactly."""
    return df.dropDuplicates()


def deduplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_rows(read_feed(spark, folder, KEEPER_APPS))


def rows_with_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    return rows_with_nulls(read_feed(spark, folder, KEEPER_APPS))


def _bad_date(feed: str) -> Column:
    return parse_feed_date(feed).isNull()


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def _no_name() -> Column:
    return _blank("LastName") & _blank("FirstName")


def _bad_minutes() -> Column:
    return F.col("Min").isNull() | (F.col("Min") < 0) | (F.col("Min") > 130)


def _any(*conds: Column) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def match_rules() -> list[tuple[str, Column]]:
    venue = F.lower(F.trim(F.col("HoAw")))
    return [
        ("bad_date", _bad_date(MATCH_FEED)),
        ("bad_venue", venue.isNull() | ~venue.isin("home", "away")),
        ("half_score", F.col("TeamScore").isNull() != F.col("OpponentScore").isNull()),
        ("negative", _any(F.col("TeamScore") < 0, F.col("OpponentScore") < 0,
                          F.col("Attendance") < 0)),
    ]


def player_rules() -> list[tuple[str, Column]]:
    counts = ["G", "A", "PK", "PKA", "S", "SoT", "YK", "RK"]
    return [
        ("bad_date", _bad_date(PLAYER_APPS)),
        ("no_name", _no_name()),
        ("bad_minutes", _bad_minutes()),
        ("bad_counts", _any(*[F.col(c) < 0 for c in counts],
                            F.col("SoT") > F.col("S"), F.col("PK") > F.col("PKA"),
                            F.col("PK") > F.col("G"))),
    ]


def keeper_rules() -> list[tuple[str, Column]]:
    counts = ["SoTA", "GA", "Saves", "PKatt", "PKA", "PKm"]
    return [
        ("bad_date", _bad_date(KEEPER_APPS)),
        ("no_name", _no_name()),
        ("bad_minutes", _bad_minutes()),
        ("bad_counts", _any(*[F.col(c) < 0 for c in counts],
                            F.col("PKA") > F.col("PKatt"), F.col("PKm") > F.col("PKatt"))),
    ]


RULES = {MATCH_FEED: match_rules, PLAYER_APPS: player_rules, KEEPER_APPS: keeper_rules}


def with_reason(df: DataFrame, feed: str) -> DataFrame:
    """Every row with ``reason``: the first rule it breaks, else null."""
    return df.withColumn("reason", first_failed_rule(RULES[feed]()))


def route_quarantine(checked: DataFrame, target: str) -> dict[str, str]:
    """Write checked rows in one pass, split by outcome, replacing ``target``.

    Rows without a reason go to ``<target>/outcome=clean`` (reason dropped on
    read), the others with their reason to ``<target>/outcome=quarantine``.
    One write partitioned by outcome reads the input once, and each row lands
    in exactly one table. Returns the two table paths.
    """
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    write_cut(checked.withColumn("outcome", outcome), target, "outcome")
    root = target.rstrip("/")
    return {"clean": f"{root}/outcome=clean", "quarantine": f"{root}/outcome=quarantine"}


def quarantine_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Write a feed's clean and quarantined rows to their tables, and return
    the rows of both as stored, with their reason."""
    checked = with_reason(read_feed(spark, folder, feed), feed)
    target = run_folder(spark, f"quarantine-{feed}")
    route_quarantine(checked, target)
    return spark.read.schema(checked.schema).parquet(target).select(checked.columns)


def quarantine_match_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_feed(spark, folder, MATCH_FEED)


def quarantine_player_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_feed(spark, folder, PLAYER_APPS)


def quarantine_keeper_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_feed(spark, folder, KEEPER_APPS)


# ------------------------------------------------------------- feed profiles


def feed_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, non-null and exact distinct values of every feed column."""
    return _union([
        column_profile(df).select(F.lit(feed).alias("feed"), "column_name", "rows", "non_null",
                                  "distinct_values")
        for feed, df in feeds.items()])


def feed_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed_profile({f: read_feed(spark, folder, f) for f in FEEDS})


def count_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows delivered per feed, repeats included."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(feed).alias("feed"), "rows")
                   for feed, df in feeds.items()])


def count_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return count_rows({f: read_feed(spark, folder, f) for f in FEEDS})


def date_bounds(df: DataFrame, feed: str) -> DataFrame:
    """First and last valid date of a feed and how many rows have none."""
    dated = with_match_date(df, feed)
    return dated.agg(
        F.min("MatchDate").alias("first_date"), F.max("MatchDate").alias("last_date"),
        F.count("MatchDate").alias("valid_rows"),
        F.count_if(F.col("MatchDate").isNull()).alias("invalid_rows"),
    ).select(F.lit(feed).alias("feed"), "*")


def date_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    return _union([date_bounds(read_feed(spark, folder, f), f) for f in FEEDS])


def check_unique_key(matches: DataFrame) -> DataFrame:
    """One match row per club and date, on the raw feed and on current rows."""
    raw = key_check(with_match_date(matches, MATCH_FEED), KEY, "raw")
    current = key_check(current_match_rows(matches), KEY, "current")
    return raw.unionByName(current)


def check_unique_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_unique_key(read_feed(spark, folder, MATCH_FEED))


def _distinct_keys(df: DataFrame, feed: str) -> DataFrame:
    return valid_rows(df, feed).select(*KEY).distinct()


def check_key_coverage(matches: DataFrame, apps: dict[str, DataFrame]) -> DataFrame:
    """Club matches covered by the match feed, by each appearance feed, by both
    and by one side only."""
    m = _distinct_keys(matches, MATCH_FEED)
    return _union([
        key_coverage(m, _distinct_keys(df, feed), KEY).select(
            F.lit(feed).alias("feed"), F.col("left_keys").alias("match_keys"),
            F.col("right_keys").alias("feed_keys"), "both",
            F.col("left_only").alias("match_only"), F.col("right_only").alias("feed_only"))
        for feed, df in apps.items()])


def check_key_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_key_coverage(read_feed(spark, folder, MATCH_FEED),
                              {f: read_feed(spark, folder, f) for f in (PLAYER_APPS, KEEPER_APPS)})


# --------------------------------------------------------------- deliveries


def late_deliveries(df: DataFrame, feed: str, threshold_days: int = 7) -> DataFrame:
    """Club matches whose first delivery came more than ``threshold_days``
    after the match date (UTC calendar days)."""
    first = valid_rows(df, feed).groupBy(*KEY).agg(F.min("Loaded").alias("first_loaded"))
    return (first.withColumn("days_late", days_late("MatchDate", "first_loaded"))
            .filter(F.col("days_late") > threshold_days)
            .select(F.lit(feed).alias("feed"), "Club", "MatchDate", "first_loaded", "days_late"))


def late_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    return _union([late_deliveries(read_feed(spark, folder, f), f) for f in FEEDS])


def redelivery_audit(df: DataFrame, feed: str) -> DataFrame:
    """Per club: rows, distinct rows, club matches, club matches delivered
    more than once (two or more Loaded values) and rows without a valid date.

    One wide shuffle and one sort put repeated rows and equal deliveries of a club
    match side by side, so each row is only compared with the one before it.
    """
    rest = [c for c in df.columns if c not in ("Club", "Loaded")]
    ordered = Window.partitionBy(*KEY).orderBy("Loaded", *rest)
    row = F.struct("Loaded", *rest)
    marked = with_match_date(df, feed).withColumn("_before", F.lag(row).over(ordered)).select(
        *KEY, (~row.eqNullSafe(F.col("_before"))).alias("_new"),
        (F.col("Loaded").isNotNull() & ~F.col("Loaded").eqNullSafe(F.col("_before.Loaded"))).alias("_sent"))
    per_key = marked.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_new").alias("_distinct"), F.count_if("_sent").alias("_loads"))
    dated = F.col("MatchDate").isNotNull()
    return per_key.groupBy("Club").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        F.count_if(dated).alias("club_matches"),
        F.count_if(dated & (F.col("_loads") >= 2)).alias("resent_matches"),
        F.coalesce(F.sum(F.when(~dated, F.col("_rows"))), F.lit(0)).cast("bigint").alias("bad_date_rows"),
    ).select(F.lit(feed).alias("feed"), "Club", "rows", "distinct_rows", "club_matches",
             "resent_matches", "bad_date_rows")


def redelivery_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return _union([redelivery_audit(read_feed(spark, folder, f), f) for f in FEEDS])


# ---------------------------------------------------------- reconciliations


def viewpoint_reconciliation(current_matches: DataFrame) -> DataFrame:
    """Pairs the two clubs' views of each game; flags disagreements."""
    a = current_matches.alias("a")
    b = current_matches.alias("b")
    pairs = a.join(b, (F.col("a.Club") == F.col("b.Opponent"))
                   & (F.col("a.Opponent") == F.col("b.Club"))
                   & (F.col("a.MatchDate") == F.col("b.MatchDate"))
                   & (F.col("a.Club") < F.col("b.Club")))
    home_away = ((F.col("a.HoAw") == "home") & (F.col("b.HoAw") == "away")) | \
                ((F.col("a.HoAw") == "away") & (F.col("b.HoAw") == "home"))
    return pairs.select(
        F.col("a.Club").alias("Club"), F.col("a.Opponent").alias("Opponent"),
        F.col("a.MatchDate").alias("MatchDate"),
        (F.col("a.TeamScore").eqNullSafe(F.col("b.OpponentScore"))
         & F.col("a.OpponentScore").eqNullSafe(F.col("b.TeamScore"))).alias("scores_agree"),
        F.coalesce(home_away, F.lit(False)).alias("venues_agree"),
        F.col("a.Attendance").eqNullSafe(F.col("b.Attendance")).alias("attendance_agree"),
    )


def viewpoint_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return viewpoint_reconciliation(current_feed(spark, folder, MATCH_FEED))


def goals_reconciliation(current_players: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Each club match's score against the goals credited to its players."""
    credited = current_players.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("player_rows"), F.sum("G").cast("bigint").alias("player_goals"))
    return (current_matches.select(*KEY, "TeamScore").join(credited, KEY, "left")
            .select(*KEY, "TeamScore",
                    F.coalesce("player_rows", F.lit(0)).alias("player_rows"), "player_goals",
                    (F.col("TeamScore") - F.col("player_goals")).cast("bigint").alias("gap")))


def goals_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return goals_reconciliation(current_feed(spark, folder, PLAYER_APPS),
                                current_feed(spark, folder, MATCH_FEED))


def keeper_player_consistency(current_keepers: DataFrame, current_players: DataFrame) -> DataFrame:
    """Goalkeepers in the keeper feed against goalkeeper rows (Line 'GK') in
    the player feed: who played, and for how long."""
    grain = [*KEY, "fullname"]
    k = (current_keepers.withColumn("fullname", full_name()).groupBy(*grain)
         .agg(F.sum("Min").cast("bigint").alias("keeper_minutes"), F.lit(True).alias("_k")))
    p = (current_players.filter(F.col("Line") == "GK").withColumn("fullname", full_name())
         .groupBy(*grain).agg(F.sum("Min").cast("bigint").alias("player_minutes"),
                              F.lit(True).alias("_p")))
    both = k.join(p, grain, "full_outer")
    status = (F.when(F.col("_p").isNull(), "keeper_only")
              .when(F.col("_k").isNull(), "player_only")
              .when(F.col("keeper_minutes").eqNullSafe(F.col("player_minutes")), "equal")
              .otherwise("differ"))
    return both.select(*grain, "keeper_minutes", "player_minutes", status.alias("status"))


def keeper_player_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    return keeper_player_consistency(current_feed(spark, folder, KEEPER_APPS),
                                     current_feed(spark, folder, PLAYER_APPS))


def captaincy_check(current_players: DataFrame) -> DataFrame:
    """Club matches whose player rows do not name exactly one captain."""
    return (current_players.groupBy(*KEY).agg(
        F.coalesce(F.sum("C"), F.lit(0)).cast("bigint").alias("captains"),
        F.count(F.lit(1)).alias("rows"))
        .filter(F.col("captains") != 1))


def captaincy_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return captaincy_check(current_feed(spark, folder, PLAYER_APPS))


def namesake_collisions(current_players: DataFrame) -> DataFrame:
    """Club matches in which one name is on two or more current rows."""
    return (current_players.withColumn("fullname", full_name())
            .groupBy(*KEY, "fullname").agg(F.count(F.lit(1)).alias("rows"),
                                           F.sum("Min").cast("bigint").alias("minutes"))
            .filter(F.col("rows") >= 2))


def namesake_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return namesake_collisions(current_feed(spark, folder, PLAYER_APPS))


# -------------------------------------------------------------------- joins


def join_mixed_dates(matches: DataFrame, keepers: DataFrame) -> DataFrame:
    """All match rows joined to all keeper rows of the same club and date,
    each side's Date read with its own layout; every match row is kept."""
    m = with_match_date(matches, MATCH_FEED).select("Club", "MatchDate", "Opponent")
    k = (valid_rows(keepers, KEEPER_APPS)
         .select("Club", "MatchDate", "LastName", "FirstName", "Min", "GA"))
    return m.join(k, KEY, "left").select("Club", "MatchDate", "Opponent", "LastName",
                                         "FirstName", "Min", "GA")


def join_mixed_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return join_mixed_dates(read_feed(spark, folder, MATCH_FEED), read_feed(spark, folder, KEEPER_APPS))


KEEPER_CAREER_SQL = """
SELECT d.GkID, d.fullname,
       count(f.GkID) AS appearances,
       sum(f.Min) AS minutes,
       sum(f.GA) AS goals_against
FROM dim_goalkeeper d
LEFT JOIN fact_goalkeeper f ON f.GkID = d.GkID
GROUP BY d.GkID, d.fullname
"""


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register finished tables as temporary views and answer SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def sql_over_views_job(spark: SparkSession, folder: str) -> DataFrame:
    keepers = current_feed(spark, folder, KEEPER_APPS)
    dim = dim_goalkeeper(keepers)
    fact = fact_goalkeeper(keepers, dim, dim_match(current_feed(spark, folder, MATCH_FEED)))
    return sql_over_views(spark, {"dim_goalkeeper": dim, "fact_goalkeeper": fact}, KEEPER_CAREER_SQL)
