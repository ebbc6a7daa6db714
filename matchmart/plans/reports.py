"""Season reports over the current feeds: results, tables, player and keeper
statistics, discipline, streaks and congestion.

Reports aggregate before they join: per-name or per-match totals are formed
first (partial aggregation runs before the shuffle, so a hot name costs one
buffer per task), and only those totals meet the smaller tables. Seasons come
from the current match row with the same Club and MatchDate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.functions.names import full_name
from matchmart.functions.results import goal_diff, played, points, record_aggs, result
from matchmart.operators.keys import join_null_safe, sequence_ids
from matchmart.operators.runs import lag_of, longest_per_group, number_runs
from matchmart.plans.star import current_feed, dim_match
from matchmart.session import reuse
from matchmart.schemas import KEEPER_APPS, MATCH_FEED, PLAYER_APPS

KEY = ["Club", "MatchDate"]


def _sum(c: str, alias: str | None = None):
    return F.sum(c).cast("bigint").alias(alias or c)


def with_season(current_apps: DataFrame, current_matches: DataFrame, how: str = "inner") -> DataFrame:
    """Appearances with the Season of their current match row.

    ``inner`` leaves out rows with no match; ``left`` keeps them with a null
    Season.
    """
    seasons = current_matches.select(*KEY, "Season")
    return current_apps.join(seasons, KEY, how)


# ------------------------------------------------------------ match reports


def match_results(matches: DataFrame) -> DataFrame:
    """Per match-dimension row: result, goal difference and points."""
    return matches.select(
        "MatchID", "Club", "FormattedDate",
        result().alias("result"),
        goal_diff().cast("int").alias("goal_diff"),
        points().cast("int").alias("points"),
    )


def _club_season_record(current_matches: DataFrame) -> DataFrame:
    return current_matches.groupBy("Club", "Season").agg(
        *record_aggs(), F.coalesce(F.sum(points()), F.lit(0)).cast("bigint").alias("points"))


def season_trends(current_matches: DataFrame) -> DataFrame:
    """Per club and season: record, points, points per match and its change
    on the club's nearest earlier season."""
    rec = _club_season_record(current_matches)
    ppm = F.try_divide(F.col("points").cast("double"), F.col("played").cast("double"))
    prev = Window.partitionBy("Club").orderBy("Season")
    return (rec.withColumn("ppm", ppm)
            .withColumn("ppm_change", F.col("ppm") - F.lag("ppm").over(prev))
            .select("Club", "Season", "played", "won", "drawn", "lost", "goals_for",
                    "goals_against", "points", "ppm", "ppm_change"))


def league_table(current_matches: DataFrame) -> DataFrame:
    """Clubs ranked within each season by points, goal difference, goals.

    All rows are numbered in one order, season by season, and each position is
    counted from its season's first number, so no task ranks a whole season.
    """
    rec = _club_season_record(current_matches).withColumn(
        "goal_diff", (F.col("goals_for") - F.col("goals_against")).cast("bigint"))
    order = [F.col("Season"), F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.col("Club")]
    numbered = sequence_ids(rec, order, "_place")
    firsts = numbered.groupBy("Season").agg(F.min("_place").alias("_first"))
    return join_null_safe(numbered, firsts, ["Season"]).select(
        "Season", "Club", "played", "won", "drawn", "lost", "goals_for", "goals_against",
        "goal_diff", "points", (F.col("_place") - F.col("_first") + 1).cast("int").alias("position"))


def head_to_head(current_matches: DataFrame) -> DataFrame:
    """Each club's record against each opponent text over all seasons."""
    return current_matches.groupBy("Club", "Opponent").agg(*record_aggs())


def home_away_split(current_matches: DataFrame) -> DataFrame:
    """Per club, season and venue text: played, points and mean crowd."""
    return current_matches.groupBy("Club", "Season", "HoAw").agg(
        F.count_if(played()).alias("played"),
        F.coalesce(F.sum(points()), F.lit(0)).cast("bigint").alias("points"),
        F.avg("Attendance").alias("mean_attendance"),
    )


def club_form_rolling(current_matches: DataFrame) -> DataFrame:
    """Points over each played match and the club's four before it."""
    games = current_matches.filter(played()).select("Club", "MatchDate", points().alias("points"))
    last5 = Window.partitionBy("Club").orderBy("MatchDate").rowsBetween(-4, 0)
    return games.select(
        "Club", "MatchDate", F.col("points").cast("int").alias("points"),
        F.sum("points").over(last5).cast("int").alias("form5"),
        F.count(F.lit(1)).over(last5).cast("int").alias("form_matches"),
    )


def unbeaten_runs(current_matches: DataFrame) -> DataFrame:
    """Each club's longest run of played matches without defeat."""
    games = current_matches.filter(played()).select("Club", "MatchDate", result().alias("r"))
    runs = number_runs(games, ["Club"], ["MatchDate"], F.col("r") == "L")
    spans = (runs.filter(F.col("r") != "L").groupBy("Club", "_run").agg(
        F.min("MatchDate").alias("run_start"), F.max("MatchDate").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("matches")).drop("_run"))
    return longest_per_group(spans, ["Club"], "matches", "run_start").select(
        "Club", "run_start", "run_end", "matches")


def coach_tenures(current_matches: DataFrame) -> DataFrame:
    """Maximal runs of a club's rows under the same Coach text."""
    order = ["MatchDate"]
    prev_coach = lag_of("Coach", ["Club"], order)
    first_row = F.row_number().over(Window.partitionBy("Club").orderBy(*order)) == 1
    breaks = first_row | ~prev_coach.eqNullSafe(F.col("Coach"))
    runs = number_runs(current_matches.withColumn("_pts", points()), ["Club"], order, breaks)
    return runs.groupBy("Club", "_run").agg(
        F.first("Coach", ignorenulls=False).alias("Coach"),
        F.min("MatchDate").alias("first_date"),
        F.max("MatchDate").alias("last_date"),
        F.count(F.lit(1)).alias("matches"),
        F.count_if(played()).alias("played"),
        F.try_divide(F.sum("_pts").cast("double"), F.count_if(played()).cast("double")).alias("ppm"),
    ).select("Club", "Coach", "first_date", "last_date", "matches", "played", "ppm")


def attendance_by_stadium(current_matches: DataFrame) -> DataFrame:
    """Crowds per stadium text and season, from rows marked exactly 'home'."""
    home = current_matches.filter((F.col("HoAw") == "home") & F.col("Attendance").isNotNull())
    return home.groupBy("Stadium", "Season").agg(
        F.count(F.lit(1)).alias("home_matches"),
        _sum("Attendance", "total_attendance"),
        F.avg("Attendance").alias("mean_attendance"),
        F.max("Attendance").alias("max_attendance"),
    )


def fixture_congestion(current_matches: DataFrame) -> DataFrame:
    """Days since the club's previous match and its matches in the prior
    fortnight (14 days before up to the day before)."""
    day = F.unix_date("MatchDate")
    by_club = Window.partitionBy("Club").orderBy("MatchDate")
    fortnight = Window.partitionBy("Club").orderBy(day).rangeBetween(-14, -1)
    return current_matches.select(
        "Club", "MatchDate",
        F.datediff("MatchDate", F.lag("MatchDate").over(by_club)).alias("days_rest"),
        F.count(F.lit(1)).over(fortnight).cast("int").alias("prior14"),
    )


# ----------------------------------------------------------- person reports


def with_person_ids(totals: DataFrame, id_col: str) -> DataFrame:
    """Attach the dimension's person id to per-name totals.

    The totals hold every name of the current rows, so numbering their
    distinct names by code point gives exactly the dimension's ids, without
    a second pass over the feed.
    """
    totals = reuse(totals)
    names = totals.select("fullname").distinct()
    ids = sequence_ids(names, ["fullname"], id_col)
    return totals.join(ids, "fullname")


def _person_season(apps: DataFrame, matches: DataFrame) -> DataFrame:
    """Appearances with fullname and Season (null when no match row)."""
    return with_season(apps, matches, "left").withColumn("fullname", full_name())


def player_statistics(current_players: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Per player and season: appearances, starts, minutes, goals, assists,
    expected goals and goals per 90 minutes."""
    both = F.col("G").isNotNull() & F.col("Min").isNotNull()
    totals = _person_season(current_players, current_matches).groupBy("fullname", "Season").agg(
        F.count(F.lit(1)).alias("appearances"),
        _sum("Start", "starts"), _sum("Min", "minutes"), _sum("G", "goals"), _sum("A", "assists"),
        F.sum("xG").alias("xg"),
        F.try_divide(90.0 * F.sum(F.when(both, F.col("G"))),
                     F.sum(F.when(both, F.col("Min"))).cast("double")).alias("goals_per90"),
    )
    return with_person_ids(totals, "PlayerID").select(
        "PlayerID", "fullname", "Season", "appearances", "starts", "minutes", "goals",
        "assists", "xg", "goals_per90")


def fact_player_season(current_players: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Per player, club and season: the appearance totals dashboards read.

    A warehouse aggregate of the player fact: appearances, starts, minutes,
    goals, assists, cards and expected goals, with the dimension's PlayerID.
    Rows without a current match row fall under a null Season.
    """
    totals = _person_season(current_players, current_matches).groupBy(
        "fullname", "Club", "Season").agg(
        F.count(F.lit(1)).alias("appearances"), _sum("Start", "starts"), _sum("Min", "minutes"),
        _sum("G", "goals"), _sum("A", "assists"), _sum("YK", "yellow"), _sum("RK", "red"),
        F.sum("xG").alias("xg"))
    return with_person_ids(totals, "PlayerID").select(
        "PlayerID", "fullname", "Club", "Season", "appearances", "starts", "minutes", "goals",
        "assists", "yellow", "red", "xg")


def goalkeeper_trends(current_keepers: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Per keeper and season: appearances, minutes, goals against, saves,
    save rate and goals prevented (post-shot xG minus goals against)."""
    rate_ok = F.col("Saves").isNotNull() & F.col("SoTA").isNotNull()
    prevented_ok = F.col("PSxG").isNotNull() & F.col("GA").isNotNull()
    totals = _person_season(current_keepers, current_matches).groupBy("fullname", "Season").agg(
        F.count(F.lit(1)).alias("appearances"),
        _sum("Min", "minutes"), _sum("GA", "goals_against"), _sum("Saves", "saves"),
        F.try_divide(F.sum(F.when(rate_ok, F.col("Saves"))).cast("double"),
                     F.sum(F.when(rate_ok, F.col("SoTA"))).cast("double")).alias("save_rate"),
        F.sum(F.when(prevented_ok, F.col("PSxG") - F.col("GA"))).alias("goals_prevented"),
    )
    return with_person_ids(totals, "GkID").select(
        "GkID", "fullname", "Season", "appearances", "minutes", "goals_against", "saves",
        "save_rate", "goals_prevented")


def _named(apps: DataFrame) -> DataFrame:
    return apps.withColumn("fullname", full_name())


def _leaders(totals: DataFrame, value: str, k: int) -> DataFrame:
    """Rows ranked up to ``k`` in their season. Spark cuts each task's rows to
    that rank before the shuffle."""
    order = Window.partitionBy("Season").orderBy(F.desc(value))
    return totals.withColumn("rank", F.rank().over(order)).filter(F.col("rank") <= k)


def top_scorers(current_players: DataFrame, current_matches: DataFrame, k: int = 10) -> DataFrame:
    """The k leading scorers of each season, everyone tied at the cut kept."""
    goals = (_named(with_season(current_players, current_matches))
             .groupBy("Season", "fullname").agg(_sum("G", "goals"))
             .filter(F.col("goals") > 0))
    top = _leaders(goals, "goals", k)
    return top.select("Season", "fullname", "goals", F.col("rank").cast("int"))


def per90_leaderboard(current_players: DataFrame, current_matches: DataFrame,
                      k: int = 20, min_minutes: int = 900) -> DataFrame:
    """Goals plus assists per 90 minutes, per season, for names with at least
    ``min_minutes``; the k best with ties."""
    rows = _named(with_season(current_players, current_matches)).filter(F.col("Min").isNotNull())
    totals = rows.groupBy("Season", "fullname").agg(
        _sum("Min", "minutes"),
        (F.coalesce(F.sum("G"), F.lit(0)) + F.coalesce(F.sum("A"), F.lit(0))).cast("bigint").alias("ga"),
    ).filter(F.col("minutes") >= min_minutes)
    scored = totals.withColumn("ga_per90", 90.0 * F.col("ga") / F.col("minutes"))
    top = _leaders(scored, "ga_per90", k)
    return top.select("Season", "fullname", "minutes", "ga", "ga_per90", F.col("rank").cast("int"))


def penalty_record(current_players: DataFrame) -> DataFrame:
    """Per name: penalties attempted and scored, and the conversion rate."""
    rec = _named(current_players).groupBy("fullname").agg(
        _sum("PKA", "attempts"), _sum("PK", "scored"))
    return (rec.filter(F.col("attempts") > 0)
            .withColumn("conversion", F.try_divide(F.col("scored").cast("double"),
                                                   F.col("attempts").cast("double"))))


def keeper_penalty_record(current_keepers: DataFrame) -> DataFrame:
    """Per keeper name: penalties faced, conceded, missed by the taker."""
    rec = _named(current_keepers).groupBy("fullname").agg(
        _sum("PKatt", "faced"), _sum("PKA", "conceded"), _sum("PKm", "missed"))
    return (rec.filter(F.col("faced") > 0)
            .withColumn("stop_rate", F.try_divide(F.col("missed").cast("double"),
                                                  F.col("faced").cast("double"))))


def player_career_summary(current_players: DataFrame) -> DataFrame:
    """Per name: first and last match, clubs, appearances, minutes, goals."""
    return _named(current_players).groupBy("fullname").agg(
        F.min("MatchDate").alias("first_date"), F.max("MatchDate").alias("last_date"),
        F.count_distinct("Club").alias("clubs"), F.count(F.lit(1)).alias("appearances"),
        _sum("Min", "minutes"), _sum("G", "goals"),
    )


def xg_overperformance(current_players: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Goals against expected goals per name and season, where xG exists."""
    rows = (_named(with_season(current_players, current_matches))
            .filter(F.col("xG").isNotNull() & F.col("G").isNotNull()))
    return rows.groupBy("fullname", "Season").agg(
        F.count(F.lit(1)).alias("xg_rows"), _sum("G", "goals"), F.sum("xG").alias("xg"),
    ).withColumn("over", F.col("goals") - F.col("xg"))


def keeper_clean_sheets(current_keepers: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Per keeper name and season: starts and clean sheets (a start of 90
    minutes or more with no goal against)."""
    start = F.col("Start") == 1
    clean = start & (F.col("Min") >= 90) & (F.col("GA") == 0)
    return _named(with_season(current_keepers, current_matches)).groupBy("fullname", "Season").agg(
        F.count_if(start).alias("starts"), F.count_if(clean).alias("clean_sheets"))


def discipline_by_club_season(current_players: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Cards and booked names per club and season."""
    booked = (F.col("YK") > 0) | (F.col("RK") > 0)
    return _named(with_season(current_players, current_matches)).groupBy("Club", "Season").agg(
        _sum("YK", "yellow"), _sum("RK", "red"),
        F.count_distinct(F.when(booked, F.col("fullname"))).alias("booked"),
    )


def referee_discipline(current_players: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Per referee: club matches handled and cards shown to those clubs."""
    cards = current_players.groupBy(*KEY).agg(F.sum("YK").alias("_y"), F.sum("RK").alias("_r"))
    handled = current_matches.filter(F.col("Referee").isNotNull()).select(*KEY, "Referee")
    per_ref = handled.join(cards, KEY, "left").groupBy("Referee").agg(
        F.count(F.lit(1)).alias("club_matches"),
        F.coalesce(F.sum("_y"), F.lit(0)).cast("bigint").alias("yellow"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("red"),
    )
    return per_ref.withColumn("cards_per_match", (F.col("yellow") + F.col("red")) / F.col("club_matches"))


def squad_usage(current_players: DataFrame, current_matches: DataFrame) -> DataFrame:
    """Names used per club and season, starters, minutes and the largest
    single name's share of the minutes."""
    per_name = (_named(with_season(current_players, current_matches))
                .groupBy("Club", "Season", "fullname")
                .agg(_sum("Min", "_min"), F.max(F.col("Start") == 1).alias("_started")))
    return per_name.groupBy("Club", "Season").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("_started")).alias("starters"),
        _sum("_min", "minutes"),
        F.try_divide(F.max("_min").cast("double"), F.sum("_min").cast("double")).alias("top_share"),
    )


def consecutive_start_streaks(current_players: DataFrame) -> DataFrame:
    """Per club and name, the longest run of the club's consecutive match
    dates that the name started."""
    club_dates = current_players.select("Club", "MatchDate").distinct()
    indexed = club_dates.withColumn("_idx", F.row_number().over(Window.partitionBy("Club").orderBy("MatchDate")))
    starts = (_named(current_players).filter(F.col("Start") == 1)
              .select("Club", "fullname", "MatchDate").distinct()
              .join(indexed, ["Club", "MatchDate"]))
    # Consecutive club dates have consecutive indexes: index minus the name's
    # own running count is constant along a streak.
    seq = Window.partitionBy("Club", "fullname").orderBy("_idx")
    streaks = (starts.withColumn("_grp", F.col("_idx") - F.row_number().over(seq))
               .groupBy("Club", "fullname", "_grp")
               .agg(F.count(F.lit(1)).cast("int").alias("longest"),
                    F.min("MatchDate").alias("streak_start"))
               .drop("_grp"))
    return longest_per_group(streaks, ["Club", "fullname"], "longest", "streak_start").select(
        "Club", "fullname", "longest", "streak_start")


# --------------------------------------------------------------------- jobs


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    return current_feed(spark, folder, MATCH_FEED)


def _players(spark: SparkSession, folder: str) -> DataFrame:
    return current_feed(spark, folder, PLAYER_APPS)


def _keepers(spark: SparkSession, folder: str) -> DataFrame:
    return current_feed(spark, folder, KEEPER_APPS)


def match_results_job(spark, folder):
    return match_results(dim_match(_matches(spark, folder)))


def season_trends_job(spark, folder):
    return season_trends(_matches(spark, folder))


def league_table_job(spark, folder):
    return league_table(_matches(spark, folder))


def head_to_head_job(spark, folder):
    return head_to_head(_matches(spark, folder))


def home_away_split_job(spark, folder):
    return home_away_split(_matches(spark, folder))


def club_form_rolling_job(spark, folder):
    return club_form_rolling(_matches(spark, folder))


def unbeaten_runs_job(spark, folder):
    return unbeaten_runs(_matches(spark, folder))


def coach_tenures_job(spark, folder):
    return coach_tenures(_matches(spark, folder))


def attendance_by_stadium_job(spark, folder):
    return attendance_by_stadium(_matches(spark, folder))


def fixture_congestion_job(spark, folder):
    return fixture_congestion(_matches(spark, folder))


def player_statistics_job(spark, folder):
    return player_statistics(_players(spark, folder), _matches(spark, folder))


def fact_player_season_job(spark, folder):
    return fact_player_season(_players(spark, folder), _matches(spark, folder))


def goalkeeper_trends_job(spark, folder):
    return goalkeeper_trends(_keepers(spark, folder), _matches(spark, folder))


def top_scorers_job(spark, folder):
    return top_scorers(_players(spark, folder), _matches(spark, folder))


def per90_leaderboard_job(spark, folder):
    return per90_leaderboard(_players(spark, folder), _matches(spark, folder))


def penalty_record_job(spark, folder):
    return penalty_record(_players(spark, folder))


def keeper_penalty_record_job(spark, folder):
    return keeper_penalty_record(_keepers(spark, folder))


def player_career_summary_job(spark, folder):
    return player_career_summary(_players(spark, folder))


def xg_overperformance_job(spark, folder):
    return xg_overperformance(_players(spark, folder), _matches(spark, folder))


def keeper_clean_sheets_job(spark, folder):
    return keeper_clean_sheets(_keepers(spark, folder), _matches(spark, folder))


def discipline_by_club_season_job(spark, folder):
    return discipline_by_club_season(_players(spark, folder), _matches(spark, folder))


def referee_discipline_job(spark, folder):
    return referee_discipline(_players(spark, folder), _matches(spark, folder))


def squad_usage_job(spark, folder):
    return squad_usage(_players(spark, folder), _matches(spark, folder))


def consecutive_start_streaks_job(spark, folder):
    return consecutive_start_streaks(_players(spark, folder))
