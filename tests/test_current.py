"""Current-row reduction: the latest delivery wins, repeats count once,
invalid dates are dropped, and older deliveries change nothing."""

from __future__ import annotations

import datetime as dt

from matchmart.operators.current import current_appearance_rows, current_match_rows
from matchmart.plans.current_state import current_rows_as_of, match_row_history
from matchmart.plans.games import starting_partnerships_job
from matchmart.plans.people import named_appearances, with_names
from tests.conftest import data_dir, feed_rows, utc

M = [
    {"Club": "A", "Season": "2019/20", "Date": "2019-8-10", "TeamScore": 1, "OpponentScore": 0,
     "HoAw": "home", "Loaded": utc(2019, 8, 10, 20)},
    {"Club": "A", "Season": "2019/20", "Date": " 2019-08-10", "TeamScore": 2, "OpponentScore": 0,
     "HoAw": "home", "Loaded": utc(2019, 9, 1)},                      # correction
    {"Club": "A", "Season": "2019/20", "Date": "2019-08-10", "TeamScore": 2, "OpponentScore": 0,
     "HoAw": "home", "Loaded": utc(2019, 9, 1)},                      # same key, same Loaded
    {"Club": "B", "Season": "2019/20", "Date": "2019-02-30", "Loaded": utc(2019, 3, 1)},  # invalid
    {"Club": "B", "Season": "2019/20", "Date": None, "Loaded": utc(2019, 3, 1)},
    {"Club": "B", "Season": "2019/20", "Date": "2019-08-10", "Attendance": 0,
     "Loaded": utc(2020, 2, 1)},                                      # late, unplayed
    {"Club": "B", "Season": "2019/20", "Date": "2019-08-10", "Attendance": 0,
     "Loaded": utc(2020, 2, 1)},                                      # exact repeat
]


def test_current_match_rows_one_row_per_key_latest_wins(spark):
    got = current_match_rows(feed_rows(spark, "match_feed", M)).orderBy("Club").collect()
    assert [(r.Club, r.MatchDate) for r in got] == [("A", dt.date(2019, 8, 10)), ("B", dt.date(2019, 8, 10))]
    assert got[0].TeamScore == 2 and got[0].Loaded == dt.datetime(2019, 9, 1)
    # The tie on Loaded is broken by the greatest row, whatever the input order.
    again = current_match_rows(feed_rows(spark, "match_feed", list(reversed(M))).repartition(3))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


def test_older_delivery_changes_nothing(spark):
    base = current_match_rows(feed_rows(spark, "match_feed", M))
    older = dict(M[0], TeamScore=9, Loaded=utc(2019, 8, 1))
    more = current_match_rows(feed_rows(spark, "match_feed", M + [older]))
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, more.collect()))


P = [
    {"Club": "A", "LastName": "Varenko", "FirstName": "Ilo", "Date": "8/10/2019", "Start": 1,
     "Min": 90, "G": 1, "Loaded": utc(2019, 8, 11)},
    {"Club": "A", "LastName": "Varenko", "FirstName": "Ilo", "Date": "8/10/2019", "Start": 1,
     "Min": 90, "G": 1, "Loaded": utc(2019, 8, 11)},                   # exact repeat
    {"Club": "A", "LastName": "Varenko", "FirstName": "Ilo", "Date": "8/10/2019", "Start": 0,
     "Min": 20, "G": 0, "Loaded": utc(2019, 8, 11)},                   # a namesake
    {"Club": "A", "LastName": "Old", "FirstName": "Row", "Date": "8/10/2019", "Start": 1,
     "Loaded": utc(2019, 8, 10)},                                      # replaced delivery
    {"Club": "A", "LastName": "Iso", "FirstName": "Date", "Date": "2019-08-10", "Start": 1,
     "Loaded": utc(2019, 8, 12)},                                      # wrong layout: dropped
]


def test_current_appearances_keep_whole_latest_delivery(spark):
    got = current_appearance_rows(feed_rows(spark, "player_apps", P), "player_apps").collect()
    assert sorted((r.LastName, r.Start, r.Min) for r in got) == [("Varenko", 0, 20), ("Varenko", 1, 90)]
    assert {r.Loaded for r in got} == {dt.datetime(2019, 8, 11)}


def test_current_appearances_are_sorted_once_and_never_hashed(spark, capsys):
    current_appearance_rows(feed_rows(spark, "player_apps", P), "player_apps").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_kept_columns_come_with_the_same_rows(spark):
    # Rows that differ only in where a null stands, and an exact repeat.
    more = [dict(P[0], G=None, A=1), dict(P[0], G=1, A=None), dict(P[0], G=1, A=None)]
    feed = feed_rows(spark, "player_apps", P + more)
    whole = current_appearance_rows(feed, "player_apps").select("Club", "MatchDate", "Loaded", "LastName", "Start")
    kept = current_appearance_rows(feed, "player_apps", ["LastName", "Start"])
    assert kept.columns == whole.columns and sorted(kept.collect()) == sorted(whole.collect()) and kept.count() == 3


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_partnerships_move_only_names(spark, capsys):
    assert "Touches" not in _plan(starting_partnerships_job(spark, data_dir("sf0.001")), capsys)


def test_named_appearances_are_shuffled_once(spark, capsys):
    named = current_appearance_rows(with_names(feed_rows(spark, "player_apps", P)), "player_apps", ["fullname", "name_key", "Line"])
    assert _plan(named_appearances(named), capsys).count("Exchange") == 1


def test_as_of_uses_only_deliveries_made_by_then(spark):
    feed = feed_rows(spark, "match_feed", M)
    early = current_rows_as_of(feed, utc(2019, 8, 31)).collect()
    assert [(r.Club, r.TeamScore) for r in early] == [("A", 1)]
    late = current_rows_as_of(feed, utc(2030, 1, 1))
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, current_match_rows(feed).collect()))


def test_history_numbers_versions_and_marks_current(spark):
    rows = match_row_history(feed_rows(spark, "match_feed", M)).filter("Club = 'A'").collect()
    got = sorted((r.version, r.TeamScore, r.is_current, r.valid_to) for r in rows)
    assert got == [(1, 1, False, dt.datetime(2019, 9, 1)), (2, 2, True, None), (2, 2, True, None)]
