"""Hand-made cases for the run, tenure, congestion and streak reports."""

from __future__ import annotations

import datetime as dt

from matchmart.operators.current import current_appearance_rows, current_match_rows
from matchmart.plans.reports import (
    club_form_rolling,
    coach_tenures,
    consecutive_start_streaks,
    fixture_congestion,
    unbeaten_runs,
)
from tests.conftest import feed_rows, utc

D = dt.date


def _match(day, gf, ga, coach="X", club="A"):
    return {"Club": club, "Season": "2020/21", "HoAw": "home", "Date": f"2020-9-{day}",
            "TeamScore": gf, "OpponentScore": ga, "Coach": coach, "Loaded": utc(2020, 9, day, 22)}


def _matches(spark, rows):
    return current_match_rows(feed_rows(spark, "match_feed", rows))


def test_unbeaten_runs_skip_void_games_and_prefer_earliest(spark):
    rows = [_match(1, 1, 0), _match(3, 1, 1), _match(5, 0, 2), _match(7, None, None),
            _match(9, 2, 2), _match(11, 3, 0), _match(13, 0, 1), _match(2, 0, 1, club="B")]
    got = [tuple(r) for r in unbeaten_runs(_matches(spark, rows)).collect()]
    assert got == [("A", D(2020, 9, 1), D(2020, 9, 3), 2)]


def test_coach_tenures_split_on_change_and_return(spark):
    rows = [_match(1, 1, 0, "X"), _match(3, 0, 0, "X"), _match(5, 0, 1, None),
            _match(7, None, None, None), _match(9, 2, 0, "X")]
    got = sorted((tuple(r) for r in coach_tenures(_matches(spark, rows)).collect()), key=str)
    assert got == sorted([("A", None, D(2020, 9, 5), D(2020, 9, 7), 2, 1, 0.0),
                          ("A", "X", D(2020, 9, 1), D(2020, 9, 3), 2, 2, 2.0),
                          ("A", "X", D(2020, 9, 9), D(2020, 9, 9), 1, 1, 3.0)], key=str)


def test_congestion_and_form(spark):
    rows = [_match(1, 1, 0), _match(3, 0, 0), _match(15, 0, 1), _match(16, 2, 1), _match(30, 1, 0)]
    m = _matches(spark, rows)
    got = {r.MatchDate.day: (r.days_rest, r.prior14) for r in fixture_congestion(m).collect()}
    assert got == {1: (None, 0), 3: (2, 1), 15: (12, 2), 16: (1, 2), 30: (14, 1)}
    form = {r.MatchDate.day: (r.form5, r.form_matches) for r in club_form_rolling(m).collect()}
    assert form == {1: (3, 1), 3: (4, 2), 15: (4, 3), 16: (7, 4), 30: (10, 5)}


def test_start_streaks_follow_the_clubs_match_dates(spark):
    def app(day, last, start):
        return {"Club": "A", "LastName": last, "FirstName": "P", "Date": f"9/{day}/2020",
                "Start": start, "Loaded": utc(2020, 9, 28)}
    rows = [app(1, "a", 1), app(5, "a", 1), app(9, "a", 0), app(12, "a", 1), app(20, "a", 1),
            app(25, "a", 1), app(9, "b", 1), app(9, "b", 0)]
    apps = current_appearance_rows(feed_rows(spark, "player_apps", rows), "player_apps")
    got = sorted(tuple(r) for r in consecutive_start_streaks(apps).collect())
    assert got == [("A", "P a", 3, D(2020, 9, 12)), ("A", "P b", 1, D(2020, 9, 9))]
