"""Hand-made edge cases for the dimensions and facts."""

from __future__ import annotations

import datetime as dt

from matchmart.operators.current import current_appearance_rows, current_match_rows
from matchmart.plans.star import (
    KEEPERS,
    dim_date,
    dim_goalkeeper,
    dim_match,
    fact_all_matches,
    fact_goalkeeper,
)
from tests.conftest import feed_rows, utc


def _m(date, club="A", loaded=None):
    return {"Club": club, "Season": "2019/20", "HoAw": "home", "Date": date, "TeamScore": 1,
            "OpponentScore": 0, "Attendance": 0, "Loaded": loaded or utc(2020, 3, 1)}


def test_calendar_spans_first_to_last_day(spark):
    empty = current_match_rows(feed_rows(spark, "match_feed", [_m("TBD")]))
    assert dim_date(empty).count() == 0
    one = current_match_rows(feed_rows(spark, "match_feed", [_m("2020-2-29")]))
    assert [tuple(r) for r in dim_date(one).collect()] == [(dt.date(2020, 2, 29), 2020, 2, 29, 7, 1)]
    span = current_match_rows(feed_rows(spark, "match_feed", [_m("2020-2-27"), _m("2020-3-2", "B")]))
    days = [r.Date for r in dim_date(span).orderBy("Date").collect()]
    assert len(days) == 5 and dt.date(2020, 2, 29) in days


def test_keeper_fact_keeps_two_keepers_and_orphans(spark):
    matches = current_match_rows(feed_rows(spark, "match_feed", [_m("2020-1-4"), _m("2020-1-11")]))
    keepers = current_appearance_rows(feed_rows(spark, "keeper_apps", [
        {"Club": "A", "LastName": "One", "FirstName": "K", "Date": "1/4/2020", "Start": 1, "Min": 60,
         "Pos": "GK", "GA": 1, "Loaded": utc(2020, 1, 5)},
        {"Club": "A", "LastName": "Two", "FirstName": "K", "Date": "1/4/2020", "Start": 0, "Min": 30,
         "Pos": "GKDM", "GA": 1, "Loaded": utc(2020, 1, 5)},
        {"Club": "A", "LastName": "Two", "FirstName": None, "Date": "2/1/2020", "Start": 1, "Min": 90,
         "Pos": "GK", "Loaded": utc(2020, 2, 2)},                            # no match row
    ]), "keeper_apps")
    dims = dim_match(matches)
    people = dim_goalkeeper(keepers)
    assert sorted((r.fullname, r.Pos, r.GkID) for r in people.collect()) == [
        ("K One", "GK", 1), ("K Two", "GKDM", 2), ("Two", "GK", 3)]
    fact = fact_goalkeeper(keepers, people, dims)
    rows = sorted((r.FormattedDate, r.GkID, r.MatchID) for r in fact.collect())
    assert rows == [("2020-01-04", 1, 1), ("2020-01-04", 2, 1), ("2020-02-01", 3, None)]
    wide = fact_all_matches(dims, keepers, people, KEEPERS).collect()
    assert sorted((r.MatchID, r.GkID) for r in wide if r.GkID is not None) == [(1, 1), (1, 2)]
    assert [r.MatchID for r in wide if r.GkID is None] == [2]


def test_match_ids_do_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F

    from matchmart.sources.feeds import read_feed
    from tests.conftest import data_dir

    feed = read_feed(spark, data_dir("sf0.001"), "match_feed")
    one = dim_match(current_match_rows(feed.repartition(1)))
    many = dim_match(current_match_rows(feed.orderBy(F.rand(7)).repartition(13)))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
