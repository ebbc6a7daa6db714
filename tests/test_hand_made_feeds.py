"""Reports and checks over three small feeds made up for the test, with results
worked out by hand: repeats, corrections, nulls, ties and rows without a match."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from matchmart.plans import audits, current_state, names, reports, star
from matchmart.schemas import FEEDS
from tests.conftest import feed_rows, utc

MATCHES = [
    # Club, Season, Date, TeamScore, OpponentScore, HoAw, day of delivery
    ("A", "2019/20", "2019-8-10", 2, 1, "home", 11), ("A", "2019/20", "2019-8-10", 3, 1, "home", 20),
    ("A", "2019/20", " 2019-08-17", 0, 0, "away", 18), ("A", "2020/21", "2019-08-24", None, None, "home", 25),
    ("A", "2021/22", "2019-08-26", 1, 2, "home", 27), ("B", "2019/20", "2019-08-10", 1, 3, "away", 11),
    ("B", "2019/20", "TBD", 5, 0, "home", 11),
]
PLAYERS = [
    # Club, LastName, FirstName, Date, Start, Min, G, A, xG
    ("A", "One", "Ann", "8/10/2019", 1, 90, 1, None, 0.5), ("A", "One", "Ann", "8/10/2019", 1, 90, 1, None, 0.5),
    ("A", "One", "Ann", "8/17/2019", 0, None, 0, 1, None), ("A", "Ann One", None, "8/26/2019", 1, 45, 2, 0, 0.25),
    ("B", None, None, "8/10/2019", 1, 10, None, None, None), ("C", "One", "Ann", "8/11/2019", 1, 90, 7, 7, 7.0),
    ("C", "Bad", "Day", "2019-02-30", 1, 90, 1, 1, 1.0),
]
KEEPERS = [
    # Club, LastName, FirstName, Date, Start, Min, SoTA, GA, Saves, PSxG
    ("A", "Gil", "Kim", "8/10/2019", 1, 90, 4, 1, 3, 1.5), ("A", "Gil", "Kim", "8/10/2019", 1, 90, 4, 1, 3, 1.5),
    ("A", "Gil", "Kim", "8/17/2019", 1, 60, None, 0, None, None), ("A", "Hof", None, "8/17/2019", 0, 30, 0, 0, 0, 0.0),
    ("C", "Gil", "Kim", "8/11/2019", 1, 90, 9, 9, 0, 9.0),
]


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="matchmart-made-")
    names_of = {"match_feed": ["Club", "Season", "Date", "TeamScore", "OpponentScore", "HoAw", "Loaded"],
                "player_apps": ["Club", "LastName", "FirstName", "Date", "Start", "Min", "G", "A", "xG"],
                "keeper_apps": ["Club", "LastName", "FirstName", "Date", "Start", "Min", "SoTA", "GA", "Saves", "PSxG"]}
    for feed, rows in zip(FEEDS, (MATCHES, PLAYERS, KEEPERS)):
        made = [dict(zip(names_of[feed], row)) for row in rows]
        for row in made:
            row["Loaded"] = utc(2019, 8, row.get("Loaded", 28))
        feed_rows(spark, feed, made).write.parquet(f"{root}/{feed}.parquet")
    return root


def _aug(day: int) -> dt.date:
    return dt.date(2019, 8, day)


EXPECTED = {
    # Repeats count once; the void game has no points; B's undated row is gone.
    reports.season_trends_job: [
        ("A", "2019/20", 2, 1, 1, 0, 3, 1, 4, 2.0, None), ("A", "2020/21", 0, 0, 0, 0, 0, 0, 0, None, None),
        ("A", "2021/22", 1, 0, 0, 1, 1, 2, 0, 0.0, None), ("B", "2019/20", 1, 0, 0, 1, 1, 3, 0, 0.0, None)],
    # "Ann One" is one name however its parts are split; a match in no feed has no season.
    reports.player_statistics_job: [
        (1, "", "2019/20", 1, 1, 10, None, None, None, None), (2, "Ann One", None, 1, 1, 90, 7, 7, 7.0, 7.0),
        (2, "Ann One", "2019/20", 2, 1, 90, 1, 1, 0.5, 1.0), (2, "Ann One", "2021/22", 1, 1, 45, 2, 0, 0.25, 4.0)],
    # Rates use only rows in which both figures are known.
    reports.goalkeeper_trends_job: [
        (1, "Hof", "2019/20", 1, 30, 0, 0, None, 0.0), (2, "Kim Gil", None, 1, 90, 9, 0, 0.0, 0.0),
        (2, "Kim Gil", "2019/20", 2, 150, 1, 3, 0.75, 0.5)],
    audits.check_key_coverage_job: [("player_apps", 5, 5, 4, 1, 1), ("keeper_apps", 5, 3, 2, 3, 1)],
    audits.sql_over_views_job: [(1, "Hof", 1, 30, 0), (2, "Kim Gil", 3, 240, 10)],
    audits.date_bounds_job: [("match_feed", _aug(10), _aug(26), 6, 1), ("player_apps", _aug(10), _aug(26), 6, 1),
                             ("keeper_apps", _aug(10), _aug(17), 5, 0)],
    audits.count_rows_job: [("match_feed", 7), ("player_apps", 7), ("keeper_apps", 5)],
    names.rank_dates_within_player_job: [
        ("", _aug(10), 1), *(("Ann One", _aug(day), i + 1) for i, day in enumerate((10, 11, 17, 26)))],
    names.distinct_keys_job: [("", 1), ("Ann One", 5), ("Day Bad", 1)],
    star.dim_date_observed_job: [(_aug(10), 2019, 8, 10, 7, 3), (_aug(17), 2019, 8, 17, 7, 3),
                                 (_aug(24), 2019, 8, 24, 7, 3), (_aug(26), 2019, 8, 26, 2, 3)],
    star.range_source_job: [(i, _aug(10 + i)) for i in range(17)],
    # Equal dates go by club.
    current_state.first_rows_job: [
        (1, "A", _aug(10), None, 3, 1), (2, "B", _aug(10), None, 1, 3), (3, "A", _aug(17), None, 0, 0),
        (4, "A", _aug(24), None, None, None), (5, "A", _aug(26), None, 1, 2)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result_by_hand(spark, folder, job):
    assert sorted(map(tuple, job(spark, folder).collect()), key=str) == sorted(EXPECTED[job], key=str)


def test_repeats_are_dropped_once(spark, folder):
    rows = audits.deduplicate_rows_job(spark, folder).collect()
    assert sorted((r.Club, r.LastName, r.Date) for r in rows) == [
        ("A", "Gil", "8/10/2019"), ("A", "Gil", "8/17/2019"), ("A", "Hof", "8/17/2019"), ("C", "Gil", "8/11/2019")]


def test_appearances_carry_the_id_of_their_name(spark, folder):
    rows = star.keyed_player_appearances_job(spark, folder).collect()
    assert sorted((r.Club, r.Date, r.fullname, r.PlayerID) for r in rows) == [
        ("A", "8/10/2019", "Ann One", 2), ("A", "8/17/2019", "Ann One", 2), ("A", "8/26/2019", "Ann One", 2),
        ("B", "8/10/2019", "", 1), ("C", "8/11/2019", "Ann One", 2)]
