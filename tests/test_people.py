"""Names resolved into persons, on careers made up for the test."""

from __future__ import annotations

import pytest

from matchmart.operators.current import current_appearance_rows
from matchmart.plans.people import player_identity_resolution
from tests.conftest import feed_rows, utc


@pytest.fixture(scope="module")
def persons(spark):
    rows = []

    def play(first, last, club, *years, line="MF", month=3, **more):
        rows.extend({"Club": club, "LastName": last, "FirstName": first, "Date": f"{month}/1/{year}", "Line": line,
                     "Start": 1, "Loaded": utc(year, month, 2), **more} for year in years)

    play("Ana", "Sol", "A", 2001, 2003)
    play("ana ", "SOL", "A", 2002, 2004)             # a variant at the same club
    play("Ana", "Sol", "B", 2005, 2006)              # then a move
    play("Bo", "Lind", "A", 2001, 2002, Min=90)      # two namesakes in one match
    play("Bo", "Lind", "A", 2001, 2002, Min=20)
    play("Cai", "Orr", "A", 2001, 2002)              # leaves and returns
    play("Cai", "Orr", "B", 2003, 2004)
    play("Cai", "Orr", "A", 2005, 2006)
    for day in range(1, 29):                         # while A plays two seasons without
        play("Al", "Reg", "A", 2003, Date=f"4/{day}/2003")
        play("Al", "Reg", "A", 2004, Date=f"4/{day}/2004")
    play("Di", "Ek", "A", 2001, 2002, line="GK")     # listed in both feeds
    play("Ilo", "Varenko", "A", 2001, 2002, 2003)    # two careers that overlap throughout
    play("Ilo", "Varenko", "B", 2002, 2003, 2004, 2005)
    play("Ilo", "Varenko", "C", 2003, 2004, 2005, 2006, 2007, month=6)
    play("Ilo", "Varenko", "D", 2006, 2007, 2008)
    for club in "ABCDEFGH":                          # a name at every club, all changing at once
        play("Jo", "Hot", club, 2001, 2002)
        play("Jo", "Hot", club + "2", 2003, 2004)
    keepers = [{k: v for k, v in row.items() if k != "Line"} for row in rows if row["Line"] == "GK"]
    current = [current_appearance_rows(feed_rows(spark, feed, given), feed)
               for feed, given in (("player_apps", rows), ("keeper_apps", keepers))]
    found = {}
    for row in player_identity_resolution(*current).collect():
        found.setdefault(row.name_key, []).append(row)
    return found


def test_variants_at_one_club_are_one_person_who_moves_on(persons):
    rows = {row.Club: row for row in persons["ana sol"]}
    assert len(persons["ana sol"]) == 2 and rows["A"].person == rows["B"].person
    assert rows["A"].appearances == 4 and rows["A"].spellings == ["Ana Sol", "ana  SOL"]


def test_namesakes_in_one_match_are_two_persons(persons):
    assert len({row.person for row in persons["bo lind"]}) == 2


def test_a_player_who_returns_stays_one_person(persons):
    assert len(persons["cai orr"]) == 3 and len({row.person for row in persons["cai orr"]}) == 1


def test_overlapping_stints_are_different_persons(persons):
    of = {row.Club: row.person for row in persons["ilo varenko"]}
    assert of["A"] == of["C"] != of["B"] == of["D"]


def test_both_feeds_of_a_goalkeeper_count_once(persons):
    assert [row.appearances for row in persons["di ek"]] == [2]


def test_moves_that_cannot_be_told_apart_are_not_guessed(persons):
    assert len({row.person for row in persons["jo hot"]}) == 16
