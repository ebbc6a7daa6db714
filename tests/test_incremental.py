"""The incrementally loaded warehouse: stable keys, late matches, repeats and stops."""

from __future__ import annotations

import pytest

from matchmart.plans.incremental import IncrementalWarehouse
from tests.conftest import feed_rows, utc


def _player(name, date, year, goals=0):
    return {"Club": "A", "LastName": name, "Date": date, "G": goals, "Loaded": utc(year, 1, 9)}


def _match(date, year, score, club="A"):
    return {"Club": club, "Date": date, "TeamScore": score, "Loaded": utc(year, 1, 9)}


def _fact(warehouse):
    return sorted((r.PlayerKey, r.MatchKey, str(r.MatchDate), r.G, r.TeamScore) for r in warehouse.fact().collect())


def test_batches_one_after_another(spark, scratch_dir, monkeypatch):
    players = [
        [_player("Zoe", "5/1/2019", 2019), _player("Bo", "5/1/2019", 2019), _player("Cy", "TBD", 2019)],
        [_player("Al", "5/1/2019", 2020, 2), _player("Zoe", "6/1/2019", 2020), _player(None, "6/1/2019", 2020)],
        [],
    ]
    matches = [[], [_match("2019-6-1", 2020, 1), _match("2019-6-1", 2020, 9, None)],
               [_match("2019-5-1", 2021, 3), _match("2019-6-1", 2021, 4)]]
    warehouse = IncrementalWarehouse(spark, scratch_dir)

    def load(i):
        return warehouse.load(str(i), feed_rows(spark, "player_apps", players[i]), feed_rows(spark, "match_feed", matches[i]))

    assert load(0) and _fact(warehouse) == [(1, None, "2019-05-01", 0, None), (2, None, "2019-05-01", 0, None)]

    # A stop after the keys were given and the matches merged; then the same batch again.
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken, pytest.raises(InterruptedError):
        broken.setattr(warehouse.players, "merge", stop)
        load(1)
    # The second delivery of 1 May replaces the first; names without parts are ''.
    after = [(2, 2, "2019-06-01", 0, 1), (3, 2, "2019-06-01", 0, 1), (4, None, "2019-05-01", 2, None)]
    assert load(1) and _fact(warehouse) == after
    assert not load(1) and not load(0) and _fact(warehouse) == after

    # A late match and a corrected one reach the facts; no key changes.
    assert load(2) and _fact(warehouse) == [
        (2, 2, "2019-06-01", 0, 4), (3, 2, "2019-06-01", 0, 4), (4, 3, "2019-05-01", 2, 3)]
