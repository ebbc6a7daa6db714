"""Incremental merging equals rebuilding from all history, survives a stop
between its steps, and ignores a batch merged twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchmart.operators.current import current_appearance_rows, current_match_rows
from matchmart.operators.merge import CurrentTable
from matchmart.sources.feeds import read_feed
from tests.conftest import data_dir, feed_rows, utc


def _batches(feed, years):
    utc = dt.timezone.utc
    cuts = [dt.datetime(y, 1, 1, tzinfo=utc) for y in years]
    yield "a", feed.filter(F.col("Loaded") < F.lit(cuts[0]))
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        yield f"b{i:02d}", feed.filter((F.col("Loaded") >= F.lit(lo)) & (F.col("Loaded") < F.lit(hi)))
    yield "z", feed.filter(F.col("Loaded") >= F.lit(cuts[-1]))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merging_batches_equals_full_reduction(spark, scratch_dir):
    feed = read_feed(spark, data_dir("odd"), "player_apps")
    table = CurrentTable(spark, scratch_dir, "player_apps")
    for batch_id, rows in _batches(feed, [2008, 2014, 2019, 2022]):
        assert table.merge(batch_id, rows)
    assert not table.merge("b01", feed)          # already merged: skipped
    assert _same(table.read(), current_appearance_rows(feed, "player_apps"))


def test_restart_after_staging_finishes_the_batch(spark, scratch_dir):
    feed = read_feed(spark, data_dir("odd"), "match_feed")
    batches = list(_batches(feed, [2012]))
    table = CurrentTable(spark, scratch_dir, "match_feed")
    table.merge(*batches[0])
    # Stop after the batch was staged but before it was applied.
    table._stage(batches[1][1], f"staged/batch={batches[1][0]}")
    assert not table.is_merged(batches[1][0])
    table.merge(*batches[1])
    table.merge(*batches[1])
    assert _same(table.read(), current_match_rows(feed))


def test_a_merge_writes_only_the_groups_of_its_batch(spark, scratch_dir):
    def delivery(days, year):
        return feed_rows(spark, "player_apps", [
            {"Club": "A", "LastName": "B", "Date": f"5/{day}/2019", "G": year, "Loaded": utc(year, 6, 1)} for day in days])

    table = CurrentTable(spark, scratch_dir, "player_apps")
    table.merge("1", delivery(range(1, 31), 2019))
    table.merge("2", delivery([7], 2020))
    # The other matches of that month stay as they were stored.
    assert [r.Date for r in table.stored(["2"]).collect()] == ["5/7/2019"]
    assert sorted(r.G for r in table.read().collect()) == [2019] * 29 + [2020]
    # An older delivery that comes last changes nothing.
    table.merge("3", delivery([7], 2018))
    assert sorted(r.G for r in table.read().collect()) == [2019] * 29 + [2020]
