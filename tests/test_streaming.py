"""Streaming upserts and alerts: equal to the batch queries, whatever the
batch boundaries, and unchanged by a stop and restart."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from matchmart.operators.current import current_match_rows
from matchmart.plans.audits import late_deliveries
from matchmart.plans.reports import league_table
from matchmart.sources.feeds import read_feed
from matchmart.streaming.upserts import LateAlerts, UpsertStream, read_delivery_stream
from tests.conftest import data_dir


def _land(spark, df, landing, work, years):
    """Append one Parquet file per Loaded-year slice, oldest first."""
    os.makedirs(landing, exist_ok=True)
    for i, (lo, hi) in enumerate(years):
        out = f"{work}/{lo}"
        df.filter((F.year("Loaded") >= lo) & (F.year("Loaded") < hi)).coalesce(1).write.parquet(out)
        part = next(f for f in sorted(os.listdir(out)) if f.endswith(".parquet"))
        target = f"{landing}/d-{lo}.parquet"
        shutil.copyfile(f"{out}/{part}", target)
        stamp = 1_500_000_000 + lo
        os.utime(target, (stamp, stamp))


def test_stream_upsert_survives_restart_and_matches_batch(spark, scratch_dir):
    feed = read_feed(spark, data_dir("sf0.001"), "match_feed")
    landing = f"{scratch_dir}/landing"
    job = UpsertStream(spark, f"{scratch_dir}/job", "match_feed", season_points=True)
    _land(spark, feed, landing, f"{scratch_dir}/w", [(1990, 2008), (2008, 2015)])
    job.start(read_delivery_stream(spark, landing, "match_feed")).awaitTermination()
    # Stopped; more deliveries land; the job restarts from its checkpoint.
    _land(spark, feed, landing, f"{scratch_dir}/w", [(2015, 2021), (2021, 2100)])
    job.start(read_delivery_stream(spark, landing, "match_feed", files_per_batch=2)).awaitTermination()
    expected = current_match_rows(feed)
    got = job.current()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    bad = feed.filter(F.col("Date").isNull() | F.try_to_date(F.trim("Date"), "yyyy-M-d").isNull())
    assert job.quarantined().count() == bad.count()
    points = league_table(expected).select("Club", "Season", "played", "points")
    assert sorted(map(tuple, job.season_points().collect())) == sorted(map(tuple, points.collect()))


def test_late_alerts_stream_equals_batch_report(spark, scratch_dir):
    streams = {}
    expected = None
    for feed in ("match_feed", "keeper_apps"):
        df = read_feed(spark, data_dir("sf0.001"), feed)
        landing = f"{scratch_dir}/landing/{feed}"
        _land(spark, df, landing, f"{scratch_dir}/w/{feed}", [(1990, 2010), (2010, 2100)])
        streams[feed] = read_delivery_stream(spark, landing, feed)
        late = late_deliveries(df, feed)
        expected = late if expected is None else expected.unionByName(late)
    alerts = LateAlerts(spark, f"{scratch_dir}/alerts")
    alerts.start(streams).awaitTermination()
    expected = sorted(map(tuple, expected.collect()))
    assert sorted(map(tuple, alerts.read().collect())) == expected
    # A batch that is processed again, as after a stop, raises nothing new.
    alerts.apply_batch(alerts._sightings().withColumn("Loaded", F.col("first_loaded")).where("batch = '1'"), 1)
    assert sorted(map(tuple, alerts.read().collect())) == expected
