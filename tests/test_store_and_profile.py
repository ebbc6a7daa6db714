"""Missing stores, broken lines, instants at a clock change and stored quarantine."""

from __future__ import annotations

import pytest
from matchmart.plans.audits import quarantine_match_feed_job
from matchmart.schemas import MATCH_FEED
from matchmart.sources.feeds import read_feed
from matchmart.sources.tables import TableStore
from tests.conftest import data_dir


def test_a_missing_store_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, f"{scratch_dir}/nowhere").presence(["t"])


def test_every_row_is_stored_clean_or_quarantined(spark):
    folder = data_dir("sf0.001")
    stored = quarantine_match_feed_job(spark, folder)
    assert "outcome=" in stored.inputFiles()[0]
    assert stored.drop("reason").exceptAll(read_feed(spark, folder, MATCH_FEED)).count() == 0
    assert stored.count() == read_feed(spark, folder, MATCH_FEED).count()
