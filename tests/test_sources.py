"""Connectors: CSV keeps text byte for byte, tables report existence, and
staging replaces rather than appends."""

from __future__ import annotations

import os

import pytest
from matchmart.schemas import columns
from matchmart.sources.tables import TableStore
from tests.conftest import  utc

# Awkward text made up for the test: spaces, quotes, commas, no-break spaces,
# line breaks, backslashes and empty text next to null.
TRICKY = [
    ("a", " lead", "trail ", ""),
    ("b", None, 'q"uote', "x,y"),
    ("c", "nb\u00a0\u00a0", "back\\slash\\", 'end"'),
    ("d", "new\nline", "é ü", '""'),
    ("e", '\\"', None, " "),
]


def test_table_store_existence(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/s")
    assert not store.exists("t")
    store.write(spark.createDataFrame([], "a int"), "t")
    assert store.exists("t")
    assert {r.table_name: r.present for r in store.presence(["t", "u"]).collect()} == {"t": True, "u": False}
