"""Distributed numbering agrees with the single-partition definition, whatever
the partitioning."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchmart.operators.keys import sequence_ids


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    names = ["Ann", "Bo", "Bö", "ann", "Émile", "", "Zed", "Ångström", "Ab", "Ba"]
    out = set()
    while len(out) < n:
        out.add((dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randrange(60)),
                 rnd.choice(names) + str(rnd.randrange(30))))
    return sorted(out)


@pytest.mark.parametrize("parts", [1, 4, 17])
def test_sequence_ids_equal_global_row_number(spark, parts):
    df = spark.createDataFrame(_rows(), "d date, name string").repartition(parts)
    got = sequence_ids(df, ["d", "name"], "id")
    expected = df.withColumn("id", F.row_number().over(Window.orderBy("d", "name")).cast("bigint"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_sequence_ids_with_null_names_and_zero_start(spark):
    df = spark.createDataFrame([(None,), ("",), ("b",), ("a",)], "name string")
    got = {r["name"]: r["id"] for r in sequence_ids(df, ["name"], "id", 0).collect()}
    assert got == {None: 0, "": 1, "a": 2, "b": 3}
