"""Runs (gaps and islands) over ordered rows of a group.

A run is a maximal sequence of consecutive rows of a group that share a run
key. Consecutive rows get the same run number when nothing breaks between
them: the run number is the running count of break points, computed by one
window per group. Windows here are partitioned by a club or a club and a
name, whose history grows with seasons played, not with the size of a feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_runs(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    breaks: Column,
    run_col: str = "_run",
) -> DataFrame:
    """Add ``run_col``: the number of rows up to here where ``breaks`` holds.

    ``breaks`` may use ``F.lag`` over the same ordering (see :func:`lag_of`).
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    flagged = df.withColumn("_break", F.when(breaks, 1).otherwise(0))
    return flagged.withColumn(run_col, F.sum("_break").over(
        w.rowsBetween(Window.unboundedPreceding, 0))).drop("_break")


def lag_of(col: str, group_by: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.lag(col).over(Window.partitionBy(*group_by).orderBy(*order_by))


def longest_per_group(
    runs: DataFrame, group_by: Sequence[str], length: str, start: str
) -> DataFrame:
    """The longest run of each group; ties go to the earliest start."""
    best = F.max(F.struct(F.col(length), F.negative(F.unix_date(F.col(start))).alias("_neg"),
                          *[F.col(c) for c in runs.columns if c not in (*group_by, length)]))
    chosen = runs.groupBy(*group_by).agg(best.alias("_best"))
    rest = [c for c in runs.columns if c not in group_by]
    return chosen.select(*group_by, *[F.col(f"_best.{c}").alias(c) for c in rest])
