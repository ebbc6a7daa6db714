"""Repeatable surrogate keys that stay distributed.

A global ``row_number().over(Window.orderBy(k))`` moves every row into one
partition. Instead the rows are cut into ranges of the order key, balanced by
Spark's own sampling, and stored with the number of their range. Each range is
numbered on its own, and a running total of the range sizes - a table with one
row per range - gives each range its offset. Sizes and numbers are read from the
one stored copy, so they always agree.

The numbering depends only on the data, never on partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.session import stored

ColumnLike = str | Column


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null keys match null keys; keys appear once."""
    renamed = right.withColumnsRenamed({c: f"_r_{c}" for c in on})
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in on]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def sequence_ids(df: DataFrame, order_by: Sequence[ColumnLike], id_col: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order, without gaps.

    ``order_by`` must be a unique, total order of the rows (ascending with nulls
    first, unless a column says otherwise).
    """
    rows = stored(df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()))
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order_by)
    return (rows.withColumn("_n", F.row_number().over(within)).join(offsets, "_range")
            .withColumn(id_col, (F.col("_offset") + F.col("_n") - 1 + start).cast("bigint"))
            .drop("_range", "_offset", "_n"))
