"""Small building blocks for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that one block of ``running_totals`` holds.
BLOCK = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(numbers: Column) -> Column:
    """For each element the sum of all before it; ``numbers`` is array<bigint>.

    Sums run inside blocks and over the blocks' own totals, so a long array
    never costs the square of its length.
    """
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(numbers) - 1), F.lit(BLOCK)),
        lambda at: _total(F.slice(numbers, at + 1, F.lit(BLOCK))))
    starts = F.aggregate(
        blocks, F.array(F.lit(0).cast("long")),
        lambda sums, block: F.array_append(sums, F.element_at(sums, -1) + block))
    return let(starts, lambda before: F.transform(
        numbers,
        lambda _, i: F.get(before, F.floor(i / BLOCK).cast("int"))
        + _total(F.slice(numbers, (i - i % BLOCK) + 1, i % BLOCK))))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
