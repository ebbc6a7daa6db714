"""JDBC connector: parallel reads in slices, replacing writes, existence probes.

The caller supplies the URL and connection properties (user, password,
driver); nothing here names a server. Reads are split into ``slices`` ranges
of a numeric column so that each task pulls one slice; rows whose slicing
column is null are read by the first slice (Spark adds ``OR col IS NULL`` to
it), so every row is read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    slice_column: str | None = None,
    slices: int = 1,
) -> DataFrame:
    """Read a whole table, in ``slices`` parallel ranges of ``slice_column``.

    The bounds come from one ``min``/``max`` query run in the database, so no
    rows pass through the driver.
    """
    if slice_column is None or slices <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = (spark.read.format("jdbc").options(url=url, **properties)
              .option("query", f"SELECT MIN({slice_column}) AS lo, MAX({slice_column}) AS hi FROM {table}")
              .load().first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=slice_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=slices,
                           properties=properties)


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                writers: int = 8, batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df``, never appending."""
    (df.write.mode("overwrite").option("batchsize", batch_size).option("numPartitions", writers)
     .jdbc(url, table, properties=properties))


def tables_present(spark: SparkSession, url: str, properties: dict[str, str], schema: str,
                   names: list[str]) -> DataFrame:
    """One row per requested name: whether ``schema`` holds a table of that
    name, from the database's information schema. A failed connection raises.
    """
    listed = (spark.read.format("jdbc").options(url=url, **properties)
              .option("query", "SELECT table_schema, table_name FROM information_schema.tables")
              .load()
              .filter(F.lower("table_schema") == schema.lower())
              .select(F.lower("table_name").alias("_name")).distinct())
    wanted = spark.createDataFrame([(n,) for n in names], "table_name string")
    return (wanted.join(listed, F.lower("table_name") == F.col("_name"), "left")
            .select("table_name", F.col("_name").isNotNull().alias("present")))
