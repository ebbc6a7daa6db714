"""A schema of Parquet tables under one folder of a shared file system.

Staging and warehouse tables are Parquet folders ``<root>/<table>``. A table
exists once a write has committed it (Spark's ``_SUCCESS`` marker), whether or
not it holds rows. Writes replace the table; a rerun of the same write gives
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F


WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def write_cut(df: DataFrame, path: str, column: str) -> None:
    """Replace ``path`` with ``df``, cut into a folder for each value of ``column``.

    Every task writes to up to 100 of them at once. With a single writer, Spark
    would first sort all rows of a task by ``column``.
    """
    conf = df.sparkSession.conf
    before = conf.get(WRITERS)
    conf.set(WRITERS, 100)
    try:
        df.write.mode("overwrite").partitionBy(column).parquet(path)
    finally:
        conf.set(WRITERS, before)


class TableStore:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str) -> str:
        """Replace table ``name`` with ``df``; returns its path."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.path(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """Whether a committed table of that name exists.

        File-system errors propagate; they never read as a missing table.
        """
        return self._found(f"{self.path(name)}/_SUCCESS")

    def _found(self, path: str) -> bool:
        try:
            self.spark.read.format("binaryFile").option("pathGlobFilter", "_SUCCESS").load(path)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return True

    def presence(self, names: list[str]) -> DataFrame:
        """One row per requested name: table_name and present.

        A missing root folder is an error, not a store without tables.
        """
        if not self._found(self.root):
            raise FileNotFoundError(f"no table store at {self.root}")
        rows = [(n, self.exists(n)) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, present boolean")

    def row_counts(self, names: list[str]) -> DataFrame:
        """One row per table: table_name and its row count (lazy)."""
        frames = [self.read(n).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(n).alias("table_name"), "rows") for n in names]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
