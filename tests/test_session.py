"""Work folders and written copies live under the checkpoint directory."""

from __future__ import annotations

from matchmart.session import checkpoint_root, reuse, run_folder


def test_run_folders_are_fresh_and_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_reuse_keeps_rows_schema_and_nulls(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "", 1.5), (2, "", 1.5)],
                               "n int, s string, d double")
    copy = reuse(df.filter("n > 0"))
    assert copy.schema == df.schema
    assert sorted(map(tuple, copy.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
