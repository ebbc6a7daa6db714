"""From raw documents to training tokens, in five stages.

Every stage takes rows with nulls in any column, empty and very long texts, repeated
rows and no rows at all. Null and empty texts are scored, compared, searched and
encoded as texts without words; repeated rows are copies, of which one stays.

Each stage reads what the one before it kept and stores its own result, so a
lost executor or a stopped run costs one stage at most. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import byte_pairs, decontamination, near_duplicates, personal_data, quality_model
from matchmart.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality_model.quality_of(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("score >= 0.5").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id."""
    return near_duplicates.drop_copies(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """No documents that are largely benchmark items, no long passages of them in others."""
    return _measured(decontamination.remove_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data replaced by its kind."""
    return _measured(personal_data.redact(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the text."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return byte_pairs.encode_texts(docs, tokenizer_file, decoded=True).select(*docs.columns, "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", remove_benchmarks),
    ("personal data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``, each stored before the next."""
    folder = run_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
