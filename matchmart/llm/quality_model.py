"""Document quality by a factorisation machine.

A document is described by its hashed words and by statistics of its
structure. The machine weighs each of these and, through low-rank factors,
every pair of them. Scoring takes time linear in the document: the sum over all
pairs follows from the square of a sum and the sum of squares.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.expressions import documents

#: Labelled documents that a model is fitted on, at most about this many.
FIT_ROWS = 10_000
BUCKETS = 4096
#: Statistics count this much more than the words, whose weights have length 1.
STRUCTURE_WEIGHT = 5.0
STATISTICS = ("size", "word_length", "upper", "symbols", "marks", "distinct", "digits", "line_length")


def describe(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_words`` and ``_structure``, the weighted statistics. Null and empty texts have neither words nor structure."""
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_words", F.filter(F.split(F.lower(body), r"\s+"), lambda w: w != ""))
    size, chars = F.greatest(F.size("_words"), F.lit(1)), F.greatest(F.length(body), F.lit(1))

    def share(others: str) -> Column:
        return F.length(F.regexp_replace(body, others, "")) / chars

    statistics = (F.log1p(F.size("_words")) / 10, F.least(F.lit(1.0), chars / size / 20), share(r"[^\p{Lu}]++"),
                  share(r"[^#*$%&|<>{}\[\]=_~^]++"), share(r"[^!?.,;:]++"),
                  F.size(F.array_distinct("_words")) / size, share("[^0-9]++"),
                  F.least(F.lit(1.0), F.log1p(chars / (F.length(F.regexp_replace(body, r"[^\n]++", "")) + 1)) / 10))
    return docs.withColumn("_structure", F.array(*(s * STRUCTURE_WEIGHT for s in statistics)))


def _vectors(docs: DataFrame, text: str) -> DataFrame:
    described = describe(docs, text)
    counted = HashingTF(numFeatures=BUCKETS, inputCol="_words", outputCol="_counts").transform(described)
    scaled = Normalizer(inputCol="_counts", outputCol="_scaled").transform(counted)
    columns = {f"_{name}": F.get("_structure", F.lit(i)) for i, name in enumerate(STATISTICS)}
    return VectorAssembler(inputCols=[*columns, "_scaled"], outputCol="_features").transform(
        scaled.withColumns(columns)).drop("_words", "_structure", "_counts", "_scaled", *columns)


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label"):
    """A factorisation machine for ``label`` (1: good, 0: poor).

    ``labelled`` should hold at most about ``FIT_ROWS`` rows; null labels are
    ignored. If only one of the labels occurs, that label; None if neither does.
    """
    rows = _vectors(labelled.where(F.col(label).isin(0, 1)).select(F.col(text), F.col(label).cast("double")), text)
    rows = rows.select("_features", label).repartition(8).persist()
    try:
        found = [row[0] for row in rows.select(label).distinct().collect()]  # 0.0, 1.0 or both
        if len(found) < 2:
            return found[0] if found else None
        return FMClassifier(featuresCol="_features", labelCol=label, factorSize=4, maxIter=40, stepSize=0.1,
                            regParam=0.01, initStd=0.05, seed=11).fit(rows)
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, model, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a document is good.
    A number in place of the model is every document's score, and without
    either all score 1. A column ``score`` is replaced."""
    if model is None or isinstance(model, float):
        return docs.withColumn("score", F.lit(1.0 if model is None else model))
    model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
    return (model.transform(_vectors(docs, text))
            .withColumn("score", F.get(vector_to_array("_probability"), F.lit(1)))
            .drop("_features", "_probability"))


def sample_labels(labels: DataFrame, label: str, usable: Column, rows: int = FIT_ROWS) -> DataFrame:
    """About ``rows`` usable labels (all, if there are no more), chosen by a
    hash of ``doc_id``, as (doc_id, label)."""
    known = labels.where(usable & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    share = min(1.0, rows / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def held_out(parts: int, part: int) -> Column:
    """Whether the CRC-32 of ``doc_id`` puts a row into the held-out part."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def quality_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, by a model fitted on those of them that
    ``labels`` marks, outside the held-out third."""
    chosen = sample_labels(labels, "quality", ~held_out(3, 1))
    return score_quality(docs, fit_quality(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    scored = quality_of(documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
