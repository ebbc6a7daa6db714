"""Hard negatives for contrastive training, by threshold joins.

For an anchor, its positives are the nearest rows of its own label. The hard
negatives of a positive are the nearest rows of other labels that are clearly
less alike than it, but not far off.

Both are searches for all rows above a threshold. A task indexes each batch of
its rows, dimension by dimension, leaving out the dimensions of a row that cannot
reach the threshold by themselves, as the norms of that part show. Anchors stream
through the index: scores add up over the indexed dimensions, and pairs that the
norms of what remains cannot lift over the threshold are dropped. The thresholds
start high. They are lowered only for searches that found too few rows, until
these are full or nothing is left to find.

Vectors are made whole numbers first, so scores are exact and equal on all machines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.session import run_folder, stored

#: Whole steps that a component of 1 is divided into.
STEPS = 256
POSITIVES, NEGATIVES = 5, 10
#: Percent of the positive's score between which hard negatives lie.
LEAST, MOST = 30, 90
#: Bytes of anchor vectors that are sent to the tasks at once.
ANCHOR_BYTES = 32 << 20
#: Anchors and rows that are compared together in a task.
TILE = 1024
#: Dimensions that are indexed together.
GROUP = 8
#: Scores from which on is searched, one after another until enough is found: as
#: shares of the anchor's score with itself, and of the highest score allowed.
POSITIVE_FLOORS, NEGATIVE_FLOORS = (0.6, 0.4, 0.2, None), (0.9, 0.7, None)

FOUND = "search long, vec_id long, score long"
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
         "negative_score long")


def whole_vectors(embeddings: DataFrame, steps: int = STEPS) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole numbers. Rows with a null
    label, id or vector, or a component that is null or not finite, take no part.
    Short vectors count as filled up with zeros."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                            ).where(~odd).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("vector"))


def _matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as rows of ``dims`` numbers, the short ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(sizes) and (sizes == dims).all():
        return flat.reshape(-1, dims)
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = flat
    return out


def _norms_before(matrix: np.ndarray) -> np.ndarray:
    """For each group of dimensions, each row's norm over the groups before it."""
    squares = np.add.reduceat(matrix ** 2, np.arange(0, matrix.shape[1], GROUP), axis=1)
    return np.sqrt(np.hstack([np.zeros((len(matrix), 1)), np.cumsum(squares, axis=1)]))


class RowIndex:
    """Inverted index of a batch of rows for scores of at least ``floor``.

    Each group of dimensions lists the rows that it holds. The first groups of a
    row are left out as long as they cannot reach ``floor`` with any anchor.
    """

    def __init__(self, rows: np.ndarray, anchors: np.ndarray, floors: np.ndarray):
        self.rows, self.anchors, self.floors = rows, anchors, floors[:, None]
        self.row_norms, self.anchor_norms = _norms_before(rows), _norms_before(anchors)
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(floors[:, None] > 0, floors[:, None] / self.anchor_norms, 0).min(axis=0)
        #: For each row, the number of leading groups that are left out.
        self.left_out = np.maximum((self.row_norms * (1 + 1e-9) < needed).cumprod(axis=1).sum(axis=1) - 1, 0)

    def search(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of all pairs that reach the anchor's floor."""
        scores = np.zeros((len(self.anchors), len(self.rows)))
        open_ = np.arange(len(self.rows))
        for group in reversed(range(self.row_norms.shape[1] - 1)):
            listed = open_[self.left_out[open_] <= group]
            dims = slice(group * GROUP, (group + 1) * GROUP)
            scores[:, listed] += self.anchors[:, dims] @ self.rows[listed, dims].T
            if group % 2 == 0:  # what is left can lift a score by the norms' product at most
                reach = scores[:, open_] + self._rest(open_, group)
                open_ = open_[(reach >= self.floors).any(axis=0)]
        anchor, at = np.nonzero(scores[:, open_] + self._rest(open_, 0) >= self.floors)
        row = open_[at]
        missing = self.left_out[row] > 0
        score = scores[anchor, row]
        score[missing] = np.einsum("ij,ij->i", self.anchors[anchor[missing]], self.rows[row[missing]])
        right = score >= self.floors[anchor, 0]
        return anchor[right], row[right], score[right]

    def _rest(self, rows: np.ndarray, group: int) -> np.ndarray:
        """Bound on what the groups not yet added give; one step for rounding."""
        rest = np.maximum(self.left_out[rows], group)
        return self.anchor_norms[:, rest] * self.row_norms[rows, rest] + (rest > 0)


def _best(found: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
    """The first rows of each search, as many as it wants."""
    found = found.sort_values(["search", "score", "vec_id"], ascending=[True, False, True], kind="stable")
    return found[found.groupby("search").cumcount() < searches["wanted"].iloc[0]]


def _find(rows: DataFrame, anchors: pd.DataFrame, vectors: np.ndarray, searches: pd.DataFrame,
          same_label: bool) -> DataFrame:
    """The best rows of each task for each search: ``search``, ``vec_id``, ``score``.

    ``anchors`` has ``vec_id`` and ``label``. ``searches`` has the place of its
    anchor, the lowest (``floor``) and highest (``top``) score and ``wanted``.
    """
    sent = rows.sparkSession.sparkContext.broadcast(
        (vectors, anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), searches))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, own, labels, searches = sent.value
        floors = searches.groupby("anchor")["floor"].min()
        best = pd.DataFrame({"search": [], "vec_id": [], "score": []}, dtype="int64")
        for batch in (part.slice(at, TILE) for part in batches for at in range(0, part.num_rows, TILE)):
            block = _matrix(batch["vector"], vectors.shape[1])
            ids, kinds = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            for at in range(0, len(floors), TILE):
                places = floors.index.to_numpy()[at:at + TILE]
                anchor, row, score = RowIndex(block, vectors[places], floors.to_numpy()[at:at + TILE]).search()
                anchor = places[anchor]
                fits = (labels[anchor] == kinds[row]) == same_label
                fits &= own[anchor] != ids[row]
                hits = pd.DataFrame({"anchor": anchor[fits], "vec_id": ids[row[fits]], "score": score[fits].astype("int64")})
                hits = hits.merge(searches, on="anchor")
                hits = hits[(hits["score"] >= hits["floor"]) & (hits["score"] <= hits["top"])]
                best = _best(pd.concat([best, hits[["search", "vec_id", "score"]]]), searches)
        yield pa.RecordBatch.from_pandas(best.astype("int64"), preserve_index=False)

    return rows.mapInArrow(find, FOUND)


def _search(rows: DataFrame, anchors: pd.DataFrame, vectors: np.ndarray, searches: pd.DataFrame,
            same_label: bool, floors: tuple[float | None, ...]) -> DataFrame:
    """Each search's best rows of all, with their ``rank`` from 1.

    ``searches`` has ``search``, ``anchor``, ``least`` and ``top`` score, ``wanted``
    and ``scale``, the score that ``floors`` are shares of.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "nearest")
    by_rank = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    for turn, share in enumerate(floors):
        floor = searches["least"] if share is None else np.maximum(searches["least"], searches["scale"] * share)
        searches = searches.assign(floor=floor)
        wanted = int(searches["wanted"].iloc[0])
        found = stored(_find(rows, anchors, vectors, searches, same_label)
                       .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= wanted))
        full = found.groupBy("search").count().where(F.col("count") == wanted).select("search").toPandas()["search"]
        done = searches["search"].isin(full) | (searches["floor"] <= searches["least"])
        finished = spark.createDataFrame(searches.loc[done, ["search"]].astype("int64"), "search long")
        found.join(F.broadcast(finished), "search").write.parquet(f"{folder}/turn={turn}")
        searches = searches[~done]
        if searches.empty:
            break
    return spark.read.schema(found.schema).parquet(*[f"{folder}/turn={t}" for t in range(turn + 1)])


def _negative_searches(positives: pd.DataFrame) -> pd.DataFrame:
    """For each positive, a search between ``LEAST`` and ``MOST`` percent of its score."""
    score = positives["positive_score"]
    found = positives.assign(least=-(-LEAST * score // 100), top=MOST * score // 100, wanted=NEGATIVES)
    found = found[found["least"] <= found["top"]].reset_index(drop=True)
    return found.assign(search=found.index, scale=found["top"])


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each anchor and each of its positives the best hard negatives.

    Both tables are as ``whole_vectors`` returns them; scores are inner products,
    exact below 2**53. An anchor's positives are the ``POSITIVES`` best other rows
    of its label; rows of the anchor's own ``vec_id`` are not other rows. The
    ``NEGATIVES`` best rows of other labels with ``LEAST`` to ``MOST`` percent of
    the positive's score follow, with ``rank`` from 1. Ties go to the smaller
    ``vec_id``. Repeated rows count as often as they occur; anchors without
    positives, and positives without negatives, give no rows.

    Anchors are taken in turns of ``ANCHOR_BYTES``, so what is broadcast and what
    the driver sees never grows with the data.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "hard-negatives")
    rows = stored(rows)
    dims = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    turns = max(1, math.ceil(anchors.count() * dims * 8 / ANCHOR_BYTES))
    anchors = stored(anchors.withColumn("turn", F.pmod(F.monotonically_increasing_id(), F.lit(turns))))
    spark.createDataFrame([], MINED).write.parquet(folder)
    for turn in range(turns):
        table = anchors.where(F.col("turn") == turn).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        some = table.select(["vec_id", "label"]).to_pandas()
        vectors = _matrix(table["vector"].chunk(0), dims)
        itself = (vectors ** 2).sum(axis=1)
        searches = pd.DataFrame({"search": some.index, "anchor": some.index, "least": -np.inf, "top": np.inf,
                                 "scale": itself, "wanted": POSITIVES})
        positives = _search(rows, some, vectors, searches, True, POSITIVE_FLOORS).toPandas()
        positives = positives.rename(columns={"search": "anchor", "vec_id": "positive_id", "score": "positive_score"})
        searches = _negative_searches(positives.drop(columns="rank"))
        if searches.empty:
            continue
        known = searches.assign(anchor_id=some["vec_id"].to_numpy()[searches["anchor"]])
        known = spark.createDataFrame(known[["search", "anchor_id", "positive_id", "positive_score"]],
                                      "search long, anchor_id long, positive_id long, positive_score long")
        (_search(rows, some, vectors, searches, False, NEGATIVE_FLOORS).join(F.broadcast(known), "search")
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.mode("append").parquet(folder))
    return spark.read.schema(MINED).parquet(folder)
