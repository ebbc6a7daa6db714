"""Packing documents into training sequences under control of the mixture.

Every source is a queue of documents. Deficit round-robin takes from the queues
in turn: each window grants every source tokens in its target proportion, a
document leaves its queue in the first window whose credit covers it, and credit
that is not used carries over. Since no queue runs dry before its end, a
document's window follows from the tokens before it in its queue alone: it is
their running total over the credit of one window. So all windows are filled at
once, and credit carries across windows and partitions without anybody walking
through them in turn.

The windows' documents form one stream of tokens, which is cut into sequences.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.llm.byte_pairs import byte_letters
from matchmart.llm.expressions import documents, let
from matchmart.session import stored

SEQUENCE = 1024
#: Tokens that one window grants to all sources together: what a training step
#: of 256 sequences sees.
WINDOW = 256 * SEQUENCE
#: Documents of more tokens queue in parts of this size, so that no source
#: waits long for its credit and then floods a window.
PART = 8192
#: The token after each document.
END_OF_TEXT = 0
#: How the tokenizer parts text into words, without backtracking.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def token_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """Encoder of a byte-level BPE tokenizer file whose ids follow its merges."""
    spec, letters = json.loads(tokenizer_json), byte_letters()
    vocab, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    made = [vocab[a + b] for a, b in merges]
    if any(a >= b for a, b in zip(made, made[1:])):
        raise ValueError("token ids do not follow the order of merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def queue_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Documents as tokens, in the queues of their sources: doc_id, ``source``,
    ``task``, ``before`` (tokens of the same source earlier in the same task),
    ``n_tokens`` and ``tokens`` (32-bit little-endian ids).

    Null and empty texts hold the end token alone; a null source counts as ''.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(token_encoder(file.read()))
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                       F.spark_partition_id().alias("task"), F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queued: dict[str, int] = defaultdict(int)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            before, sizes, tokens = [], [], []
            for source, text in zip(batch["source"].to_pylist(), batch["text"]):
                ids = encoder.value.encode_to_numpy(text.as_py(), allowed_special="all")
                tokens.append(ids.astype("<u4").tobytes() + end)
                before.append(queued[source])
                sizes.append(len(ids) + 1)
                queued[source] += sizes[-1]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], batch["task"], pa.array(before, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(tokens, pa.binary())],
                ["doc_id", "source", "task", "before", "n_tokens", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, source string, task int, before long, n_tokens long, tokens binary")


def window_credits(queued: DataFrame, window: int, shares: DataFrame | None = None) -> DataFrame:
    """Per task and source, ``base``, the tokens of the source in earlier tasks,
    and ``credit``, what one window grants the source.

    Without ``shares`` (``source``, ``share`` of 1) a source's share is that of
    its tokens, so every window looks like the whole. Sources with a larger share
    end earlier; those without one, or with none above 0, keep that of their tokens.
    """
    sizes = stored(queued.groupBy("source", "task").agg(F.sum("n_tokens").alias("_size")))
    before = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    total = sizes.agg(F.sum("_size")).first()[0] or 1
    sources = sizes.groupBy("source").agg((F.sum("_size") / F.lit(float(total))).alias("_own"))
    if shares is None:
        sources = sources.withColumn("_share", F.col("_own"))
    else:
        given = (shares.where("share > 0").groupBy(F.coalesce("source", F.lit("")).alias("source"))
                 .agg(F.max("share").cast("double").alias("_given")))
        sources = sources.join(given, "source", "left").withColumn("_share", F.coalesce("_given", "_own"))
    return (sizes.withColumn("base", F.coalesce(F.sum("_size").over(before), F.lit(0)))
            .join(sources, "source")
            .select("source", "task", "base", (F.col("_share") * window).alias("credit")))


def _parts(size: Column) -> Column:
    """Starts of the parts in which a document queues."""
    return F.sequence(F.lit(0).cast("long"), size - 1, F.lit(PART).cast("long"))


def _in_window(end: Column) -> Column:
    """The first window whose credit covers the queue up to ``end``."""
    return F.ceil(end / F.col("credit"))


def running_sum(rows: DataFrame, order_by: Sequence[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``value`` over all rows before it.

    ``order_by`` must be unique. Rows are summed range by range, and only the
    ranges' totals, one row each, are summed in one task.
    """
    ranged = stored(rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0))).join(totals, "_range")
            .withColumn(name, F.col("_offset") + F.col("_within")).drop("_range", "_offset", "_within"))


def last_sequences(total: int, sequence: int) -> list[int]:
    """Where the sequences after the last full one start, and where they end.

    Their lengths are the powers of two that make up the rest, so that no
    sequence needs padding.
    """
    starts, rest = [total - total % sequence], total % sequence
    while rest:
        starts.append(starts[-1] + (1 << (rest.bit_length() - 1)))
        rest -= 1 << (rest.bit_length() - 1)
    return starts


def pack(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, window: int = WINDOW,
         shares: DataFrame | None = None) -> DataFrame:
    """All tokens of ``docs`` (doc_id, source, text) in sequences, one row per
    piece: ``start`` in its document, ``length``, the document's ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, ``window`` and ``tokens``.

    Sequences are full but for a few at the end (see ``last_sequences``).
    Repeated rows are packed as often as they occur; no rows give no pieces.
    """
    queued = stored(queue_tokens(docs, tokenizer_file))
    credits = stored(window_credits(queued, window, shares))
    on = ["source", "task"]
    first = F.col("base") + F.col("before")
    # What each window takes from each queue is one stretch of that queue.
    taken = (queued.select(*on, "before", "n_tokens").join(credits, on)
             .select("source", "credit", first.alias("_first"), "n_tokens", F.explode(_parts(F.col("n_tokens"))).alias("_at"))
             .withColumn("_size", F.least(F.lit(PART), F.col("n_tokens") - F.col("_at")))
             .groupBy("source", _in_window(F.col("_first") + F.col("_at") + F.col("_size")).alias("window"))
             .agg(F.min(F.col("_first") + F.col("_at")).alias("_from"), F.sum("_size").alias("_taken")))
    stretches = stored(running_sum(taken, ["window", "source"], "_taken", "_place")
                       .select("source", "window", (F.col("_place") - F.col("_from")).alias("_shift"), "_taken"))
    total = stretches.agg(F.sum("_taken")).first()[0] or 0

    parts = F.transform(_parts(F.col("n_tokens")), lambda at: F.struct(
        at.alias("at"), F.substring(F.col("tokens"), (at * 4 + 1).cast("int"), F.lit(PART * 4)).alias("tokens")))
    placed = (queued.join(credits, on)
              .select("doc_id", "source", "credit", first.alias("_first"), F.col("n_tokens").alias("doc_tokens"),
                      F.explode(parts).alias("_part"))
              .withColumn("_size", (F.octet_length("_part.tokens") / 4).cast("long"))
              .withColumn("window", _in_window(F.col("_first") + F.col("_part.at") + F.col("_size")))
              .join(stretches.drop("_taken"), ["source", "window"])
              .withColumn("_place", F.col("_first") + F.col("_part.at") + F.col("_shift")))
    return placed.select("doc_id", "doc_tokens", "window", F.explode(
        _pieces(F.col("_part"), F.col("_place"), F.col("_size"), last_sequences(total, sequence), sequence)
    ).alias("_piece")).select("doc_id", "_piece.start", "_piece.length", "doc_tokens", "_piece.sequence_id",
                              "_piece.offset", "window", "_piece.tokens")


def _pieces(part: Column, place: Column, size: Column, last: list[int], sequence: int) -> Column:
    """A part that lies at ``place`` in the stream, cut where sequences start."""
    tail = F.array(*[F.lit(start).cast("long") for start in last])
    end = place + size
    full = F.when(place - place % sequence + sequence < end, F.sequence(
        place - place % sequence + sequence, end - 1, F.lit(sequence).cast("long"))).otherwise(F.array().cast("array<long>"))
    full = F.filter(full, lambda cut: cut < last[0])
    cuts = F.concat(F.array(place), full, F.filter(tail, lambda cut: (cut > place) & (cut < end)), F.array(end))

    def piece(cuts: Column, i: Column) -> Column:
        at, stop = F.get(cuts, i), F.get(cuts, i + 1)
        begun = F.filter(tail, lambda start: start <= at)
        return F.struct(
            (part["at"] + at - place).alias("start"), (stop - at).alias("length"),
            F.when(at < last[0], F.floor(at / sequence)).otherwise(last[0] // sequence + F.size(begun) - 1)
            .cast("long").alias("sequence_id"),
            F.when(at < last[0], at % sequence).otherwise(at - F.get(begun, F.size(begun) - 1)).alias("offset"),
            F.substring(part["tokens"], ((at - place) * 4 + 1).cast("int"), ((stop - at) * 4).cast("int")).alias("tokens"))

    return let(cuts, lambda cuts: F.transform(F.sequence(F.lit(0), F.size(cuts) - 2), lambda i: piece(cuts, i)))


def packing_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(documents(spark, folder), tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
