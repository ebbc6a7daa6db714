"""Removal of long passages that occur more than once.

A passage is a string of ``LENGTH`` bytes. Equal passages have the same least
hash among their shorter substrings, their anchor, so only stretches of text
whose anchor occurs again can hold repeated passages. The stretches of an anchor
meet in one task. There their suffixes are sorted into a Burrows-Wheeler
transform, of which only the ends of its runs are kept: the matches found there
give the matching statistics of every other place. Every byte inside a match of
``LENGTH`` bytes or more goes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.expressions import documents
from matchmart.session import reuse

LENGTH = 400
#: Bytes of the substrings that anchors are chosen from.
GRAM = 64
#: An anchor used more often than this is split by longer substrings of the
#: passages around it, so that a line shared by very many texts is no single key.
BUSY, FINE_GRAM = 1_000, 320
#: Bytes of one text that are hashed at a time.
CHUNK = 1 << 20
#: Passages compared in one task, at most about this many.
TOGETHER = 2_000_000
#: Bytes of text that one index holds, or more if one anchor has more, and that
#: are searched for equal stretches before the shuffle.
INDEXED = 1 << 20
#: Stands after each stretch in an index; no byte of UTF-8 has this value.
END = 0xFF
#: Bytes up to which a table is broadcast rather than shuffled, taking this
#: many for a row and for each element of its array.
BROADCAST_BYTES, ROW_BYTES = 64 << 20, 64
PLACE = np.uint64((1 << 21) - 1)
BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, and a value for each byte."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(CHUNK + LENGTH + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)
    return powers(BASE), powers(pow(BASE, -1, 1 << 64)), _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _sums(data: np.ndarray) -> np.ndarray:
    up, _, letters = _powers()
    return np.r_[np.uint64(0), np.cumsum(letters[data] * up[:len(data)])]


def _hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of each substring of ``size`` bytes, wherever it stands."""
    return _mixed((sums[size:] - sums[:-size]) * _powers()[1][:len(sums) - size])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours: block-wise minima from both sides."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    after = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(before[:count], after[width - 1:width - 1 + count])


def _chunks(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Running sums over a text's bytes, in chunks that share no passage start."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(data) - LENGTH + 1, CHUNK):
        yield start, _sums(data[start:start + CHUNK + LENGTH - 1])


#: A run of neighbouring passages with the same anchor: how often the anchor
#: occurs in it (1, or 2 for more), where it starts and how many passages it has.
RUN = ("anchor", "uses", "start", "count")


def _anchor_runs(sums: np.ndarray, at: int, size: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of passages, by the least gram of ``size`` bytes in each. The low
    bits hold the gram's place, counted from the left and from the right, so
    that the first and the last of equal grams are both known."""
    grams = _hashes(sums, size)
    places = np.arange(len(grams), dtype=np.uint64)
    high = grams & ~PLACE
    left = _least(high | places, LENGTH - size + 1)
    right = _least(high | (PLACE - places), LENGTH - size + 1)
    least = left & ~PLACE
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    count = np.diff(np.r_[first, len(least)])
    alone = (left[first] & PLACE) == PLACE - (right[first + count - 1] & PLACE)
    return least[first].view(np.int64), np.where(alone, 1, 2), first + at, count


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its digest, and runs of passages with the same anchor."""
    for batch in batches:
        rows = {"digest": [], "n_bytes": []} | {name: [] for name in RUN}
        for body in batch.column("text"):
            text = body.as_py() or ""
            raw = text.encode("utf-8", "replace")
            found = [(np.empty(0, np.int64),) * len(RUN)]
            found += [_anchor_runs(sums, at) for at, sums in _chunks(text)]
            rows["digest"].append(hashlib.md5(raw).digest())
            rows["n_bytes"].append(len(raw))
            for name, parts in zip(RUN, zip(*found)):
                rows[name].append(np.concatenate(parts))
        arrays = {name: pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, rows[name])]).astype(np.int32)),
            pa.array(np.concatenate([np.empty(0, np.int64), *rows[name]]))) for name in RUN}
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "digest": pa.array(rows["digest"], pa.binary()),
                                          "n_bytes": pa.array(rows["n_bytes"], pa.int64()), **arrays})


STRETCHES = "id long, anchor long, uses long, start long, count long, body binary"


def _first_of_equal(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """From rows like ``STRETCHES``: the first of each different stretch, and
    all that have an equal one. Stretches are equal if all their bytes are."""
    first, again = {}, {}
    for i, row in enumerate(rows):
        lead = first.setdefault(row[-1], i)
        if lead != i:
            again[lead] = again[i] = None
    return [rows[i] for i in first.values()], [rows[i] for i in again]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around repeated anchors. Equal stretches that stand close
    together are settled here (rows without ``body``) and only the first of them
    travels on, so a passage in very many texts never meets in one task."""
    schema = _schema(STRETCHES)

    def settle(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        different, equal = _first_of_equal(rows)
        yield _batch(different + [(*row[:-1], None) for row in equal], schema)

    rows, held = [], 0
    for batch in batches:
        for i, text, runs in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("runs").to_pylist()):
            data = text.as_py().encode("utf-8", "replace")
            for run in runs:
                parts = [(run["anchor"], run["uses"], run["start"], run["count"])]
                if run["busy"]:
                    around = np.frombuffer(data, np.uint8, run["count"] + LENGTH - 1, run["start"])
                    fine = _anchor_runs(_sums(around), run["start"], FINE_GRAM)
                    parts = zip(*(column.tolist() for column in fine))
                for anchor, uses, start, count in parts:
                    rows.append((i, anchor, uses, start, count, data[start:start + count + LENGTH - 1]))
                    held += count + LENGTH
                if held > INDEXED:
                    yield from settle(rows)
                    rows, held = [], 0
    yield from settle(rows)


def _sorted_suffixes(data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of ``data`` in the order of the text that follows them, up to the
    end of their stretch, ``left`` bytes away; equal ones stand in text order.
    Also, for 8, 16, 32 ... bytes, numbers that are equal where these bytes are.
    """
    size = len(data)
    keys = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    for width in (1, 2, 4):
        keys = (keys << np.uint64(8 * width)) | np.r_[keys[width:], np.zeros(width, np.uint64)]
    keys = keys[:size]
    short = left < 7  # what stands after the end of a stretch is no part of it
    keys[short] &= ~np.uint64(0) << (56 - 8 * left[short]).astype(np.uint64)
    order = np.argsort(keys)
    ranks, numbers, width = np.empty(size, np.int64), [], 8
    open_, ordered = np.arange(size), keys[order]
    while True:
        # ``open_``: ranks that are not settled; ``ordered``: what they were sorted by.
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        ranks[order[open_]] = open_[np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0))]
        numbers.append(ranks.astype(np.int32))
        tied = ~(new & np.r_[new[1:], True])
        open_ = open_[tied]
        if not len(open_):
            return order, numbers
        places = order[open_]
        following = np.where(left[places] < width, places, ranks[np.minimum(places + width, size - 1)])
        by = (ranks[places] << 32) | following
        turn = np.argsort(by)
        order[open_], ordered, width = places[turn], by[turn], 2 * width


def _common(data: np.ndarray, numbers: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many bytes are equal from each place in ``one`` and ``other`` on."""
    length, last = np.zeros(len(one), np.int64), len(data) - 1
    for level in range(len(numbers) - 1, -1, -1):
        same = numbers[level][np.minimum(one + length, last)] == numbers[level][np.minimum(other + length, last)]
        length += np.where(same, 8 << level, 0)
    going = np.ones(len(one), bool)
    for _ in range(7):
        going &= data[np.minimum(one + length, last)] == data[np.minimum(other + length, last)]
        length += going
    return length


def matching_statistics(stretches: list[bytes]) -> np.ndarray:
    """For each byte of the stretches, each followed by one more place, the
    length of the longest match that starts there and also elsewhere in them;
    0 where it is shorter than ``LENGTH``.

    Where neighbours in the sorted order follow the same byte, so do the matches
    one byte further left, which are longer by one. So only matches at the ends
    of runs in the transform are measured; from there they shrink byte by byte.
    """
    data = np.frombuffer(b"".join(body + bytes([END]) for body in stretches), np.uint8)
    ends = np.cumsum([len(body) + 1 for body in stretches]) - 1
    left = np.repeat(ends, np.diff(np.r_[-1, ends])) - np.arange(len(data))
    order, numbers = _sorted_suffixes(data, left)
    transform = data[order - 1]
    heads = np.flatnonzero((transform[1:] != transform[:-1]) | (transform[1:] == END)) + 1
    one, other = order[heads - 1], order[heads]
    level = min(len(numbers), LENGTH.bit_length() - 3) - 1
    near = (numbers[level][one] == numbers[level][other]) & (np.minimum(left[one], left[other]) >= LENGTH)
    one, other = one[near], other[near]
    length = np.minimum(_common(data, numbers, one, other), np.minimum(left[one], left[other]))
    long = length >= LENGTH
    reach = np.zeros(len(data), np.int64)
    for places in (one[long], other[long]):
        np.maximum.at(reach, places, places + length[long])
    found = np.maximum.accumulate(reach) - np.arange(len(data))
    return np.where(found >= LENGTH, found, 0)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated passages, of all stretches that share a task."""
    spans = ["id", "start", "count"]
    schema = _schema("id long, start long, count long")
    rows = []
    for batch in batches:
        settled = batch.column("body").is_null()
        yield batch.filter(settled).select(spans)
        rows += zip(*(column.to_pylist() for column in batch.filter(pa.compute.invert(settled)).columns))
    different, equal = _first_of_equal(rows)
    yield _batch([(row[0], row[3], row[4]) for row in equal], schema)
    different.sort(key=lambda row: row[1])
    group, held = [], 0
    for _, same in groupby(different, key=lambda row: row[1]):
        same = list(same)
        if sum(row[2] for row in same) > 1:  # else the anchor is left only once
            group += same
            held += sum(len(row[-1]) for row in same)
        if held > INDEXED:
            yield _batch(_repeated(group), schema)
            group, held = [], 0
    if group:
        yield _batch(_repeated(group), schema)


def _repeated(rows: list[tuple]) -> list[tuple[int, int, int]]:
    """(id, start, count) of the runs of repeated passages in these stretches."""
    found = matching_statistics([row[-1] for row in rows]) > 0
    edges = np.flatnonzero(np.diff(np.r_[False, found, False]))
    begins = np.cumsum([0] + [len(row[-1]) + 1 for row in rows])
    of = np.searchsorted(begins, edges[::2], "right") - 1
    return [(rows[k][0], rows[k][3] + a, n) for k, a, n in zip(
        of.tolist(), (edges[::2] - begins[of]).tolist(), (edges[1::2] - edges[::2]).tolist())]


def _bounded(rows: DataFrame, array: str) -> DataFrame:
    """``rows`` marked for broadcast if they are small, arrays included."""
    held = rows.agg(F.sum(1 + F.greatest(F.size(array), F.lit(0)))).first()[0] or 0
    return F.broadcast(rows) if held * ROW_BYTES <= BROADCAST_BYTES else rows


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_bytes, copied, spans) for every row of ``docs``: whether its whole
    text occurs again, and otherwise the byte spans (start, end) covered by
    repeated passages, unordered and overlapping, or null.

    Texts are taken as UTF-8, null as empty, and passages never cross texts.
    ``key`` must be a whole number, unique and not null.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    anchored = reuse(rows.mapInArrow(_anchors, "id long, digest binary, n_bytes long, "
                                     + ", ".join(f"{name} array<long>" for name in RUN)))
    copies = anchored.where(F.col("n_bytes") >= LENGTH).groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"))
    leaders = anchored.select("id", F.explode(F.arrays_zip(*RUN)).alias("run")).join(
        copies.select("id"), "id", "left_semi").select("id", "run.*")
    again = leaders.groupBy("anchor").agg(F.sum("uses").alias("uses")).where("uses > 1").select(
        "anchor", (F.col("uses") > BUSY).alias("busy"))
    candidates = reuse(leaders.join(again, "anchor").groupBy("id").agg(
        F.collect_list(F.struct("anchor", "uses", "start", "count", "busy")).alias("runs")))
    passages = candidates.agg(F.sum(F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["count"]))).first()[0]
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil((passages or 0) / TOGETHER))
    repeated = (rows.join(_bounded(candidates, "runs"), "id").select("id", "text", "runs").mapInArrow(_stretches, STRETCHES)
                .repartition(tasks, "anchor").mapInArrow(_compared, "id long, start long, count long"))
    spans = repeated.groupBy("id").agg(F.collect_list(F.struct(
        "start", (F.col("start") + F.col("count") + LENGTH - 1).alias("end"))).alias("spans"))
    copied = copies.where("copies > 1").select("digest", F.lit(True).alias("copied"))
    return (anchored.select("id", "digest", "n_bytes").join(copied, "digest", "left").join(spans, "id", "left")
            .select("id", "n_bytes", F.coalesce("copied", F.lit(False)).alias("copied"), "spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for body, copied, spans in zip(*(batch.column(c) for c in ("text", "copied", "spans"))):
            data, merged = body.as_py().encode("utf-8", "replace"), []
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append([*span])
            if copied.as_py():
                merged = [[0, len(data)]]
            ends = [0, *(x for span in merged for x in span), len(data)]
            rows.append((b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])),
                         sum(b - a for a, b in merged), len(merged)))
        kept, removed, spans = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "kept": pa.array(kept, pa.binary()),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())})


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``n_bytes``, ``kept``, ``n_removed``, ``n_spans``) per row of
    ``docs``: the bytes left once every byte inside a passage of ``LENGTH``
    bytes that also starts elsewhere is gone. A character may be cut in two."""
    found = reuse(find_repeats(docs, key, text))
    hit = found.where(F.col("copied") | F.col("spans").isNotNull()).select("id", "copied", "spans")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cut = (rows.join(_bounded(hit, "spans"), "id", "left").select("id", "text", "copied", "spans")
           .mapInArrow(_cut, "id long, kept binary, n_removed long, n_spans long"))
    return cut.select(F.col("id").alias(key), (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
                      "kept", "n_removed", "n_spans")


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What removal of repeated passages leaves of every document, and whether
    it held any."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_removed") > 0).alias("has_repeats"))
