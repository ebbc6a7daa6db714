"""Near duplicates by BagMinHash signatures and exact multiset overlap.

A text is the multiset of its runs of five words. Every run sends events along
hierarchical Poisson processes: one process for each power of two up to its
count, with the count deciding which events are seen. The earliest event in
each register makes up the signature, so two signatures agree in a register
with a chance equal to the weighted Jaccard similarity. Bands of registers
propose pairs, and each proposed pair is verified on the multisets themselves.
Texts that met the same text but ended in different groups are then compared
with each other, so that no link between groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.expressions import documents
from matchmart.session import reuse

WORDS = 5
SIMILARITY = 0.8
#: 32 bands of 4 registers miss a pair of similarity 0.8 once in ten million.
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
#: Signatures below this agreement are more than five standard deviations from
#: ``SIMILARITY``; their pairs need no exact check.
AGREEMENT = 0.6
#: Orders in which buckets elect members to compare with, besides the best connected one.
ELECTIONS = 4
#: Rows up to which a table of ids is broadcast rather than shuffled.
BROADCAST_ROWS = 2_000_000
#: Word runs whose events are drawn, or whose texts are compared, together.
TOGETHER = 500_000
#: Texts in one part of a hub's members; two parts are compared in one go.
PART = 128


def word_runs(text: str) -> Column:
    """Hashes of all runs of ``WORDS`` words; a shorter text is one run."""
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(w) - WORDS)),
                    lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WORDS))))))[0]


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each input (the finaliser of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(runs: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
    """Earliest event times, one row of ``REGISTERS`` for each document.

    ``owner`` gives the document of each run. Rows of documents without runs
    stay infinite.
    """
    order = np.lexsort((runs, owner))
    runs, owner = runs[order].view(np.uint64), owner[order]
    first = np.flatnonzero(np.r_[True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])]) if len(runs) else order
    count = np.diff(np.r_[first, len(runs)]).astype(np.float64)
    runs, owner = runs[first], owner[first]
    # One process for counts up to 1, then one each for those in (1, 2], (2, 4], (4, 8] ...
    levels = 1 + np.ceil(np.log2(count)).astype(np.int64)
    which = np.repeat(np.arange(len(runs)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.maximum(low, 1.0)
    seed, owner, count = _mixed(runs[which] + level.astype(np.uint64)), owner[which], count[which]
    time, event = np.zeros(len(which)), np.zeros(1, np.uint64)
    earliest = np.full((documents, REGISTERS), np.inf)
    flat = earliest.reshape(-1)
    while len(seed):
        event += np.uint64(1)
        drawn = _mixed(seed + event * np.uint64(0xD1342543DE82EF95))
        again = _mixed(drawn)
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        seen = low + width * ((again >> np.uint64(32)).astype(np.float64) * 2.0**-32) < count
        place = owner * REGISTERS + (again & np.uint64(0xFFFFFFFF)).astype(np.int64) % REGISTERS
        np.minimum.at(flat, place[seen], time[seen])
        go = time < earliest.max(axis=1)[owner]
        seed, owner, count, low, width, time = (x[go] for x in (seed, owner, count, low, width, time))
    return earliest


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds band keys and two bytes of each register to batches with ``runs``."""
    for batch in batches:
        column = batch.column("runs")
        ends = column.offsets.to_numpy().astype(np.int64)
        values = column.values.to_numpy()
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + TOGETHER, "right")) - 1)
            stop = min(stop, start + 4096, len(batch))
            owner = np.repeat(np.arange(stop - start), np.diff(ends[start:stop + 1]))
            events = _mixed(signatures(values[ends[start]:ends[stop]], owner, stop - start).view(np.uint64))
            keys = np.zeros((stop - start, BANDS), np.uint64)
            for row in range(ROWS):
                keys = _mixed(keys + events[:, row::ROWS])
            short = events.astype(np.uint16)
            part = batch.slice(start, stop - start)
            sizes = np.arange(stop - start + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("digest"), part.column("size"),
                 pa.ListArray.from_arrays(pa.array(sizes), pa.array(keys.view(np.int64).reshape(-1))),
                 pa.array([row.tobytes() for row in short], pa.binary())],
                names=["id", "digest", "size", "bands", "signature"])
            start = stop


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("signature_a", "signature_b"))
            close = (a == b).mean(axis=1) >= AGREEMENT
            yield batch.select(["a", "b"]).filter(pa.array(close))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        close = [_overlap(a.values.to_numpy(), b.values.to_numpy()) >= SIMILARITY
                 for a, b in zip(batch.column("runs_a"), batch.column("runs_b"))]
        yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))


def _overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets."""
    (keys_a, counts_a), (keys_b, counts_b) = (np.unique(x, return_counts=True) for x in (a, b))
    _, in_a, in_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    shared = int(np.minimum(counts_a[in_a], counts_b[in_b]).sum())
    return shared / max(len(a) + len(b) - shared, 1)


def _bounded(rows: DataFrame) -> DataFrame:
    """``rows`` marked for broadcast if there are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def elect(signed: DataFrame) -> DataFrame:
    """(id, hub, other): whom each text meets, from rows of (id, bands).

    In each bucket every member meets the hub, the one that shares most buckets
    with others - an original, rather than its copies - and members elected by
    hash orders that differ between bands. So meetings grow with members, not
    with their square, and texts that share a bucket share a hub.
    """
    rows = signed.select("id", F.posexplode("bands").alias("band", "key"))
    sizes = rows.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = reuse(rows.join(sizes, ["band", "key"]))
    known = shared.groupBy("id").agg(F.sum("size").alias("known"))
    members = reuse(shared.join(known, "id").select("band", "key", "id", "known"))
    order = F.xxhash64("id", F.col("band") % ELECTIONS)
    elected = members.groupBy("band", "key").agg(
        F.max(F.struct("known", "id"))["id"].alias("hub"), F.min(F.struct(order.alias("o"), F.col("id")))["id"].alias("other"))
    return members.join(elected, ["band", "key"]).select("id", "hub", "other").distinct()


def propose_pairs(met: DataFrame) -> DataFrame:
    """Pairs (a, b) to verify, from rows of (id, hub, other)."""
    both = met.select("id", F.explode(F.array("hub", "other")).alias("with"))
    return both.where(F.col("id") != F.col("with")).select(
        F.least("id", "with").alias("a"), F.greatest("id", "with").alias("b")).distinct()


def _across(texts: pa.Table) -> pa.Table:
    """Links between the groups of ``texts``, as many as it takes to tie them."""
    texts = texts.sort_by("id")
    column = texts.column("runs").combine_chunks()
    sizes = column.value_lengths().to_numpy().astype(np.int64)
    ends = np.r_[0, np.cumsum(sizes)]
    owner, runs = np.repeat(np.arange(len(sizes)), sizes), column.flatten().to_numpy()
    runs = runs[np.lexsort((runs, owner))].view(np.uint64)
    # The second use of a run in a text is a token of its own, and so on: sets then overlap as multisets do.
    place = np.arange(len(runs))
    first = np.r_[True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])][:len(runs)]
    use = place - np.maximum.accumulate(np.where(first, place, 0))
    tokens = np.unique(_mixed(runs + _mixed(use.astype(np.uint64))), return_inverse=True)[1]
    groups = texts.column("group").to_numpy()
    tied, links = groups.copy(), []
    mark = np.zeros(len(runs), bool)
    for i in range(len(sizes) - 1):
        fits = (tied[i + 1:] != tied[i]) & (np.minimum(sizes[i + 1:], sizes[i]) >= SIMILARITY * np.maximum(sizes[i + 1:], sizes[i]))
        if not fits.any():
            continue
        own = tokens[ends[i]:ends[i + 1]]
        mark[own] = True
        seen = np.r_[0, np.cumsum(mark[tokens[ends[i + 1]:]])]
        mark[own] = False
        shared = np.diff(seen[ends[i + 1:] - ends[i + 1]])
        for j in i + 1 + np.flatnonzero(fits & (shared / np.maximum(sizes[i + 1:] + sizes[i] - shared, 1) >= SIMILARITY)):
            if tied[i] != tied[j]:
                links.append((i, j))
                tied[tied == tied[j]] = tied[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    ids = texts.column("id").to_numpy()
    return pa.table({"a": ids[a], "b": ids[b], "group_a": groups[a], "group_b": groups[b]})


def links_across(met: DataFrame, groups: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (a, b, group_a, group_b) that tie groups (id, group) to each other.

    The texts that met one hub are compared exactly wherever they lie in
    different groups. Many texts are dealt into parts, and every two parts meet
    in a task of their own.
    """
    members = met.where("id != hub").select("hub", "id").distinct().join(groups, "id", "left").withColumn(
        "group", F.coalesce("group", "id"))
    members = reuse(members)
    split = reuse(members.groupBy("hub").agg(F.count("*").alias("size"), F.min("group").alias("_low"), F.max("group").alias("_high"))
                  .where("_low != _high").select("hub", "size"))
    members = reuse(members.join(_bounded(split), "hub"))
    texts = (rows.join(_bounded(members.select("id").distinct()), "id").dropDuplicates(["id"])
             .select("id", word_runs("text").alias("runs")))
    parts = F.ceil(F.col("size") / PART).cast("int")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    dealt = members.withColumn("parts", parts).withColumn("part", part).withColumn("with", F.explode(others)).select(
        "id", "group", "hub", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("two"))
    return dealt.join(texts, "id").groupBy("hub", "one", "two").applyInArrow(
        _across, "a long, b long, group_a long, group_b long")


def connected(edges: DataFrame) -> DataFrame:
    """(id, group) for every id in ``edges`` (a, b); the group is its least id.

    Alternates two steps that tie every node to the least one it knows, among
    larger and among smaller neighbours, until nothing changes.
    """
    edges = reuse(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))))
        edges = reuse(small.distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            groups = edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
            return groups.union(groups.select(F.col("group").alias("id"), "group").distinct())
        before = state


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``group_id``, ``links``) for every row of ``docs``.

    ``group_id`` is the least key of all documents tied to this one by chains of
    links, and ``links`` counts its verified near copies among the different
    texts met. Equal texts are always one group; nulls count as empty. ``key``
    must be a whole number that is not null; repeated keys give repeated rows.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    prepared = rows.select("id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"), word_runs("text").alias("runs"))
    signed = reuse(prepared.withColumn("size", F.size("runs")).mapInArrow(
        _sign, "id long, digest string, size int, bands array<long>, signature binary"))
    copies = signed.groupBy("digest").agg(F.min("id").alias("first"))
    leaders = reuse(signed.where("size > 0").join(copies, (signed.digest == copies.digest) & (signed.id == copies["first"]),
                                                  "left_semi").dropDuplicates(["id"]))
    met = reuse(elect(leaders))
    pairs = propose_pairs(met)
    signature = leaders.select("id", "signature")
    close = reuse(pairs.join(signature.toDF("a", "signature_a"), "a").join(signature.toDF("b", "signature_b"), "b")
                  .mapInArrow(_similar, "a long, b long"))
    needed = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = reuse(rows.join(_bounded(needed), "id").dropDuplicates(["id"]))
    links = reuse(close.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                  .select("a", "b", word_runs("text_a").alias("runs_a"), word_runs("text_b").alias("runs_b"))
                  .mapInArrow(_verified, "a long, b long"))
    groups = reuse(connected(links))
    across = reuse(links_across(met, groups, rows))
    links = links.union(across.select(F.least("a", "b"), F.greatest("a", "b"))).distinct()
    tied = connected(across.select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))).toDF("group_id", "tied")
    degree = links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").agg(F.count("*").alias("links"))
    named = copies.join(groups.withColumnRenamed("id", "first"), "first", "left").join(degree, "first", "left").select(
        "digest", F.coalesce("group", "first").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links"))
    named = named.join(tied, "group_id", "left").select("digest", F.coalesce("tied", "group_id").alias("group_id"), "links")
    return signed.select(F.col("id").alias(key), "digest").join(named, "digest").drop("digest")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group left, the one with the least key.
    Of rows with the same key and text one stays."""
    groups = reuse(group_copies(docs, key, text))
    copies = reuse(groups.where(F.col(key) != F.col("group_id")).select(key))
    left = docs.join(_bounded(copies), key, "left_anti").select(docs.columns)
    repeated = reuse(groups.groupBy(key).count().where("count > 1").select(key))
    if repeated.isEmpty():
        return left
    return left.join(_bounded(repeated), key, "left_anti").unionByName(
        left.join(_bounded(repeated), key, "left_semi").dropDuplicates([key, text])).select(docs.columns)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_copies(documents(spark, folder))
