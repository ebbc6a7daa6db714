"""Benchmark decontamination with a suffix automaton of the test items.

All test items, as sequences of words, go into one generalised suffix
automaton. Documents stream through it word by word; at each word the
automaton knows the longest run of words ending there that some item holds.
Runs of ``WINDOW`` words or more, and whole items that are shorter, are hits.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.llm.expressions import documents
from matchmart.session import reuse

WINDOW = 13
#: A document is contaminated when hits cover this share of its words.
COVERAGE = 1 / 20
#: Words of test items in one automaton. Larger benchmarks take several
#: passes, so what is broadcast never grows beyond this.
AUTOMATON_WORDS = 200_000

#: Letters and digits stay, A-Z becomes a-z, all other ASCII separates words.
#: Bytes above 0x7F only occur in non-ASCII characters, which are word parts.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))

FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                      T.StructField("items", T.ArrayType(T.StringType())),
                      T.StructField("hits", T.ArrayType(T.StructType([
                          T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text: runs of letters, digits and non-ASCII."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton over the items' words."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = []
        for _, item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
            ends.append(state)
        #: States that decide a hit, with the items behind them.
        self.whole: dict[int, set[str]] = {}
        self.windows: dict[int, set[str]] = {}
        for (name, item), end in zip(items, ends):
            if 0 < len(item) < window:
                self.whole.setdefault(end, set()).add(name)
        for name, item in items:
            state = 0
            for i, word in enumerate(item):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.windows.setdefault(self._window_state(state), set()).add(name)
        #: For each state, the longest whole short item that ends there.
        self.short = self._nearest(self.whole)

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[new] = (known if self.length[known] == self.length[at] + 1
                              else self._split(at, word, known))
        return new

    def _split(self, at: int, word: bytes, known: int) -> int:
        """Part ``known``'s shorter runs, which also end elsewhere, from it."""
        part = self._add(dict(self.next[known]), self.length[at] + 1, self.link[known])
        self.link[known] = part
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = part
            at = self.link[at]
        return part

    def _add(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _nearest(self, marked: dict[int, set[str]]) -> list[int]:
        nearest = [-1] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            nearest[state] = state if state in marked else nearest[self.link[state]]
        return nearest

    def scan(self, document: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged hit spans in words, and the items that occur."""
        following, link, length, short = self.next, self.link, self.length, self.short
        start, window = self.next[0], self.window
        hits: list[tuple[int, int]] = []
        names: set[str] = set()
        state = run = 0
        for i, word in enumerate(document):
            step = following[state].get(word)
            if step is None:
                while state > 0 and word not in following[state]:
                    state = link[state]
                    run = length[state]
                step = following[state].get(word) if state > 0 else start.get(word)
                if step is None:
                    state = run = 0
                    continue
            state = step
            run += 1
            if run >= window:
                names |= self.windows[self._window_state(state)]
                _cover(hits, i + 1 - window, i + 1)
            # A state's longest run may exceed the current one; its own item then is not complete.
            whole = short[state]
            if whole == state and run < length[state]:
                whole = short[link[state]]
            if whole > 0:
                _cover(hits, i + 1 - length[whole], i + 1)
                while whole > 0:
                    names |= self.whole[whole]
                    whole = short[link[whole]]
        return hits, names


def _cover(hits: list[tuple[int, int]], start: int, end: int) -> None:
    while hits and start <= hits[-1][1]:
        before = hits.pop()
        start, end = min(start, before[0]), max(end, before[1])
    hits.append((start, end))


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text",
               automaton_words: int = AUTOMATON_WORDS, cut: bool = False) -> DataFrame:
    """``docs`` with a struct ``found``: number of words, words hit, the ids of
    occurring items and the hit spans (in words, end exclusive).

    ``benchmark`` has ``item_id`` and ``text``. Items without a word are
    ignored, rows of the same id count as one item, a null id as the item
    ``null``. Null and empty texts have no words. A column ``found`` is replaced.
    With ``cut``, the hit spans are cut out of the texts.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"),
                             F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / 4 / automaton_words))
    docs = docs.withColumn("found", F.lit(None).cast(FOUND))
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).collect()
        automaton = docs.sparkSession.sparkContext.broadcast(
            ItemAutomaton([(row["item_id"], words(row["text"])) for row in part]))
        docs = docs.mapInArrow(_scanner(automaton, text, cut and turn + 1 == passes), docs.schema)
        if turn + 1 < passes:
            docs = reuse(docs)
    return docs


def _scanner(automaton, text: str, cut: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, at = batch.schema.get_field_index("found"), batch.schema.get_field_index(text)
            rows, kept = [], []
            for body, before in zip(batch.column(text), batch.column(place)):
                body = body.as_py()
                document = words(body)
                hits, names = automaton.value.scan(document)
                before = before.as_py()
                if before:
                    names |= set(before["items"])
                    spans = sorted([*hits, *((s["start"], s["end"]) for s in before["hits"])])
                    hits = []
                    for span in spans:
                        _cover(hits, *span)
                rows.append({"n_words": len(document), "n_hit": sum(b - a for a, b in hits),
                             "items": sorted(names), "hits": [{"start": a, "end": b} for a, b in hits]})
                if cut:
                    kept.append(_without(body, hits))
            if cut:
                batch = batch.set_column(at, batch.schema.field(at), pa.array(kept, batch.schema.field(at).type))
            yield batch.set_column(place, batch.schema.field(place),
                                   pa.array(rows, batch.schema.field(place).type))
    return scan


def is_contaminated(found: str = "found") -> Column:
    """Whether hits cover at least ``COVERAGE`` of the words."""
    return (F.col(f"{found}.n_hit") > 0) & (F.col(f"{found}.n_hit") >= COVERAGE * F.col(f"{found}.n_words"))


def remove_items(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without benchmark content: documents over the coverage limit
    go, and in the others each passage over the length limit is cut out.
    Documents without hits, null and empty texts included, stay as they are."""
    return find_items(docs, benchmark, text, cut=True).where(~is_contaminated()).drop("found")


def _without(text: str | None, hits: list[tuple[int, int]]) -> str | None:
    """``text`` without the words inside ``hits`` and the marks between them."""
    if not hits:
        return text
    body = text.encode("utf-8", "replace")
    places = [m.span() for m in re.finditer(rb"[^ ]+", body.translate(_WORD_BYTES))]
    kept, at = [], 0
    for start, end in hits:
        kept.append(body[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, body[at:]]).decode()


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words, hits and occurring benchmark items of every document."""
    found = find_items(documents(spark, folder).select("doc_id", "text"),
                       spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))
