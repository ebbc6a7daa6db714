"""Byte-pair encoding and decoding, by proposal and check.

For each word the longest known token at every place is proposed first. A
proposal is the true encoding exactly if no two neighbours could have merged
across their border earlier than inside, so all neighbours of all new words
are checked together on arrays. Only words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart.llm.expressions import documents

#: How byte-level tokenizers part text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose encoding a worker remembers before it starts afresh.
KNOWN_WORDS = 500_000
#: Code points of text that are handled together.
TOGETHER = 2_000_000
#: Bytes up to which the best pair of a word is found by looking at all.
SHORT_WORD = 200
NONE = 1 << 62
NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files:
    printable Latin-1 bytes stand for themselves, the others follow U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Encoder and decoder for one tokenizer file (the JSON of a byte-level
    BPE tokenizer in which every merge makes a token of its own)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        size = 1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])])
        self.pieces = [b""] * size
        for token, i in vocab.items():
            self.pieces[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, i in self.special.items():
            self.pieces[i] = content.encode()
        self.size = size
        self.rank = np.full(size, -1, np.int64)
        self.left = np.arange(size)
        self.right = np.arange(size)
        #: For each pair that merges, its rank times ``size`` plus the token it makes.
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            a, b, made = vocab[a], vocab[b], vocab[a + b]
            if self.rank[made] >= 0:
                raise ValueError("two merges make the same token")
            self.rank[made], self.left[made], self.right[made] = rank, a, b
            self.merges[a, b] = rank * size + made
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        made = np.argsort(self.rank)[np.sum(self.rank < 0):]
        inner = self._compatible(self.left[made], self.right[made], self.rank[made])
        #: Tokens that are the encoding of their own text.
        self.sound = np.ones(size, bool)
        for token, fits in zip(made.tolist(), inner.tolist()):
            self.sound[token] = fits and self.sound[self.left[token]] and self.sound[self.right[token]]
        self.bytes_ids = [0] * 256
        starts: dict[bytes, int] = {}
        for i in vocab.values():
            piece = self.pieces[i]
            if len(piece) == 1:
                self.bytes_ids[piece[0]] = i
            for end in range(1, len(piece)):
                starts.setdefault(piece[:end], -1)
            starts[piece] = i
        #: Every start of a token, with the token's id where it is one itself.
        self.starts = starts
        #: Encodings met so far, as the bytes of 32-bit ids.
        self.known: dict[str, bytes] = {}
        self.find_words = regex.compile(WORDS).findall
        self.find_special = (regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
                             if self.special else lambda text: [text])

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER) if len(at) else at

    def _compatible(self, a: np.ndarray, b: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when their joint text is
        encoded. With ``own``, the ranks of merges of ``a`` with ``b``, whether
        that merge is the first across their border.

        Merges are undone from the latest back. A pair across the border that
        ranks before the merge just undone would have come first; of equal
        merges the one further left comes first.
        """
        result = np.ones(len(a), bool)
        open_, limit = np.arange(len(a)), np.full(len(a), NEVER) if own is None else own
        while len(open_):
            apart = self._pair_rank(a, b) >= limit
            result[open_[~apart]] = False
            go = apart & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            open_, a, b = open_[go], a[go], b[go]
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_left = rank_a > rank_b
            limit = np.where(undo_left, rank_a, rank_b + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return result

    def _propose(self, word: bytes) -> list[int]:
        starts, ids, at, size = self.starts, [], 0, len(word)
        while at < size:
            end, best, stop = at + 1, -1, at + 1
            while end <= size:
                token = starts.get(word[at:end])
                if token is None:
                    break
                if token >= 0:
                    best, stop = token, end
                end += 1
            ids.append(best)
            at = stop
        return ids

    def _merge(self, word: bytes) -> list[int]:
        """The encoding by the definition: the best-ranked pair merges first,
        the leftmost of equals."""
        if len(word) > SHORT_WORD:
            return self._merge_long(word)
        ids, find, none = [self.bytes_ids[b] for b in word], self.merges.get, NONE
        ranks = [find(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != none:
            i = ranks.index(best)
            ids[i:i + 2] = [best % self.size]
            del ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = find((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, word: bytes) -> list[int]:
        """The same with the pairs in a heap, for words of any length."""
        ids: list[int] = [self.bytes_ids[b] for b in word]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        merges, end = self.merges, len(ids)
        heap = [(merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= end or ids[j] != b:
                continue
            ids[i], ids[j] = merges[a, b] % self.size, -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < end and (pair := (ids[x], ids[y])) in merges:
                    heapq.heappush(heap, (merges[pair], x, *pair))
        return [i for i in ids if i >= 0]

    def learn(self, words: Iterable[str]) -> None:
        """Encode ``words`` and remember them."""
        words = list(words)
        raw = [w.encode("utf-8", "replace") for w in words]
        proposed = [self._propose(w) for w in raw]
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        ids = np.fromiter(chain.from_iterable(proposed), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        failed = np.zeros(len(words), bool)
        failed[owner[~self.sound[ids]]] = True
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(ids[inside] * self.size + ids[inside + 1], return_inverse=True)
        failed[owner[inside[~self._compatible(pairs // self.size, pairs % self.size)[which]]]] = True
        flat, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(sizes)).tolist()
        self.known.update(zip(words, map(flat.__getitem__, map(slice, [0, *ends], ends))))
        for i in np.flatnonzero(failed).tolist():
            self.known[words[i]] = array("i", self._merge(raw[i])).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. Special tokens in a text are found first."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if not self.known:
            self.known.update({content: array("i", [i]).tobytes() for content, i in self.special.items()})
        words = [list(chain.from_iterable([p] if p in self.special else self.find_words(p)
                                          for p in self.find_special(text))) for text in texts]
        every, known = list(chain.from_iterable(words)), self.known
        found = list(map(known.get, every))
        self.learn({word for word, ids in zip(every, found) if ids is None})
        found = iter([known[word] if ids is None else ids for word, ids in zip(every, found)])
        return [np.frombuffer(b"".join(islice(found, len(own))), np.int32) for own in words]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def _codec(spark: SparkSession, tokenizer_file: str):
    """The tokenizer file, read once and sent to the workers. Its size does
    not depend on the data."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(BytePairs(file.read()))


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids of whole texts. Null and empty texts
    have no tokens; a column ``ids`` is replaced.

    With ``decoded``, the text of the ids comes along in a column of that name, from
    the same step, so that a task needs one worker and one tokenizer.
    """
    docs = docs.withColumn("ids", F.lit(None).cast(T.ArrayType(T.IntegerType())))
    if decoded:
        docs = docs.withColumn("decoded", F.lit(None).cast("string"))
    codec = _codec(docs.sparkSession, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, found, group, held = batch.schema.get_field_index("ids"), [], [], 0
            for body in batch.column(text):
                group.append(body.as_py() or "")
                held += len(group[-1])
                if held > TOGETHER:
                    found += codec.value.encode(group)
                    group, held = [], 0
            found += codec.value.encode(group)
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
            if decoded:
                at = batch.schema.get_field_index("decoded")
                texts = pa.array((codec.value.decode(own.tolist()) for own in found), batch.schema.field(at).type)
                batch = batch.set_column(at, batch.schema.field(at), texts)
            yield batch.set_column(place, batch.schema.field(place), ids.cast(batch.schema.field(place).type))
        codec.value.known.clear()  # idle workers keep what they hold

    return docs.mapInArrow(encode, docs.schema)


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of the token ids. Null ids give an
    empty text; a column ``decoded`` is replaced."""
    docs = docs.withColumn("decoded", F.lit(None).cast("string"))
    codec = _codec(docs.sparkSession, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("decoded")
            texts = [codec.value.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in batch.column(ids)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(decode, docs.schema)


def byte_pairs_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of the tokens of every document, and of their text."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(documents(spark, folder).select("doc_id", "text"), tokenizer_file, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
