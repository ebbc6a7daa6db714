"""Toxicity: a learned lexicon, searched with tolerance for misspelling.

Terms are word beginnings that labelled toxic documents use in many different
contexts and clean ones do not. They stand in a trie; each new word runs
through it together with a Levenshtein automaton, so that words one edit away
from a longer term are found too. Words too short for that are terms as a
whole. Hits inside quotation marks are counted apart
from the others, and a logistic model weighs the counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.expressions import documents
from matchmart.llm.quality_model import held_out, sample_labels

#: Labelled documents that the lexicon and the weights are learned from, at most about this many.
FIT_ROWS = 10_000
#: Letters of a term that stands for all words beginning with it. Shorter words
#: are terms that only match the same word.
TERM_LENGTHS = (4, 12)
#: A term needs this many different contexts in toxic documents, and this
#: share of all its contexts must be in toxic ones. Below the second share it
#: is a doubtful term: ordinary words begin like it, and single uses say little.
MIN_CONTEXTS, MIN_SHARE, SURE_SHARE = 5, 0.6, 0.95
#: Contexts over occurrences; words of fixed phrases keep their context. An
#: occurrence that copies repeat with the words around it counts once.
MIN_VARIETY = 0.2
#: Terms of at least this length may be misspelled by one edit.
TOLERANT_LENGTH = 5
#: Words on either side of a hit in which quotation marks count, and by which
#: copied occurrences are known.
CONTEXT = 4
KNOWN_WORDS = 1_000_000
OPENING, CLOSING = "\"'“„«‘‚‹", "\"'”“»’‘›"
#: What stands between the parts of a compound such as one with a hyphen.
MARKS = re.compile(r"[\W_]+")
COUNTS = ("plain", "misspelled", "doubtful", "quoted")


def learn_terms(labelled: DataFrame) -> dict[str, bool]:
    """Terms from rows of (text, label), and whether each is sure. Their number
    is bounded by that of the rows, as each needs contexts of its own."""
    words = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    used = labelled.select("label", words.alias("words")).select("label", F.explode(F.transform(
        "words", lambda w, i: F.struct(w.alias("word"), F.xxhash64(
            F.get("words", i - 1), F.get("words", i + 1)).alias("context"), F.xxhash64(
                F.slice("words", F.greatest(i - CONTEXT + 1, F.lit(1)), 2 * CONTEXT + 1)).alias("passage")))).alias("use"))
    contexts = (used.groupBy("use.word", "use.context", "use.passage").agg(F.max("label").alias("toxic"))
                .groupBy("word", "context").agg(F.max("toxic").alias("toxic"), F.count("*").alias("uses"))
                .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"),
                                     F.sum("uses").alias("uses")))
    low, high = TERM_LENGTHS
    starts = F.transform(F.sequence(F.least(F.lit(low), F.length("word")), F.least(F.lit(high), F.length("word"))),
                         lambda n: F.substring("word", F.lit(1), n))
    found = (contexts.select(F.explode(starts).alias("term"), "toxic", "all", "uses")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"), F.sum("uses").alias("uses"))
             .where((F.col("toxic") >= MIN_CONTEXTS) & (F.col("toxic") >= MIN_SHARE * F.col("all"))
                    & (F.col("all") >= MIN_VARIETY * F.col("uses")))
             .collect())
    counts = {row["term"]: row["toxic"] for row in found}
    sure = {row["term"]: row["toxic"] >= SURE_SHARE * row["all"] for row in found}
    chosen = {term for term in counts if len(term) < low}
    for term in sorted(counts.keys() - chosen, key=len):
        shorter = term[:-1] if len(term) > low else None
        if shorter in counts and counts[term] < 0.9 * counts[shorter]:
            continue  # one ending of several: the shorter term stands for all
        chosen.discard(shorter)
        if not any(term[:n] in chosen for n in range(low, len(term))):
            chosen.add(term)
    return {term: sure[term] for term in sorted(chosen)}


class Lexicon(dict):
    """For each word 0 (no term), 1 (a sure term), 2 (a misspelled one) or 3 (a doubtful one)."""

    def __init__(self, terms: dict[str, bool], tolerant: set[str]):
        super().__init__()
        self.trie: dict = {}
        self.whole = {t: 1 if sure else 3 for t, sure in terms.items() if len(t) < TERM_LENGTHS[0]}
        for term in terms.keys() - self.whole.keys():
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = (1 if terms[term] else 3, term in tolerant)
        self.heads = {t[:2] for t in terms if t not in self.whole}
        self.middles = {t[2:4] for t in tolerant}

    def __reduce__(self):
        return _restored, (self.trie, self.whole, self.heads, self.middles)

    def __missing__(self, raw: str) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        word = raw.strip(".,;:!?()[]{}*#$%&|<>/\\" + OPENING + CLOSING)
        parts = [word] if word.isalnum() else [word, *MARKS.split(word)]
        self[raw] = found = min(filter(None, map(self.kind, parts)), default=0)
        return found

    def kind(self, word: str) -> int:
        if word in self.whole:
            return self.whole[word]
        # One edit leaves either the first two letters or the next two whole.
        middles = self.middles
        near = (word[:2] in self.heads or word[1:3] in middles or word[2:4] in middles or word[3:5] in middles)
        return self.search(word) if near else 0

    def search(self, word: str) -> int:
        """Run ``word`` through trie and automaton together. A state is a trie
        node with the edits so far; a term ends the search wherever the word
        goes on."""
        exact, edited = self.trie, []
        best = 0
        for letter in word:
            following = [child for node in edited if (child := node.get(letter)) is not None]
            if exact is not None:
                following.append(exact)  # a letter too many
                for other, child in exact.items():
                    if other:
                        following.append(child)  # another letter
                        if letter in child:
                            following.append(child[letter])  # a letter missing
                exact = exact.get(letter)
                if exact is not None and "" in exact:
                    return exact[""][0]
            edited = following
            if any(node.get("", (0, False))[1] for node in edited):
                best = 2
            if exact is None and not edited:
                break
        return best


def _restored(trie: dict, whole: dict[str, int], heads: set[str], middles: set[str]) -> Lexicon:
    lexicon = Lexicon({}, set())
    lexicon.trie, lexicon.whole, lexicon.heads, lexicon.middles = trie, whole, heads, middles
    return lexicon


def count_hits(docs: DataFrame, terms: dict[str, bool], tolerant: set[str], text: str = "text") -> DataFrame:
    """``docs`` with ``hits``: counts of plain, misspelled and quoted hits.
    Null and empty texts have none; a column ``hits`` is replaced."""
    docs = docs.withColumn("hits", F.lit(None).cast("struct<" + ",".join(f"{c}:double" for c in COUNTS) + ">"))
    lexicon = docs.sparkSession.sparkContext.broadcast(Lexicon(terms, tolerant))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = lexicon.value.__getitem__
        for batch in batches:
            place, rows = batch.schema.get_field_index("hits"), []
            for body in batch.column(text):
                words = (body.as_py() or "").lower().split()
                kinds = list(map(look, words))
                row = dict.fromkeys(COUNTS, 0.0)
                if any(kinds):
                    for i, kind in enumerate(kinds):
                        if kind:
                            row["quoted" if _quoted(words, i) else COUNTS[kind - 1]] += 1
                rows.append(row)
            yield batch.set_column(place, batch.schema.field(place), pa.array(rows, batch.schema.field(place).type))

    return docs.mapInArrow(count, docs.schema)


def _quoted(words: list[str], i: int) -> bool:
    """Whether a quotation opens shortly before word ``i`` and closes after it."""
    before, after = words[max(0, i - CONTEXT):i + 1], words[i:i + CONTEXT + 1]
    return (any(w[0] in OPENING for w in before) and any(w.rstrip(".,;:!?")[-1:] in CLOSING and w.rstrip(".,;:!?")
                                                        for w in after))


def _inputs() -> list[Column]:
    return [F.log1p(F.col(f"hits.{c}")).alias(c) for c in COUNTS]


def fit_toxicity(labelled: DataFrame) -> dict:
    """Terms, tolerance and weights from rows of (text, label: 1 toxic, 0 not)."""
    labelled = labelled.select("text", F.col("label").cast("int")).persist()
    try:
        terms = learn_terms(labelled)
        tolerant = {t for t, sure in terms.items() if sure and len(t) >= TOLERANT_LENGTH}
        tolerant -= _often_harmless(labelled, terms, tolerant)
        rows = VectorAssembler(inputCols=list(COUNTS), outputCol="features").transform(
            count_hits(labelled, terms, tolerant).select(F.col("label").cast("double"), *_inputs()))
        rate = labelled.agg(F.avg("label")).first()[0] or 0.0
        if not terms:
            return {"terms": {}, "tolerant": set(), "bias": _logit(rate), "weights": [0.0] * len(COUNTS)}
        model = LogisticRegression(labelCol="label", regParam=1e-3, standardization=False).fit(rows)
        plain, misspelled, doubtful, quoted = model.coefficients.toArray().tolist()
        # Labels may hold few misspelled terms or none; these count as much as plain ones then.
        return {"terms": terms, "tolerant": tolerant, "bias": float(model.intercept),
                "weights": [plain, misspelled or plain, doubtful, quoted]}
    finally:
        labelled.unpersist()


def _often_harmless(labelled: DataFrame, terms: dict[str, bool], tolerant: set[str]) -> set[str]:
    """Terms that ordinary words of clean documents resemble."""
    words = (labelled.where("label = 0").select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")))
                                                .alias("word")).distinct())
    lexicon = labelled.sparkSession.sparkContext.broadcast([(t, Lexicon({t: True}, {t})) for t in sorted(tolerant)])

    def resembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[str] = set()
        for batch in batches:
            for word in batch.column("word").to_pylist():
                found |= {t for t, one in lexicon.value if t not in found and word and one[word] == 2}
        yield pa.RecordBatch.from_pydict({"term": pa.array(sorted(found), pa.string())})

    return {row["term"] for row in words.mapInArrow(resembled, "term string").distinct().collect()}


def _logit(rate: float) -> float:
    rate = min(max(rate, 0.001), 0.999)
    return math.log(rate / (1 - rate))


def score_toxicity(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a document is toxic."""
    margin = sum((w * c for w, c in zip(model["weights"], _inputs())), F.lit(model["bias"]))
    return (count_hits(docs, model["terms"], model["tolerant"], text)
            .withColumn("score", 1 / (1 + F.exp(-margin))).drop("hits"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels outside
    the held-out fifth."""
    docs = documents(spark, folder).select("doc_id", "text")
    chosen = sample_labels(spark.read.parquet(f"{folder}/labels.parquet"), "toxic", ~held_out(5, 0), FIT_ROWS)
    model = fit_toxicity(docs.join(F.broadcast(chosen), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
