"""Personal data in text: candidate spans judged by boosted trees.

Patterns propose spans. Those of a known format that pass its own test
(address ranges, check digits, digit counts) are personal data. The others -
near misses, bare phone numbers, keys and passwords - are scored by gradient
boosted trees on their format and context, and those above a threshold that is
calibrated on held-out candidates are added. The trees are applied as a plain
expression, so texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.expressions import documents, let, running_totals
from matchmart.session import reuse

#: Known formats, in report order. The guards before each pattern keep the
#: leftmost match the same and the search linear in long runs.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a format to be worth a search.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Further candidates by kind: phone and card numbers that stand inside a longer
#: run of digits and marks, and long codes that mix letters and digits.
GENERATORS = {
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{13,19}(?![0-9])",
    "secret": r"(?:(?<![A-Za-z0-9_/+.@-])|\G)(?=[A-Za-z_/+-]{0,64}[0-9])(?=[0-9_/+-]{0,64}[A-Za-z])"
              r"[A-Za-z0-9_/+-]{12,}+(?![@.][A-Za-z0-9])",
}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
#: What the trees see. The evidence behind the training labels (a format's own
#: test, cue words, key prefixes) is left out, so they have to learn the rest.
FEATURES = ("length", "digits", "upper", "lower", "marks", "groups", "changes", "assigned", "quoted")
#: Words that often introduce personal data or a secret.
CUES = r"(?i)(?:mail|tel|phone|call|fax|card|iban|address|token|password|passwd|secret|key|login)\W{0,4}$"
TREES = 12
PRECISION = 0.98


def spans(body: Column, kind: str, pattern: str, needed: str = "") -> Column:
    """Array of non-overlapping matches from the left, each with its kind,
    start and end in code points, text, and what stands right before it."""
    def located(hits: Column) -> Column:
        return let(F.split(body, pattern, -1), lambda between: let(
            running_totals(F.transform(hits, lambda hit, i: (
                F.length(F.get(between, i)) + F.length(hit)).cast("long"))),
            lambda starts: F.transform(hits, lambda hit, i: let(
                F.get(starts, i) + F.length(F.get(between, i)), lambda start: F.struct(
                    F.lit(kind).alias("kind"), start.alias("start"),
                    (start + F.length(hit)).alias("end"), hit.alias("value"),
                    F.right(F.get(between, i), F.lit(16)).alias("before"))))))

    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>")
    found = let(F.regexp_extract_all(body, F.lit(pattern), F.lit(0)),
                lambda hits: F.when(F.size(hits) == 0, empty).otherwise(located(hits)))
    worth = F.contains(body, F.lit(needed)) if needed else body.rlike("[0-9]")
    return F.when(worth, found).otherwise(empty)


def is_valid(span: Column) -> Column:
    """The known formats' own tests; false for the other candidates."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (F.when(span["kind"] == "email", F.lit(True))
            .when(span["kind"] == "ip", span["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
            .when(span["kind"] == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15))
            .otherwise(F.lit(False)))


def propose(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``known`` (valid spans of the known formats) and
    ``candidates`` (all other proposals, which may overlap)."""
    body = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*(spans(body, k, p, NEEDED[k]) for k, p in FORMATS.items()))
    other = F.concat(*(spans(body, k, p) for k, p in GENERATORS.items()))
    return (docs.withColumns({"_known": known, "_other": other})
            .withColumn("known", F.filter("_known", is_valid))
            .withColumn("candidates", F.array_except(F.concat("_known", "_other"), "known"))
            .drop("_known", "_other"))


def features(span: Column) -> dict[str, Column]:
    """Format and context of one candidate, by the names in ``FEATURES``."""
    def count(pattern: str) -> Column:
        return F.regexp_count(span["value"], F.lit(pattern)).cast("double")

    values = (F.length(span["value"]).cast("double"), count("[0-9]"), count("[A-Z]"), count("[a-z]"),
              count("[^A-Za-z0-9]"), count("[0-9]+"),
              count("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
              (span["before"].rlike(r"[=:]\s*[\"']?$") | span["value"].contains("=")).cast("double"),
              span["before"].rlike("[\"']$").cast("double"))
    return dict(zip(FEATURES, values))


def looks_personal(span: Column) -> Column:
    """Training label: valid in a known format, or a code that its text
    introduces as a secret or that has a published key prefix."""
    return is_valid(span) | ((span["kind"] == "secret") & (
        span["before"].rlike(CUES) | span["value"].rlike("^(?:AKIA|ghp_|xox[bp]-)")))


def fit_selector(docs: DataFrame, text: str = "text") -> Callable[[Column], Column]:
    """A function of a candidate span that tells whether to add it.

    Boosted trees are fitted on the candidates of all documents. Candidates that
    look the same to the trees become one row that weighs as much as all of them.
    A quarter of the candidates are held out. Each kind has a threshold of its own:
    it lies below the lowest score down to which ``PRECISION`` of these are personal
    data, midway to the next one, as few candidates leave wide gaps. A kind with none
    held out, or with nothing to learn from, adds no span.
    """
    candidates = propose(docs.select(text), text).select(F.explode(F.concat("known", "candidates")).alias("span"))
    rows = candidates.select(
        looks_personal(F.col("span")).cast("double").alias("label"),
        (F.pmod(F.xxhash64("span.value"), F.lit(4)) == 0).alias("held_out"), "span.kind",
        *(value.alias(name) for name, value in features(F.col("span")).items()))
    rows = reuse(rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("alike")))
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    fitted = inputs.where(~F.col("held_out"))
    if fitted.select("label").distinct().count() < 2:
        return lambda span: F.lit(False)
    model = GBTClassifier(maxIter=TREES, maxDepth=3, stepSize=0.3, seed=7, weightCol="alike").fit(fitted)

    score = tree_score(model)
    graded = (inputs.where("held_out")
              .groupBy("kind", F.round(score(F.array(*FEATURES)), 2).alias("score"))
              .agg(F.sum(F.col("label") * F.col("alike")).alias("right"), F.sum("alike").alias("all"))
              .orderBy(F.desc("score")).collect())
    limits = {kind: _threshold([row for row in graded if row["kind"] == kind]) for kind in {*FORMATS, *GENERATORS}}

    def select(span: Column) -> Column:
        limit = F.lit(1.0)
        for kind, own in sorted(limits.items()):
            limit = F.when(span["kind"] == kind, own).otherwise(limit)
        return let(F.array(*features(span).values()), score) >= limit

    return select


def _threshold(graded: list) -> float:
    """The threshold for one kind, from at most 101 rounded scores in falling order."""
    threshold, right, seen = 1.0, 0.0, 0
    for row, following in zip(graded, [row["score"] for row in graded[1:]] + [0.0]):
        right, seen = right + row["right"], seen + row["all"]
        if right >= PRECISION * seen:
            threshold = max(0.5, (row["score"] + following) / 2)
    return threshold


def tree_score(model: GBTClassificationModel) -> Callable[[Column], Column]:
    """The boosted trees' probability as an expression over a feature array."""
    def branch(node, values: Column) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(F.get(values, F.lit(split.featureIndex())) <= float(split.threshold()),
                      branch(node.leftChild(), values)).otherwise(branch(node.rightChild(), values))

    roots = [(float(w), tree._java_obj.rootNode()) for tree, w in zip(model.trees, model.treeWeights)]
    return lambda values: 1 / (1 + F.exp(-2 * sum(
        (w * branch(root, values) for w, root in roots), F.lit(0.0))))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``known`` and ``added`` spans of personal data.

    Null and empty texts have none. An empty table gives an empty result, and
    columns named ``known`` or ``added`` are replaced.
    """
    select = fit_selector(docs, text)
    return propose(docs, text).withColumn("added", F.filter("candidates", select)).drop("candidates")


#: Code points in one piece of a text that is being cut at its spans.
PIECE = 4096


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind in
    brackets, such as ``[email]``; overlapping spans become one. A null text
    stays null, and all other columns stay as they are."""
    select = fit_selector(docs, text)
    proposed = propose(docs.select(F.struct("*").alias("row"), F.col(text).alias("body")), "body")
    chosen = F.concat("known", F.filter("candidates", select))
    return (proposed.select("row", "body", _merged(chosen).alias("spans"))
            .select("row.*", F.when(F.size("spans") > 0, _replaced(F.col("body"), F.col("spans")))
                    .otherwise(F.col("body")).alias("_redacted"))
            .withColumn(text, F.col("_redacted")).drop("_redacted"))


def _merged(spans: Column) -> Column:
    """Spans in text order, each group of overlapping ones as one span."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        return F.when(F.size(done) == 0, F.array(span)).when(
            span["start"] >= last["end"], F.array_append(done, span)).otherwise(F.array_append(
                F.slice(done, 1, F.size(done) - 1),
                F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"),
                         last["kind"].alias("kind"))))

    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(ordered, F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>"), add)


def _replaced(body: Column, spans: Column) -> Column:
    """``body`` with separate, ordered spans replaced. The text is first cut
    into pieces, so that reaching a span never means counting from the start."""
    def between(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / PIECE).cast("int")
        held = F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), (start % PIECE + 1).cast("int"), (end - start).cast("int"))

    def rebuilt(pieces: Column) -> Column:
        parts = F.transform(spans, lambda s, i: F.concat(
            between(pieces, F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)), s["start"]),
            F.lit("["), s["kind"], F.lit("]")))
        return F.concat(F.array_join(parts, ""), between(
            pieces, F.element_at(spans, -1)["end"], F.length(body).cast("long")))

    return let(F.regexp_extract_all(body, F.lit("(?s).{1,%d}" % PIECE), F.lit(0)), rebuilt)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal spans of every document, and
    whether it has any."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    counts = (_count(F.col("known"), kind).alias(f"n_{kind}") for kind in FORMATS)
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.concat("known", "added")).alias("spans"),
                        (F.size("known") + F.size("added") > 0).alias("has_personal_data"))
