"""Quality rules with verdicts on hosts.

Each document is measured by simple rules on its words, symbols and lines.
Failures are counted by host, each host's failure rate is shrunk towards the
rate of all hosts, and a host whose shrunk rate lies far above that of usual
hosts takes all its documents down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.expressions import documents, let
from matchmart.session import reuse

SPACE = r"[\x20\x09-\x0D]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")

#: Limits of the rules: see ``rule_failures``.
MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_SYMBOLS = 0.1
MAX_DUPLICATE_LINES = 0.5
WORD_LENGTH = (2.0, 15.0)
#: A host is rejected when its failure rate lies above that of the median host
#: by this many standard deviations of usual hosts, and by this much at least.
DEVIATIONS, LEAST_EXCESS = 3.0, 0.2
#: Standard deviations in a median absolute deviation, for a normal spread.
NORMAL = 1.4826
#: Bytes of host rates that are broadcast; more are joined by a shuffle.
BROADCAST_BYTES = 32 << 20
#: Bounds of the prior's weight, in documents.
PRIOR_WEIGHT = (2.0, 1000.0)


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts named in ``MEASURES``, over whole texts.

    A word is a run without white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words inside any
    run of three words that the text holds twice or more. Null and empty texts
    have zero of everything. Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    line_counts = let(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    return (docs.drop(*MEASURES)
            .withColumns({"_words": counts, "_lines": line_counts,
                          "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long")})
            .withColumns({c: F.col(f"_words.{c}") for c in ("n_words", "word_chars", "n_repeat_words")}
                         | {c: F.col(f"_lines.{c}") for c in ("n_lines", "n_dup_lines")})
            .drop("_words", "_lines"))


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word runs that occur at least twice.

    Runs are sorted by their hash, so equal ones stand side by side; their
    positions, back in text order, then add up to the words they cover.
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                       lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        starts = let(ordered, lambda run: F.sort_array(F.transform(
            F.filter(run, lambda x, i: (x.h == F.get(run, i - 1).h).eqNullSafe(True)
                     | (x.h == F.get(run, i + 1).h).eqNullSafe(True)),
            lambda x: x["at"])))
        zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(starts, zero, lambda a, at: F.struct(
            (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")))["n"]

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
            .otherwise(covered(h))))


def too_short_or_repetitive() -> Column:
    """Fewer than ``MIN_WORDS`` words, or over half of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def rule_failed() -> Column:
    """Whether any rule fails: the two above, many symbols a word, many
    repeated lines, or words of an unlikely mean length."""
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return (too_short_or_repetitive()
            | (F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))
            | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
            | ~length.between(*WORD_LENGTH))


def host_rates(judged: DataFrame, host: str, failed: str = "rule_failed") -> DataFrame:
    """One row per host: documents, failures, the shrunk failure rate and
    whether the host is rejected.

    The beta prior is fitted to the hosts by the method of moments: its mean
    is the failure rate of all documents, its weight grows as hosts agree. The
    limit follows from the median host and the median distance to it, which a
    few bad hosts do not move. A host is rejected only if both its shrunk and
    its own rate are above the limit, so others' failures never condemn it.
    Only one row of moments and one distance come to the driver.
    """
    hosts = reuse(judged.where(F.col(host).isNotNull()).groupBy(host)
             .agg(F.count("*").alias("host_documents"),
                  F.sum(F.col(failed).cast("long")).alias("host_failures")))
    rate = F.col("host_failures") / F.col("host_documents")
    moments = hosts.agg((F.sum("host_failures") / F.sum("host_documents")).alias("mean"),
                        F.var_pop(rate).alias("spread"),
                        F.avg(1 / F.col("host_documents")).alias("noise"),
                        F.percentile_approx(rate, F.lit(0.5)).alias("median"),
                        F.sum(F.octet_length(F.col(host).cast("string")) + 64).alias("bytes")).first()
    median = moments["median"] or 0.0
    distance = hosts.agg(F.percentile_approx(F.abs(rate - median), F.lit(0.5))).first()[0] or 0.0
    limit = median + max(LEAST_EXCESS, DEVIATIONS * NORMAL * distance)
    mean = moments["mean"] or 0.0
    own = mean * (1 - mean)
    between = (moments["spread"] or 0.0) - own * (moments["noise"] or 0.0)
    low, high = PRIOR_WEIGHT
    weight = min(high, max(low, own / between - 1)) if between > 0 else high
    rates = hosts.withColumn(
        "host_rate", (F.col("host_failures") + mean * weight) / (F.col("host_documents") + weight))
    rates = rates.withColumn("host_rejected", F.least("host_rate", rate) > limit)
    return F.broadcast(rates) if (moments["bytes"] or 0) <= BROADCAST_BYTES else rates


def apply_host_rules(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` without its text, with measures, rule results and ``kept``.

    A document is kept if it fails no rule and its host is not rejected. Documents with a null host are judged by the
    rules alone; an empty table gives an empty result. The measures are stored
    once, so texts are read once for both the host counts and the result.
    """
    measured = reuse(
        measure_text(docs, text).drop(text, "host_documents", "host_failures", "host_rate", "host_rejected")
        .withColumns({"base_failed": too_short_or_repetitive(), "rule_failed": rule_failed()}))
    rates = host_rates(measured, host)
    return (measured.join(rates, host, "left")
            .withColumn("kept", ~F.col("rule_failed") & ~F.coalesce("host_rejected", F.lit(False))))


def host_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return (apply_host_rules(documents(spark, folder))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "rule_failed", "host_rate"))
