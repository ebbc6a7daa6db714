"""Chat formatting: conversations as training text with a loss mask.

A conversation becomes one text in which markers set off each run of turns of
one role. Adjacent turns of the same role share a run and stay apart by their
own marker, so the turns can be read back exactly. Marker-like strings inside
turns are escaped reversibly. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, NEXT, END = "<|start|>", "<|says|>", "<|next|>", "<|end|>"
#: Strings that tokenizers or chat templates treat as control: ``<|`` opens
#: the markers above and many others; sentence and instruction marks follow.
CONTROL = r"(?:(?<=<)(?=\\*(?:\||/?s>))|(?<=\[)(?=\\*/?INST\]))"
#: The same strings with one escaping backslash or more.
ESCAPED = r"(?:(?<=<)\\(?=\\*(?:\||/?s>))|(?<=\[)\\(?=\\*/?INST\]))"


def escape(text: Column) -> Column:
    """``text`` with a backslash after the first character of each control
    string, so that none is left; strings already escaped get one more."""
    return F.regexp_replace(text, CONTROL, r"\\")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.regexp_replace(text, ESCAPED, "")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows of (conv_id, turn, role, text).

    ``segments`` holds the training text in order, cut where the loss mask
    changes: each turn's text of role ``learn`` has ``loss`` true, everything
    else, markers included, has it false. ``formatted`` is the whole text.

    Turns stand in the order of ``turn``, nulls first; turns of equal number
    are ordered by role, then text, and repeated rows are all kept. Null roles
    and texts count as empty, a null ``conv_id`` is a conversation of its own,
    and other columns are ignored.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("_turns"))

    def written(turn: Column, i: Column) -> Column:
        before, after = F.get("_turns", i - 1)["role"], F.get("_turns", i + 1)["role"]
        opening = F.when(before.eqNullSafe(turn["role"]), F.lit(NEXT)).otherwise(
            F.concat(F.lit(START), escape(turn["role"]), F.lit(SAYS)))
        closing = F.when(after.eqNullSafe(turn["role"]), F.lit("")).otherwise(F.lit(END + "\n"))
        return F.array(_segment(opening, F.lit(False)),
                       _segment(escape(turn["text"]), turn["role"] == learn),
                       _segment(closing, F.lit(False)))

    segments = F.filter(F.flatten(F.transform("_turns", written)), lambda s: (s["text"] != "") | s["loss"])
    return (talks.select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as array<struct<role, text>>."""
    runs = F.slice(F.split(formatted, r"<\|start\|>", -1), F.lit(2), F.greatest(
        F.lit(0), F.size(F.split(formatted, r"<\|start\|>", -1)) - 1))

    def turns(run: Column) -> Column:
        role = F.substring_index(run, SAYS, 1)
        body = F.substring(run, F.length(role) + len(SAYS) + 1, F.length(run))
        texts = F.split(F.left(body, F.length(body) - len(END) - 1), r"<\|next\|>", -1)
        return F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(runs, turns))


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what the formatted conversations hold."""
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.withColumns({"_turns": turns, "_learnt": learnt_text(F.col("segments"))})
            .select("conv_id", F.size("_turns").cast("long").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"),
                    F.length("_learnt").cast("long").alias("loss_chars"),
                    F.sha2("_learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
