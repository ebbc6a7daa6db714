"""Merkle manifest of a dataset: proof of every row's content in one digest.

Rows are leaves. Within a group they stand in the order of their ids, and every
``WIDTH`` neighbours have one parent, up to the group's root; the groups' roots
have a tree of their own. A digest is the SHA-256, as hexadecimal text, of what
is below it.

The tree is persistent. A changed row makes a new version by path copying: only
the leaf's ancestors are computed again, and every other node is shared with the
version before. Trees are built in aligned blocks of ``WIDTH ** LEVELS`` nodes,
one block in one task; the blocks' roots are the leaves of the next, much smaller,
tree. A version copies the ancestors inside its own block and goes on through the
nodes that its block shares with the blocks above.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from matchmart.operators.keys import join_null_safe, sequence_ids
from matchmart.session import stored

WIDTH = 8
#: Levels inside one block, which so holds up to 4,096 nodes.
LEVELS = 4
BLOCK = WIDTH ** LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """Digest of a row: each field as its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def parent(children: str) -> str:
    return hashlib.sha256(children.encode()).hexdigest()


class Step(NamedTuple):
    """The shared nodes beside a path at one level, joined."""

    before: str
    after: str


class Block:
    """The nodes of one aligned block, level by level. ``alone``: no other
    block belongs to the tree, which then ends at its single root."""

    def __init__(self, digests: list[str], alone: bool):
        self.levels = [digests]
        while len(self.levels) <= LEVELS and not (alone and len(self.levels[-1]) == 1):
            below = self.levels[-1]
            self.levels.append([parent("".join(below[i:i + WIDTH])) for i in range(0, len(below), WIDTH)])

    def path(self, leaf: int) -> list[Step]:
        """What every version that changes ``leaf`` shares with this one."""
        steps = []
        for level in self.levels[:-1]:
            first = leaf - leaf % WIDTH
            steps.append(Step("".join(level[first:leaf]), "".join(level[leaf + 1:first + WIDTH])))
            leaf //= WIDTH
        return steps


def copy_path(leaf: str, steps: list[Step]) -> str:
    """Root of the version in which the leaf under ``steps`` is ``leaf``."""
    for step in steps:
        leaf = parent(step.before + leaf + step.after)
    return leaf


def _block_of(place: str = "place") -> Column:
    return F.floor(F.col(place) / BLOCK).cast("long")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes`` (tree, nodes in the tree, place, digest)."""
    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, nodes, place = (block[c][0].as_py() for c in ("tree", "nodes", "place"))
        digest = Block(block["digest"].to_pylist(), nodes <= BLOCK).levels[-1][0]
        return pa.table({"tree": [tree], "nodes": [-(-nodes // BLOCK)], "place": [place // BLOCK], "digest": [digest]})

    return (nodes.select("tree", "nodes", "place", "digest").groupBy("tree", _block_of().alias("block"))
            .applyInArrow(root, "tree long, nodes long, place long, digest string"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the levels of block roots above them, to one node in each tree."""
    levels = [nodes, stored(_block_roots(nodes))]
    while not levels[-1].where("nodes > 1").isEmpty():
        levels.append(stored(_block_roots(levels[-1])))
    return levels


def _beside(level: DataFrame, above: DataFrame) -> PandasCogroupedOps:
    """Each block of ``level`` with the one node above it."""
    return (level.groupBy("tree", _block_of().alias("block"))
            .cogroup(above.groupBy("tree", F.col("place").alias("block"))))


def _paths(level: DataFrame, above: DataFrame) -> DataFrame:
    """For each node its ``steps`` to the last root, given those of the level above."""
    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block, rest = block.sort_by("place"), above["steps"][0].as_py()
        tree = Block(block["digest"].to_pylist(), block["nodes"][0].as_py() <= BLOCK)
        steps = [[step._asdict() for step in tree.path(i)] + rest for i in range(block.num_rows)]
        return pa.table({"tree": block["tree"], "place": block["place"], "steps": pa.array(steps, above["steps"].type)})

    return _beside(level.select("tree", "nodes", "place", "digest"), above).applyInArrow(
        extend, f"tree long, place long, steps {STEPS}")


def _descend(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """Paths of the nodes right above the leaves, ``top`` being those of the trees' roots."""
    for level in reversed(levels[1:-1]):
        top = stored(_paths(level, top))
    return top


def _check(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """The version of each changed row, against the version that all leaves share."""
    leaves, rest = leaves.sort_by("place"), [Step(**step) for step in above["steps"][0].as_py()]
    digests = leaves["digest"].to_pylist()
    tree = Block(digests, leaves["nodes"][0].as_py() <= BLOCK)
    proofs, folded = [], []
    for place, now in enumerate(leaves["now"].to_pylist()):
        steps = tree.path(place) + rest
        proofs.append(parent("".join(side for step in steps for side in step)))
        folded.append(copy_path(now, steps))
    return pa.table({"doc_id": leaves["doc_id"], "tree": leaves["tree"], "leaf": leaves["digest"],
                     "proof_sha256": proofs, "folded_root": folded})


def verify(rows: DataFrame) -> DataFrame:
    """Manifest of ``rows`` and the check of each row against it.

    ``rows`` has ``doc_id``, ``lang`` (the group), ``leaf``, the digest of the row
    when the manifest was made, and ``now``, its digest today. Returns doc_id,
    leaf, ``subroot`` of the group, ``root``, ``proof_sha256`` (digest of all nodes
    beside the path to the root), ``folded_root``, the root of the version that
    holds ``now``, and ``verified``, whether that is the root.

    Groups are ordered bytewise, a null one first; so are null ids. Rows of one id
    are ordered by their digests, and equal rows count as often as they occur. No
    rows give no result.
    """
    order = ["lang", "doc_id", "leaf", "now"]
    numbered = stored(sequence_ids(rows.select(*order), order, "_number"))
    groups = numbered.groupBy("lang").agg(F.min("_number").alias("tree"), F.count(F.lit(1)).alias("nodes"))
    leaves = stored(join_null_safe(numbered, groups, ["lang"]).select(
        "doc_id", "tree", "nodes", (F.col("_number") - F.col("tree")).alias("place"), F.col("leaf").alias("digest"), "now"))
    levels = _levels(leaves)

    # The groups' roots are the leaves of one more tree.
    placed = stored(sequence_ids(levels[-1].select(F.col("tree").alias("group"), "digest"), ["group"], "place", start=0))
    upper = _levels(placed.select(F.lit(0).cast("long").alias("tree"), F.lit(placed.count()).alias("nodes"), "place", "digest"))
    root = upper[-1].select("digest").first()
    top = upper[-1].select("tree", "place", F.array().cast(STEPS).alias("steps"))
    groups = stored(_paths(upper[0], _descend(upper, top)).drop("tree").join(placed, "place"))
    above = _descend(levels, groups.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "steps"))

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tree long, leaf string, proof_sha256 string, folded_root string"
    return (_beside(leaves, above).applyInArrow(_check, schema)
            .join(groups.select(F.col("group").alias("tree"), F.col("digest").alias("subroot")), "tree")
            .withColumn("root", F.lit(root and root["digest"]))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
