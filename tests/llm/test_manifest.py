"""The dataset manifest against a plain Merkle tree, on rows made up for the test."""

from __future__ import annotations

from hashlib import sha256

from matchmart.llm.manifest import leaf_digest, verify


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str], change: tuple[int, str] | None = None) -> str:
    nodes = list(nodes)
    if change:
        nodes[change[0]] = change[1]
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_versions_equal_a_plain_tree(spark):
    groups = {None: 1, "a": 4097, "b": 9, "é": 64}  # one block and more, one leaf
    rows = [(i, lang, digest(f"{lang}{i}"), digest(f"{lang}{i}" + "!" * (i % 1000 == 8)))
            for lang, size in groups.items() for i in range(size)]
    found = {(r.leaf, r.doc_id): r for r in verify(
        spark.createDataFrame(rows, "doc_id long, lang string, leaf string, now string").repartition(5)).collect()}
    assert len(found) == len(rows)
    leaves = {lang: [row[2] for row in rows if row[1] == lang] for lang in groups}
    subroots = [plain_root(leaves[lang]) for lang in groups]
    for i, lang, leaf, now in rows:
        row = found[leaf, i]
        assert (row.subroot, row.root) == (subroots[list(groups).index(lang)], plain_root(subroots))
        assert row.verified == (leaf == now) == (row.folded_root == row.root)
        if leaf != now:
            changed = plain_root(leaves[lang], (i, now))
            assert row.folded_root == plain_root(subroots, (list(groups).index(lang), changed))
    beside = "".join(leaves["b"][:3] + leaves["b"][4:8])
    second = digest(leaves["b"][8])  # a lone last node still has a parent
    assert found[leaves["b"][3], 3].proof_sha256 == digest(beside + second + "".join(subroots[:2] + subroots[3:]))


def test_repeated_null_and_no_rows(spark):
    schema = "doc_id long, lang string, leaf string, now string, root string"
    rows = [(None, "a", digest("1"), digest("1"), "x"), (5, "a", digest("2"), digest("2"), "x"), (5, "a", digest("2"), digest("2"), "x")]
    found = verify(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 3 and all(row.verified for row in found)
    assert found[0].root == plain_root([row[2] for row in rows])
    assert verify(spark.createDataFrame([], schema)).count() == 0


def test_leaf_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(7, None, "é")], "n long, none string, text string")
    assert row.select(leaf_digest("n", "none", "text")).first()[0] == digest("1:7-2:é")
