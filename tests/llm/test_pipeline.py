"""The corpus pipeline over a small corpus made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose(900, 30)


@pytest.fixture(scope="module")
def corpus(spark):
    """Good prose (even ids) and junk (odd ids), with odd texts, copies and a benchmark item."""
    texts = {i: prose(i, 120) if i % 2 == 0 else "!! $$ ## 11 " * 30 + str(i) for i in range(60)}
    texts |= {100: None, 102: "", 104: prose(7, 30_000), 106: texts[2], 108: texts[2] + " end", 110: ITEM,
              112: prose(8, 900) + "\n" + ITEM + "\n" + prose(9, 900), 114: prose(10, 60) + " ann@example.org " + prose(11, 60)}
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else "s", None if t is None else len(t)) for i, t in texts.items()]
    folder = tempfile.mkdtemp(prefix="matchmart-corpus-")
    spark.createDataFrame([*rows, rows[4], (None, prose(12, 100), None, None, None)], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("item", ITEM), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_all_stages(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows) and all(r.exact for r in rows)
    assert not {1, 3, 5, 57} & found.keys(), "junk stays out"
    assert {0, 2, 4, 6, 58, 104, None} <= found.keys(), "good documents stay"
    assert not {106, 108} & found.keys(), "of copies one stays"
    assert 110 not in found and ITEM not in found[112].text and found[112].text.startswith(prose(8, 900))
    assert "ann@example.org" not in found[114].text and found[114].text.startswith(prose(10, 60))
    assert found[112].n_chars == len(found[112].text)


def test_no_documents(spark, corpus):
    empty = tempfile.mkdtemp(prefix="matchmart-corpus-")
    for name in os.listdir(corpus):
        spark.read.parquet(f"{corpus}/{name}").limit(0).write.parquet(f"{empty}/{name}")
    assert corpus_pipeline.run(spark, empty).count() == 0
