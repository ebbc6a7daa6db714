"""Hard negatives against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchmart.llm.hard_negatives import mine_hard_negatives, whole_vectors

EMBEDDINGS = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Anchors are the ids divisible by 10."""
    found = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ other), i, kind) for i, other, kind in rows if i != anchor)
        for negated, positive, _ in [row for row in scored if row[2] == label][:5]:
            fits = [(i, -s) for s, i, kind in scored if kind != label and -30 * negated <= -100 * s <= -90 * negated]
            found += [(anchor, positive, rank + 1, i, -negated, s) for rank, (i, s) in enumerate(fits[:10])]
    return sorted(found)


@pytest.mark.parametrize("dims,spread", [(3, 1.0), (20, 0.2), (64, 3.0)])
def test_equals_brute_force(spark, dims, spread):
    random = np.random.default_rng(dims)
    vectors = random.normal(0, spread, (300, dims)).astype(np.float32)
    vectors[50:70] = vectors[50]  # ties
    vectors[80] = 0
    rows = [(i, vector.tolist(), i % 4, "s") for i, vector in enumerate(vectors)]
    whole = whole_vectors(spark.createDataFrame(rows, EMBEDDINGS).repartition(3))
    expected = brute_force([(i, np.floor(256 * np.array(v, np.float64)), label) for i, v, label, _ in rows])
    assert sorted(map(tuple, mine_hard_negatives(whole, whole.where("vec_id % 10 = 0")).collect())) == expected


def test_odd_rows_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0], 1, ""), (2, [0.5, 0.5], 2, ""), (2, [0.5, 0.5], 2, ""), (3, None, 2, ""),
            (4, [0.5, None], 2, ""), (5, [0.5, float("nan")], 2, ""), (6, [0.5, float("inf")], 2, ""),
            (7, [0.5, 0.0], None, ""), (None, [0.5, 0.0], 2, ""), (8, [], 2, "")]
    whole = whole_vectors(spark.createDataFrame(rows, EMBEDDINGS))
    found = mine_hard_negatives(whole, whole.where("vec_id = 0")).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert mine_hard_negatives(whole, whole.where(F.lit(False))).count() == 0
    assert mine_hard_negatives(whole.limit(0), whole.limit(0)).count() == 0
