"""Hard negatives against a plain search over all rows. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicflow.llm import hard_negatives
from topicflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>"


def searched(rows, is_anchor, positives=5, negatives=10):
    """(anchor, positive, rank, negative, scores) by definition."""
    rows = [r for r in rows if None not in r and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    found = []
    for anchor, label, vector in sorted({r[0]: r for r in reversed(rows) if is_anchor(r[0])}.values()):
        scored = [(-float(np.dot(v, vector)), i, other) for i, other, v in rows if len(v) == len(vector)]
        near = sorted((s, i) for s, i, other in scored if other == label and i != anchor)[:positives]
        for score, positive in near:
            fits = sorted((s, i) for s, i, other in scored if other != label and 90 * -score >= 100 * -s >= 30 * -score)
            found += [(anchor, positive, n, i, -score, -s) for n, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Few different values, so that many scores tie, and rows that take no part."""
    random = np.random.default_rng(3)
    vectors = random.integers(-2, 6, (400, 6)).astype(float).tolist()
    plain = [(i, int(random.integers(3)), v) for i, v in enumerate(vectors)]
    odd = [(900, None, [1.0] * 6), (901, 1, None), (902, 1, [None, *[1.0] * 5]), (903, 1, [float("nan")] * 6), (904, 1, []), (905, 1, [3.0, 4.0]),
           (910, 0, [1.0, 2.0]), (None, 1, [1.0] * 6), (920, 7, [9.0] * 6)]
    return [*plain, *odd, *plain[5:8]]


def test_equals_a_search_over_all_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 16)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumns({"score": F.lit(1), "slot": F.lit("x")})
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == searched(rows, lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table, F.col("vec_id") == 5000).count() == 0


def test_components_become_whole_steps(spark):
    table = spark.createDataFrame([(0, 1, [0.999, -0.001]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.0]), (3, 2, [0.95, 0.0])], SCHEMA)
    found = hard_negatives.hard_negatives_in_steps(table)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 255 * 256, 255 * 128)]
