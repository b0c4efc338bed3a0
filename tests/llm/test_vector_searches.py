"""Searches over several cells and blocks equal a full comparison, and skip cells that cannot matter."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import vector_cells
from starmart.llm.hard_negatives import hard_negatives
from starmart.llm.top_vectors import top_vectors


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_cells, "VECTOR_BLOCK", 50)
    monkeypatch.setattr(vector_cells, "QUERY_BLOCK", 7)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in tight clusters: copies, opposite and zero vectors, other lengths and nulls among them."""
    draw = np.random.default_rng(3)
    middles = draw.integers(-300, 300, (8, 6))
    points = [middles[i % 8] + draw.integers(-9, 9, 6) for i in range(600)]
    points[40:90] = [points[40]] * 50
    points[100] = points[200] = np.zeros(6, int)
    points[150] = -points[151]
    made = [(i, i % 3 if i % 11 else 1, [float(x) for x in p]) for i, p in enumerate(points)]
    made += [(1000 + i, i % 3, [float(i), 1.0]) for i in range(30)]
    return [*made, (2000, None, [1.0] * 6), (2001, 1, None), (2002, 2, [])]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label long, vector array<double>")


def ordered(rows, anchor):
    """All other vectors as long as the anchor's, the best first: score, vec_id and label."""
    own = np.array(anchor[2])
    others = [r for r in rows if r[2] and len(r[2]) == len(own) and r[0] != anchor[0]]
    return sorted(((int(own @ np.array(r[2])), r[0], r[1]) for r in others), key=lambda x: (-x[0], x[1]))


def test_nearest_vectors_over_several_blocks(spark, rows, small_blocks):
    vectors = table(spark, rows)
    found = top_vectors(vectors.where("vec_id % 10 = 0"), vectors, 4)
    expected = {
        (r[0], n + 1, vec_id, score)
        for r in rows
        if r[0] % 10 == 0 and r[2]
        for n, (score, vec_id, _) in enumerate(ordered(rows, r)[:4])
    }
    assert {tuple(r) for r in found.collect()} == expected


def test_hard_negatives_over_several_blocks(spark, rows, small_blocks):
    labelled = [r for r in rows if r[1] is not None]
    expected = set()
    for r in labelled:
        if r[0] % 10 == 0 and r[2]:
            order = ordered(labelled, r)
            for best, positive, _ in [o for o in order if o[2] == r[1]][:3]:
                fits = [o for o in order if o[2] != r[1] and 30 * best <= 100 * o[0] <= 90 * best][:4]
                expected |= {(r[0], positive, n + 1, o[1], best, o[0]) for n, o in enumerate(fits)}
    found = hard_negatives(table(spark, rows), "vec_id % 10 = 0", positives=3, negatives=4)
    assert {tuple(r) for r in found.collect()} == expected


def test_cells_that_cannot_matter_are_skipped(spark, rows, small_blocks):
    cells = vector_cells.into_cells(table(spark, rows).where("size(vector) > 0"))
    asked = cells.vectors.where("vec_id < 600").withColumn("least", F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)"))
    reached = asked.select(F.size(cells.within_reach("vector", "cell", "least")).alias("n")).agg(F.avg("n")).first()[0]
    assert len(cells.centres) >= 8
    assert reached < len(cells.centres) / 2


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    assert top_vectors(none, none, 5).count() == 0
    assert hard_negatives(none, "vec_id % 10 = 0").count() == 0
