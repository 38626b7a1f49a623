"""Hard negatives against a search of all rows, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from boxline.llm.hard_negatives import ANY_SCORE, best_in_windows, hard_negatives, indexed

SCHEMA = "vec_id long, label int, embedding array<double>, row string, window int, score double"


def rows_of(seed: int, n: int, dim: int, scale: float = 1.0, groups: int = 0):
    """Random vectors, or ``groups`` tight groups of them."""
    r = np.random.default_rng(seed)
    vectors = r.normal(size=(n, dim))
    if groups:
        vectors = r.normal(size=(groups, dim))[r.integers(groups, size=n)] + vectors / 10
    vectors *= r.uniform(scale / 2, scale, size=(n, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    return [(k, int(r.integers(3)), v.tolist()) for k, v in enumerate(vectors)]


def by_hand(rows, anchors, positives=5, negatives=10, low=30, high=90):
    """(anchor, positive, rank, negative, scores) with Python's whole numbers."""
    rows = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows]
    out = set()
    for anchor, label, vector in rows:
        if anchor in anchors:
            order = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
            for p, positive, _ in [x for x in order if x[2] == label][:positives]:
                near = [(-s, i) for s, i, other in order if other != label and low * -p <= 100 * -s <= high * -p][:negatives]
                out |= {(anchor, positive, k + 1, i, -p, s) for k, (s, i) in enumerate(near)}
    return out


def found(spark, rows, anchors, **options):
    vectors = spark.createDataFrame([(*r, "r", 7, 0.5) for r in rows], SCHEMA).repartition(3)
    return [tuple(r) for r in hard_negatives(vectors, vectors.where(vectors.vec_id.isin(*anchors)), **options).collect()]


@pytest.mark.parametrize("case", [
    dict(n=400, dim=8), dict(n=400, dim=9, groups=6), dict(n=300, dim=1), dict(n=200, dim=6, scale=40.0), dict(n=200, dim=6, scale=3e6)])
def test_finds_what_a_search_of_all_rows_finds(spark, case):
    rows = rows_of(3, **case)
    anchors = set(range(0, case["n"], 20))
    hits = found(spark, rows, anchors, block=64)
    assert len(hits) == len(set(hits)) and set(hits) == by_hand(rows, anchors) != set()


def test_ties_go_to_the_smaller_id(spark):
    rows = [(k, k % 2, [1.0, 0.0, 0.0] if k < 60 else [0.5, 0.5, 0.0]) for k in range(90)]
    assert set(found(spark, rows, {0, 61}, block=16)) == by_hand(rows, {0, 61})


def test_odd_rows_take_no_part(spark):
    rows = rows_of(5, 60, 4)
    odd = [(None, 1, [1.0] * 4), (100, None, [1.0] * 4), (101, 1, None), (102, 1, []), (103, 1, [1.0, None, 1.0, 1.0]),
           (104, 1, [float("nan")] * 4), (105, 1, [float("inf"), 0.0, 0.0, 0.0]), (106, 1, [1e300] * 4), (107, 1, [1e9] * 4)]
    other = [(110, 1, [1.0, 2.0]), (111, 1, [1.0, 2.0]), (112, 2, [1.0, 1.0])]
    anchors = {0, 10, 20, 100, 101, 102, 103, 110}
    assert set(found(spark, rows + odd + other + rows[:5], anchors)) == by_hand(rows + other, anchors)


def test_the_window_and_the_counts_are_parameters(spark):
    rows = rows_of(8, 150, 5)
    options = dict(positives=2, negatives=3, low=50, high=70)
    assert set(found(spark, rows, {0, 30}, **options)) == by_hand(rows, {0, 30}, **options)


def test_anchor_blocks_are_dealt_to_tasks_not_broadcast(spark):
    vectors = spark.createDataFrame([(k, k % 2, [1.0, float(k)]) for k in range(100)], "vec_id long, label long, embedding array<double>")
    anchors = vectors.where("vec_id % 50 = 0").selectExpr("*", f"array({ANY_SCORE[0] + 1}L, {ANY_SCORE[1]}L) AS windows")
    hits = best_in_windows(anchors, indexed(vectors, 64, 256).selectExpr("*", "0L AS lane"), lanes=2, rows=4, step=256, same=True, k=5)
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_positives_and_no_rows(spark):
    assert found(spark, [(1, 1, [1.0, 1.0]), (2, 2, [1.0, 1.0])], {1}) == []
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(none, none).count() == 0
    assert ANY_SCORE[0] < 0 < ANY_SCORE[1]
