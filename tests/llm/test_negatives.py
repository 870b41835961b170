"""Hard negatives against brute force on small invented vectors, odd ones included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.llm import negatives


def brute_force(rows, is_anchor, positives=5, hard=3):
    kept = {i: (label, [int(np.floor(float(x) * 256)) for x in v]) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a, (label, vector) in kept.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, w)), i) for i, (_, w) in kept.items() if i != a and len(w) == len(vector))
        for score, p in [x for x in scored if kept[x[1]][0] == label][:positives]:
            near = [(s, i) for s, i in scored if kept[i][0] != label and -50 * score <= -100 * s <= -95 * score][:hard]
            out |= {(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Clusters by label, one vector that many rows share, short and broken vectors, and missing ids and labels."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(4, 8))
    vectors = [(centres[k % 4] + random.normal(size=8) * 0.6).astype(np.float32).tolist() for k in range(500)]
    vectors[100:160] = [vectors[100]] * 60
    rows = [(k, v, k % 4 if k % 9 else 3) for k, v in enumerate(vectors)]
    nan, one = float("nan"), [1.0] * 8
    return rows + [(1000, None, 1), (1010, [nan] * 8, 1), (1020, one[:-1] + [None], 1), (1030, one, None), (None, one, 1), (1040, [float("inf")] * 8, 1),
                   (1050, [], 2), (1060, [], 2), (1070, [1.0, 2.0], 0), (1080, [2.0, 1.0], 0), (1081, [1.5, 1.4], 1), (1090, one, 7)]


@pytest.mark.parametrize("block", [4096, 16])
def test_hard_negatives(spark, rows, block, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", block)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumns(
        {"id": F.lit("clash"), "anchor": F.lit(0)})
    found = [tuple(r) for r in negatives.hard_negatives(table.union(table.limit(40)), F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 200
    assert set(found) == brute_force(rows, lambda i: i % 10 == 0)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(empty, F.lit(True)).isEmpty()


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (4, 2)])
def test_the_curve_visits_neighbours(dimensions, bits):
    points = np.stack(np.meshgrid(*[np.arange(2 ** bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = [k.tobytes() for k in negatives.hilbert_keys(points, bits)]
    assert len(set(keys)) == len(points)
    ordered = points[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()


def test_bounds_hold_every_score():
    random = np.random.default_rng(4)
    vectors, anchors = random.integers(-300, 300, (60, 5)), random.integers(-300, 300, (20, 5))
    low, high = negatives.score_bounds(anchors, vectors.min(0)[None], vectors.max(0)[None])
    scores = anchors @ vectors.T
    assert (scores >= low).all() and (scores <= high).all()
