from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from odd_rows import clashing
from topictrends.llm.hard_negatives import hard_negatives, plant

VECTORS = "vec_id long, embedding array<float>, label int"


def by_hand(rows, positives=5, negatives=10):
    """Every anchor against every row."""
    kept = {}
    for i, v, label in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            kept.setdefault(i, (np.array([math.floor(256 * float(np.float32(x))) for x in v] + [0] * (16 - len(v)), object), label))
    out = []
    for a, (v, label) in kept.items():
        if a % 10:
            continue
        scores = sorted((-int(v @ u), i, other == label) for i, (u, other) in kept.items() if i != a)
        for s, p, _ in [x for x in scores if x[2]][:positives]:
            fits = [(-n, i) for n, i, same in scores if not same and 30 * -s <= 100 * -n <= 90 * -s]
            out += [(a, p, k + 1, i, -s, n) for k, (n, i) in enumerate(fits[:negatives])]
    return sorted(out)


def clustered(seed, n):
    """Vectors around a few centres, many of them equal."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + r.normal(size=16) * r.choice([0, 0.1, 0.6])).tolist(), int(r.integers(4))) for i in range(n)]
    return rows + [(n + i, [0.25] * 16, i % 3) for i in range(n // 3)]


def test_equals_comparing_all_rows(spark):
    rows = clustered(1, 600)
    rows += [(2000, None, 1), (2010, [1.0, None], 1), (2020, [float("nan")] * 16, 1), (2030, [float("inf")] * 16, 2), (2040, [1.0] * 16, None)]
    rows += [(None, [1.0] * 16, 1), (2050, [], 1), (2060, [0.5, 0.5], 1), (2070, [-0.3] * 16, 3), (2080, [300.0] * 16, 3), rows[0], rows[10]]
    df = clashing(spark.createDataFrame(rows, VECTORS).repartition(4))
    for leaf, block in ((40, 16), (4096, 8192)):
        got = hard_negatives(df, F.col("vec_id") % 10 == 0, leaf=leaf, block=block)
        assert sorted(map(tuple, got.collect())) == by_hand(rows)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_empty_table_and_single_label(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(i, [1.0, 0.5], 1) for i in range(20)], VECTORS)
    assert hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0


def test_branches_out_of_reach_are_left_out():
    r = np.random.default_rng(3)
    points = np.concatenate([c + r.integers(-9, 9, (300, 8)) for c in r.integers(-900, 900, (8, 8))]).astype(np.int32)
    tree = plant(points, 2)
    leaves = tree.leaves(points)
    for x in np.unique(leaves):
        tree.widen(x, *tree.ranges(x, points[leaves == x]))
    anchors, scores = points[::40], points[::40].astype(np.int64) @ points.T.astype(np.int64)
    highs = np.partition(scores, -20, axis=1)[:, -20:-19]
    lows = np.partition(scores, -60, axis=1)[:, -60:-59]
    rows, visited = tree.visits(anchors, lows, highs)
    seen = set(zip(rows.tolist(), visited.tolist()))
    needed = {(i, int(leaves[j])) for i, j in np.argwhere((scores >= lows) & (scores <= highs)).tolist()}
    assert needed <= seen and len(seen) < 0.5 * len(anchors) * len(np.unique(leaves))
