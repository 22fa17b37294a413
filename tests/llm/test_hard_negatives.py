"""Hard negatives against a version that scores all pairs, over vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.llm.hard_negatives import mine_hard_negatives

VECTORS = "vec_id long, label int, vector array<double>, score string"


def _by_brute_force(rows, positives=5, negatives=5):
    kept = [(i, label, np.array(v)) for i, label, v, _ in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in {r[0]: r for r in kept if r[0] % 10 == 0}.values():
        def score(v):
            n = min(len(v), len(vector))
            return int(v[:n] @ vector[:n])

        ranked = sorted((-score(v), i, other) for i, other, v in kept)
        for positive, i in set([(-s, i) for s, i, other in ranked if other == label and i != anchor][:positives]):
            near = [(-s, j) for s, j, other in ranked if other != label and 80 * positive <= -100 * s <= 100 * positive]
            found += [(anchor, i, k + 1, j, positive, s) for k, (s, j) in enumerate(near[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("block_values", [1 << 22, 600])
def test_hard_negatives(spark, block_values):
    """Clusters, one far larger than the others, ties, zeros, and rows that can't take part."""
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 60, (6, 8))
    cluster = np.where(rng.random(900) < 0.4, 0, rng.integers(0, 6, 900))
    vectors = np.floor(centres[cluster] + rng.normal(0, 12, (900, 8)))
    vectors[100:180] = vectors[100]
    vectors[200:205] = 0
    rows = [(k, int(rng.integers(0, 4)), v.tolist(), "x") for k, v in enumerate(vectors)]
    rows += [(1001, 1, None, "x"), (1010, 1, [1.0, None], "x"), (1020, None, [1.0] * 8, "x"), (1030, 2, [float("nan")] * 8, "x"), (None, 2, [9.0] * 8, "x")]
    rows += [(1040, 3, [50.0, -20.0], "x"), (1050, 3, [], "x"), (1060, 77, [float("inf")], "x"), (1070, 78, [5.0] * 8, "x"), rows[300]]
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = mine_hard_negatives(df, "vec_id % 10 = 0", block_values=block_values).collect()
    assert sorted(map(tuple, got)) == _by_brute_force(rows)


def test_without_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert mine_hard_negatives(empty, "vec_id % 10 = 0").count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0, 2.0], "x"), (1, 2, [1.0, 2.0], "x")], VECTORS)
    assert mine_hard_negatives(alone, "vec_id = 0").count() == 0
