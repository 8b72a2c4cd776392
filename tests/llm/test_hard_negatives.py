"""Hard negatives against all scores, on small vectors with ties, copies and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow.llm import hard_negatives


def by_all_scores(points: np.ndarray, labels: np.ndarray, step: int) -> set[tuple]:
    expected = set()
    for a in range(0, len(points), step):
        scores = (points @ points[a]).astype(int)
        order = [i for i in np.lexsort((np.arange(len(points)), -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [n for n in order if labels[n] != labels[a] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]]
            expected |= {(a, int(p), r + 1, int(n), int(scores[p]), int(scores[n])) for r, n in enumerate(fits[:5])}
    return expected


@pytest.mark.parametrize("shard", [300, 50_000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard)
    chance = np.random.default_rng(7)
    # A third of the rows are copies of one vector.
    points = np.vstack((chance.integers(-9, 30, (600, 4)), np.full((300, 4), 7))).astype(float)
    labels = chance.integers(0, 4, 900)
    odd = [(5000, None, 1), (5001, [1.0, None, 1.0, 1.0], 1), (5002, [1.0], 2), (5050, [9.0] * 4, None)]
    rows = [*((i, p.tolist(), int(l)) for i, (p, l) in enumerate(zip(points, labels))), *odd]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "id long, vector array<double>, label int, most string")
    found = [tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("id") % 50 == 0).collect()]
    assert set(found) == by_all_scores(points, labels, 50) and len(found) == len(set(found))
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_tree_leaves_out_most_vectors(monkeypatch):
    """Narrow windows over clustered vectors reach few leaves and still find every row."""
    chance = np.random.default_rng(3)
    centres = chance.integers(-200, 200, (60, 8))
    points = (centres[chance.integers(0, 60, 20_000)] + chance.integers(-5, 6, (20_000, 8))).astype(float)
    labels, ids = chance.integers(0, 5, 20_000), np.arange(20_000)
    tree, seen = hard_negatives.SplitTree(points, ids, labels), []
    compare = hard_negatives.SplitTree.compare
    monkeypatch.setattr(hard_negatives.SplitTree, "compare", lambda self, rows, active, *a: (seen.append(len(rows) * len(active)), compare(self, rows, active, *a)))
    asked = ids[::400]
    scores = (points[asked] @ points.T).astype(int)
    most = np.sort(scores, axis=1)[:, -40]
    least = most * 8 // 10
    found, _ = tree.search(points[asked], asked, labels[asked], np.zeros(50, bool), least, most, 5)
    for i, a in enumerate(asked):
        fits = scores[i][(labels != labels[a]) & (scores[i] <= most[i]) & (scores[i] >= least[i])]
        assert found[i].tolist() == sorted(fits, reverse=True)[:5]
    assert sum(seen) < 0.3 * 50 * 20_000
