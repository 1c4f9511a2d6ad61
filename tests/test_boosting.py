"""Boosted trees: what they learn, and that the way rows are dealt out doesn't matter."""

import numpy as np
import pytest
from riskfold.operators import metrics

NAMES = ["amount", "noise", "town", "maybe"]


def rows_of(spark, n=1500, towns=300, parts=2):
    """Made-up rows: the label follows from amount, town and whether ``maybe`` is missing."""
    rng = np.random.default_rng(1)
    amount, noise, town = rng.normal(size=n), rng.normal(size=n), rng.integers(0, towns, n)
    missing = rng.random(n) < 0.3
    odds = 2 * amount + 3 * (town % 2) - 1.5 + 2 * missing
    label = (rng.random(n) < 1 / (1 + np.exp(-odds))).astype(float)
    rows = [
        (i, float(y), 1.0 + float(y), [float(a), float(b), float(t), -1e15 if m else float(b)], [False, False, False, bool(m)])
        for i, (y, a, b, t, m) in enumerate(zip(label, amount, noise, town, missing))
    ]
    schema = "id long, label double, weight double, features array<double>, missing array<boolean>"
    return spark.createDataFrame(rows, schema).repartition(parts)


def test_auc_of_many_scores_is_exact_across_slabs(spark, monkeypatch):
    monkeypatch.setattr(metrics, "SLAB_ROWS", 40)
    rng = np.random.default_rng(3)
    scores, label = np.stack([rng.normal(size=300), rng.integers(0, 5, 300), np.zeros(300)]), rng.random(300) < 0.3
    blocks = [(scores[:, i : i + 70], label[i : i + 70]) for i in range(0, 300, 70)]
    pairs = [np.sign(x[label][:, None] - x[~label]) for x in scores]
    expected = [float((p + 1).mean() / 2) for p in pairs]
    assert metrics.roc_auc_columns(spark.sparkContext.parallelize(blocks, 3), 3, 300) == pytest.approx(expected, abs=1e-12)
    one_class = [(s, np.zeros(s.shape[1], bool)) for s, _ in blocks]
    assert metrics.roc_auc_columns(spark.sparkContext.parallelize(one_class, 3), 3, 300) == [None] * 3
