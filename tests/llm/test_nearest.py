"""Exact search on small made-up vectors against scoring every pair."""

import math
import random

from riskfold.llm import nearest


def brute_force(rows, k):
    whole = {
        i: [math.floor(256 * x) for x in v]
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for q in (i for i in whole if i % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(found)


def search(spark, rows, k):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string")
    vectors = nearest.quantize(df.repartition(3), "vec_id", "embedding", 256)
    return sorted(tuple(r) for r in nearest.top_k(vectors.where("vec_id % 5 = 0"), vectors, k).collect())


def test_equals_brute_force(spark):
    rng = random.Random(2)
    half = lambda: rng.choice([-1.5, -0.25, 0.0, 0.5, 2.0])
    rows = [(i, [half() for _ in range(4)]) for i in range(120)]
    rows += [(i, [1.0, 1.0, 1.0, 1.0]) for i in range(200, 260)]  # ties
    rows += [(300, None), (305, [1.0, None, 1.0, 1.0]), (310, [float("nan"), 0.0, 0.0, 0.0]), (None, [9.0] * 4),
             (315, [float("-inf"), 0.0, 0.0, 0.0]), (320, [3000.0, -2.0, 5.0, 1.0]), (325, [1.0, 2.0])]
    assert search(spark, rows, 5) == brute_force(rows, 5)


def test_fewer_candidates_than_asked_for(spark):
    rows = [(0, [1.0, 2.0]), (1, [-3.0, 0.5]), (2, [0.0, 0.0])]
    assert search(spark, rows, 5) == brute_force(rows, 5)
    assert search(spark, rows[:1], 5) == []
    assert search(spark, [(1, [1.0])], 5) == []
