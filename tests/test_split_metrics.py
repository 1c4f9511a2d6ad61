import math
import random

import pytest
from pyspark.sql import functions as F

from riskfold.operators.metrics import roc_auc, roc_auc_binned
from riskfold.operators.split import holdout_split, three_way_split
from riskfold.plans import training as tr


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def test_auc_small_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "y int, s double")
    assert roc_auc(df, "s", "y").first().auc == pytest.approx(0.875)


def test_auc_matches_pairwise_definition_with_ties(spark):
    rnd = random.Random(7)
    pairs = [(round(rnd.random(), 2), int(rnd.random() < 0.3)) for _ in range(3000)]
    pairs += [(None, 1), (float("nan"), 0)]
    df = spark.createDataFrame([(s, y, i % 3) for i, (s, y) in enumerate(pairs)], "s double, y int, g int")
    clean = [(s, y) for s, y in pairs if s is not None and not math.isnan(s)]
    assert roc_auc(df, "s", "y", buckets=16).first().auc == pytest.approx(brute_auc(clean), abs=1e-12)
    by_group = {r.g: r for r in roc_auc(df, "s", "y", ["g"], buckets=8).collect()}
    rows = [(s, y, i % 3) for i, (s, y) in enumerate(pairs) if s is not None and not math.isnan(s)]
    for g in range(3):
        expect = brute_auc([(s, y) for s, y, gg in rows if gg == g])
        assert by_group[g].auc == pytest.approx(expect, abs=1e-12)
    binned = roc_auc_binned(df, "s", "y").first()
    assert abs(binned.auc - brute_auc(clean)) < 0.002
    assert binned.n_pos + binned.n_neg == len(clean)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.5)], "y int, s double")
    r = roc_auc(df, "s", "y").first()
    assert (r.n_pos, r.n_neg, r.auc) == (2, 0, None)


def test_split_sizes_and_digest_order(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(11)], "SK_ID_CURR bigint, TARGET int")
    rows = holdout_split(df).collect()
    test_ids = sorted(r.SK_ID_CURR for r in rows if r.is_test)
    assert len(test_ids) == 3 and len(rows) == 11
    import hashlib

    order = sorted(range(11), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    assert test_ids == sorted(order[:3])


def test_split_independent_of_partitioning_and_copies(spark):
    # Made-up ids with repeated applicants, including one copied many times.
    ids = list(range(500)) + [7] * 40 + [13, 13]
    df = spark.createDataFrame([(i, 0) for i in ids], "SK_ID_CURR bigint, TARGET int")
    a = holdout_split(df.repartition(7))
    b = holdout_split(df.coalesce(1))
    n_test = math.ceil(0.2 * len(ids))
    ca = sorted((r.SK_ID_CURR, r.is_test) for r in a.collect())
    cb = sorted((r.SK_ID_CURR, r.is_test) for r in b.collect())
    assert ca == cb
    assert sum(t for _, t in ca) == n_test and len(ca) == len(ids)


def test_split_cut_inside_copy_group(spark):
    import hashlib

    ids = list(range(40))
    order = sorted(ids, key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    hot = order[5]
    rows = [(i, 0) for i in ids] + [(hot, 0)] * 30
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET int")
    out = holdout_split(df).collect()
    n_test = math.ceil(0.2 * len(rows))
    assert sum(r.is_test for r in out) == n_test
    hot_test = sum(r.is_test for r in out if r.SK_ID_CURR == hot)
    assert hot_test == n_test - 5


def test_three_way_split_counts(spark):
    df = spark.createDataFrame([(i, 0) for i in range(103)], "SK_ID_CURR bigint, TARGET int")
    roles = {r.role: r["count"] for r in three_way_split(df).groupBy("role").count().collect()}
    n_test = math.ceil(0.2 * 103)
    n_valid = math.ceil(0.2 * (103 - n_test))
    assert roles == {"test": n_test, "valid": n_valid, "train": 103 - n_test - n_valid}


def test_class_weight_uses_training_rows(spark):
    df = spark.createDataFrame(
        [(1, 0, False), (2, 0, False), (3, 0, False), (4, 1, False), (5, 1, True)],
        "SK_ID_CURR bigint, TARGET int, is_test boolean",
    )
    assert tr.class_weight_of(df) == (3, 1, 3.0)
    with pytest.raises(tr.MissingClass):
        tr.class_weight_of(df.where("TARGET = 0"))
