import math

import pytest
from pyspark.sql import functions as F

from riskfold.operators.installments import clean_installments
from riskfold.operators.rollup import RollupSpec, keyed_rollup, multi_rollup
from riskfold.plans import features as fp
from riskfold.plans import loan_config as cfg

INST = "SK_ID_CURR bigint, SK_ID_PREV bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"

# Hand-built instalment rows covering late, early, unpaid, zero-owed,
# all-null, null-key and unknown-applicant cases.
ROWS = [
    (1, 10, -30.0, -25.0, 100.0, 100.0),
    (1, 10, -60.0, -70.0, 100.0, 50.0),
    (1, 11, -90.0, None, 100.0, None),
    (2, 20, -10.0, -10.0, 0.0, 40.0),
    (2, 20, -20.0, -18.0, 0.0, 0.0),
    (3, None, -5.0, None, 80.0, None),
    (None, 40, -5.0, -1.0, 10.0, 10.0),
    (9, 90, -5.0, -1.0, 10.0, 10.0),
]


def rollup_of(spark, rows):
    df = clean_installments(spark.createDataFrame(rows, INST))
    return {r[cfg.KEY]: r for r in keyed_rollup(df, cfg.KEY, cfg.INSTALLMENT_SPEC).collect()}


def test_installment_rollup_hand_worked(spark):
    out = rollup_of(spark, ROWS)
    assert set(out) == {1, 2, 3, 9}
    a = out[1]
    assert a.INSTAL_SK_ID_PREV_COUNT == 3
    assert a.INSTAL_DAYS_PAST_DUE_MAX == 5
    assert a.INSTAL_DAYS_PAST_DUE_MEAN == pytest.approx(5 / 3)
    assert a.INSTAL_DAYS_PAST_DUE_SUM == 5
    assert a.INSTAL_PAYMENT_FRACTION_MEAN == pytest.approx(0.75)
    assert a.INSTAL_PAYMENT_FRACTION_MIN == pytest.approx(0.5)
    assert a.INSTAL_AMT_PAYMENT_MEAN == pytest.approx(75)
    assert a.INSTAL_AMT_PAYMENT_SUM == pytest.approx(150)
    b = out[2]
    assert (b.INSTAL_SK_ID_PREV_COUNT, b.INSTAL_DAYS_PAST_DUE_MAX, b.INSTAL_DAYS_PAST_DUE_SUM) == (2, 2, 2)
    assert b.INSTAL_DAYS_PAST_DUE_MEAN == pytest.approx(1)
    assert b.INSTAL_PAYMENT_FRACTION_MEAN is None and b.INSTAL_PAYMENT_FRACTION_MIN is None
    assert b.INSTAL_AMT_PAYMENT_MEAN == pytest.approx(20) and b.INSTAL_AMT_PAYMENT_SUM == pytest.approx(40)
    c = out[3]
    assert c.INSTAL_SK_ID_PREV_COUNT == 0 and c.INSTAL_DAYS_PAST_DUE_SUM == 0 and c.INSTAL_AMT_PAYMENT_SUM == 0
    assert c.INSTAL_AMT_PAYMENT_MEAN is None and c.INSTAL_PAYMENT_FRACTION_MIN is None


def test_left_join_keeps_applicants_without_history(spark):
    apps = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 4)], "SK_ID_CURR bigint")
    roll = keyed_rollup(clean_installments(spark.createDataFrame(ROWS, INST)), cfg.KEY, cfg.INSTALLMENT_SPEC)
    joined = apps.join(roll, cfg.KEY, "left").collect()
    assert len(joined) == 5
    fours = [r for r in joined if r.SK_ID_CURR == 4]
    assert all(r.INSTAL_SK_ID_PREV_COUNT is None and r.INSTAL_AMT_PAYMENT_SUM is None for r in fours)


def test_nonfinite_values_are_cleared(spark):
    inf = float("inf")
    rows = [
        (1, 1, -10.0, inf, 10.0, 5.0),
        (1, 1, -inf, -5.0, 10.0, inf),
        (1, 1, -10.0, float("nan"), 0.0, 5.0),
    ]
    out = clean_installments(spark.createDataFrame(rows, INST)).collect()
    assert out[0].DAYS_PAST_DUE is None and out[0].DAYS_ENTRY_PAYMENT is None
    assert out[1].DAYS_PAST_DUE is None and out[1].PAYMENT_FRACTION is None and out[1].AMT_PAYMENT is None
    assert out[2].DAYS_PAST_DUE == 0.0 and out[2].PAYMENT_FRACTION is None


def test_multi_rollup_marks_absent_tables_null(spark):
    a = spark.createDataFrame([(1, 5.0), (1, None), (2, None)], "k bigint, x double")
    b = spark.createDataFrame([(2, 7), (3, 1)], "k bigint, y bigint")
    spec_a = RollupSpec("A", (("x", ("count", "sum", "mean")),))
    spec_b = RollupSpec("B", (("y", ("sum", "max")),))
    out = {r.k: r for r in multi_rollup([(a, spec_a), (b, spec_b)], "k").collect()}
    assert (out[1].A_X_COUNT, out[1].A_X_SUM, out[1].A_X_MEAN) == (1, 5.0, 5.0)
    assert out[1].B_Y_SUM is None and out[1].B_Y_MAX is None
    assert (out[2].A_X_COUNT, out[2].A_X_SUM, out[2].A_X_MEAN) == (0, 0.0, None)
    assert (out[2].B_Y_SUM, out[2].B_Y_MAX) == (7, 7)
    assert out[3].A_X_COUNT is None and out[3].A_X_SUM is None
    single = {r.k: r for r in keyed_rollup(a, "k", spec_a).collect()}
    assert single[2].A_X_SUM == 0.0


def test_history_features_equal_separate_rollups(spark, small_dir):
    together = {r[cfg.KEY]: r.asDict() for r in fp.history_features(spark, small_dir).collect()}
    for table in cfg.HISTORY_TABLES:
        alone = fp.table_rollup(spark, small_dir, table).collect()
        for r in alone:
            for k, v in r.asDict().items():
                w = together[r[cfg.KEY]][k]
                assert (v is None and w is None) or math.isclose(v, w, rel_tol=1e-12, abs_tol=1e-9)


def test_rollup_names_match_feature_manifest_order():
    names = fp.history_columns()
    assert names[:8] == [
        "BUREAU_SK_ID_BUREAU_COUNT", "BUREAU_DAYS_CREDIT_MIN", "BUREAU_DAYS_CREDIT_MAX", "BUREAU_DAYS_CREDIT_MEAN",
        "BUREAU_AMT_CREDIT_SUM_SUM", "BUREAU_AMT_CREDIT_SUM_MEAN", "BUREAU_AMT_CREDIT_SUM_DEBT_SUM",
        "BUREAU_AMT_CREDIT_SUM_DEBT_MEAN",
    ]
    assert len(names) == 31 and names[-1] == "POS_CNT_INSTALMENT_FUTURE_MAX"


def test_feature_table_keeps_101_features(spark, mid_dir):
    ft = fp.build_feature_table(spark, mid_dir)
    names = fp.feature_names(ft)
    assert len(names) == 101
    assert names[-6:] == [r[0] for r in cfg.RATIOS]
    assert not any(n.startswith("CC_") for n in names)
    assert ft.count() == fp.load(spark, mid_dir, "applications").count()


def test_history_coverage_counts(spark, small_dir):
    cov = {r[cfg.KEY]: r for r in fp.history_coverage(spark, small_dir).collect()}
    apps = fp.load(spark, small_dir, "applications").select(cfg.KEY).distinct().count()
    assert len(cov) == apps
    bureau = fp.load(spark, small_dir, "bureau")
    known = bureau.join(fp.load(spark, small_dir, "applications").select(cfg.KEY).distinct(), cfg.KEY)
    assert sum(r.n_bureau for r in cov.values()) == known.count()
    assert min(r.n_pos for r in cov.values()) >= 0
