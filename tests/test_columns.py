import pytest

from riskfold.operators import encode
from riskfold.operators.density import column_density, kept_columns
from riskfold.operators.encode import apply_codes, category_levels, level_counts
from riskfold.operators.ratios import add_ratios, sentinel_to_null
from riskfold.plans import features as fp
from riskfold.plans import loan_config as cfg


def test_sentinel_and_ratios(spark):
    df = spark.createDataFrame(
        [(1, 365243, -10000, 100.0, 0.0, None, 2), (2, -200, -10000, 100.0, 90000.0, 50.0, 2)],
        "SK_ID_CURR bigint, DAYS_EMPLOYED bigint, DAYS_BIRTH bigint, AMT_CREDIT double, "
        "AMT_INCOME_TOTAL double, AMT_ANNUITY double, CNT_CHILDREN bigint",
    )
    out = {r.SK_ID_CURR: r for r in fp.financial_ratios_of(df).collect()}
    assert out[1].DAYS_EMPLOYED is None and out[1].DAYS_EMPLOYED_PERCENT is None
    assert out[2].DAYS_EMPLOYED == -200 and out[2].DAYS_EMPLOYED_PERCENT == 0.02
    assert out[1].CREDIT_TO_INCOME_RATIO is None
    assert out[1].CREDIT_TO_ANNUITY_RATIO is None
    assert out[2].INCOME_PER_CHILD == 30000.0
    assert out[2].CREDIT_PER_CHILD == 100.0 / 3


def test_ratio_nan_and_overflow_are_null(spark):
    df = spark.createDataFrame([(float("nan"), 1.0), (1e308, 1e-308), (1.0, 4.0)], "a double, b double")
    out = [r.q for r in add_ratios(df, [("q", "a", "b")]).collect()]
    assert out == [None, None, 0.25]


def test_ratio_by_zero_can_be_infinite(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(2.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 0.0), (nan, 0.0), (1.0, None), (1.0, nan), (1e308, 1e-308), (1.0, 4.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    out = [r.q for r in add_ratios(df, [("q", "a", "b")], infinite=True).collect()]
    assert out == [inf, -inf, None, None, None, None, None, inf, 0.25]


def test_density_threshold_exactly_seventy_percent(spark):
    rows = [(i, i if i < 7 else None, i if i < 6 else None, None) for i in range(10)]
    df = spark.createDataFrame(rows, "k bigint, seven bigint, six bigint, none double")
    dens = {r.column_name: r for r in column_density(df).collect()}
    assert dens["seven"].non_null == 7 and dens["seven"].kept
    assert not dens["six"].kept and not dens["none"].kept
    assert kept_columns(df, always_keep=("none",)) == ["k", "seven", "none"]


def test_density_counts_nan_and_infinity_as_missing(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.0,)], "x double")
    assert column_density(df).first().non_null == 1


def test_category_codes_sorted_by_code_point(spark):
    df = spark.createDataFrame(
        [("b",), ("a",), (None,), ("b",), ("Unaccompanied",), ("Unaccompanied ",), ("é",)], "c string"
    )
    levels = {r.level: r for r in category_levels(df, ["c"]).collect()}
    assert [lv for lv, _ in sorted(levels.items(), key=lambda kv: kv[1].code)] == [
        "Unaccompanied", "Unaccompanied ", "a", "b", "é",
    ]
    assert levels["b"].n_rows == 2
    found = category_levels(df, ["c"])
    coded = {r.c: r.c_code for r in apply_codes(df, found, level_counts(found), suffix="_code").collect()}
    assert coded == {"b": 3, "a": 2, None: None, "Unaccompanied": 0, "Unaccompanied ": 1, "é": 4}


def test_wide_table_density_on_real_tables(spark, mid_dir):
    dens = fp.density_of_wide(spark, mid_dir).collect()
    assert len(dens) == 116
    assert sum(r.kept for r in dens) == 103
    by_name = {r.column_name: r for r in dens}
    assert by_name[cfg.KEY].kept and by_name[cfg.LABEL].kept
    assert [r.position for r in sorted(dens, key=lambda r: r.position)] == list(range(1, 117))


@pytest.mark.parametrize("limit", [0, 100_000])
def test_coding_several_columns(spark, monkeypatch, limit):
    monkeypatch.setattr(encode, "BROADCAST_LEVELS", limit)
    df = spark.createDataFrame([(1, "b", "x"), (2, "a", None), (3, None, "x"), (4, "b", "y")], "k int, c string, d string")
    levels = category_levels(df, ["c", "d"])
    counts = level_counts(levels)
    assert counts == {"c": 2, "d": 2}
    added = {r.k: (r.c_code, r.d_code) for r in apply_codes(df, levels, counts, suffix="_code").collect()}
    replaced = apply_codes(df, levels, counts)
    assert replaced.columns == df.columns
    assert added == {r.k: (r.c, r.d) for r in replaced.collect()} == {1: (1, 0), 2: (0, None), 3: (None, 0), 4: (1, 1)}


def test_codes_across_many_sort_partitions_match_brute_force(spark):
    # Thousands of levels in three columns, so the sort spreads each column
    # over several partitions; one column has a single level, one shares
    # values with another, and some rows repeat or are NULL.
    rows = [(f"v{i % 3001:05d}", f"w{(i * 7) % 1700}", "only", None if i % 11 == 0 else f"v{i % 900:05d}") for i in range(6000)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string").repartition(5)
    # Keep all sort partitions, as on large data, instead of merging them.
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        levels = category_levels(df, ["a", "b", "c", "d"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    got = {(r.column_name, r.level): (r.code, r.n_rows) for r in levels}
    want = {}
    for j, name in enumerate("abcd"):
        values = [r[j] for r in rows if r[j] is not None]
        for code, lv in enumerate(sorted(set(values))):
            want[(name, lv)] = (code, values.count(lv))
    assert got == want
