"""The training jobs and everything that uses a stored model, on the smallest tables."""

import math
from dataclasses import replace

import pytest
from riskfold.plans import features as fp
from riskfold.plans import loan_config as cfg
from riskfold.plans import training as tr


def by_id(df, *columns):
    return {r[cfg.KEY]: tuple(r[c] for c in columns) for r in df.collect()}


def test_feature_matrix_layout(spark, small_dir):
    ft = fp.build_feature_table(spark, small_dir)
    names = fp.feature_names(ft)
    levels = sorted({r.NAME_CONTRACT_TYPE for r in ft.collect()})
    raw = {r[cfg.KEY]: r for r in ft.collect()}
    rows = tr.feature_matrix(spark, small_dir).collect()
    assert len(names) == 101 and len(rows) == ft.count()
    i_income, i_type, i_days = (names.index(n) for n in ("AMT_INCOME_TOTAL", "NAME_CONTRACT_TYPE", "DAYS_EMPLOYED"))
    stored = {r[cfg.KEY]: r.DAYS_EMPLOYED for r in fp.load(spark, small_dir, "applications").collect()}
    for r in rows:
        source = raw[r[cfg.KEY]]
        assert len(r.features) == len(r.missing) == 101
        assert r.features[i_income] == source.AMT_INCOME_TOTAL
        assert r.features[i_type] == levels.index(source.NAME_CONTRACT_TYPE)
        assert r.missing[i_days] == (stored[r[cfg.KEY]] == cfg.DAYS_SENTINEL)
        assert r.label == float(source.TARGET)
