"""Each job with a SQL statement of its result is compared with DuckDB over
the same tables, as a multiset of rows (doubles to 1e-9 relative)."""

import datetime
import math
import os

import duckdb
import pytest

from riskfold.plans import earlier_loans, evaluation, features, scoring, training
from riskfold.plans.result_sql import result_sql

from conftest import data_root

JOBS = {
    "installment_clean": features.installment_clean,
    "earlier_loans_training_set": earlier_loans.earlier_loans_training_set,
    "installment_rollup": features.installment_rollup,
    "installment_enrich": features.installment_enrich,
    "bureau_rollup": features.bureau_rollup,
    "previous_rollup": features.previous_rollup,
    "card_rollup": features.card_rollup,
    "pos_rollup": features.pos_rollup,
    "history_coverage": features.history_coverage,
    "history_features": features.history_features,
    "financial_ratios": features.financial_ratios,
    "holdout_split": training.holdout_split_query,
    "class_weight": training.class_weight,
    "roc_auc_ext_source": evaluation.roc_auc_ext_source,
    "roc_auc_by_contract_type": evaluation.roc_auc_by_contract_type,
    "load_scoring_params": scoring.load_scoring_params,
    "category_codes": training.category_codes,
    "scaler_fit": scoring.scaler_fit,
    "column_density": features.density_of_wide,
    "score_applications": scoring.score_applications,
}

TABLES = [
    "applications", "bureau", "previous_applications", "installments",
    "card_balances", "pos_balances", "score_requests", "score_params",
]


def norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


FOLDERS = ["sf0.01", "odd"]


def duck_for(folder):
    con = duckdb.connect()
    d = f"{data_root()}/{folder}"
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con


def test_every_statement_has_a_job():
    assert set(result_sql()) <= set(JOBS)
