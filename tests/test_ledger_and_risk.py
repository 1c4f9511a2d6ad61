"""Settled instalments and risk codes against plain Python."""

import hashlib
from collections import defaultdict

import pytest

from riskfold.operators.installments import INSTALMENT
from riskfold.plans import features, training
from riskfold.sources.tables import read_table, string_columns


def test_ledger_equals_plain_python(spark, mid_dir):
    payments = defaultdict(set)
    for r in features.installment_clean(spark, mid_dir).collect():
        payments[tuple(r[c] for c in INSTALMENT)].add((r.DAYS_ENTRY_PAYMENT, r.AMT_PAYMENT))
    found = features.installment_ledger(spark, mid_dir).collect()
    assert len(found) == len(payments)
    for r in found:
        pairs = [(d, a) for d, a in payments[tuple(r[c] for c in INSTALMENT)] if a is not None]
        paid, due, owed = sum(a for _, a in pairs), r.DAYS_INSTALMENT, r.AMT_INSTALMENT
        dated = sorted((d, a) for d, a in pairs if d is not None)
        settled = None
        if owed is not None:
            settled = next((d for d, _ in dated if sum(a for e, a in dated if e <= d) >= owed - 0.005), None)
            owed = 0.0 if owed - paid < 0.005 else owed - paid
        assert (r.n_payments, r.settled_day) == (len(pairs), settled)
        by_due = sum(a for d, a in dated if due is not None and d <= due)
        assert (r.paid, r.paid_by_due) == pytest.approx((paid, by_due)) and r.owed == (owed if owed is None else pytest.approx(owed))


def test_risk_codes_leave_out_a_folds_own_labels(spark, mid_dir):
    apps = read_table(spark, mid_dir, "applications")
    tests = {r.SK_ID_CURR for r in training.holdout_split_query(spark, mid_dir).where("is_test").collect()}
    rows = apps.collect()
    texts = [c for c in string_columns(apps) if 10 * sum(r[c] is not None for r in rows) >= 7 * len(rows)]
    counts = defaultdict(lambda: [0, 0])
    for r in rows:
        own = int(hashlib.md5(f"42:{r.SK_ID_CURR}".encode()).hexdigest()[:8], 16) % 5
        for c in texts:
            for fold in range(-1, 5):
                if r[c] is not None:
                    n = counts[c, r[c], fold]
                    if r.SK_ID_CURR not in tests and fold != own:
                        n[0] += 1
                        n[1] += r.TARGET
    found = {(r.column_name, r.level, r.fold): r for r in training.category_risk_codes(spark, mid_dir).collect()}
    assert set(found) == set(counts)
    for c in texts:
        for fold in range(-1, 5):
            ranked = sorted((n[1] / n[0], level) for (column, level, f), n in counts.items() if (column, f) == (c, fold) and n[0])
            assert [found[c, level, fold].code for _, level in ranked] == list(range(len(ranked)))
    for key, (n, defaults) in counts.items():
        r = found[key]
        assert (r.n_rows, r.n_defaults, r.default_rate) == (n, defaults, defaults / n if n else None)
        assert n or r.code is None
