"""Column-specific configuration of the credit-default workload: rollup
specs, ratios, placeholders and model settings."""

from __future__ import annotations

from riskfold.operators.boosting import Settings
from riskfold.operators.rollup import RollupSpec

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Placeholder for "no value" in day columns of the credit tables.
DAYS_SENTINEL = 365243

# Rollup of credits reported by other lenders.
BUREAU_SPEC = RollupSpec(
    "BUREAU",
    (
        ("SK_ID_BUREAU", ("count",)),
        ("DAYS_CREDIT", ("min", "max", "mean")),
        ("AMT_CREDIT_SUM", ("sum", "mean")),
        ("AMT_CREDIT_SUM_DEBT", ("sum", "mean")),
    ),
)

# Rollup of earlier applications at this lender.
PREVIOUS_SPEC = RollupSpec(
    "PREV",
    (
        ("SK_ID_PREV", ("count",)),
        ("AMT_APPLICATION", ("mean", "max")),
        ("CNT_PAYMENT", ("mean", "sum")),
    ),
)

# Rollup of instalment payments (after lateness and paid fraction are derived).
INSTALLMENT_SPEC = RollupSpec(
    "INSTAL",
    (
        ("SK_ID_PREV", ("count",)),
        ("DAYS_PAST_DUE", ("max", "mean", "sum")),
        ("PAYMENT_FRACTION", ("mean", "min")),
        ("AMT_PAYMENT", ("mean", "sum")),
    ),
)

# Rollup of monthly credit-card snapshots.
CARD_SPEC = RollupSpec(
    "CC",
    (
        ("AMT_BALANCE", ("mean", "max")),
        ("AMT_DRAWINGS_CURRENT", ("sum", "max")),
        ("SK_DPD", ("max", "sum")),
    ),
)

# Rollup of point-of-sale and cash loan snapshots.
POS_SPEC = RollupSpec(
    "POS",
    (
        ("SK_DPD", ("max", "mean")),
        ("CNT_INSTALMENT_FUTURE", ("mean", "max")),
    ),
)

# History tables in the order their rollups join the applications.
HISTORY_TABLES = ("bureau", "previous_applications", "installments", "card_balances", "pos_balances")
HISTORY_SPECS = {
    "bureau": BUREAU_SPEC,
    "previous_applications": PREVIOUS_SPEC,
    "installments": INSTALLMENT_SPEC,
    "card_balances": CARD_SPEC,
    "pos_balances": POS_SPEC,
}

# Affordability ratios: (name, numerator, denominator); "1+X" means 1 + X.
RATIOS = (
    ("CREDIT_TO_INCOME_RATIO", "AMT_CREDIT", "AMT_INCOME_TOTAL"),
    ("ANNUITY_TO_INCOME_RATIO", "AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    ("CREDIT_TO_ANNUITY_RATIO", "AMT_CREDIT", "AMT_ANNUITY"),
    ("DAYS_EMPLOYED_PERCENT", "DAYS_EMPLOYED", "DAYS_BIRTH"),
    ("INCOME_PER_CHILD", "AMT_INCOME_TOTAL", "1+CNT_CHILDREN"),
    ("CREDIT_PER_CHILD", "AMT_CREDIT", "1+CNT_CHILDREN"),
)

# A column of the joined table is kept when at least this share is filled.
DENSITY_THRESHOLD = 0.7

# Hold-out split.
SPLIT_SEED = 42
TEST_FRACTION = 0.2
VALID_FRACTION = 0.2

# Boosted-tree settings.
TREES = Settings(max_trees=1500, depth=6, rate=0.03, rows=0.8, features=0.8, bins=256, patience=50, seed=42)

# Scoring requests: the typed fields a request must carry.
REQUEST_DOUBLES = ("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY")
REQUEST_WHOLE = "DAYS_EMPLOYED"
REQUEST_TEXT = "NAME_CONTRACT_TYPE"
DEFAULT_MODEL_ID = "m_v2"
