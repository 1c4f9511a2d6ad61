"""Training examples from the lender's own earlier loans: what was known about the
applicant when each was decided, and how it was then repaid."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.as_of import rollup_before
from riskfold.operators.rollup import RollupSpec, rollup_columns
from riskfold.plans import loan_config as cfg
from riskfold.plans.features import history_inputs

LOAN, DECIDED = "SK_ID_PREV", "DAYS_DECISION"
DEBT = "AMT_CREDIT_SUM_DEBT"

# The day of a history row, counted like that of a decision.
DATED_BY = {
    "bureau": "DAYS_CREDIT",
    "previous_applications": DECIDED,
    "installments": "DAYS_ENTRY_PAYMENT",
    "card_balances": "30 * MONTHS_BALANCE",
    "pos_balances": "30 * MONTHS_BALANCE",
}


def _known_specs() -> dict[str, RollupSpec]:
    """The history aggregates without debts, which are stored only as they stood later."""
    bureau = replace(cfg.BUREAU_SPEC, aggregates=tuple(a for a in cfg.BUREAU_SPEC.aggregates if a[0] != DEBT))
    return cfg.HISTORY_SPECS | {"bureau": bureau}


def earlier_loans_of(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per earlier loan that has instalments: the worst delay and the number of
    unpaid instalments, the loan's own terms, and the history aggregates over rows
    dated before its decision, its own rows left out."""
    unpaid = F.col("DAYS_ENTRY_PAYMENT").isNull() & F.col("AMT_PAYMENT").isNull()
    outcome = tables["installments"].groupBy(LOAN).agg(
        F.max("DAYS_PAST_DUE").alias("days_late_max"), F.count(F.when(unpaid, 1)).alias("n_unpaid")
    )
    columns = [LOAN, cfg.KEY, "days_late_max", "n_unpaid", "NAME_CONTRACT_TYPE", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"]
    loans = tables["previous_applications"].join(outcome, LOAN).select(*columns, DECIDED)
    specs = _known_specs()
    parts = [(tables[t], F.expr(DATED_BY[t]), specs[t]) for t in cfg.HISTORY_TABLES]
    known = rollup_before(loans, parts, cfg.KEY, LOAN, DECIDED)
    # Ages of other credits count from the decision, as they would have then.
    known = known.withColumns({c: F.col(c) - F.col(DECIDED) for c in known.columns if c.startswith("BUREAU_DAYS_CREDIT_")})
    return known.select(*columns, *rollup_columns([specs[t] for t in cfg.HISTORY_TABLES]))


def earlier_loans_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return earlier_loans_of(history_inputs(spark, base_dir))
