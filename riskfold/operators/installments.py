"""Per-payment lateness and paid fraction for instalment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.numeric import finite_or_null

_INF = float("inf")


def clean_installments(
    df: DataFrame,
    due: str = "DAYS_INSTALMENT",
    paid_day: str = "DAYS_ENTRY_PAYMENT",
    owed: str = "AMT_INSTALMENT",
    paid: str = "AMT_PAYMENT",
) -> DataFrame:
    """Add ``DAYS_PAST_DUE`` and ``PAYMENT_FRACTION`` and clear non-finite values.

    ``DAYS_PAST_DUE`` is paid day minus due day when that is above 0 and 0
    otherwise, so an unpaid instalment (no paid day) counts as 0 days late;
    a difference of +infinity is NULL. ``PAYMENT_FRACTION`` is paid / owed,
    not capped at 1, NULL when either amount is missing, the owed amount is 0
    or the quotient is not finite. Both are computed from the stored values;
    afterwards NaN and ±infinity become NULL in every floating column.
    """
    diff = F.col(paid_day).cast("double") - F.col(due).cast("double")
    dpd = (
        F.when(diff.isNull() | F.isnan(diff), F.lit(0.0))
        .when(diff == F.lit(_INF), F.lit(None).cast("double"))
        .when(diff > F.lit(0.0), diff)
        .otherwise(F.lit(0.0))
    )
    owed_c = F.col(owed).cast("double")
    frac = F.when(owed_c != F.lit(0.0), F.col(paid).cast("double") / owed_c)
    out = df.withColumns({"DAYS_PAST_DUE": dpd, "PAYMENT_FRACTION": finite_or_null(frac)})
    floats = [f.name for f in out.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return out.withColumns({c: finite_or_null(F.col(c)) for c in floats})


INSTALMENT = ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
# Less than this is no debt.
HALF_A_CENT = 0.005


def settle_installments(rows: DataFrame) -> DataFrame:
    """One row per instalment of cleaned payment rows: how many payments it had, what
    was paid in all and by the due day, what is owed, and the day on which it was
    settled. Rows that repeat a day and an amount are one payment."""
    day, amount = F.col("DAYS_ENTRY_PAYMENT"), F.col("AMT_PAYMENT")
    payments = rows.select(*INSTALMENT, day, amount).distinct()
    daily = payments.groupBy(*INSTALMENT, "DAYS_ENTRY_PAYMENT").agg(F.count(amount).alias("n"), F.sum(amount).alias("amount"))
    so_far = Window.partitionBy(*INSTALMENT).orderBy("DAYS_ENTRY_PAYMENT").rowsBetween(Window.unboundedPreceding, 0)
    enough = F.sum(F.when(day.isNotNull(), F.col("amount"))).over(so_far) >= F.col("AMT_INSTALMENT") - HALF_A_CENT
    settled = daily.withColumn("settled", F.when(day.isNotNull() & (F.col("n") > 0) & enough, day))

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0.0))

    sums = settled.groupBy(*INSTALMENT).agg(
        F.sum("n").alias("n_payments"),
        total("amount").alias("paid"),
        total(F.when(day <= F.col("DAYS_INSTALMENT"), F.col("amount"))).alias("paid_by_due"),
        F.min("settled").alias("settled_day"),
    )
    owed = F.col("AMT_INSTALMENT") - F.col("paid")
    return sums.select(
        *INSTALMENT, "n_payments", "paid", "paid_by_due", F.when(owed < HALF_A_CENT, 0.0).otherwise(owed).alias("owed"), "settled_day"
    )
