"""Stored tables merged by key.

``merge_installment_delivery`` keeps the installment rollup current as new
payment rows arrive: the stored table holds mergeable partial state per
applicant (counts, sums, minima, maxima and non-null counts for the means),
a delivery is rolled up on its own and combined with the stored state in one
keyed aggregation, and the ids of applied deliveries are recorded so a
repeated delivery is ignored.

``merge_request_scores`` keeps one current score per request id: the stored
table remembers each distinct delivery (receive time and body digest) and
the winning delivery; the latest receive time wins, ties going to the
greatest body. Merging is a union plus a keyed aggregation, so merging the
same rows again, or in another order, changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.installments import clean_installments
from riskfold.plans import loan_config as cfg
from riskfold.plans import scoring as S
from riskfold.session import scratch_path
from riskfold.sources import stored
from riskfold.sources.tables import read_table

# --- installment features -------------------------------------------------------

_STATE_COLS = [
    "n_prev", "dpd_max", "dpd_sum", "dpd_n", "pf_sum", "pf_n", "pf_min", "amt_sum", "amt_n",
]


def _partial_state(rows: DataFrame) -> DataFrame:
    c = clean_installments(rows).where(F.col(cfg.KEY).isNotNull())
    return c.groupBy(cfg.KEY).agg(
        F.count("SK_ID_PREV").alias("n_prev"),
        F.max("DAYS_PAST_DUE").alias("dpd_max"),
        F.coalesce(F.sum("DAYS_PAST_DUE"), F.lit(0.0)).alias("dpd_sum"),
        F.count("DAYS_PAST_DUE").alias("dpd_n"),
        F.coalesce(F.sum("PAYMENT_FRACTION"), F.lit(0.0)).alias("pf_sum"),
        F.count("PAYMENT_FRACTION").alias("pf_n"),
        F.min("PAYMENT_FRACTION").alias("pf_min"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("amt_sum"),
        F.count("AMT_PAYMENT").alias("amt_n"),
    )


def _combine(states: DataFrame) -> DataFrame:
    return states.groupBy(cfg.KEY).agg(
        F.sum("n_prev").alias("n_prev"),
        F.max("dpd_max").alias("dpd_max"),
        F.sum("dpd_sum").alias("dpd_sum"),
        F.sum("dpd_n").alias("dpd_n"),
        F.sum("pf_sum").alias("pf_sum"),
        F.sum("pf_n").alias("pf_n"),
        F.min("pf_min").alias("pf_min"),
        F.sum("amt_sum").alias("amt_sum"),
        F.sum("amt_n").alias("amt_n"),
    )


def installment_features_view(state: DataFrame) -> DataFrame:
    def mean(s, n):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))

    return state.select(
        cfg.KEY,
        F.col("n_prev").cast("long").alias("INSTAL_SK_ID_PREV_COUNT"),
        F.col("dpd_max").alias("INSTAL_DAYS_PAST_DUE_MAX"),
        mean("dpd_sum", "dpd_n").alias("INSTAL_DAYS_PAST_DUE_MEAN"),
        F.col("dpd_sum").alias("INSTAL_DAYS_PAST_DUE_SUM"),
        mean("pf_sum", "pf_n").alias("INSTAL_PAYMENT_FRACTION_MEAN"),
        F.col("pf_min").alias("INSTAL_PAYMENT_FRACTION_MIN"),
        mean("amt_sum", "amt_n").alias("INSTAL_AMT_PAYMENT_MEAN"),
        F.col("amt_sum").alias("INSTAL_AMT_PAYMENT_SUM"),
    )


def delivery_fingerprint(rows: DataFrame) -> str:
    """An order-independent content id for a delivery of rows."""
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{r.n}-{r.h}"


def merge_installment_delivery(spark: SparkSession, table: str, rows: DataFrame, delivery_id: str | None = None) -> bool:
    """Merge a delivery of payment rows into the stored table; returns False
    (and changes nothing) when the delivery was applied before."""
    return stored.merge(
        spark, table, cfg.KEY, {"state": (_partial_state(rows), _combine)}, delivery_id or delivery_fingerprint(rows)
    )


def read_installment_features(spark: SparkSession, table: str) -> DataFrame:
    return installment_features_view(stored.read_sheet(spark, table, "state"))


def installment_features_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the table from the older payments, merge the rest, and apply the
    second delivery once more to show a repeat is ignored."""
    rows = read_table(spark, base_dir, "installments")
    first = rows.where(F.col("DAYS_INSTALMENT") < -1000)
    second = rows.where(~(F.col("DAYS_INSTALMENT") < -1000) | F.col("DAYS_INSTALMENT").isNull())
    table = scratch_path(spark, "installment-features")
    merge_installment_delivery(spark, table, first, "older-payments")
    merge_installment_delivery(spark, table, second, "recent-payments")
    merge_installment_delivery(spark, table, second, "recent-payments")
    return read_installment_features(spark, table)


# --- request scores -------------------------------------------------------------


def _latest_delivery(rows: DataFrame) -> DataFrame:
    delivery = F.struct("received_at", "body", "accepted", "default_probability")
    winner = F.max_by(delivery, F.struct("received_at", "body")).alias("w")
    return rows.groupBy("request_id").agg(winner).select("request_id", "w.*")


def merge_request_scores(spark: SparkSession, table: str, scored: DataFrame) -> None:
    """Merge scored deliveries (request_id, received_at, body, accepted,
    default_probability) into the stored table."""
    seen = scored.select("request_id", "received_at", F.md5("body").alias("body_md5"))
    latest = scored.select("request_id", "received_at", "body", "accepted", "default_probability")
    stored.merge(
        spark, table, "request_id", {"seen": (seen, lambda rows: rows.distinct()), "latest": (_latest_delivery(latest), _latest_delivery)}
    )


def read_request_scores(spark: SparkSession, table: str) -> DataFrame:
    """One row per request id, with the number of its distinct deliveries."""
    counts = stored.read_sheet(spark, table, "seen").groupBy("request_id").agg(F.count(F.lit(1)).alias("deliveries"))
    return stored.read_sheet(spark, table, "latest").join(counts, "request_id").select(
        "request_id", F.col("received_at").alias("last_received_at"), "deliveries", "accepted", "default_probability"
    )


def request_scores_upsert(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID) -> DataFrame:
    """Merge the first half of the scored requests, then all of them (the
    first half again included), into a new stored table."""
    p = S.model_params(spark, base_dir, model_id)
    scored = S.score_requests(S.requests_of(spark, base_dir), p)
    table = scratch_path(spark, "request-scores")
    cut = scored.agg(F.percentile_approx(F.unix_seconds("received_at"), 0.5)).first()[0]
    merge_request_scores(spark, table, scored.where(F.unix_seconds("received_at") <= F.lit(cut)))
    merge_request_scores(spark, table, scored)
    return read_request_scores(spark, table)
