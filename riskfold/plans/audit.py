"""Checks of the training tables before a model is fitted on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.plans import loan_config as cfg
from riskfold.plans.features import TRAINING_TABLES
from riskfold.sources.tables import read_table

# Columns that should name one record each.
RECORD_IDS = {"applications": "SK_ID_CURR", "bureau": "SK_ID_BUREAU", "previous_applications": "SK_ID_PREV"}


def _audit(name: str, table: DataFrame, applicants: DataFrame) -> DataFrame:
    """One row of counts. Rows are compared by a digest of all their values, so
    that only digests are shuffled, and repeated ones are combined before."""
    digest = F.sha2(F.to_json(F.struct(*(F.col(f"`{c}`") for c in table.columns)), {"ignoreNullFields": "false"}), 256)
    record = F.col(RECORD_IDS[name]) if name in RECORD_IDS else F.lit(None).cast("long")
    kinds = table.groupBy(digest.alias("digest"), record.alias("record"), F.col(cfg.KEY).alias("applicant")).agg(F.count("*").alias("n"))
    known = applicants.select(F.col(cfg.KEY).alias("applicant"), F.lit(True).alias("known"))
    by_record = (
        kinds.join(known, "applicant", "left")
        .groupBy("record", F.when(F.col("record").isNull(), F.pmod(F.xxhash64("digest"), F.lit(1024))).alias("part"))
        .agg(
            F.sum("n").alias("rows"),
            F.count("*").alias("kinds"),
            F.sum(F.when(F.col("applicant").isNull(), F.col("n")).otherwise(0)).alias("nobody"),
            F.sum(F.when(F.col("applicant").isNotNull() & F.col("known").isNull(), F.col("n")).otherwise(0)).alias("orphans"),
        )
    )
    conflicts = F.count(F.when(F.col("record").isNotNull() & (F.col("kinds") > 1), 1)) if name in RECORD_IDS else F.lit(None).cast("long")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return by_record.agg(
        total("rows").alias("n_rows"),
        total(F.col("rows") - F.col("kinds")).alias("n_repeated"),
        conflicts.alias("n_conflicting_ids"),
        total("nobody").alias("n_no_applicant"),
        total("orphans").alias("n_orphan"),
    ).select(F.lit(name).alias("table_name"), "*")


def audit_input_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per training table: its rows, those that only repeat others, ids that
    stand for different records, rows of nobody, and rows of unknown applicants."""
    applicants = read_table(spark, base_dir, "applications").select(cfg.KEY).where(F.col(cfg.KEY).isNotNull()).distinct()
    return reduce(DataFrame.union, (_audit(n, read_table(spark, base_dir, n), applicants) for n in TRAINING_TABLES))
