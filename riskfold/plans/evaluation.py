"""Discrimination of the external score against default: exact ROC AUC
overall and per contract type, and a fast binned AUC for very large
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.metrics import roc_auc, roc_auc_binned
from riskfold.plans import loan_config as cfg
from riskfold.sources.tables import read_table

SCORE_COLUMN = "EXT_SOURCE_2"


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = read_table(spark, base_dir, "applications")
    # A lower external score means higher risk, so the risk score is its negative.
    return apps.select("NAME_CONTRACT_TYPE", cfg.LABEL, (-F.col(SCORE_COLUMN)).alias("_risk"))


def roc_auc_ext_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return roc_auc(_scored(spark, base_dir), "_risk", cfg.LABEL)


def roc_auc_by_contract_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return roc_auc(_scored(spark, base_dir), "_risk", cfg.LABEL, ["NAME_CONTRACT_TYPE"])


def roc_auc_binned_ext_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return roc_auc_binned(_scored(spark, base_dir), "_risk", cfg.LABEL)
