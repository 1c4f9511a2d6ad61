"""Scoring requests with the stored boosted trees: a request's fields are typed like
the applications the trees were fitted on, and its applicant's history is looked
up."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions import json_fields as J
from riskfold.operators import boosting
from riskfold.operators import requests as R
from riskfold.plans import features as fp
from riskfold.plans import loan_config as cfg
from riskfold.plans.scoring import requests_of, validated, write_quarantine, write_scores
from riskfold.plans.training import trained_model
from riskfold.plans.tree_scoring import score_table
from riskfold.session import scratch_path
from riskfold.sources.tables import schema_of


def _typed_fields(requests: DataFrame) -> DataFrame:
    """Validated requests with the required fields, the applicant's id, and all other
    fields in a map of number and text. Written out by the caller, so that a body is
    parsed once."""
    fields = F.transform(
        "_f", lambda e: F.struct(e["key"], F.struct(F.when(J.is_number_type(e["t"]), e["d"]).alias("number"), e["s"].alias("text")))
    )
    v = validated(requests)
    key_is_number = J.is_number_type(J.json_type(F.try_element_at(F.col("_m"), F.lit(cfg.KEY))))
    required = {n: R.required_double(n) for n in cfg.REQUEST_DOUBLES}
    required |= {cfg.REQUEST_WHOLE: R.required_whole(cfg.REQUEST_WHOLE), cfg.REQUEST_TEXT: R.required_text(cfg.REQUEST_TEXT)}
    required[cfg.KEY] = F.when(key_is_number, R.required_whole(cfg.KEY))
    accepted = F.col("accepted")
    return v.select(
        *requests.columns,
        "accepted",
        "reasons",
        *(F.when(accepted, c).alias(n) for n, c in required.items()),
        F.when(accepted, F.map_from_entries(fields)).alias("_fields"),
    )


def _application_column(field: T.StructField) -> Column:
    """The field as the type of its column; missing if it is of another type."""
    value = F.try_element_at(F.col("_fields"), F.lit(field.name))
    if isinstance(field.dataType, T.StringType):
        return value["text"]
    number = value["number"]
    if isinstance(field.dataType, T.IntegralType):
        return F.when(number == F.floor(number), number).try_cast(field.dataType)
    return number


def requests_as_applications(typed: DataFrame, keep: list[str]) -> DataFrame:
    """Accepted requests with the columns of ``applications`` but the label."""
    ready = {*cfg.REQUEST_DOUBLES, cfg.REQUEST_WHOLE, cfg.REQUEST_TEXT, cfg.KEY}
    fields = [f for f in schema_of("applications") if f.name != cfg.LABEL]
    columns = [F.col(f.name) if f.name in ready else _application_column(f).alias(f.name) for f in fields]
    return typed.where("accepted").select(*keep, *columns)


def history_of(spark: SparkSession, base_dir: str, ids: DataFrame) -> DataFrame:
    """The history rollups of the applicants in ``ids`` only."""
    tables = fp.history_inputs(spark, base_dir)
    return fp.history_features_from({name: t.join(ids, cfg.KEY, "left_semi") for name, t in tables.items()})


def score_requests_with_trees(
    spark: SparkSession, base_dir: str, scores_path: str | None = None, quarantine_path: str | None = None,
    run_id: str | None = None, settings: boosting.Settings = cfg.TREES,
) -> DataFrame:
    """Validate all requests and score the accepted ones with the stored trees,
    prepared as in training. Scores and rejected requests go to tables of their own,
    each into the part of this run; repeating a run under its ``run_id`` replaces it."""
    run_id = run_id or uuid.uuid4().hex
    scores_path = f"{scores_path or scratch_path(spark, 'tree-scores')}/run={run_id}"
    quarantine_path = f"{quarantine_path or scratch_path(spark, 'quarantine')}/run={run_id}"
    model = trained_model(spark, base_dir, settings=settings)

    work = scratch_path(spark, "typed-requests")
    _typed_fields(requests_of(spark, base_dir)).write.parquet(work)
    typed = spark.read.parquet(work)
    accepted = requests_as_applications(typed, ["request_id", "received_at", "accepted"])
    ids = accepted.where(F.col(cfg.KEY).isNotNull()).select(cfg.KEY).distinct()
    wide = fp.wide_table_of(accepted, history_of(spark, base_dir, ids))
    write_scores(score_table(spark, model, wide).withColumnRenamed("score", "default_probability"), scores_path)
    write_quarantine(typed, quarantine_path)

    scores = spark.read.parquet(scores_path).select("request_id", "received_at", F.lit(True).alias("accepted"), "default_probability")
    rejected = spark.read.parquet(quarantine_path).select("request_id", "received_at", F.lit(False), F.lit(None).cast("double"))
    return scores.union(rejected)
