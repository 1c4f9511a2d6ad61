"""Jobs that are run again, interrupted or given changed tables."""

import math
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskfold.functions.json_fields import parse_object
from riskfold.operators.metrics import roc_auc, roc_auc_binned
from riskfold.plans import features, scoring, training
from riskfold.sources.tables import read_csv_table, read_table, schema_of


def test_only_a_whole_object_is_a_body(spark):
    # Made-up bodies, most of them broken on purpose.
    good = ['{"a":1}', ' {"a":[1,2]}\n', "{}"]
    bad = ['{"a":1} xyz', '{"a":1} {"b":2}', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1', "[1]", "1", "", " ", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(good + bad)], "i int, body string")
    accepted = df.where(parse_object(F.col("body")).isNotNull()).select("i").collect()
    assert sorted(r.i for r in accepted) == list(range(len(good)))


def test_a_repeated_scoring_run_replaces_itself(spark, small_dir, tmp_folder):
    n = read_table(spark, small_dir, "score_requests").count()
    for run in ("a", "a", "b"):
        scored = scoring.score_requests_job(spark, small_dir, f"{tmp_folder}/s", f"{tmp_folder}/q", run_id=run)
        assert scored.count() == n


def test_models_belong_to_the_rows_they_were_fitted_on(spark, small_dir, tmp_folder):
    for name in features.TRAINING_TABLES:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.repartition(3).write.parquet(f"{tmp_folder}/{name}.parquet")
    folder = training.models_folder(spark, small_dir)
    assert training.models_folder(spark, tmp_folder) == folder
    table.limit(1).write.mode("append").parquet(f"{tmp_folder}/{name}.parquet")
    assert training.models_folder(spark, tmp_folder) != folder
    with pytest.raises(PySparkException):
        training.models_folder(spark, f"{tmp_folder}/nothing")


def test_binned_auc_with_outliers_and_ties(spark):
    rng = random.Random(3)
    rows = [(rng.gauss(y, 1.5), y) for y in (rng.random() < 0.2 for _ in range(4000))]
    rows += [(0.25, rng.random() < 0.5) for _ in range(2000)]
    rows += [(1e9, True), (math.inf, False), (math.inf, True), (-math.inf, False)] * 5
    df = spark.createDataFrame([(s, int(y)) for s, y in rows], "s double, y int")
    assert abs(roc_auc_binned(df, "s", "y").first().auc - roc_auc(df, "s", "y").first().auc) < 0.002


def test_csv_whole_numbers_and_missing_tokens(spark, tmp_folder):
    columns = schema_of("card_balances").names
    line = lambda month, balance: ",".join(
        {"MONTHS_BALANCE": month, "AMT_BALANCE": balance, "NAME_CONTRACT_STATUS": "Active"}.get(c, "7") for c in columns
    )
    text = lambda *lines: spark.createDataFrame([("\n".join([",".join(columns), *lines]),)], "value string").coalesce(1)
    text(line("-100.0", "n/a"), line("<NA>", "2.5")).write.text(f"{tmp_folder}/good.csv")
    text(line("-100.5", "1")).write.text(f"{tmp_folder}/bad.csv")
    rows = read_csv_table(spark, f"{tmp_folder}/good.csv", "card_balances").collect()
    assert sorted((r.MONTHS_BALANCE or 0, r.AMT_BALANCE or 0) for r in rows) == [(-100, 0), (0, 2.5)]
    with pytest.raises(PySparkException):
        read_csv_table(spark, f"{tmp_folder}/bad.csv", "card_balances").collect()


def test_binned_auc_where_scores_lie_close_together(spark):
    # Made-up scores: nearly all differ by less than a bin's width, and the label follows them.
    rows = [(100 + i * 1e-6, int(i % 7 == 0 or i > 1500)) for i in range(2000)] + [(-float("inf"), 1), (float("inf"), 0), (0.0, 1)]
    df = spark.createDataFrame(rows, "s double, y int")
    exact, binned = roc_auc(df, "s", "y").first(), roc_auc_binned(df, "s", "y").first()
    assert abs(exact.auc - 0.5) > 0.1 and abs(binned.auc - exact.auc) < 0.002
    assert (binned.n_pos, binned.n_neg) == (exact.n_pos, exact.n_neg)
    assert tuple(roc_auc_binned(df.where("y = 0"), "s", "y").first()) == (0, exact.n_neg, None)
    assert tuple(roc_auc_binned(df.limit(0), "s", "y").first()) == (0, 0, None)
