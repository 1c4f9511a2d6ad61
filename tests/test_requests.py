import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.operators import linear
from riskfold.operators import requests as R
from riskfold.plans import scoring as S
from riskfold.sources.manifest import read_manifest
from riskfold.sources.params import InvalidParameters, ScoringParams, load_params

BASE = {"AMT_INCOME_TOTAL": 90000.0, "AMT_CREDIT": 100.0, "AMT_ANNUITY": 10.0, "DAYS_EMPLOYED": -200, "NAME_CONTRACT_TYPE": "Cash loans"}


def requests_df(spark, bodies):
    # Made-up scoring requests for the test.
    rows = [(f"r{i}", datetime(2026, 6, 1, i % 24), None, "web", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, submitted_at timestamp, channel string, body string")


def body(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def verdicts(spark, bodies):
    out = S.validated(requests_df(spark, bodies)).select("request_id", "accepted", "reasons").collect()
    return {r.request_id: (r.accepted, list(r.reasons)) for r in out}


def test_rejections(spark):
    bodies = [
        body(AMT_CREDIT=...),
        body(AMT_CREDIT=None),
        body(AMT_CREDIT="abc"),
        body(DAYS_EMPLOYED=1.5),
        body(NAME_CONTRACT_TYPE=3),
        body(META={"a": [1]}),
        body().replace("90000.0", "1e999"),
        '{"AMT_INCOME_TOTAL": 1, "AMT_CREDIT": ',
        "[1, 2]",
        body(NAME_TYPE_SUITE="Family", NAME_TYPE_SUITE_Family=1),
    ]
    v = verdicts(spark, bodies)
    assert v["r0"] == (False, ["AMT_CREDIT: missing"])
    assert v["r1"] == (False, ["AMT_CREDIT: null"])
    assert v["r2"] == (False, ["AMT_CREDIT: not a number"])
    assert v["r3"] == (False, ["DAYS_EMPLOYED: not a whole number"])
    assert v["r4"] == (False, ["NAME_CONTRACT_TYPE: not a string"])
    assert v["r5"] == (False, ["META: nested value"])
    assert v["r6"] == (False, ["AMT_INCOME_TOTAL: not finite"])
    assert v["r7"] == (False, ["body: not one JSON object"])
    assert v["r8"] == (False, ["body: not one JSON object"])
    assert v["r9"] == (False, ["NAME_TYPE_SUITE_Family: name clash"])


def test_acceptances(spark):
    bodies = [
        body(AMT_CREDIT="2.5"),
        body(DAYS_EMPLOYED=-200.0),
        body(DAYS_EMPLOYED="-200"),
        body(EXTRA_FIELD="anything", OTHER=None),
        "  " + body() + "\n",
        body()[:-1] + ', "AMT_CREDIT": 7.0}',
    ]
    v = verdicts(spark, bodies)
    assert all(acc for acc, _ in v.values()), v


def test_parsed_fields_and_repeated_field(spark):
    df = requests_df(spark, [body()[:-1] + ', "AMT_CREDIT": 7.0, "X": "y", "N": null}', body(DAYS_EMPLOYED="-15"), "oops"])
    out = S.R.parsed_fields(S.R.with_fields(S.validated(df))).orderBy("request_id").collect()
    assert out[0].parsed and out[0].AMT_CREDIT == 7.0 and out[0].extras == {"X": '"y"', "N": None}
    assert out[1].DAYS_EMPLOYED == -15
    assert not out[2].parsed and out[2].AMT_CREDIT is None and out[2].extras is None


def params(features, centers=None, scales=None, weights=None, bias=0.0):
    n = len(features)
    return ScoringParams("t", tuple(features), tuple(centers or [0.0] * n), tuple(scales or [1.0] * n), tuple(weights or [0.0] * n), bias)


def aligned(spark, record, features):
    df = requests_df(spark, [json.dumps({**BASE, **record})])
    fx = S.with_features(S.validated(df))
    p = params(features)
    return fx.select(linear.align(F.col("_x"), p).alias("x")).first().x


def test_one_hot_and_alignment(spark):
    assert aligned(spark, {"A": 2, "C": "x", "Z": 9}, ["C_x", "C_y", "A", "B"]) == [1.0, 0.0, 2.0, 0.0]
    assert aligned(spark, {"A": 2, "C": "x", "Z": 9}, ["C", "A"]) == [0.0, 2.0]
    assert aligned(spark, {"A": "2", "B": None}, ["A", "B", "A_2"]) == [0.0, 0.0, 1.0]
    assert aligned(spark, {"DAYS_EMPLOYED": 365243, "F": True}, ["DAYS_EMPLOYED", "F"]) == [0.0, 1.0]
    assert aligned(spark, {"AMT_CREDIT": "2.5"}, ["AMT_CREDIT", "NAME_CONTRACT_TYPE_Cash loans"]) == [2.5, 1.0]


def test_scaling_and_logistic_score(spark):
    df = spark.createDataFrame([([0.0],)], "x array<double>")
    p = params(["a"], centers=[10.0], scales=[5.0])
    assert df.select(linear.scale(F.col("x"), p).alias("s")).first().s == [-2.0]
    q = params(["a", "b"], weights=[0.5, -0.25])
    z = spark.createDataFrame([([1.0, 2.0],), ([1000.0, -4000.0],), ([-1000.0, 4000.0],)], "x array<double>")
    vals = [r.z for r in z.select(linear.linear_score(F.col("x"), q).alias("z")).collect()]
    assert vals[0] == 0.0
    probs = [r.p for r in z.select(linear.sigmoid(linear.linear_score(F.col("x"), q)).alias("p")).collect()]
    assert probs[0] == 0.5 and probs[1] == 1.0 and probs[2] == 0.0


def test_parameter_checks(spark):
    schema = "model_id string, position int, feature string, center double, scale double, weight double, bias double"
    good = [("m", 1, "a", 0.0, 1.0, 0.1, 0.5), ("m", 2, "b", 0.0, 2.0, 0.2, 0.5)]
    assert load_params(spark.createDataFrame(good, schema), "m").features == ("a", "b")
    bad_sets = [
        [],
        [("m", 1, "a", 0.0, 1.0, 0.1, 0.5), ("m", 3, "b", 0.0, 2.0, 0.2, 0.5)],
        [("m", 1, "a", 0.0, 1.0, 0.1, 0.5), ("m", 2, "a", 0.0, 2.0, 0.2, 0.5)],
        [("m", 1, "a", 0.0, 0.0, 0.1, 0.5)],
        [("m", 1, "a", 0.0, float("nan"), 0.1, 0.5)],
        [("m", 1, "a", 0.0, 1.0, 0.1, 0.5), ("m", 2, "b", 0.0, 2.0, 0.2, 0.6)],
    ]
    for rows in bad_sets:
        with pytest.raises(InvalidParameters):
            load_params(spark.createDataFrame(rows, schema), "m")


def test_batch_scores_all_rows(spark, small_dir):
    out = S.score_requests_batch(spark, small_dir).collect()
    raw = S.requests_of(spark, small_dir).count()
    assert len(out) == raw
    for r in out:
        if r.accepted:
            assert 0.0 <= r.default_probability <= 1.0 and r.reasons == []
        else:
            assert r.default_probability is None and r.reasons


def test_score_applications_in_unit_range(spark, small_dir):
    vals = [r.default_probability for r in S.score_applications(spark, small_dir).collect()]
    assert vals and all(0.0 <= v <= 1.0 for v in vals)


def test_scaler_fit_by_smallest_and_largest(spark):
    rows = [(1, 5.0, 3, "x", "a"), (2, None, 3, "x", "b"), (3, -5.0, 3, "x", None)]
    apps = spark.createDataFrame(rows, "SK_ID_CURR long, amount double, same int, always string, some string")
    found = {r.feature: (r.center, r.scale) for r in S.scaler_fit_of(apps, min_max=True).collect()}
    assert found == {
        "amount": (-5.0, 10.0), "same": (3.0, 1.0), "always_x": (1.0, 1.0), "some_a": (0.0, 1.0), "some_b": (0.0, 1.0),
    }


def test_scaler_fit_layout(spark, small_dir):
    rows = S.scaler_fit(spark, small_dir).orderBy("position").collect()
    names = [r.feature for r in rows]
    assert names[0] == "CNT_CHILDREN" and "SK_ID_CURR" not in names and "TARGET" not in names
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.scale > 0 for r in rows)


def test_logistic_fit_equals_one_on_dense_scaled_features(spark):
    # Made-up applicants: whoever has many children or works as "b" defaults more often.
    rows = [(i, int((i * 7 % 10) < 2 + 3 * (i % 3 == 1) + i % 4), i % 4, None if i % 5 == 0 else "abc"[i % 3], None, 1.0) for i in range(400)]
    apps = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, children int, job string, nothing string, same double")
    params = S.fit_scoring_params_of(apps, "m").orderBy("position").collect()
    assert [r.feature for r in params] == ["children", "same", "job_a", "job_b", "job_c"]
    assert len({r.bias for r in params}) == 1

    x = np.array([[r[2], 1.0, *(float(r[3] == job) for job in "abc")] for r in rows])
    x = np.column_stack([(x - [r.center for r in params]) / [r.scale for r in params], np.ones(len(x))])
    y, w, penalty = np.array([r[1] for r in rows]), np.zeros(6), 0.001 * np.diag([1.0] * 5 + [0.0])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + penalty, x.T @ (p - y) / len(x) + penalty @ w)
    assert [*(r.weight for r in params), params[0].bias] == pytest.approx(w.tolist(), abs=1e-3)


def test_scoring_parameters_are_stored_with_their_manifest(spark, small_dir, tmp_folder):
    S.fit_scoring_params_job(spark, small_dir, f"{tmp_folder}/params", f"{tmp_folder}/manifest")
    p = load_params(spark.read.parquet(f"{tmp_folder}/params"), "m_fit")
    assert list(p.features) == read_manifest(spark, f"{tmp_folder}/manifest")
    assert list(p.features) == [r.feature for r in S.scaler_fit(spark, small_dir).orderBy("position").collect()]


def test_rejection_reason_counts(spark):
    bodies = [body(), body(AMT_CREDIT=...), body(AMT_CREDIT=None, META=[1]), "not json"]
    v = S.prepared(requests_df(spark, bodies))
    rows = {(r.field): (r.n_rejected, r.n_rows) for r in S.rejection_reasons_of(v).collect()}
    assert rows == {"AMT_CREDIT": (2, 4), "META": (1, 4), "body": (1, 4)}


def test_score_drift_counts(spark, small_dir):
    drift = S.score_drift_by_day(spark, small_dir).collect()
    batch = S.score_requests_batch(spark, small_dir).collect()
    assert sum(r.n_rows for r in drift) == len(batch)
    assert sum(r.n_accepted for r in drift) == sum(1 for r in batch if r.accepted)
    for r in drift:
        if r.n_accepted:
            q = r.quartiles
            assert q[0] <= q[1] <= q[2] and 0.0 <= r.mean_probability <= 1.0
