from datetime import datetime, timedelta

from pyspark.sql import functions as F

from riskfold.plans import features as fp
from riskfold.plans import scoring as S
from riskfold.streaming import installments_stream as IS
from riskfold.streaming import requests_stream as RS
from riskfold.streaming import upserts as U

OUT = ["request_id", "received_at", "accepted", "default_probability", "reasons"]


def as_set(df, cols):
    return sorted(tuple(r) if not isinstance(r, tuple) else r for r in df.select(*cols).collect())


def stage_requests(spark, small_dir, folder, parts):
    """Split the request table into ``parts`` files by receive time."""
    req = S.requests_of(spark, small_dir)
    ordered = sorted(req.collect(), key=lambda r: (r.received_at, r.request_id))
    size = -(-len(ordered) // parts)
    files = []
    for i in range(parts):
        chunk = ordered[i * size : (i + 1) * size]
        files.append(spark.createDataFrame(chunk, req.schema))
    return files


def write_file(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging_{name}")
    import glob
    import shutil

    part = glob.glob(f"{folder}/staging_{name}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}")


def test_stream_scoring_equals_batch_after_restart(spark, small_dir, tmp_folder):
    p = S.model_params(spark, small_dir, "m_v2")
    files = stage_requests(spark, small_dir, tmp_folder, 3)
    src, out = f"{tmp_folder}/src", f"{tmp_folder}/out"
    write_file(files[0], src, "score_requests_a.parquet")
    RS._run(RS.start_scoring(spark, src, out, p))
    first = RS.read_scoring_output(spark, out).count()
    assert first == files[0].count()
    write_file(files[1], src, "score_requests_b.parquet")
    write_file(files[2], src, "score_requests_c.parquet")
    RS._run(RS.start_scoring(spark, src, out, p, max_files=1))
    RS._run(RS.start_scoring(spark, src, out, p))
    streamed = RS.read_scoring_output(spark, out)
    batch = S.score_requests(S.requests_of(spark, small_dir), p)
    assert streamed.count() == batch.count()
    key = ["request_id", "received_at", "accepted"]
    assert as_set(streamed, key) == as_set(batch, key)
    probs_s = {(r.request_id, r.received_at): r.default_probability for r in streamed.collect()}
    for r in batch.collect():
        a, b = probs_s[(r.request_id, r.received_at)], r.default_probability
        assert (a is None and b is None) or abs(a - b) < 1e-12


def test_dedup_rules_hold_wherever_the_input_is_cut(spark, tmp_folder):
    t0 = datetime(2026, 6, 1)
    day, ms = timedelta(hours=24), timedelta(milliseconds=1)
    # Made-up deliveries in order of receive time, and whether each is emitted.
    rows = [
        ("a", t0, "{}", True),
        ("d", t0 + 0.1 * ms, "{2}", True),
        ("d", t0 + 0.6 * ms, "{1}", False),
        ("b", t0 + timedelta(hours=1), '{"z": 1}', False),
        ("b", t0 + timedelta(hours=1), '{"a": 1}', True),
        ("a", t0 + day, "{}", False),
        ("d", t0 + day + 0.4 * ms, "{}", True),
        ("a", t0 + 2 * day, "{}", True),
        ("c", t0 + 2 * day, "{2}", False),
        ("c", t0 + 2 * day, "{1}", True),
    ]
    schema = "request_id string, received_at timestamp, submitted_at timestamp, channel string, body string"
    frame = lambda part: spark.createDataFrame([(i, t, None, "web", body) for i, t, body, _ in part], schema)
    expected = sorted((i, t, body) for i, t, body, emitted in rows if emitted)

    def result(out):
        return sorted((r.request_id, r.received_at, r.body) for r in RS.read_deduplicated(spark, out).collect())

    write_file(frame(rows), f"{tmp_folder}/whole", "score_requests_1.parquet")
    RS._run(RS.start_dedup(spark, f"{tmp_folder}/whole", f"{tmp_folder}/out-whole"))
    assert result(f"{tmp_folder}/out-whole") == expected

    src, out = f"{tmp_folder}/single", f"{tmp_folder}/out-single"
    for n, row in enumerate(rows):
        write_file(frame([row]), src, f"score_requests_{n}.parquet")
        if n == 4:
            RS._run(RS.start_dedup(spark, src, out, max_files=1))
    RS._run(RS.start_dedup(spark, src, out, max_files=1))
    assert result(out) == expected
    RS._run(RS.start_dedup(spark, src, out))
    assert result(out) == expected


def test_volume_windows_equal_batch(spark, small_dir):
    got = RS.request_volume_windows(spark, small_dir)
    p = S.model_params(spark, small_dir, "m_v2")
    req = S.requests_of(spark, small_dir).where(F.col("submitted_at").isNotNull())
    expect = RS._volume(S.score_requests(req, p))
    cols = ["window_start", "channel", "n_rows", "n_accepted"]
    assert as_set(got, cols) == as_set(expect, cols)
    assert got.count() == got.select("window_start", "channel").distinct().count()


def test_installment_stream_equals_batch(spark, small_dir, tmp_folder):
    rows = fp.load(spark, small_dir, "installments")
    src, out = f"{tmp_folder}/src", f"{tmp_folder}/out"
    write_file(rows.where("DAYS_INSTALMENT < -1000"), src, "installments_1.parquet")
    IS.start_installment_rollup(spark, src, out).trigger(availableNow=True).start().awaitTermination()
    write_file(rows.where("NOT (DAYS_INSTALMENT < -1000)"), src, "installments_2.parquet")
    IS.start_installment_rollup(spark, src, out).trigger(availableNow=True).start().awaitTermination()
    streamed = {r.SK_ID_CURR: r for r in IS.current_rollup(spark, out).collect()}
    batch = {r.SK_ID_CURR: r for r in fp.installment_rollup(spark, small_dir).collect()}
    assert streamed.keys() == batch.keys()
    for k, r in batch.items():
        for name, v in r.asDict().items():
            w = streamed[k][name]
            assert (v is None and w is None) or abs(v - w) <= 1e-9 * max(1.0, abs(v))


def test_installment_stream_reads_a_table_of_several_files(spark, small_dir, tmp_folder):
    fp.load(spark, small_dir, "installments").repartition(3).write.parquet(f"{tmp_folder}/installments.parquet")
    columns = ["SK_ID_CURR", "INSTAL_SK_ID_PREV_COUNT", "INSTAL_DAYS_PAST_DUE_MAX"]
    expected = as_set(fp.installment_rollup(spark, small_dir), columns)
    assert expected and as_set(IS.installment_rollup_stream(spark, tmp_folder), columns) == expected


def test_request_streams_read_a_table_of_several_files(spark, small_dir, tmp_folder):
    S.requests_of(spark, small_dir).repartition(3).write.parquet(f"{tmp_folder}/score_requests.parquet")
    spark.read.parquet(f"{small_dir}/score_params.parquet").write.parquet(f"{tmp_folder}/score_params.parquet")
    columns = ["request_id", "received_at", "accepted"]
    expected = as_set(S.score_requests_batch(spark, small_dir), columns)
    assert expected and as_set(RS.score_requests_stream(spark, tmp_folder), columns) == expected
    assert as_set(RS.request_dedup_stream(spark, tmp_folder), columns[:2]) == as_set(RS.request_dedup_stream(spark, small_dir), columns[:2])


def test_installment_upsert_equals_full_rollup(spark, small_dir):
    merged = {r.SK_ID_CURR: r for r in U.installment_features_upsert(spark, small_dir).collect()}
    batch = {r.SK_ID_CURR: r for r in fp.installment_rollup(spark, small_dir).collect()}
    assert merged.keys() == batch.keys()
    for k, r in batch.items():
        for name, v in r.asDict().items():
            w = merged[k][name]
            assert (v is None and w is None) or abs(v - w) <= 1e-9 * max(1.0, abs(v))


def test_request_scores_upsert_is_idempotent(spark, small_dir, tmp_folder):
    p = S.model_params(spark, small_dir, "m_v2")
    scored = S.score_requests(S.requests_of(spark, small_dir), p)
    table = f"{tmp_folder}/scores"
    U.merge_request_scores(spark, table, scored)
    once = as_set(U.read_request_scores(spark, table), ["request_id", "last_received_at", "deliveries", "accepted"])
    U.merge_request_scores(spark, table, scored.orderBy(F.rand(3)))
    twice = as_set(U.read_request_scores(spark, table), ["request_id", "last_received_at", "deliveries", "accepted"])
    assert once == twice
    assert len(once) == scored.select("request_id").distinct().count()


def test_volume_windows_survive_restart(spark, small_dir, tmp_folder):
    p = S.model_params(spark, small_dir, "m_v2")
    files = stage_requests(spark, small_dir, tmp_folder, 2)
    src, out = f"{tmp_folder}/src", f"{tmp_folder}/out"
    write_file(files[0], src, "score_requests_a.parquet")
    RS._run(RS.start_volume(spark, src, out, p))
    write_file(files[1], src, "score_requests_b.parquet")
    q = RS._run(RS.start_volume(spark, src, out, p))
    got = RS.finish_open_windows(spark, S.requests_of(spark, small_dir), RS.read_windows(spark, out), RS.watermark_of(q), p)
    req = S.requests_of(spark, small_dir).where(F.col("submitted_at").isNotNull())
    expect = RS._volume(S.score_requests(req, p))
    cols = ["window_start", "channel", "n_rows", "n_accepted"]
    assert as_set(got, cols) == as_set(expect, cols)
