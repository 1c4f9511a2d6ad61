"""Streaming jobs over scoring requests.

Requests are read as a file stream with a declared schema. Scoring is
row-local (the batch job's code), de-duplication keeps what it emitted in the
last 24 hours, and hourly volume uses a 24-hour watermark so each
window is written once it is final. Progress lives in checkpoint folders, so
a stopped job resumes without loss or repeats."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from riskfold.plans import loan_config as cfg
from riskfold.plans import scoring as S
from riskfold.session import path_exists, scratch_path
from riskfold.sources.params import ScoringParams
from riskfold.sources.stored import list_dirs
from riskfold.sources.tables import conform, schema_of

REQUEST_FILES = "score_requests*.parquet"
DAY_MICROS = 24 * 3600 * 1_000_000


def request_stream(spark: SparkSession, source_dir: str, pattern: str = REQUEST_FILES, max_files: int | None = None) -> DataFrame:
    """Request files in ``source_dir`` matching ``pattern``, and all files in matching
    folders, as a stream by the declared schema."""
    reader = spark.readStream.schema(schema_of("score_requests"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform(reader.parquet(f"{source_dir.rstrip('/')}/{pattern}"), schema_of("score_requests"))


def _run(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    q.awaitTermination()
    return q


# --- continuous scoring -----------------------------------------------------


def start_scoring(
    spark: SparkSession, source_dir: str, out_dir: str, params: ScoringParams, pattern: str = REQUEST_FILES,
    max_files: int | None = None,
):
    """Start the scoring stream. Parameters are loaded and checked once at
    start; each micro-batch appends accepted scores to ``out_dir/scores`` and
    rejects with reasons to ``out_dir/quarantine``. Each batch is written to
    its own ``batch=<id>`` folder, so a batch replayed after a failure
    overwrites its own output instead of duplicating it."""
    scored = S.score_requests(request_stream(spark, source_dir, pattern, max_files), params)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where("accepted").select("request_id", "received_at", "accepted", "default_probability", "reasons").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/scores/batch={batch_id}")
        batch.where("NOT accepted").select(
            "request_id", "received_at", "channel", "body", "accepted", "default_probability", "reasons"
        ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    writer = scored.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_checkpoint")
    return writer


def read_scoring_output(spark: SparkSession, out_dir: str) -> DataFrame:
    cols = S.OUT_COLUMNS
    scores = spark.read.parquet(f"{out_dir}/scores").select(*cols)
    rejects = spark.read.parquet(f"{out_dir}/quarantine").select(*cols)
    return scores.unionByName(rejects)


def score_requests_stream(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID) -> DataFrame:
    out_dir = scratch_path(spark, "score-stream")
    _run(start_scoring(spark, base_dir, out_dir, S.model_params(spark, base_dir, model_id)))
    return read_scoring_output(spark, out_dir)


# --- de-duplication -------------------------------------------------------------


def _next_deliveries(rows: DataFrame, emitted: DataFrame) -> DataFrame:
    """Of each request id, the first row received more than 24 hours after the
    last emitted one; of rows received together, the one with the smallest
    body."""
    last = emitted.groupBy(F.col("request_id").alias("id")).agg(F.max("received_at").alias("last"))
    due = rows.join(last, F.col("request_id").eqNullSafe(F.col("id")), "left").where(
        "last IS NULL OR received_at > last + INTERVAL '24' HOUR"
    )
    first = F.min(F.struct("received_at", "body", "submitted_at", "channel"))
    return due.groupBy("request_id").agg(first.alias("first")).select("request_id", "first.*").select(*rows.columns)


def _dedup_state(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` left for the next: the emitted rows of its last
    24 hours, and the ``held`` rows of its latest receive time."""
    schema = StructType([*schema_of("score_requests").fields, StructField("held", BooleanType())])
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/state/{batch_id}")


def start_dedup(spark: SparkSession, source_dir: str, out_dir: str, pattern: str = REQUEST_FILES, max_files: int | None = None):
    """Emit each request unless an emitted delivery of the same id was received
    at most 24 hours before it. Requests arrive in order of receive time; those
    of a batch's latest receive time wait for the next batch, which may hold
    more of the same time. Rows without a receive time are never repeats.

    Each pass over a batch emits at most one row per id, so there are as many
    passes as an id has deliveries more than a day apart in one batch, and one
    more. A replayed batch overwrites its own output."""
    columns = schema_of("score_requests").fieldNames()
    micros = F.unix_micros("received_at")

    def settle(batch: DataFrame, batch_id: int) -> None:
        before = _dedup_state(spark, out_dir, batch_id - 1)
        rows = batch.unionByName(before.where("held").select(*columns)).persist()
        latest = rows.agg(F.max(micros)).first()[0] or 0
        ready = rows.where(micros < latest)
        folder = f"{out_dir}/rows/batch={batch_id}"
        emitted, step = before.where("NOT held").select(*columns), 0
        while True:
            found = _next_deliveries(ready, emitted)
            if step == 0:
                found = found.unionByName(rows.where("received_at IS NULL"))
            found.write.mode("overwrite").parquet(f"{folder}/pass={step}")
            if spark.read.schema(found.schema).parquet(f"{folder}/pass={step}").isEmpty():
                break
            written = [f"{folder}/pass={n}" for n in range(step + 1)]
            emitted = before.where("NOT held").select(*columns).union(spark.read.schema(found.schema).parquet(*written))
            step += 1
        recent = emitted.where(micros >= latest - DAY_MICROS).withColumn("held", F.lit(False))
        held = rows.where(micros == latest).withColumn("held", F.lit(True))
        recent.unionByName(held).write.mode("overwrite").parquet(f"{out_dir}/state/{batch_id}")
        rows.unpersist()

    return (
        request_stream(spark, source_dir, pattern, max_files)
        .writeStream.foreachBatch(settle)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )


def read_deduplicated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The requests that finished batches have emitted, and those still held
    for their receive time, as they stand if the input ends here."""
    schema = schema_of("score_requests")
    finished = [int(b) for b in list_dirs(spark, f"{out_dir}/state") if path_exists(spark, f"{out_dir}/state/{b}/_SUCCESS")]
    if not finished:
        return spark.createDataFrame([], schema)
    state = _dedup_state(spark, out_dir, max(finished))
    held, recent = (state.where(F.col("held") == h).select(*schema.fieldNames()) for h in (True, False))
    emitted = spark.read.schema(schema).parquet(f"{out_dir}/rows").where(F.col("batch") <= max(finished))
    return emitted.select(*schema.fieldNames()).unionByName(_next_deliveries(held, recent))


def request_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests without their redeliveries."""
    out_dir = scratch_path(spark, "dedup-stream")
    _run(start_dedup(spark, base_dir, out_dir))
    return read_deduplicated(spark, out_dir)


# --- hourly volume ---------------------------------------------------------------

VOLUME_COLUMNS = ["window_start", "channel", "n_rows", "n_accepted", "mean_probability"]


def _volume(scored: DataFrame) -> DataFrame:
    return scored.groupBy(F.window("submitted_at", "1 hour").alias("w"), "channel").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("accepted"), 1)).alias("n_accepted"),
        F.avg(F.when(F.col("accepted"), F.col("default_probability"))).alias("mean_probability"),
    ).select(F.col("w.start").alias("window_start"), "channel", "n_rows", "n_accepted", "mean_probability")


def start_volume(
    spark: SparkSession, source_dir: str, out_dir: str, params: ScoringParams, pattern: str = REQUEST_FILES,
    max_files: int | None = None,
):
    """Hourly windows on submitted_at with a 24-hour watermark, appended to
    ``out_dir/windows`` once final."""
    p = params
    stream = request_stream(spark, source_dir, pattern, max_files).where(F.col("submitted_at").isNotNull())
    scored = S.score_requests(stream.withWatermark("submitted_at", "24 hours"), p)
    return (
        _volume(scored)
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/windows")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .outputMode("append")
    )


def finish_open_windows(
    spark: SparkSession, requests: DataFrame, emitted: DataFrame, watermark: datetime | None, params: ScoringParams
) -> DataFrame:
    """At the end of the input, windows still waiting for the watermark are
    computed from the rows of the last day and added to the emitted ones."""
    recent = requests.where(F.col("submitted_at").isNotNull())
    if watermark is not None:
        since = int(watermark.replace(tzinfo=timezone.utc).timestamp()) - 2 * 86400
        recent = recent.where(F.col("submitted_at") >= F.timestamp_seconds(F.lit(since)))
    pending = _volume(S.score_requests(recent, params))
    pending = pending.join(emitted.select("window_start", "channel"), ["window_start", "channel"], "left_anti")
    return emitted.select(*VOLUME_COLUMNS).unionByName(pending.select(*VOLUME_COLUMNS))


def watermark_of(query) -> datetime | None:
    progress = query.lastProgress or {}
    text = (progress.get("eventTime") or {}).get("watermark")
    if not text:
        return None
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)


def read_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(
        "window_start timestamp, channel string, n_rows bigint, n_accepted bigint, mean_probability double"
    ).parquet(f"{out_dir}/windows")


def request_volume_windows(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID) -> DataFrame:
    out_dir = scratch_path(spark, "volume-stream")
    p = S.model_params(spark, base_dir, model_id)
    q = _run(start_volume(spark, base_dir, out_dir, p))
    wm = watermark_of(q)
    emitted = read_windows(spark, out_dir)
    return finish_open_windows(spark, S.requests_of(spark, base_dir), emitted, wm, p)
