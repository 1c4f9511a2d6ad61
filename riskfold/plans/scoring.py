"""Scoring jobs: validate and score JSON requests with a stored logistic
model, fit the request encoder, scaler and weights on applications, and
score applications the way requests are prepared.

All request steps are row-local projections: no shuffle, no state, the
same code for a batch and for a stream."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfold.functions.json_fields import last_value_wins
from riskfold.functions.numeric import is_finite
from riskfold.operators import linear
from riskfold.operators import requests as R
from riskfold.operators.encode import apply_codes, category_levels, level_counts
from riskfold.plans import loan_config as cfg
from riskfold.session import scratch_path
from riskfold.sources.manifest import write_manifest_frame
from riskfold.sources.params import ScoringParams, load_params, params_frame
from riskfold.sources.tables import read_table, string_columns

OUT_COLUMNS = ["request_id", "received_at", "accepted", "default_probability", "reasons"]


# --- requests ---------------------------------------------------------------


def requests_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_requests")


def validated(requests: DataFrame) -> DataFrame:
    """Requests with ``accepted``, ``reasons`` and the parsing columns."""
    last_value_wins(requests.sparkSession)
    return R.validate(requests)


def prepared(requests: DataFrame) -> DataFrame:
    """Validated requests with their one-hot entries (``_e``) and cleaned
    whole-number field (``_days``), persisted.

    Validation is a wide expression over the parsed body. A filter on
    ``accepted`` written directly above it would be pushed below the
    projection by the optimizer and re-evaluate the whole expression per
    field reference; evaluating it once into a persisted, narrow result keeps
    it to one parse per request."""
    v = validated(requests)
    out = v.select(
        *requests.columns,
        "accepted",
        "reasons",
        "_failed",
        F.when(F.col("accepted"), R.one_hot_entries()).alias("_e"),
        F.when(F.col("accepted"), R.sentinel_to_zero(R.required_whole(cfg.REQUEST_WHOLE))).alias("_days"),
    )
    return out.persist()


def with_features(v: DataFrame) -> DataFrame:
    """Add ``_x``: the one-hot feature map of accepted requests (NULL for
    rejected ones)."""
    if "_e" not in v.columns:
        v = v.withColumn("_e", F.when(F.col("accepted"), R.one_hot_entries()))
    return R.with_feature_map(v, F.col("_e"))


def score_validated(v: DataFrame, p: ScoringParams) -> DataFrame:
    fx = with_features(v)
    prob = F.when(F.col("accepted"), linear.probability(F.col("_x"), p))
    return fx.withColumn("default_probability", prob)


def score_requests(requests: DataFrame, p: ScoringParams) -> DataFrame:
    """One row per request: accepted, default_probability (NULL when
    rejected) and reasons, plus the input columns. Row-local, so it serves
    batch and streaming inputs alike."""
    scored = score_validated(validated(requests), p)
    keep = [c for c in requests.columns] + ["accepted", "default_probability", "reasons"]
    return scored.select(*keep)


def model_params(spark: SparkSession, base_dir: str, model_id: str) -> ScoringParams:
    return load_params(read_table(spark, base_dir, "score_params"), model_id)


def validate_requests(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Accept or reject each request with reasons; rejected rows are written
    to the quarantine table (a new folder below the checkpoint root unless
    given)."""
    v = prepared(requests_of(spark, base_dir))
    write_quarantine(v, quarantine_path or scratch_path(spark, "quarantine"))
    return v.select("request_id", "received_at", "accepted", "reasons")


def write_quarantine(scored: DataFrame, path: str) -> None:
    """Write rejected requests with their reasons to one run's folder."""
    scored.where(~F.col("accepted")).select(
        "request_id", "received_at", "channel", "body", "reasons"
    ).write.mode("overwrite").parquet(path)


def write_scores(scored: DataFrame, path: str) -> None:
    scored.where(F.col("accepted")).select(
        "request_id", "received_at", "default_probability"
    ).write.mode("overwrite").parquet(path)


def score_requests_job(
    spark: SparkSession, base_dir: str, scores_path: str, quarantine_path: str, model_id: str = cfg.DEFAULT_MODEL_ID,
    run_id: str | None = None,
) -> DataFrame:
    """Batch scoring job: parameters are loaded and checked once, accepted
    rows go to the score table and rejected rows with reasons to the
    quarantine table, each into a partition of this run. Repeating a run under
    its ``run_id`` replaces what it wrote. Returns the run's full result, one
    row per request."""
    run_id = run_id or uuid.uuid4().hex
    scores_path, quarantine_path = f"{scores_path}/run={run_id}", f"{quarantine_path}/run={run_id}"
    p = model_params(spark, base_dir, model_id)
    scored = score_requests(requests_of(spark, base_dir), p).persist()
    write_scores(scored, scores_path)
    write_quarantine(scored, quarantine_path)
    scored.unpersist()
    out = spark.read.parquet(scores_path).select("request_id", "received_at", "default_probability")
    rejected = spark.read.parquet(quarantine_path).select(
        "request_id", "received_at", F.lit(None).cast("double").alias("default_probability"), "reasons"
    )
    accepted = out.withColumn("reasons", F.array().cast("array<string>"))
    return (
        accepted.withColumn("accepted", F.lit(True))
        .unionByName(rejected.withColumn("accepted", F.lit(False)))
        .select(*OUT_COLUMNS)
    )


def parse_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    last_value_wins(spark)
    df = R.parsed_fields(R.with_fields(requests_of(spark, base_dir)))
    return df.select(
        "request_id", "received_at", "parsed", *cfg.REQUEST_DOUBLES, cfg.REQUEST_WHOLE, cfg.REQUEST_TEXT, "extras"
    )


def rejection_reasons_of(v: DataFrame) -> DataFrame:
    """Daily rejected-request counts per channel and failing field, with the
    day's total rows for that channel. Days are UTC calendar days."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at")) / 86400).cast("int"))
    base = v.withColumn("day", day)
    totals = base.groupBy("day", "channel").agg(F.count(F.lit(1)).alias("n_rows"))
    fails = (
        base.where(~F.col("accepted"))
        .select("day", "channel", F.explode(F.array_distinct(F.transform("_failed", lambda r: r["field"]))).alias("field"))
        .groupBy("day", "channel", "field")
        .agg(F.count(F.lit(1)).alias("n_rejected"))
    )
    return fails.join(totals, ["day", "channel"]).select("day", "channel", "field", "n_rejected", "n_rows")


def rejection_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejection_reasons_of(prepared(requests_of(spark, base_dir)))


def request_sentinel_to_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    v = prepared(requests_of(spark, base_dir)).where("accepted")
    return v.select("request_id", "received_at", F.col("_days").alias("DAYS_EMPLOYED"))


def one_hot_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    v = prepared(requests_of(spark, base_dir)).where("accepted")
    return v.select("request_id", "received_at", F.explode("_e").alias("e")).select(
        "request_id", "received_at", F.col("e.feature").alias("feature"), F.col("e.value").alias("value")
    )


def _accepted_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_features(prepared(requests_of(spark, base_dir)).where("accepted"))


def align_requests(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID) -> DataFrame:
    p = model_params(spark, base_dir, model_id)
    return _accepted_features(spark, base_dir).select("request_id", "received_at", linear.align(F.col("_x"), p).alias("x"))


def scale_requests(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID) -> DataFrame:
    p = model_params(spark, base_dir, model_id)
    x = linear.align(F.col("_x"), p)
    return _accepted_features(spark, base_dir).select("request_id", "received_at", linear.scale(x, p).alias("x_scaled"))


def logistic_score_requests(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID) -> DataFrame:
    p = model_params(spark, base_dir, model_id)
    return _accepted_features(spark, base_dir).select(
        "request_id", "received_at", linear.probability(F.col("_x"), p).alias("default_probability")
    )


def score_requests_batch(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID) -> DataFrame:
    """The batch scoring job with its score and quarantine tables written to
    new folders below the checkpoint root."""
    return score_requests_job(
        spark, base_dir, scratch_path(spark, "scores"), scratch_path(spark, "quarantine"), model_id
    )


def fit_scoring_params(spark: SparkSession, base_dir: str, model_id: str = "m_fit") -> DataFrame:
    folder = scratch_path(spark, "scoring-params")
    return fit_scoring_params_job(spark, base_dir, f"{folder}/params", f"{folder}/manifest", model_id)


def compare_model_scores(spark: SparkSession, base_dir: str, old: str = "m_v1", new: str = "m_v2") -> DataFrame:
    p_old = model_params(spark, base_dir, old)
    p_new = model_params(spark, base_dir, new)
    fx = _accepted_features(spark, base_dir)
    return fx.select(
        "request_id",
        "received_at",
        linear.probability(F.col("_x"), p_old).alias("p_v1"),
        linear.probability(F.col("_x"), p_new).alias("p_v2"),
    )


def load_scoring_params(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID) -> DataFrame:
    return params_frame(spark, model_params(spark, base_dir, model_id))


# --- applications prepared as requests --------------------------------------


def _request_value(df: DataFrame, name: str):
    """A numeric application column prepared as the scoring service prepares
    a request field: the placeholder day and missing values become 0."""
    c = F.col(f"`{name}`").cast("double")
    if name == cfg.REQUEST_WHOLE:
        c = F.when(c == F.lit(float(cfg.DAYS_SENTINEL)), F.lit(0.0)).otherwise(c)
    return F.when(c.isNotNull() & ~F.isnan(c), c).otherwise(F.lit(0.0))


def application_vector(df: DataFrame, p: ScoringParams, exclude: tuple[str, ...] = (cfg.LABEL,)):
    """x in manifest order for application rows treated as requests."""
    numeric = {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    }
    texts = [c for c in string_columns(df) if c not in exclude]
    xs = []
    for feat in p.features:
        if feat in numeric:
            xs.append(_request_value(df, feat))
            continue
        hits = [c for c in texts if feat.startswith(c + "_")]
        if hits:
            cond = None
            for c in hits:
                one = F.col(f"`{c}`") == F.lit(feat[len(c) + 1 :])
                cond = one if cond is None else (cond | one)
            xs.append(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))
        else:
            xs.append(F.lit(0.0))
    return F.array(*xs)


def score_applications_of(apps: DataFrame, p: ScoringParams, keep: tuple[str, ...] = ()) -> DataFrame:
    """SK_ID_CURR, any ``keep`` columns and default_probability per row.
    Carry extra columns (such as the label) through here rather than joining
    them back: a join above the wide scoring expression makes the optimizer's
    constraint inference very slow."""
    x = application_vector(apps, p)
    z = linear.linear_score(linear.scale(x, p), p)
    return apps.select(cfg.KEY, *keep, linear.sigmoid(z).alias("default_probability"))


def score_applications(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID) -> DataFrame:
    return score_applications_of(read_table(spark, base_dir, "applications"), model_params(spark, base_dir, model_id))


def _feature_columns(apps: DataFrame, set_aside: tuple[str, ...]) -> tuple[list[str], list[str]]:
    """The numeric and the text columns that become features."""
    numeric = [f.name for f in apps.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in set_aside]
    return numeric, [c for c in string_columns(apps) if c not in set_aside]


def scaler_fit_of(
    apps: DataFrame,
    set_aside: tuple[str, ...] = (cfg.KEY, cfg.LABEL),
    min_max: bool = False,
    levels: DataFrame | None = None,
) -> DataFrame:
    """Request encoder and scaler fitted on application rows.

    Numeric columns (stored order) keep their value with the placeholder day
    and missing values as 0; each text column gives one indicator per
    distinct non-null value, columns in order and levels in code-point
    order. center is the mean over all rows and scale the population
    standard deviation, or 1 when that is 0. With ``min_max``, center is the
    smallest value and scale the distance to the largest, so that scaled
    values lie in [0, 1]. Two aggregation passes: one over the numeric
    columns, one over all text levels (unless they are given as ``levels``),
    which stay a distributed table however many there are."""
    numeric, texts = _feature_columns(apps, set_aside)
    center, spread = (F.min, lambda x: F.max(x) - F.min(x)) if min_max else (F.avg, F.stddev_pop)
    stats = apps.agg(
        F.count(F.lit(1)).alias("_n"),
        *[center(_request_value(apps, c)).alias(f"_m{i}") for i, c in enumerate(numeric)],
        *[spread(_request_value(apps, c)).alias(f"_s{i}") for i, c in enumerate(numeric)],
    ).first()
    rows = [(i + 1, c, float(stats[f"_m{i}"] or 0.0), float(stats[f"_s{i}"] or 1.0)) for i, c in enumerate(numeric)]
    numbers = apps.sparkSession.createDataFrame(rows, "position int, feature string, center double, scale double")
    if not texts:
        return numbers
    levels = category_levels(apps, texts) if levels is None else levels
    share = F.col("n_rows") / F.lit(float(stats["_n"]))
    deviation = F.sqrt(share * (1 - share))
    if min_max:  # an indicator is 0 somewhere unless all rows have the level
        share, deviation = F.floor(share).cast("double"), F.lit(1.0)
    place = _level_places(len(numeric), texts, level_counts(levels))[F.col("column_name")] + F.col("code") + 1
    return numbers.union(
        levels.select(
            place.cast("int"),
            F.concat("column_name", F.lit("_"), "level"),
            share,
            F.when(deviation == 0, 1.0).otherwise(deviation),
        )
    )


def _level_places(start: int, texts: list[str], counts: dict[str, int]) -> Column:
    """How many features precede the first level of each text column."""
    entries = []
    for c in texts:
        entries += [F.lit(c), F.lit(start)]
        start += counts.get(c, 0)
    return F.create_map(*entries)


def scaler_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return scaler_fit_of(read_table(spark, base_dir, "applications"))


def _sparse_features(apps: DataFrame, numeric: list[str], texts: list[str], levels: DataFrame) -> DataFrame:
    """``label`` and ``features``: the values that ``scaler_fit_of`` describes, in its
    order and not yet scaled, as sparse vectors. A row takes one entry per text column,
    found by looking its level up, however many levels there are."""
    counts = {c: n for c, n in level_counts(levels).items() if n}
    texts = [c for c in texts if c in counts]
    coded = apply_codes(apps, levels, {c: counts[c] for c in texts}, suffix="__code")
    codes = []
    for i, c in enumerate(texts):
        # Rows without a value take a last category, which the encoder leaves out.
        known = {"ml_attr": {"type": "nominal", "num_vals": counts[c] + 1}}
        codes.append(F.coalesce(F.col(f"`{c}__code`"), F.lit(counts[c])).cast("double").alias(f"_t{i}", metadata=known))
    values = [_request_value(apps, c).alias(f"_n{i}") for i, c in enumerate(numeric)]
    out = coded.select(F.col(cfg.LABEL).cast("double").alias("label"), *values, *codes)
    indicators = [f"_i{i}" for i in range(len(texts))]
    if texts:
        out = OneHotEncoder(inputCols=[f"_t{i}" for i in range(len(texts))], outputCols=indicators).fit(out).transform(out)
    together = VectorAssembler(inputCols=[*(f"_n{i}" for i in range(len(numeric))), *indicators], outputCol="features")
    return together.transform(out).select("label", "features")


def fit_scoring_params_of(
    apps: DataFrame, model_id: str = "m_fit", reg_param: float = 0.001, max_iter: int = 200
) -> DataFrame:
    """Scaler as ``scaler_fit_of``, then logistic-regression weights and bias
    for TARGET on the scaled features of all rows (MLlib, distributed). Only the
    weights, one number per feature, pass through Spark's driver."""
    spark = apps.sparkSession
    numeric, texts = _feature_columns(apps, (cfg.KEY, cfg.LABEL))
    levels = category_levels(apps, texts)
    scaler = scaler_fit_of(apps, levels=levels)
    data = _sparse_features(apps, numeric, texts, levels).persist()
    # Standardizing inside the fit keeps the vectors sparse; the weights it
    # returns belong to unscaled values.
    lr = LogisticRegression(regParam=reg_param, elasticNetParam=0.0, standardization=True, maxIter=max_iter)
    model = lr.fit(data)
    data.unpersist()
    found = [(i, float(w)) for i, w in enumerate(model.coefficients.toArray(), 1)]
    weighted = scaler.join(spark.createDataFrame(found, "position int, raw double"), "position")
    shift = weighted.agg(F.sum(F.col("raw") * F.col("center"))).first()[0] or 0.0
    return weighted.select(
        F.lit(model_id).alias("model_id"), "position", "feature", "center", "scale",
        (F.col("raw") * F.col("scale")).alias("weight"), F.lit(float(model.intercept) + shift).alias("bias"),
    )


def fit_scoring_params_job(
    spark: SparkSession, base_dir: str, params_path: str, manifest_path: str, model_id: str = "m_fit"
) -> DataFrame:
    """Fit and write the parameter table and its ordered feature manifest."""
    fit_scoring_params_of(read_table(spark, base_dir, "applications"), model_id).write.mode("overwrite").parquet(params_path)
    params = spark.read.parquet(params_path)
    write_manifest_frame(params.select("position", F.col("feature").alias("name")), manifest_path)
    return params


def score_drift_by_day(spark: SparkSession, base_dir: str, model_id: str = cfg.DEFAULT_MODEL_ID) -> DataFrame:
    """Per UTC day of receipt and channel: accepted requests, their mean
    default probability and its quartiles, to spot a sender whose inputs
    shift. Quartiles are approximate (percentile sketch, 1e-4 relative rank
    error); counts and means are exact."""
    p = model_params(spark, base_dir, model_id)
    scored = score_requests(requests_of(spark, base_dir), p)
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at")) / 86400).cast("int"))
    acc = F.when(F.col("accepted"), F.col("default_probability"))
    return scored.groupBy(day.alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(acc).alias("n_accepted"),
        F.avg(acc).alias("mean_probability"),
        F.percentile_approx(acc, [0.25, 0.5, 0.75], 10000).alias("quartiles"),
    )
