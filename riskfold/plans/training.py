"""Training jobs for the boosted-tree default model.

Steps: build and store the feature table, code its text columns, split the rows by
digest order, weight positive training rows, fit the trees, and keep those up to
the best hold-out ROC AUC as a table of nodes, beside the manifest and the codes
that prepare rows for them."""

from __future__ import annotations

import hashlib
import time
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold import __version__
from riskfold.operators import boosting
from riskfold.operators.boosting import MissingClass
from riskfold.operators.density import kept_columns
from riskfold.operators.encode import apply_codes, category_levels, level_counts, with_ranks
from riskfold.operators.metrics import auc_value
from riskfold.operators.split import holdout_split, split_key, three_way_split
from riskfold.plans import features as fp
from riskfold.plans import loan_config as cfg
from riskfold.session import checkpoint_root, path_exists, scratch_path
from riskfold.sources.manifest import read_manifest, read_manifest_frame, write_manifest
from riskfold.sources.stored import list_dirs
from riskfold.sources.tables import read_table, string_columns

# Filler for a missing number. Missing values are flagged, so it is never read as one.
MISSING_NUMBER = -1.0e15


# --- split, weight, codes ----------------------------------------------------


def holdout_split_query(spark: SparkSession, base_dir: str) -> DataFrame:
    apps = read_table(spark, base_dir, "applications").select(cfg.KEY, cfg.LABEL)
    return holdout_split(apps, cfg.KEY, cfg.SPLIT_SEED, cfg.TEST_FRACTION)


def class_weight_of(split: DataFrame, train_filter=None) -> tuple[int, int, float]:
    """(n_neg, n_pos, n_neg / n_pos) over training rows; raises
    ``MissingClass`` when a class is absent."""
    train = split.where(~F.col("is_test")) if train_filter is None else split.where(train_filter)
    r = train.agg(
        F.count(F.when(F.col(cfg.LABEL) == 0, 1)).alias("n_neg"),
        F.count(F.when(F.col(cfg.LABEL) == 1, 1)).alias("n_pos"),
    ).first()
    if r.n_pos == 0 or r.n_neg == 0:
        raise MissingClass(f"training rows hold {r.n_neg} negatives and {r.n_pos} positives")
    return r.n_neg, r.n_pos, r.n_neg / r.n_pos


def class_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    n_neg, n_pos, w = class_weight_of(holdout_split_query(spark, base_dir))
    return spark.createDataFrame([(n_neg, n_pos, w)], "n_neg bigint, n_pos bigint, scale_pos_weight double")


def category_codes_of(feature_table: DataFrame) -> DataFrame:
    return category_levels(feature_table, string_columns(feature_table))


def category_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_codes_of(fp.build_feature_table(spark, base_dir))


def category_risk_codes_of(applications: DataFrame, folds: int = 5) -> DataFrame:
    """Levels of text columns ranked by their default rate among training rows.

    Each level has a code for every fold, which leaves the labels of that fold's rows
    out, and the code -1 for rows that no model is trained on. So a row is never coded
    by its own label, and a column with hundreds of levels takes one number."""
    split = holdout_split(applications, cfg.KEY, cfg.SPLIT_SEED, cfg.TEST_FRACTION)
    kept = set(kept_columns(applications, cfg.DENSITY_THRESHOLD))
    texts = [c for c in string_columns(applications) if c in kept]
    digits = F.substring(split_key(cfg.KEY, cfg.SPLIT_SEED), 1, 8)
    fold = F.conv(digits, 16, 10).cast("long") % folds
    pairs = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("level")) for c in texts)))
    rows = split.select(fold.alias("own"), (~F.col("is_test")).cast("int").alias("n"), F.col(cfg.LABEL).alias("y"), pairs).where("level IS NOT NULL")
    defaults = F.col("n") * F.col("y")
    counts = rows.groupBy("column_name", "level").agg(
        F.array(*(F.sum(F.when(F.col("own") != f, F.col("n")).otherwise(0)) for f in range(-1, folds))).alias("n_rows"),
        F.array(*(F.sum(F.when(F.col("own") != f, defaults).otherwise(0)) for f in range(-1, folds))).alias("n_defaults"),
    )
    each = counts.select("column_name", "level", F.posexplode(F.arrays_zip("n_rows", "n_defaults")).alias("at", "c")).select(
        "column_name", "level", (F.col("at") - 1).alias("fold"), "c.n_rows", "c.n_defaults",
        F.try_divide(F.col("c.n_defaults"), F.col("c.n_rows")).alias("default_rate"),
    )
    ranked = with_ranks(each.where("n_rows > 0"), ["column_name", "fold"], ["default_rate", "level"], "code")
    return ranked.union(each.where("n_rows = 0").withColumn("code", F.lit(None).cast("int")))


def category_risk_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_risk_codes_of(read_table(spark, base_dir, "applications"))


def write_feature_manifest(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the feature table's ordered feature names as JSON and read them
    back ordered by position."""
    names = fp.feature_names(fp.build_feature_table(spark, base_dir))
    path = path or scratch_path(spark, "manifest")
    write_manifest(spark, names, path)
    return read_manifest_frame(spark, path)


# --- feature matrix -----------------------------------------------------------


@dataclass(frozen=True)
class MatrixSpec:
    """Feature names in order, the levels of all text columns (``column_name, level,
    code``), and how many each text column has."""

    names: tuple[str, ...]
    levels: DataFrame
    level_count: dict[str, int]

    def text_features(self) -> dict[int, int]:
        """Place of each text feature and its number of levels."""
        return {i: self.level_count[n] for i, n in enumerate(self.names) if n in self.level_count}


def _spec(names: list[str], levels: DataFrame, texts: list[str]) -> MatrixSpec:
    counts = level_counts(levels)
    return MatrixSpec(tuple(names), levels, {t: counts.get(t, 0) for t in texts})


def matrix_spec_of(feature_table: DataFrame) -> MatrixSpec:
    texts = string_columns(feature_table)
    return _spec(fp.feature_names(feature_table), category_levels(feature_table, texts), texts)


def feature_matrix_of(table: DataFrame, spec: MatrixSpec) -> DataFrame:
    """label, features (manifest order, text as codes) and missing flags;
    missing numbers hold ``MISSING_NUMBER``, missing text the code after the
    last level. Keeps SK_ID_CURR and any other non-feature columns."""
    missing_table = [c for c in spec.names if c not in table.columns]
    if missing_table:
        raise ValueError(f"table lacks manifest columns: {missing_table}")
    coded = apply_codes(table, spec.levels, spec.level_count, suffix="__code")
    vals, miss = [], []
    for n in spec.names:
        if n in spec.level_count:
            v = F.col(f"`{n}__code`").cast("double")
            fill = F.lit(float(spec.level_count[n]))
        else:
            v = F.col(f"`{n}`").cast("double")
            v = F.when(~F.isnan(v), v)
            fill = F.lit(MISSING_NUMBER)
        miss.append(v.isNull())
        vals.append(F.coalesce(v, fill))
    extra = [c for c in table.columns if c not in spec.names and c != cfg.LABEL]
    label = [F.col(cfg.LABEL).cast("double").alias("label")] if cfg.LABEL in table.columns else []
    return coded.select(*extra, *label, F.array(*vals).alias("features"), F.array(*miss).alias("missing"))


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    ft = fp.build_feature_table(spark, base_dir)
    split = holdout_split(ft, cfg.KEY, cfg.SPLIT_SEED, cfg.TEST_FRACTION)
    return feature_matrix_of(split, matrix_spec_of(ft)).select(cfg.KEY, "label", "is_test", "features", "missing")


# --- fitting and storing a model ------------------------------------------------

_SUMMARY = (
    "n_rows bigint, n_train bigint, n_valid bigint, n_test bigint, scale_pos_weight double, best_round int, "
    "stop_auc double, test_auc double"
)


def _roles(table: DataFrame, validate: bool) -> DataFrame:
    """Rows with their ``role``: train, test and, with ``validate``, valid."""
    if validate:
        return three_way_split(table, cfg.KEY, cfg.SPLIT_SEED, cfg.TEST_FRACTION, cfg.VALID_FRACTION)
    split = holdout_split(table, cfg.KEY, cfg.SPLIT_SEED, cfg.TEST_FRACTION)
    return split.withColumn("role", F.when(F.col("is_test"), "test").otherwise("train")).drop("is_test")


def prepare_rows(spark: SparkSession, base_dir: str, out_dir: str, validate: bool) -> MatrixSpec:
    """Write what every fit on these tables shares: the feature table with each row's
    role, the manifest, the codes and the weighted feature matrix."""
    ft = fp.build_feature_table(spark, base_dir)
    _roles(ft, validate).write.parquet(f"{out_dir}/split")
    table = spark.read.parquet(f"{out_dir}/split")
    spec = matrix_spec_of(table.drop("role"))
    write_manifest(spark, list(spec.names), f"{out_dir}/manifest")
    spec.levels.select("column_name", "code", "level").write.parquet(f"{out_dir}/codes")

    _, _, weight = class_weight_of(table, F.col("role") == "train")
    rows = feature_matrix_of(table, spec).select(
        F.col(cfg.KEY).alias("id"), "role", "label", F.when(F.col("label") == 1, weight).otherwise(1.0).alias("weight"), "features", "missing"
    )
    rows.write.parquet(f"{out_dir}/matrix")
    return spec


def fit_prepared(spark: SparkSession, path: str, spec: MatrixSpec, stop_role: str, settings: boosting.Settings) -> boosting.Fit:
    """Fit trees to the training rows below ``path``; rows of ``stop_role`` decide when to stop."""
    rows = spark.read.parquet(f"{path}/matrix")
    return boosting.fit_trees(rows.where("role = 'train'"), rows.where(F.col("role") == stop_role), spec.text_features(), settings)


def store_fit(spark: SparkSession, path: str, spec: MatrixSpec, fit: boosting.Fit, validate: bool) -> None:
    """Complete the model below ``path``: its trees, the AUC after each round and a
    summary. Only here, with ``validate``, are test rows scored."""
    nodes = spark.createDataFrame(boosting.node_table(fit, list(spec.names)), boosting.NODES)
    nodes.coalesce(1).write.parquet(f"{path}/nodes")
    spark.createDataFrame(list(enumerate(fit.curve)), "round int, auc double").coalesce(1).write.json(f"{path}/curve")

    best = len(fit.trees) - 1
    rows, test_auc = spark.read.parquet(f"{path}/matrix"), fit.curve[best]
    if validate:
        model = boosting.read_forest(nodes, list(spec.names))
        test_auc = auc_value(boosting.with_score(rows.where("role = 'test'"), model), "score", "label")
    counts = {r.role: r["count"] for r in rows.groupBy("role").count().collect()}
    sizes = [counts.get(role, 0) for role in ("train", "valid", "test")]
    weight = class_weight_of(spark.read.parquet(f"{path}/split"), F.col("role") == "train")[2]
    # The summary goes last: a fit counts as complete once it is there.
    spark.createDataFrame([(sum(sizes), *sizes, weight, best, fit.curve[best], test_auc)], _SUMMARY).coalesce(1).write.json(
        f"{path}/summary"
    )


def fit_model(
    spark: SparkSession, base_dir: str, out_dir: str, validate: bool = False, settings: boosting.Settings = cfg.TREES
) -> str:
    """Whole training job, stored below ``out_dir``. Test rows decide when to stop or,
    with ``validate``, separate validation rows do."""
    spec = prepare_rows(spark, base_dir, out_dir, validate)
    fit = fit_prepared(spark, out_dir, spec, "valid" if validate else "test", settings)
    store_fit(spark, out_dir, spec, fit, validate)
    return out_dir


def input_fingerprint(spark: SparkSession, base_dir: str) -> str:
    """Changes whenever the rows of a training table do; their order and
    place don't matter. Fails when a table is missing."""
    marks = []
    for name in fp.TRAINING_TABLES:
        table = read_table(spark, base_dir, name)
        row = F.xxhash64(*(F.col(f"`{c}`") for c in table.columns)).cast("decimal(38,0)")
        marks.append(tuple(table.agg(F.count(F.lit(1)), F.sum(row)).first()))
    return repr(marks)


def models_folder(spark: SparkSession, base_dir: str, validate: bool = False, settings: boosting.Settings = cfg.TREES) -> str:
    """Folder of all fits on the rows now in ``base_dir`` under these settings,
    below the checkpoint root."""
    marks = (input_fingerprint(spark, base_dir), __version__, validate, astuple(settings))
    return f"{checkpoint_root(spark)}/models/trees-{hashlib.md5(repr(marks).encode()).hexdigest()[:16]}"


def new_fit(folder: str) -> str:
    """A folder that no other fit uses; later ones sort last."""
    return f"{folder}/fit-{time.time_ns():020d}"


def trained_model(
    spark: SparkSession, base_dir: str, validate: bool = False, settings: boosting.Settings = cfg.TREES
) -> str:
    """Folder of the newest complete model for the rows now in ``base_dir``, training
    one first when there is none."""
    folder = models_folder(spark, base_dir, validate, settings)
    complete = [f for f in list_dirs(spark, folder) if path_exists(spark, f"{folder}/{f}/summary/_SUCCESS")]
    return f"{folder}/{max(complete)}" if complete else fit_model(spark, base_dir, new_fit(folder), validate, settings)


def summary_of(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SUMMARY).json(f"{path}/summary")


def train_default_model(spark: SparkSession, base_dir: str, settings: boosting.Settings = cfg.TREES) -> DataFrame:
    """Train the default model and report its hold-out ROC AUC."""
    path = fit_model(spark, base_dir, new_fit(models_folder(spark, base_dir, settings=settings)), settings=settings)
    summary = summary_of(spark, path)
    r = summary.first()
    print(f"hold-out ROC AUC {r.stop_auc:.4f} with {r.best_round + 1} trees ({r.n_train} training, {r.n_test} test rows)")
    return summary.select("n_rows", "n_train", "n_test", "scale_pos_weight", "best_round", F.col("stop_auc").alias("auc"))


def train_with_validation_split(spark: SparkSession, base_dir: str, settings: boosting.Settings = cfg.TREES) -> DataFrame:
    """Boosted trees with separate validation rows for early stopping: test
    rows influence neither training nor the stopping round."""
    path = fit_model(spark, base_dir, new_fit(models_folder(spark, base_dir, True, settings)), True, settings)
    summary = summary_of(spark, path)
    r = summary.first()
    print(f"ROC AUC {r.stop_auc:.4f} on validation rows, {r.test_auc:.4f} on test rows")
    return summary.select("n_train", "n_valid", "n_test", "best_round", F.col("stop_auc").alias("valid_auc"), "test_auc")


def early_stopping(spark: SparkSession, base_dir: str, settings: boosting.Settings = cfg.TREES) -> DataFrame:
    path = trained_model(spark, base_dir, settings=settings)
    curve = spark.read.schema("round int, auc double").json(f"{path}/curve")
    best = summary_of(spark, path).first().best_round
    return curve.select("round", F.col("auc").alias("holdout_auc"), (F.col("round") == F.lit(best)).alias("is_best"))
