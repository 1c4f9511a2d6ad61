"""Applicant feature table: history rollups, joins, ratios and the density
rule.

Plan shape: the five history tables are rolled up together in one
aggregation (one shuffle of map-side partial aggregates), the result is
hash-partitioned by applicant id, and the applications are joined to it
with a single left join - the rollup side needs no second exchange. A
rollup is never broadcast: it grows with the number of applicants. AQE may
still split a skewed partition of the applications side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.density import column_density, kept_columns
from riskfold.operators.installments import clean_installments, settle_installments
from riskfold.operators.ratios import add_ratios, sentinel_to_null
from riskfold.operators.rollup import keyed_rollup, multi_rollup, rollup_columns
from riskfold.plans import loan_config as cfg
from riskfold.session import scratch_path
from riskfold.sources.tables import read_csv_table, read_table, table_path

TRAINING_TABLES = ("applications", *cfg.HISTORY_TABLES)


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def history_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five history tables, installments already cleaned."""
    out = {t: load(spark, base_dir, t) for t in cfg.HISTORY_TABLES}
    out["installments"] = clean_installments(out["installments"])
    return out


def table_rollup(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One history table rolled up per applicant."""
    df = load(spark, base_dir, table)
    if table == "installments":
        df = clean_installments(df)
    return keyed_rollup(df, cfg.KEY, cfg.HISTORY_SPECS[table])


def history_features_from(tables: dict[str, DataFrame]) -> DataFrame:
    """All five rollups side by side, one row per applicant id seen in any
    history table, computed in one aggregation."""
    parts = [(tables[t], cfg.HISTORY_SPECS[t]) for t in cfg.HISTORY_TABLES]
    return multi_rollup(parts, cfg.KEY)


def history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_features_from(history_inputs(spark, base_dir))


def history_columns() -> list[str]:
    return rollup_columns([cfg.HISTORY_SPECS[t] for t in cfg.HISTORY_TABLES])


def ratio_exprs():
    out = []
    for name, num, den in cfg.RATIOS:
        d = (F.lit(1) + F.col(den[2:])) if den.startswith("1+") else den
        out.append((name, num, d))
    return out


def financial_ratios_of(applications: DataFrame, infinite: bool = False) -> DataFrame:
    """Applications with the placeholder employment day cleared and the six
    affordability ratios appended; ``infinite`` as in ``add_ratios``."""
    df = sentinel_to_null(applications, "DAYS_EMPLOYED", cfg.DAYS_SENTINEL)
    return add_ratios(df, ratio_exprs(), infinite)


def financial_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    df = financial_ratios_of(load(spark, base_dir, "applications"))
    return df.select(cfg.KEY, "DAYS_EMPLOYED", *[r[0] for r in cfg.RATIOS])


def wide_table_of(applications: DataFrame, history: DataFrame) -> DataFrame:
    """Applications (all rows, copies kept) with the 31 history aggregates
    and the 6 ratios. Applicants with no history get NULL aggregates."""
    joined = applications.join(history, cfg.KEY, "left")
    cols = applications.columns + history_columns()
    return financial_ratios_of(joined.select(*cols))


def wide_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return wide_table_of(load(spark, base_dir, "applications"), history_features(spark, base_dir))


def density_of_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_density(
        wide_feature_table(spark, base_dir), cfg.DENSITY_THRESHOLD, always_keep=(cfg.KEY, cfg.LABEL)
    )


def feature_table_of(wide: DataFrame) -> DataFrame:
    """The wide table minus columns the 70% rule drops; key and label are
    always kept. The density pass is one aggregation over the table; the
    wide table is persisted first so the rollups and join run once for the
    density pass and every later use (split, codes, matrix)."""
    wide = wide.persist()
    keep = kept_columns(wide, cfg.DENSITY_THRESHOLD, always_keep=(cfg.KEY, cfg.LABEL))
    return wide.select(*[F.col(f"`{c}`") for c in keep])


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_table_of(wide_feature_table(spark, base_dir))


def build_feature_table_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The feature table from CSV exports ``<csv_dir>/<table>.csv``, which are
    converted to Parquet once, as every table is read more than once."""
    converted = scratch_path(spark, "csv-tables")
    for name in TRAINING_TABLES:
        read_csv_table(spark, f"{csv_dir}/{name}.csv", name).write.parquet(table_path(converted, name))
    return build_feature_table(spark, converted)


def feature_names(feature_table: DataFrame) -> list[str]:
    """The model's features in table order: every column but key and label."""
    return [c for c in feature_table.columns if c not in (cfg.KEY, cfg.LABEL)]


def installment_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every applications row with its applicant's installment rollup."""
    apps = load(spark, base_dir, "applications").select(cfg.KEY)
    roll = table_rollup(spark, base_dir, "installments")
    return apps.join(roll, cfg.KEY, "left").select(cfg.KEY, *cfg.INSTALLMENT_SPEC.output_names())


def history_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per applicant in each history table, 0 when there are none.

    One aggregation over the union of the five key columns counts all tables
    at once; history rows with a NULL key or an unknown applicant drop out in
    the join."""
    names = {
        "bureau": "n_bureau",
        "previous_applications": "n_previous",
        "installments": "n_installments",
        "card_balances": "n_card",
        "pos_balances": "n_pos",
    }
    keys = None
    for i, t in enumerate(cfg.HISTORY_TABLES):
        part = load(spark, base_dir, t).where(F.col(cfg.KEY).isNotNull()).select(cfg.KEY, F.lit(i).alias("_t"))
        keys = part if keys is None else keys.unionByName(part)
    counts = keys.groupBy(cfg.KEY).agg(
        *[F.count(F.when(F.col("_t") == i, 1)).alias(names[t]) for i, t in enumerate(cfg.HISTORY_TABLES)]
    )
    apps = load(spark, base_dir, "applications").select(cfg.KEY).distinct()
    out = apps.join(counts, cfg.KEY, "left")
    return out.select(cfg.KEY, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names.values()])


def installment_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_installments(load(spark, base_dir, "installments"))


def installment_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return settle_installments(installment_clean(spark, base_dir))


def bureau_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_rollup(spark, base_dir, "bureau")


def previous_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_rollup(spark, base_dir, "previous_applications")


def installment_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_rollup(spark, base_dir, "installments")


def card_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_rollup(spark, base_dir, "card_balances")


def pos_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_rollup(spark, base_dir, "pos_balances")
