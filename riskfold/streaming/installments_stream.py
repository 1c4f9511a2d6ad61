"""The per-applicant installment rollup maintained continuously.

Payment rows are read as a file stream with a declared schema, cleaned as in
batch and aggregated by a streaming ``groupBy`` whose state lives in the
checkpoint. In update mode each micro-batch yields the changed applicants'
new rollups, which replace their rows in the output table. A batch that is replayed
after a stop is known by its number and left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.installments import clean_installments
from riskfold.operators.rollup import _aggregate
from riskfold.plans import loan_config as cfg
from riskfold.session import scratch_path
from riskfold.sources import stored
from riskfold.sources.tables import conform, schema_of

INSTALLMENT_FILES = "installments*.parquet"


def installment_stream(spark: SparkSession, source_dir: str, pattern: str = INSTALLMENT_FILES, max_files: int | None = None) -> DataFrame:
    """Installment files in ``source_dir`` matching ``pattern``, and all files in
    matching folders, as a stream by the declared schema."""
    reader = spark.readStream.schema(schema_of("installments"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return conform(reader.parquet(f"{source_dir.rstrip('/')}/{pattern}"), schema_of("installments"))


def streaming_rollup(rows: DataFrame) -> DataFrame:
    spec = cfg.INSTALLMENT_SPEC
    aggs = [
        _aggregate(fn, F.col(c)).alias(f"{spec.prefix}_{c}_{fn}".upper()) for c, fns in spec.aggregates for fn in fns
    ]
    return clean_installments(rows).where(F.col(cfg.KEY).isNotNull()).groupBy(cfg.KEY).agg(*aggs)


def start_installment_rollup(spark: SparkSession, source_dir: str, out_dir: str, pattern: str = INSTALLMENT_FILES, max_files: int | None = None):
    rolled = streaming_rollup(installment_stream(spark, source_dir, pattern, max_files))
    latest = stored.replace_rows(cfg.KEY, "batch")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch", F.lit(batch_id).cast("long"))
        stored.merge(batch.sparkSession, f"{out_dir}/table", cfg.KEY, {"rollup": (changed, latest)}, f"batch-{batch_id}")

    return (
        rolled.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    )


def current_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The output table: one row per applicant seen so far."""
    return stored.read_sheet(spark, f"{out_dir}/table", "rollup").drop("batch")


def installment_rollup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = scratch_path(spark, "installment-stream")
    q = start_installment_rollup(spark, base_dir, out_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    return current_rollup(spark, out_dir)
