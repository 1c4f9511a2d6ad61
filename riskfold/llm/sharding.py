"""Contiguous shards of near equal byte size from global prefix sums.

Rows are range-partitioned by id. Each partition's byte total is summed up
over the partitions before it, which turns running sums inside a partition
into global ones; cutting those at equal targets gives the shards. Only
(id, size, checksum) rows are moved, never texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.workspace import Workspace

ORDER = ("doc_id", "size", "text_crc32", "row")


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``) to a shard.

    Returns ``doc_id, size, text_crc32, shard, slot``: shards ascend with
    ``doc_id``, each starts and ends within one row of its byte target, and
    slots count from 0 in each. The size is the text's UTF-8 bytes plus 1, so
    a NULL or empty text has size 1 and checksum 0. NULL ids come first;
    repeated ids and rows are ordered by size, checksum and place in the
    input. An empty table gives an empty result."""
    work = Workspace(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    ranged = work.store("ranged", rows.repartitionByRange(*ORDER).withColumn("part", F.spark_partition_id()))

    # One row per partition, so the windows without a key and the broadcasts stay small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )

    within = Window.partitionBy("part").orderBy(*ORDER)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("bytes_before") + F.sum("size").over(running)
    # The shard in which the middle of the row falls.
    shard = F.expr(f"(2 * end - size) * {shards} div (2 * total)").cast("int")
    placed = work.store(
        "placed",
        ranged.join(F.broadcast(offsets), "part")
        .withColumns({"end": end, "place": F.col("rows_before") + F.row_number().over(within)})
        .withColumn("shard", shard)
        .select("doc_id", "size", "text_crc32", "shard", "place"),
    )
    work.drop("ranged")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
