"""Exact de-duplication with counting quotient filters.

Every partition folds its texts' 64-bit fingerprints into a counting quotient
filter: the high bits name a slot range, and the remainders are stored sorted,
each with its count. Filters merge without loss by merging sorted remainders
and adding counts. Only texts whose fingerprint counts more than one are then
compared byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.workspace import Workspace

# Fingerprints that one merged slot range holds on average.
RANGE_ENTRIES = 1 << 18


def _pack(quotient: int, prints: np.ndarray, counts: np.ndarray) -> dict:
    return {"quotient": quotient, "prints": prints.tobytes(), "counts": counts.astype("<i8").tobytes()}


def partition_filters(prints: DataFrame, quotient_bits: int) -> DataFrame:
    """One row per partition and slot range: ``quotient, prints, counts``,
    with the sorted fingerprints of the range and their counts."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [b["fingerprint"].to_numpy().view("<u8") for b in batches]
        if columns:
            found, counts = np.unique(np.concatenate(columns), return_counts=True)
            starts = np.arange(1 << quotient_bits, dtype=np.uint64) << np.uint64(64 - quotient_bits) if quotient_bits else np.zeros(1, "<u8")
            cuts = [*np.searchsorted(found, starts), len(found)]
            rows = [_pack(q, found[a:b], counts[a:b]) for q, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield from pa.Table.from_pylist(rows, FILTER_TYPE).to_batches()

    return prints.mapInArrow(build, FILTER)


FILTER = "quotient int, prints binary, counts binary"
FILTER_TYPE = pa.schema([("quotient", pa.int32()), ("prints", pa.binary()), ("counts", pa.binary())])


def repeated_prints(filters: DataFrame) -> DataFrame:
    """Merge the partitions' filters; ``fingerprint`` of each entry whose
    count is above one."""

    def merge(table: pa.Table) -> pa.Table:
        prints = np.concatenate([np.frombuffer(x.as_py(), "<u8") for x in table["prints"]])
        counts = np.concatenate([np.frombuffer(x.as_py(), "<i8") for x in table["counts"]])
        order = np.argsort(prints, kind="stable")  # merges runs that are sorted already
        prints, counts = prints[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
        repeated = prints[starts][np.add.reduceat(counts, starts) > 1]
        return pa.table({"fingerprint": pa.array(repeated.view("<i8"))})

    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long")


def exact_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the group of rows with
    the same bytes: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The largest ``doc_id`` of a group is kept. NULL counts as the empty text,
    a NULL id is smaller than any other, and rows that repeat the kept id with
    the same text are all marked as kept. An empty table gives an empty
    result."""
    work = Workspace(docs.sparkSession, "exact-dedup")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sha = F.unhex(F.sha2("text", 256))
    digests = work.store("digests", texts.select("doc_id", F.xxhash64("text").alias("fingerprint"), sha.alias("sha")))
    quotient_bits = max(0, (digests.count() // RANGE_ENTRIES).bit_length())
    repeated = work.store("repeated", repeated_prints(partition_filters(digests.select("fingerprint"), quotient_bits)))

    # Grouping by the text itself compares bytes. Map tasks send one row per
    # distinct text, whatever the number of copies.
    groups = (
        texts.withColumn("fingerprint", F.xxhash64("text"))
        .join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(sha.alias("sha"), "keep_id", "group_size")
    )
    groups = work.store("groups", groups)
    grouped = F.col("group_size").isNotNull()
    keep_id = F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id"))
    return digests.join(groups, "sha", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
