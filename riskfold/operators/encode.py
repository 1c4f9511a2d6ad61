"""Dictionary coding of text columns.

Each distinct non-null value of a column gets its 0-based rank in
code-point order (Spark's default binary string ordering). The levels are
found with one aggregation over all text columns at once, so repeated or
skewed values are combined map-side. Ranks come from a range-partitioned
sort of the distinct (column, level) pairs, so a column with millions of
levels is spread over many tasks: each sorted partition counts its levels
per column, a running sum over those counts (one row per partition and
column) gives each partition's first code, and row ids inside the partition
give the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.session import checkpoint_root

# Levels of all columns that are sent to every task; a longer list is joined by
# shuffling.
BROADCAST_LEVELS = 100_000


def category_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (column_name, level) with code and n_rows."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, level string, code int, n_rows bigint")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("level")) for c in columns])
    )
    counted = (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.level")
        .where(F.col("level").isNotNull())
        .groupBy("column_name", "level")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return with_ranks(counted, ["column_name"], ["level"], "code").select("column_name", "level", "code", "n_rows")


def with_ranks(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with each row's rank, from 0, within its group as ``name``. Both lists
    together name a row. A group may be spread over many tasks."""
    # Ids grow with the sort order: partition index in the high bits, row
    # position below. The checkpoint fixes them, so the per-partition counts
    # and the rows they are joined back to see the same ids.
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*groups, *order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_id"), 33).alias("_part")
    w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ordered.groupBy(*groups, part)
        .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select(*groups, "_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    )
    # One row per (sorted partition, group): bounded by the shuffle partition
    # count plus the number of groups, never by the data.
    joined = ordered.withColumn("_part", F.shiftright(F.col("_id"), 33)).join(F.broadcast(starts), [*groups, "_part"])
    return joined.select(*df.columns, (F.col("_before") + F.col("_id") - F.col("_first")).cast("int").alias(name))


def level_counts(levels: DataFrame) -> dict[str, int]:
    """Number of levels per column (one small aggregate)."""
    return {r.column_name: r.n for r in levels.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}


def apply_codes(df: DataFrame, levels: DataFrame, counts: dict[str, int], suffix: str = "") -> DataFrame:
    """Replace (or add, with ``suffix``) each text column named in ``counts`` by its
    integer code; NULL and unseen values give NULL. Every column is looked up in the
    same way, by one hash join with its levels."""
    out, small = df, sum(counts.values()) <= BROADCAST_LEVELS

    def key(column, level):
        return F.concat(column, F.lit("\0"), level)

    for i, c in enumerate(counts):
        # The same table every time, so that it is sent out once.
        lv = levels.select(key(F.col("column_name"), F.col("level")).alias(f"_key{i}"), F.col("code").alias(f"_code{i}"))
        out = out.join(F.broadcast(lv) if small else lv, key(F.lit(c), F.col(f"`{c}`")) == F.col(f"_key{i}"), "left").drop(f"_key{i}")
    names = {c: f"_code{i}" for i, c in enumerate(counts)}
    if suffix:
        return out.withColumnsRenamed({code: c + suffix for c, code in names.items()})
    return out.select(*(F.col(names[c]).alias(c) if c in names else F.col(f"`{c}`") for c in df.columns))
