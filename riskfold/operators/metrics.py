"""ROC AUC of a score against a 0/1 label, exact or binned, overall or per
group.

The exact AUC is the share of (positive, negative) pairs in which the
positive row scores higher, ties counting half. It needs, for each distinct
score, the number of negatives scoring lower - a prefix sum over sorted
scores. Instead of one global window (a single task), scores are first
combined per distinct value, cut into quantile buckets per group, and the
prefix sum is taken as bucket offsets plus a running sum inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT_BUCKETS = 512
# Bins of the fast version for each factor of e between scores.
BINS_PER_E = 1024
MAX_ERROR = 0.002
# Groups whose bucket bounds (4 kB each) are sent to every task.
BROADCAST_GROUPS = 2000
# Scores of a column that one task sorts, about.
SLAB_ROWS = 100_000


def _eligible(df: DataFrame, score: str, label: str, weight: str | None = None) -> DataFrame:
    s = F.col(score).cast("double")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    rest = [c for c in df.columns if c not in (score, label, weight)]
    return df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isNotNull()).select(
        s.alias("_s"), F.col(label).cast("int").alias("_y"), w.alias("_w"), *rest
    )


def _finish(per_group: DataFrame, group_cols: list[str]) -> DataFrame:
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return per_group.select(*group_cols, "n_pos", "n_neg", auc.alias("auc"))


def roc_auc(
    df: DataFrame,
    score: str,
    label: str,
    group_cols: list[str] | None = None,
    buckets: int = EXACT_BUCKETS,
    weight: str | None = None,
) -> DataFrame:
    """Exact ROC AUC per group: columns ``group_cols + [n_pos, n_neg, auc]``.

    Rows with a NULL or NaN score are ignored; auc is NULL when a class is
    empty. ``weight`` names an optional integer multiplicity per row. With no
    groups the result has exactly one row. The result (one row per group, a
    statistic) is computed when called."""
    g = list(group_cols or [])
    spark = df.sparkSession
    group_fields = [df.schema[c] for c in g]
    d = _eligible(df.select(*g, score, label, *([weight] if weight else [])), score, label, weight)
    # The per-score counts are small (one row per distinct score) and are
    # materialized once: the later joins and windows then plan against this
    # compact table instead of the score's whole upstream expression.
    cached = d.groupBy(*g, "_s").agg(
        F.sum(F.when(F.col("_y") == 1, F.col("_w")).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col("_y") == 1, 0).otherwise(F.col("_w"))).cast("long").alias("_neg"),
    ).persist()
    per_score = cached
    probs = [i / buckets for i in range(1, buckets)]
    gkey = g if g else ["_all"]
    if not g:
        per_score = per_score.withColumn("_all", F.lit(0))
    bounds = per_score.groupBy(*gkey).agg(F.percentile_approx("_s", probs, 10 * buckets).alias("_bounds")).persist()
    # A group may hold most rows, so its bounds go to the rows and not the reverse.
    few = bounds.count() <= BROADCAST_GROUPS
    bucketed = per_score.join(F.broadcast(bounds) if few else bounds, gkey).withColumn(
        "_b", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_s")))
    ).drop("_bounds")
    in_bucket = Window.partitionBy(*gkey, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("_neg_in", F.coalesce(F.sum("_neg").over(in_bucket), F.lit(0)))
    totals = bucketed.groupBy(*gkey, "_b").agg(F.sum("_neg").alias("_bneg"))
    across = Window.partitionBy(*gkey).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_neg_off", F.coalesce(F.sum("_bneg").over(across), F.lit(0))).drop("_bneg")
    contrib = F.col("_pos").cast("double") * (
        F.col("_neg_off").cast("double") + F.col("_neg_in").cast("double") + F.col("_neg").cast("double") / 2.0
    )
    per_group = (
        bucketed.join(offsets, gkey + ["_b"])
        .groupBy(*gkey)
        .agg(
            F.sum("_pos").cast("long").alias("n_pos"),
            F.sum("_neg").cast("long").alias("n_neg"),
            F.sum(contrib).alias("_num"),
        )
    )
    if not g:
        empty = spark.range(1).select(F.lit(0).alias("_all"))
        per_group = empty.join(per_group, "_all", "left").select(
            F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
            F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
            "_num",
        )
    rows = _finish(per_group, g).collect()
    cached.unpersist()
    bounds.unpersist()
    schema = T.StructType(
        group_fields
        + [T.StructField("n_pos", T.LongType()), T.StructField("n_neg", T.LongType()), T.StructField("auc", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def roc_auc_binned(df: DataFrame, score: str, label: str, max_error: float = MAX_ERROR) -> DataFrame:
    """ROC AUC to within ``max_error``, from one count of the classes per bin of scores.

    A bin holds scores that differ by less than 0.1%. Pairs within a bin count half,
    which is exact where all its scores are equal. Should the other pairs be too many,
    because most scores lie close together, the AUC within the crowded bins is computed
    exactly. The result is computed when called."""
    d = _eligible(df.select(score, label), score, label)
    # The logarithm never falls as its argument rises; all finite ones lie between -746 and 710.
    size = F.floor(F.least(F.ln(F.abs("_s")), F.lit(720.0)) * BINS_PER_E) + 1000 * BINS_PER_E
    d = d.withColumn("_bin", F.when(F.col("_s") == 0, 0).otherwise(F.signum("_s") * size).cast("long"))
    hist = d.groupBy("_bin").agg(
        F.count(F.when(F.col("_y") == 1, 1)).alias("_pos"),
        F.count(F.when(F.col("_y") != 1, 1)).alias("_neg"),
        (F.min("_s") < F.max("_s")).alias("_mixed"),
    ).persist()
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(w), F.lit(0)).cast("double")
    pairs = F.col("_pos").cast("double") * F.col("_neg")
    r = hist.select("*", below.alias("_below"), pairs.alias("_pairs")).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("n_pos"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("n_neg"),
        F.sum(F.col("_pos") * F.col("_below") + F.col("_pairs") / 2).alias("num"),
        F.coalesce(F.sum(F.when(F.col("_mixed"), F.col("_pairs") / 2)), F.lit(0.0)).alias("unsure"),
    ).first()
    total, num = float(r.n_pos) * r.n_neg, r.num
    if r.unsure > max_error * total:
        # At most 1 / (2 * max_error) bins hold so many pairs, and the rest add up to less than the error.
        crowded = hist.where(F.col("_mixed") & (pairs > (2 * max_error) ** 2 * total)).select("_bin").collect()
        inside = roc_auc(d.where(F.col("_bin").isin([c["_bin"] for c in crowded])), "_s", "_y", ["_bin"]).collect()
        num += sum((g.auc - 0.5) * g.n_pos * g.n_neg for g in inside)
    hist.unpersist()
    auc = num / total if total else None
    return df.sparkSession.createDataFrame([(r.n_pos, r.n_neg, auc)], "n_pos bigint, n_neg bigint, auc double")


def auc_value(df: DataFrame, score: str, label: str) -> float | None:
    """Exact ROC AUC as a Python float (one small row reaches the driver)."""
    return roc_auc(df, score, label).first()["auc"]


def _counted(scores: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct score in order, with its positives and negatives."""
    values, at = np.unique(scores, return_inverse=True)
    return values, *(np.bincount(at, n, len(values)).astype(np.int64) for n in (pos, neg))


def roc_auc_columns(blocks: RDD, columns: int, n_rows: int) -> list[float | None]:
    """Exact ROC AUC of many scores of the same rows, None where a class is empty.
    ``blocks`` holds pairs of arrays: scores by column and row, and whether each row
    is positive.

    Each column's scores are cut into slabs by bounds near its quantiles. A slab is
    sorted by one task; pairs from different slabs follow from the slabs' counts."""
    slabs = -(-n_rows // SLAB_ROWS)
    bounds = np.zeros((columns, 0))
    if slabs > 1:
        share = np.arange(1, slabs) / slabs
        near = blocks.map(lambda b: (np.quantile(b[0], share, axis=1).T * b[0].shape[1], b[0].shape[1]))
        total, n = near.reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        bounds = total / n

    def cut(block: tuple[np.ndarray, np.ndarray]):
        for column, scores in enumerate(block[0]):
            values, pos, neg = _counted(scores, block[1], ~block[1])
            ends = [0, *np.searchsorted(values, bounds[column]), len(values)]
            for slab, (a, b) in enumerate(zip(ends, ends[1:])):
                if a < b:
                    yield column * slabs + slab, (values[a:b], pos[a:b], neg[a:b])

    def within(slab: tuple) -> tuple[int, int, int, int]:
        _, pos, neg = _counted(*(np.concatenate(x) for x in zip(*slab[1])))
        # Twice the pairs in order, so that ties count one.
        return slab[0], int(pos.sum()), int(neg.sum()), int((pos * (2 * np.cumsum(neg) - neg)).sum())

    found = [[0, 0, 0] for _ in range(columns)]
    tasks = min(columns * slabs, max(blocks.getNumPartitions(), columns * slabs // 25))
    for at, pos, neg, ordered in sorted(blocks.flatMap(cut).groupByKey(tasks).map(within).collect()):
        f = found[at // slabs]
        f[2] += ordered + 2 * pos * f[1]
        f[0] += pos
        f[1] += neg
    return [pairs / (2 * pos * neg) if pos and neg else None for pos, neg, pairs in found]
