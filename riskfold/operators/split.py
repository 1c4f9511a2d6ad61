"""Exact, reproducible ordered splits without a global sort.

Rows are ordered by a fixed-length lower-case hex key (an MD5 digest of a
seed and the row's id). A cut after the first ``r`` rows is found by radix
selection: count rows per key prefix of 4 hex digits (at most 65,536 groups
reach the driver per level), keep the group holding the r-th row, and refine
inside it. Two or three aggregation passes settle a cut for any realistic
table; no task ever holds more than its share of rows, and the result does
not depend on partitioning or row order.

Rows with equal keys are copies. When a cut falls inside a group of copies,
exactly the needed number of them is chosen: the copies are written once to
the checkpoint folder with a unique id and the same selection runs on that
id, so the choice is stable even if executors are lost.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.session import checkpoint_root

HEX_STEP = 4
DIGEST = "_split_key"
UID = "_split_uid"


@dataclass(frozen=True)
class Cut:
    kind: str  # "none" (nothing before), "all", "clean" or "tie"
    boundary: str = ""
    length: int = 0
    take: int = 0


def _find_cut(df: DataFrame, key: str, rank: int, n: int, key_len: int) -> Cut:
    if rank <= 0:
        return Cut("none")
    if rank >= n:
        return Cut("all")
    prefix, below = "", 0
    while True:
        length = min(len(prefix) + HEX_STEP, key_len)
        scope = df if not prefix else df.where(F.substring(F.col(key), 1, len(prefix)) == F.lit(prefix))
        groups = sorted(
            (r[0], r[1])
            for r in scope.groupBy(F.substring(F.col(key), 1, length).alias("g")).count().collect()
        )
        cum = below
        chosen, size = groups[-1]
        for g, c in groups:
            if cum + c >= rank:
                chosen, size = g, c
                break
            cum += c
        if cum + size == rank:
            return Cut("clean", chosen, length)
        if length == key_len:
            return Cut("tie", chosen, length, rank - cum)
        prefix, below = chosen, cum


def _before(key: Column, cut: Cut) -> Column:
    """Rows certainly before the cut, judged by key alone."""
    if cut.kind == "none":
        return F.lit(False)
    if cut.kind == "all":
        return F.lit(True)
    if cut.kind == "clean":
        return F.substring(key, 1, cut.length) <= F.lit(cut.boundary)
    return key < F.lit(cut.boundary)


def ordered_segments(
    df: DataFrame, key: str, ranks: list[int], segment_col: str = "_segment", n: int | None = None
) -> DataFrame:
    """Label rows with the number of cuts they lie after, for cuts after the
    first ``ranks[j]`` rows in key order (ranks ascending)."""
    n = df.count() if n is None else n
    key_len = df.select(F.max(F.length(F.col(key)))).first()[0] or 1
    cuts = [_find_cut(df, key, r, n, key_len) for r in ranks]
    k = F.col(key)
    ties = sorted({c.boundary for c in cuts if c.kind == "tie"})

    def segment(before_exprs):
        s = F.lit(0)
        for b in before_exprs:
            s = s + F.when(b, 0).otherwise(1)
        return s.cast("int")

    plain = df if not ties else df.where(~k.isin(*ties))
    out = plain.withColumn(segment_col, segment([_before(k, c) for c in cuts]))
    if not ties:
        return out

    checkpoint_root(df.sparkSession)
    tied = df.where(k.isin(*ties)).withColumn(UID, F.monotonically_increasing_id()).checkpoint()
    uid_key = F.lpad(F.hex(F.col(UID)), 16, "0")
    tied = tied.withColumn("_uid_key", uid_key)
    exprs = []
    for c in cuts:
        if c.kind != "tie":
            exprs.append(_before(k, c))
            continue
        group = tied.where(k == F.lit(c.boundary))
        inner = _find_cut(group, "_uid_key", c.take, group.count(), 16)
        exprs.append((k < F.lit(c.boundary)) | ((k == F.lit(c.boundary)) & _before(F.col("_uid_key"), inner)))
    tied = tied.withColumn(segment_col, segment(exprs)).drop(UID, "_uid_key")
    return out.unionByName(tied)


def split_key(id_col: str, seed: int) -> Column:
    """MD5 of ``'<seed>:<id>'`` in lower-case hex: the same order in any engine."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def ceil_fraction(fraction: float, n: int) -> int:
    return math.ceil(Fraction(str(fraction)) * n)


def holdout_split(
    df: DataFrame, id_col: str = "SK_ID_CURR", seed: int = 42, test_fraction: float = 0.2, flag: str = "is_test"
) -> DataFrame:
    """Mark the first ceil(test_fraction * n) rows in digest order as test.

    Not stratified; the same seed gives the same split under any
    partitioning or row order."""
    keyed = df.withColumn(DIGEST, split_key(id_col, seed))
    n = keyed.count()
    seg = ordered_segments(keyed, DIGEST, [ceil_fraction(test_fraction, n)], "_seg", n)
    return seg.withColumn(flag, F.col("_seg") == 0).drop("_seg", DIGEST)


def three_way_split(
    df: DataFrame,
    id_col: str = "SK_ID_CURR",
    seed: int = 42,
    test_fraction: float = 0.2,
    valid_fraction: float = 0.2,
    role: str = "role",
) -> DataFrame:
    """Test is the first ceil(test_fraction * n) rows in digest order;
    validation the next ceil(valid_fraction * (n - n_test)); training the rest.
    Adds ``role`` with values 'test', 'valid' and 'train'."""
    keyed = df.withColumn(DIGEST, split_key(id_col, seed))
    n = keyed.count()
    n_test = ceil_fraction(test_fraction, n)
    n_valid = ceil_fraction(valid_fraction, n - n_test)
    seg = ordered_segments(keyed, DIGEST, [n_test, n_test + n_valid], "_seg", n)
    name = F.when(F.col("_seg") == 0, "test").when(F.col("_seg") == 1, "valid").otherwise("train")
    return seg.withColumn(role, name).drop("_seg", DIGEST)
