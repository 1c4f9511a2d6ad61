"""Keyed rollups: one row per key with several aggregates per column.

Aggregates skip missing values; ``count`` counts non-null values, ``sum`` of
no values is 0, and ``mean``/``min``/``max`` of no values are NULL. Names are
``PREFIX_COLUMN_FUNCTION`` in upper case, in the order the spec lists them.

Several rollups over different tables can be computed in one shuffle: the
tables are projected to a common layout, unioned and aggregated together.
Spark aggregates map-side first (partial ``HashAggregate``), so a key holding
a large share of all rows still reaches the exchange as one partial row per
map task and needs no salting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FUNCTIONS = ("count", "sum", "mean", "min", "max")


@dataclass(frozen=True)
class RollupSpec:
    """What to compute for one table: a name prefix and, per input column,
    the aggregate functions in output order."""

    prefix: str
    aggregates: tuple[tuple[str, tuple[str, ...]], ...]

    def __post_init__(self):
        for col, fns in self.aggregates:
            for fn in fns:
                if fn not in FUNCTIONS:
                    raise ValueError(f"unknown aggregate {fn!r} for {col}")

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.aggregates]

    def output_names(self) -> list[str]:
        return [f"{self.prefix}_{c}_{fn}".upper() for c, fns in self.aggregates for fn in fns]


def _aggregate(fn: str, v: Column) -> Column:
    if fn == "count":
        return F.count(v)
    if fn == "sum":
        return F.coalesce(F.sum(v), F.lit(0))
    if fn == "mean":
        return F.avg(v)
    if fn == "min":
        return F.min(v)
    return F.max(v)


def multi_rollup(parts: list[tuple[DataFrame, RollupSpec]], key: str) -> DataFrame:
    """Roll several tables up by ``key`` in a single aggregation.

    The result has one row per distinct non-null key found in any table. When
    a key has no rows in one table, all of that table's aggregates are NULL,
    counts and sums included; with a single table this never happens.
    """
    tagged = []
    for i, (df, spec) in enumerate(parts):
        cols = [F.col(key), F.lit(1).alias(f"_in{i}")]
        cols += [F.col(c).alias(f"_p{i}_{c}") for c in dict.fromkeys(spec.columns)]
        tagged.append(df.where(F.col(key).isNotNull()).select(*cols))
    unioned = tagged[0]
    for t in tagged[1:]:
        unioned = unioned.unionByName(t, allowMissingColumns=True)

    aggs = []
    for i, (_, spec) in enumerate(parts):
        present = F.count(F.col(f"_in{i}")) > 0
        for c, fns in spec.aggregates:
            for fn in fns:
                e = _aggregate(fn, F.col(f"_p{i}_{c}"))
                if len(parts) > 1:
                    e = F.when(present, e)
                aggs.append(e.alias(f"{spec.prefix}_{c}_{fn}".upper()))
    return unioned.groupBy(key).agg(*aggs)


def keyed_rollup(df: DataFrame, key: str, spec: RollupSpec) -> DataFrame:
    """One table rolled up by ``key``: one row per distinct non-null key."""
    return multi_rollup([(df, spec)], key)


def rollup_columns(specs: list[RollupSpec]) -> list[str]:
    return [n for s in specs for n in s.output_names()]
