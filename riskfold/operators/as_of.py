"""Rollups of what was known on a given day: the aggregates of ``rollup`` over
earlier rows only, for many days per key at once.

History rows are dealt out by key once. Where they land they are combined per key,
source and day, and then joined to the days asked for, so they travel a single time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfold.operators.rollup import RollupSpec


def _combined(fn: str, name: str) -> Column:
    """An aggregate from the daily counts, sums and extremes of a column."""
    if fn == "mean":
        return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).cast("double")
    if fn in ("count", "sum"):
        return F.coalesce(F.sum(f"{name}_{fn}"), F.lit(0))
    return (F.min if fn == "min" else F.max)(f"{name}_{fn}")


def rollup_before(asked: DataFrame, parts: list[tuple[DataFrame, Column, RollupSpec]], key: str, source: str, day: str) -> DataFrame:
    """The rows of ``asked`` (``key, source, day`` and any others, each pair of key and
    source once) with the aggregates over rows of the same key that are dated before
    its day and come from another source.

    ``parts`` holds the tables, each with the day of its rows. Tables without a
    ``source`` column count for every source. Rows without a key or a day never count.
    When no row of a table counts, all aggregates of that table are NULL."""
    dated, daily, final = [], [], []
    for i, (df, when, spec) in enumerate(parts):
        owner = F.col(source) if source in df.columns else F.lit(None).cast(asked.schema[source].dataType)
        values = [F.col(c).alias(f"_p{i}_{c}") for c in spec.columns]
        rows = df.select(F.col(key), owner.alias("_source"), when.cast("double").alias("_day"), F.lit(1).alias(f"_in{i}"), *values)
        dated.append(rows.where(F.col(key).isNotNull() & F.col("_day").isNotNull()))
        daily.append(F.count(f"_in{i}").alias(f"_in{i}"))
        for c, fns in spec.aggregates:
            name = f"_p{i}_{c}"
            needed = sorted({"sum", "count", *fns} - {"mean"} if "mean" in fns else set(fns))
            daily += [getattr(F, fn)(name).alias(f"{name}_{fn}") for fn in needed]
            final += [F.when(F.sum(f"_in{i}") > 0, _combined(fn, name)).alias(f"{spec.prefix}_{c}_{fn}".upper()) for fn in fns]
    history = dated[0]
    for rows in dated[1:]:
        history = history.unionByName(rows, allowMissingColumns=True)
    history = history.repartition(key).groupBy(key, "_source", "_day").agg(*daily).withColumnRenamed(key, "_key")
    earlier = (F.col(key) == F.col("_key")) & (F.col("_day") < F.col(day)) & ~F.col("_source").eqNullSafe(F.col(source))
    return asked.join(history, earlier, "left").groupBy(*asked.columns).agg(*final)
