"""Derived ratio columns and placeholder handling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.functions.numeric import infinite_divide, safe_divide


def sentinel_to_null(df: DataFrame, column: str, sentinel) -> DataFrame:
    """Replace a placeholder value by NULL, keeping the column's type."""
    return df.withColumn(column, F.when(F.col(column) != F.lit(sentinel), F.col(column)))


def sentinel_to_value(df: DataFrame, column: str, sentinel, value) -> DataFrame:
    """Replace a placeholder value by another value, keeping the column's type."""
    c = F.col(column)
    return df.withColumn(column, F.when(c == F.lit(sentinel), F.lit(value).cast(df.schema[column].dataType)).otherwise(c))


def add_ratios(df: DataFrame, ratios: list[tuple[str, object, object]], infinite: bool = False) -> DataFrame:
    """Append ``name = numerator / denominator`` columns. Numerator and
    denominator are column names or Column expressions. A ratio is NULL when
    either side is missing or NaN or the divisor is 0, and never infinite. With
    ``infinite``, a number other than 0 divided by 0 gives ±infinity."""
    divide = infinite_divide if infinite else safe_divide

    def as_col(x):
        return F.col(x) if isinstance(x, str) else x

    return df.withColumns({name: divide(as_col(n), as_col(d)) for name, n, d in ratios})
