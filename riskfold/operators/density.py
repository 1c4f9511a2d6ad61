"""Column density: how filled each column is and which ones a fill-rate
threshold keeps. One aggregation pass over the table computes every
column's count; only that single row of counts reaches the driver."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_density(
    df: DataFrame, threshold: float = 0.7, always_keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per column: position (1-based), column_name, non_null (NULL,
    NaN and ±infinity count as missing), total and kept. A column is kept when
    non_null >= threshold * total, compared exactly, so a column exactly at
    the threshold stays; ``always_keep`` columns stay regardless."""
    frac = Fraction(str(threshold))
    fields = df.schema.fields
    counts = ["count(1) AS _total"]
    for i, f in enumerate(fields):
        c = _quote(f.name)
        cond = f"{c} IS NOT NULL"
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond += f" AND NOT isnan({c}) AND abs({c}) != double('inf')"
        counts.append(f"count(CASE WHEN {cond} THEN 1 END) AS _n{i}")
    names = ", ".join(
        f"named_struct('position', {i + 1}, 'column_name', '{f.name.replace(chr(39), chr(92) + chr(39))}', 'non_null', _n{i})"
        for i, f in enumerate(fields)
    )
    keep = f"non_null * {frac.denominator} >= total * {frac.numerator}"
    if always_keep:
        listed = ", ".join("'" + k.replace("'", "\\'") + "'" for k in always_keep)
        keep = f"({keep}) OR column_name IN ({listed})"
    return (
        df.selectExpr(*counts)
        .selectExpr("_total AS total", f"inline(array({names}))")
        .selectExpr("CAST(position AS INT) AS position", "column_name", "non_null", "total", f"{keep} AS kept")
    )


def kept_columns(df: DataFrame, threshold: float = 0.7, always_keep: tuple[str, ...] = ()) -> list[str]:
    """Names of the columns the density rule keeps, in table order."""
    rows = column_density(df, threshold, always_keep).where("kept").select("position", "column_name").collect()
    return [r.column_name for r in sorted(rows, key=lambda r: r.position)]
