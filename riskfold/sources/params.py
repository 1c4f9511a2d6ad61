"""Stored logistic scoring parameters: one row per feature with its
position, center, scale and weight, and the model's bias on every row.

A parameter set is small (one row per feature), so it is checked and read
once on the driver and embedded into query plans as literals."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARAM_COLUMNS = ("position", "feature", "center", "scale", "weight", "bias")


class InvalidParameters(ValueError):
    """The stored parameters of a model cannot be used for scoring."""


@dataclass(frozen=True)
class ScoringParams:
    model_id: str
    features: tuple[str, ...]
    centers: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]
    bias: float

    def __len__(self) -> int:
        return len(self.features)

    def rows(self) -> list[tuple]:
        return [
            (i + 1, f, c, s, w, self.bias)
            for i, (f, c, s, w) in enumerate(zip(self.features, self.centers, self.scales, self.weights))
        ]


def _finite(x) -> bool:
    return x is not None and not math.isnan(x) and not math.isinf(x)


def load_params(params: DataFrame, model_id: str) -> ScoringParams:
    """Read and check one model's rows; raise ``InvalidParameters`` when the
    model has no rows, positions are not exactly 1..n, a feature repeats, a
    scale is 0, NULL or not finite, or the bias differs between rows."""
    rows = params.where(F.col("model_id") == F.lit(model_id)).select(*PARAM_COLUMNS).collect()
    if not rows:
        raise InvalidParameters(f"model {model_id!r} has no parameter rows")
    rows = sorted(rows, key=lambda r: (r.position is None, r.position))
    positions = [r.position for r in rows]
    if positions != list(range(1, len(rows) + 1)):
        raise InvalidParameters(f"model {model_id!r}: positions are not exactly 1..{len(rows)}")
    names = [r.feature for r in rows]
    if any(n is None for n in names) or len(set(names)) != len(names):
        raise InvalidParameters(f"model {model_id!r}: feature names are missing or repeated")
    for r in rows:
        if not _finite(r.scale) or r.scale == 0:
            raise InvalidParameters(f"model {model_id!r}: scale of {r.feature!r} is {r.scale}")
        if not _finite(r.center) or not _finite(r.weight):
            raise InvalidParameters(f"model {model_id!r}: center or weight of {r.feature!r} is not finite")
    biases = {r.bias for r in rows}
    if len(biases) != 1 or not _finite(rows[0].bias):
        raise InvalidParameters(f"model {model_id!r}: bias differs between rows or is not finite")
    return ScoringParams(
        model_id,
        tuple(names),
        tuple(float(r.center) for r in rows),
        tuple(float(r.scale) for r in rows),
        tuple(float(r.weight) for r in rows),
        float(rows[0].bias),
    )


def params_frame(spark: SparkSession, p: ScoringParams, with_model_id: bool = False) -> DataFrame:
    schema = "position int, feature string, center double, scale double, weight double, bias double"
    df = spark.createDataFrame(p.rows(), schema)
    if with_model_id:
        df = df.select(F.lit(p.model_id).alias("model_id"), *df.columns)
    return df
