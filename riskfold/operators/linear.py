"""Align, scale and score feature vectors with a stored logistic model.

Parameters are embedded as literal arrays (their size is the model's
feature count, not the data's), so scoring is a single projection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfold.sources.params import ScoringParams


def _lit_array(values, kind: str = "double") -> Column:
    return F.array(*[F.lit(v).cast(kind) for v in values])


def align(features: Column, p: ScoringParams) -> Column:
    """Manifest-ordered values from a feature map; absent features are 0 and
    features outside the manifest are dropped."""
    return F.array(*[F.coalesce(F.try_element_at(features, F.lit(f)), F.lit(0.0)) for f in p.features])


def scale(x: Column, p: ScoringParams) -> Column:
    """(x[i] - center[i]) / scale[i] element-wise."""
    cs = F.arrays_zip(_lit_array(p.centers).alias("c"), _lit_array(p.scales).alias("s"))
    return F.zip_with(x, cs, lambda v, q: (v - q["c"]) / q["s"])


def linear_score(x_scaled: Column, p: ScoringParams) -> Column:
    """z = bias + sum(weight[i] * x_scaled[i])."""
    products = F.zip_with(x_scaled, _lit_array(p.weights), lambda a, w: a * w)
    return F.lit(p.bias) + F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def sigmoid(z: Column) -> Column:
    """1 / (1 + e^-z); saturates to 0 or 1 for very large |z| without error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def probability(features: Column, p: ScoringParams) -> Column:
    return sigmoid(linear_score(scale(align(features, p), p), p))
