"""Feature manifest: the ordered names of a model's features, stored as a
JSON table of (position, name) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def manifest_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, name string")


def write_manifest_frame(manifest: DataFrame, path: str) -> None:
    """Write rows of ``position, name``."""
    manifest.coalesce(1).write.mode("overwrite").json(path)


def write_manifest(spark: SparkSession, names: list[str], path: str) -> None:
    write_manifest_frame(manifest_frame(spark, names), path)


def read_manifest_frame(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("position int, name string").json(path).orderBy("position")


def read_manifest(spark: SparkSession, path: str) -> list[str]:
    """Names ordered by position; positions must be exactly 1..n."""
    rows = read_manifest_frame(spark, path).collect()
    if [r.position for r in rows] != list(range(1, len(rows) + 1)):
        raise ValueError(f"manifest at {path} has gaps or repeated positions")
    return [r.name for r in rows]


def read_name_list(spark: SparkSession, path: str) -> list[str]:
    """A manifest stored as one bare JSON array of names."""
    text = spark.read.text(path, wholetext=True)
    arr = text.select(F.from_json("value", "array<string>").alias("a")).first()["a"]
    return list(arr or [])
