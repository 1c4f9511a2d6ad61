"""Intermediate tables of one run, kept below the shared checkpoint folder.

Writing a table cuts the lineage: a lost executor costs a re-read, not a
re-run of the steps before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskfold.session import hadoop_path, scratch_path


class Workspace:
    """Named Parquet tables in a new folder of their own."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_path(spark, purpose)
        self._made: set[str] = set()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this workspace wrote and no later step reads."""
        if name in self._made:
            self._made.remove(name)
            fs, path = hadoop_path(self.spark, f"{self.root}/{name}")
            fs.delete(path, True)
