"""Connected components of an edge table, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.workspace import Workspace


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``id, component`` for every id in ``edges`` (``a``, ``b``), where the
    component is the smallest id in it.

    Each turn takes over the smallest label among the neighbours, and then the
    label of that label, which halves long paths. Labels stay distributed."""
    both = work.store(f"{name}-edges", edges.union(edges.select("b", "a")).distinct())
    labels = work.store(f"{name}-0", both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")))
    turn = 0
    while True:
        turn += 1
        near = (
            both.join(labels, both.b == labels.id)
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        closer = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        parents = labels.select(F.col("id").alias("component"), F.col("component").alias("above"))
        following = work.store(
            f"{name}-{turn}",
            closer.join(parents, "component", "left").select(
                "id", F.least("component", "above").alias("component"), "old"
            ),
        )
        changed = following.where("component != old").limit(1).count()
        work.drop(f"{name}-{turn - 1}")
        labels = following.select("id", "component")
        if not changed:
            return labels
