"""From raw documents to packed training sequences.

Each stage reads what the one before it has written, so a failed run can go on
from the last finished table.

Every stage takes a table with ``doc_id`` and ``text``. NULL texts count as empty,
rows may repeat or lack an id, further columns are passed on whatever their
names, and an empty table gives an empty one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import line_dedup, near_dedup, packing, quality, substring_dedup
from riskfold.llm.queries import KEEP_SCORE, held_out, read_documents
from riskfold.llm.workspace import Workspace

SEQUENCE_TOKENS = 1024


def _with_new_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``row`` and the new ``text``."""
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return changed.select(
        *(new.get(f.name, F.col("row").getField(f.name)).cast(f.dataType).alias(f.name) for f in docs.schema)
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines look like prose, by a model fitted on the labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    score = "quality"
    while score in {c.lower() for c in docs.columns}:
        score += "_"
    scored = quality.score_documents(docs, quality.train(docs, labels), score)
    return scored.where(F.col(score) >= KEEP_SCORE).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that an earlier document holds go."""
    return _with_new_text(docs, line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_dedup.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of twenty words that occur earlier go."""
    return _with_new_text(docs, substring_dedup.remove_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, SEQUENCE_TOKENS)


STAGES = [
    ("quality", drop_low_quality),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    work = Workspace(spark, "corpus")
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = work.store(name.replace(" ", "-"), stage(spark, docs, data_dir))
    return docs
