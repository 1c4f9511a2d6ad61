"""Each operator applied to its whole table, with the results as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    near_dedup,
    nearest,
    packing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text and decode it again; digests of both."""
    decoded = bpe.decode_documents(bpe.encode_documents(read_documents(spark, data_dir)))
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of near equal bytes."""
    placed = sharding.shard_by_bytes(read_documents(spark, data_dir), 8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_groups(read_documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after lines found in earlier documents are dropped."""
    kept = line_dedup.drop_repeated_lines(read_documents(spark, data_dir))
    return kept.select(
        "row.doc_id",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = nearest.quantize(table, "vec_id", "embedding", 256)
    return nearest.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir), 1024)


KEEP_SCORE = 0.3


def held_out() -> Column:
    """A fifth of the ids, on which no quality model is fitted."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_field(spark: SparkSession, data_dir: str) -> quality.LineField:
    """The line field fitted on the labels that aren't held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return quality.train(read_documents(spark, data_dir), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document."""
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    scored = quality.score_documents(texts, quality_field(spark, data_dir))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without byte strings of 400 that occur elsewhere."""
    kept = suffix_dedup.remove_repeated_strings(read_documents(spark, data_dir), 400)
    return kept.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 20 words that occur earlier."""
    kept = substring_dedup.remove_repeated_passages(read_documents(spark, data_dir), 20)
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir), 0.8)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group that near fingerprints form."""
    return simhash.simhash_groups(read_documents(spark, data_dir))
