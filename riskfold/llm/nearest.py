"""Exact top-k search by distributed histogram selection.

All candidates are scored against all queries, in blocks. Instead of sorting
scores, each pass counts them per query in a histogram, and the next pass
looks only into the bin that holds the k-th best score, with finer bins. When
a bin is one score wide, that score is the exact threshold: the last pass
keeps what reaches it and settles ties by the smaller id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.workspace import Workspace

BINS = 1024
QUERY_BLOCK = 512
VECTOR_BLOCK = 1024
# Products summed below this are exact in double precision.
EXACT = 2.0**53


def _packer(rows: int, columns: list[str]):
    """Pack up to ``rows`` rows into one: ids, vectors padded with zeros to
    the longest, and further whole-number columns, as little-endian bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, rows):
                part = b.slice(at, rows)
                vectors = part["vector"].to_pylist()
                width = max(map(len, vectors))
                matrix = np.zeros((len(vectors), width), "<i8")
                for i, v in enumerate(vectors):
                    matrix[i, : len(v)] = v
                packed = [matrix.tobytes(), *(part[c].to_numpy().astype("<i8").tobytes() for c in columns)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], pa.binary()) for x in packed], names=["vectors", *columns]
                )

    return pack


def _numbers(x: pa.Scalar) -> np.ndarray:
    return np.frombuffer(x.as_py(), "<i8")


def _scores(batches: Iterator[pa.RecordBatch]):
    """For each pair of blocks: query ids, their bins' lower end and width,
    candidate ids, and the score matrix with a mask of valid pairs."""
    for b in batches:
        for i in range(b.num_rows):
            query_id, low, width, vec_id = (_numbers(b[c][i]) for c in ("query_id", "low", "width", "vec_id"))
            q = _numbers(b["query_vectors"][i]).reshape(len(query_id), -1)
            v = _numbers(b["vectors"][i]).reshape(len(vec_id), -1)
            shared = min(q.shape[1], v.shape[1])
            q, v = q[:, :shared], v[:, :shared]
            largest = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * shared
            if largest < EXACT:
                scores = (q.astype(float) @ v.T.astype(float)).astype(np.int64)
            else:
                scores = q @ v.T
            yield query_id, low, width, vec_id, scores, query_id[:, None] != vec_id[None, :]


def _histograms(k: int):
    """Counts per query and bin. A task's bins below its own k-th best score
    cannot hold the global k-th best, so at most k bins per query go on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_id, low, width, _, scores, valid in _scores(batches):
            bins = np.clip((scores - low[:, None]) // width[:, None], -1, BINS) + 1
            flat = (bins + (BINS + 2) * np.arange(len(query_id))[:, None])[valid]
            counts = np.bincount(flat, minlength=(BINS + 2) * len(query_id)).reshape(-1, BINS + 2)
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            rows, columns = np.nonzero((counts > 0) & (above < k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_id[rows]), pa.array(columns.astype(np.int64) - 1), pa.array(counts[rows, columns])],
                names=["query_id", "bin", "n"],
            )

    return count


def _winners(k: int):
    """The best k of each block among the scores that reach the threshold."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_id, low, _, vec_id, scores, valid in _scores(batches):
            rows, columns = np.nonzero(valid & (scores >= low[:, None]))
            found = scores[rows, columns]
            order = np.lexsort((vec_id[columns], -found, rows))
            rows, columns, found = rows[order], columns[order], found[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            best = place < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_id[rows[best]]), pa.array(vec_id[columns[best]]), pa.array(found[best])],
                names=["query_id", "vec_id", "score"],
            )

    return select


def quantize(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id, vector`` with every component x as floor(scale * x). Rows
    without an id, and vectors that are NULL or hold a NULL or non-finite
    component, take no part."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector")
    )


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query with all ``vectors`` but
    those of its own id: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and a whole-number ``vector``; the shorter of
    two vectors counts as padded with zeros. Ties go to the smaller id, and a
    query with fewer than k candidates gets them all."""
    work = Workspace(vectors.sparkSession, "top-k")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    largest = vectors.agg(F.max(norm)).first()[0] or 0.0
    blocks = work.store(
        "blocks", vectors.mapInArrow(_packer(VECTOR_BLOCK, ["vec_id"]), "vectors binary, vec_id binary")
    )
    # No score lies outside the product of the norms.
    bound = F.ceil(norm * largest) + 1
    queries = queries.select(F.col("vec_id").alias("query_id"), "vector", bound.alias("bound"))
    state = work.store(
        "state-0",
        queries.select(
            "query_id", "vector", (-F.col("bound")).alias("low"), F.expr(f"2 * bound div {BINS} + 1").alias("width")
        ),
    )

    def pairs(state: DataFrame) -> DataFrame:
        packed = state.mapInArrow(
            _packer(QUERY_BLOCK, ["query_id", "low", "width"]),
            "vectors binary, query_id binary, low binary, width binary",
        )
        return blocks.crossJoin(packed.withColumnRenamed("vectors", "query_vectors"))

    step = 0
    while (state.agg(F.max("width")).first()[0] or 0) > 0:
        step += 1
        counts = (
            pairs(state.where("width > 0"))
            .mapInArrow(_histograms(k), "query_id long, bin long, n long")
            .groupBy("query_id", "bin")
            .agg(F.sum("n").alias("n"))
        )
        from_top = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = counts.withColumn("seen", F.sum("n").over(from_top)).where(f"seen >= {k}")
        kth = reached.groupBy("query_id").agg(F.max("bin").alias("bin"))
        # A bin one score wide is the threshold itself, marked by width 0. With
        # fewer than k candidates the lower bound stays and lets all pass.
        narrower = F.when(F.col("bin").isNull() | (F.col("width") <= 1), 0).otherwise(F.expr(f"(width - 1) div {BINS} + 1"))
        state = work.store(
            f"state-{step}",
            state.join(kth, "query_id", "left").select(
                "query_id",
                "vector",
                F.expr("low + coalesce(bin, 0) * width").alias("low"),
                narrower.cast("long").alias("width"),
            ),
        )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs(state)
        .mapInArrow(_winners(k), "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(f"rank <= {k}")
        .select("query_id", "rank", "vec_id", "score")
    )
