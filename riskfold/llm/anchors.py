"""Content-defined sampling of text positions, for finding repeated passages
without a row for every byte or word.

Slide a window over all places where a passage of the wanted length can start,
and in each window pick the position with the smallest hash. Equal passages
pick the same position, so comparing the picked ones misses nothing, and
neighbouring starts mostly share theirs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOW = np.uint64(0xFFFFFFFF)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Starts that are handled at once; a very long text takes several turns.
STARTS_AT_ONCE = 1 << 22


def hash_words(buffer: bytes, at: np.ndarray | None = None) -> np.ndarray:
    """A hash of the 8 bytes from every offset (or those in ``at``); zeros
    follow the end."""
    n = len(buffer)
    view = np.ndarray((n,), "<u8", buffer + bytes(8), strides=(1,))
    return (view if at is None else view[at]) * _MIX


def runs(hashes: np.ndarray, starts: int, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``first, last, anchor`` of every run of starts that pick the same
    position. ``hashes`` covers ``starts + window - 1`` positions or more."""
    for at in range(0, starts, STARTS_AT_ONCE):
        m = min(STARTS_AT_ONCE, starts - at)
        n = m + window - 1
        smallest = (hashes[at : at + n] & ~_LOW) | np.arange(n, dtype=np.uint64)
        size = 1
        while size * 2 <= window:
            smallest = np.minimum(smallest[:-size], smallest[size:])
            size *= 2
        if size < window:
            smallest = np.minimum(smallest[: size - window], smallest[window - size :])
        picked = (smallest & _LOW).astype(np.int64)
        change = np.flatnonzero(picked[1:] != picked[:-1]) + 1
        first = np.concatenate([[0], change])
        yield first + at, np.append(change, m) - 1 + at, picked[first] + at


def document_key() -> Column:
    """The id or, for rows without one, a hash of the text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))))


def whole_row(columns: list[str]) -> Column:
    """A struct of these columns, whatever their names."""
    return F.struct(*(F.col("`" + c.replace("`", "``") + "`").alias(c) for c in columns))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``key, row, text``: NULL texts as empty, and in ``row`` all other columns."""
    row = whole_row([c for c in docs.columns if c != "text"])
    return docs.select(document_key().alias("key"), row.alias("row"), F.coalesce("text", F.lit("")).alias("text"))


def with_row(texts: DataFrame, before: str, after: str) -> T.StructType:
    """A schema that has the ``row`` of ``texts`` between other columns."""
    parts = [T.StructType.fromDDL(ddl).fields if ddl else [] for ddl in (before, after)]
    return T.StructType([*parts[0], texts.schema["row"], *parts[1]])


def compressed(texts: DataFrame) -> DataFrame:
    """The same with ``text`` compressed, for joins that have to move it."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(level=3)
        for b in batches:
            packed = pa.array([codec.compress(t.as_py().encode()) for t in b["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([b["key"], b["row"], packed], names=["key", "row", "packed"])

    return texts.mapInArrow(compress, with_row(texts, "key long", "packed binary"))


def covered(spans: np.ndarray) -> np.ndarray:
    """Merge ``(from, to)`` rows that touch or overlap."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > ends[:-1]]))
    return np.column_stack([spans[new, 0], np.append(ends[new[1:] - 1], ends[-1])])
