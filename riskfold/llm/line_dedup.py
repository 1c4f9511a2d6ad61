"""Line de-duplication across documents that moves hashes, not text.

Line hashes are range-partitioned and sorted by document and position, so one
pass over each partition sees every line's first occurrence first. What comes
back is a compressed bitmap per document that says which lines stay."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskfold.llm.anchors import keyed_texts, with_row
from riskfold.llm.workspace import Workspace

MIN_CHARS = 10

_RECORD = pa.schema(
    [
        ("high", pa.int64()),
        ("low", pa.int64()),
        ("doc_id", pa.int64()),
        ("lines", pa.list_(pa.int32())),
        ("n_lines", pa.int32()),
        ("kind", pa.string()),
    ]
)
_RECORD_DDL = "high long, low long, doc_id long, lines array<int>, n_lines int, kind string"


def line_key(line: bytes) -> bytes | None:
    """What makes two lines equal: ASCII white space at the ends and the case
    of A-Z don't count. None for a line too short to be compared."""
    key = line.strip().lower()
    if len(key) < MIN_CHARS or (len(key) < 4 * MIN_CHARS and len(key.decode()) < MIN_CHARS):
        return None
    return key


def _line_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with its number of lines, and one for each of
    its distinct lines. Of the documents of this partition that share a line,
    only the one with the smallest id can hold the first occurrence: it is a
    candidate, and the others' lines are dropped here, before any shuffle."""
    docs, lines, digests = [], [], []
    for b in batches:
        ids, sizes = [], []
        for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
            parts = text.as_py().encode().split(b"\n")
            ids.append(doc_id)
            sizes.append(len(parts))
            for i, part in enumerate(parts):
                key = line_key(part)
                if key is not None:
                    docs.append(doc_id)
                    lines.append(i)
                    digests.append(xxh3_128_digest(key))
        n = len(ids)
        nothing = pa.nulls(n, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [nothing, nothing, pa.array(ids, pa.int64()), pa.nulls(n, pa.list_(pa.int32())),
             pa.array(sizes, pa.int32()), pa.array(["document"] * n)],
            schema=_RECORD,
        )
    if not docs:
        return
    hashes = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    docs, lines = np.array(docs, np.int64), np.array(lines, np.int32)
    order = np.lexsort((lines, docs, hashes[:, 1], hashes[:, 0]))
    hashes, docs, lines = hashes[order], docs[order], lines[order]
    new_hash = np.ones(len(docs), bool)
    new_hash[1:] = (hashes[1:] != hashes[:-1]).any(axis=1)
    new_row = new_hash.copy()
    new_row[1:] |= docs[1:] != docs[:-1]
    starts = np.flatnonzero(new_row)
    offsets = pa.array(np.append(starts, len(docs)).astype(np.int32))
    table = pa.Table.from_arrays(
        [
            pa.array(hashes[starts, 0]),
            pa.array(hashes[starts, 1]),
            pa.array(docs[starts]),
            pa.ListArray.from_arrays(offsets, pa.array(lines)),
            pa.nulls(len(starts), pa.int32()),
            pa.array(np.where(new_hash[starts], "candidate", "dropped").tolist()),
        ],
        schema=_RECORD,
    )
    yield from table.to_batches(max_chunksize=100_000)


def _later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted candidates; those of other documents than the first of
    their hash go on. A repeated row sends its candidates from every partition
    that holds it, and they all count as the first."""
    last, owner = None, 0
    for b in batches:
        if not b.num_rows:
            continue
        high, low, docs = b["high"].to_numpy(), b["low"].to_numpy(), b["doc_id"].to_numpy()
        new_hash = np.empty(b.num_rows, bool)
        new_hash[0] = last != (high[0], low[0])
        new_hash[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        owners = np.concatenate([[owner], docs[new_hash]])[np.cumsum(new_hash)]
        last, owner = (high[-1], low[-1]), owners[-1]
        yield b.select(["doc_id", "lines"]).filter(pa.array(docs != owners))


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """Which lines of each document stay: ``doc_id, n_lines, n_dropped,
    bitmap``, where ``bitmap`` holds one compressed bit per line.

    A line of at least 10 characters that several documents hold stays only in
    the one with the smallest ``doc_id``, every time that it occurs there. A
    NULL or empty text is one empty line. Ids are expected to be unique; a row
    without one is known by a hash of its text, and repeated rows count as one
    document."""
    work = Workspace(docs.sparkSession, "line-dedup")
    texts = keyed_texts(docs).select(F.col("key").alias("doc_id"), "text")
    records = work.store("records", texts.mapInArrow(_line_records, _RECORD_DDL))
    later = (
        records.where("kind = 'candidate'")
        .select("high", "low", "doc_id", "lines")
        .repartitionByRange("high", "low")
        .sortWithinPartitions("high", "low", "doc_id")
        .mapInArrow(_later_occurrences, "doc_id long, lines array<int>")
    )
    dropped = later.union(records.where("kind = 'dropped'").select("doc_id", "lines"))
    sizes = records.where("kind = 'document'").select("doc_id", "n_lines")

    def to_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, bitmaps = [], []
            for n, gone in zip(b["n_lines"].to_pylist(), b["gone"]):
                keep = np.ones(n, bool)
                keep[np.array(gone.as_py() or [], np.int64)] = False
                counts.append(n - int(keep.sum()))
                bitmaps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["n_lines"], pa.array(counts, pa.int32()), pa.array(bitmaps, pa.binary())],
                names=["doc_id", "n_lines", "n_dropped", "bitmap"],
            )

    merged = (
        sizes.select("doc_id", "n_lines", F.lit(None).cast("array<int>").alias("lines"))
        .union(dropped.select("doc_id", F.lit(None).cast("int"), "lines"))
        .groupBy("doc_id")
        .agg(F.max("n_lines").alias("n_lines"), F.flatten(F.collect_list("lines")).alias("gone"))
    )
    return merged.mapInArrow(to_bitmaps, "doc_id long, n_lines int, n_dropped int, bitmap binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        kept = []
        for text, dropped, bitmap in zip(b["text"], b["n_dropped"].to_pylist(), b["bitmap"]):
            text = text.as_py()
            if dropped:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8)).tolist()
                text = "\n".join(line for line, keep in zip(text.split("\n"), bits) if keep)
            kept.append(text)
        names = [n for n in b.schema.names if n not in ("text", "bitmap")]
        yield pa.RecordBatch.from_arrays([*(b[n] for n in names), pa.array(kept, pa.string())], names=[*names, "text"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that ``keep_bitmaps`` marks: ``row,
    n_lines, n_dropped, text``, where ``row`` holds the other columns of
    ``docs``. Every row of ``docs`` gives a row."""
    bitmaps = keep_bitmaps(docs)
    texts = keyed_texts(docs)
    return (
        texts.join(bitmaps, texts.key == bitmaps.doc_id)
        .select("row", "n_lines", "n_dropped", "bitmap", "text")
        .mapInArrow(_apply, with_row(texts, "", "n_lines int, n_dropped int, text string"))
    )
