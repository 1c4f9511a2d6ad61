"""Removal of repeated word passages by matching blocks.

The texts are cut into overlapping blocks at sampled positions, indexed by
where each block occurs first. A block with an earlier copy is removed whole.
Where blocks share only their core, each window of words is looked up by
itself. The first occurrence of everything stays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from riskfold.llm.anchors import compressed, covered, hash_words, keyed_texts, runs, with_row
from riskfold.llm.workspace import Workspace

_SPAN_BITS = 16  # of ``place``: how many starts follow the first of a block


def _words(text: bytes) -> tuple[bytes, np.ndarray]:
    """The words (ASCII white space separates them) joined by one space, and
    where each begins; the last entry lies one behind the end."""
    joined = b" ".join(text.split())
    if not joined:
        return joined, np.zeros(1, np.int64)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return joined, np.concatenate([[0], spaces + 1, [len(joined) + 1]])


def _blocks(length: int, window: int):
    """Per run of window starts that share a position: the block's place, a
    hash of its core, which all its windows hold, and one of its words."""
    core = length - window + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for key, text in zip(b["key"].to_pylist(), b["text"]):
                joined, at = _words(text.as_py().encode())
                starts = len(at) - length
                if starts < 1:
                    continue
                for first, last, anchor in runs(hash_words(joined, at[:-1]), starts, window):
                    cores = zip(at[anchor].tolist(), (at[anchor + core] - 1).tolist())
                    blocks = zip(at[first].tolist(), (at[last + length] - 1).tolist())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(first), key, np.int64)),
                            pa.array((first << _SPAN_BITS) | (last - first)),
                            pa.array(np.array([xxh3_64_intdigest(joined[a:z]) for a, z in cores], "<u8").view("<i8")),
                            pa.array(np.array([xxh3_64_intdigest(joined[a:z]) for a, z in blocks], "<u8").view("<i8")),
                        ],
                        names=["key", "place", "core", "block"],
                    )

    return cut


def _windows(length: int):
    """Every window of the blocks to look up, with a hash of its words."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for b in batches:
            for key, packed, places in zip(b["key"].to_pylist(), b["packed"], b["places"].to_pylist()):
                joined, at = _words(unpack.decompress(packed.as_py()))
                starts = [
                    s for p in places for s in range(p >> _SPAN_BITS, (p >> _SPAN_BITS) + (p & (1 << _SPAN_BITS) - 1) + 1)
                ]
                hashes = b"".join(xxh3_128_digest(joined[at[s] : at[s + length] - 1]) for s in starts)
                pairs = np.frombuffer(hashes, "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(starts), key, np.int64)),
                        pa.array(starts, pa.int64()),
                        pa.array(pairs[:, 0]),
                        pa.array(pairs[:, 1]),
                    ],
                    names=["key", "start", "high", "low"],
                )

    return look


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for b in batches:
        counts, removed, kept = [], [], []
        for packed, factors in zip(b["packed"], b["factors"].to_pylist()):
            words = unpack.decompress(packed.as_py()).split()
            gone = covered(np.array([(f["start"], f["end"]) for f in factors or ()], np.int64))
            edges = [0, *gone.ravel().tolist(), len(words)]
            left = [w for a, z in zip(edges[::2], edges[1::2]) for w in words[a:z]]
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.RecordBatch.from_arrays(
            [b["row"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["row", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word that lies in a window of ``length`` words which also
    starts earlier, in a document with a smaller id or before it in its own:
    ``row, n_words, n_removed, text``, with the kept words joined by single
    spaces and the other columns of ``docs`` in ``row``.

    Windows are judged on the input. NULL counts as empty. Ids are expected to
    be unique but may be missing: such rows are ordered by a hash of their
    text. Rows that repeat an id and its text lose and keep the same words."""
    work = Workspace(docs.sparkSession, "substring-dedup")
    texts = keyed_texts(docs)
    window = (2 * length) // 3
    # The blocks are cut again for the join: that is cheaper than storing all of them.
    blocks = texts.select("key", "text").mapInArrow(_blocks(length, window), "key long, place long, core long, block long")
    shared = blocks.groupBy("core").count().where("count > 1").select("core")
    old = work.store("old", blocks.join(shared, "core", "left_semi"))

    here = F.struct("key", "place")
    index = work.store("index", old.groupBy("core", "block").agg(F.min(here).alias("first"), F.count("*").alias("copies")))
    copied = (
        old.join(index.where("copies > 1").select("core", "block", "first"), ["core", "block"])
        .where(here != F.col("first"))
        .select(
            "key",
            F.shiftright("place", _SPAN_BITS).alias("start"),
            (F.shiftright("place", _SPAN_BITS) + F.col("place").bitwiseAND((1 << _SPAN_BITS) - 1) + length).alias("end"),
        )
    )
    several = index.groupBy("core").count().where("count > 1").select("core")
    ends = (
        index.join(several, "core", "left_semi")
        .select("first.*")
        .groupBy("key")
        .agg(F.collect_list("place").alias("places"))
    )
    packed = compressed(texts)
    windows = work.store(
        "windows",
        packed.join(ends, "key")
        .select("key", "packed", "places")
        .mapInArrow(_windows(length), "key long, start long, high long, low long"),
    )
    start = F.struct("key", "start")
    earliest = windows.groupBy("high", "low").agg(F.min(start).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = (
        windows.join(earliest, ["high", "low"])
        .where(start != F.col("first"))
        .select("key", "start", (F.col("start") + length).alias("end"))
    )
    factors = copied.union(later).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("factors"))
    return (
        packed.join(factors, "key", "left")
        .select("row", "packed", "factors")
        .mapInArrow(_remove, with_row(texts, "", "n_words long, n_removed long, text string"))
    )
