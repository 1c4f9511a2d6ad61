"""Near duplicates by SimHash, found with covering locality-sensitive hashing.

A fingerprint is compared by what a mask leaves of it. The masks are built so
that whichever few bits two fingerprints differ in, one mask hides all of them:
every pair within the radius meets in some table, with certainty. Where one
bucket holds very many fingerprints, the bits that its mask hides are covered by
masks of their own, which splits it without losing a pair either."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskfold.llm.components import connected_components
from riskfold.llm.workspace import Workspace

SHINGLE_WORDS = 4
SEED = 42
RADIUS = 4
# Fingerprints of one bucket that are compared with each other directly.
BUCKET = 1024
_SLICE = 1 << 16
_ALL_BITS = (1 << 64) - 1
# A primitive polynomial of each degree over the two-element field.
_PRIMITIVE = {2: 0b111, 3: 0b1011, 4: 0b10011, 5: 0b100101, 6: 0b1000011}


def fingerprint(text: bytes) -> int:
    """64 bits, each set if it is in over half of the hashes of all runs of
    four words, repeats included. A shorter text is one run, and one without words
    has the fingerprint 0. ASCII white space separates words, and the case of A-Z
    doesn't count."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.append(spaces, len(joined))
    n = max(1, len(starts) - SHINGLE_WORDS + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, n, _SLICE):
        pairs = zip(starts[at : at + _SLICE], ends[at : at + _SLICE])
        hashes = np.array([xxh64_intdigest(joined[a:z], SEED) for a, z in pairs], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def covering_masks(hidden: int = _ALL_BITS, radius: int = RADIUS) -> list[int]:
    """Masks over the bits in ``hidden``, of which each uncovers about half, so
    that for any ``radius`` of these bits some mask leaves all of them hidden.

    Every bit gets a vector of ``radius + 1`` binary digits, and there is a mask
    for every such vector but 0, made of the bits whose vectors have an odd number
    of digits in common with it. Fewer vectors than digits always leave one that
    has an even number in common with each."""
    vectors, v = [], 1
    for bit in range(64):
        if hidden >> bit & 1:
            vectors.append((1 << bit, v))
            v <<= 1
            if v >> (radius + 1):
                v ^= _PRIMITIVE[radius + 1]
    return [sum(bit for bit, v in vectors if (v & w).bit_count() & 1) for w in range(1, 1 << (radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        prints = [_signed(fingerprint(t.as_py().encode())) for t in b["text"]]
        yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])


def _links(mask: np.ndarray, bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what is within the radius in each bucket. Equal masks
    and buckets are neighbours. Every fingerprint has at most one edge."""
    change = (mask[1:] != mask[:-1]) | (bucket[1:] != bucket[:-1])
    group = np.concatenate([[0], np.cumsum(change)])
    label = np.arange(len(prints))
    for step in range(1, int(np.bincount(group).max())):
        first = np.flatnonzero(group[step:] == group[:-step])
        first = first[np.bitwise_count((prints[first] ^ prints[first + step]).view(np.uint64)) <= radius]
        a, b = label[first], label[first + step]
        while (a != b).any():
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
            a, b = label[first], label[first + step]
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def _link_buckets(radius: int):
    """Compare what lies in one bucket, in a stream sorted by mask and bucket."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for b in batches:
            columns = [np.concatenate([r, b[c].to_numpy()]) for r, c in zip(rest, ("mask", "bucket", "fingerprint"))]
            if not len(columns[0]):
                continue
            # The last bucket may go on in the next batch.
            last = (columns[0] == columns[0][-1]) & (columns[1] == columns[1][-1])
            whole = int(np.argmax(last))
            rest = [c[whole:] for c in columns]
            if whole:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links(*(c[:whole] for c in columns), radius)], names=["a", "b"])
        if len(rest[0]):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links(*rest, radius)], names=["a", "b"])

    return link


def near_links(prints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET, work: Workspace | None = None) -> DataFrame:
    """Edges ``a, b`` between distinct fingerprints (``fingerprint``) that
    connect exactly what chains of pairs within ``radius`` bits connect.

    A crowded bucket is split by further masks over its hidden bits. Each time
    about half of those remain, so that after a few turns a bucket has room for
    ``bucket_size`` different fingerprints at most."""
    if bucket_size < 1 << (radius + 1):
        raise ValueError(f"a bucket has to hold at least {1 << (radius + 1)} fingerprints")
    spark = prints.sparkSession
    work = work or Workspace(spark, "simhash-links")
    crowded, masks, found = prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), [0], []
    while masks:
        finer = [(m, _signed((m & _ALL_BITS) | f)) for m in masks for f in covering_masks(~m & _ALL_BITS, radius)]
        # At most 31 masks to each one before, whatever the data.
        table = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        keys = crowded.join(table, "mask").select(
            "fingerprint", F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("bucket")
        )
        sizes = work.store(f"sizes-{len(found)}", keys.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1"))
        shared = keys.join(sizes.where(F.col("n") <= bucket_size), ["mask", "bucket"], "left_semi")
        linked = (
            shared.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket").mapInArrow(_link_buckets(radius), "a long, b long")
        )
        found.append(work.store(f"links-{len(found)}", linked.distinct()))
        large = sizes.where(F.col("n") > bucket_size)
        masks = [r.mask for r in large.select("mask").distinct().collect()]
        if masks:
            crowded = work.store(
                f"crowded-{len(found)}", keys.join(large, ["mask", "bucket"], "left_semi").select("fingerprint", "mask")
            )
    return reduce(DataFrame.union, found)


def simhash_groups(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its ``fingerprint``, 16
    lowercase hexadecimal digits, and ``component_id``: the smallest ``doc_id``
    that a chain of links reaches, where fingerprints link if they differ in
    ``radius`` bits or fewer.

    A NULL text counts as empty. Texts without words have the fingerprint 0 and
    are linked like any other. Rows may repeat ids or lack them; a group
    in which no row has an id has the component NULL. An empty table gives an
    empty result. Other columns are ignored."""
    work = Workspace(docs.sparkSession, "simhash")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    prints = work.store("prints", texts.mapInArrow(_sign, "doc_id long, fingerprint long"))
    same = work.store("same", prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    components = connected_components(near_links(same, radius, work=work), work, "components")
    grouped = same.join(components.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    ids = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
