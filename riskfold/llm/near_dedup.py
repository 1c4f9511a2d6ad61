"""Near-duplicate documents by a MinHash LSH forest and exact verification.

A forest holds several tries of MinHash signatures. Sorting a trie puts the
documents with the longest common prefixes side by side. The search starts with
full-length prefixes and shortens them until hardly any document gains its first
near duplicate. Whole signatures then tell chance meetings from likely copies,
and what hangs together is compared exactly, block against block, so that no
task holds a whole large group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from riskfold.llm.anchors import compressed, document_key, keyed_texts, whole_row
from riskfold.llm.components import connected_components
from riskfold.llm.workspace import Workspace

SHINGLE_WORDS = 5
TREES = 24
DEPTH = 8
TARGET_RECALL = 0.995
# Documents of a group that are compared with as many others at once, and how many
# shingles such a block has on average at most.
BLOCK = 512
BLOCK_SHINGLES = 1 << 21
SHINGLES_AT_ONCE = 8192
# Rows of a task's call that compares signatures.
ROWS_AT_ONCE = 4096
# Bytes of a signature value, and of a document's path down one trie.
_VALUE = 2
_PATH = _VALUE * DEPTH

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_SLICE = 1 << 20
_powers: list[np.ndarray] = []


def prefix_depth(similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = TARGET_RECALL) -> int:
    """The longest prefix with which a pair of this similarity meets in one
    of the tries with probability ``recall``."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _word_hashes(joined: bytes) -> np.ndarray:
    """A hash of each word of a text in which single spaces separate words."""
    if not _powers:
        for base in (_BASE, _INVERSE):
            _powers.append(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(_SLICE, base)])))
    up, down = _powers
    found, at = [], 0
    while at < len(joined):
        end = len(joined) if len(joined) - at <= _SLICE else joined.rfind(b" ", at, at + _SLICE)
        if end < at:  # one word longer than a slice
            end = joined.find(b" ", at)
            end = len(joined) if end < 0 else end
            found.append(np.array([xxh3_64_intdigest(joined[at:end])], np.uint64))
        else:
            data = np.frombuffer(joined, np.uint8, end - at, at)
            sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])])
            spaces = np.flatnonzero(data == 32)
            first, last = np.concatenate([[0], spaces + 1]), np.append(spaces, len(data))
            found.append((sums[last] - sums[first]) * down[first])
        at = end + 1
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: bytes) -> np.ndarray:
    """The sorted set of hashes of all runs of five words. A shorter text is
    one shingle, and one without words has none."""
    words = _word_hashes(b" ".join(text.split()))
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        mixed = words[i : i + n]
        total = (total + (mixed ^ (mixed >> np.uint64(29)))) * _STEP
    return np.unique(total ^ (total >> np.uint64(32)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: a digest and the size of its shingle set, and its signature,
    which is its path down each trie."""
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 1 << 32, TREES * DEPTH, np.uint32) | np.uint32(1)
    shift = rng.integers(0, 1 << 32, TREES * DEPTH, np.uint32)
    for b in batches:
        digests, sizes, signatures = [], [], []
        for text in b["text"]:
            found = shingles(text.as_py().encode())
            digests.append(xxh3_128_digest(found.tobytes()))
            sizes.append(len(found))
            lowest = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
            values = (found >> np.uint64(32)).astype(np.uint32)
            for at in range(0, len(values), 2048):
                np.minimum(lowest, (values[at : at + 2048, None] * factor + shift).min(axis=0), out=lowest)
            signatures.append(lowest.astype("<u2").tobytes())
        yield pa.RecordBatch.from_arrays(
            [b["key"], b["doc_id"], pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())],
            names=["key", "doc_id", "digest", "size", "signature"],
        )


def _values(paths: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(paths.to_pylist()), "<u2").reshape(-1, width)


def _matched(least: int):
    """From sorted tries, the rows that share a prefix of ``least`` values or more
    with a neighbour, and the length of the longest such prefix (``reach``). The
    outer rows of a batch may have neighbours elsewhere, so they count as matched."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            tree, path = b["tree"].to_numpy(), _values(b["path"], DEPTH)
            equal = (path[1:] == path[:-1]) & (tree[1:] == tree[:-1])[:, None]
            common = np.concatenate([[DEPTH], np.cumprod(equal, axis=1).sum(axis=1), [DEPTH]])
            reach = np.maximum(common[1:], common[:-1])[: len(tree)]
            found = pa.RecordBatch.from_arrays(
                [b["one"], b["tree"], b["path"], pa.array(reach, pa.int32())], names=["one", "tree", "path", "reach"]
            )
            yield found.filter(pa.array(reach >= least))

    return walk


_MEETINGS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("near", pa.bool_())])


def _likely_copies(similarity: float):
    """Compare the signatures of documents that share a prefix. Gives edges that
    connect all pairs which may reach ``similarity``, five standard deviations
    allowed, and a row with ``near`` for each document with a pair estimated to reach it."""
    n = TREES * DEPTH
    least = n * similarity - 5 * (n * similarity * (1 - similarity)) ** 0.5

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("unit")
        unit, ids = table["unit"].to_numpy(), table["one"].to_numpy()
        own, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
        signatures = _values(table["signature"], n)
        edges, near = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
        cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1).tolist(), len(unit)]
        for start, end in zip(cuts, cuts[1:]):
            rows = np.arange(start, end)
            left, right = rows[own[rows] == low[start]], rows[own[rows] == high[start]]
            if not len(left) or not len(right):
                continue
            step = max(1, (1 << 24) // (n * len(right)))
            equal = np.concatenate(
                [
                    np.count_nonzero(signatures[left[i : i + step], None] == signatures[None, right], axis=2)
                    for i in range(0, len(left), step)
                ]
            )
            equal[left[:, None] == right[None, :]] = 0
            edges.append(_bridges(equal >= least, ids[left], ids[right]))
            reached = equal >= n * similarity
            near += [ids[left[reached.any(axis=1)]], ids[right[reached.any(axis=0)]]]
        pairs, alike = np.concatenate(edges), np.unique(np.concatenate(near))
        return pa.table(
            [
                pa.array(np.concatenate([pairs[:, 0], alike])),
                pa.array(np.concatenate([pairs[:, 1], alike])),
                pa.array(np.arange(len(pairs) + len(alike)) >= len(pairs)),
            ],
            schema=_MEETINGS,
        )

    return compare


def likely_links(same: DataFrame, work: Workspace, similarity: float) -> DataFrame:
    """Edges (``a, b``) that connect all likely near duplicates.

    Prefixes are shortened at least to the depth at which a pair of this similarity
    meets with the target probability, and then for as long as more documents than the
    target allows still gain their first near duplicate. They are never shorter than
    it takes to find all but one pair in 100,000."""
    expected, least = prefix_depth(similarity), prefix_depth(similarity, recall=1 - 1e-5)
    tries = same.select("one", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "signature").select(
        "one", "tree", F.expr(f"substring(signature, tree * {_PATH} + 1, {_PATH})").alias("path")
    )
    forest = work.store(
        "forest",
        tries.repartitionByRange("tree", "path", "one")
        .sortWithinPartitions("tree", "path")
        .mapInArrow(_matched(least), "one long, tree int, path binary, reach int"),
    )
    compared, found, before = None, None, 0
    for depth in range(DEPTH, least - 1, -1):
        inside = forest.where(F.col("reach") >= depth).select(
            "one", "tree", F.expr(f"substring(path, 1, {depth * _VALUE})").alias("prefix")
        )
        buckets = inside.groupBy("tree", "prefix").agg(
            F.count("*").alias("n"), F.min("one").alias("smallest"), F.bit_xor(F.xxhash64("one")).alias("members")
        )
        # Copies mostly meet in several tries and at several depths; once is enough.
        who = ["n", "smallest", "members"]
        new = buckets.where("n > 1").groupBy(*who).agg(F.min(F.struct("tree", "prefix")).alias("place"))
        if compared is not None:
            new = new.join(compared, who, "left_anti")
        new = work.store(f"buckets-{depth}", new.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
        compared = new.select(*who) if compared is None else compared.union(new.select(*who))

        rows = new.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
        block = F.pmod(F.xxhash64("one"), "blocks").cast("int")
        links = (
            inside.join(new.select("place.*", "blocks"), ["tree", "prefix"])
            .join(same.select("one", "signature"), "one")
            .select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .withColumn("unit", F.xxhash64("tree", "prefix", "low", "high"))
            .select("one", "signature", "block", "low", "high", "unit")
            .groupBy(F.pmod("unit", F.lit(rows // ROWS_AT_ONCE + 1)))
            .applyInArrow(_likely_copies(similarity), "a long, b long, near boolean")
        )
        links = work.store(f"meetings-{depth}", links)
        found = links if found is None else found.union(links)
        partnered = found.where("near").select("a").distinct().count()
        if depth <= expected and partnered - before <= (1 - TARGET_RECALL) * partnered:
            break
        before = partnered
    return found.where("NOT near").select("a", "b").distinct()


def _to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for b in batches:
        sets = [shingles(unpack.decompress(p.as_py())).tobytes() for p in b["packed"]]
        names = [n for n in b.schema.names if n != "packed"]
        yield pa.RecordBatch.from_arrays([*(b[n] for n in names), pa.array(sets, pa.binary())], names=[*names, "shingles"])


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of two lists of sorted sets."""
    counts = np.zeros((len(left), len(right)), np.float32)
    a, b = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(a, b)
    rows_a, rows_b = (np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right))
    at_a, at_b = np.searchsorted(common, a), np.searchsorted(common, b)
    in_a, in_b = (np.append(common, 0)[at] == x for at, x in ((at_a, a), (at_b, b)))
    in_a, in_b = in_a & (at_a < len(common)), in_b & (at_b < len(common))
    rows_a, at_a, rows_b, at_b = rows_a[in_a], at_a[in_a], rows_b[in_b], at_b[in_b]
    for low in range(0, len(common), SHINGLES_AT_ONCE):
        parts = []
        for n, rows, at in ((len(left), rows_a, at_a), (len(right), rows_b, at_b)):
            here = (at >= low) & (at < low + SHINGLES_AT_ONCE)
            part = np.zeros((n, min(SHINGLES_AT_ONCE, len(common) - low)), np.float32)
            part[rows[here], at[here] - low] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    return counts


def _verify(similarity: float):
    """Compare two blocks of a group, or a block with itself. Gives the number
    of each document's links between them, and enough single links
    (``linked``) to connect all that belongs together."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        own, low, high = table["block"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
        keys, copies = table["key"].to_numpy(), table["copies"].to_numpy()
        sets = [np.frombuffer(x.as_py(), "<u8") for x in table["shingles"]]
        left = np.flatnonzero(own == low)
        right = left if low == high else np.flatnonzero(own == high)
        if not len(left) or not len(right):
            return _LINKS.empty_table()
        shared = _shared_counts([sets[i] for i in left], [sets[i] for i in right])
        sizes = np.array([len(s) for s in sets])
        linked = shared >= similarity * (sizes[left][:, None] + sizes[right][None, :] - shared) - 1e-6
        if right is left:
            np.fill_diagonal(linked, False)
        found = [(keys[left], linked @ copies[right])]
        if right is not left:
            found.append((keys[right], copies[left] @ linked))
        key, links = (np.concatenate(x) for x in zip(*found))
        bridges = _bridges(linked, keys[left], keys[right])
        return pa.table(
            [
                pa.array(np.concatenate([key[links > 0], bridges[:, 0]])),
                pa.array(np.concatenate([links[links > 0], np.zeros(len(bridges), np.int64)])),
                pa.array(np.concatenate([key[links > 0], bridges[:, 1]])),
            ],
            schema=_LINKS,
        )

    return compare


_LINKS = pa.schema([("key", pa.int64()), ("links", pa.int64()), ("linked", pa.int64())])


def _bridges(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Edges that connect everything ``linked`` connects: each id with the smallest
    one it is connected to. Comparisons of the same documents elsewhere mostly
    give the same edges."""
    edges = []
    new_left, new_right = linked.any(axis=1), linked.any(axis=0)
    for first in np.flatnonzero(new_left).tolist():
        if not new_left[first]:
            continue
        new_left[first] = False
        reached, members = [first], [left[first]]
        while reached:
            i = reached.pop()
            for j in np.flatnonzero(linked[i] & new_right).tolist():
                new_right[j] = False
                further = np.flatnonzero(linked[:, j] & new_left).tolist()
                new_left[further] = False
                members += [right[j], *left[further]]
                reached += further
        smallest = min(members)
        edges += [(smallest, m) for m in set(members) if m != smallest]
    return np.array(edges, np.int64).reshape(-1, 2)


def signatures(texts: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """The signature of every text, and of every distinct shingle set."""
    signed = work.store(
        "signed",
        texts.select("key", F.col("row.doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _sign, "key long, doc_id long, digest binary, size long, signature binary"
        ),
    )
    same = work.store(
        "same",
        signed.groupBy("digest").agg(
            F.min("key").alias("one"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("signature").alias("signature"),
        ),
    )
    return signed, same


def _classes(docs: DataFrame, similarity: float) -> DataFrame:
    """``near_duplicates`` with each row's ``key``."""
    work = Workspace(docs.sparkSession, "near-dedup")
    texts = keyed_texts(docs)
    signed, same = signatures(texts, work)
    groups = connected_components(likely_links(same, work, similarity), work, "candidates").join(
        same.select(F.col("one").alias("id"), "copies", "size"), "id"
    )
    n_blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES))
    blocks = groups.groupBy("component").agg(F.greatest(n_blocks, F.lit(1)).cast("int").alias("blocks"))
    members = (
        groups.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .select(F.col("id").alias("member"), "component", "copies", "block", "blocks")
    )
    pair = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    compared = (
        compressed(texts)
        .drop("row")
        .join(members, F.col("key") == F.col("member"))
        .dropDuplicates(["key"])
        .select("key", "component", "copies", "block", "blocks", "packed")
        .mapInArrow(_to_sets, "key long, component long, copies long, block int, blocks int, shingles binary")
        .withColumn("other", pair)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("key", "component", "copies", "block", "low", "high", "shingles")
        .groupBy("component", "low", "high")
        .applyInArrow(_verify(similarity), "key long, links long, linked long")
    )
    links = work.store("links", compared)
    classes = connected_components(links.select(F.col("key").alias("a"), F.col("linked").alias("b")), work, "classes")
    counts = links.groupBy(F.col("key").alias("id")).agg(F.sum("links").alias("links"))
    found = same.join(classes.join(counts, "id", "left"), F.col("one") == F.col("id"), "left").select(
        "digest",
        F.coalesce("component", "one").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return signed.join(found, "digest").select("key", "doc_id", "class_id", "n_links")


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """For every row of ``docs`` its group of near duplicates: ``doc_id,
    class_id, n_links``.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles reaches ``similarity``; a class holds everything that
    links connect, and its id is the smallest document id in it. Equal sets
    are compared once and counted as often as they occur.

    Texts without words, NULL included, are alike. Rows without an id are
    known by a hash of their text, which may also name their class. An empty table
    gives an empty result."""
    return _classes(docs, similarity).select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Of each class of near duplicates only the document with the smallest
    id, all columns unchanged. Rows that repeat its id and text stay with it;
    of equal texts without an id, one row stays."""
    work = Workspace(docs.sparkSession, "near-dedup-drop")
    name = "other"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    other = work.store("other", _classes(docs, similarity).where("class_id != key").select(F.col("key").alias(name)))
    kept = docs.join(other, document_key() == F.col(name), "left_anti")
    # Their key is a hash of the text, so copies can't be told apart by it.
    unnamed = (
        kept.where("doc_id IS NULL")
        .groupBy(F.sha2(F.coalesce("text", F.lit("")), 256))
        .agg(F.first(whole_row(docs.columns)).alias("one"))
        .select("one.*")
    )
    return kept.where("doc_id IS NOT NULL").union(unnamed)
