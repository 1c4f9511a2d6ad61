"""Packing tokenized documents into training sequences.

Pieces shorter than a sequence are first placed best-fit. A local search then
works on the sequences that are not full: it moves a piece, or exchanges one
for one or two for one, as long as that raises the sum of squared fills, so the
emptiest sequences drain until they are gone. Groups of pieces are packed side by side; what they leave
underfull is gathered into fewer groups and searched again."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.bpe import encode_whole
from riskfold.llm.vocabulary import bpe, read_ranks
from riskfold.llm.workspace import Workspace

END_OF_DOCUMENT = 2
# Pieces that one task packs together.
GROUP_PIECES = 40_000

_PIECES = "doc_id {kind}, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize every ``text``, end it with the end-of-document id and cut it
    into pieces of ``capacity`` ids, of which the first may be shorter:
    ``doc_id, piece, start, length, ids_crc32``. NULL counts as empty, so
    every document has at least one piece."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe(ranks.value)
        for b in batches:
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(b["text"]):
                doc = np.append(encode_whole(text.as_py(), codec), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                first = (len(doc) - 1) % capacity + 1
                bounds = [0, *range(first, len(doc) + 1, capacity)]
                for n, (a, z) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(row)
                    pieces.append(n)
                    starts.append(a)
                    ids.append(doc[a:z].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    b["doc_id"].take(pa.array(rows, pa.int32())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(map(crc32, ids), pa.int64()),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, _PIECES.format(kind=kind))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that has room for it. Returns
    the items' indexes by bin."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    open_rooms = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room[room - size].append(at)
            open_rooms |= 1 << (room - size)
    return bins


class _Search:
    """The underfull bins of one group. ``holders`` tells for every length of
    a piece, and of two pieces together, which bins hold it: heaps of ``fill,
    bin, version``, in which entries of older versions no longer count. In
    ``held``, bit n is set once a bin has held the length n."""

    def __init__(self, bins: list[list[int]], lengths: list[int], capacity: int):
        self.bins, self.lengths, self.capacity = bins, lengths, capacity
        self.fill = [sum(lengths[i] for i in b) for b in bins]
        self.version = [0] * len(bins)
        self.holders: list[list[list[tuple[int, int, int]]]] = [[[] for _ in range(capacity + 1)] for _ in range(2)]
        self.held = [0, 0]
        for at in range(len(bins)):
            self._enter(at)

    def _sizes(self, at: int) -> tuple[dict[int, list[int]], dict[int, list[int]]]:
        """A piece of each length in a bin, and two for each sum of two."""
        by_size: dict[int, list[int]] = defaultdict(list)
        for i in self.bins[at]:
            by_size[self.lengths[i]].append(i)
        sizes = list(by_size)
        twos = {2 * a: items[:2] for a, items in by_size.items() if len(items) > 1}
        for n, a in enumerate(sizes):
            for b in sizes[n + 1 :]:
                twos[a + b] = [by_size[a][0], by_size[b][0]]
        return {a: items[:1] for a, items in by_size.items()}, twos

    def _enter(self, at: int) -> None:
        """Index a bin as it is now, unless no exchange can involve it."""
        self.version[at] += 1
        if 0 < self.fill[at] < self.capacity:
            entry = (self.fill[at], at, self.version[at])
            for kind, sizes in enumerate(self._sizes(at)):
                for size in sizes:
                    heappush(self.holders[kind][size], entry)
                    self.held[kind] |= 1 << size

    def _emptiest(self, holders: list[tuple[int, int, int]], at: int, below: int) -> int | None:
        """The emptiest bin but ``at`` among the holders, if its fill is ``below`` that."""
        own, found = None, None
        while holders and holders[0][0] < below:
            _, other, version = holders[0]
            if version == self.version[other]:
                if other != at:
                    found = other
                    break
                own = holders[0]
            heappop(holders)
        if own:
            heappush(holders, own)
        return found

    def _best_step(self, at: int) -> tuple[list[int], list[int], int] | None:
        """What bin ``at`` gets and gives, and the bin it trades with, for its
        largest gain: one piece for nothing, for one or for two, or two for one.
        The sum of squares rises if the other bin was less full than ``at`` is now."""
        ones, twos = self._sizes(at)
        offers = [(0, 0, []), *((kind, *x) for kind in (0, 1) for x in ones.items()), *((0, *x) for x in twos.items())]
        gains = 0
        for kind, size, _ in offers:
            gains |= self.held[kind] >> size
        gains &= (2 << (self.capacity - self.fill[at])) - 2
        while gains:
            gain = gains.bit_length() - 1
            gains ^= 1 << gain
            for kind, size, given in offers:
                if size + gain <= self.capacity:
                    other = self._emptiest(self.holders[kind][size + gain], at, self.fill[at] + gain)
                    if other is not None:
                        return self._sizes(other)[kind][size + gain], given, other
        return None

    def run(self) -> list[list[int]]:
        """Pass over the underfull bins, fullest first, until no step is left."""
        improved = True
        while improved:
            improved = False
            underfull = [b for b in range(len(self.bins)) if 0 < self.fill[b] < self.capacity]
            for at in sorted(underfull, key=self.fill.__getitem__, reverse=True):
                step = self._best_step(at) if 0 < self.fill[at] < self.capacity else None
                if step:
                    got, given, other = step
                    for target, gone, come in ((at, given, got), (other, got, given)):
                        self.bins[target] = [i for i in self.bins[target] if i not in gone] + come
                        self.fill[target] = sum(self.lengths[i] for i in self.bins[target])
                        self._enter(target)
                    improved = True
        return [b for b in self.bins if b]


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Swap-based local search over the bins that are not full."""
    full = [b for b in bins if sum(lengths[i] for i in b) == capacity]
    rest = [b for b in bins if sum(lengths[i] for i in b) < capacity]
    return full + _Search(rest, lengths, capacity).run()


def _pack_group(capacity: int):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        items, lengths = table["item"].to_numpy(), table["length"].to_pylist()
        earlier = defaultdict(list)
        for i, s in enumerate(table["sequence_id"].to_pylist()):
            earlier[s].append(i)
        bins = best_fit(lengths, capacity) if None in earlier else list(earlier.values())
        rows, sequence, offset, fill = [], [], [], []
        for b in improve(bins, lengths, capacity):
            total = sum(lengths[i] for i in b)
            at = 0
            for i in b:
                rows.append(i)
                sequence.append(items[b[0]])
                offset.append(at)
                fill.append(total)
                at += lengths[i]
        return pa.table(
            {
                "item": pa.array(items[rows], pa.int64()),
                "length": pa.array([lengths[i] for i in rows], pa.int64()),
                "sequence_id": pa.array(sequence, pa.int64()),
                "offset": pa.array(offset, pa.int64()),
                "fill": pa.array(fill, pa.int64()),
            }
        )

    return pack


def pack_documents(docs: DataFrame, capacity: int, tokenizer_dir: str | None = None, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` ids as the
    search finds: the pieces of ``cut_pieces`` with ``sequence_id`` and their
    ``offset`` in it. Sequences have no gaps, and their ids are arbitrary.

    Repeated rows and NULL or repeated ids are packed like any others, and an
    empty table gives an empty result."""
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.store(
        "pieces", cut_pieces(docs, capacity, tokenizer_dir).withColumn("item", F.monotonically_increasing_id())
    )
    layout = "item long, length long, sequence_id long, offset long, fill long"
    todo = pieces.where(F.col("length") < capacity).select(
        "item", "length", F.lit(None).cast("long").alias("sequence_id")
    )
    settled, step, sequences = [], 0, None
    while True:
        left = todo.count()
        groups = -(-left // group_pieces)
        key = F.pmod(F.xxhash64(F.coalesce("sequence_id", "item"), F.lit(step)), F.lit(max(1, groups)))
        packed = work.store(
            f"packed-{step}", todo.groupBy(key.alias("group")).applyInArrow(_pack_group(capacity), layout)
        )
        underfull = packed.where(F.col("fill") < capacity)
        before, sequences = sequences, underfull.agg(F.countDistinct("sequence_id")).first()[0]
        # A single group has seen everything; several stop when they no longer help each other.
        if groups <= 1 or (before is not None and sequences >= before):
            settled.append(packed)
            break
        settled.append(packed.where(F.col("fill") == capacity))
        todo = underfull.select("item", "length", "sequence_id")
        step += 1
    places = settled[0]
    for more in settled[1:]:
        places = places.union(more)
    alone = F.col("length") == capacity
    return pieces.join(places.select("item", "sequence_id", "offset"), "item", "left").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.when(alone, F.col("item")).otherwise(F.col("sequence_id")).alias("sequence_id"),
        F.when(alone, 0).otherwise(F.col("offset")).cast("long").alias("offset"),
    )
