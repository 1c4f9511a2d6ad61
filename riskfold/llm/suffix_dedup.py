"""Removal of repeated byte strings by ranking text positions.

Positions are ranked by a prefix of their suffix, then by a prefix of twice the
length, and drop out as soon as their rank is unique. For those that are left,
a hash of all that a run of starts covers decides. The positions
are sampled from the text so that every string of the wanted length holds one;
near the ends of a repeated passage, where a sampled position alone does not
tell which strings repeat, ever shorter runs of starts are ranked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riskfold.llm.anchors import compressed, covered, hash_words, keyed_texts, runs, with_row
from riskfold.llm.workspace import Workspace

# Starts that are ranked together once a run of them is known to be undecided.
STEPS = (16, 1)

PAIR = ("rank", "next")
_RUNS = "key long, first long, more int, lead int, open boolean, rank long, next long, around long"
_NAMES = ["key", "first", "more", "lead", "open", "rank", "next", "around"]


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, "<u8").view("<i8"))


def _sampled_positions(length: int):
    """Per run of starts that share a position: the ranks of the two halves
    of the prefix that all their strings hold, and of everything they cover."""
    window = length // 2
    half = (length - window + 1) // 2

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for key, text in zip(b["key"].to_pylist(), b["text"]):
                text = text.as_py().encode()
                if len(text) < length:
                    continue
                for first, last, anchor in runs(hash_words(text), len(text) - length + 1, window):
                    at = anchor.tolist()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(at), key, np.int64)),
                            pa.array(first),
                            pa.array((last - first).astype(np.int32)),
                            pa.array((anchor - first).astype(np.int32)),
                            pa.array(np.ones(len(at), bool)),
                            _signed([xxh3_64_intdigest(text[a : a + half]) for a in at]),
                            _signed([xxh3_64_intdigest(text[a + half : a + 2 * half]) for a in at]),
                            _signed([xxh3_64_intdigest(text[f : z + length]) for f, z in zip(first.tolist(), last.tolist())]),
                        ],
                        names=_NAMES,
                    )

    return sample


def _shorter_runs(length: int, size: int):
    """Cut runs into runs of ``size`` starts, at fixed distances from the
    sampled position so that equal passages are cut alike, and rank those."""
    core = length - size + 1
    half = core // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for b in batches:
            for key, packed, todo in zip(b["key"].to_pylist(), b["packed"], b["todo"].to_pylist()):
                text = unpack.decompress(packed.as_py())
                rows = []
                for r in todo:
                    first, last, anchor = r["first"], r["first"] + r["more"], r["first"] + r["lead"]
                    for n in range((anchor - last) // size, (anchor - first) // size + 1):
                        end = anchor - n * size  # the last start of the run, if it is one
                        a, z, middle = max(first, end - size + 1), min(last, end), end + half
                        rows.append(
                            (
                                a,
                                z - a,
                                anchor - a,
                                r["open"],
                                xxh3_64_intdigest(text[end:middle]),
                                xxh3_64_intdigest(text[middle : end + core]),
                                xxh3_64_intdigest(text[a : z + length]),
                            )
                        )
                first, more, lead, still_open, *ranks = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(rows), key, np.int64)),
                        pa.array(first, pa.int64()),
                        pa.array(more, pa.int32()),
                        pa.array(lead, pa.int32()),
                        pa.array(still_open, pa.bool_()),
                        *map(_signed, ranks),
                    ],
                    names=_NAMES,
                )

    return cut


def _still_repeated(rows: DataFrame, *ranks: str) -> DataFrame:
    """The rows whose ranks others have too. Counting combines in the map
    tasks, so a rank that very many rows share moves as one row per task."""
    counts = rows.groupBy(*ranks).count().where("count > 1").drop("count")
    return rows.join(counts, list(ranks), "left_semi")


def _settle(ranked: DataFrame, work: Workspace, name: str, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the runs that repeat as a whole, and the runs still to be cut
    shorter, by document.

    Runs with equal surroundings repeat each other whole. Where runs share
    their prefix but not their surroundings, some of their starts may repeat:
    one run of each kind stands for all of it when those are compared."""
    kinds = work.store(
        name,
        ranked.groupBy(*PAIR, "around").agg(
            F.count("*").alias("copies"), F.max("open").alias("open"), F.min(F.struct("key", "first", "more", "lead")).alias("one")
        ),
    )
    whole = ranked.where("open").join(kinds.where("copies > 1").select(*PAIR, "around"), [*PAIR, "around"], "left_semi")
    undecided = F.col("open") & (F.col("copies") == 1)
    mixed = kinds.groupBy(*PAIR).agg(F.count("*").alias("n"), F.max(undecided).alias("any")).where("n > 1 and any")
    todo = (
        kinds.withColumn("open", undecided)
        .join(mixed.select(*PAIR), list(PAIR), "left_semi")
        .select("one.*", "open")
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "more", "lead", "open")).alias("todo"))
    )
    return whole.select("key", "first", (F.col("first") + F.col("more") + length).alias("end")), todo


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for b in batches:
        sizes, removed, counts, kept = [], [], [], []
        for packed, spans in zip(b["packed"], b["spans"].to_pylist()):
            text = unpack.decompress(packed.as_py())
            gone = covered(np.array([(s["first"], s["end"]) for s in spans or ()], np.int64))
            edges = [0, *gone.ravel().tolist(), len(text)]
            kept.append(b"".join(text[a:z] for a, z in zip(edges[::2], edges[1::2])))
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            counts.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [b["row"], *(pa.array(x, pa.int64()) for x in (sizes, removed, counts)), pa.array(kept, pa.binary())],
            names=["row", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also
    starts anywhere else in the texts: ``row, n_bytes, n_removed, n_spans,
    kept``. ``kept`` is binary, since a cut may fall inside a character, and
    ``row`` holds the other columns of ``docs``.

    All copies of a string go, and strings are judged on the input. NULL
    counts as empty. Ids are expected to be unique but may be missing; a whole
    row that is repeated repeats its strings."""
    work = Workspace(docs.sparkSession, "suffix-dedup")
    texts = keyed_texts(docs)
    packed = compressed(texts)
    positions = texts.select("key", "text").mapInArrow(_sampled_positions(length), _RUNS)
    first_round = work.store("first-round", _still_repeated(positions, "rank"))
    ranked = work.store("ranked-0", _still_repeated(first_round, *PAIR))
    work.drop("first-round")
    spans, todo = _settle(ranked, work, "kinds-0", length)
    for step, size in enumerate(STEPS, 1):
        shorter = packed.join(todo, "key").select("key", "packed", "todo").mapInArrow(_shorter_runs(length, size), _RUNS)
        ranked = work.store(f"ranked-{step}", shorter)
        more, todo = _settle(ranked, work, f"kinds-{step}", length)
        spans = spans.union(more)
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    return (
        packed.join(spans, "key", "left")
        .select("row", "packed", "spans")
        .mapInArrow(_remove, with_row(texts, "", "n_bytes long, n_removed long, n_spans long, kept binary"))
    )
