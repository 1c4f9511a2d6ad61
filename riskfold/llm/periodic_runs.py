"""Passages in which the same few words come again and again, found in a grammar.

The word ids of a text are compressed by Re-Pair: pairs of neighbouring symbols
that are frequent become new symbols, until one symbol stands for everything. A
periodic run then crosses the boundary between the two halves of some symbol. The
runs at a boundary are computed once for each symbol and carried over to all
places where the symbol stands; what different symbols saw of one run is merged.

Each turn replaces all pairs that are more frequent than the pairs they overlap
with, so a text takes few turns and every turn is a handful of array operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
# Any stretch of so many words within a run comes again in it.
_GRAM = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.uint64) * _MIX
    return (x ^ (x >> np.uint64(32))) * _BASE


@dataclass(frozen=True)
class Symbols:
    """The symbols made in one turn. For each, one place in the text: where it
    begins, where its second half begins, and where it ends. ``places`` and ``which``
    list all places and their symbols."""

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    places: np.ndarray
    which: np.ndarray


def grammar(words: np.ndarray) -> Iterator[Symbols]:
    """Compress a text by Re-Pair, turn by turn. Once no pair occurs twice, the
    symbols that are left are joined two by two."""
    symbols, at = words.astype(np.int64), np.arange(len(words) + 1)  # at: beginnings, and the end of the text
    known = int(symbols.max(initial=0)) + 1
    while len(symbols) > 1:
        pairs, pair, counts = np.unique(symbols[:-1] * known + symbols[1:], return_inverse=True, return_counts=True)
        if counts.max() > 1:
            # Equally frequent pairs take turns in a scrambled order.
            rank = np.where(counts > 1, counts, 0).astype(np.uint64) << np.uint64(32) | (_scrambled(pairs) >> np.uint64(32))
            rank = np.where(counts > 1, rank, np.uint64(0))[pair]
            # Neighbours of equal rank, as in a a a a, are taken alternately.
            first = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
            value = np.concatenate([[np.uint64(0)], rank[first], [np.uint64(0)]])
            best = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
            size = np.diff(np.append(first, len(rank)))
            offset = np.arange(len(rank)) - np.repeat(first, size)
            taken = np.flatnonzero(np.repeat(best, size) & (offset % 2 == 0))
        else:
            taken = np.arange(0, len(symbols) - 1, 2)
        _, one, which = np.unique(pair[taken], return_index=True, return_inverse=True)
        yield Symbols(at[taken[one]], at[taken[one] + 1], at[taken[one] + 2], at[taken], which)
        symbols[taken] = known + which
        left = np.ones(len(symbols), bool)
        left[taken + 1] = False
        symbols, at = symbols[left], at[np.append(left, True)]
        known += len(one)


def _alike(words: np.ndarray, i: int, j: int, end: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on, before ``end``."""
    n, step = 0, 32
    while j + n < end:
        size = min(step, end - j - n)
        differ = words[i + n : i + n + size] != words[j + n : j + n + size]
        k = int(differ.argmax())
        if differ[k]:
            return n + k
        n += size
        step *= 4
    return n


def _squares(sums: np.ndarray, powers: np.ndarray, made: Symbols) -> Iterator[tuple[int, int, int]]:
    """``symbol, period, place`` where the same ``period`` words seem to come twice in
    a row from ``place`` on, right behind the middle of a symbol or up to it."""
    longest = (made.end - made.start) // MIN_REPEATS
    for side, room in ((0, made.end - made.middle), (1, made.middle - made.start)):
        periods = np.minimum(room // 2, longest)
        symbol = np.repeat(np.arange(len(periods)), periods)
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
        a = made.middle[symbol] - 2 * period * side
        b, c = a + period, a + 2 * period
        same = (sums[b] - sums[a]) * powers[period] == sums[c] - sums[b]
        yield from zip(symbol[same].tolist(), period[same].tolist(), a[same].tolist())


def _runs_in(words: np.ndarray) -> np.ndarray:
    """``start, end, period`` of all runs in a stretch."""
    n = len(words)
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_scrambled(words + 1) * powers[:n])])
    backwards = words[::-1]
    found = [np.zeros((0, 3), np.int64)]
    for made in grammar(words):
        crossing: dict[int, list[tuple[int, int, int]]] = {}
        for symbol, period, at in sorted(_squares(sums, powers, made)):
            runs = crossing.setdefault(symbol, [])
            # A run's multiples of its period say nothing new.
            if any(period % q == 0 and a <= at and at + 2 * period <= z for a, z, q in runs):
                continue
            z = at + period + _alike(words, at, at + period, int(made.end[symbol]))
            a = at - _alike(backwards, n - at - period, n - at, n - int(made.start[symbol]))
            if z - a >= max(MIN_WORDS, MIN_REPEATS * period) and not any((a, z) == r[:2] for r in runs):
                runs.append((a, z, period))
        rows = np.array([(s, a - made.start[s], z - made.start[s], q) for s, runs in crossing.items() for a, z, q in runs], np.int64)
        if len(rows):
            order = np.argsort(made.which, kind="stable")
            low, high = (np.searchsorted(made.which[order], rows[:, 0], side) for side in ("left", "right"))
            times = high - low
            row = np.repeat(np.arange(len(rows)), times)
            place = made.places[order][np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + low[row]]
            found.append(np.column_stack([place + rows[row, 1], place + rows[row, 2], rows[row, 3]]))
    return _merged(np.concatenate(found))


def _merged(runs: np.ndarray) -> np.ndarray:
    """Join runs of one period that share a whole period or more."""
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0], runs[:, 2]))]
    maximal: list[list[int]] = []
    for start, end, period in runs.tolist():
        if maximal and maximal[-1][2] == period and start + period <= maximal[-1][1]:
            maximal[-1][1] = max(maximal[-1][1], end)
        else:
            maximal.append([start, end, period])
    return np.array(maximal, np.int64).reshape(-1, 3)


def _stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """The parts of a text that can hold runs. Whatever five words lie in a run
    come again in it, so places where they don't end a stretch."""
    if len(words) < MIN_WORDS:
        return []
    n = len(words) - _GRAM + 1
    grams = np.zeros(n, np.uint64)
    for i in range(_GRAM):
        grams = (grams ^ words[i : i + n].astype(np.uint64)) * _MIX
        grams ^= grams >> np.uint64(29)
    at = np.arange(n)
    while True:
        part = np.cumsum(np.concatenate([[True], at[1:] != at[:-1] + 1]))
        keys = grams[at] + part.astype(np.uint64) * _BASE
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        if again.all():
            break
        at = at[again]
        if not len(at):
            return []
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1] + 1]))
    last = np.append(first[1:], len(at)) - 1
    return [(a, z + _GRAM) for a, z in zip(at[first].tolist(), at[last].tolist()) if z + _GRAM - a >= MIN_WORDS]


def periodic_runs(words: list[bytes]) -> np.ndarray:
    """``start, length, period`` of all runs, by start and period."""
    ids: dict[bytes, int] = {}
    numbers = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
    found = [np.zeros((0, 3), np.int64)]
    for a, z in _stretches(numbers):
        # Small ids of their own keep pairs of symbols within 64 bits.
        runs = _runs_in(np.unique(numbers[a:z], return_inverse=True)[1])
        found.append(np.column_stack([runs[:, 0] + a, runs[:, 1] - runs[:, 0], runs[:, 2]]))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        sizes, found, texts = [], [], []
        for text in b["text"]:
            words = text.as_py().encode().split()
            runs = periodic_runs(words)
            sizes.append(len(words))
            found.append([dict(zip(("start", "length", "period"), r)) for r in runs.tolist()])
            if len(runs):
                keep = np.ones(len(words), bool)
                for start, length, period in runs.tolist():
                    keep[start + period : start + length] = False
                words = [w for w, k in zip(words, keep.tolist()) if k]
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [b["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, _RUNS), pa.array(texts, pa.string())],
            names=["doc_id", "n_words", "runs", "text"],
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its periodic runs and its
    text without their repeats: ``doc_id, n_words, runs, text``.

    A run is a stretch of at least six words that equal those ``period`` words
    further on, at least four periods long, with the smallest such period, and as
    long as possible. ``runs`` holds ``start`` (a word's number, from 0), ``length``
    and ``period``, by start and period. Of each run the first period stays, and the
    words that are left are joined by single spaces. ASCII white space separates
    words.

    A NULL text counts as empty. Rows are independent, so they may repeat or lack
    ids, and an empty table gives an empty result. Other columns are ignored."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(
        _detect, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    )
