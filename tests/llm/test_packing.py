"""Packing of small made-up documents."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np

from riskfold.llm import packing
from riskfold.llm.vocabulary import Bpe, read_ranks


def test_local_search_empties_bins():
    # Best-fit puts 6 with 4, then needs three bins more; exchanging finds the perfect packing.
    lengths = [4, 4, 3, 3, 3, 3]
    bins = packing.improve([[0, 1], [2, 3, 4], [5]], lengths, 10)
    assert len(bins) == 2 and sorted(i for b in bins for i in b) == list(range(6))


def test_partial_gains_empty_bins_too():
    lengths = [10, 3, 11, 3, 4, 3, 9, 4, 11]
    bins = packing.improve([[0, 1], [2, 3, 4], [5, 6, 7], [8]], lengths, 20)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(9))


def test_two_pieces_of_equal_length_are_exchanged_together():
    # Only 4 and 4 for 7 fills the first bin; no single piece does.
    bins = packing.improve([[0, 1], [2, 3]], [7, 12, 4, 4], 20)
    assert sorted(map(sorted, bins)) == [[0], [1, 2, 3]]


def test_search_never_worsens():
    rng = random.Random(4)
    for _ in range(30):
        lengths = [rng.randint(1, 100) for _ in range(rng.randint(0, 200))]
        start = packing.best_fit(lengths, 100)
        end = packing.improve([list(b) for b in start], lengths, 100)
        assert sorted(i for b in end for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 100 for b in end)
        assert -(-sum(lengths) // 100) <= len(end) <= len(start)


def test_packed_documents(spark):
    rng = random.Random(6)
    texts = [None, "", "", *(" ".join(["loan"] * rng.randint(1, 90)) for _ in range(150)), "loan" * 400]
    rows = [("x", t, i if i % 7 else None, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "item string, text string, doc_id long, offset int").repartition(3)
    codec = Bpe(read_ranks())
    ids = [[*codec.encode(t or "").tolist(), 2] for t in texts]
    for group_pieces in (1000, 30):
        packed = packing.pack_documents(docs, 32, group_pieces=group_pieces).collect()
        assert sum(r.length for r in packed) == sum(map(len, ids))
        by_sequence = defaultdict(list)
        for r in packed:
            by_sequence[r.sequence_id].append(r)
            if r.doc_id is not None:
                part = ids[r.doc_id][r.start : r.start + r.length]
                assert r.ids_crc32 == crc32(np.array(part, "<u4").tobytes())
                assert r.length == 32 or r.piece == 0
        for members in by_sequence.values():
            at = 0
            for r in sorted(members, key=lambda r: r.offset):
                assert r.offset == at
                at += r.length
            assert at <= 32
        assert len(by_sequence) <= 1.05 * sum(map(len, ids)) / 32 + 1
    assert packing.pack_documents(docs.limit(0), 32).count() == 0
