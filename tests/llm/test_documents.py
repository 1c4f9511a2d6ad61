"""Operators on small made-up documents against plain Python versions."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskfold.llm import bpe, exact_dedup, line_dedup, sharding
from riskfold.llm.vocabulary import Bpe, read_ranks

SCHEMA = "source string, text string, row int, doc_id long, size string"


def frame(spark, texts, ids=None):
    """Rows with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    rows = [("x", t, i, d, "y") for i, (d, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts():
    rng = random.Random(3)
    words = ["the", "The", "loan", "é", "漢字", "it's", "  ", "\t", "\n", "1,000", "<|endoftext|>", "🙂"]
    texts = ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    return [None, "", "", " ", "\n", "a" * 3000, "no space " * 900, *texts, *texts[:9], None]


@pytest.fixture(scope="module")
def reference_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_by_leaves_equals_whole_encoding(spark, reference_tokenizer):
    texts = odd_texts()
    encoded = bpe.encode_documents(frame(spark, texts), leaf_chars=50)
    rows = {r.doc_id: r for r in bpe.decode_documents(encoded).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].text == (text or "")


def test_joins_agree_at_every_cut(reference_tokenizer):
    codec = Bpe(read_ranks())
    rng = random.Random(8)
    pieces = ["a", "l", "'ll", "'", " ", "  ", "\n", "7", "..", "é", "<|endoftext|>", "aaaa", "ing", chr(0x3000)]
    for _ in range(300):
        some = rng.sample(pieces, rng.randint(1, 6))
        text = "".join(rng.choice(some) for _ in range(rng.randint(2, 300)))
        size = rng.randint(1, 90)
        parts = [codec.encode(text[i : i + size]) for i in range(0, len(text), size)]
        whole = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.concatenate_all(parts, codec).tolist() == whole


def test_shards_are_contiguous_and_near_equal(spark):
    texts = odd_texts()
    rows = sharding.shard_by_bytes(frame(spark, texts), 4).collect()
    sizes = {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    by_shard = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.doc_id):
        by_shard[r.shard].append(r)
    assert list(by_shard) == sorted(by_shard) and len(by_shard) == 4
    for members in by_shard.values():
        assert [r.slot for r in members] == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - sum(sizes.values()) / 4) <= max(sizes.values())


def test_shards_of_repeated_and_missing_ids(spark):
    rows = sharding.shard_by_bytes(frame(spark, ["ab"] * 40, [None] * 20 + [7] * 20), 4).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(4) for i in range(10)]


def test_exact_groups_equal_brute_force(spark):
    texts = odd_texts() + ["same text"] * 50
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    rows = exact_dedup.exact_groups(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.keep_id, r.group_size) == (max(groups[text]), len(groups[text]))
        assert r.kept == (r.doc_id == r.keep_id)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_filters_merge_without_loss(spark):
    prints = [5, 5, -1, 7, 2**62, -1, 9, -(2**63)]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long").repartition(4)
    for bits in (0, 1, 5):
        found = exact_dedup.repeated_prints(exact_dedup.partition_filters(df, bits)).collect()
        assert sorted(r.fingerprint for r in found) == [-1, 5]


def lines_left(texts):
    holders = defaultdict(set)

    def key(line):
        k = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in k)

    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    return [
        "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or min(holders[key(x)]) == i)
        for i, t in enumerate(texts)
    ]


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(1)
    lines = ["All rights reserved.", " all RIGHTS reserved.\t", "short", "", "ÄÖÜ äöü zehn Zeichen", "äöü äöü", "\r",
             "x" * 9, "x" * 10, "X" * 10, " ", "É accent line", "é accent line"]
    texts = [None, "", *("\n".join(rng.choice(lines) for _ in range(rng.randint(1, 7))) for _ in range(80))]
    rows = line_dedup.drop_repeated_lines(frame(spark, texts)).select("row.doc_id", "*").collect()
    expected = lines_left(texts)
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.text == expected[r.doc_id]
        assert r.n_lines == text.count("\n") + 1


def test_repeated_rows_keep_their_lines_in_every_partition(spark):
    text, other = "a line that stays\nanother line that stays", "a line that stays\nonly in this one"
    repeated = [(5, text)] * 6 + [(9, other)] * 6
    without_id = [(None, text)] * 12
    for rows in (repeated, without_id):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        for parts in (1, 4):
            found = line_dedup.drop_repeated_lines(docs.repartition(parts)).select("row.doc_id", "text").collect()
            left = [(d, t if t == text else "only in this one") for d, t in rows]
            assert sorted(map(tuple, found), key=str) == sorted(left, key=str)


def test_first_document_of_a_line_is_known_across_batches():
    rows = [(1, 1, 4), (1, 1, 4), (1, 1, 6), (1, 2, 6), (1, 2, 6), (2, 2, 6), (2, 2, 7), (2, 2, 7)]
    for size in range(1, len(rows) + 1):
        batches = [
            pa.RecordBatch.from_pylist([{"high": h, "low": w, "doc_id": d, "lines": [0]} for h, w, d in rows[i : i + size]])
            for i in range(0, len(rows), size)
        ]
        later = [d for b in line_dedup._later_occurrences(iter(batches)) for d in b["doc_id"].to_pylist()]
        assert later == [6, 7, 7]


def test_empty_tables(spark):
    empty = frame(spark, ["a"]).where("doc_id < 0")
    assert bpe.decode_documents(bpe.encode_documents(empty)).count() == 0
    assert sharding.shard_by_bytes(empty, 8).count() == 0
    assert exact_dedup.exact_groups(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
