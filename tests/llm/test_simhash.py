"""Fingerprints, masks and links against plain versions."""

import itertools
import random

import pytest
from xxhash import xxh64_intdigest

from riskfold.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    label = {p: p for p in prints}
    for a, b in itertools.combinations(sorted(set(prints)), 2):
        if (a ^ b).bit_count() <= radius and label[a] != label[b]:
            old, new = label[b], label[a]
            label = {p: new if x == old else x for p, x in label.items()}
    return label


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_some_mask_hides_whatever_differs(radius):
    rng = random.Random(radius)
    for hidden in (2**64 - 1, 0xFFFF0000FF, 0b11111):
        masks = simhash.covering_masks(hidden, radius)
        bits = [b for b in range(64) if hidden >> b & 1]
        assert len(masks) == 2 ** (radius + 1) - 1 and all(m and not m & ~hidden for m in masks)
        for _ in range(500):
            differ = sum(1 << b for b in rng.sample(bits, radius))
            assert any(not m & differ for m in masks)


@pytest.mark.parametrize("bucket_size", [32, 1024])
def test_links_connect_what_brute_force_connects(spark, bucket_size):
    rng = random.Random(5)
    prints = {0, 2**63, 2**64 - 1}
    for _ in range(12):  # loose clusters that partly hang together
        middle = rng.getrandbits(64)
        bits = rng.sample(range(64), 14)
        prints |= {middle ^ sum(1 << b for b in rng.sample(bits, rng.randint(0, 7))) for _ in range(60)}
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long").repartition(3)
    label = {p: p for p in prints}
    edges = simhash.near_links(table, bucket_size=bucket_size).collect()
    for r in edges:
        a, b = label[r.a % 2**64], label[r.b % 2**64]
        if a != b:
            label = {p: min(a, b) if x in (a, b) else x for p, x in label.items()}
    expected = components(prints, 4)
    assert len(set(expected.values())) > 12
    assert len(set(zip(label.values(), (expected[p] for p in label)))) == len(set(label.values())) == len(set(expected.values()))


def test_groups_of_odd_texts(spark):
    rng = random.Random(2)
    base = [f"word{rng.randint(0, 99)}" for _ in range(400)]
    near = [" ".join(base[:i] + ["CHANGED"] + base[i + 1 :]) for i in range(0, 400, 40)]
    texts = [None, "", " \n\t", "one", "ONE", "Élan vital", "élan vital", " ".join(base), "  ".join(base).upper(), *near, "a b c d e", "x " * 70000]
    rows = [(i + 5, t, "x", 1) for i, t in enumerate(texts)] + [(None, "one", "y", 2), (5, None, "y", 2), (None, "all alone here", "y", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, `my col` int").repartition(4)
    found = simhash.simhash_groups(docs).collect()
    assert len(found) == len(rows)
    prints = {t: plain_fingerprint(t or "") for _, t, *_ in rows}
    label = components(list(prints.values()), 4)
    smallest = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            group = label[prints[text]]
            smallest[group] = min(doc_id, smallest.get(group, doc_id))
    expected = [(d, f"{prints[t]:016x}", smallest.get(label[prints[t]])) for d, t, *_ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
