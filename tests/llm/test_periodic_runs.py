"""Runs found in the grammar against a plain search."""

import random

import numpy as np

from riskfold.llm import periodic_runs as pr


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def random_words(rng):
    letters = [bytes([97 + i]) for i in range(rng.choice([1, 2, 3, 5, 30]))]
    words = []
    while len(words) < rng.randint(1, 120):
        block = [rng.choice(letters) for _ in range(rng.randint(1, 9))]
        words += (block * rng.randint(1, 9))[: rng.randint(1, 60)] if rng.random() < 0.5 else block
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(1500):
        words = random_words(rng)
        assert [tuple(r) for r in pr.periodic_runs(words).tolist()] == plain_runs(words)


def test_the_grammar_covers_the_text():
    rng = random.Random(6)
    for _ in range(200):
        ids = np.array([rng.randint(0, 3) for _ in range(rng.randint(2, 200))])
        last = None
        for made in pr.grammar(ids):
            for place, which in zip(made.places.tolist(), made.which.tolist()):
                size = made.end[which] - made.start[which]
                assert (ids[place : place + size] == ids[made.start[which] : made.end[which]]).all()
            last = made
        assert (last.start[-1], last.end[-1]) == (0, len(ids))


def test_long_texts_stay_cheap():
    assert pr.periodic_runs([b"a"] * 300_000).tolist() == [[0, 300_000, 1]]
    block = [b"%d" % i for i in range(30_000)]
    assert pr.periodic_runs([b"x", *block * 5]).tolist() == [[1, 150_000, 30_000]]


def test_odd_rows(spark):
    texts = [None, "", " \n ", "a\ta\x0ba a  a a b", "one two " * 4 + "end", "é é é é é é é é é é é é", "no repeats in here at all"]
    rows = [(i, t, [1], "x") for i, t in enumerate(texts)] + [(None, "a a a a a a", [2], "y"), (1, "", [2], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>, `my col` string").repartition(3)
    found = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.text) for r in pr.collapse_runs(docs).collect()}
    assert found == {
        (0, 0, (), ""),
        (1, 0, (), ""),
        (2, 0, (), ""),
        (3, 7, ((0, 6, 1),), "a b"),
        (4, 9, ((0, 8, 2),), "one two end"),
        (5, 6, ((0, 6, 1),), "é é"),
        (6, 6, (), "no repeats in here at all"),
        (None, 6, ((0, 6, 1),), "a"),
    }
    assert pr.collapse_runs(docs.limit(0)).count() == 0
