"""Near duplicates among small made-up texts against comparing all pairs."""

import random

import pytest

from riskfold.llm import near_dedup
from riskfold.llm.anchors import keyed_texts
from riskfold.llm.workspace import Workspace


def made_up_texts():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    texts = [None, "", " \n", "one two", "one two", "one", "x" * 3000]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(40, 160))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4, 9])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n"]).join(copy))
    return texts


def brute_force(texts):
    def shingles(t):
        w = (t or "").encode().split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets = [shingles(t) for t in texts]
    alike = lambda a, b: a == b or (a and b and len(a & b) >= 0.8 * len(a | b))
    links = [[j for j, b in enumerate(sets) if j != i and alike(a, b)] for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(texts))]
    return {i: (label[i], len(links[i])) for i in range(len(texts))}


@pytest.mark.parametrize("block", [512, 4])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = made_up_texts()
    rows = [("x", t, i, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "digest string, text string, doc_id long, block int").repartition(3)
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == brute_force(texts)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_equal_texts_without_an_id_stays(spark):
    rows = [(None, "one of several copies", i) for i in range(9)] + [(None, None, 20), (None, "", 21)]
    rows += [(7, "a repeated row", 30), (7, "a repeated row", 30), (8, "another text", 31)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, one int").repartition(4)
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    found = left.collect()
    assert set(map(tuple, found)) <= set(rows)
    assert sorted(r.text or "" for r in found) == ["", "a repeated row", "a repeated row", "another text", "one of several copies"]


def words(rng, n):
    return [f"w{rng.randrange(10**9)}" for _ in range(n)]


def test_texts_that_share_only_a_template_are_not_compared(spark):
    rng = random.Random(3)
    template = words(rng, 200)
    rows = [(i, " ".join(template + words(rng, 100))) for i in range(300)]  # half of all shingles in common
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    work = Workspace(spark, "test-near-dedup")
    _, distinct = near_dedup.signatures(keyed_texts(docs), work)
    assert near_dedup.likely_links(distinct, work, 0.8).count() == 0


def test_pairs_just_above_the_threshold_are_found(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        text = words(rng, 104)
        rows.append((2 * i, " ".join(text)))
        text[20], text[60] = words(rng, 2)  # 90 of 110 shingles stay common
        rows.append((2 * i + 1, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = near_dedup.near_duplicates(docs).collect()
    assert all(r.class_id in (r.doc_id, r.doc_id - 1) for r in found)
    assert sum(r.n_links for r in found) >= 0.99 * len(rows)


def test_depth_at_which_the_recall_is_reached():
    assert near_dedup.prefix_depth(0.99) == near_dedup.DEPTH
    depth = near_dedup.prefix_depth(0.8)
    recall = lambda d: 1 - (1 - 0.8**d) ** near_dedup.TREES
    assert recall(depth) >= near_dedup.TARGET_RECALL > recall(depth + 1)
