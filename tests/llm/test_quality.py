"""The line field against enumeration, and its accuracy on held-out labels."""

import itertools

import numpy as np
import pytest

from riskfold.llm import quality, queries


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    moves = rng.normal(size=(2, 2))
    evidence = [rng.normal(size=n) for n in (3, 1, 4)]
    sizes = np.array([len(e) for e in evidence])
    found, expected = quality.marginals(np.concatenate(evidence), sizes, moves)
    pairs = np.zeros((2, 2))
    for e, good in zip(evidence, np.split(found, np.cumsum(sizes)[:-1])):
        total, ones = 0.0, np.zeros(len(e))
        counts = np.zeros((2, 2))
        for path in itertools.product((0, 1), repeat=len(e)):
            p = np.exp(sum(x * (s - 0.5) for x, s in zip(e, path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total += p
            ones += p * np.array(path)
            for a, b in zip(path, path[1:]):
                counts[a, b] += p
        assert np.allclose(good, ones / total)
        pairs += counts / total
    assert np.allclose(expected, pairs)


def test_held_out_accuracy(spark, mid_dir):
    scored = queries.document_quality(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("quality is not null")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert scored.count() == queries.read_documents(spark, mid_dir).count()


def test_long_texts_leave_the_scores_of_others_alone(monkeypatch):
    rng = np.random.default_rng(1)
    width = 3 * quality.FEATURES
    field = quality.LineField(np.zeros(width), np.ones(width), rng.normal(size=width), 0.1, rng.normal(size=(2, 2)))
    texts = ["One line.", "a\nb\n" * 300, "", "Two.\nLines here."] * 3
    together = list(quality._scores(iter(texts), field))
    monkeypatch.setattr(quality, "CHAIN_LINES", 8)
    assert np.allclose(together, list(quality._scores(iter(texts), field)))
    assert len(together) == len(texts) and list(quality._scores(iter([]), field)) == []


def test_odd_rows(spark):
    texts = [None, "", "\n\n", "word", "A good line.\nAnother one.", "!!" * 5000, "é" * 10]
    rows = [(i, t, 0.5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_score double, lines string")
    labels = spark.createDataFrame([(4, 1), (5, 0), (None, 1), (3, None), (99, 0)], "doc_id long, quality int")
    field = quality.train(docs, labels)
    scored = quality.score_documents(docs, field)
    assert scored.columns == ["doc_id", "text", "lines", "quality_score"]
    scores = {r.doc_id: r.quality_score for r in scored.collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[4] > scores[5]
    assert quality.score_documents(docs.limit(0), field).count() == 0
    with pytest.raises(ValueError):
        quality.train(docs, labels.where("quality = 1"))
