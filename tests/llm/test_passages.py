"""Repeated strings and passages in small made-up texts against brute force."""

import random
from collections import defaultdict

from riskfold.llm import substring_dedup, suffix_dedup


def made_up_texts(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bb", "loan", "é", "rate", "x1", "of", "漢字"]) + str(rng.randint(0, 30))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(8)]
    texts = [None, "", " \n", "la " * 150, "ab " * 90 + "\n" + "ab " * 70]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(30)) for _ in range(4)]
        cut = rng.randint(0, 40)
        texts.append(rng.choice([" ", "\n", "  "]).join(parts)[cut:])
    return [*texts, *texts[5:9]]


def frame(spark, texts):
    rows = [("x", i, t, 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "key string, doc_id long, text string, first int, rank string").repartition(3)


def test_repeated_strings_equal_brute_force(spark):
    length = 60
    texts = [(t or "").encode() for t in made_up_texts(1)]
    places = defaultdict(list)
    for i, t in enumerate(texts):
        for p in range(len(t) - length + 1):
            places[t[p : p + length]].append((i, p))
    gone = [bytearray(len(t)) for t in texts]
    for found in places.values():
        if len(found) > 1:
            for i, p in found:
                gone[i][p : p + length] = b"\1" * length
    rows = suffix_dedup.remove_repeated_strings(frame(spark, made_up_texts(1)), length).select("row.doc_id", "*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        t, g = texts[r.doc_id], gone[r.doc_id]
        assert bytes(r.kept) == bytes(c for c, x in zip(t, g) if not x)
        assert (r.n_bytes, r.n_removed) == (len(t), sum(g))
        assert r.n_spans == sum(x and not before for x, before in zip(g, [0, *g]))


def test_repeated_passages_equal_brute_force(spark):
    length = 9
    texts = [(t or "").encode().split() for t in made_up_texts(2)]
    seen, expected = set(), []
    for words in texts:
        gone = [False] * len(words)
        for p in range(len(words) - length + 1):
            window = tuple(words[p : p + length])
            if window in seen:
                gone[p : p + length] = [True] * length
            seen.add(window)
        expected.append(gone)
    rows = substring_dedup.remove_repeated_passages(frame(spark, made_up_texts(2)), length).select("row.doc_id", "*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        words, gone = texts[r.doc_id], expected[r.doc_id]
        assert r.text == b" ".join(w for w, g in zip(words, gone) if not g).decode()
        assert (r.n_words, r.n_removed) == (len(words), sum(gone))


def test_missing_ids_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten eleven"
    docs = frame(spark, [text, text, "short"]).selectExpr("cast(null as long) as doc_id", "text")
    assert sorted(r.n_removed for r in suffix_dedup.remove_repeated_strings(docs, 20).collect()) == [0, len(text), len(text)]
    assert substring_dedup.remove_repeated_passages(docs, 5).count() == 3
    empty = docs.limit(0)
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
