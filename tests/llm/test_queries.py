"""Every corpus query and the pipeline on a small soiled corpus, with their digests
against plain Python. All texts are made up for the test."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskfold.llm import queries

SCHEMA = "doc_id long, text string, `my col` string, other int, quality_score double, `a-b.c` string, row int, key string"


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def corpus():
    rng = random.Random(11)
    vocabulary = [f"{rng.choice('abcdefghij')}{rng.choice(['lpha', 'eta', 'ü', 'rho'])}{i}" for i in range(400)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) + (".\n" if rng.random() < 0.1 else "") for _ in range(n))

    shared = prose(90)
    texts = [prose(rng.randint(5, 250)) for _ in range(25)]
    texts += [f"{prose(30)} {shared} {prose(30)}" for _ in range(4)] + [texts[0], texts[0], texts[1].replace(" ", "  ", 1)]
    junk = ["!! ## 12 99 $$ %%\n" * 12, "CLICK 1 2 3 >>> <<<\n" * 9]
    return [*texts, *junk, None, "", "\n", " " * 1_000_000, "\n" * 50_000, "x" * 40_000]


@pytest.fixture(scope="module")
def soiled(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("soiled"))
    texts = corpus()
    rows = [(i + 3, t, "m", i, 0.5, "d", i, "k") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i + 3, int(i < 32)) for i in range(34)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i + 3: t or "" for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def rows_of(df):
    found = df.collect()
    assert len({r.doc_id for r in found}) == len(found)
    return {r.doc_id: r for r in found}


def test_round_trip(spark, soiled, tokenizer):
    folder, texts = soiled
    found = rows_of(queries.bpe_round_trip(spark, folder))
    assert set(found) == set(texts)
    for i, r in found.items():
        # The tokenizers library takes very long for one character many times over.
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids if len(texts[i]) < 20_000 else None
        assert ids is None or (r.n_tokens, r.ids_sha256) == (len(ids), sha(b"".join(x.to_bytes(4, "little") for x in ids)))
        assert r.decoded_sha256 == sha(texts[i])


def test_packing_loses_nothing(spark, soiled, tokenizer):
    folder, texts = soiled
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(texts)
    for i, parts in pieces.items():
        parts.sort(key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts))) and all(r.length == 1024 for r in parts[1:])
        assert [r.start for r in parts] == [sum(p.length for p in parts[:n]) for n in range(len(parts))]
        if len(texts[i]) < 20_000:
            ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2]
            assert sum(r.length for r in parts) == len(ids)
            for r in parts:
                assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[r.start : r.start + r.length]))
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:n]) for n in range(len(parts))]
        assert sum(r.length for r in parts) <= 1024
    total = sum(r.length for parts in pieces.values() for r in parts)
    assert len(sequences) <= 1.1 * total / 1024 + 1


def test_repeated_strings_of_400_bytes(spark, soiled):
    folder, texts = soiled
    texts = {i: t.encode() for i, t in texts.items()}
    starts = Counter()
    for t in texts.values():
        if len(set(t)) > 1:
            starts.update(t[a : a + 400] for a in range(len(t) - 399))
    for i, r in rows_of(queries.repeated_strings(spark, folder)).items():
        t = texts[i]
        gone, uniform = bytearray(len(t)), len(set(t)) == 1
        for a in range(len(t) - 399):
            if uniform or starts[t[a : a + 400]] > 1:
                gone[a : a + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(t), sum(gone), spans, sha(kept))


def test_repeated_passages_of_20_words(spark, soiled):
    folder, texts = soiled
    found, seen = rows_of(queries.repeated_passages(spark, folder)), set()
    for i in sorted(texts):
        words, gone = texts[i].encode().split(), set()
        for a in range(len(words) - 19):
            window = b" ".join(words[a : a + 20])
            if window in seen:
                gone.update(range(a, a + 20))
            seen.add(window)
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(words), len(gone), sha(kept))


def test_repeated_lines(spark, soiled):
    folder, texts = soiled
    found, first = rows_of(queries.repeated_lines(spark, folder)), {}
    keys = {i: [x.strip().lower() for x in t.encode().split(b"\n")] for i, t in texts.items()}
    for i in sorted(keys):
        for k in keys[i]:
            first.setdefault(k, i)
    for i, t in texts.items():
        lines = t.split("\n")
        kept = [x for x, k in zip(lines, keys[i]) if len(k.decode()) < 10 or first[k] == i]
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_groups_and_shards(spark, soiled):
    folder, texts = soiled
    copies = defaultdict(list)
    for i, t in texts.items():
        copies[t].append(i)
    for i, r in rows_of(queries.exact_duplicates(spark, folder)).items():
        same = copies[texts[i]]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(same), len(same), i == max(same), sha(texts[i]))
    shards = rows_of(queries.byte_balanced_shards(spark, folder))
    assert {i: (r["size"], r.text_crc32) for i, r in shards.items()} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()
    }
    classes = rows_of(queries.near_duplicate_classes(spark, folder))
    assert set(classes) == set(texts) and classes[3].class_id == classes[32].class_id == 3
    assert set(rows_of(queries.simhash_components(spark, folder))) == set(texts)


def test_quality_of_very_long_texts(spark, soiled):
    folder, texts = soiled
    scores = rows_of(queries.document_quality(spark, folder))
    assert set(scores) == set(texts) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in scores.values())
    assert scores[4].score > scores[35].score


def test_pipeline_keeps_further_columns(spark, soiled):
    folder, texts = soiled
    docs = queries.read_documents(spark, folder).union(queries.read_documents(spark, folder).limit(9).selectExpr("NULL", "* EXCEPT (doc_id)"))
    columns = docs.columns
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns and docs.count() > 10
        assert {r.quality_score for r in docs.select("quality_score").collect()} == {0.5}
    assert pack(spark, docs, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_corpus(spark, soiled, tmp_folder):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{soiled[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_folder}/{name}.parquet")
    of_documents = [
        queries.bpe_round_trip, queries.repeated_strings, queries.packed_sequences, queries.byte_balanced_shards, queries.repeated_lines,
        queries.repeated_passages, queries.near_duplicate_classes, queries.exact_duplicates, queries.document_quality,
        queries.simhash_components, corpus_pipeline.run,
    ]
    for query in of_documents:
        assert query(spark, tmp_folder).count() == 0
