"""The whole corpus pipeline on the smallest tables."""

import corpus_pipeline
from riskfold.llm.queries import read_documents


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, small_dir):
    docs = read_documents(spark, small_dir)
    before, columns = docs.count(), docs.columns
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = pack(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == before
