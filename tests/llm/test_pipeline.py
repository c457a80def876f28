import os

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_clean_documents(spark):
    folder = data_dir("sf0.001")
    first = docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == first.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    mixed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in mixed.select("doc_id").collect()} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert {"shard", *first.columns} <= set(mixed.columns)
    assert corpus_pipeline.STAGES[1][1](spark, docs.limit(0), folder).count() == 0
