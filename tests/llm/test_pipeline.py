"""The corpus pipeline from stage to stage, on the sample tables."""

import corpus_pipeline
from courtside.llm.components import written


def test_stages_keep_clean_documents_and_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, sf001), name)
        assert docs.columns == columns
        assert 0.8 * count <= docs.count() <= count, name
        count = docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokens.count() == count and tokens.where("ids IS NULL").count() == 0
