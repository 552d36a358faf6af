"""The corpus pipeline, stage by stage, on the smallest tables."""

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, data_dir):
    location = str(data_dir / "sf0.001")
    docs = documents = spark.read.parquet(f"{location}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, location).checkpoint()
        assert docs.columns == documents.columns
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= before
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, location)
    assert tokens.count() == docs.count() > 0
