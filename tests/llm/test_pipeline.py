"""The corpus pipeline on one of the test folders."""

import corpus_pipeline


def test_stages_keep_columns_and_decisions_hold(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet").where("doc_id < 300")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).checkpoint()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
        docs = kept
    assert docs.count() < before
    done = corpus_pipeline.encoded(spark, docs, root)
    assert done.where("NOT round_trip").count() == 0 and done.count() == docs.count()
