"""The stages run one after another and keep the columns of the documents."""

import os

import corpus_pipeline


def test_stages(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    types, count = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert 0 < docs.count() <= count
        assert docs.dtypes == types or name == corpus_pipeline.STAGES[-1][0]
        assert docs.select("doc_id").distinct().count() == docs.count()
        count = docs.count()
