"""The corpus pipeline on small tables and on odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from storepulse.llm import jobs
from tests.llm.rows import ODD


def test_pipeline_packs_what_the_stages_keep(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).select("doc_id", "length", "sequence_id").toPandas()
    assert 0 < packed.doc_id.nunique() <= docs.count()
    assert packed.groupby("sequence_id").length.sum().max() <= 1024


def test_stages_accept_odd_rows_and_keep_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in ODD], spark.read.parquet(f"{folder}/documents.parquet").schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.where("doc_id is null").count() == 1
        assert stage(spark, docs.limit(0), folder).count() == 0


@pytest.mark.parametrize("labels", [[], [(i, 0) for i in range(1, 7)], [(i, 1) for i in range(1, 7)], [(91, 0), (92, 1)]])
def test_labels_that_teach_nothing_keep_all_documents(spark, data_root, tmp_path, labels):
    schema = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").schema
    same = [(i, "the same words") for i in range(80, 100)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in ODD + same], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert kept.count() == docs.count()
    assert {r.predicted for r in jobs.toxicity_scores(spark, str(tmp_path)).collect()} == {0}
