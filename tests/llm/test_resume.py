"""Tests for resuming the pipeline after a failure, using stub stages that each drop one document."""

import pytest
from pyspark.sql.functions import col, raise_error

import corpus_pipeline
from basketmine.sources.store import TableStore
from tests.helpers import rows
from tests.llm.test_reports import write_tables


def test_resume_skips_completed_stages(spark, tmp_path, monkeypatch):
    input_dir = write_tables(tmp_path, enumerate("abcd"), [], [])
    stage_calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            stage_calls.append(doc_id)
            text = (
                raise_error("stopped while writing").cast("string")
                if stage_calls == [0, 1]
                else col("text")
            )
            return docs.filter(col("doc_id") != doc_id).withColumn("text", text)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_drop_stage, range(3))))
    with pytest.raises(Exception, match="stopped while writing"):
        corpus_pipeline.resume(
            spark, input_dir, TableStore(spark, f"{tmp_path}/stages")
        )

    store = TableStore(spark, f"{tmp_path}/stages")
    assert rows(corpus_pipeline.resume(spark, input_dir, store), "doc_id", "text") == [
        (3, "d")
    ]
    assert stage_calls == [0, 1, 1, 2]
    assert store.properties["n_rows"] == {
        "without_0": 3,
        "without_1": 2,
        "without_2": 1,
    }
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.resume(spark, f"{tmp_path}/other", store)
