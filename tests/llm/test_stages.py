"""Test resuming checkpointed pipeline stages after a failure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from liftframe.llm.stages import count_documents_by_stage, run_checkpointed_stages
from tests.comparing import collect_rows
from tests.llm.corpus import documents


def test_resumes_after_last_completed_stage_unless_input_version_changes(
    spark, tmp_path
):
    docs_df = documents(spark, [(i, "text") for i in range(10)])
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(session, df, data_dir):
            started_stages.append(name)
            return df.filter(condition)

        return name, stage

    def run_pipeline(second_condition, version):
        conditions = {
            "even": "doc_id % 2 = 0",
            "low": second_condition,
            "none": "false",
        }
        stages = [make_filter_stage(*pair) for pair in conditions.items()]
        return run_checkpointed_stages(docs_df, stages, "", str(tmp_path), version)

    with pytest.raises(Exception, match="stopped half way"):
        run_pipeline(
            F.assert_true(F.col("doc_id") < 5, F.lit("stopped half way")).isNull(),
            "first",
        )
    stage_outputs = run_pipeline("doc_id < 5", "first")
    assert started_stages == ["even", "low", "low", "none"]
    assert collect_rows(count_documents_by_stage(stage_outputs)) == [
        (1, "even", 5),
        (2, "low", 3),
        (3, "none", 0),
    ]
    assert stage_outputs["none"].columns == docs_df.columns

    assert run_pipeline("doc_id < 1", "second")["low"].count() == 1
    assert stage_outputs["low"].count() == 3
