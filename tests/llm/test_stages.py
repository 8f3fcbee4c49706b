"""Tests that a rerun executes only the stages that did not finish or whose input changed."""

import pytest
from pyspark.sql.functions import concat_ws, lit, raise_error

from tests.llm import corpus
from tierline.llm.stages import run_with_checkpoints


def test_reuses_checkpoints_until_stage_input_changes(spark, tmp_path):
    executed_stages, failing_stages = [], {"second"}

    def make_stage(name):
        def append_name(spark, docs, data_dir):
            executed_stages.append(name)
            error_expr = raise_error("stopped for the test").cast("string")
            suffix = error_expr if name in failing_stages else lit(name)
            return docs.withColumn("text", concat_ws(" ", "text", suffix))

        return name, append_name

    def append_document(table, text):
        df = corpus.documents(spark, [text]).withColumn("_part", lit(1))
        df.write.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    def run_pipeline():
        executed_stages.clear()
        stages = [make_stage(name) for name in ("first", "second", "third")]
        checkpoint_dir = f"{tmp_path}/work"
        side_inputs = {"second": ["benchmark"]}
        result = run_with_checkpoints(
            spark, stages, str(tmp_path), checkpoint_dir, side_inputs
        )
        assert result.columns == ["doc_id", "text", "_part"]
        return sorted(row.text for row in result.collect())

    append_document("documents", "a")
    append_document("benchmark", "an item")
    with pytest.raises(Exception, match="stopped for the test"):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == ["a first second third"] and executed_stages == [
        "second",
        "third",
    ]
    assert run_pipeline() == ["a first second third"] and executed_stages == []
    append_document("benchmark", "another item")
    assert run_pipeline() == ["a first second third"] and executed_stages == [
        "second",
        "third",
    ]
    append_document("documents", "b")
    assert (
        run_pipeline() == ["a first second third", "b first second third"]
        and len(executed_stages) == 3
    )
