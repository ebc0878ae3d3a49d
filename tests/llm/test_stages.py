from __future__ import annotations

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from quoteloom.llm.stages import run_stages
from tests.llm.corpora import frame


@pytest.fixture
def run(spark, tmp_path):
    """Run stub stages that each append their name to the text, and return the texts and executed stage names."""
    for corpus, rows in {
        "first": [(1, "x")],
        "second": [(1, "y")],
        "empty": [],
    }.items():
        frame(spark, rows, "doc_id long, text string").write.parquet(
            str(tmp_path / corpus / "documents.parquet")
        )

    def run_pipeline(stage_names, corpus="first", failing_stage=None):
        executed_stages = []

        def make_stage(name):
            def stage(spark, docs_df, data_dir):
                executed_stages.append(name)
                suffix = (
                    raise_error("cut short").cast("string")
                    if name == failing_stage
                    else lit(name)
                )
                return docs_df.withColumn("text", concat("text", suffix))

            return name, stage

        result_df = run_stages(
            spark,
            list(map(make_stage, stage_names)),
            str(tmp_path / corpus),
            str(tmp_path / "work"),
        )
        return [row.text for row in result_df.collect()], "".join(executed_stages)

    return run_pipeline


def test_rerun_resumes_from_failed_stage(run):
    with pytest.raises(Exception, match="cut short"):
        run("abc", failing_stage="b")
    assert run("abc") == (["xabc"], "bc")
    assert run("abc") == (["xabc"], "")


def test_stage_output_is_reused_only_for_same_input(run):
    assert run("ac") == (["xac"], "ac")
    assert run("abc") == (["xabc"], "bc")
    assert run("ac", corpus="second") == (["yac"], "ac")


def test_empty_input(run):
    assert run("ab", corpus="empty") == ([], "ab")
