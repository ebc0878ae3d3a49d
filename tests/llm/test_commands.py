"""Tests for the CLI commands. The texts, email address and credential are synthetic."""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from quoteloom.llm.cli import main
from tests.llm.corpora import to_multiset

TEXTS = [
    "a b c d e",
    "A b c d e",
    "x a b c y",
    "jo [at] example [dot] com token=XXXXXXXXXXXX",
]


@pytest.fixture
def table(tmp_path):
    def write_table(**columns):
        path = str(tmp_path / uuid4().hex)
        pq.write_table(pa.table(columns), path)
        return path

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_path, *options):
        output_path = str(tmp_path / uuid4().hex)
        main([command, input_path, output_path, *map(str, options)])
        return spark.read.parquet(output_path)

    return run_command


def test_cleaning_commands_apply_options(run, table, tmp_path):
    docs_path = table(doc_id=[0, 1, 2, 3], text=TEXTS)
    benchmark_path = table(item_id=["q"], text=["x b c"])
    assert (
        run("remove-repeats", docs_path, "--window-words", 3)
        .filter("doc_id = 2")
        .first()
        .text
        == "x y"
    )
    assert to_multiset(run("dedup", docs_path).select("doc_id")) == to_multiset(
        [(0,), (2,), (3,)]
    )
    clean_df = run(
        "decontaminate", docs_path, "--benchmark", benchmark_path, "--slop", 1
    )
    assert to_multiset(clean_df.select("doc_id")) == to_multiset([(0,), (1,), (3,)])
    assert (
        run(
            "filter",
            docs_path,
            "--labels",
            table(doc_id=[0], quality=[0]),
            "--threshold",
            0,
        ).count()
        == 4
    )
    assert (
        run("mask", docs_path).filter("doc_id = 3").first().text
        == "<EMAIL> token=XXXXXXXXXXXX"
    )
    findings_df = run("scan-secrets", docs_path, "--ledger", tmp_path / "ledger")
    assert to_multiset(
        findings_df.selectExpr("version.doc_id", "inline(spans)")
    ) == to_multiset([(3, "assign", 26, 44)])


def test_packs_tokens_and_updates_counts_incrementally(run, table, tmp_path):
    docs_path = table(
        doc_id=[0, 1], text=["a b c d", "e f"], source=["web"] * 2, lang=["en"] * 2
    )
    packed_df = run(
        "pack",
        docs_path,
        "--tokenizer",
        "word_bpe_49k.json",
        "--end-id",
        2,
        "--capacity",
        8,
    )
    assert [(row.n_tokens, row.offsets) for row in packed_df.collect()] == [(8, [0, 5])]

    options = [
        "--ledger",
        tmp_path / "ledger",
        "--tokenizers",
        "word_bpe_49k.json",
        "--batch",
    ]
    assert run("count-tokens", docs_path, *options, "first").first().n_tokens == 6
    updates_path = table(doc_id=[0], text=["a"], source=["web"], lang=["en"])
    deletes_path = table(doc_id=[1])
    assert (
        run("count-tokens", updates_path, *options, "second", "--deleted", deletes_path)
        .first()
        .n_tokens
        == 1
    )


def test_archived_records_can_be_fetched(run, table, tmp_path):
    archive_dir = tmp_path / "archive"
    main(
        [
            "archive",
            table(page_id=[7], url=["https://example.com"], html=["<p>"]),
            str(archive_dir),
        ]
    )
    records_df = run("fetch-records", f"{archive_dir}/index", "--archive", archive_dir)
    assert [(row.page_id, row.payload) for row in records_df.collect()] == [(7, b"<p>")]


def test_find_neighbours_accepts_separate_query_table(run, table):
    vectors_path = table(vec_id=[1, 2], embedding=[[1.0, 0.0], [0.0, 1.0]])
    neighbours_df = run(
        "find-neighbours",
        vectors_path,
        "--queries",
        table(vec_id=[9], embedding=[[0.0, 3.0]]),
        "--count",
        1,
    )
    assert to_multiset(neighbours_df) == to_multiset([(9, 1, 2, 1.0)])


def test_existing_output_raises_and_is_not_overwritten(spark, table):
    docs_path = table(doc_id=[3], text=TEXTS[3:])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["mask", docs_path, docs_path])
    assert pq.read_table(docs_path)["text"].to_pylist() == TEXTS[3:]
