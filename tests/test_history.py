from __future__ import annotations

import json
import shutil
from random import Random

import pytest

from quoteloom.folders import move_entries
from quoteloom.jobs.publish import publish_history
from quoteloom.jobs.refresh import import_files, write_history_csv, refresh_history
from quoteloom.operators.ordering import SLICE_ROWS
from quoteloom.plans import publishing
from quoteloom.schema import ATTEMPT_SCHEMA, CELL_COLUMNS, WIRE_FIELDS
from quoteloom.sources.history import (
    CsvHistory,
    SchemaEvolvingHistory,
    read_whole_files,
)
from quoteloom.sources.parquet import stream_parquet
from quoteloom.sources.topics import ParquetTopic
from quoteloom.streaming.loaders import append_to_history
from tests.builders import (
    attempt,
    collect_column,
    append_input_file,
    frame,
    make_history_row,
    make_page_body,
    make_wire_quote,
)
from tests.compare import assert_same_rows


@pytest.fixture
def history(spark, tmp_path):
    stored_rows = [
        make_history_row(5, GiaDongCua="stored"),
        make_history_row(9),
        make_history_row(1, "BBB"),
        make_history_row(2, "BBB"),
    ]
    write_history_csv(
        frame(spark, "quote_history", stored_rows), str(tmp_path / "history")
    )
    return CsvHistory(str(tmp_path / "history"))


def lines(spark, history, code):
    df = history.read(spark).filter(f"code = '{code}'").orderBy("line_no")
    return [tuple(row) for row in df.select("line_no", "ngay", "giadongcua").collect()]


def fetched(page, *days, **kwargs):
    return attempt(
        page,
        make_page_body(
            make_wire_quote(day=day, GiaDongCua=f"page {page}") for day in days
        ),
        **kwargs,
    )


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    rng = Random(0)

    def random_text():
        return "".join(
            rng.choices(
                [
                    "a",
                    "A",
                    "0",
                    "Đ",
                    " ",
                    ",",
                    '"',
                    "\\",
                    "\n",
                    "\r",
                    "\t",
                    "#",
                    "/",
                    "=",
                    "\x00",
                ],
                k=3,
            )
        )

    codes = sorted({"", "007", "7", "x" * 500, *(random_text() for _ in range(60))})
    rows = [(code, 1, *(random_text() for _ in CELL_COLUMNS)) for code in codes]
    write_history_csv(
        spark.createDataFrame(rows, ["code", "line_no", *CELL_COLUMNS]), str(tmp_path)
    )
    assert_same_rows(
        CsvHistory(str(tmp_path)).read(spark).drop("run_id").collect(), rows
    )


def test_refresh_prefers_stored_rows_and_is_idempotent(spark, history):
    attempts = frame(
        spark,
        "fetch_attempts",
        [fetched(1, "02/01/2024", "2/1/2024", ""), fetched(2, None, "2/1/2024", "x")],
    )
    expected = [
        (1, "02/01/2024", "stored"),
        (2, "2/1/2024", "page 1"),
        (3, None, "page 1"),
        (4, "x", "page 2"),
    ]
    for _ in range(2):
        refresh_history(attempts, history.root)
        assert lines(spark, history, "AAA") == expected


def test_refresh_rewrites_only_symbols_with_fetched_rows(spark, history, tmp_path):
    files_before = sorted((tmp_path / "history" / "symbol=BBB").iterdir())
    refresh_history(
        frame(spark, "fetch_attempts", [fetched(1, "new"), fetched(1, code="BBB")]),
        history.root,
    )
    assert sorted((tmp_path / "history" / "symbol=BBB").iterdir()) == files_before
    assert len(lines(spark, history, "BBB")) == 2


def test_refresh_creates_missing_history_with_symbol_filter_and_page_limit(
    spark, tmp_path
):
    history = CsvHistory(str(tmp_path / "new"))
    attempts = frame(
        spark,
        "fetch_attempts",
        [fetched(1, "a"), fetched(2, "b"), fetched(1, "c", code="BBB")],
    )
    refresh_history(
        attempts,
        history.root,
        symbols=spark.createDataFrame([("AAA",)], ["code"]),
        page_limit=1,
    )
    assert collect_column(history.read(spark), "ngay") == ["a"]


@pytest.mark.parametrize("n_others", [0, 999, 1000, 5000])
def test_read_prunes_partitions_to_requested_symbols(
    spark, history, tmp_path, n_others
):
    (tmp_path / "history" / "symbol=AAA" / "foreign.csv").write_text(
        "GiaDongCua,Ngay\n1,03/01/2024\n"
    )
    symbols = spark.createDataFrame(
        [("BBB",), (None,), *((str(i),) for i in range(n_others))], "code string"
    )
    assert collect_column(history.read(spark, symbols), "code") == ["BBB", "BBB"]


def test_file_with_mismatched_header_is_not_overwritten(spark, history, tmp_path):
    mismatched_file = tmp_path / "history" / "symbol=AAA" / "foreign.csv"
    mismatched_file.write_text("GiaDongCua,Ngay\n1,03/01/2024\n")
    with pytest.raises(Exception, match="foreign.csv"):
        refresh_history(
            frame(spark, "fetch_attempts", [fetched(1, "new")]), history.root
        )
    assert mismatched_file.exists()


@pytest.mark.parametrize("moves_survived", [0, 1, 2])
def test_next_refresh_completes_interrupted_partition_swap(
    spark, history, tmp_path, monkeypatch, moves_survived
):
    successful_moves = iter([move_entries] * moves_survived)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            "quoteloom.sources.history.move_entries",
            lambda *args: next(successful_moves)(*args),
        )
        refresh_history(
            frame(spark, "fetch_attempts", [fetched(1, "new")]), history.root
        )
    assert (tmp_path / "history" / "symbol=AAA").exists() == (moves_survived != 1)
    assert [line[1] for line in lines(spark, history, "AAA")] == ["02/01/2024", "new"]

    refresh_history(frame(spark, "fetch_attempts", [fetched(1, "newer")]), history.root)
    assert [line[1] for line in lines(spark, history, "AAA")] == [
        "02/01/2024",
        "new",
        "newer",
    ]
    assert len(history.superseded_folders(spark)) == 3


def test_extra_fields_evolve_schema_per_symbol_and_persist_across_refreshes(
    spark, history, tmp_path
):
    first_batch = [
        make_wire_quote(Dropped="x"),
        make_wire_quote(
            day="a", **{"line_no": 1.50, "a,\n": 'say "1",\r\n', "ngay": None}
        ),
    ]
    for quotes in (first_batch, [make_wire_quote(day="b", Later="y")]):
        refresh_history(
            frame(spark, "fetch_attempts", [attempt(1, make_page_body(quotes))]),
            history.root,
            keep_extras=True,
        )
    topic = ParquetTopic(str(tmp_path / "topic"))
    publish_history(spark, history.root, topic, keep_extras=True)

    empty_extras = dict.fromkeys(["Dropped", "line_no", "a,\n", "ngay", "Later"], "")
    messages = topic.read(spark, headers={"code": "string", "line_no": "bigint"})
    assert list(
        map(json.loads, collect_column(messages, "msg_value", "code", "line_no"))
    ) == [
        make_wire_quote(GiaDongCua="stored", **empty_extras),
        make_wire_quote(
            day="a", **empty_extras | {"line_no": "1.5", "a,\n": 'say "1",\r\n'}
        ),
        make_wire_quote(day="b", **empty_extras | {"Later": "y"}),
        *[make_wire_quote("BBB")] * 2,
    ]


@pytest.mark.parametrize("keep_extras", [False, True])
def test_fetched_rows_are_scanned_and_merged_once_after_counting(
    spark, history, collected_plans, keep_extras
):
    attempts = frame(
        spark,
        "fetch_attempts",
        [attempt(1, make_page_body([make_wire_quote(day="a", Note="x")]))],
    )
    plans = collected_plans(
        lambda: refresh_history(attempts, history.root, keep_extras=keep_extras)
    )
    leaves = [
        leaf
        for plan in plans
        for leaf in plan.collectLeaves().mkString("\0").split("\0")
    ]
    assert sum(leaf.startswith("Relation") for leaf in leaves) == 1
    assert sum(plan.toString().count("WindowGroupLimit") for plan in plans) == 1


def test_edge_case_symbols_and_rows_do_not_drop_or_leak_extra_columns(spark, tmp_path):
    # The non-quote rows are synthetic test data.
    quotes_by_code = {
        "AAA": [
            make_wire_quote(day="a", X="1", Y="2"),
            make_wire_quote(day="b", Y="3", X=None),
            make_wire_quote(day="a", Z="4"),
        ],
        "BBB": [None, 7, {}, make_wire_quote(day="a")],
        "": [make_wire_quote(day="c", **{"": "5"})],
        None: [make_wire_quote(day="d", X="6")],
    }
    attempts = [
        attempt(1, make_page_body(quotes), code=code)
        for code, quotes in quotes_by_code.items()
    ]
    refresh_history(
        frame(spark, "fetch_attempts", 2 * attempts), str(tmp_path), keep_extras=True
    )
    history_df = (
        SchemaEvolvingHistory(str(tmp_path)).read(spark).orderBy("code", "ngay")
    )
    assert history_df.select("code", "ngay", "extras").collect() == [
        ("", "c", {"": "5"}),
        ("", "d", {}),
        ("AAA", "a", {"X": "1", "Y": "2", "Z": ""}),
        ("AAA", "b", {"X": "", "Y": "3", "Z": ""}),
        ("BBB", None, {}),
        ("BBB", "a", {}),
    ]


def test_rewrite_infers_headers_from_rows_when_omitted(spark, history, tmp_path):
    attempts = frame(
        spark,
        "fetch_attempts",
        [attempt(1, make_page_body([make_wire_quote(day="a", Note="x")]))],
    )
    refresh_history(attempts, history.root, keep_extras=True)
    history_copy = SchemaEvolvingHistory(str(tmp_path / "copy"))
    history_copy.rewrite(SchemaEvolvingHistory(history.root).read(spark))
    assert collect_column(history_copy.read(spark), "extras", "code", "line_no") == [
        {"Note": ""},
        {"Note": "x"},
        {},
        {},
    ]


def test_schema_evolving_history_writes_header_to_every_file_and_rejects_mismatches(
    spark, tmp_path
):
    rows = [make_history_row(i, day=str(i)) for i in range(1, 20_000)]
    write_history_csv(frame(spark, "quote_history", rows), str(tmp_path))
    attempts = frame(
        spark,
        "fetch_attempts",
        [attempt(1, make_page_body([make_wire_quote(day="20000", Note="x")]))],
    )
    refresh_history(attempts, str(tmp_path), keep_extras=True)
    file_contents = [
        path.read_text().splitlines() for path in tmp_path.glob("symbol=AAA/part-*")
    ]
    assert len(file_contents) > 1 and all(
        file_lines[0].endswith(",run_id,Note") for file_lines in file_contents
    )
    assert (
        SchemaEvolvingHistory(str(tmp_path))
        .read(spark)
        .filter("ngay = string(line_no)")
        .count()
        == 20_000
    )

    (tmp_path / "symbol=AAA" / "foreign.csv").write_text(
        "GiaDongCua,Ngay\n1,03/01/2024\n"
    )
    with pytest.raises(Exception, match="foreign.csv"):
        refresh_history(attempts, str(tmp_path), keep_extras=True)


def test_keeping_extra_fields_leaves_wire_fields_unchanged(spark, data_dir):
    def collect_wire_fields(query):
        rows = query(spark, data_dir).collect()
        return {
            (
                row.code,
                row.line_no,
                row.msg_key,
                *map(json.loads(row.msg_value).get, WIRE_FIELDS),
            )
            for row in rows
        }

    assert collect_wire_fields(publishing.carry_extra_fields) == collect_wire_fields(
        publishing.refresh_and_publish
    )


def test_large_symbol_is_written_in_order_by_multiple_tasks(spark, tmp_path):
    n_rows = 6 * SLICE_ROWS
    rows = [make_history_row(2 * i, day=str(i)) for i in range(1, n_rows + 1)]
    write_history_csv(frame(spark, "quote_history", rows), str(tmp_path))
    assert len(list(tmp_path.glob("symbol=AAA/*.csv"))) > 1
    assert (
        CsvHistory(str(tmp_path)).read(spark).filter("ngay = string(line_no)").count()
        == n_rows
    )


def test_imported_files_are_merged_by_column_name(spark, history, tmp_path):
    import_dir = tmp_path / "loose"
    import_dir.mkdir()
    (import_dir / "AAA.csv").write_text(
        "code,GiaDongCua,Ngay\nZZZ,late,02/01/2024\nZZZ,filed,03/01/2024\nshort\n"
    )
    import_files(
        read_whole_files(spark, str(import_dir)),
        history.read(spark),
        history.root,
        str(tmp_path / "report"),
    )
    assert lines(spark, history, "AAA") == [
        (1, "02/01/2024", "stored"),
        (2, "03/01/2024", "filed"),
    ]
    report = spark.read.json(str(tmp_path / "report"))
    assert report.select("code", "fault", "n_records").collect() == [
        ("AAA", "short_record", 2)
    ]


def test_streaming_append_deduplicates_dates_even_after_checkpoint_loss(
    spark, history, tmp_path
):
    def run_stream(checkpoint_name):
        attempts = stream_parquet(spark, str(tmp_path / "runs"), ATTEMPT_SCHEMA)
        append_to_history(
            attempts, history.root, str(tmp_path / checkpoint_name)
        ).awaitTermination()

    append_input_file(
        tmp_path / "runs", "fetch_attempts", [fetched(1, "02/01/2024", "a")]
    )
    run_stream("first")
    append_input_file(
        tmp_path / "runs", "fetch_attempts", [fetched(1, "a", "b", run=2)]
    )
    run_stream("first")
    run_stream("lost")
    assert [line[:2] for line in lines(spark, history, "AAA")] == [
        (1, "02/01/2024"),
        (2, "02/01/2024"),
        (3, "a"),
        (4, "b"),
    ]


def test_append_ignores_temporary_files_from_crashed_append(spark, history, tmp_path):
    stale_task_dir = (
        tmp_path / "history" / "_temporary" / "0" / "task_202412020000_0001_m_000000"
    )
    (stale_task_dir / "symbol=AAA").mkdir(parents=True)
    shutil.copy(
        next(tmp_path.glob("history/symbol=AAA/*.csv")),
        stale_task_dir / "symbol=AAA" / "left-behind.csv",
    )
    history.append(frame(spark, "quote_history", [make_history_row(3)]))
    assert collect_column(history.read(spark), "line_no", "code", "line_no") == [
        1,
        2,
        3,
        1,
        2,
    ]


def test_append_interrupted_after_staging_is_applied_exactly_once(
    spark, history, monkeypatch
):
    incoming_df = frame(
        spark, "quote_history", [make_history_row(3), make_history_row(1, "CCC")]
    )
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            "quoteloom.sources.history.move_entries", lambda *_: next(iter(()))
        )
        history.append(incoming_df)
    for _ in range(2):
        assert collect_column(history.read(spark), "line_no", "code", "line_no") == [
            1,
            2,
            3,
            1,
            2,
            1,
        ]
        history.finish_rewrite(spark)


def test_read_avoids_per_symbol_round_trips(spark, history, tmp_path, round_trips):
    baseline_trips = round_trips(lambda: history.read(spark))
    for i in range(20_000):
        (tmp_path / "history" / f"symbol={i}").mkdir()
    assert round_trips(lambda: history.read(spark)) < baseline_trips + 10_000
    assert (
        publish_history(spark, history.root, ParquetTopic(str(tmp_path / "topic"))) == 4
    )


@pytest.mark.parametrize("keep_extras", [False, True])
def test_refresh_and_publish_work_on_hadoop_only_filesystem(
    spark, history, remote_dir, tmp_path, keep_extras
):
    root = f"{remote_dir}/history"
    refresh_history(
        frame(spark, "fetch_attempts", [fetched(1, 'a,"\r\n')]),
        root,
        keep_extras=keep_extras,
    )
    assert lines(spark, history, "AAA") == [
        (1, "02/01/2024", "stored"),
        (2, 'a,"\r\n', "page 1"),
    ]
    assert (
        publish_history(
            spark, root, ParquetTopic(str(tmp_path / "topic")), keep_extras=keep_extras
        )
        == 4
    )


def test_schema_evolving_read_avoids_per_symbol_round_trips(
    spark, history, tmp_path, round_trips
):
    evolving_history = SchemaEvolvingHistory(history.root)
    baseline_trips = round_trips(lambda: evolving_history.read(spark))
    for i in range(20_000):
        (tmp_path / "history" / f"symbol={i}").mkdir()
    assert round_trips(lambda: evolving_history.read(spark)) < baseline_trips + 10_000
    assert collect_column(evolving_history.read(spark), "extras", "code") == [{}] * 4


def test_partition_swap_avoids_per_symbol_round_trips(spark, tmp_path, round_trips):
    history = CsvHistory(str(tmp_path))
    n_symbols = 3000
    df = frame(
        spark, "quote_history", [make_history_row(1, f"S{i}") for i in range(n_symbols)]
    )
    history.rewrite(df)
    assert round_trips(lambda: history.rewrite(df)) < 2 * n_symbols
    assert history.read(spark).count() == n_symbols


@pytest.mark.parametrize(
    "record",
    ["3,short", "3" + "," * 14, "x" + "," * 13, "3" + "," * 13 + "x", '3,"open'],
)
def test_refresh_fails_on_malformed_record(spark, history, tmp_path, record):
    # The malformed records are synthetic test data.
    csv_file = next(tmp_path.glob("history/symbol=AAA/*.csv"))
    csv_file.write_text(f"{csv_file.read_text()}{record}\n")
    with pytest.raises(Exception, match=csv_file.name):
        refresh_history(
            frame(spark, "fetch_attempts", [fetched(1, "new")]), history.root
        )
    assert csv_file.exists()
