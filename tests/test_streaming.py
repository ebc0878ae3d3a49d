"""Streaming job tests covering restarts, failed batches and out-of-order messages."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, pmod

from quoteloom.folders import glob_paths
from quoteloom.plans import streams, workspace
from quoteloom.plans.catalog import get_query_sql
from quoteloom.plans.store import load_clean_stream, upsert_quote_store
from quoteloom.schema import ATTEMPT_SCHEMA, CLEAN_SCHEMA, POSITION_COLUMNS
from quoteloom.sources.parquet import stream_parquet
from quoteloom.sources.stores import ParquetAppendTable, ParquetKeyedTable
from quoteloom.sources.tables import read_table
from quoteloom.sources.topics import ParquetTopic
from quoteloom.streaming import loaders, monitors
from quoteloom.streaming.dedup import TtlKeyStore
from quoteloom.streaming.runner import STATE_SETTINGS
from tests.builders import (
    NOON,
    attempt,
    collect_column,
    append_input_file,
    frame,
    make_message,
    make_wire_quote,
)
from tests.compare import assert_matches_sql


class FailingTable:
    """Table wrapper that raises on write, either before or after the rows are written."""

    finite_only = False

    def __init__(self, table, after_writing):
        self.read = table.read
        self._write = getattr(table, "upsert", None) or table.append
        self._after_writing = after_writing

    def append(self, *args):
        if self._after_writing:
            self._write(*args)
        raise ConnectionError("the writer died")

    upsert = append


class StreamHarness:
    """Input topic and checkpoint location for running a single streaming job."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder
        self.topic = ParquetTopic(str(folder / "topic"))
        self.checkpoint = str(folder / "checkpoint")

    def send(self, *messages):
        append_input_file(self._folder / "topic", "quote_messages", messages)

    def run(self, job, *tables):
        query = job(self._spark, self.topic, *tables, self.checkpoint)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    def crash(self, job, *tables):
        with pytest.raises(StreamingQueryException, match="the writer died"):
            self.run(job, *tables)


@contextmanager
def unreadable(folders):
    """Temporarily corrupt the Parquet files under `folders` so that a job fails if it reads them."""
    original_contents = {
        path: path.read_bytes()
        for folder in folders
        for path in Path(folder).rglob("*.parquet")
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"spoilt for the test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def store(tmp_path):
    return ParquetKeyedTable(str(tmp_path / "store"), CLEAN_SCHEMA)


@pytest.fixture
def log(tmp_path):
    return ParquetAppendTable(str(tmp_path / "log"), loaders.TRACED_QUOTE_SCHEMA)


def test_restart_resumes_without_reprocessing_and_accepts_old_dates(spark, feed, store):
    feed.send(
        make_message(6, make_wire_quote(GiaDongCua="3")),
        make_message(5, make_wire_quote(GiaDongCua="2"), 2),
        make_message(5, make_wire_quote(), 1),
    )
    assert feed.run(loaders.load_store, store) == 3
    feed.send(
        make_message(1, make_wire_quote(GiaDongCua="4")),
        make_message(7, make_wire_quote(day="02/01/1999", GiaDongCua="5")),
    )
    assert feed.run(loaders.load_store, store) == 2
    assert feed.run(loaders.load_store, store) == 0

    assert store.last_write_no(spark) == 2
    assert sorted(
        store.read_outcomes(spark, 1).select("giadongcua", "outcome").collect()
    ) == [(5, "inserted"), (10, "kept")]
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


@pytest.mark.parametrize("after_writing", [False, True])
def test_batch_retry_is_idempotent_on_populated_store(
    spark, feed, store, after_writing
):
    existing_rows = [
        {"code": code, "ngay": date(2024, 1, 2), "giadongcua": 1.0}
        for code in ("AAA", "KEPT")
    ]
    store.replace(frame(spark, "quote_store", existing_rows))
    feed.send(
        make_message(1, make_wire_quote(GiaDongCua="-")),
        make_message(2, make_wire_quote()),
        make_message(3, make_wire_quote("NEW")),
    )
    feed.crash(loaders.load_store, FailingTable(store, after_writing))
    feed.run(loaders.load_store, store)
    assert collect_column(store.read(spark), "giadongcua", "code") == [None, 1.0, 10.0]


def test_loader_with_trigger_interval_keeps_consuming(spark, feed, store):
    feed.send(make_message(1, make_wire_quote("AAA")))
    query = loaders.load_store(
        spark, feed.topic, store, feed.checkpoint, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        feed.topic.publish(
            spark.createDataFrame(
                [("k", make_message(2, make_wire_quote("BBB"))["msg_value"])],
                ["msg_key", "msg_value"],
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(store.read(spark), "code") == ["AAA", "BBB"]


@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize("job", [loaders.log_first_arrivals, loaders.log_unless_recent])
def test_batch_retry_appends_once_and_preserves_dedup_state(
    spark, feed, log, job, after_writing
):
    feed.send(make_message(1, make_wire_quote()), make_message(2, make_wire_quote()))
    feed.crash(job, FailingTable(log, after_writing))
    feed.run(job, log)
    feed.send(
        make_message(3, make_wire_quote()), make_message(4, make_wire_quote("BBB"))
    )
    feed.run(job, log)
    assert collect_column(log.read(spark), "msg_offset") == [1, 4]


def test_tap_reads_from_earliest_offset_on_every_run(spark, feed, tmp_path):
    feed.send(make_message(1, ""), make_message(2, None), make_message(3, "two\nlines"))
    for _ in range(2):
        loaders.tap(spark, feed.topic, str(tmp_path / "tap")).awaitTermination()
    output_df = spark.read.json(str(tmp_path / "tap"))
    assert collect_column(output_df, "value_text", "msg_offset") == [
        "",
        "",
        None,
        None,
        "two\nlines",
        "two\nlines",
    ]


def test_dedup_key_expires_exactly_seven_days_after_emission(spark, feed, log):
    rng = Random(0)
    events = sorted((rng.randrange(60), rng.choice("ABCDE")) for _ in range(120))
    last_emitted_day, expected = {}, []
    for offset, (day, code) in enumerate(events):
        if day >= last_emitted_day.get(code, -7) + 7:
            last_emitted_day[code] = day
            expected.append(offset)

    messages = [
        make_message(offset, make_wire_quote(code), sent_at=NOON + timedelta(day))
        for offset, (day, code) in enumerate(events)
    ]
    late_unseen_message = make_message(
        200, make_wire_quote("LATE"), sent_at=NOON - timedelta(90)
    )
    future_message = make_message(
        201, make_wire_quote("LAST"), sent_at=NOON + timedelta(90)
    )
    for batch in (
        messages[:5],
        messages[5:70],
        [*messages[70:], late_unseen_message],
        [future_message],
    ):
        feed.send(*batch)
        feed.run(loaders.log_unless_recent, log)

    assert collect_column(log.read(spark), "msg_offset") == [*expected, 200, 201]
    assert collect_column(
        TtlKeyStore(feed.checkpoint, "code string").read(spark, 3), "code"
    ) == ["LAST"]


def test_late_messages_do_not_delay_state_eviction(spark, feed, log):
    key_store = TtlKeyStore(feed.checkpoint, "code string")

    def run_batch_and_get_keys(batch_no, *events):
        late_message = make_message(
            100 + batch_no, make_wire_quote("LATE"), sent_at=NOON - timedelta(90)
        )
        on_time_messages = (
            make_message(day, make_wire_quote(code), sent_at=NOON + timedelta(day))
            for code, day in events
        )
        feed.send(late_message, *on_time_messages)
        feed.run(loaders.log_unless_recent, log)
        return collect_column(key_store.read(spark, batch_no), "code")

    assert run_batch_and_get_keys(0, ("A", 0), ("B", 2)) == ["A", "B"]
    assert run_batch_and_get_keys(1, ("A", 1), ("C", 8)) == ["B", "C"]
    with unreadable(key_store.expired_folders(spark, 1)):
        assert run_batch_and_get_keys(2, ("B", 3), ("D", 9)) == ["C", "D"]
    assert collect_column(log.read(spark), "msg_offset") == [0, 2, 8, 9, 100, 101, 102]
    assert collect_column(spark.read.parquet(f"{feed.checkpoint}/memory"), "code") == [
        "A",
        "B",
        "C",
        "D",
    ]


def test_small_batch_reads_only_affected_partitions_and_writes_only_changed_conflicts(
    spark, feed, tmp_path
):
    conflicts = ParquetKeyedTable(str(tmp_path / "conflicts"), monitors.CONFLICT_SCHEMA)
    feed.send(
        *(
            make_message(n, make_wire_quote(f"S{n // 2}", GiaDongCua=str(n)))
            for n in range(40)
        )
    )
    feed.crash(monitors.watch_conflicts, FailingTable(conflicts, after_writing=False))
    feed.run(monitors.watch_conflicts, conflicts)

    closes_dir = Path(feed.checkpoint, "closes")
    affected_partition = (
        closes_dir
        / f"shelf={spark.read.parquet(str(closes_dir)).filter(col('code') == 'S0').first().shelf}"
    )
    with unreadable(set(closes_dir.glob("shelf=*")) - {affected_partition}):
        feed.send(make_message(99, make_wire_quote("S0", GiaDongCua="7")))
        feed.run(monitors.watch_conflicts, conflicts)
    assert spark.read.parquet(f"{conflicts.path}/write_no=2").count() == 1
    assert collect_column(conflicts.read(spark), "n_messages", "code") == [3] + [2] * 19


def test_late_message_merges_sessions_with_inclusive_sixty_second_gap(
    spark, feed, tmp_path
):
    sessions = monitors.SessionTable(str(tmp_path / "sessions"))
    for seconds, expected in [([0, 120, 180.000001], [1, 1, 1]), ([60], [3, 1])]:
        feed.send(
            *(
                make_message(
                    int(second),
                    make_wire_quote(),
                    sent_at=NOON + timedelta(seconds=second),
                )
                for second in seconds
            )
        )
        feed.run(monitors.watch_publish_sessions, sessions)
        assert (
            collect_column(sessions.read(spark), "n_messages", "started_at") == expected
        )

    with unreadable([sessions.path]):
        feed.send(
            make_message(999, make_wire_quote(), sent_at=NOON + timedelta(seconds=150))
        )
        feed.run(monitors.watch_publish_sessions, sessions)
    assert collect_column(sessions.read(spark), "n_messages") == [5]
    assert spark.read.parquet(f"{sessions.path}/batch-*-2/*").count() == 1


def test_publish_lag_joins_runs_and_messages_across_batches(spark, feed, tmp_path):
    lag_table = ParquetKeyedTable(
        str(tmp_path / "lags"), monitors.PUBLISH_LAG_SCHEMA, ["run_id", "code"]
    )

    def run_batch_and_get_lags(run_minutes, send_minutes):
        run_starts = [
            attempt(1, None, run=minute)
            | {"requested_at": NOON + timedelta(minutes=minute)}
            for minute in run_minutes
        ]
        attempts = stream_parquet(
            spark,
            append_input_file(tmp_path / "runs", "fetch_attempts", run_starts),
            ATTEMPT_SCHEMA,
        )
        feed.send(
            *(
                make_message(
                    minute, make_wire_quote(), sent_at=NOON + timedelta(minutes=minute)
                )
                for minute in send_minutes
            )
        )
        monitors.monitor_publish_lag(
            attempts, feed.topic, lag_table, feed.checkpoint
        ).awaitTermination()
        return [
            lag and lag // 60_000
            for lag in collect_column(lag_table.read(spark), "lag_ms", "run_id")
        ]

    assert run_batch_and_get_lags([30], [29, 91, 400]) == [None]
    assert run_batch_and_get_lags([350, 400], []) == [None, 50, 0]
    assert run_batch_and_get_lags([], [90]) == [60, 50, 0]
    assert run_batch_and_get_lags([], [45, 300]) == [15, 50, 0]
    with unreadable(sorted(Path(feed.checkpoint, "timeline").glob("shelf=*"))[2:]):
        assert run_batch_and_get_lags([], [31]) == [1, 50, 0]
    assert spark.read.parquet(f"{lag_table.path}/write_no=5").count() == 1


def test_query_streams_message_log_without_copying(spark, awkward_dir):
    staging_glob = f"{spark.conf.get('spark.checkpoint.dir')}/*/inbox-*"
    paths_before = glob_paths(spark, staging_glob)
    assert not load_clean_stream(spark, awkward_dir).isEmpty()
    assert glob_paths(spark, staging_glob) == paths_before


def patch_micro_batches(monkeypatch, batch_filters):
    def stream_topic(*args):
        replay = workspace.create_topic_replay(*args)
        for batch_filter in batch_filters:
            replay.run(batch_filter)

    monkeypatch.setattr(workspace, "stream_topic", stream_topic)


@pytest.mark.parametrize(
    "query",
    [
        upsert_quote_store,
        streams.mirror_topic,
        streams.stream_first_arrivals,
        streams.stream_load_warehouse,
        streams.stream_load_both_stores,
        streams.stream_archive_messages,
        streams.stream_limit_alerts,
    ],
)
def test_restart_does_not_change_results(spark, awkward_dir, monkeypatch, query):
    median_offset = (
        read_table(spark, awkward_dir, "quote_messages")
        .agg(median("msg_offset"))
        .first()[0]
    )
    patch_micro_batches(
        monkeypatch,
        [col("msg_offset") < median_offset, col("msg_offset") >= median_offset],
    )
    assert_matches_sql(query(spark, awkward_dir), get_query_sql(query), awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_latest_quote,
        streams.stream_weekly_candles,
        streams.stream_ingest_windows,
        streams.stream_publish_sessions,
        streams.stream_conflict_alerts,
    ],
)
def test_arrival_order_does_not_change_results(spark, awkward_dir, monkeypatch, query):
    patch_micro_batches(
        monkeypatch,
        [pmod(F.hash(*POSITION_COLUMNS), 3) == bucket for bucket in range(3)],
    )
    assert_matches_sql(query(spark, awkward_dir), get_query_sql(query), awkward_dir)
