"""Tests for the options and rows passed to the Kafka and Cassandra connectors, and for parsing their output.

Each connector is replaced by a fake data source that records its options and rows. All addresses are fictitious.
"""

from __future__ import annotations

import pickle
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from quoteloom.schema import MESSAGE_SCHEMA
from quoteloom.sources.stores import ParquetAppendTable
from quoteloom.sources.topics import KafkaTopic
from quoteloom.streaming.loaders import mirror
from tests.builders import NOON

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)
KAFKA_RECORD = (b"k", b"\xff", "quotes", 2, 5, NOON, [("line_no", b"7")])
TOPIC = KafkaTopic("broker.invalid:9092", "quotes", {"kafka.retries": "9"})


@pytest.fixture
def connector(spark, monkeypatch, tmp_path):
    """Return a helper that registers a fake connector serving the given records.

    The helper returns a function that lists the recorded calls as (options, rows) tuples.
    """

    def register_fake_connector(format_constant, schema, records):
        format_name = f"connector_{uuid4().hex}"

        def record_call(options, rows=()):
            (tmp_path / f"call-{uuid4().hex}").write_bytes(
                pickle.dumps((dict(options), list(rows)))
            )

        class Reader(DataSourceReader):
            def read(self, partition):
                return iter(records)

        class StreamReader(SimpleDataSourceStreamReader):
            def initialOffset(self):
                return {"n": 0}

            def read(self, start):
                return iter(records[start["n"] :]), {"n": len(records)}

        class Writer(DataSourceWriter):
            def __init__(self, options):
                self.options = options

            def write(self, rows):
                record_call(self.options, rows)
                return WriterCommitMessage()

        class FakeDataSource(DataSource):
            @classmethod
            def name(cls):
                return format_name

            def schema(self):
                record_call(self.options)
                return schema

            def reader(self, schema):
                return Reader()

            def simpleStreamReader(self, schema):
                return StreamReader()

            def writer(self, schema, overwrite):
                assert not overwrite
                return Writer(self.options)

        spark.dataSource.register(FakeDataSource)
        monkeypatch.setattr(format_constant, format_name)
        return lambda: [
            pickle.loads(path.read_bytes()) for path in tmp_path.glob("call-*")
        ]

    return register_fake_connector


@pytest.fixture
def kafka_calls(connector):
    return connector(
        "quoteloom.sources.topics.KAFKA_FORMAT", KAFKA_SCHEMA, [KAFKA_RECORD]
    )


def test_batch_read_starts_at_earliest_offset_and_casts_headers(spark, kafka_calls):
    messages_df = TOPIC.read(spark, headers={"line_no": "bigint", "absent": "int"})
    assert messages_df.drop("sent_at").collect() == [
        ("quotes", 2, 5, b"k", b"\xff", 7, None)
    ]
    options, _ = kafka_calls()[0]
    assert (
        options.items()
        >= {
            "subscribe": "quotes",
            "startingoffsets": "earliest",
            "includeheaders": "true",
        }.items()
    )


def test_streaming_mirror_matches_batch_read(spark, kafka_calls, tmp_path):
    mirror_table = ParquetAppendTable(str(tmp_path / "copy"), MESSAGE_SCHEMA)
    mirror(spark, TOPIC, mirror_table, str(tmp_path / "checkpoint")).awaitTermination()
    assert mirror_table.read(spark).collect() == TOPIC.read(spark).collect()
    assert not any("maxoffsetspertrigger" in options for options, _ in kafka_calls())


def test_messages_with_same_key_and_symbol_are_published_in_order_by_one_task(
    spark, kafka_calls
):
    messages_df = spark.range(20).selectExpr(
        "'k' AS msg_key", "'Đ' AS msg_value", "'AAA' AS code", "19 - id AS line_no"
    )
    assert TOPIC.publish(messages_df, order=("code", "line_no")) == 20

    [(options, records)] = [call for call in kafka_calls() if call[1]]
    assert (
        options.items()
        >= {"topic": "quotes", "kafka.acks": "all", "kafka.retries": "9"}.items()
    )
    assert records == [
        (b"k", "Đ".encode(), [("code", b"AAA"), ("line_no", b"%d" % i)])
        for i in range(20)
    ]
