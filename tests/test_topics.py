from __future__ import annotations

import pytest
from pyspark.sql.functions import raise_error

from quoteloom.audits.topic import offset_gaps
from quoteloom.jobs import publish
from quoteloom.jobs.refresh import write_history_csv
from quoteloom.plans import shared_sql as sql
from quoteloom.plans.publishing import rekey_topic_by_symbol
from quoteloom.sources.topics import ParquetTopic
from tests.builders import (
    attempt,
    collect_column,
    frame,
    make_history_row,
    make_page_body,
    make_wire_quote,
)
from tests.compare import assert_matches_sql


def test_each_publish_resends_full_history_in_line_order(spark, tmp_path):
    write_history_csv(
        frame(
            spark,
            "quote_history",
            [make_history_row(line_no) for line_no in range(1, 41)],
        ),
        str(tmp_path / "csv"),
    )
    topic = ParquetTopic(str(tmp_path / "topic"))
    assert [
        publish.publish_history(spark, str(tmp_path / "csv"), topic) for _ in range(2)
    ] == [40, 40]

    messages = topic.read(spark, headers={"line_no": "bigint"})
    assert collect_column(messages, "line_no", "msg_offset") == 2 * list(range(1, 41))
    assert messages.select("msg_key", "partition_no").distinct().count() == 1
    assert messages.select("msg_offset").distinct().count() == 80


def test_offsets_have_no_gaps_within_or_between_publishes(spark, tmp_path):
    topic = ParquetTopic(str(tmp_path / "topic"))
    messages = spark.range(0, 500, 1, 5).selectExpr(
        "string(id % 30) AS msg_key", "'v' AS msg_value", "id"
    )
    assert [topic.publish(messages, order_by) for order_by in ((), ("id",))] == [
        500,
        500,
    ]
    assert offset_gaps(topic.read(spark)).collect() == []
    assert (
        topic.read(spark).select("partition_no", "msg_offset").distinct().count()
        == 1000
    )


def test_failed_refresh_publishes_nothing_and_retry_recovers(spark, tmp_path):
    history_dir = str(tmp_path / "csv")
    topic = ParquetTopic(str(tmp_path / "topic"))
    write_history_csv(frame(spark, "quote_history", [make_history_row(1)]), history_dir)
    attempts = frame(
        spark,
        "fetch_attempts",
        [attempt(1, make_page_body([make_wire_quote(day="03/01/2024")]))],
    )
    with pytest.raises(Exception, match="lost"):
        publish.refresh_and_publish(
            attempts.withColumn("body", raise_error("lost")), history_dir, topic
        )
    assert topic.read(spark).count() == 0
    assert [
        publish.refresh_and_publish(attempts, history_dir, topic) for _ in range(2)
    ] == [2, 2]


def test_publish_unsent_is_idempotent(spark, tmp_path):
    topic = ParquetTopic(str(tmp_path / "topic"))
    history = frame(
        spark,
        "quote_history",
        [make_history_row(1), make_history_row(2), make_history_row(3, day=None)],
    )
    assert [publish.publish_unsent(history, topic, topic) for _ in range(2)] == [2, 0]


def test_rekey_assigns_each_symbol_to_one_partition_in_date_order(spark, data_dir):
    rekeyed_df = rekey_topic_by_symbol(spark, data_dir)
    reference_sql = f"""
        WITH {sql.USABLE}
        SELECT code AS msg_key, ngay, dense_rank() OVER (PARTITION BY code ORDER BY ngay) AS seq_no,
          partition_no AS source_partition, msg_offset AS source_offset, value_text
        FROM usable QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY msg_offset DESC, partition_no DESC) = 1
    """
    assert_matches_sql(rekeyed_df.drop("new_partition"), reference_sql, data_dir)
    key_partitions = rekeyed_df.select("msg_key", "new_partition").distinct().collect()
    assert len(key_partitions) == len(dict(key_partitions))
    assert set(dict(key_partitions).values()) == {0, 1, 2}
