"""Queries that publish to a new topic and read its messages back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    explode_outer,
    json_object_keys,
    map_filter,
    row_number,
    size,
)

from quoteloom.folders import new_temp_path
from quoteloom.functions.json_text import parse_map
from quoteloom.jobs import publish
from quoteloom.operators.messages import (
    evaluate_once,
    history_to_messages,
    key_text,
    payload_cells,
    value_text,
    with_payload,
)
from quoteloom.plans import shared_sql as sql
from quoteloom.plans import workspace
from quoteloom.plans.histories import HISTORY_THROUGH_CSV_SQL, REFRESH_HISTORY_SQL
from quoteloom.schema import CELL_FIELDS, CELL_COLUMNS, WIRE_FIELDS
from quoteloom.sources.tables import read_table
from quoteloom.sources.topics import Topic

_ENCODED_ROW = f"""json_object({sql.expand_template("'@', coalesce(@, '')", WIRE_FIELDS)})::VARCHAR"""
_PUBLISHED_ROW = f"""code, line_no, coalesce(ngay, '') AS msg_key, {_ENCODED_ROW} AS msg_value,
  {sql.expand_template("coalesce(@, '') AS @", CELL_COLUMNS)}"""


def _read_published_rows(spark: SparkSession, topic: Topic) -> DataFrame:
    return with_payload(
        topic.read(spark, headers={"line_no": "bigint"}), mostly_flat=True
    ).select(
        "payload.code",
        "line_no",
        key_text().alias("msg_key"),
        value_text().alias("msg_value"),
        *payload_cells(CELL_FIELDS),
    )


def history_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's message key, which is its raw date string."""
    return history_to_messages(read_table(spark, data_dir, "quote_history")).drop(
        "msg_value"
    )


HISTORY_MESSAGE_KEYS_SQL = (
    "SELECT code, line_no, coalesce(ngay, '') AS msg_key FROM quote_history"
)


def history_message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's message value, which is a JSON object of strings."""
    return history_to_messages(read_table(spark, data_dir, "quote_history")).drop(
        "msg_key"
    )


HISTORY_MESSAGE_VALUES_SQL = (
    f"SELECT code, line_no, {_ENCODED_ROW} AS msg_value FROM quote_history"
)


def publish_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history table directly to a topic, with no ordering guarantee."""
    topic = workspace.create_topic(spark)
    topic.publish(history_to_messages(read_table(spark, data_dir, "quote_history")))
    return _read_published_rows(spark, topic)


PUBLISH_HISTORY_TABLE_SQL = f"SELECT {_PUBLISHED_ROW} FROM quote_history"


def publish_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV histories in full, preserving row order within each symbol."""
    topic = workspace.create_topic(spark)
    publish.publish_history(
        spark, workspace.copy_history_to_csv(spark, data_dir), topic
    )
    return _read_published_rows(spark, topic)


PUBLISH_STORED_HISTORY_SQL = f"SELECT {_PUBLISHED_ROW} FROM ({HISTORY_THROUGH_CSV_SQL})"


def refresh_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job: refresh the CSV histories from logged fetch attempts, then publish them in full."""
    history_dir = workspace.copy_history_to_csv(spark, data_dir)
    topic = workspace.create_topic(spark)
    publish.refresh_and_publish(
        read_table(spark, data_dir, "fetch_attempts"), history_dir, topic
    )
    return _read_published_rows(spark, topic)


REFRESH_AND_PUBLISH_SQL = f"SELECT {_PUBLISHED_ROW} FROM ({REFRESH_HISTORY_SQL})"


def carry_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job, preserving new fields from the endpoint. Return one row per message and extra field."""
    history_dir = workspace.copy_history_to_csv(spark, data_dir)
    topic = workspace.create_topic(spark)
    publish.refresh_and_publish(
        read_table(spark, data_dir, "fetch_attempts"),
        history_dir,
        topic,
        keep_extras=True,
    )
    messages = evaluate_once(
        topic.read(spark, headers={"line_no": "bigint"}),
        "fields",
        parse_map(value_text()),
    )
    extra_fields = map_filter("fields", lambda name, _: ~name.isin(*WIRE_FIELDS))
    return messages.select(
        col("fields")["code"].alias("code"),
        "line_no",
        key_text().alias("msg_key"),
        value_text().alias("msg_value"),
        size("fields").alias("n_fields"),
        explode_outer(extra_fields).alias("extra_name", "extra_text"),
    )


def publish_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid record in the raw history files as a JSON object with its source file's columns."""
    topic = workspace.create_topic(spark)
    publish.publish_files(
        read_table(spark, data_dir, "history_files"),
        topic,
        new_temp_path(spark, "report"),
    )
    return with_payload(
        topic.read(spark, headers={"file_id": "bigint", "record_no": "bigint"})
    ).select(
        "file_id",
        "record_no",
        key_text().alias("msg_key"),
        value_text().alias("msg_value"),
        size(json_object_keys(value_text())).alias("n_fields"),
        *payload_cells(),
    )


PUBLISH_HISTORY_SQL = f"""
WITH {sql.RECORDS},
named AS (SELECT *, list_filter(header, lambda name, nth: list_position(header, name) = nth) AS names FROM records)
SELECT file_id, record_no, {sql.record_cell("'Ngay'")} AS msg_key,
  to_json(map(names, list_transform(names, lambda name: {sql.record_cell("name")})))::VARCHAR AS msg_value,
  len(names)::INT AS n_fields,
  {", ".join(f"{sql.record_cell(repr(field))} AS {field.lower()}" for field in WIRE_FIELDS)}
FROM named
"""


def publish_unsent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the history rows that are missing from the retained topic."""
    retained_topic = workspace.open_retained_topic(spark, data_dir)
    topic = workspace.create_topic(spark)
    publish.publish_unsent(
        read_table(spark, data_dir, "quote_history"), retained_topic, topic
    )
    return _read_published_rows(spark, topic)


PUBLISH_UNSENT_ROWS_SQL = f"""
WITH {sql.PAYLOADS},
unsent AS (
  FROM quote_history h WHERE NOT EXISTS (FROM payloads p WHERE p.code = h.code AND p.ngay = coalesce(h.ngay, ''))
  QUALIFY row_number() OVER (PARTITION BY code, coalesce(ngay, '') ORDER BY line_no) = 1)
SELECT {_PUBLISHED_ROW} FROM unsent
"""


def rekey_topic_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the retained topic by symbol and deduplicate quotes. `seq_no` is derived from the new topic's offsets."""
    topic = workspace.create_topic(spark)
    publish.rekey_by_symbol(
        spark, workspace.open_retained_topic(spark, data_dir), topic
    )
    messages = topic.read(
        spark,
        headers={"ngay": "date", "source_partition": "int", "source_offset": "bigint"},
    )
    seq_no = row_number().over(Window.partitionBy("msg_key").orderBy("msg_offset"))
    return messages.withColumn("seq_no", seq_no.cast("bigint")).select(
        key_text().alias("msg_key"),
        "ngay",
        "seq_no",
        col("partition_no").alias("new_partition"),
        "source_partition",
        "source_offset",
        value_text().alias("value_text"),
    )
