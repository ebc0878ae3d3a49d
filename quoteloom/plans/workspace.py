"""Temporary tables, topics and histories that the queries run their jobs against."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteloom.folders import exists, is_local_mode, new_temp_path
from quoteloom.jobs.refresh import write_history_csv
from quoteloom.operators.strict import VALID_ROW_SCHEMA
from quoteloom.schema import CLEAN_SCHEMA, QUOTE_KEY
from quoteloom.sources.quarantine import Quarantine
from quoteloom.sources.stores import ParquetAppendTable, ParquetKeyedTable
from quoteloom.sources.tables import read_table, table_path
from quoteloom.sources.topics import ParquetTopic
from quoteloom.streaming.replay import Replay

JDBC_URL_SETTING = "spark.quoteloom.jdbc.url"


def open_retained_topic(spark: SparkSession, data_dir: str) -> ParquetTopic:
    """Open the message log in `data_dir` as a source topic."""
    path = table_path(data_dir, "quote_messages")
    if not exists(spark, path):
        raise FileNotFoundError(path)
    return ParquetTopic(path)


def create_topic(spark: SparkSession) -> ParquetTopic:
    return ParquetTopic(new_temp_path(spark, "topic"))


def create_keyed_table(
    spark: SparkSession, label: str, schema: str, keys: Sequence[str] = QUOTE_KEY
) -> ParquetKeyedTable:
    return ParquetKeyedTable(new_temp_path(spark, label), schema, keys)


def create_append_table(
    spark: SparkSession, label: str, schema: str
) -> ParquetAppendTable:
    return ParquetAppendTable(new_temp_path(spark, label), schema)


def create_warehouse(spark: SparkSession) -> ParquetAppendTable:
    return create_append_table(spark, "warehouse", VALID_ROW_SCHEMA)


def create_quarantine(spark: SparkSession) -> Quarantine:
    return Quarantine(new_temp_path(spark, "quarantine"))


def copy_store(spark: SparkSession, data_dir: str) -> ParquetKeyedTable:
    """Return a writable copy of the keyed store in `data_dir`."""
    store = create_keyed_table(spark, "store", CLEAN_SCHEMA)
    store.replace(read_table(spark, data_dir, "quote_store"))
    return store


def copy_history_to_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the history in `data_dir` as CSV per symbol and return the output directory."""
    history_dir = new_temp_path(spark, "history")
    write_history_csv(read_table(spark, data_dir, "quote_history"), history_dir)
    return history_dir


def create_topic_replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *arguments: object,
) -> Replay:
    """Create a replay of the message log in `data_dir` through `job(spark, topic, *arguments, checkpoint)`."""
    messages = read_table(spark, data_dir, "quote_messages")
    return Replay(
        messages,
        lambda input_dir, checkpoint: job(
            spark, ParquetTopic(input_dir), *arguments, checkpoint
        ),
    )


def stream_topic(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *arguments: object,
) -> None:
    """Run `job(spark, topic, *arguments, checkpoint)` to completion, reading the message log directly from `data_dir`."""
    job(
        spark,
        open_retained_topic(spark, data_dir),
        *arguments,
        new_temp_path(spark, "checkpoint"),
    ).awaitTermination()


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, falling back to an embedded Derby database in local mode."""
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if not url and not is_local_mode(spark):
        raise ValueError(
            f"Set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    return url or f"jdbc:derby:memory:{spark.sparkContext.applicationId};create=true"
