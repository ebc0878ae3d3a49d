"""Jobs that publish quote histories to a topic. Each logs and returns the number of messages sent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.jobs.refresh import parse_and_report, refresh_history
from quoteloom.operators import csv_files
from quoteloom.operators.lenient import usable_quotes
from quoteloom.operators.messages import history_to_messages, unsent_rows
from quoteloom.operators.ordering import keep_last
from quoteloom.operators.pages import PAGE_LIMIT
from quoteloom.schema import LOG_ORDER, POSITION_COLUMNS, QUOTE_KEY
from quoteloom.sources.history import open_history
from quoteloom.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_history(
    spark: SparkSession,
    history_dir: str,
    topic: Topic,
    key_column: str = "ngay",
    keep_extras: bool = False,
) -> int:
    """Publish the full stored history, including rows already sent. Row order is preserved per symbol and key."""
    messages = history_to_messages(
        open_history(history_dir, keep_extras).read(spark), key_column
    )
    return _log_sent_count(topic.publish(messages, order=("code", "line_no")))


def publish_files(files: DataFrame, topic: Topic, report_dir: str) -> int:
    """Publish all valid records from ad hoc CSV files, parsing each file with its own header.

    A malformed file does not affect the others, and is reported in the new directory `report_dir`.
    """
    parsed = parse_and_report(files, report_dir)
    return _log_sent_count(
        topic.publish(csv_files.records_to_messages(csv_files.explode_records(parsed)))
    )


def publish_unsent(
    history: DataFrame, sent_topic: Topic, target: Topic, key_column: str = "ngay"
) -> int:
    """Publish the history rows missing from `sent_topic`. If `target` is the same topic, a rerun sends nothing."""
    unsent = unsent_rows(history, sent_topic.read(history.sparkSession))
    return _log_sent_count(target.publish(history_to_messages(unsent, key_column)))


def refresh_and_publish(
    attempts: DataFrame,
    history_dir: str,
    topic: Topic,
    page_limit: int = PAGE_LIMIT,
    keep_extras: bool = False,
) -> int:
    """Run the scheduled job: refresh the histories and, only if that succeeds, publish them from storage."""
    refresh_history(
        attempts, history_dir, page_limit=page_limit, keep_extras=keep_extras
    )
    return publish_history(
        attempts.sparkSession, history_dir, topic, keep_extras=keep_extras
    )


def rekey_by_symbol(spark: SparkSession, source: Topic, target: Topic) -> int:
    """Copy each quote's latest valid message to a topic keyed by symbol, in date order within each symbol."""
    valid_quotes = usable_quotes(
        source.read(spark), carry=(*POSITION_COLUMNS, "msg_value"), measures=()
    )
    messages = keep_last(valid_quotes, QUOTE_KEY, LOG_ORDER).select(
        col("code").alias("msg_key"),
        "msg_value",
        "ngay",
        col("partition_no").alias("source_partition"),
        col("msg_offset").alias("source_offset"),
    )
    return _log_sent_count(target.publish(messages, order=("msg_key", "ngay")))


def _log_sent_count(n_sent: int) -> int:
    log.info("Sent %d messages", n_sent)
    return n_sent
