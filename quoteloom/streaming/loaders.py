"""Streaming jobs that load quotes into the keyed store, the warehouse, the archive and the history files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quoteloom.folders import with_isolated_append, held, new_temp_path, written_apart
from quoteloom.functions.instants import utc_date
from quoteloom.functions.numbers import sum_columns
from quoteloom.jobs import warehouse as warehouse_jobs
from quoteloom.operators import strict
from quoteloom.operators.history import find_new_rows
from quoteloom.operators.lenient import usable_quotes
from quoteloom.operators.messages import decode_messages
from quoteloom.operators.pages import fetched_rows
from quoteloom.schema import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    MEASURE_COLUMNS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    QUOTE_KEY,
)
from quoteloom.sources.history import CsvHistory
from quoteloom.sources.stores import AppendTable, KeyedTable
from quoteloom.sources.topics import Topic
from quoteloom.streaming.dedup import append_deduplicated, deduplicate_keep_first
from quoteloom.streaming.runner import append_into, for_each_batch, start, upsert_into

TAP_SCHEMA = f"key_text string, value_text string, {POSITION_SCHEMA}"
ARCHIVE_SCHEMA = f"{CLEAN_SCHEMA}, {POSITION_SCHEMA}, n_nulls int, sent_on date"
TRACED_QUOTE_SCHEMA = f"{CLEAN_SCHEMA}, {POSITION_SCHEMA}, sent_at timestamp"


def load_store(
    spark: SparkSession,
    topic: Topic,
    store: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the first usable message for each symbol and date. Later duplicates and corrections are ignored."""
    quotes = deduplicate_keep_first(usable_quotes(topic.stream(spark)), QUOTE_KEY)
    return upsert_into(quotes.select(*CLEAN_COLUMNS), store, checkpoint, every)


def log_first_arrivals(
    spark: SparkSession,
    topic: Topic,
    log: AppendTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first usable message for each symbol and date, with its topic position and send timestamp."""
    quotes = usable_quotes(topic.stream(spark), carry=(*POSITION_COLUMNS, "sent_at"))
    return append_into(
        deduplicate_keep_first(quotes, QUOTE_KEY), log, checkpoint, every
    )


def log_unless_recent(
    spark: SparkSession,
    topic: Topic,
    log: AppendTable,
    checkpoint: str,
    every: str | None = None,
    span: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Like `log_first_arrivals`, but with bounded state: a logged key expires after an event-time TTL of `span`."""
    quotes = usable_quotes(topic.stream(spark), carry=(*POSITION_COLUMNS, "sent_at"))
    return append_deduplicated(quotes, QUOTE_KEY, span, log, checkpoint, every)


def load_warehouse(
    spark: SparkSession,
    topic: Topic,
    warehouse: AppendTable,
    quarantine: AppendTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid messages to the warehouse and invalid messages to the quarantine table."""

    def write_batch(messages: DataFrame, batch_name: str) -> None:
        warehouse_jobs.load(messages, warehouse, quarantine, batch_name)

    return for_each_batch(topic.stream(spark), write_batch, checkpoint, every)


def consume_until_error(
    spark: SparkSession,
    topic: Topic,
    warehouse: AppendTable,
    checkpoint: str | None = None,
    every: str | None = None,
) -> None:
    """Append messages in log order, stopping the stream with a `BadMessageError` at the first invalid message.

    Without a checkpoint, every run reads from the earliest offset. With one, a restart writes no duplicate rows.
    """
    errors = []

    def write_batch(messages: DataFrame, batch_name: str) -> None:
        if bad_message := warehouse_jobs.load_until_error(
            messages, warehouse, batch_name
        ):
            errors.append(warehouse_jobs.BadMessageError(bad_message))
            raise errors[0]

    query = for_each_batch(
        topic.stream(spark),
        write_batch,
        checkpoint or new_temp_path(spark, "listening"),
        every,
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise


def load_both_stores(
    spark: SparkSession,
    topic: Topic,
    store: KeyedTable,
    warehouse: AppendTable,
    quarantine: AppendTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Load the keyed store and the warehouse from a single stream with a single checkpoint.

    A failure between the writes is safe: the batch is retried with the same rows, the upsert is idempotent, and the
    append tables skip batches they have already committed.
    """

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with written_apart(batch_df, col("destination"), 3) as (
            rejected,
            valid,
            first_seen,
        ):
            store.upsert(first_seen.select(*CLEAN_COLUMNS))
            warehouse.append(strict.select_valid_rows(valid), batch_name)
            quarantine.append(strict.select_rejects(rejected), batch_name)

    messages = topic.stream(spark)
    validated = strict.prune_validated(warehouse_jobs.validate_for(warehouse, messages))
    warehouse_df = validated.withColumn(
        "destination", col("reason").isNull().cast("int")
    )
    store_df = deduplicate_keep_first(usable_quotes(messages), QUOTE_KEY).withColumn(
        "destination", lit(2)
    )
    return for_each_batch(
        store_df.unionByName(warehouse_df, allowMissingColumns=True),
        write_batch,
        checkpoint,
        every,
    )


def archive(
    spark: SparkSession,
    topic: Topic,
    archive_dir: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Archive every usable message exactly once as a typed Parquet row, partitioned by UTC send date."""
    quotes = usable_quotes(
        topic.stream(spark),
        carry=(*POSITION_COLUMNS, utc_date("sent_at").alias("sent_on")),
    )
    archive_df = quotes.withColumn(
        "n_nulls",
        sum_columns(col(name).isNull().cast("int") for name in MEASURE_COLUMNS),
    )
    writer = (
        archive_df.writeStream.format("parquet")
        .partitionBy("sent_on")
        .option("path", archive_dir)
    )
    return start(spark, writer, checkpoint, every)


def mirror(
    spark: SparkSession,
    topic: Topic,
    copy: AppendTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Copy every message byte for byte, so that audits can read it beyond the topic's retention period."""
    return for_each_batch(topic.stream(spark), copy.append, checkpoint, every)


def tap(
    spark: SparkSession, topic: Topic, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Write each message's key, value and position as JSON Lines. Every run starts from the earliest offset."""

    def write_batch(messages: DataFrame, _batch_name: str) -> None:
        with_isolated_append(messages.write).json(output_dir, ignoreNullFields=False)

    return for_each_batch(
        decode_messages(topic.stream(spark)),
        write_batch,
        new_temp_path(spark, "tap"),
        every,
    )


def append_to_history(
    attempts: DataFrame, history_dir: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append new dates to the history files from a stream of page requests. Runs must arrive complete and in order.

    Rows are deduplicated against the existing history, so a retried batch appends nothing.
    """
    history = CsvHistory(history_dir)

    def write_batch(batch_df: DataFrame, _batch_name: str) -> None:
        history.finish_rewrite(batch_df.sparkSession)
        with held(fetched_rows(batch_df)) as fetched:
            existing = history.read(batch_df.sparkSession, symbols=fetched)
            with held(existing.select(*QUOTE_KEY, "line_no")) as existing_lines:
                history.append(find_new_rows(existing_lines, fetched))

    return for_each_batch(attempts, write_batch, checkpoint, every)
