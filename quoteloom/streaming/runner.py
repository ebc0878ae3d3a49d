"""Helpers for starting streaming queries and writing their output to tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quoteloom.folders import held, is_local_mode
from quoteloom.sources.stores import AppendTable, KeyedTable

# Defaults, applied only where the session does not already set a value.
STATE_SETTINGS = {
    # Old dates may arrive at any time, so most state never expires and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MIN_CLUSTER_PARTITIONS = 200
_settings_lock = threading.Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query with a `processingTime` trigger if `interval` is given, or an `availableNow` trigger otherwise."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # The state partition count is fixed per checkpoint, so enforce a minimum on clusters, which may scale out later.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local_mode(spark) else _MIN_CLUSTER_PARTITIONS,
    )
    with _temporary_conf_defaults(
        spark, {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(n_partitions)}
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and a unique batch name that is stable across retries."""
    sc = stream.sparkSession.sparkContext

    def write_named_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        )

    return start(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(write_named_batch),
        checkpoint,
        interval,
    )


def parse_batch_number(batch_name: str) -> int:
    """Extract the zero-based batch number from a batch name."""
    return int(batch_name.rpartition("-")[2])


def upsert_into(
    stream: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Upsert each micro-batch's updated rows into a table."""
    return for_each_batch(
        stream,
        lambda batch_df, _batch_name: table.upsert(batch_df),
        checkpoint,
        interval,
    )


def append_into(
    stream: DataFrame, table: AppendTable, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append each micro-batch to a table exactly once."""

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        with held(batch_df):
            # Force evaluation: state only advances when a batch is computed, and the table skips committed batches.
            batch_df.count()
            table.append(batch_df, batch_name)

    return for_each_batch(stream, append_batch, checkpoint, interval)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    # A query copies the session config on start, so the caller's config can be restored immediately afterwards.
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
