"""Streaming deduplication by key, with either unbounded state or a TTL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    current_timestamp,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quoteloom.folders import create_marker, held, glob_names, temporary_folder
from quoteloom.operators.joins import left_join_skewed
from quoteloom.operators.ordering import keep_first
from quoteloom.schema import LOG_ORDER
from quoteloom.sources.stores import AppendTable
from quoteloom.streaming.journal import Journal
from quoteloom.streaming.runner import parse_batch_number, for_each_batch

_MICROS_PER_DAY = 86_400_000_000
_MIN_TIMESTAMP_MICROS = -(1 << 62)


def deduplicate_keep_first(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Emit the first row for each key, in the micro-batch where the key first appears. Requires update output mode.

    `dropDuplicates` would keep an arbitrary row from that batch and send all duplicates of a hot key to one task. An
    aggregation selects the row by `order_by` and combines duplicates before the shuffle. There is no watermark: an
    unseen key is emitted regardless of its date, and its state never expires.
    """
    # The current timestamp is constant within a batch and is restored when the batch is retried.
    timestamped = stream.withColumn("batch_time", current_timestamp())
    key_state = timestamped.groupBy(*keys).agg(
        min_by(struct(*stream.columns), struct(*order_by)).alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    return key_state.filter("is_new").select("first.*")


@dataclass(frozen=True)
class TtlKeyStore:
    """State store of emitted keys and their event times (`seen`, in microseconds), partitioned by day.

    Each batch records a non-decreasing expiry horizon. Keys seen at or before the horizon are expired.
    """

    checkpoint: str
    key_schema: str

    def horizon(self, spark: SparkSession, batch_no: int) -> int:
        """Return the expiry horizon after the given batch."""
        return max(
            map(int, glob_names(spark, f"{self.checkpoint}/horizons/{batch_no}/*")),
            default=_MIN_TIMESTAMP_MICROS,
        )

    def read(self, spark: SparkSession, batch_no: int) -> DataFrame:
        """Return the unexpired keys after the given batch, pruning partitions older than the horizon."""
        horizon = self.horizon(spark, batch_no)
        days = (
            day
            for day in self._journal.shelves(spark)
            if day >= horizon // _MICROS_PER_DAY
        )
        is_active = (col("seen") > horizon) & (col("batch_no") <= batch_no)
        return self._journal.read(spark, days).filter(is_active).drop("batch_no")

    def add(self, seen_keys: DataFrame, batch_no: int, horizon: int) -> None:
        seen_micros = col("seen")
        day = call_function(
            "div",
            seen_micros - pmod(seen_micros, _MICROS_PER_DAY),
            lit(_MICROS_PER_DAY),
        )
        self._journal.add(seen_keys.filter(seen_micros > horizon), day, batch_no)
        if horizon != self.horizon(seen_keys.sparkSession, batch_no):
            create_marker(
                seen_keys.sparkSession,
                f"{self.checkpoint}/horizons/{batch_no}/{horizon}",
            )

    def expired_folders(self, spark: SparkSession, batch_no: int) -> list[str]:
        """Return the expired partition directories, which the caller can delete once this batch is committed."""
        first_day = self.horizon(spark, batch_no) // _MICROS_PER_DAY
        return self._journal.folders(
            day for day in self._journal.shelves(spark) if day < first_day
        )

    @property
    def _journal(self) -> Journal:
        return Journal(f"{self.checkpoint}/memory", f"{self.key_schema}, seen bigint")


def append_deduplicated(
    stream: DataFrame,
    keys: Sequence[str],
    ttl: timedelta,
    table: AppendTable,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Append each message unless its key was emitted less than `ttl` earlier in event time (`sent_at`).

    A watermark would retain keys for twice the TTL and silently drop late messages. Here a key can be emitted again
    exactly `ttl` after it was last emitted. Its state is evicted after the batch in which the stream's maximum event
    time reaches that point, with future timestamps capped at the current time. A late message is emitted unless its
    key is still in state, and never delays eviction.
    """
    sent_micros = unix_micros("sent_at")
    seen_micros = col("seen")
    ttl_micros = ttl // timedelta(microseconds=1)
    state_columns = [*keys, sent_micros.alias("seen")]
    key_store = TtlKeyStore(checkpoint, stream.select(*keys).schema.toDDL())

    def drop_recent_duplicates(messages: DataFrame, seen_keys: DataFrame) -> DataFrame:
        last_seen = seen_keys.groupBy(*keys).agg(F.max(seen_micros).alias("seen"))
        eligible = left_join_skewed(messages, last_seen, keys).filter(
            seen_micros.isNull() | (sent_micros >= seen_micros + ttl_micros)
        )
        return keep_first(eligible, keys, ["sent_at", *LOG_ORDER]).select(
            messages.columns
        )

    def write_batch(messages: DataFrame, batch_name: str) -> None:
        spark = messages.sparkSession
        batch_no = parse_batch_number(batch_name)
        active_keys = key_store.read(spark, batch_no - 1)
        horizon = key_store.horizon(spark, batch_no - 1)
        with held(messages), temporary_folder(spark, "passed") as temp_dir:
            max_event_time = F.max(
                when(
                    sent_micros.isNotNull(),
                    least(sent_micros, unix_micros(current_timestamp())),
                )
            )
            start, horizon = messages.agg(
                F.min(sent_micros), greatest(max_event_time - ttl_micros, lit(horizon))
            ).first()
            deduplicated = messages.limit(0)
            # A key is emitted at most once per TTL, so longer batches (e.g. backfills) are processed window by window.
            while start is not None:
                end, path = start + ttl_micros, f"{temp_dir}/{start}"
                window_messages = messages.filter(sent_micros.between(start, end - 1))
                drop_recent_duplicates(
                    window_messages,
                    active_keys.union(deduplicated.select(*state_columns)),
                ).write.parquet(path)
                deduplicated = deduplicated.union(
                    spark.read.schema(messages.schema).parquet(path)
                )
                start = (
                    messages.filter(sent_micros >= end)
                    .agg(F.min(sent_micros))
                    .first()[0]
                )
            table.append(deduplicated, batch_name)
            key_store.add(deduplicated.select(*state_columns), batch_no, horizon)

    return for_each_batch(stream, write_batch, checkpoint, interval)
