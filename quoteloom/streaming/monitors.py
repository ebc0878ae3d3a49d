"""Streaming jobs that monitor the quote feed. None uses a watermark, so late messages are always counted."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    octet_length,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from quoteloom.folders import held
from quoteloom.functions.numbers import finite_or_null
from quoteloom.operators.lenient import parse_messages, usable_quotes
from quoteloom.operators.ordering import block_index, with_running_aggregate
from quoteloom.schema import QUOTE_KEY
from quoteloom.sources.stores import KeyedTable, ParquetAppendTable
from quoteloom.sources.topics import Topic
from quoteloom.streaming.journal import Journal, collect_bucket_ids
from quoteloom.streaming.runner import parse_batch_number, for_each_batch, upsert_into

CONFLICT_BUCKETS = 128

TRAFFIC_SCHEMA = "window_start timestamp, partition_no int, n_messages bigint, n_dropped bigint, value_bytes bigint"
SESSION_SCHEMA = "code string, started_at timestamp, ended_at timestamp, n_messages bigint, oldest_day date, newest_day date"
CONFLICT_SCHEMA = "code string, ngay date, n_closes bigint, min_close double, max_close double, n_messages bigint"
PUBLISH_LAG_SCHEMA = "run_id bigint, code string, started_at timestamp, published_at timestamp, lag_ms bigint"

_CLOSES_SCHEMA = "code string, ngay date, close double, count bigint"
_TIMELINE_SCHEMA = "code string, micros bigint, run_id bigint"
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_BLOCK = 10_000_000


def watch_traffic(
    spark: SparkSession,
    topic: Topic,
    metrics: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert message, drop and byte counts per one-hour sliding window, keyed by `window_start` and `partition_no`."""
    size = zeroifnull(octet_length("msg_value")).alias("size")
    messages = parse_messages(
        topic.stream(spark), carry=("partition_no", "sent_at", size), measures=()
    )
    windows = messages.groupBy(
        F.window("sent_at", "1 hour", "15 minutes"), "partition_no"
    ).agg(
        count("*").alias("n_messages"),
        count_if(col("code").isNull() | col("ngay").isNull()).alias("n_dropped"),
        F.sum("size").alias("value_bytes"),
    )
    traffic = windows.withColumn("window_start", col("window.start")).drop("window")
    return upsert_into(traffic, metrics, checkpoint, every)


@dataclass(frozen=True)
class SessionTable:
    """Parquet table of message sessions per symbol. A gap longer than `longest_pause` starts a new session.

    Each batch writes only its own sessions. Overlapping or adjacent sessions from different batches are merged on
    read, for example when a late message bridges two sessions.
    """

    path: str
    longest_pause: timedelta = timedelta(seconds=60)

    def add(self, quotes: DataFrame, batch_name: str) -> None:
        single_message_sessions = quotes.select(
            "code",
            *(col("sent_at").alias(name) for name in ("started_at", "ended_at")),
            lit(1).alias("n_messages"),
            *(col("ngay").alias(name) for name in ("oldest_day", "newest_day")),
        ).dropna()
        # A gap-sized window cannot span two sessions, so pre-aggregate by window to reduce hot keys before the shuffle.
        start = unix_micros("started_at")
        partial_sessions = _aggregate_sessions(
            single_message_sessions, start - pmod(start, self._pause_micros)
        )
        self._table.append(self._join_touching(partial_sessions), batch_name)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._join_touching(self._table.read(spark))

    def _join_touching(self, sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("code").orderBy("started_at")
        max_previous_end = F.max(unix_micros("ended_at")).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = sessions.withColumn(
            "paused", unix_micros("started_at") - max_previous_end > self._pause_micros
        )
        return _aggregate_sessions(
            flagged.withColumn("nth", count_if("paused").over(window)), col("nth")
        )

    @property
    def _pause_micros(self) -> int:
        return self.longest_pause // timedelta(microseconds=1)

    @property
    def _table(self) -> ParquetAppendTable:
        return ParquetAppendTable(self.path, SESSION_SCHEMA)


def _aggregate_sessions(partial_sessions: DataFrame, session_id: Column) -> DataFrame:
    agg_funcs = {
        "started_at": F.min,
        "ended_at": F.max,
        "n_messages": F.sum,
        "oldest_day": F.min,
        "newest_day": F.max,
    }
    grouped = partial_sessions.groupBy("code", session_id.alias("session"))
    return grouped.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    ).drop("session")


def watch_publish_sessions(
    spark: SparkSession,
    topic: Topic,
    sessions: SessionTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each symbol's messages by inactivity gap and store the resulting publish sessions."""
    quotes = usable_quotes(topic.stream(spark), carry=("sent_at",), measures=())
    return for_each_batch(quotes, sessions.add, checkpoint, every)


def watch_conflicts(
    spark: SparkSession,
    topic: Topic,
    conflicts: KeyedTable,
    checkpoint: str,
    every: str | None = None,
    n_shelves: int = CONFLICT_BUCKETS,
) -> StreamingQuery:
    """Upsert the quotes that were published with conflicting closing prices, keyed by `code` and `ngay`.

    State holds one count per quote and closing price rather than a set per quote, which could grow without bound. The
    counts are stored alongside the checkpoint, hash-bucketed by symbol, and each batch re-aggregates only the affected
    quotes from their buckets. `n_shelves`, the number of buckets, must not change for an existing checkpoint.
    """
    journal = Journal(f"{checkpoint}/closes", _CLOSES_SCHEMA)
    bucket = pmod(xxhash64("code"), n_shelves)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with held(batch_df.groupBy(*batch_df.columns).count()) as batch_counts:
            journal.add(batch_counts, bucket, parse_batch_number(batch_name))
            stored_counts = journal.read(
                batch_counts.sparkSession, collect_bucket_ids(batch_counts, bucket)
            )
            close_stats = (
                stored_counts.join(batch_counts, list(QUOTE_KEY), "left_semi")
                .groupBy(*QUOTE_KEY)
                .agg(
                    count_distinct("close").alias("n_closes"),
                    F.min("close").alias("min_close"),
                    F.max("close").alias("max_close"),
                    F.sum("count").alias("n_messages"),
                )
            )
            conflicts.upsert(close_stats.filter(col("n_closes") > 1))

    quotes = usable_quotes(topic.stream(spark), carry=(), measures=("giadongcua",))
    closing_prices = quotes.select(
        *QUOTE_KEY, finite_or_null("giadongcua").alias("close")
    ).dropna()
    return for_each_batch(closing_prices, write_batch, checkpoint, every)


def monitor_publish_lag(
    attempts: DataFrame,
    topic: Topic,
    lag_table: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the lag from each run's first page request to its symbol's next message, keyed by `run_id` and `code`.

    A run is written immediately as unmatched and updated when its message arrives. A stream-stream join would pair
    every run with every message in the following hour. Instead, run starts and messages are appended to one timeline
    stored alongside the checkpoint and partitioned by hour. Each batch recomputes the lags for its symbols in the
    affected hours and the hour before each.
    """
    run_starts = attempts.filter(
        (col("page_index") == 1) & (col("attempt_no") == 1)
    ).select("code", unix_micros("requested_at").alias("micros"), "run_id")
    quotes = usable_quotes(
        topic.stream(attempts.sparkSession), carry=("sent_at",), measures=()
    )
    send_events = quotes.select("code", unix_micros("sent_at").alias("micros"))
    timeline = Journal(f"{checkpoint}/timeline", _TIMELINE_SCHEMA)
    hour_bucket = block_index("micros", _MICROS_PER_HOUR)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with held(batch_df.dropna(subset=["code", "micros"]).distinct()) as events:
            timeline.add(events, hour_bucket, parse_batch_number(batch_name))
            hours_to_update = {
                hour - offset
                for hour in collect_bucket_ids(events, hour_bucket)
                for offset in (0, 1)
            }
            candidate_events = (
                timeline.read(
                    events.sparkSession,
                    hours_to_update | {hour + 1 for hour in hours_to_update},
                )
                .filter(col("run_id").isNull() | hour_bucket.isin(*hours_to_update))
                .join(events.select("code").distinct(), "code", "left_semi")
            )
            with held(candidate_events.drop("batch_no").distinct()) as distinct_events:
                lag_table.upsert(_compute_publish_lags(distinct_events))

    return for_each_batch(
        run_starts.unionByName(send_events, allowMissingColumns=True),
        write_batch,
        checkpoint,
        every,
    )


def _compute_publish_lags(timeline: DataFrame) -> DataFrame:
    """Match each run start to its symbol's next message within an hour, via a running minimum in reverse time order."""
    micros = col("micros")
    next_send = col("next_send")
    is_send = col("run_id").isNull()
    with_next_send = with_running_aggregate(
        timeline,
        "next_send",
        F.min,
        when(is_send, micros),
        keys=["code"],
        order=[micros.desc(), col("run_id").asc_nulls_first()],
        block=-block_index("micros", _MICROS_PER_BLOCK),
    )
    published_micros = when(next_send <= micros + _MICROS_PER_HOUR, next_send)
    return with_next_send.filter(~is_send).select(
        "run_id",
        "code",
        timestamp_micros(micros).alias("started_at"),
        timestamp_micros(published_micros).alias("published_at"),
        floor((published_micros - micros) / 1000).alias("lag_ms"),
    )
