"""Queries that run a streaming job over the retained topic and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.audits.stores import rows_per_symbol
from quoteloom.folders import new_temp_path
from quoteloom.plans import shared_sql as sql
from quoteloom.plans import workspace
from quoteloom.plans.payloads import REPLAYED_MESSAGES_SQL
from quoteloom.plans.store import FIRST_SEEN_QUOTES_SQL
from quoteloom.plans.warehouse import LOAD_WAREHOUSE_SQL
from quoteloom.schema import (
    CLEAN_SCHEMA,
    MEASURE_COLUMNS,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
)
from quoteloom.sources.tables import read_table, stream_table
from quoteloom.streaming import boards, loaders, monitors


def mirror_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the topic byte for byte by subscribing from the earliest offset."""
    mirror = workspace.create_append_table(spark, "mirror", MESSAGE_SCHEMA)
    workspace.stream_topic(spark, data_dir, loaders.mirror, mirror)
    return mirror.read(spark)


MIRROR_TOPIC_SQL = "SELECT topic, partition_no, msg_offset, sent_at, msg_key, msg_value FROM quote_messages"


def tap_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump each message's key, value, partition and offset as readable text."""
    output_dir = new_temp_path(spark, "tap")
    loaders.tap(
        spark, workspace.open_retained_topic(spark, data_dir), output_dir
    ).awaitTermination()
    return spark.read.schema(loaders.TAP_SCHEMA).json(output_dir)


TAP_MESSAGES_SQL = REPLAYED_MESSAGES_SQL


def stream_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first occurrence of each quote. The sink has no key, so deduplication relies on streaming state."""
    arrivals = workspace.create_append_table(
        spark, "arrivals", loaders.TRACED_QUOTE_SCHEMA
    )
    workspace.stream_topic(spark, data_dir, loaders.log_first_arrivals, arrivals)
    return arrivals.read(spark)


STREAM_FIRST_ARRIVALS_SQL = FIRST_SEEN_QUOTES_SQL


def stream_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes with state that expires after seven days of event time (`sent_at`)."""
    arrivals = workspace.create_append_table(
        spark, "arrivals", loaders.TRACED_QUOTE_SCHEMA
    )
    workspace.stream_topic(spark, data_dir, loaders.log_unless_recent, arrivals)
    return arrivals.read(spark)


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty warehouse, loading each valid message once."""
    warehouse = workspace.create_warehouse(spark)
    workspace.stream_topic(
        spark,
        data_dir,
        loaders.load_warehouse,
        warehouse,
        workspace.create_quarantine(spark),
    )
    return warehouse.read(spark)


STREAM_LOAD_WAREHOUSE_SQL = LOAD_WAREHOUSE_SQL


def stream_load_both_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed store and the warehouse from one stream and return their row counts per symbol."""
    store = workspace.create_keyed_table(spark, "store", CLEAN_SCHEMA)
    warehouse = workspace.create_warehouse(spark)
    workspace.stream_topic(
        spark,
        data_dir,
        loaders.load_both_stores,
        store,
        warehouse,
        workspace.create_quarantine(spark),
    )
    return rows_per_symbol(store.read(spark), warehouse.read(spark))


STREAM_LOAD_BOTH_STORES_SQL = f"""
WITH {sql.USABLE}, {sql.VALIDATION_RESULTS},
s AS (SELECT code, count(*) AS n, max(ngay) AS last_day FROM first_seen GROUP BY code),
w AS (SELECT code, count(*) AS n, count(DISTINCT ngay) AS n_days, max(ngay) AS last_day FROM valid GROUP BY code)
SELECT code, coalesce(s.n, 0) AS store_rows, coalesce(w.n, 0) AS warehouse_rows, coalesce(n_days, 0) AS warehouse_days,
  s.last_day AS store_last_day, w.last_day AS warehouse_last_day
FROM s FULL JOIN w USING (code)
"""


def stream_archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each usable message as a typed row, partitioned by send date."""
    archive_dir = new_temp_path(spark, "archive")
    workspace.stream_topic(spark, data_dir, loaders.archive, archive_dir)
    archived = spark.read.schema(loaders.ARCHIVE_SCHEMA).parquet(archive_dir)
    return archived.select(
        "ngay", *MEASURE_COLUMNS, "code", *POSITION_COLUMNS, "sent_on", "n_nulls"
    )


STREAM_ARCHIVE_MESSAGES_SQL = f"""
WITH {sql.USABLE}
SELECT {sql.clean_columns}, partition_no, msg_offset, {sql.utc_day("sent_at")} AS sent_on,
  {sql.expand_template("(@ IS NULL)::INT", MEASURE_COLUMNS, " + ")} AS n_nulls
FROM usable
"""


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest quote for each symbol."""
    latest_quotes = workspace.create_keyed_table(
        spark, "board", boards.LATEST_QUOTE_SCHEMA, ["code"]
    )
    workspace.stream_topic(spark, data_dir, boards.keep_latest_quotes, latest_quotes)
    return latest_quotes.read(spark)


STREAM_LATEST_QUOTE_SQL = f"""
WITH {sql.USABLE}
SELECT {sql.clean_columns}, partition_no, msg_offset, count(*) OVER (PARTITION BY code) AS n_messages FROM usable
QUALIFY row_number() OVER (PARTITION BY code ORDER BY ngay DESC, msg_offset DESC, partition_no DESC) = 1
"""


def stream_weekly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the deduplicated quote stream into weekly candles."""
    candles = workspace.create_keyed_table(
        spark, "candles", boards.WEEKLY_CANDLE_SCHEMA, ["code", "week_start"]
    )
    workspace.stream_topic(spark, data_dir, boards.keep_weekly_candles, candles)
    return candles.read(spark)


STREAM_WEEKLY_CANDLES_SQL = f"""
WITH {sql.USABLE}
SELECT code, date_trunc('week', ngay)::DATE AS week_start, {sql.candle_aggregates} FROM first_seen GROUP BY ALL
"""


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per symbol, date and direction for moves near or past the daily price limit."""
    alerts = workspace.create_append_table(spark, "alerts", boards.LIMIT_ALERT_SCHEMA)
    listings = read_table(spark, data_dir, "listings")
    workspace.stream_topic(
        spark, data_dir, boards.alert_on_limit_moves, listings, alerts
    )
    return alerts.read(spark)


STREAM_LIMIT_ALERTS_SQL = f"""
WITH {sql.VALID}
SELECT code, ngay, if(thay_doi_phan_tram > 0, 'up', 'down') AS direction, thay_doi_phan_tram AS change_pct, band_pct,
  partition_no, msg_offset
FROM valid JOIN listings USING (code)
WHERE isfinite(band_pct) AND isfinite(change_pct) AND change_pct <> 0 AND abs(change_pct) >= band_pct - 0.5
QUALIFY row_number() OVER (PARTITION BY code, ngay, direction ORDER BY msg_offset, partition_no) = 1
"""


def stream_ingest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and dropped messages per partition over one-hour sliding windows on `sent_at`."""
    metrics = workspace.create_keyed_table(
        spark, "traffic", monitors.TRAFFIC_SCHEMA, ["window_start", "partition_no"]
    )
    workspace.stream_topic(spark, data_dir, monitors.watch_traffic, metrics)
    return metrics.read(spark)


STREAM_INGEST_WINDOWS_SQL = f"""
WITH {sql.USABLE}
SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) - INTERVAL (back) MINUTE AS window_start, partition_no,
  count(*) AS n_messages, count(*) FILTER (code IS NULL OR ngay IS NULL) AS n_dropped,
  coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM typed) GROUP BY ALL
"""


def stream_publish_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's messages into publish sessions separated by inactivity gaps."""
    sessions = monitors.SessionTable(new_temp_path(spark, "sessions"))
    workspace.stream_topic(spark, data_dir, monitors.watch_publish_sessions, sessions)
    return sessions.read(spark)


STREAM_PUBLISH_SESSIONS_SQL = f"""
WITH {sql.USABLE},
paused AS (
  SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY code ORDER BY sent_at) AS pause FROM usable),
numbered AS (
  SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY code ORDER BY sent_at) AS session_no FROM paused)
SELECT code, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_messages,
  min(ngay) AS oldest_day, max(ngay) AS newest_day
FROM numbered GROUP BY code, session_no
"""


def stream_conflict_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect quotes resent with a different closing price, which the loader's deduplication hides."""
    conflicts = workspace.create_keyed_table(
        spark, "conflicts", monitors.CONFLICT_SCHEMA
    )
    workspace.stream_topic(spark, data_dir, monitors.watch_conflicts, conflicts)
    return conflicts.read(spark)


STREAM_CONFLICT_ALERTS_SQL = f"""
WITH {sql.USABLE}
SELECT code, ngay, count(DISTINCT giadongcua) AS n_closes, min(giadongcua) AS min_close, max(giadongcua) AS max_close,
  count(*) AS n_messages
FROM usable WHERE isfinite(giadongcua) GROUP BY ALL HAVING n_closes > 1
"""


def stream_fetch_to_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from each refresh run to its symbol's next message; null for runs with no matching message."""
    lags = workspace.create_keyed_table(
        spark, "lags", monitors.PUBLISH_LAG_SCHEMA, ["run_id", "code"]
    )
    attempts = stream_table(spark, data_dir, "fetch_attempts")
    checkpoint = new_temp_path(spark, "checkpoint")
    monitors.monitor_publish_lag(
        attempts, workspace.open_retained_topic(spark, data_dir), lags, checkpoint
    ).awaitTermination()
    return lags.read(spark)


STREAM_FETCH_TO_PUBLISH_LAG_SQL = f"""
WITH {sql.USABLE}
SELECT run_id, r.code, requested_at AS started_at, min(sent_at) AS published_at,
  (epoch_us(published_at) - epoch_us(requested_at)) // 1000 AS lag_ms
FROM fetch_attempts r LEFT JOIN usable m
  ON m.code = r.code AND sent_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
WHERE page_index = 1 AND attempt_no = 1 GROUP BY run_id, r.code, requested_at
"""
