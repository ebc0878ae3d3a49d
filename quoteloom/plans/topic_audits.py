"""Queries that audit the retained topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.audits import topic as audits
from quoteloom.plans import shared_sql as sql
from quoteloom.schema import WIRE_FIELDS
from quoteloom.sources.tables import read_table


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_messages")


def topic_publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's message count, offset range, bytes and the message count of its hottest key."""
    return audits.partition_report(_read_messages(spark, data_dir))


TOPIC_PUBLISH_REPORT_SQL = """
SELECT topic, partition_no, count(*) AS n_messages, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
  count(DISTINCT msg_key) AS n_keys, count(*) - count(msg_key) AS n_keyless, max(with_key) AS top_key_messages,
  coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, count(msg_key) OVER (PARTITION BY topic, partition_no, msg_key) AS with_key FROM quote_messages)
GROUP BY ALL
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the topic. Check these before relying on a replay."""
    return audits.offset_gaps(_read_messages(spark, data_dir))


OFFSET_GAPS_SQL = """
SELECT partition_no, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
  msg_offset - first_missing AS n_missing, lag(sent_at) OVER w AS sent_before, sent_at AS sent_after
FROM quote_messages WINDOW w AS (PARTITION BY partition_no ORDER BY msg_offset) QUALIFY n_missing > 0
"""


def late_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new quotes that a watermark on the trading date would drop, for each candidate delay."""
    return audits.late_quotes(_read_messages(spark, data_dir))


LATE_QUOTE_REPORT_SQL = f"""
WITH {sql.USABLE},
arrivals AS (
  SELECT partition_no, greatest(0, max(ngay) OVER (
    PARTITION BY partition_no ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ngay) AS lateness
  FROM usable QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY msg_offset, partition_no) = 1)
SELECT partition_no, delay_days, count(*) AS n_quotes, count(*) FILTER (lateness > delay_days) AS n_lost,
  max(lateness)::INT AS max_late_days
FROM (SELECT *, unnest([1, 7, 30, 90, 365]) AS delay_days FROM arrivals) GROUP BY ALL
"""


def quotes_split_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes published to multiple partitions, whose versions therefore have no guaranteed order."""
    return audits.split_quotes(_read_messages(spark, data_dir))


QUOTES_SPLIT_ACROSS_PARTITIONS_SQL = f"""
WITH {sql.USABLE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY code, ngay, partition_no ORDER BY msg_offset) AS nth FROM usable)
SELECT code, ngay, count(DISTINCT partition_no) AS n_partitions, count(*) AS n_messages,
  count(DISTINCT ({sql.measures})) FILTER (nth = 1) > 1 AS is_race
FROM numbered GROUP BY code, ngay HAVING n_partitions > 1
"""


def republish_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each symbol's traffic consists of republished quotes."""
    return audits.republish_overhead(_read_messages(spark, data_dir))


REPUBLISH_OVERHEAD_SQL = f"""
WITH {sql.USABLE},
copies AS (
  SELECT *, row_number() OVER w AS nth, first(({sql.measures})) OVER w IS DISTINCT FROM ({sql.measures}) AS differs
  FROM usable WINDOW w AS (PARTITION BY code, ngay ORDER BY msg_offset, partition_no))
SELECT code, count(*) FILTER (nth = 1) AS n_quotes, count(*) FILTER (nth > 1 AND NOT differs) AS n_repeats,
  count(*) FILTER (differs) AS n_conflicts, max(nth) AS max_copies,
  coalesce(sum(octet_length(msg_value)) FILTER (nth > 1), 0)::BIGINT AS resent_bytes
FROM copies GROUP BY code
"""


def compare_loaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that the two loaders handle differently, per send date."""
    return audits.compare_loaders(_read_messages(spark, data_dir))


COMPARE_LOADERS_SQL = f"""
WITH {sql.USABLE}, {sql.VALIDATION_RESULTS},
paired AS (
  SELECT t.*, v.* EXCLUDE (code, ngay, partition_no, msg_offset),
    t.code IS NOT NULL AND t.ngay IS NOT NULL AS in_store, v.ngay IS NOT NULL AS in_warehouse,
    in_store AND in_warehouse AS in_both
  FROM typed t LEFT JOIN valid v USING (partition_no, msg_offset))
SELECT {sql.utc_day("sent_at")} AS sent_on, count(*) FILTER (in_both) AS n_both,
  count(*) FILTER (in_store AND NOT in_warehouse) AS n_store_only,
  count(*) FILTER (in_warehouse AND NOT in_store) AS n_warehouse_only,
  count(*) FILTER (NOT in_store AND NOT in_warehouse) AS n_neither,
  count(*) FILTER (in_both AND thaydoi IS DISTINCT FROM thay_doi_gia) AS n_change_differs,
  count(*) FILTER (in_both AND thay_doi_gia < 0 AND thaydoi = abs(thay_doi_gia)) AS n_sign_lost,
  count(*) FILTER (in_both AND (khoiluongkhoplenh::DOUBLE IS DISTINCT FROM khoi_luong_khop_lenh
    OR klthoathuan::DOUBLE IS DISTINCT FROM kl_thoa_thuan)) AS n_volume_differs
FROM paired GROUP BY sent_on
"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields: flag unknown or misspelt names and count missing, null, empty and numeric values."""
    return audits.field_profile(_read_messages(spark, data_dir))


PAYLOAD_FIELD_PROFILE_SQL = f"""
WITH {sql.PAYLOADS},
entries AS (
  SELECT partition_no, msg_offset, sent_at, unnest(json_keys(payload)) AS field_name, unnest(payload -> '$.*') AS entry,
    generate_subscripts(json_keys(payload), 1) AS nth
  FROM objects),
fields AS (
  SELECT *, coalesce(json_type(entry), 'NULL') AS kind,
    CASE WHEN kind NOT IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN entry ->> '$' END AS text
  FROM entries QUALIFY nth = max(nth) OVER (PARTITION BY partition_no, msg_offset, field_name))
SELECT field_name, field_name IN {WIRE_FIELDS} AS is_wire_field, count(*) AS n_present,
  (SELECT count(payload) FROM objects) - count(*) AS n_missing, count(*) FILTER (kind = 'NULL') AS n_null,
  count(*) FILTER (text = '') AS n_empty, count({sql.number("text")}) AS n_numeric, max(length(text))::INT AS max_chars,
  min(sent_at) AS first_sent_at
FROM fields GROUP BY field_name
"""


def sample_messages_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of each symbol's messages for manual inspection."""
    return audits.sample_per_symbol(_read_messages(spark, data_dir))


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct symbols and quotes, to size the loader's deduplication state."""
    return audits.distinct_quotes(_read_messages(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent symbols and trading dates (heavy hitters) in the topic."""
    return audits.heavy_keys(_read_messages(spark, data_dir))


APPROX_HEAVY_KEYS_SQL = f"""
WITH {sql.USABLE}
SELECT kind, item, count(*) AS estimate, n_total
FROM (
  SELECT unnest(['code', 'date']) AS kind, unnest([code, ngay::VARCHAR]) AS item, count(*) OVER () AS n_total
  FROM usable)
GROUP BY ALL HAVING estimate >= 0.002 * n_total
"""
