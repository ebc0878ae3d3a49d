"""Queries that load, rebuild and repair the keyed store of clean quotes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from quoteloom.analytics.indicators import signed_changes
from quoteloom.jobs import store as jobs
from quoteloom.operators import lenient
from quoteloom.operators.messages import value_text
from quoteloom.operators.versions import version_history
from quoteloom.plans import shared_sql as sql
from quoteloom.plans import workspace
from quoteloom.schema import (
    CLEAN_SCHEMA,
    MEASURE_COLUMNS,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
)
from quoteloom.sources.tables import read_table
from quoteloom.streaming.loaders import TRACED_QUOTE_SCHEMA, load_store

RESTART_AT = datetime(2024, 12, 16, tzinfo=timezone.utc)


def load_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty store, keeping the first version of each quote."""
    store = workspace.create_keyed_table(spark, "store", CLEAN_SCHEMA)
    workspace.stream_topic(spark, data_dir, load_store, store)
    return store.read(spark)


LOAD_CLEAN_STREAM_SQL = f"WITH {sql.USABLE} SELECT {sql.clean_columns} FROM first_seen"


def resume_clean_stream(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Load the store with a restart at send time `restart_at`, tagging each row with the run that wrote it."""
    store = workspace.create_keyed_table(spark, "store", CLEAN_SCHEMA)
    replay = workspace.create_topic_replay(spark, data_dir, load_store, store)
    replay.run(col("sent_at") < restart_at)
    baseline_write_no = store.last_write_no(spark)
    replay.run(col("sent_at") >= restart_at)
    run_no = when(col("outcome") == "kept", 1).otherwise(2)
    return (
        store.read_outcomes(spark, baseline_write_no)
        .withColumn("run_no", run_no)
        .drop("outcome")
    )


RESUME_CLEAN_STREAM_SQL = f"""
WITH {sql.USABLE}
SELECT {sql.clean_columns}, if(sent_at < TIMESTAMPTZ '{RESTART_AT}', 1, 2) AS run_no FROM usable
QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY run_no, msg_offset, partition_no) = 1
"""


def quotes_accepted_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes accepted after the restart that predate their symbol's latest quote from the first run."""
    first_run_max_date = F.max(when(col("run_no") == 1, col("ngay"))).over(
        Window.partitionBy("code")
    )
    quotes = resume_clean_stream(spark, data_dir).withColumn(
        "days_late", datediff(first_run_max_date, "ngay")
    )
    return quotes.filter((col("run_no") == 2) & (col("days_late") > 0)).drop("run_no")


QUOTES_ACCEPTED_LATE_SQL = f"""
SELECT * EXCLUDE (run_no), (max(ngay) FILTER (run_no = 1) OVER (PARTITION BY code) - ngay)::INT AS days_late
FROM ({RESUME_CLEAN_STREAM_SQL}) QUALIFY run_no = 2 AND days_late > 0
"""


def upsert_quote_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the store from a new checkpoint, returning each row with its upsert outcome."""
    store = workspace.copy_store(spark, data_dir)
    baseline_write_no = store.last_write_no(spark)
    workspace.stream_topic(spark, data_dir, load_store, store)
    return store.read_outcomes(spark, baseline_write_no)


UPSERT_QUOTE_STORE_SQL = f"""
WITH {sql.USABLE}
SELECT {sql.clean_columns}, 'kept' AS outcome FROM quote_store ANTI JOIN first_seen USING (code, ngay)
UNION ALL SELECT {sql.clean_columns}, 'replaced' FROM first_seen SEMI JOIN quote_store USING (code, ngay)
UNION ALL SELECT {sql.clean_columns}, 'inserted' FROM first_seen ANTI JOIN quote_store USING (code, ngay)
"""


def first_seen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean quotes from the topic in one batch, including source message metadata."""
    store = workspace.create_keyed_table(spark, "store", TRACED_QUOTE_SCHEMA)
    jobs.rebuild(spark, workspace.open_retained_topic(spark, data_dir), store)
    return store.read(spark)


FIRST_SEEN_QUOTES_SQL = f"""
WITH {sql.USABLE} SELECT {sql.clean_columns}, partition_no, msg_offset, sent_at FROM first_seen
"""


def apply_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each clean quote, flagged if it differs from the first version."""
    store = workspace.create_keyed_table(
        spark, "corrected", f"{CLEAN_SCHEMA}, n_messages bigint, corrected boolean"
    )
    jobs.apply_corrections(spark, workspace.open_retained_topic(spark, data_dir), store)
    return store.read(spark)


APPLY_LATEST_CORRECTIONS_SQL = f"""
WITH {sql.USABLE}
SELECT {sql.clean_columns}, count(*) OVER w AS n_messages,
  first(({sql.measures})) OVER w IS DISTINCT FROM ({sql.measures}) AS corrected
FROM usable WINDOW w AS (PARTITION BY code, ngay ORDER BY msg_offset, partition_no)
QUALIFY lead(msg_offset) OVER w IS NULL
"""


def corrected_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each quote in the topic into a copy of the store."""
    store = workspace.copy_store(spark, data_dir)
    jobs.apply_corrections(spark, workspace.open_retained_topic(spark, data_dir), store)
    return store.read(spark)


CORRECTED_STORE_SQL = f"""
WITH {sql.USABLE}
SELECT {sql.clean_columns} FROM (FROM quote_store UNION ALL BY NAME FROM usable)
QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY msg_offset DESC NULLS LAST, partition_no DESC) = 1
"""


def quote_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's version history, with the offset range over which each version was current."""
    schema = f"{CLEAN_SCHEMA}, version_no bigint, from_offset bigint, to_offset bigint, n_messages bigint"
    versions = workspace.create_append_table(spark, "versions", schema)
    versions.append(version_history(read_table(spark, data_dir, "quote_messages")))
    return versions.read(spark)


QUOTE_VERSIONS_SQL = f"""
WITH {sql.USABLE},
marked AS (
  SELECT *, lag(({sql.measures})) OVER (PARTITION BY code, ngay ORDER BY msg_offset, partition_no)
    IS DISTINCT FROM ({sql.measures}) AS is_start
  FROM usable),
numbered AS (
  SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY code, ngay ORDER BY msg_offset, partition_no) AS version_no
  FROM marked)
SELECT {sql.clean_columns}, version_no, min(msg_offset) AS from_offset,
  lead(min(msg_offset)) OVER (PARTITION BY code, ngay ORDER BY version_no) AS to_offset, count(*) AS n_messages
FROM numbered GROUP BY {sql.clean_columns}, version_no
"""


def lenient_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages that the streaming loader drops to a dead-letter table, with rejection reasons."""
    dead_letters = workspace.create_append_table(
        spark, "dead-letters", f"{MESSAGE_SCHEMA}, reason string"
    )
    dead_letters.append(
        lenient.dead_letters(read_table(spark, data_dir, "quote_messages"))
    )
    return dead_letters.read(spark).select(
        *POSITION_COLUMNS, "reason", value_text().alias("value_text")
    )


LENIENT_DEAD_LETTERS_SQL = f"""
WITH {sql.PAYLOADS}
SELECT partition_no, msg_offset,
  CASE WHEN msg_value IS NULL THEN 'null_value' WHEN payload IS NULL THEN 'not_object' WHEN code IS NULL THEN 'no_code'
    WHEN ngay IS NULL THEN 'no_date' WHEN {sql.day("ngay")} IS NULL THEN 'bad_date' END AS reason,
  value_text
FROM payloads WHERE reason IS NOT NULL
"""


def backfill_store_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing rows and null values from the history, returning each stored row with its outcome."""
    store = workspace.copy_store(spark, data_dir)
    baseline_write_no = store.last_write_no(spark)
    jobs.backfill(read_table(spark, data_dir, "quote_history"), store)
    return store.read_outcomes(spark, baseline_write_no, replaced="filled")


BACKFILL_STORE_FROM_HISTORY_SQL = f"""
WITH typed AS (SELECT * REPLACE ({sql.clean_cells}) FROM quote_history),
h AS (FROM typed WHERE ngay IS NOT NULL QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY line_no) = 1)
SELECT ngay, {sql.expand_template("coalesce(s.@, h.@) AS @", MEASURE_COLUMNS)}, code,
  CASE WHEN s.code IS NULL THEN 'inserted'
    WHEN {sql.expand_template("s.@ IS NULL AND h.@ IS NOT NULL", MEASURE_COLUMNS, " OR ")} THEN 'filled' ELSE 'kept' END AS outcome
FROM quote_store s FULL JOIN h USING (code, ngay)
"""


def repair_change_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use consecutive prices to restore the sign and percentage that the loader dropped from each price change."""
    return signed_changes(read_table(spark, data_dir, "quote_store"))


REPAIR_CHANGE_SIGN_SQL = f"""
WITH {sql.RETURNS}
SELECT s.code, s.ngay,
  CASE WHEN s.thaydoi = 0 THEN 0
    WHEN isfinite(s.thaydoi) AND {sql.is_positive("s.giadieuchinh")} AND s.giadieuchinh <> p.price
    THEN sign(s.giadieuchinh - p.price) * abs(s.thaydoi) END AS signed_change,
  CASE WHEN {sql.is_positive("s.giadongcua")} AND {sql.is_positive("s.giadongcua - signed_change")}
    THEN 100 * signed_change / (s.giadongcua - signed_change) END AS change_pct
FROM quote_store s ASOF LEFT JOIN prices p ON s.code = p.code AND s.ngay > p.ngay
"""


def restate_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate adjusted prices for splits and dividends, returning the stored and restated values."""
    attempts = read_table(spark, data_dir, "fetch_attempts")
    return jobs.restate_adjusted_prices(attempts, workspace.copy_store(spark, data_dir))


RESTATE_ADJUSTED_PRICES_SQL = f"""
WITH {sql.PAGES},
newest AS (
  SELECT code, page_index, pos, {sql.day("ngay")} AS ngay, {sql.lenient_number("giadieuchinh")} AS price FROM fetched
  QUALIFY run_id = max(run_id) OVER (PARTITION BY code)),
fresh AS (
  FROM newest WHERE ngay IS NOT NULL AND {sql.is_positive("price")}
  QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY page_index, pos) = 1),
anchors AS (
  SELECT code, min(ngay) AS anchor, arg_min(price / giadieuchinh, ngay) AS factor
  FROM fresh JOIN quote_store USING (code, ngay) WHERE {sql.is_positive("giadieuchinh")} GROUP BY code)
SELECT code, ngay, giadieuchinh AS stored_price,
  coalesce(price, if(ngay < anchor, giadieuchinh * factor, giadieuchinh)) AS restated_price, factor
FROM quote_store JOIN anchors USING (code) LEFT JOIN fresh USING (code, ngay)
"""
