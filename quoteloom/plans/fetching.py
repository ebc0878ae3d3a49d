"""Queries for each stage of processing the full page request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from quoteloom.audits import endpoint as audits
from quoteloom.operators import pages
from quoteloom.plans import shared_sql as sql
from quoteloom.plans import workspace
from quoteloom.schema import CELLS_SCHEMA, MEASURE_COLUMNS
from quoteloom.sources.tables import read_table

LANDING_SCHEMA = f"run_id bigint, code string, page_index int, pos int, {CELLS_SCHEMA}"


def _read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_attempts")


def requested_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and attempt count of each page that a scan requests before it stops."""
    return pages.get_requested_pages(_read_attempts(spark, data_dir)).drop("rows")


REQUESTED_PAGE_OUTCOMES_SQL = f"""
WITH {sql.PAGES}
SELECT settled.* EXCLUDE (answer) FROM settled JOIN stops USING (run_id, code)
WHERE page_index BETWEEN 1 AND least(stop_page, 60)
"""


def paged_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes fetched by paginating each symbol, across all logged runs."""
    return pages.fetched_rows(_read_attempts(spark, data_dir))


PAGED_QUOTE_ROWS_SQL = f"WITH {sql.PAGES} FROM fetched"


def fetch_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged page's final status ('ok', 'empty', 'refused' or 'failed') with its attempt and row counts."""
    return pages.resolve_page_outcomes(_read_attempts(spark, data_dir)).drop("rows")


FETCH_PAGE_OUTCOMES_SQL = f"WITH {sql.PAGES} SELECT * EXCLUDE (answer) FROM settled"


def pages_within_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of pages within the page limit."""
    return pages.limit_pages(fetch_page_outcomes(spark, data_dir))


PAGES_WITHIN_LIMIT_SQL = f"{FETCH_PAGE_OUTCOMES_SQL} WHERE page_index BETWEEN 1 AND 60"


def usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of successful, non-empty pages."""
    return pages.usable_pages(fetch_page_outcomes(spark, data_dir))


USABLE_PAGES_SQL = f"{FETCH_PAGE_OUTCOMES_SQL} WHERE status = 'ok'"


def pages_before_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of the pages that each scan reads before its first missing or non-'ok' page."""
    return pages.pages_read(_read_attempts(spark, data_dir)).drop("rows")


PAGES_BEFORE_STOP_SQL = f"""
WITH {sql.PAGES}
SELECT settled.* EXCLUDE (answer) FROM settled JOIN stops USING (run_id, code)
WHERE page_index BETWEEN 1 AND stop_page - 1
"""


def rows_of_usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes from every usable page, including pages that a refresh never reaches."""
    return pages.explode_page_rows(
        pages.usable_pages(pages.resolve_page_outcomes(_read_attempts(spark, data_dir)))
    )


ROWS_OF_USABLE_PAGES_SQL = f"WITH {sql.PAGES} FROM page_rows"


def requested_and_claimed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested symbol and the payload's own symbol, if any, for each quote on a usable page."""
    usable = pages.usable_pages(
        pages.resolve_page_outcomes(_read_attempts(spark, data_dir))
    )
    return pages.explode_page_rows(usable, {"code": "claimed_code"})


REQUESTED_AND_CLAIMED_SYMBOLS_SQL = f"""
WITH {sql.PAGES} SELECT * EXCLUDE (element), nullif(element ->> '$.code', '') AS claimed_code FROM elements
"""


def concatenated_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the pages of each scan and number their quotes sequentially as `row_no`."""
    scan_window = Window.partitionBy(*pages.SCAN_KEY).orderBy("page_index", "pos")
    return pages.fetched_rows(_read_attempts(spark, data_dir)).withColumn(
        "row_no", row_number().over(scan_window)
    )


CONCATENATED_SCANS_SQL = f"""
WITH {sql.PAGES} SELECT *, row_number() OVER (PARTITION BY run_id, code ORDER BY page_index, pos)::INT AS row_no
FROM fetched
"""


def land_fetched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw quotes of every run to a landing table, before any deduplication."""
    landing = workspace.create_append_table(spark, "landing", LANDING_SCHEMA)
    landing.append(pages.fetched_rows(_read_attempts(spark, data_dir)))
    return landing.read(spark)


LAND_FETCHED_ROWS_SQL = f"WITH {sql.PAGES} FROM fetched"


def scan_stop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each scan stopped, to distinguish a failed page from the end of a symbol's history."""
    return audits.scan_stop_reasons(_read_attempts(spark, data_dir))


SCAN_STOP_REASONS_SQL = f"""
WITH {sql.PAGES}
SELECT run_id, code, stop_page,
  if(stop_page = 61, 'page_limit', coalesce(min(status) FILTER (page_index = stop_page), 'absent')) AS reason,
  stop_page - 1 AS pages_read,
  coalesce(sum(n_rows) FILTER (page_index BETWEEN 1 AND stop_page - 1), 0)::BIGINT AS rows_read,
  count(*) FILTER (page_index >= stop_page AND status = 'ok') AS pages_skipped
FROM settled JOIN stops USING (run_id, code) GROUP BY run_id, code, stop_page
"""


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the endpoint's timeouts, errors, retries and latency by hour."""
    return audits.hourly_health(_read_attempts(spark, data_dir))


ENDPOINT_HEALTH_SQL = f"""
SELECT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
  count(*) AS n_tries,
  count(*) FILTER (attempt_no > 1) AS n_retries,
  count(*) FILTER (http_status IS NULL) AS n_timeouts,
  count(*) FILTER (http_status >= 400) AS n_http_errors,
  count(*) FILTER (http_status < 400 AND {sql.json_object_or_null("body")} IS NULL) AS n_bad_bodies,
  list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[ceil(count(elapsed_ms) * 50 / 100)::INT] AS p50_ms,
  list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[ceil(count(elapsed_ms) * 95 / 100)::INT] AS p95_ms
FROM fetch_attempts GROUP BY hour_start
"""


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells whose latest fetched value differs from the stored one, which a refresh does not update."""
    return audits.ignored_corrections(
        _read_attempts(spark, data_dir), read_table(spark, data_dir, "quote_history")
    )


IGNORED_CORRECTIONS_SQL = f"""
WITH {sql.PAGES}, {sql.STORED},
s AS (FROM stored QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY line_no) = 1),
f AS (
  FROM fetched QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY run_id DESC, page_index DESC, pos DESC) = 1),
pairs AS (
  SELECT code, ngay, unnest({list(MEASURE_COLUMNS)}) AS field_name, unnest([{sql.expand_template("s.@", MEASURE_COLUMNS)}]) AS stored_text,
    unnest([{sql.expand_template("f.@", MEASURE_COLUMNS)}]) AS fetched_text, run_id
  FROM s JOIN f USING (code, ngay))
FROM pairs
WHERE coalesce({sql.number("stored_text")} <> {sql.number("fetched_text")}, stored_text IS DISTINCT FROM fetched_text)
"""
