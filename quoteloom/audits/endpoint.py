"""Audits of the page request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from quoteloom.functions.cells import parse_double
from quoteloom.functions.instants import utc_hour
from quoteloom.functions.json_text import is_object
from quoteloom.operators.history import blank_cells_as_null
from quoteloom.operators.ordering import keep_first, keep_last
from quoteloom.operators.pages import (
    FETCH_ORDER,
    FIRST_ERROR_STATUS,
    MAX_TRIES,
    PAGE_LIMIT,
    SCAN_KEY,
    fetched_rows,
    resolve_page_outcomes,
)
from quoteloom.operators.quantiles import percentile_rank, values_at_ranks
from quoteloom.schema import MEASURE_COLUMNS, QUOTE_KEY


def scan_stop_reasons(
    attempts: DataFrame, page_limit: int = PAGE_LIMIT, max_tries: int = MAX_TRIES
) -> DataFrame:
    """Report each scan's stop page and reason, the pages and rows it read, and the successful pages it skipped."""
    page_index = col("page_index")
    stop_page = col("stop_page")
    page_within_limit = when(
        page_index.between(1, page_limit), struct("page_index", "status", "n_rows")
    )
    scans = (
        resolve_page_outcomes(attempts, max_tries)
        .groupBy(*SCAN_KEY)
        .agg(
            sort_array(collect_list(page_within_limit)).alias("pages"),
            count_if((col("status") == "ok") & (page_index >= 1)).alias("n_good"),
        )
    )
    ok_pages = F.filter("pages", lambda page: page["status"] == "ok")
    scan_progress = scans.withColumn(
        "read", F.filter(ok_pages, lambda page, i: page["page_index"] == i + 1)
    ).withColumn("stop_page", size("read") + 1)
    stop_status = get(
        F.filter("pages", lambda page: page["page_index"] == stop_page), 0
    )["status"]
    return scan_progress.select(
        *SCAN_KEY,
        "stop_page",
        coalesce(
            when(stop_page > page_limit, "page_limit"), stop_status, lit("absent")
        ).alias("reason"),
        size("read").alias("pages_read"),
        aggregate(
            "read.n_rows", lit(0).cast("bigint"), lambda total, n_rows: total + n_rows
        ).alias("rows_read"),
        (col("n_good") - size("read")).alias("pages_skipped"),
    )


def hourly_health(attempts: DataFrame) -> DataFrame:
    """Compute attempt, retry, timeout and error counts and exact latency percentiles per UTC hour."""
    status = col("http_status")
    hourly_attempts = attempts.withColumn("hour_start", utc_hour("requested_at"))
    counts = hourly_attempts.groupBy("hour_start").agg(
        count("*").alias("n_tries"),
        count_if(col("attempt_no") > 1).alias("n_retries"),
        count_if(status.isNull()).alias("n_timeouts"),
        count_if(status >= FIRST_ERROR_STATUS).alias("n_http_errors"),
        count(when((status < FIRST_ERROR_STATUS) & ~is_object(col("body")), 1)).alias(
            "n_bad_bodies"
        ),
    )
    latencies = hourly_attempts.groupBy(
        "hour_start", col("elapsed_ms").alias("value")
    ).agg(count("*").alias("n"))
    percentiles = values_at_ranks(
        latencies,
        ["hour_start"],
        {"p50_ms": percentile_rank(50), "p95_ms": percentile_rank(95)},
    )
    return counts.join(percentiles, "hour_start", "left")


def ignored_corrections(attempts: DataFrame, history: DataFrame) -> DataFrame:
    """Find fields whose latest fetched value differs from the stored history, which a refresh does not overwrite.

    Numbers are compared by value, so 1200.0 does not count as a correction of 1200.
    """
    stored = keep_first(blank_cells_as_null(history), QUOTE_KEY, ["line_no"])
    fetched = keep_last(fetched_rows(attempts), QUOTE_KEY, FETCH_ORDER)
    joined = stored.select(
        *QUOTE_KEY, array(*MEASURE_COLUMNS).alias("stored_text")
    ).join(
        fetched.select(
            *QUOTE_KEY, array(*MEASURE_COLUMNS).alias("fetched_text"), "run_id"
        ),
        list(QUOTE_KEY),
    )
    fields = joined.withColumn("field_name", lit(list(MEASURE_COLUMNS))).select(
        *QUOTE_KEY,
        inline(arrays_zip("field_name", "stored_text", "fetched_text")),
        "run_id",
    )
    before = col("stored_text")
    after = col("fetched_text")
    return fields.filter(
        ~before.eqNullSafe(after)
        & coalesce(parse_double(before) != parse_double(after), lit(True))
    )
