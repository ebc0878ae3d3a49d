"""Extract quote rows from the page request log by applying the retry and pagination rules and exploding responses.

A scan is the pagination of one symbol in one run. It has at most `page_limit` pages with at most `max_tries` attempts
each, so windows partitioned by scan stay small no matter how often a symbol is refreshed.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    from_json,
    get,
    json_object_keys,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    size,
    when,
    zeroifnull,
)

from quoteloom.functions.cells import empty_as_null
from quoteloom.functions.flat_json import cut_fields, split_off_objects
from quoteloom.functions.json_text import (
    is_object,
    deduplicate_fields,
    quote_numbers,
    text_struct_type,
)
from quoteloom.operators.messages import evaluate_once
from quoteloom.schema import CELL_FIELDS, WIRE_FIELDS

# A refresh reads up to 60 pages per symbol, with up to five attempts per page.
PAGE_LIMIT = 60
MAX_TRIES = 5
FIRST_ERROR_STATUS = 400

SCAN_KEY = ("run_id", "code")
PAGE_KEY = (*SCAN_KEY, "page_index")
FETCH_ORDER = ("run_id", "page_index", "pos")

# Rows are kept as JSON strings and parsed individually, so that a malformed row cannot invalidate its page.
_RESPONSE_SCHEMA = "Success boolean, Data struct<Data: array<string>>"
_CELL_COLUMNS = {field: field.lower() for field in CELL_FIELDS}
# Placeholder for rows that need no parsing. It is random to avoid collisions with response content.
_STAND_IN = secrets.token_hex(8)


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Add `status` and `rows` to each attempt. The status is 'ok', 'empty' or 'refused', or null on failure."""
    split = attempts.withColumn("flat", split_off_objects(col("body"), _STAND_IN))
    body = coalesce("flat.envelope", "body")
    is_parseable = (col("http_status") < FIRST_ERROR_STATUS) & is_object(body)
    parsed = evaluate_once(
        split,
        "response",
        when(is_parseable, from_json(quote_numbers(body), _RESPONSE_SCHEMA)),
    )

    response = col("response")
    rows = response["Data"]["Data"]
    status = (
        when(response.isNull(), None)
        .when(~response["Success"].eqNullSafe(True), "refused")
        .when(size(rows) > 0, "ok")
        .when(
            response["Data"].isNotNull()
            | ~array_contains(json_object_keys(body), "Data"),
            "empty",
        )
    )
    classified = parsed.withColumn("status", status)
    restored_rows = when(get(rows, 0) == _STAND_IN, col("flat.objects")).otherwise(rows)
    return classified.withColumn(
        "rows", when(col("status") == "ok", restored_rows)
    ).drop("response", "flat")


def resolve_page_outcomes(attempts: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """Return each page's `status`, `attempts` count, `n_rows` and `rows` as of its first non-failed attempt.

    A page with no such attempt within `max_tries` has the status 'failed'.
    """
    return _resolve_attempts(classify_attempts(attempts), max_tries)


def _resolve_attempts(classified: DataFrame, max_tries: int) -> DataFrame:
    attempt_no = col("attempt_no")
    is_within_limit = attempt_no.between(1, max_tries)
    resolved_attempt_no = when(is_within_limit & col("status").isNotNull(), attempt_no)
    pages = classified.groupBy(*PAGE_KEY).agg(
        coalesce(min_by("status", resolved_attempt_no), lit("failed")).alias("status"),
        coalesce(F.min(resolved_attempt_no), lit(max_tries)).alias("last_no"),
        collect_set(when(is_within_limit, attempt_no)).alias("taken"),
        zeroifnull(min_by(array_size("rows"), resolved_attempt_no)).alias("n_rows"),
        min_by("rows", resolved_attempt_no).alias("rows"),
    )
    n_attempts = size(F.filter("taken", lambda number: number <= col("last_no")))
    return pages.select(
        *PAGE_KEY, "status", n_attempts.alias("attempts"), "n_rows", "rows"
    )


def limit_pages(pages: DataFrame, page_limit: int = PAGE_LIMIT) -> DataFrame:
    return pages.filter(col("page_index").between(1, page_limit))


def limit_attempts(attempts: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    return attempts.filter(col("attempt_no").between(1, max_tries))


def usable_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(col("status") == "ok")


def get_requested_pages(
    attempts: DataFrame, page_limit: int = PAGE_LIMIT, max_tries: int = MAX_TRIES
) -> DataFrame:
    """Return each scan's page outcomes up to its first missing or non-'ok' page. A short page does not stop a scan."""
    classified = classify_attempts(
        limit_attempts(limit_pages(attempts, page_limit), max_tries)
    )
    # Repartition by scan so that the per-page aggregation and the window share one shuffle.
    outcomes = _resolve_attempts(classified.repartition(*SCAN_KEY), max_tries)
    # Page n is preceded by n - 1 'ok' pages if and only if no earlier page is missing or unusable.
    preceding_window = (
        Window.partitionBy(*SCAN_KEY)
        .orderBy("page_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_counts = outcomes.withColumn(
        "n_good", count_if(col("status") == "ok").over(preceding_window)
    )
    return with_counts.filter(col("n_good") == col("page_index") - 1).drop("n_good")


def pages_read(
    attempts: DataFrame, page_limit: int = PAGE_LIMIT, max_tries: int = MAX_TRIES
) -> DataFrame:
    """Return the pages that each scan reads successfully before pagination stops."""
    return usable_pages(get_requested_pages(attempts, page_limit, max_tries))


def explode_page_rows(
    pages: DataFrame,
    columns: Mapping[str, str] = _CELL_COLUMNS,
    keep_extras: bool = False,
) -> DataFrame:
    """Explode pages into one row per quote, with a 1-based `pos` and string cells. Empty cells become null.

    `columns` maps source fields to output column names. The symbol comes from the request, even if the quote names
    a different one. With `keep_extras`, fields outside `WIRE_FIELDS` are collected in an `extras` map.
    """
    elements = pages.select(*PAGE_KEY, posexplode("rows").alias("index", "element"))
    text = quote_numbers(col("element"))
    fields = list(columns)
    quote = coalesce(
        cut_fields(col("element"), fields), from_json(text, text_struct_type(fields))
    )
    quotes = evaluate_once(elements, "quote", quote)
    cells = (
        empty_as_null(col("quote")[field]).alias(name)
        for field, name in columns.items()
    )
    output_cols = [*PAGE_KEY, (col("index") + 1).alias("pos"), *cells]
    if keep_extras:
        quotes = evaluate_once(quotes, "fields", from_json(text, "map<string, string>"))
        entries = F.filter(
            deduplicate_fields(col("fields")),
            lambda entry: ~entry["key"].isin(*WIRE_FIELDS),
        )
        output_cols.append(map_from_entries(entries).alias("extras"))
    return quotes.select(*output_cols)


def fetched_rows(
    attempts: DataFrame,
    page_limit: int = PAGE_LIMIT,
    max_tries: int = MAX_TRIES,
    keep_extras: bool = False,
) -> DataFrame:
    """Return every quote row fetched by the scans, including duplicates and invalid dates."""
    return explode_page_rows(
        pages_read(attempts, page_limit, max_tries), keep_extras=keep_extras
    )
