"""Jobs that keep the per-symbol CSV histories up to date."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quoteloom.audits.endpoint import scan_stop_reasons
from quoteloom.folders import held, materialize
from quoteloom.operators import csv_files
from quoteloom.operators.history import (
    FILE_ORDER,
    blank_cells_as_null,
    collect_extra_column_names,
    merge,
    pack,
    renumber,
    stack,
    count_rows_by_symbol,
)
from quoteloom.operators.pages import MAX_TRIES, PAGE_LIMIT, fetched_rows
from quoteloom.sources.endpoint import HttpEndpoint
from quoteloom.sources.history import CsvHistory, open_history

log = logging.getLogger(__name__)


def write_history_csv(history: DataFrame, history_dir: str) -> None:
    """Write history rows as per-symbol CSV, keeping duplicates and numbering each symbol's lines from 1."""
    CsvHistory(history_dir).rewrite(renumber(pack(blank_cells_as_null(history))))


def refresh_history(
    attempts: DataFrame,
    history_dir: str,
    symbols: DataFrame | None = None,
    page_limit: int = PAGE_LIMIT,
    max_tries: int = MAX_TRIES,
    keep_extras: bool = False,
) -> None:
    """Merge new dates from a page request log into the histories, optionally restricted to `symbols`.

    Existing dates are never updated, so refreshing from the same log is idempotent. Only symbols with fetched rows
    are rewritten. With `keep_extras`, any extra fields in a symbol's rows are added as columns to its history.
    """
    if symbols is not None:
        attempts = attempts.join(symbols, "code", "left_semi")
    spark = attempts.sparkSession
    history = open_history(history_dir, keep_extras)
    fetched = materialize(
        pack(fetched_rows(attempts, page_limit, max_tries, keep_extras)), "fetched"
    )
    # A single aggregation determines which histories to read, which symbols are large and which columns to add.
    with held(count_rows_by_symbol(fetched)) as counts, held(
        history.read(spark, symbols=counts, packed=True)
    ) as stored:
        headers = (
            collect_extra_column_names(stack(stored, counts)) if keep_extras else None
        )
        history.rewrite(merge(stored, fetched, incoming_tally=counts), headers)


def fetch_and_refresh(
    symbols: DataFrame,
    endpoint: HttpEndpoint,
    history_dir: str,
    page_limit: int = PAGE_LIMIT,
    run_id: int | None = None,
    keep_extras: bool = False,
) -> DataFrame:
    """Fetch the symbols' pages, log the scan stop reasons, refresh the histories and return the request log.

    `run_id` defaults to the current Unix timestamp.
    """
    attempts = endpoint.fetch(
        symbols, int(time.time()) if run_id is None else run_id, page_limit
    )
    report_scans(attempts, page_limit, endpoint.policy.max_tries)
    refresh_history(
        attempts, history_dir, None, page_limit, endpoint.policy.max_tries, keep_extras
    )
    return attempts


def report_scans(
    attempts: DataFrame, page_limit: int = PAGE_LIMIT, max_tries: int = MAX_TRIES
) -> None:
    """Log the number of scans per stop reason, at warning level if a history may be incomplete."""
    for reason, count in sorted(
        scan_stop_reasons(attempts, page_limit, max_tries)
        .groupBy("reason")
        .count()
        .collect()
    ):
        level = logging.INFO if reason in ("empty", "page_limit") else logging.WARNING
        log.log(level, "Scans that ended as %r: %d", reason, count)


def import_files(
    files: DataFrame, stored: DataFrame, history_dir: str, report_dir: str
) -> DataFrame:
    """Merge ad hoc CSV files into the stored rows by column name, and write the result as the history.

    Stored rows take precedence over files, and older files over newer ones. Malformed files are reported in the new
    directory `report_dir`. Returns the merged rows, with `file_id` set on those that came from a file.
    """
    incoming = csv_files.records_to_history_rows(
        csv_files.explode_records(parse_and_report(files, report_dir))
    )
    merged = materialize(
        merge(blank_cells_as_null(stored), incoming, FILE_ORDER), "imported"
    )
    CsvHistory(history_dir).rewrite(merged)
    return merged


def parse_and_report(files: DataFrame, report_dir: str) -> DataFrame:
    """Parse ad hoc CSV files once, and write a JSON report of unusable or truncated files to a new directory."""
    parsed = materialize(csv_files.parse_files(files), "files")
    error_metrics = Observation()
    csv_files.faulty_files(parsed).observe(
        error_metrics, F.count("*").alias("n")
    ).write.json(report_dir)
    if error_metrics.get["n"]:
        log.warning(
            "%d files are unusable or cut short; see %s",
            error_metrics.get["n"],
            report_dir,
        )
    return parsed
