"""Queries that write, read, refresh and import the per-symbol CSV histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from quoteloom.folders import new_temp_path
from quoteloom.jobs import refresh
from quoteloom.operators import csv_files
from quoteloom.operators.history import blank_cells_as_null, stack
from quoteloom.operators.ordering import keep_first
from quoteloom.operators.pages import fetched_rows
from quoteloom.plans import shared_sql as sql
from quoteloom.plans import workspace
from quoteloom.schema import CELL_FIELDS, CELL_COLUMNS, QUOTE_KEY
from quoteloom.sources.history import CsvHistory
from quoteloom.sources.tables import read_table, read_tables, stream_table
from quoteloom.streaming.loaders import append_to_history


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return blank_cells_as_null(read_table(spark, data_dir, "quote_history"))


def history_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the history through per-symbol CSV files."""
    return (
        CsvHistory(workspace.copy_history_to_csv(spark, data_dir))
        .read(spark)
        .drop("run_id")
    )


HISTORY_THROUGH_CSV_SQL = f"""
WITH {sql.STORED} SELECT * REPLACE (row_number() OVER (PARTITION BY code ORDER BY line_no) AS line_no) FROM stored
"""


def listed_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV histories of the listed symbols. Symbols without a history produce no rows."""
    history = CsvHistory(workspace.copy_history_to_csv(spark, data_dir))
    return history.read(spark, symbols=read_table(spark, data_dir, "listings")).drop(
        "run_id"
    )


LISTED_HISTORIES_SQL = f"{HISTORY_THROUGH_CSV_SQL} SEMI JOIN listings USING (code)"


def first_row_per_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by symbol and raw date string, keeping the first line. Null dates count as equal."""
    return keep_first(_stored(spark, data_dir), QUOTE_KEY, ["line_no"])


FIRST_ROW_PER_DATE_TEXT_SQL = f"""
WITH {sql.STORED} FROM stored QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY line_no) = 1
"""


def stored_and_fetched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and fetched rows by column name to get the candidate rows for a refresh."""
    return stack(
        _stored(spark, data_dir),
        fetched_rows(read_table(spark, data_dir, "fetch_attempts")),
    )


STORED_AND_FETCHED_ROWS_SQL = (
    f"WITH {sql.PAGES}, {sql.STORED} FROM stored UNION ALL BY NAME FROM fetched"
)


def refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new dates from all logged runs to the CSV histories and return the result."""
    history_dir = workspace.copy_history_to_csv(spark, data_dir)
    refresh.refresh_history(read_table(spark, data_dir, "fetch_attempts"), history_dir)
    return CsvHistory(history_dir).read(spark).drop("run_id")


REFRESH_HISTORY_SQL = f"WITH {sql.PAGES}, {sql.STORED}, {sql.build_refreshed_cte('fetched')} FROM refreshed"


def stream_refresh_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream refresh runs into the CSV histories and return the appended rows with their `run_id`."""
    history_dir = workspace.copy_history_to_csv(spark, data_dir)
    attempts = stream_table(spark, data_dir, "fetch_attempts")
    append_to_history(
        attempts, history_dir, new_temp_path(spark, "checkpoint")
    ).awaitTermination()
    return (
        CsvHistory(history_dir)
        .read(spark)
        .filter(col("run_id").isNotNull())
        .drop("line_no")
    )


STREAM_REFRESH_HISTORY_SQL = f"""
WITH {sql.PAGES}, {sql.STORED}
SELECT code, {sql.cells}, run_id FROM fetched f
WHERE NOT EXISTS (FROM stored s WHERE s.code = f.code AND s.ngay IS NOT DISTINCT FROM f.ngay)
QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY run_id, page_index, pos) = 1
"""


def file_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of the raw history files, with its header name and untrimmed text."""
    records = csv_files.explode_records(
        csv_files.parse_files(read_table(spark, data_dir, "history_files"))
    )
    return records.select(
        "file_id", "record_no", explode("cells").alias("column_name", "cell")
    )


FILE_CELLS_SQL = f"""
WITH {sql.RECORDS}
SELECT file_id, record_no, column_name, {sql.record_cell("column_name")} AS cell
FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM records)
"""


def history_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unusable or truncated raw history files, with the error and the records recovered before it."""
    return csv_files.faulty_files(
        csv_files.parse_files(read_table(spark, data_dir, "history_files"))
    )


def import_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw files into the history, write it as CSV, and return each row with its source `file_id`."""
    files, stored = read_tables(spark, data_dir, "history_files", "quote_history")
    merged = refresh.import_files(
        files, stored, new_temp_path(spark, "history"), new_temp_path(spark, "report")
    )
    return merged.select("code", *CELL_COLUMNS, "file_id")


_FILE_ROW = ", ".join(
    f"nullif({sql.record_cell(repr(field))}, '') AS {field.lower()}"
    for field in CELL_FIELDS
)

IMPORT_HISTORY_FILES_SQL = f"""
WITH {sql.RECORDS}, {sql.STORED},
offered AS (SELECT code, saved_at, file_id, record_no, {_FILE_ROW} FROM records JOIN history_files USING (file_id))
SELECT code, {sql.cells}, file_id FROM (FROM stored UNION ALL BY NAME FROM offered)
QUALIFY row_number() OVER (PARTITION BY code, ngay ORDER BY line_no NULLS LAST, saved_at, file_id, record_no) = 1
"""


def infer_history_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw history file, exposing schema drift caused by missing or invalid values."""
    return csv_files.infer_column_types(
        csv_files.parse_files(read_table(spark, data_dir, "history_files"))
    )


INFER_HISTORY_TYPES_SQL = rf"""
WITH {sql.RECORDS}
SELECT file_id, column_no, column_name,
  CASE WHEN bool_and(regexp_full_match(cell, '\s*[+-]?\d+\s*') AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(cell = '' OR regexp_full_match(cell, '\s*{sql.DECIMAL_PATTERN}\s*')) THEN 'double'
    ELSE 'string' END AS inferred_type,
  count(*) AS n_cells, count(*) FILTER (cell = '') AS n_empty
FROM (
  SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name,
    unnest(record) AS cell
  FROM records)
GROUP BY file_id, column_no, column_name
"""
