"""Parse CSV history files, each using its own header. Each input row holds one whole file in `csv_text`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    bool_and,
    col,
    count,
    count_if,
    explode,
    get,
    map_from_arrays,
    posexplode,
    reverse,
    size,
    to_json,
    transform,
    when,
)

from quoteloom.functions.cells import empty_as_null, is_decimal, is_whole_number
from quoteloom.functions.csv_text import split_records
from quoteloom.operators.messages import evaluate_once
from quoteloom.schema import CELL_FIELDS

DATE_FIELD = "Ngay"


def parse_files(files_df: DataFrame) -> DataFrame:
    """Replace `csv_text` with the file's `header`, its valid `records` and the parse error in `fault`, if any.

    A file is truncated before its first record with malformed quoting or fewer cells than the header. A file without a
    date column has no valid records.
    """
    lines = col("lines")
    is_short = transform(lines, lambda line: size(line) < size("header"))
    split_df = (
        evaluate_once(files_df, "lines", split_records(col("csv_text")))
        .withColumn("header", get(lines, 0))
        .withColumn("first_short", array_position(is_short, True))
    )
    first_short = col("first_short").cast("int")
    has_date_column = array_contains("header", DATE_FIELD)
    n_valid = (
        when(has_date_column & (first_short > 0), first_short - 2)
        .when(has_date_column, size(lines) - 1)
        .otherwise(0)
    )
    parse_error = (
        when(size(lines) == 0, "empty")
        .when(size("header") == 0, "bad_quoting")
        .when(~has_date_column, "no_date_column")
        .when(first_short == 0, None)
        .when(size(get(lines, first_short - 1)) == 0, "bad_quoting")
        .otherwise("short_record")
    )
    passthrough_columns = [name for name in files_df.columns if name != "csv_text"]
    return split_df.select(
        *passthrough_columns,
        "header",
        F.slice(lines, 2, n_valid).alias("records"),
        parse_error.alias("fault"),
    )


def faulty_files(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid or truncated files, with the number of records recovered from each."""
    invalid_df = parsed_df.filter(col("fault").isNotNull())
    return invalid_df.select(
        "file_id", "code", "fault", size("records").alias("n_records")
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid record, with a 1-based `record_no` and a `cells` map from header name to untrimmed text.

    For duplicate column names, the last occurrence is used. Cells beyond the header's length are ignored.
    """
    names = array_distinct("header")
    last_indices = transform(
        names, lambda name: size("header") - array_position(reverse("header"), name)
    )
    passthrough_columns = [
        name for name in parsed_df.columns if name not in ("header", "records", "fault")
    ]
    records_df = parsed_df.withColumns({"names": names, "places": last_indices}).select(
        *passthrough_columns,
        "names",
        "places",
        posexplode("records").alias("index", "record"),
    )
    cells = map_from_arrays(
        "names", transform("places", lambda index: col("record")[index])
    )
    return records_df.select(
        *passthrough_columns,
        (col("index") + 1).cast("bigint").alias("record_no"),
        cells.alias("cells"),
    )


def records_to_messages(records_df: DataFrame) -> DataFrame:
    """Serialise each record's cells as a JSON message, keyed by the raw date string."""
    return records_df.select(
        "file_id",
        "record_no",
        col("cells")[DATE_FIELD].alias("msg_key"),
        to_json("cells").alias("msg_value"),
    )


def records_to_history_rows(records_df: DataFrame) -> DataFrame:
    """Convert records to history rows, mapping cells to wire fields by name. Missing and empty cells become null."""
    cells = {field.lower(): empty_as_null(col("cells")[field]) for field in CELL_FIELDS}
    return records_df.withColumns(cells).drop("cells")


def infer_column_types(parsed_df: DataFrame) -> DataFrame:
    """Infer the narrowest type ('bigint', 'double' or 'string') for each column of each file.

    Integers are treated as non-nullable, so a single empty cell widens an integer column to 'double'.
    """
    cells_df = parsed_df.select(
        "file_id", "header", explode("records").alias("record")
    ).select("file_id", "record", posexplode("header").alias("index", "column_name"))
    cell = col("record")[col("index")]
    return cells_df.groupBy(
        "file_id", (col("index") + 1).alias("column_no"), "column_name"
    ).agg(
        _narrowest_type(cell).alias("inferred_type"),
        count("*").alias("n_cells"),
        count_if(cell == "").alias("n_empty"),
    )


def _narrowest_type(cell: Column) -> Column:
    return (
        when(bool_and(is_whole_number(cell)), "bigint")
        .when(bool_and((cell == "") | is_decimal(cell)), "double")
        .otherwise("string")
    )
