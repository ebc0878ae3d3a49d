"""Readers for a data directory with one Parquet table, named `<table>.parquet`, per stage of the quote pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.schema import (
    ATTEMPT_SCHEMA,
    CELLS_SCHEMA,
    CLEAN_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    WAREHOUSE_SCHEMA,
)
from quoteloom.sources.parquet import read_parquet, stream_parquet

SCHEMAS = {
    "fetch_attempts": ATTEMPT_SCHEMA,
    "quote_history": f"code string, line_no bigint, {CELLS_SCHEMA}",
    "history_files": "file_id bigint, code string, saved_at timestamp, csv_text string",
    "quote_messages": MESSAGE_SCHEMA,
    "quote_store": CLEAN_SCHEMA,
    "warehouse_prices": WAREHOUSE_SCHEMA,
    "listings": (
        "code string, company string, venue string, sector string, industry_id bigint, "
        "band_pct double, listed_on date, delisted_on date"
    ),
    "market_calendar": "cal_date date, is_open boolean",
}

# Repartition keys for the tables whose rows are expensive to parse.
_TEXT_TABLE_KEYS = {
    "fetch_attempts": ("run_id", "code"),
    "history_files": ("file_id",),
    "quote_messages": POSITION_COLUMNS,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet(
        spark,
        table_path(data_dir, table_name),
        SCHEMAS[table_name],
        _TEXT_TABLE_KEYS.get(table_name, ()),
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table_name), SCHEMAS[table_name])
