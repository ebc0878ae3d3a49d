"""Queries that expose each loader step for every message in the retained topic, to trace how a value is parsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    map_contains_key,
    map_keys,
    size,
)

from quoteloom.functions.json_text import is_utf8, parse_map
from quoteloom.operators import lenient, strict
from quoteloom.operators.messages import (
    payload_cells,
    decode_messages,
    value_text,
    with_payload,
)
from quoteloom.plans import shared_sql as sql
from quoteloom.schema import (
    NUMERIC_FIELDS,
    POSITION_COLUMNS,
    VOLUME_COLUMNS,
    WAREHOUSE_NAMES,
)
from quoteloom.sources.tables import read_table

_CLEAN_DOUBLES = tuple(
    field.lower() for field in NUMERIC_FIELDS if field.lower() not in VOLUME_COLUMNS
)
_WAREHOUSE_DOUBLES = tuple(WAREHOUSE_NAMES[field] for field in NUMERIC_FIELDS)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_messages")


def _parse_lenient(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    measures = [column for column in columns if column != "ngay"]
    return lenient.parse_messages(
        _read_messages(spark, data_dir), measures=measures
    ).select(*POSITION_COLUMNS, *columns)


def _parse_strict(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    return strict.typed_messages(_read_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, *columns
    )


def replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the entire topic as one batch of decoded text, regardless of consumer offsets."""
    return decode_messages(_read_messages(spark, data_dir))


REPLAYED_MESSAGES_SQL = f"""
SELECT {sql.decode_utf8("msg_key")} AS key_text, {sql.decode_utf8("msg_value")} AS value_text, partition_no, msg_offset
FROM quote_messages
"""


def decoded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message value and flag whether it is valid UTF-8, which the warehouse requires."""
    return _read_messages(spark, data_dir).select(
        *POSITION_COLUMNS,
        value_text().alias("value_text"),
        is_utf8(col("msg_value")).alias("is_utf8"),
    )


DECODED_VALUES_SQL = f"""
WITH {sql.PAYLOADS} SELECT partition_no, msg_offset, value_text, encode(value_text) = msg_value AS is_utf8 FROM texts
"""


def parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message value is a JSON object and count its non-null wire fields."""
    parsed = with_payload(_read_messages(spark, data_dir))
    n_non_null = size(array_compact(array(*payload_cells())))
    return parsed.select(
        *POSITION_COLUMNS,
        col("payload").isNotNull().alias("is_object"),
        n_non_null.alias("n_filled"),
    )


PARSED_PAYLOADS_SQL = f"""
WITH {sql.PAYLOADS}
SELECT partition_no, msg_offset, payload IS NOT NULL AS is_object, list_count([{sql.clean_columns}])::INT AS n_filled
FROM payloads
"""


def payload_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse payloads without a schema to count their fields and distinguish a missing symbol from a JSON null."""
    fields = col("fields")
    return (
        _read_messages(spark, data_dir)
        .withColumn("fields", parse_map(value_text()))
        .select(
            *POSITION_COLUMNS,
            array_size(map_keys(fields)).alias("n_fields"),
            map_contains_key(fields, "code").alias("has_code"),
            fields["code"].alias("code"),
        )
    )


PAYLOAD_ENTRIES_SQL = f"""
WITH {sql.PAYLOADS}
SELECT partition_no, msg_offset, len(json_keys(payload))::INT AS n_fields, json_exists(payload, '$.code') AS has_code,
  code
FROM payloads
"""


def wire_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the twelve wire fields of each message as string columns."""
    return with_payload(_read_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, *payload_cells()
    )


WIRE_ROWS_SQL = f"WITH {sql.PAYLOADS} SELECT partition_no, msg_offset, {sql.clean_columns} FROM payloads"


def lenient_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trading dates using the keyed store's rules, returning null unless valid and zero-padded."""
    return _parse_lenient(spark, data_dir, "ngay")


LENIENT_DATES_SQL = (
    f"WITH {sql.USABLE} SELECT partition_no, msg_offset, ngay FROM typed"
)


def lenient_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices and traded values using the keyed store's rules."""
    return _parse_lenient(spark, data_dir, *_CLEAN_DOUBLES)


LENIENT_DOUBLES_SQL = f"WITH {sql.USABLE} SELECT partition_no, msg_offset, {', '.join(_CLEAN_DOUBLES)} FROM typed"


def lenient_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse volumes using the keyed store's rules, truncating to whole shares."""
    return _parse_lenient(spark, data_dir, *VOLUME_COLUMNS)


LENIENT_VOLUMES_SQL = f"WITH {sql.USABLE} SELECT partition_no, msg_offset, {', '.join(VOLUME_COLUMNS)} FROM typed"


def change_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price changes using the keyed store's rules, dropping the sign and percentage."""
    return _parse_lenient(spark, data_dir, "thaydoi")


CHANGE_MAGNITUDES_SQL = (
    f"WITH {sql.USABLE} SELECT partition_no, msg_offset, thaydoi FROM typed"
)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message into a clean row, including those without a symbol or date."""
    return lenient.parse_messages(_read_messages(spark, data_dir))


CLEAN_ROWS_SQL = (
    f"WITH {sql.USABLE} SELECT {sql.clean_columns}, partition_no, msg_offset FROM typed"
)


def usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows with a non-null symbol and date."""
    return lenient.usable_quotes(_read_messages(spark, data_dir))


USABLE_ROWS_SQL = f"WITH {sql.USABLE} SELECT {sql.clean_columns}, partition_no, msg_offset FROM usable"


def strict_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trading dates using the warehouse's rules (zero-padding optional). A null invalidates the message."""
    return _parse_strict(spark, data_dir, "ngay")


STRICT_DATES_SQL = (
    f"WITH {sql.VALID} SELECT partition_no, msg_offset, ngay FROM strictly_typed"
)


def strict_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices, traded values and volumes using the warehouse's rules. A null invalidates the message."""
    return _parse_strict(spark, data_dir, *_WAREHOUSE_DOUBLES)


STRICT_DOUBLES_SQL = f"""
WITH {sql.VALID} SELECT partition_no, msg_offset, {', '.join(_WAREHOUSE_DOUBLES)} FROM strictly_typed
"""


def signed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price changes into a signed amount and a signed percentage using the warehouse's rules."""
    return _parse_strict(spark, data_dir, "thay_doi_gia", "thay_doi_phan_tram")


SIGNED_CHANGES_SQL = f"""
WITH {sql.VALID} SELECT partition_no, msg_offset, thay_doi_gia, thay_doi_phan_tram FROM strictly_typed
"""


def strict_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first warehouse validation rule that each message fails, or null if it is valid."""
    return strict.validate(_read_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, "reason"
    )


STRICT_VERDICTS_SQL = f"WITH {sql.VALID} SELECT partition_no, msg_offset, fault[1] AS reason FROM verdicts"


def warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every valid message to a warehouse row."""
    return strict.select_valid_rows(strict.validate(_read_messages(spark, data_dir)))


WAREHOUSE_ROWS_SQL = f"WITH {sql.VALID} FROM valid"
