"""Lenient parsing for the keyed store: symbol and date are required, and any other invalid value becomes null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from quoteloom.functions.cells import (
    change_magnitude,
    parse_lenient_double,
    parse_padded_date,
    parse_volume,
)
from quoteloom.operators.messages import evaluate_once, with_payload
from quoteloom.operators.ordering import keep_first
from quoteloom.schema import (
    CELL_COLUMNS,
    COLUMN_TO_FIELD,
    LOG_ORDER,
    MEASURE_COLUMNS,
    POSITION_COLUMNS,
    QUOTE_KEY,
    VOLUME_COLUMNS,
)

_PARSERS = {
    "ngay": parse_padded_date,
    "thaydoi": change_magnitude,
    **dict.fromkeys(VOLUME_COLUMNS, parse_volume),
}


def parse_cell(column_name: str, text: Column) -> Column:
    """Parse a cell with its column's parser. For the price change, the sign and percentage are discarded."""
    return _PARSERS.get(column_name, parse_lenient_double)(text)


def parse_payload_cell(column_name: str) -> Column:
    """Parse the `payload` field that corresponds to `column_name`."""
    return parse_cell(column_name, col("payload")[COLUMN_TO_FIELD[column_name]])


def parse_history(history_df: DataFrame) -> DataFrame:
    """Parse the history's cell columns into typed values and drop rows without a valid date."""
    typed_df = history_df.withColumns(
        {name: parse_cell(name, col(name)) for name in CELL_COLUMNS}
    )
    return typed_df.filter(col("ngay").isNotNull())


def is_usable() -> Column:
    """Check whether `payload` has a non-null symbol, which may be empty, and a valid date."""
    return col("payload.code").isNotNull() & parse_payload_cell("ngay").isNotNull()


def parse_messages(
    messages: DataFrame,
    carry: Sequence[str | Column] = POSITION_COLUMNS,
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Parse each message into a typed row followed by the `carry` columns. Only the requested `measures` are parsed."""
    fields = [COLUMN_TO_FIELD[name] for name in (*QUOTE_KEY, *measures)]
    parsed_df = evaluate_once(
        with_payload(messages, fields), "ngay", parse_payload_cell("ngay")
    )
    return parsed_df.select(
        "ngay",
        *(parse_payload_cell(name).alias(name) for name in measures),
        "payload.code",
        *carry,
    )


def usable_quotes(
    messages: DataFrame,
    carry: Sequence[str | Column] = POSITION_COLUMNS,
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Return the parsed quotes with a non-null symbol and date, including duplicates."""
    return parse_messages(messages, carry, measures).dropna(subset=list(QUOTE_KEY))


def first_seen_quotes(messages: DataFrame) -> DataFrame:
    """Return the first valid quote per symbol and date in log order, with its log position and `sent_at`."""
    return keep_first(
        usable_quotes(messages, (*POSITION_COLUMNS, "sent_at")), QUOTE_KEY, LOG_ORDER
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the invalid messages unchanged, each with the first matching rejection `reason`."""
    reason = (
        when(col("msg_value").isNull(), "null_value")
        .when(col("payload").isNull(), "not_object")
        .when(col("payload.code").isNull(), "no_code")
        .when(col("payload.Ngay").isNull(), "no_date")
        .otherwise("bad_date")
    )
    invalid_df = with_payload(messages, ("code", "Ngay")).filter(~is_usable())
    return invalid_df.select(*messages.columns, reason.alias("reason"))
