"""Convert between history rows and keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode_outer, when

from quoteloom.functions.flat_json import cut_fields
from quoteloom.functions.json_text import (
    decode_utf8,
    encode_fields,
    null_as_empty,
    parse_with_sentinel,
    extract_string_fields,
    quote_numbers,
    extract_single_object,
)
from quoteloom.operators.ordering import keep_first
from quoteloom.schema import WIRE_FIELDS

# Direct extraction scans once per field, so it is faster than a full parse only for a few fields, such as a quote's key.
_FEW_FIELDS = 2


def evaluate_once(df: DataFrame, column_name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Spark inlines a projected expression into every filter that references it, but does not inline generator output.
    """
    return df.withColumn(column_name, expression).withColumn(
        column_name, explode_outer(array(column_name))
    )


def with_payload(
    messages: DataFrame, fields: Sequence[str] = WIRE_FIELDS, mostly_flat: bool = False
) -> DataFrame:
    """Add `payload`, a struct of case-sensitive string fields that is null if the message value is not a JSON object.

    `mostly_flat` gives the same result faster if most values contain exactly these fields, in this order.
    """
    parsed_json = parse_with_sentinel(quote_numbers(value_text()), fields)
    payload = extract_single_object(col("payload"), fields)
    if mostly_flat or len(fields) <= _FEW_FIELDS:
        raw_text = col("msg_value").cast("string")
        flat_payload = (
            cut_fields(value_text(), fields)
            if mostly_flat
            else extract_string_fields(raw_text, fields)
        )
        messages = messages.withColumn("_flat", flat_payload)
        parsed_json = when(col("_flat").isNull(), parsed_json)
        payload = coalesce("_flat", payload)
    return evaluate_once(
        messages.withColumn("payload", parsed_json), "payload", payload
    ).drop("_flat")


def payload_cells(fields: Sequence[str] = WIRE_FIELDS) -> list[Column]:
    """Return the `payload` fields as columns with lowercase names."""
    return [col("payload")[field].alias(field.lower()) for field in fields]


def key_text() -> Column:
    return decode_utf8(col("msg_key"))


def value_text() -> Column:
    return decode_utf8(col("msg_value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message's key and value as UTF-8, without parsing or truncation, and keep its log position."""
    return messages.select(
        key_text().alias("key_text"),
        value_text().alias("value_text"),
        "partition_no",
        "msg_offset",
    )


def history_to_messages(history_df: DataFrame, key_column: str = "ngay") -> DataFrame:
    """Serialise each history row's wire fields and any `extras` as a JSON message, keyed by date by default."""
    fields = {field: col(field.lower()) for field in WIRE_FIELDS}
    return history_df.select(
        "code",
        "line_no",
        null_as_empty(col(key_column)).alias("msg_key"),
        encode_fields(
            fields, col("extras") if "extras" in history_df.columns else None
        ).alias("msg_value"),
    )


def unsent_rows(history_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the first history row for each (symbol, date string) key that has no matching message."""
    sent_keys_df = (
        with_payload(messages, ("code", "Ngay"))
        .select("payload.code", col("payload.Ngay").alias("date_text"))
        .distinct()
    )
    join_keys = ["code", "date_text"]
    deduplicated_df = keep_first(
        history_df.withColumn("date_text", null_as_empty(col("ngay"))),
        join_keys,
        ["line_no"],
    )
    return deduplicated_df.join(sent_keys_df, join_keys, "left_anti").select(
        history_df.columns
    )
