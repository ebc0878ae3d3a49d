"""Strict warehouse validation: every field is required and must parse, and the price change keeps its sign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

from quoteloom.functions.cells import (
    change_amount,
    change_percent,
    has_change_shape,
    parse_double,
    parse_loose_date,
)
from quoteloom.functions.json_text import is_utf8
from quoteloom.functions.numbers import any_of, finite_or_null
from quoteloom.operators.messages import evaluate_once, value_text, with_payload
from quoteloom.schema import (
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    NUMERIC_FIELDS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    PRICE_COLUMNS,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_NAMES,
    WAREHOUSE_NUMERIC_COLUMNS,
    WAREHOUSE_SCHEMA,
    WIRE_FIELDS,
)

VALID_ROW_SCHEMA = f"{WAREHOUSE_SCHEMA}, {POSITION_SCHEMA}"
REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, reason string, field_name string"


def repair_payload(payload: Column) -> Column:
    """Convert ISO dates to dd/MM/yyyy and price decimal commas to dots; strip other numbers' thousands separators."""

    def normalize_field(field: str) -> Column:
        text = payload[field]
        if field == "Ngay":
            return regexp_replace(text, r"\A(\d{4})-(\d{2})-(\d{2})\z", "$3/$2/$1")
        if field.lower() in PRICE_COLUMNS:
            return regexp_replace(text, r"\A(\d++),(\d++)\z", "$1.$2")
        if field in NUMERIC_FIELDS:
            return when(
                text.rlike(r"\A\d{1,3}(?:,\d{3})++\z"), replace(text, lit(","))
            ).otherwise(text)
        return text

    return when(
        payload.isNotNull(),
        struct(*(normalize_field(field).alias(field) for field in WIRE_FIELDS)),
    )


def typed_messages(messages: DataFrame, repair: bool = False) -> DataFrame:
    """Add `payload`, optionally repaired, and the typed warehouse columns. Fields that fail to parse become null."""
    payload = col("payload")
    parsed = with_payload(messages)
    if repair:
        parsed = evaluate_once(parsed, "payload", repair_payload(payload))
    return parsed.withColumns(
        {
            "ngay": parse_loose_date(payload["Ngay"]),
            "code": payload["code"],
            "thay_doi_gia": change_amount(payload["ThayDoi"]),
            "thay_doi_phan_tram": change_percent(payload["ThayDoi"]),
            **{
                WAREHOUSE_NAMES[field]: parse_double(payload[field])
                for field in NUMERIC_FIELDS
            },
        }
    )


def validate(messages: DataFrame, repair: bool = False) -> DataFrame:
    """Parse messages with `typed_messages` and add the validation result as `reason` and `field_name`.

    `reason` is the first rule that fails, or null for a valid message. `field_name` is the first field that fails it.
    """
    missing = col("missing")
    bad_number = col("bad_number")
    rules = [
        ("null_value", None, col("msg_value").isNull()),
        ("bad_utf8", None, ~is_utf8(col("msg_value"))),
        ("not_object", None, col("payload").isNull()),
        ("missing_field", missing, missing.isNotNull()),
        ("bad_date", "Ngay", col("ngay").isNull()),
        ("bad_change", "ThayDoi", _has_bad_change()),
        ("bad_number", bad_number, bad_number.isNotNull()),
    ]
    errors = (
        when(
            is_violated,
            struct(
                lit(reason).alias("reason"),
                lit(field).cast("string").alias("field_name"),
            ),
        )
        for reason, field, is_violated in rules
    )
    typed = typed_messages(messages.drop("reason", "field_name"), repair)
    checked = typed.withColumns(
        {"missing": _first_missing_field(), "bad_number": _first_bad_number()}
    )
    return evaluate_once(checked, "fault", coalesce(*errors)).select(
        *typed.columns, "fault.*"
    )


def reject_non_finite(validated: DataFrame) -> DataFrame:
    """Reject otherwise valid messages with NaN or infinity as 'not_finite', for tables that cannot store them."""
    source_fields = {name: field for field, name in WAREHOUSE_NAMES.items()} | {
        "thay_doi_phan_tram": "ThayDoi"
    }
    checks = (
        when(col(name).isNotNull() & finite_or_null(name).isNull(), source_fields[name])
        for name in WAREHOUSE_NUMERIC_COLUMNS
    )
    non_finite_field = when(col("reason").isNull(), coalesce(*checks))
    reason = coalesce("reason", when(non_finite_field.isNotNull(), "not_finite"))
    return validated.withColumns(
        {"reason": reason, "field_name": coalesce("field_name", non_finite_field)}
    )


def prune_validated(validated: DataFrame) -> DataFrame:
    """Keep only the data that `select_valid_rows` and `select_rejects` need, so both can reuse one parsed result."""
    raw_cols = {
        name: when(col("reason").isNotNull(), col(name))
        for name in ("msg_key", "msg_value")
    }
    return validated.drop("payload").withColumns(raw_cols)


def select_valid_rows(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid messages as warehouse rows, with their log positions and any `extra_cols`."""
    return validated.filter(col("reason").isNull()).select(
        *WAREHOUSE_COLUMNS, *POSITION_COLUMNS, *extra_cols
    )


def select_rejects(validated: DataFrame) -> DataFrame:
    """Return invalid messages unchanged, with their rejection reason and field name."""
    return validated.filter(col("reason").isNotNull()).select(
        *MESSAGE_COLUMNS, "reason", "field_name"
    )


def _first_missing_field() -> Column:
    # A parsed struct cannot distinguish missing fields from nulls. Re-parse only the few messages that have either.
    has_null = any_of(col("payload")[field].isNull() for field in WIRE_FIELDS)
    missing_fields = array_except(
        lit(list(WIRE_FIELDS)), json_object_keys(value_text())
    )
    return when(has_null, get(missing_fields, 0))


def _has_bad_change() -> Column:
    text = col("payload.ThayDoi")
    parse_failed = col("thay_doi_gia").isNull() | col("thay_doi_phan_tram").isNull()
    return text.isNull() | (parse_failed & has_change_shape(text))


def _first_bad_number() -> Column:
    return coalesce(
        *(when(col(WAREHOUSE_NAMES[field]).isNull(), field) for field in NUMERIC_FIELDS)
    )
