"""Parsers for a quote's string fields. Unparseable values return null; the loaders decide how to handle them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    regexp_extract,
    reverse,
    split,
    substring_index,
    when,
)

_DECIMAL = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Source feed formats: day/month/year dates, and price changes such as "-0.35(-1.18 %)".
_PADDED_DATE = r"\A\d{2}/\d{2}/(?!0000)\d{4}\z"
_LOOSE_DATE = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_CHANGE_MAGNITUDE = r"[0-9.]+"
_SIGNED_CHANGE = r"\A([0-9.-]++)\(([0-9.-]++)\s*+%"


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def parse_padded_date(text: Column) -> Column:
    """Parse a valid calendar date in exactly dd/MM/yyyy format."""
    return when(text.rlike(_PADDED_DATE), _parse_day_first_date(text))


def parse_loose_date(text: Column) -> Column:
    """Parse a valid day/month/year date with optional zero padding and a four-digit year."""
    return when(text.rlike(_LOOSE_DATE), _parse_day_first_date(text))


def is_decimal(text: Column) -> Column:
    """Check whether the text is a decimal number, with optional sign, exponent and surrounding whitespace."""
    return _matches_pattern(text, _DECIMAL)


def is_whole_number(text: Column) -> Column:
    """Check whether the text is an optionally signed integer that fits in a 64-bit bigint."""
    return _matches_pattern(text, r"[+-]?\d++") & text.try_cast("bigint").isNotNull()


def parse_double(text: Column) -> Column:
    """Parse a decimal number, NaN or Infinity. JVM-specific literals such as 1.5d or 0x1p3 return null."""
    return when(
        _matches_pattern(text, rf"{_DECIMAL}|NaN|[+-]?Infinity"),
        text.try_cast("double"),
    )


def parse_lenient_double(text: Column) -> Column:
    """Parse like `parse_double`, but ignore case and accept inf for Infinity."""
    return when(
        _matches_pattern(text, rf"{_DECIMAL}|(?i:nan|[+-]?inf(?:inity)?)"),
        text.try_cast("double"),
    )


def parse_volume(text: Column) -> Column:
    """Parse a share volume, truncating toward zero. Return null for scientific notation or on overflow."""
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    return when(_matches_pattern(text, r"[+-]?\d++(?:\.\d*+)?"), integer_part).when(
        _matches_pattern(text, r"[+-]?\.\d++"), 0
    )


def change_magnitude(text: Column) -> Column:
    """Extract the unsigned amount of a price change from its first sequence of digits and dots."""
    return regexp_extract(text, _CHANGE_MAGNITUDE, 0).try_cast("double")


def has_change_shape(text: Column) -> Column:
    """Check whether a price change starts with "amount(percent %". The two parts need not be valid numbers."""
    return text.rlike(_SIGNED_CHANGE)


def change_amount(text: Column) -> Column:
    return regexp_extract(text, _SIGNED_CHANGE, 1).try_cast("double")


def change_percent(text: Column) -> Column:
    return regexp_extract(text, _SIGNED_CHANGE, 2).try_cast("double")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")


def _parse_day_first_date(text: Column) -> Column:
    # Unlike to_date, a cast depends on neither the session's time zone nor its parser policy.
    return array_join(reverse(split(text, "/")), "-").try_cast("date")
