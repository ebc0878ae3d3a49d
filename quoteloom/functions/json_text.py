"""JSON parsing and serialization for messages and page responses."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    map_concat,
    map_entries,
    map_from_arrays,
    map_keys,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

_PARSER_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Used as both a field name and a value. Randomized so that input text cannot spoof it.
_SENTINEL = f"s{secrets.token_hex(6)}"

_UP_TO_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER_AS_VALUE = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"

# Published messages are compact JSON with only string values. Matches printable ASCII that needs no escaping.
_PLAIN_MEMBER = r'"\w+":"[#-\[ !\]-~]*"'
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+\}}\z"
# The JSON parser rejects longer field names, so longer input must be validated by the parser itself.
_MAX_FIELD_NAME_LENGTH = 50_000


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def is_utf8(raw: Column) -> Column:
    return is_valid_utf8(raw.cast("string"))


def quote_numbers(text: Column) -> Column:
    """Quote the numeric literals in a JSON object to preserve their original formatting.

    Unquoted numbers would be parsed as doubles, so a volume of 12345678.0 would be read as "1.2345678E7".
    """
    quoted = regexp_replace(text, _UP_TO_NEXT_NUMBER + _NUMBER_AS_VALUE, '$1"$2"')
    may_contain_number = replace(text, lit(':"')).contains(":")
    return when(may_contain_number, quoted).otherwise(text)


def text_struct_type(fields: Sequence[str]) -> str:
    return f"struct<{', '.join(f'`{field}`: string' for field in fields)}>"


def parse_with_sentinel(
    text: Column, fields: Sequence[str], object_type: str | None = None
) -> Column:
    """Parse the text in an array with a trailing sentinel, recording parse errors for `extract_single_object`.

    On its own, from_json ignores text after the first value and returns partial results for a malformed object.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{fields[0]}":"{_SENTINEL}"}}]}}')
    )
    schema = (
        f"{_SENTINEL} array<{object_type or text_struct_type(fields)}>, broken string"
    )
    return from_json(wrapped, schema, _PARSER_OPTIONS)


def extract_single_object(parsed: Column, fields: Sequence[str]) -> Column:
    """Return the object from `parse_with_sentinel`, or null unless the text was exactly one valid JSON object."""
    elements = parsed[_SENTINEL]
    has_sentinel = get(elements, 1)[fields[0]].cast("string") == _SENTINEL
    return get(elements, when(parsed["broken"].isNull() & has_sentinel, 0))


def extract_string_fields(text: Column, fields: Sequence[str]) -> Column:
    """Extract the fields into a struct without running the JSON parser.

    Returns null unless the text is a compact object of plain ASCII strings with no escapes. As with the parser, a
    missing field is null and the last occurrence of a duplicate field is used.
    """

    def extract_value(field: str) -> Column:
        prefix = f'"{field}":"'
        return when(
            text.contains(prefix),
            substring_index(substring_index(text, prefix, -1), '"', 1),
        )

    is_plain = (octet_length(text) <= _MAX_FIELD_NAME_LENGTH) & text.rlike(
        _PLAIN_OBJECT
    )
    return when(
        is_plain, struct(*(extract_value(field).alias(field) for field in fields))
    )


def parse_map(text: Column, value_type: str = "string") -> Column:
    """Parse all top-level fields into a map. Returns null unless the text is exactly one JSON object."""
    return _parse_once(quote_numbers(text), f"map<string, {value_type}>")


def deduplicate_fields(fields: Column) -> Column:
    """Return the entries of a parsed map, keeping only the last occurrence of each key."""
    keys = map_keys(fields)
    entries = map_entries(fields)
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null."""
    return _parse_once(text).isNotNull()


def _parse_once(text: Column, object_type: str | None = None) -> Column:
    # Binding the parse to a lambda argument evaluates it once, however often `extract_single_object` references it.
    parsed = array(parse_with_sentinel(text, [_SENTINEL], object_type))
    return transform(parsed, lambda result: extract_single_object(result, [_SENTINEL]))[
        0
    ]


def encode_fields(
    fields: Mapping[str, Column], extra_fields: Column | None = None
) -> Column:
    """Serialize `fields` and the `extra_fields` map as a JSON object of strings.

    Nulls in `fields` become "" so that no field is omitted.
    """
    string_cols = [null_as_empty(value).alias(name) for name, value in fields.items()]
    if extra_fields is None:
        return to_json(struct(*string_cols))
    return to_json(
        map_concat(
            map_from_arrays(lit(list(fields)), array(*string_cols)), extra_fields
        )
    )


def null_as_empty(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(""))
