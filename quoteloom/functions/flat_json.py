"""Fast path for JSON that a regex can validate: flat objects without escape sequences.

Arrow splits a whole batch in a fraction of the time a full parse takes. Any other input returns null, and the caller
falls back to Spark's parser.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quoteloom.functions.json_text import text_struct_type

# Limit the number of digits because Spark's parser rejects very long numbers.
_NUMBER = r"-?(?:0|[1-9]\d{0,24})(?:\.\d{1,25})?(?:[eE][+-]?\d{1,3})?"
_MEMBER = rf'"\w+": ?(?:"[^"\\}}\]\x00-\x1F]*"|{_NUMBER}|null|true|false)'
_OBJECT = rf"\{{{_MEMBER}(?:, ?{_MEMBER})*\}}"
_FIRST_ARRAY_IS_FLAT = rf'\A(?:[^"\[]|"[^"\\\[]*")*\[{_OBJECT}(?:, ?{_OBJECT})*\]'
_VALUE_WITHOUT_COMMA = rf'(?:"[^"\\}},\x00-\x1F]*"|{_NUMBER})'


def split_off_objects(text: Column, placeholder: str) -> Column:
    """Split JSON into the flat `objects` of its first array, as strings, and an `envelope` with a placeholder for them.

    The envelope is valid JSON if and only if the input is.
    """

    def extract_objects(batch: pa.Array) -> pa.Array:
        batch = pc.if_else(
            pc.match_substring_regex(batch, _FIRST_ARRAY_IS_FLAT), batch, None
        ).cast(pa.string())
        prefix, rest = _split_once(batch, "[")
        array_body, suffix = _split_once(rest, "]")
        envelopes = pc.binary_join_element_wise(prefix, suffix, f'["{placeholder}"]')
        objects = pc.split_pattern(pc.replace_substring(array_body, "},", "}\n"), "\n")
        return pa.StructArray.from_arrays([envelopes, objects], ["envelope", "objects"])

    return arrow_udf(extract_objects, "envelope string, objects array<string>")(text)


def cut_fields(text: Column, fields: Sequence[str]) -> Column:
    """Parse an object with exactly these fields, in order, into a struct of strings. Numbers are kept verbatim."""
    members_regex = ", ?".join(
        rf'"\Q{field}\E": ?{_VALUE_WITHOUT_COMMA}' for field in fields
    )

    def extract_fields(batch: pa.Array) -> pa.Array:
        matched = pc.if_else(
            pc.match_substring_regex(batch, rf"\A ?\{{{members_regex}\}}\z"),
            batch,
            None,
        )
        members = pc.split_pattern(matched, ",")
        values = [
            _extract_field_value(pc.list_element(members, i), field)
            for i, field in enumerate(fields)
        ]
        return pa.StructArray.from_arrays(values, fields, mask=members.is_null())

    return arrow_udf(extract_fields, text_struct_type(fields))(text)


def _split_once(strings: pa.Array, delimiter: str) -> tuple[pa.Array, pa.Array]:
    parts = pc.split_pattern(strings, delimiter, max_splits=1)
    return pc.list_element(parts, 0), pc.list_element(parts, 1)


def _extract_field_value(members: pa.Array, field: str) -> pa.Array:
    raw_values = pc.binary_replace_slice(
        pc.ascii_ltrim(members, " {"), 0, len(f'"{field}":'.encode()), ""
    )
    return pc.ascii_trim(pc.ascii_ltrim(raw_values, " "), '"}')
