"""Tests for JSON parsing and encoding. The malformed payloads and invalid bytes are synthetic."""

from __future__ import annotations

import json
from random import Random

from pyspark.sql.functions import col

from quoteloom.functions import json_text
from quoteloom.operators.messages import with_payload
from tests.builders import collect_column, frame, make_message


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def parse_payloads(spark, texts, fields):
    messages = frame(
        spark,
        "quote_messages",
        [make_message(offset, text) for offset, text in enumerate(texts)],
    )
    return collect_column(with_payload(messages, fields), "payload", "msg_offset")


def test_accepts_only_single_well_formed_json_object(spark):
    valid = ["{}", ' {"a": "1"}\n', '{"a": [1, {"b": null}]}', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "1",
        '"{}"',
        "[]",
        "[{}]",
        '{"a": "1"',
        '{"a": "1"} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
    ]
    invalid += [
        "{'a': 1}",
        "{a: 1}",
        "{1: 2}",
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": 1, 2}',
        '{"a": "\t"}',
    ]
    invalid += ["{},null]}", "{},{}]}", '{},null],"more":[1', '1],"pair":[{}']
    expected = [True] * len(valid) + [False] * len(invalid)
    assert apply(spark, json_text.is_object, valid + invalid) == expected
    assert [
        payload is not None for payload in parse_payloads(spark, valid + invalid, ["a"])
    ] == expected
    assert (
        apply(
            spark, lambda text: json_text.parse_map(text).isNotNull(), valid + invalid
        )
        == expected
    )


def test_parsing_preserves_exact_field_text(spark):
    cases = {
        '{"a": 1.50}': "1.50",
        '{"a":123456789012.0}': "123456789012.0",
        '{"b": [1, 2], "a": -1E+2 }': "-1E+2",
        '{"a": "\\": 1, \\\\", "b": 2}': '": 1, \\',
        '{"a": "first", "a": "last"}': "last",
        '{"A": "1"}': None,
        '{"a": null}': None,
    }
    assert [payload.a for payload in parse_payloads(spark, cases, ["a"])] == list(
        cases.values()
    )


def parse_with_python(text):
    try:
        value = json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parsing_fuzzed_payloads_matches_python_json(spark):
    rng = Random(0)

    def mutate(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice([*'{}[]":,\\ \n-+.e01', ""])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    seed_payloads = [
        '{"a":"1","b":"x:\\"2"}',
        '{"b": [10, {"c": -2e5}], "a": 12.50}',
        '{"a":-0,"b":":"}',
    ]
    texts = [mutate(rng.choice(seed_payloads)) for _ in range(20_000)]
    maps = apply(spark, json_text.parse_map, texts)
    object_flags = apply(spark, json_text.is_object, texts)
    for text, payload, fields, is_object in zip(
        texts, parse_payloads(spark, texts, ["a"]), maps, object_flags
    ):
        expected = parse_with_python(text)
        assert (
            (payload is None)
            == (fields is None)
            == (not is_object)
            == (expected is None)
        ), text
        if expected is not None and not isinstance(expected.get("a"), (list, dict)):
            assert payload.a == fields.get("a") == expected.get("a"), text


def test_long_string_field_is_not_truncated(spark):
    note = 'say "1": 2,\n' * 50_000
    text = json.dumps({"note": note, "a": 12345678.0})
    assert parse_payloads(spark, [text], ["note", "a"]) == [(note, "12345678.0")]


def test_invalid_utf8_replacement_matches_python(spark):
    rng = Random(0)
    values = [
        bytes(rng.choices(b'A"\x80\x90\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xf5', k=5))
        for _ in range(1000)
    ]
    assert apply(spark, json_text.decode_utf8, values, "binary") == [
        value.decode(errors="replace") for value in values
    ]


def test_encoding_preserves_strings_and_writes_null_as_empty(spark):
    values = [None, "", " 1 ", 'a"b\\', "x\r\n\x00", "Đ\U0001f4c8"]
    encoded = apply(
        spark, lambda value: json_text.encode_fields({"Ngay": value}), values
    )
    assert list(map(json.loads, encoded)) == [{"Ngay": value or ""} for value in values]
