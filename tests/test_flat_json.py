"""Tests for the flat JSON fast paths. The malformed payloads are synthetic."""

from __future__ import annotations

import re

from quoteloom.functions.flat_json import cut_fields, split_off_objects
from quoteloom.functions.json_text import encode_fields, extract_string_fields
from quoteloom.operators.lenient import usable_quotes
from quoteloom.operators.messages import with_payload
from tests.builders import (
    collect_column,
    generate_mutated_texts,
    append_input_file,
    frame,
    make_message,
)
from tests.test_json_text import apply


def test_cut_fields_extracts_flat_objects_and_returns_null_for_unsupported_input(spark):
    cases = {
        '{"a":1.50,"b":" Đ: {"}': ("1.50", " Đ: {"),
        '{"a": "", "b": -1E+2}': ("", "-1E+2"),
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            '{"b":1,"a":2}',
            '{"a":"1,2","b":3}',
            '{"a":null,"b":1}',
            '{"a":01,"b":1}',
        ]
    )
    assert apply(spark, lambda text: cut_fields(text, ["a", "b"]), cases) == list(
        cases.values()
    )


def test_split_off_objects_extracts_only_arrays_of_flat_objects(spark):
    cases = {
        '{"rows":[{"a":"1,{"},{"b":null}],"n":[1]}': (
            '{"rows":["x"],"n":[1]}',
            ['{"a":"1,{"}', '{"b":null}'],
        )
    }
    cases |= dict.fromkeys(
        [None, '{"rows":[]}', '{"rows":[{"a":1},2]}', '{"rows":"[{"a":1}]"}'],
        (None, None),
    )
    assert apply(spark, lambda text: split_off_objects(text, "x"), cases) == list(
        cases.values()
    )


def test_payload_fast_path_matches_full_parse(spark):
    texts = generate_mutated_texts(
        ['{"a":"1","b":"x: 2"}', '{"a": 12.50, "b": -2e5}'], 5000
    )
    messages_df = frame(
        spark,
        "quote_messages",
        [make_message(offset, text) for offset, text in enumerate(texts)],
    )
    parsed_df, fast_path_df = (
        with_payload(messages_df, ["a", "b"], mostly_flat)
        for mostly_flat in (False, True)
    )
    assert fast_path_df.dtypes == parsed_df.dtypes
    assert collect_column(fast_path_df, "payload", "msg_offset") == collect_column(
        parsed_df, "payload", "msg_offset"
    )


def test_extracts_string_fields_unless_they_need_unescaping(spark):
    cases = {
        "02/01/2024": ("02/01/2024", None),
        "": ("", None),
        "{a: 1,}": ("{a: 1,}", None),
    }
    cases |= dict.fromkeys(['"', "\\", "\n", "Đ"])
    extracted = apply(
        spark,
        lambda text: extract_string_fields(encode_fields({"a": text}), ["a", "b"]),
        cases,
    )
    assert extracted == list(cases.values())


def test_payload_field_lookup_matches_full_parse(spark):
    seed_texts = [
        '{"a":"1","b":"x: 2"}',
        '{"b":"a","A":":","a":"","ba":",","a":"b"}',
        r'{"c":"\"a\":\"1","b":2.50}',
    ]
    texts = [
        *2 * seed_texts,
        *generate_mutated_texts(seed_texts, 10_000),
        None,
        "",
        "{}",
        b'{"a":"\xff"}',
        '{"a":"1"}\n',
    ]
    texts += [
        '{"c":{"a":"1"}}',
        r'{"a":"1","\u0061":"2"}',
        '{"a":"1","a":null}',
        "{" + '"c":"",' * 7000 + '"a":"1"}',
    ]
    texts += [f'{{"a":"1","{"n" * length}":""}}' for length in (49_000, 60_000)]
    messages_df = frame(
        spark,
        "quote_messages",
        [make_message(offset, text) for offset, text in enumerate(texts)],
    )
    extracted = collect_column(
        with_payload(messages_df, ["a", "b"]), "payload", "msg_offset"
    )
    parsed = collect_column(
        with_payload(messages_df, ["a", "b", *"uvwxyz"]), "payload", "msg_offset"
    )
    assert extracted == [payload and payload[:2] for payload in parsed]


def test_key_lookup_runs_once_and_falls_back_to_from_json(spark, tmp_path, capsys):
    messages_df = spark.read.parquet(
        append_input_file(tmp_path, "quote_messages", [make_message(0, "{}")])
    )
    usable_quotes(messages_df, carry=("sent_at",), measures=()).explain()
    plan = capsys.readouterr().out
    assert re.search(r"CASE WHEN isnull\(\w+#\d+\) THEN from_json\(", plan)
    assert plan.count("from_json(") == plan.count("RLIKE(cast(msg_value") == 1
