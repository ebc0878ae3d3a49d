"""Compare lenient and strict validation of the same messages. The malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date

from quoteloom.audits.topic import field_profile
from quoteloom.operators import lenient, strict
from tests.builders import frame, make_message, make_wire_quote


def make_quote_without(*fields):
    return {
        field: value
        for field, value in make_wire_quote().items()
        if field not in fields
    }


def make_messages_df(spark, payloads):
    return frame(
        spark,
        "quote_messages",
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )


# Each case is (payload, lenient drop reason, strict rejection reason, field that failed strict validation).
VALIDATION_CASES = [
    (make_wire_quote(Note="extra"), None, None, None),
    (make_wire_quote(code=""), None, None, None),
    (make_wire_quote(ThayDoi="--"), None, None, None),
    (make_wire_quote(code=None), "no_code", None, None),
    (make_wire_quote(day="2/1/2024"), "bad_date", None, None),
    (None, "null_value", "null_value", None),
    (
        json.dumps(make_wire_quote()).encode().replace(b" %", b"\xa0%"),
        None,
        "bad_utf8",
        None,
    ),
    ("", "not_object", "not_object", None),
    (json.dumps([make_wire_quote()]), "not_object", "not_object", None),
    (json.dumps(make_wire_quote())[:-1], "not_object", "not_object", None),
    (make_quote_without("code"), "no_code", "missing_field", "code"),
    (
        make_quote_without("Ngay") | {"ngay": "02/01/2024"},
        "no_date",
        "missing_field",
        "Ngay",
    ),
    (
        make_quote_without("GiaMoCua", "ThayDoi") | {"GiaDongCua": None},
        None,
        "missing_field",
        "ThayDoi",
    ),
    (make_wire_quote(day=None), "no_date", "bad_date", "Ngay"),
    (make_wire_quote(day="31/02/2024", ThayDoi=None), "bad_date", "bad_date", "Ngay"),
    (make_wire_quote(ThayDoi=None), None, "bad_change", "ThayDoi"),
    (
        make_wire_quote(ThayDoi="1.2.3(4 %)", GiaDongCua=""),
        None,
        "bad_change",
        "ThayDoi",
    ),
    (make_wire_quote(GiaMoCua=None, GiaDongCua=""), None, "bad_number", "GiaDongCua"),
]


def test_validation_reports_first_failing_rule_per_message(spark):
    messages = make_messages_df(spark, [payload for payload, *_ in VALIDATION_CASES])
    drop_reasons = {
        row.msg_offset: row.reason for row in lenient.dead_letters(messages).collect()
    }
    validated_rows = strict.validate(messages).orderBy("msg_offset").collect()
    assert [
        (drop_reasons.get(row.msg_offset), row.reason, row.field_name)
        for row in validated_rows
    ] == [case[1:] for case in VALIDATION_CASES]
    assert lenient.usable_quotes(messages).count() + len(drop_reasons) == len(
        VALIDATION_CASES
    )


def test_only_strict_rules_preserve_change_sign_and_fractional_volume(spark):
    messages = make_messages_df(
        spark, [make_wire_quote(KhoiLuongKhopLenh="12.9", KLThoaThuan=12345678.0)]
    )
    day = date(2024, 1, 2)
    assert lenient.usable_quotes(messages, carry=()).collect() == [
        (day, 9.5, 10.0, 0.5, 12, 12e6, 12345678, 0.0, 10.5, 10.6, 9.9, "AAA")
    ]
    assert strict.select_valid_rows(strict.validate(messages)).collect() == [
        (
            day,
            "AAA",
            9.5,
            10.0,
            -0.5,
            12.9,
            12e6,
            12345678.0,
            0.0,
            10.5,
            10.6,
            9.9,
            -4.76,
            0,
            0,
        )
    ]


def test_field_profile_counts_duplicate_keys_once_and_treats_only_strings_as_text(
    spark,
):
    payloads = [
        '{"a": "x", "a": 1.50}',
        '{"a": [1, 2, 3, 4]}',
        '{"a": "[1,2]"}',
        '{"a": null}',
        "{}",
        "broken",
    ]
    [field_stats] = (
        field_profile(make_messages_df(spark, payloads)).drop("first_sent_at").collect()
    )
    assert field_stats.asDict() == {
        "field_name": "a",
        "is_wire_field": False,
        "n_present": 4,
        "n_missing": 1,
        "n_null": 1,
        "n_empty": 0,
        "n_numeric": 1,
        "max_chars": 5,
    }
