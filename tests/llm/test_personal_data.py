"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.disguises import PREFILTER_PATTERN
from quoteloom.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_spans,
)
from quoteloom.llm.queries import personal_data_spans
from quoteloom.llm.spans import find_matching_texts
from tests.llm.corpora import to_multiset, frame, make_edge_case_rows, stored

OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(AT)example(.)org"),
    ("email", "jo dot doe at mail dot example dot com"),
    ("email", "jo AT example.com"),
    ("email", "jo.doe at mail.example.com"),
    ("email", "jo @ example.com"),
    ("email", "jo_at_example_dot_net"),
    ("email", "ј​о＠ехаmple．com"),
    ("email", "ﬁ𝐧@example.com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "١٩٢.٠.٢.١"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("phone", "plus one (five five five) 010 zero one nine nine"),
    ("phone", "plus vier neun drei null fünf fünf fünf null eins"),
]
NON_PII_TEXTS = [
    "Look at example.com, or meet at the dot on the map, one or two at a time.",
    "They met at the dot com fair, plus one guest.",
    "Привет, это просто текст. Un, deux, trois.",
    "Version 1.2.3, 999.1.1.1, 4111 1111 1111 1112 and +1 555 01",
]


def find_unobfuscated_pii(text):
    def extract_digits(match):
        return re.sub(r"\D", "", match)

    def is_luhn_valid(number):
        return (
            sum(
                int(c)
                for i, d in enumerate(number[::-1])
                for c in str(int(d) * (1 + i % 2))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (é😀",
                "b.c",
                "1.",
                "0255",
                "256",
                "4111",
                "1111 ",
                "+1555",
                " dot ",
            ]
        )
    )
)
def test_unobfuscated_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == find_unobfuscated_pii(text)


@pytest.mark.parametrize(("kind", "disguise"), OBFUSCATED_PII)
def test_obfuscated_span_offsets_match_original_text(kind, disguise):
    prefix = "😀 ﬁrst​… two [dot] b: "
    assert (kind, len(prefix), len(prefix + disguise), True) in find_spans(
        f"{prefix}{disguise}, thanks"
    )


def test_masking_replaces_only_detected_pii(spark):
    cases = [
        (f"To: {obfuscated}!", f"To: <{kind.upper()}>!")
        for kind, obfuscated in OBFUSCATED_PII
    ]
    cases += [(text, text) for text in NON_PII_TEXTS] + [
        (text, text) for _, text in make_edge_case_rows()
    ]
    cases += [("+1 192.0.2.117, jоhn@example.com", "<PHONE>, <EMAIL>")]
    cases += [("a" * 10**6 + " @ 1.2.3.4", "a" * 10**6 + " @ <IP>")]
    docs_df = frame(spark, cases, "text string, expected string")
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert to_multiset(masked_df.select("text", "expected")) == to_multiset(
        (expected, expected) for _, expected in cases
    )


def test_null_texts_and_empty_tables_have_no_findings(spark):
    assert (
        frame(spark, [(None, None)]).select(find_personal_data("text")).first()[0] == []
    )
    assert mask_personal_data(frame(spark, [])).collect() == []


def test_personal_data_spans_query_matches_reference_patterns(spark, sample_dir):
    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    for row in personal_data_spans(spark, sample_dir).collect():
        spans = find_unobfuscated_pii(texts.pop(row.doc_id))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:7] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert not texts


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo&#64;example&#x2E;com"),
        ("email", "jo&commat;example&period;com"),
        ("email", "jo%40example.com"),
        ("email", "jo  [ at ]  example  [ dot ]  com"),
        ("email", "jo [at] mail . example . com"),
        ("email", "jo @ example . com"),
        ("email", "j o @ e x a m p l e . c o m"),
        ("email", "j\u0332o\u0332@e\u0332xample.com"),
        ("email", "josé.groß@exämple.com"),
        ("email", "jo arroba example punto com"),
        ("email", "jo arobase example point com"),
        ("email", "jo (ät) example (Punkt) com"),
        ("ip", "192 point 0 point 2 point 1"),
        ("ip", "one point two point three point four"),
        ("card", ", ".join(["four", *["one"] * 15])),
        ("phone", "plus one two oh two triple five oh one double oh"),
    ],
)
def test_detects_full_span_of_escaped_spaced_spelled_out_and_non_english_pii(
    kind, disguise
):
    text = f"Reach me: {disguise}; thanks"
    assert (kind, 10, 10 + len(disguise), True) in find_spans(text)
    assert find_matching_texts(pa.array([text]), f"[0-9@]|{PREFILTER_PATTERN}")


@pytest.mark.parametrize(
    "text",
    [
        "Sales rose at some point net of tax",
        "It was one point two, oh well",
        "Buy 3 @ 5 . Then go",
        "one, two, three",
    ],
)
def test_no_false_positives_on_ordinary_text(text):
    assert find_spans(text) == []


def test_spaced_dot_after_complete_email_does_not_extend_span():
    assert find_spans("jo@example.com . de rien") == [("email", 0, 14, False)]
