"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text and again on its deobfuscated form. Matches found only in the second pass are
mapped back to source offsets and added. Each text is processed independently, in full, and in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from quoteloom.llm import disguises
from quoteloom.llm.arrays import map_texts
from quoteloom.llm.rows import sanitize_text
from quoteloom.llm.spans import find_matching_texts

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)
_PREFILTER_PATTERN = f"[0-9@]|{disguises.PREFILTER_PATTERN}"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


class _Detector(NamedTuple):
    needs: str
    pattern: re.Pattern
    accepts: Callable[[str], bool]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The email and IP patterns also match their prefix alone, consuming it instead of failing and retrying per character.
_DETECTORS = {
    "email": _Detector(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": _Detector(".", re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    "card": _Detector("", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": _Detector(
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}
KINDS = tuple(_DETECTORS)


def find_personal_data(text: Column | str) -> Column:
    """Return an array of PII spans (`kind`, `start`, `end`, `disguised`), sorted by kind and then start.

    A null text yields an empty array.
    """
    return arrow_udf(
        lambda texts: map_texts(_find_spans_batch, texts), from_arrow_type(_SPANS_TYPE)
    )(sanitize_text(text))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `<EMAIL>`, preserving all rows and columns.

    Overlapping spans are merged and take the first span's tag. Null and empty texts are unchanged.
    """
    mask_udf = arrow_udf(lambda texts: map_texts(_mask_batch, texts), "string")
    return docs.withColumn(
        "text", mask_udf(make_valid_utf8(col("text").cast("string")))
    )


def find_spans(text: str) -> list[Span]:
    detections = dict.fromkeys(_detect(text), False)
    deobfuscated = disguises.DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end in _detect(deobfuscated.text):
            detections.setdefault((kind, *deobfuscated.source_span(start, end)), True)
    spans = [
        Span(*detection, is_obfuscated)
        for detection, is_obfuscated in detections.items()
    ]
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, detector in _DETECTORS.items():
        if detector.needs in text:
            yield from (
                (kind, *match.span())
                for match in detector.pattern.finditer(text)
                if detector.accepts(match[0])
            )


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    spans_by_row = {
        row: find_spans(text)
        for row, text in find_matching_texts(texts, _PREFILTER_PATTERN)
    }
    return pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
    )


def _mask_batch(texts: pa.Array) -> pa.Array:
    masked = texts.to_pylist()
    for row, text in find_matching_texts(texts.fill_null(""), _PREFILTER_PATTERN):
        parts, cursor = [], 0
        for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        masked[row] = "".join([*parts, text[cursor:]])
    return pa.array(masked, pa.string())
