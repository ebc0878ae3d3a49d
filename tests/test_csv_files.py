"""Tests for CSV file parsing. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import json
from contextlib import suppress
from random import Random

from quoteloom.operators import csv_files
from tests.builders import NOON, collect_column, frame


def parse_csv_texts(spark, texts):
    files = [
        {"file_id": i, "code": "AAA", "saved_at": NOON, "csv_text": text}
        for i, text in enumerate(texts)
    ]
    return csv_files.parse_files(frame(spark, "history_files", files))


def read_strictly(text):
    records = []
    with suppress(csv.Error):
        for record in filter(
            None, csv.reader(io.StringIO(text, newline=""), strict=True)
        ):
            if records and len(record) < len(records[0]):
                break
            records.append(record)
    return records[1:]


def test_parser_matches_stdlib_csv_on_random_input(spark):
    rng = Random(0)
    fragments = ["a", "é", " ", "\\", ",", ",", ",", '"', '""', '"x,\n"', "\n", "\r\n"]
    texts = [
        "Ngay,b\n" + "".join(rng.choices(fragments, k=rng.randrange(25)))
        for _ in range(3000)
    ]
    assert collect_column(parse_csv_texts(spark, texts), "records", "file_id") == list(
        map(read_strictly, texts)
    )


def test_errors_are_classified_and_stop_parsing(spark):
    cases = {
        "Ngay,b\n1,2\n\n3,4,5": (None, 2),
        "Ngay,b\r\n": (None, 0),
        "\n\r\n": ("empty", 0),
        "ngay,b\n1,2\n": ("no_date_column", 0),
        '"Ngay,b\n1,2\n': ("bad_quoting", 0),
        'Ngay,b\n1,2\n3,"4\n5,6\n': ("bad_quoting", 1),
        'Ngay,b\n1,2\n3,"4" \n5,6\n': ("bad_quoting", 1),
        "Ngay,b\n1,2\n3\n5,6\n": ("short_record", 1),
    }
    assert [
        (file.fault, len(file.records))
        for file in parse_csv_texts(spark, cases).orderBy("file_id").collect()
    ] == [*cases.values()]


def test_message_uses_last_value_for_duplicate_column_names(spark):
    records_df = csv_files.explode_records(
        parse_csv_texts(spark, ["Ngay,b,Ngay\nold,, new ,surplus"])
    )
    [message] = csv_files.records_to_messages(records_df).collect()
    assert (message.msg_key, json.loads(message.msg_value)) == (
        " new ",
        {"Ngay": " new ", "b": ""},
    )


def test_large_files_and_cells_are_not_truncated(spark):
    long_cell = 'a ""b"",\n' * 50_000
    [file] = parse_csv_texts(
        spark, ["Ngay,b\n" + "1,2\n" * 50_000 + f'3,"{long_cell}"']
    ).collect()
    assert len(file.records) == 50_001
    assert file.records[-1] == ["3", long_cell.replace('""', '"')]


def test_missing_and_invalid_values_widen_inferred_type(spark):
    text = "Ngay,whole,gap,blank,huge,exponent,nan\n1/1,+1,1,,1,1,1\n1/2, -2 ,,,9223372036854775808,1e3,NaN\n"
    types = collect_column(
        csv_files.infer_column_types(parse_csv_texts(spark, [text])),
        "inferred_type",
        "column_no",
    )
    assert types == [
        "string",
        "bigint",
        "double",
        "double",
        "double",
        "double",
        "string",
    ]
