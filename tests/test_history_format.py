"""Tests for the history CSV format. The edge-case and malformed files are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

from quoteloom.jobs.refresh import write_history_csv
from quoteloom.operators.history import unpack_measures
from quoteloom.schema import PACKED_COLUMN
from quoteloom.sources.history import CsvHistory
from quoteloom.sources.history_format import FILE_COLUMNS, decode
from tests.builders import frame, make_history_row
from tests.compare import assert_same_rows


def decode_records(*records, end="\n"):
    file_contents = [
        f"{','.join(FILE_COLUMNS)}{end}{end}{record}" for record in records
    ]
    files = pa.record_batch(
        {"path": [f"{i}.csv" for i in range(len(file_contents))], "text": file_contents}
    )
    return sorted(
        (row["line_no"], row["ngay"])
        for batch in decode(files, False)
        for row in batch.to_pylist()
    )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_decode_preserves_cell_values(end):
    expected_by_cell = {
        'a"b': 'a"b',
        '"a,""\n"': 'a,"\n',
        "a\rb": "a\rb",
        '""': None,
        " NULL\\": " NULL\\",
        "\0": "\0",
    }
    records = [f"{i},{cell}" + "," * 12 for i, cell in enumerate(expected_by_cell)]
    assert decode_records("", *records, end=end) == list(
        enumerate(expected_by_cell.values())
    )


@pytest.mark.parametrize("start", ['1,"a"b', "9" * 20 + ",a"])
def test_decode_error_names_malformed_file_in_batch(start):
    with pytest.raises(ValueError, match="1.csv"):
        decode_records("1,a" + "," * 12, start + "," * 12)


def test_packed_read_has_narrow_schema_and_unpacks_losslessly(spark, tmp_path):
    rows = [
        make_history_row(i, GiaDongCua=text)
        for i, text in enumerate(["1", None, "1,5", '"', "a\r\n", " "])
    ]
    write_history_csv(frame(spark, "quote_history", rows), str(tmp_path))
    unpacked_df, packed_df = (
        CsvHistory(str(tmp_path)).read(spark, packed=packed) for packed in (False, True)
    )
    assert packed_df.columns == ["code", "line_no", "ngay", PACKED_COLUMN, "run_id"]
    assert_same_rows(
        unpack_measures(packed_df).select(unpacked_df.columns).collect(),
        unpacked_df.collect(),
    )
