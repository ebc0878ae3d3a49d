"""The fixed history file schema, and a decoder that converts a task's batch of files into Arrow columns."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

from quoteloom.operators.csv_files import DATE_FIELD
from quoteloom.schema import MEASURE_COLUMNS, PACKED_COLUMN, WIRE_FIELDS

FILE_COLUMNS = {
    "line_no": "bigint",
    **dict.fromkeys(WIRE_FIELDS, "string"),
    "run_id": "bigint",
}

_STRING_SCHEMA = pa.schema([(name.lower(), pa.string()) for name in FILE_COLUMNS])
_INTEGER_PATTERN = r"(?:[ \t]*[+-]?[0-9]+[ \t]*)?"
_CELL_PATTERNS = {
    "bigint": f'("{_INTEGER_PATTERN}"|{_INTEGER_PATTERN})',
    "string": r'("(?:[^"]|"")*"|(?:[^",\n][^,\n]*)?)',
}
_RECORD_PATTERN = ",".join(
    _CELL_PATTERNS[data_type] for data_type in FILE_COLUMNS.values()
)
_HEADER_PATTERN = ",".join(
    f'(?{"" if name == DATE_FIELD else "i"}:{name}|"{name}")' for name in FILE_COLUMNS
)
_VALID_FILE_PATTERN = (
    rf"\A(?:\r?\n)*{_HEADER_PATTERN}(?:(?:\r?\n)+{_RECORD_PATTERN})*(?:\r?\n)*\z"
)


def get_decoded_schema(packed: bool) -> str:
    """Return the output schema of `decode` as a DDL string."""
    columns = {name.lower(): data_type for name, data_type in FILE_COLUMNS.items()}
    if packed:
        columns = {
            name: data_type
            for name, data_type in columns.items()
            if name not in MEASURE_COLUMNS
        } | {PACKED_COLUMN: "string"}
    return ", ".join(map(" ".join, columns.items()))


def decode(files: pa.RecordBatch, packed: bool) -> Iterator[pa.RecordBatch]:
    """Decode a batch of files (`path`, `text`) into records, with empty cells as null. Raise on a malformed file."""
    try:
        table = _parse_records(files["text"])
    except ValueError as error:
        if len(files) == 1:
            raise ValueError(f"Not a sound history file: {files['path'][0]}") from error
        # Retry each file individually so the error identifies the malformed one.
        for i in range(len(files)):
            yield from decode(files.slice(i, 1), packed)
    else:
        yield from (_pack_measures(table) if packed else table).to_batches()


def _parse_records(texts: pa.Array) -> pa.Table:
    # Validate first, because Arrow's reader would silently repair malformed quoting.
    if not pc.all(pc.match_substring_regex(texts, _VALID_FILE_PATTERN)).as_py():
        raise ValueError("The header or a record does not fit the columns of a history")
    bulk_texts, fallback_texts = [], []
    for text in texts.to_pylist():
        # Arrow's reader treats a lone carriage return as a line break, and may not handle NUL correctly.
        (fallback_texts if "\r" in text or "\0" in text else bulk_texts).append(
            text.lstrip("\r\n").partition("\n")[2]
        )
    table = pa.concat_tables(
        [
            _read_in_bulk("\n".join(bulk_texts)),
            _read_row_by_row("\n".join(fallback_texts)),
        ]
    )
    for i, (name, data_type) in enumerate(FILE_COLUMNS.items()):
        if data_type == "bigint":
            table = table.set_column(
                i, name, pc.ascii_trim(table[name], " \t+").cast(pa.int64())
            )
    return table


def _read_in_bulk(csv_text: str) -> pa.Table:
    content = f"{','.join(_STRING_SCHEMA.names)}\n{csv_text}\n".encode()
    return csv.read_csv(
        pa.BufferReader(content),
        csv.ReadOptions(use_threads=False, block_size=len(content)),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            check_utf8=False,
            column_types=_STRING_SCHEMA,
            null_values=[""],
            strings_can_be_null=True,
        ),
    )


def _read_row_by_row(csv_text: str) -> pa.Table:
    def unquote_cell(cell: str) -> str | None:
        return (cell[1:-1].replace('""', '"') if cell.startswith('"') else cell) or None

    rows = [
        dict(zip(_STRING_SCHEMA.names, map(unquote_cell, cells)))
        for cells in re.findall(_RECORD_PATTERN, csv_text)
    ]
    return pa.Table.from_pylist(rows, _STRING_SCHEMA)


def _pack_measures(table: pa.Table) -> pa.Table:
    cells = (
        _quote_cells(table[name].combine_chunks().fill_null(""))
        for name in MEASURE_COLUMNS
    )
    return table.drop_columns(list(MEASURE_COLUMNS)).append_column(
        PACKED_COLUMN, pc.binary_join_element_wise(*cells, ",")
    )


def _quote_cells(cells: pa.Array) -> pa.Array:
    needs_quotes = pc.match_substring_regex(cells, '[",\r\n]')
    if not needs_quotes.true_count:
        return cells
    quoted_cells = pc.binary_join_element_wise(
        '"', pc.replace_substring(cells, '"', '""'), '"', ""
    )
    return pc.if_else(needs_quotes, quoted_cells, cells)
