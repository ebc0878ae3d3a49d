"""Column expressions that split the full text of a CSV file into records and cells.

Spark's CSV reader applies one schema to every file and repairs malformed quoting. Files of unknown origin must instead
be parsed with their own header, stopping at the first malformed record, which these expressions support.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_PLAIN_CELL = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_CELL = rf"(?>{_QUOTED_CELL}|{_PLAIN_CELL})"

# \G anchors each match to the end of the previous one, so no input is skipped. If a record cannot be parsed, the
# second alternative consumes the remaining text and leaves the capture group empty.
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)(?:({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)|(?s:.++))"
_NEXT_CELL = rf"\G({_CELL}),"
_CHARS_REQUIRING_QUOTES = '",\r\n'


def split_records(text: Column) -> Column:
    """Split CSV text into records, each an array of cells, skipping empty lines.

    Parsing stops at a record with an unclosed quote or text after a closing quote. That record becomes an empty array.
    """
    return transform(regexp_extract_all(text, lit(_NEXT_RECORD)), split_cells)


def join_cells(cells: Column) -> Column:
    """Serialize a string array as a CSV record, quoting where needed. Nulls become empty cells."""
    any_needs_quotes = _needs_quotes(array_join(cells, ""))
    return array_join(
        when(any_needs_quotes, transform(cells, quote_cell)).otherwise(cells), ",", ""
    )


def join_columns(columns: Sequence[Column]) -> Column:
    """Serialize separate columns like `join_cells`, without building an array for each row."""
    cells = [coalesce(column, lit("")) for column in columns]
    quoted_record = concat_ws(",", *map(quote_cell, cells))
    return when(_needs_quotes(concat(*cells)), quoted_record).otherwise(
        concat_ws(",", *cells)
    )


def quote_cell(cell: Column) -> Column:
    """Quote and escape a CSV cell if needed."""
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(_needs_quotes(cell), quoted).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted cells."""
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_CELL))
    return (
        when(record == "", array())
        .when(record.contains('"'), transform(raw_cells, _unquote))
        .otherwise(split(record, ","))
    )


def _needs_quotes(text: Column) -> Column:
    return reduce(or_, map(text.contains, _CHARS_REQUIRING_QUOTES))


def _unquote(cell: Column) -> Column:
    content = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )
