"""Test data builders. All symbols and prices are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quoteloom.schema import WAREHOUSE_NUMERIC_COLUMNS
from quoteloom.sources.tables import SCHEMAS, table_path

NOON = datetime(2024, 12, 2, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_wire_quote(
    code: str | None = "AAA", day: str | None = "02/01/2024", **overrides: object
) -> dict:
    return {
        "Ngay": day,
        "GiaDieuChinh": "9.5",
        "GiaDongCua": "10.0",
        "ThayDoi": "-0.5(-4.76 %)",
        "KhoiLuongKhopLenh": "1200",
        "GiaTriKhopLenh": "12000000",
        "KLThoaThuan": "0",
        "GtThoaThuan": "0",
        "GiaMoCua": "10.5",
        "GiaCaoNhat": "10.6",
        "GiaThapNhat": "9.9",
        "code": code,
    } | overrides


def make_message(
    offset: int,
    value: dict | str | bytes | None,
    partition: int = 0,
    sent_at: datetime = NOON,
) -> dict:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "topic": "quotes",
        "partition_no": partition,
        "msg_offset": offset,
        "sent_at": sent_at,
        "msg_key": None,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
    }


def make_page_body(quotes: Iterable[object]) -> str:
    return json.dumps({"Data": {"Data": list(quotes)}, "Success": True})


def attempt(
    page: int,
    body: str | None,
    attempt_no: int = 1,
    status: int | None = 200,
    code: str = "AAA",
    run: int = 1,
) -> dict:
    return {
        "run_id": run,
        "code": code,
        "page_index": page,
        "attempt_no": attempt_no,
        "requested_at": NOON,
        "elapsed_ms": 100,
        "http_status": status,
        "body": body,
    }


def make_history_row(
    line_no: int, code: str = "AAA", day: str | None = "02/01/2024", **overrides: object
) -> dict:
    return {
        name.lower(): value
        for name, value in make_wire_quote(code, day, **overrides).items()
    } | {"line_no": line_no}


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(offset)


def make_store_rows(code: str = "A", first: int = 0, **columns: Iterable) -> list[dict]:
    """Build quote store rows for consecutive days from the given column values."""
    rows = enumerate(zip(*columns.values()), first)
    return [
        {"code": code, "ngay": day(offset), **dict(zip(columns, values))}
        for offset, values in rows
    ]


def make_warehouse_row(
    code: str | None, day_offset: int = 0, **overrides: float | None
) -> dict:
    return {
        "ngay": day(day_offset),
        "code": code,
        **dict.fromkeys(WAREHOUSE_NUMERIC_COLUMNS, 0),
        **overrides,
    }


def make_rows_from_returns(
    code: str, returns: Iterable[float], start: date = date(2024, 1, 1)
) -> list[dict]:
    """Build quote store rows for consecutive days whose adjusted prices produce the given returns."""
    prices = 20 * np.cumprod([1, *(1 + ret for ret in returns)])
    return [
        {"code": code, "ngay": start + timedelta(i), "giadieuchinh": float(price)}
        for i, price in enumerate(prices)
    ]


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def frame(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(folder: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), table_path(str(folder), table))
    return str(folder)


def append_input_file(folder: Path, table: str, rows: Iterable[dict]) -> str:
    """Write the rows to a new Parquet file in a job's input directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )
    return str(folder)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in df.orderBy(*(order_by or [column])).collect()]


def compute_store_returns(data_dir: str) -> pd.DataFrame:
    """Compute quote store returns in pandas as a `ret` column, dropping rows without a return."""
    store = pd.read_parquet(table_path(data_dir, "quote_store")).sort_values(
        ["code", "ngay"]
    )
    valid = store[np.isfinite(store.giadieuchinh) & (store.giadieuchinh > 0)]
    return valid.assign(
        ret=valid.giadieuchinh / valid.groupby("code").giadieuchinh.shift() - 1
    ).dropna(subset="ret")


def generate_mutated_texts(originals, count):
    """Generate fuzz inputs by inserting, replacing or deleting one character in randomly chosen originals."""
    random, mutated = Random(0), []
    for text in random.choices(originals, k=count):
        pos = random.randrange(len(text))
        mutated.append(
            text[:pos]
            + random.choice([*'{}[]":,\\ \n-+.e01', ""])
            + text[pos + random.randint(0, 1) :]
        )
    return mutated
