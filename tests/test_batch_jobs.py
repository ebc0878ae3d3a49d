"""Tests for malformed message handling and idempotency in the warehouse and store jobs."""

from __future__ import annotations

from datetime import date

import pytest

from quoteloom.jobs import store as store_jobs
from quoteloom.schema import CLEAN_SCHEMA
from quoteloom.sources.stores import ParquetKeyedTable
from quoteloom.sources.topics import ParquetTopic
from tests.builders import (
    attempt,
    collect_column,
    append_input_file,
    frame,
    make_history_row,
    make_message,
    make_page_body,
    make_wire_quote,
)

# Synthetic payload that is not valid UTF-8.
MALFORMED_PAYLOAD = b"{\xff"


@pytest.fixture
def topic(tmp_path):
    messages = [
        make_message(1, make_wire_quote(), partition=2),
        make_message(2, make_wire_quote(), partition=0),
        make_message(2, MALFORMED_PAYLOAD, partition=1),
        make_message(2, make_wire_quote(day="2/1/2024", GiaDongCua="11"), partition=2),
    ]
    return ParquetTopic(
        append_input_file(tmp_path / "topic", "quote_messages", messages)
    )


def test_backfill_fills_only_nulls_and_is_idempotent(spark, tmp_path):
    store = ParquetKeyedTable(str(tmp_path), CLEAN_SCHEMA)
    store.replace(
        frame(
            spark,
            "quote_store",
            [{"code": "AAA", "ngay": date(2024, 1, 2), "giadongcua": 0.0}],
        )
    )
    for _ in range(2):
        store_jobs.backfill(
            frame(
                spark,
                "quote_history",
                [make_history_row(2, GiaMoCua="99"), make_history_row(1)],
            ),
            store,
        )
    assert store.read_outcomes(spark, since=2).select(
        "giadongcua", "giamocua", "outcome"
    ).collect() == [(0.0, 10.5, "kept")]


def test_restatement_back_adjusts_for_stock_split_and_is_idempotent(spark, tmp_path):
    store = ParquetKeyedTable(str(tmp_path), CLEAN_SCHEMA)
    stored_prices = enumerate([40.0, None, 20.0, 22.0, 24.0], start=1)
    store.replace(
        frame(
            spark,
            "quote_store",
            [
                {"code": "AAA", "ngay": date(2024, 1, day), "giadieuchinh": price}
                for day, price in stored_prices
            ],
        )
    )
    adjusted_quotes = [
        make_wire_quote(day="05/01/2024", GiaDieuChinh=12),
        make_wire_quote(day="03/01/2024", GiaDieuChinh=10),
    ]
    for _ in range(2):
        store_jobs.restate_adjusted_prices(
            frame(
                spark, "fetch_attempts", [attempt(1, make_page_body(adjusted_quotes))]
            ),
            store,
        )
        assert collect_column(store.read(spark), "giadieuchinh", "ngay") == [
            20.0,
            None,
            10.0,
            22.0,
            12.0,
        ]
