from __future__ import annotations

import pytest

from quoteloom.jobs.end_to_end import fetch_to_stores
from quoteloom.plans import workspace
from quoteloom.schema import CLEAN_SCHEMA
from tests.builders import (
    attempt,
    day,
    frame,
    make_page_body,
    make_warehouse_row,
    make_wire_quote,
)


@pytest.fixture(scope="module")
def account(spark, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("flow")
    topic = workspace.create_topic(spark)
    store = workspace.create_keyed_table(spark, "store", CLEAN_SCHEMA)
    # The malformed message and invalid values are synthetic test data.
    topic.publish(
        spark.createDataFrame(
            [("key", "{broken")] * 2, "msg_key string, msg_value string"
        )
    )
    quotes_by_code = {
        "AAA": [
            make_wire_quote(),
            make_wire_quote(),
            make_wire_quote(day="2/1/2024"),
            make_wire_quote(day="03/01/2024", GiaDongCua="x"),
        ],
        "BBB": [make_wire_quote(day=None)],
        "": [make_wire_quote()],
    }
    attempts = [
        attempt(1, make_page_body(quotes), code=code)
        for code, quotes in quotes_by_code.items()
    ]
    warehouse = workspace.create_warehouse(spark)
    quarantine = workspace.create_quarantine(spark)
    warehouse.append(frame(spark, "warehouse_prices", [make_warehouse_row("UNSENT")]))
    sinks = topic, store, warehouse, quarantine
    return fetch_to_stores(
        frame(spark, "fetch_attempts", attempts),
        f"{work_dir}/csv",
        *sinks,
        f"{work_dir}/progress",
    )


def test_summary_includes_only_published_symbols_and_null_symbol_is_unmatched(account):
    assert account.orderBy("code").collect() == [
        (None, 2, 0, 0, 0, None, None),
        ("", 1, 1, 1, 0, day(1), 10.0),
        ("AAA", 3, 2, 2, 1, day(2), None),
        ("BBB", 1, 0, 0, 1, None, None),
    ]


def test_summary_plan_has_one_shuffle_and_no_join(account, capsys):
    account.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
