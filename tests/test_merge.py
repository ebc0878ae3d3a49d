from __future__ import annotations

import pytest

from quoteloom.operators.history import merge, count_rows_by_symbol
from quoteloom.operators.ordering import SLICE_ROWS

STORED = "code string, line_no bigint, ngay string"
INCOMING = "code string, pos int, ngay string"


def test_small_symbols_are_merged_without_scratch_table(spark):
    stored_df = spark.createDataFrame([("A", 7, "b"), ("A", 9, "b")], STORED)
    merged_df = merge(
        stored_df,
        spark.createDataFrame([("A", 1, "c"), ("A", 2, "b"), ("A", 3, "a")], INCOMING),
        ("pos",),
    )
    assert merged_df.inputFiles() == []
    assert sorted(merged_df.select("line_no", "ngay", "pos").collect()) == [
        (1, "b", None),
        (2, "c", 1),
        (3, "a", 3),
    ]


@pytest.mark.parametrize("is_tallied", [False, True])
@pytest.mark.parametrize("code", ["B", None])
def test_large_symbol_is_merged_by_multiple_tasks(spark, code, is_tallied):
    n_days = 6 * SLICE_ROWS
    stored_df = spark.createDataFrame([("A", 7, "1"), (code, 7, "1")], STORED)
    incoming_df = spark.createDataFrame(
        [(code, i, str(i % n_days + 1)) for i in range(n_days + 9)], INCOMING
    )
    row_counts = count_rows_by_symbol(incoming_df) if is_tallied else None
    merged_rows = (
        merge(stored_df, incoming_df, ("pos",), row_counts)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert len(merged_rows) == n_days + 1 and all(
        row.ngay == str(row.line_no) for row in merged_rows
    )
    assert len({row.task for row in merged_rows if row.code == code}) > 1
