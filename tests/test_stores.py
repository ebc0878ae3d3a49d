from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import raise_error
from quoteloom.sources.stores import ParquetAppendTable, ParquetKeyedTable
from tests.builders import collect_column

SCHEMA = "code string, ngay date, price double"


def prices(spark, price_by_code):
    return spark.createDataFrame(
        [(code, date(2024, 1, 2), price) for code, price in price_by_code.items()],
        SCHEMA,
    )


def content(spark, table):
    return sorted((row.code, row.price) for row in table.read(spark).collect())


@pytest.fixture
def parquet_table(tmp_path):
    return ParquetKeyedTable(str(tmp_path / "table"), SCHEMA)


def test_replace_and_compact(spark, parquet_table):
    assert content(spark, parquet_table) == []
    parquet_table.upsert(prices(spark, {"gone": 0.0}))
    parquet_table.replace(prices(spark, {"A": 1.0, "B": 2.0}))
    base_write_no = parquet_table.last_write_no(spark)
    parquet_table.upsert(prices(spark, {"B": 2.0, "C": 3.0}))
    assert collect_column(
        parquet_table.read_outcomes(spark, base_write_no), "outcome", "code"
    ) == ["kept", "replaced", "inserted"]

    parquet_table.compact(spark)
    assert content(spark, parquet_table) == [("A", 1.0), ("B", 2.0), ("C", 3.0)]
    assert collect_column(
        parquet_table.read_outcomes(spark, base_write_no), "outcome", "code"
    ) == ["kept", "replaced", "inserted"]
    with pytest.raises(ValueError, match="replaced"):
        parquet_table.read_outcomes(spark, base_write_no - 1)


def test_max_upserts_triggers_compaction(spark, tmp_path):
    table = ParquetKeyedTable(str(tmp_path), SCHEMA, max_upserts=2)
    for code in "ABC":
        table.upsert(prices(spark, {code: 1.0}))
    assert content(spark, table) == [("A", 1.0), ("B", 1.0), ("C", 1.0)]
    assert table.superseded_folders(spark) == [
        f"{tmp_path}/write_no=1",
        f"{tmp_path}/write_no=2",
    ]
    table.upsert(prices(spark, {"B": 2.0}))
    assert collect_column(table.read_outcomes(spark, 2), "outcome", "code") == [
        "kept",
        "replaced",
        "inserted",
    ]


def test_failed_write_is_not_visible_to_readers(spark, parquet_table):
    parquet_table.upsert(prices(spark, {"A": 1.0}))
    with pytest.raises(Exception, match="lost"):
        parquet_table.replace(
            prices(spark, {"A": 2.0}).withColumn(
                "price", raise_error("lost").cast("double")
            )
        )
    parquet_table.upsert(prices(spark, {"B": 2.0}))
    assert content(spark, parquet_table) == [("A", 1.0), ("B", 2.0)]


def test_append_with_batch_id_is_idempotent_after_partial_write(spark, tmp_path):
    table = ParquetAppendTable(str(tmp_path), SCHEMA)
    df = prices(spark, {"A": 1.0})
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        f"{tmp_path}/batch-7/try-cut"
    )
    assert table.read(spark).count() == 0
    for batch_id in ("7", "7", None, None):
        table.append(df, batch_id)
    assert table.read(spark).count() == 3
