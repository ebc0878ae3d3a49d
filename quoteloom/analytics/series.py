"""Per-symbol price and return time series, and the windows used to query them.

The store has one row per symbol and date, so each window partition is bounded by the number of calendar days and stays
small however large the store grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    row_number,
    size,
    sort_array,
    struct,
    unix_date,
)

from quoteloom.functions.numbers import is_positive
from quoteloom.schema import QUOTE_KEY


def symbol_date_window() -> WindowSpec:
    return Window.partitionBy("code").orderBy("ngay")


def trailing_window(n_rows: int) -> WindowSpec:
    """Return a window over the last `n_rows` rows, including the current row."""
    return symbol_date_window().rowsBetween(1 - n_rows, 0)


def preceding_window(n_rows: int | None = None) -> WindowSpec:
    """Return a window over the `n_rows` rows before the current row, or all preceding rows by default."""
    return symbol_date_window().rowsBetween(
        -n_rows if n_rows else Window.unboundedPreceding, -1
    )


def lag_by_date(column: str | Column, offset: int = 1) -> Column:
    return lag(column, offset).over(symbol_date_window())


def row_no() -> Column:
    return row_number().over(symbol_date_window())


def prices(store: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the adjusted price as `price`, keeping only rows where it is finite and positive."""
    return store.filter(is_positive("giadieuchinh")).select(
        *QUOTE_KEY, col("giadieuchinh").alias("price"), *extra_cols
    )


def returns(store: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute the simple return between consecutive prices as `ret`, assigned to the later date regardless of gaps."""
    returns_df = prices(store, *extra_cols).withColumn(
        "ret", col("price") / lag_by_date("price") - 1
    )
    return returns_df.filter(col("ret").isNotNull()).drop("price")


def get_valid_volumes(store: DataFrame) -> DataFrame:
    """Select the matched volume as `volume`, keeping only rows where it is non-negative."""
    return store.select(*QUOTE_KEY, col("khoiluongkhoplenh").alias("volume")).filter(
        col("volume") >= 0
    )


def build_return_vectors(
    store: DataFrame, min_returns: int, *group_cols: Column
) -> DataFrame:
    """Collect date-ordered arrays of returns (`rets`) and epoch days (`days`) per symbol and `group_cols`."""
    points = sort_array(collect_list(struct(unix_date("ngay").alias("day"), "ret")))
    series = returns(store).groupBy("code", *group_cols).agg(points.alias("points"))
    return (
        series.filter(size("points") >= min_returns)
        .withColumns({"days": col("points.day"), "rets": col("points.ret")})
        .drop("points")
    )
