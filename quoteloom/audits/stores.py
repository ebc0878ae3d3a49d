"""Data quality audits for the keyed store and the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from quoteloom.functions.numbers import any_of, truncate_toward_zero, finite_or_null
from quoteloom.operators.trading_days import TradingDays, open_days
from quoteloom.operators.versions import deduplicate_quotes
from quoteloom.schema import (
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
    QUOTE_KEY,
    VOLUME_COLUMNS,
    get_warehouse_name,
)


def reconcile(store: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return quotes that are missing from either table or differ after normalizing for the loaders' parsing rules."""
    store_row = col("store")
    warehouse_row = col("warehouse")
    normalized = struct(
        *(_normalize_store_measure(name).alias(name) for name in MEASURE_COLUMNS)
    )
    joined = store.select(*QUOTE_KEY, struct(*MEASURE_COLUMNS).alias("store")).join(
        deduplicate_quotes(warehouse).select(*QUOTE_KEY, normalized.alias("warehouse")),
        list(QUOTE_KEY),
        "full",
    )
    status = (
        when(warehouse_row.isNull(), "store_only")
        .when(store_row.isNull(), "warehouse_only")
        .otherwise("differs")
    )
    diff_fields = concat_ws(
        ",",
        *(when(~store_row[c].eqNullSafe(warehouse_row[c]), c) for c in MEASURE_COLUMNS),
    )
    return joined.filter(~store_row.eqNullSafe(warehouse_row)).select(
        *QUOTE_KEY,
        status.alias("status"),
        when(status == "differs", diff_fields).alias("field_names"),
    )


def _normalize_store_measure(measure: str) -> Column:
    column = get_warehouse_name(measure)
    if measure in VOLUME_COLUMNS:
        return truncate_toward_zero(column)
    return F.abs(column) if measure == "thaydoi" else col(column)


def rows_per_symbol(store: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return each symbol's row count and latest date in both tables. Warehouse rows with no symbol form one group."""
    days = store.select(*QUOTE_KEY).unionByName(
        warehouse.groupBy(*QUOTE_KEY).count(), allowMissingColumns=True
    )
    in_store = col("count").isNull()
    return days.groupBy("code").agg(
        count_if(in_store).alias("store_rows"),
        zeroifnull(F.sum("count")).alias("warehouse_rows"),
        count("count").alias("warehouse_days"),
        F.max(when(in_store, col("ngay"))).alias("store_last_day"),
        F.max(when(~in_store, col("ngay"))).alias("warehouse_last_day"),
    )


def rule_violations(store: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per stored quote and violated daily bar rule. Comparison rules ignore missing values."""
    values = {name: finite_or_null(name) for name in MEASURE_COLUMNS}
    high = values["giacaonhat"]
    low = values["giathapnhat"]
    rules = {
        "missing_value": any_of(values[name].isNull() for name in MEASURE_COLUMNS),
        "price_not_positive": any_of(values[name] <= 0 for name in PRICE_COLUMNS),
        "negative_amount": any_of(
            values[name] < 0
            for name in (*VOLUME_COLUMNS, "giatrikhoplenh", "gtthoathuan")
        ),
        "high_below_low": high < low,
        "outside_range": any_of(
            (values[name] > high) | (values[name] < low)
            for name in ("giamocua", "giadongcua")
        ),
        "closed_day": col("open_day").isNull(),
    }
    with_calendar = store.join(
        open_days(calendar), col("ngay") == col("open_day"), "left"
    )
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return with_calendar.select(
        *QUOTE_KEY, explode(violations).alias("rule_name")
    ).dropna(subset="rule_name")


def missing_trading_days(store: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing between each symbol's first and last row.

    Gaps are derived from the distance between consecutive rows, which avoids enumerating the missing days.
    """
    day, prev_day = col("day"), col("before")
    window = Window.partitionBy("code").orderBy("ngay")
    is_first_or_last = (
        lag("ngay").over(window).isNull() | lead("ngay").over(window).isNull()
    )
    boundaries = (
        TradingDays(calendar)
        .locate(store.select(*QUOTE_KEY), "ngay", "day")
        .withColumn("is_post", (day["n_through"] > day["n_before"]) | is_first_or_last)
        .filter("is_post")
        .withColumn("before", lag(day).over(window))
    )
    return boundaries.select(
        "code",
        prev_day["next_open"].alias("gap_start"),
        day["previous_open"].alias("gap_end"),
        (day["n_before"] - prev_day["n_through"]).alias("n_days"),
    ).filter(col("n_days") > 0)


def symbol_freshness(
    store: DataFrame, listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count the trading days each listed or quoted symbol lags the store's latest date, capped at its delisting."""
    quote_stats = store.groupBy("code").agg(
        count("*").alias("n_quotes"),
        F.min("ngay").alias("first_day"),
        F.max("ngay").alias("last_day"),
    )
    listed_symbols = listings.select(
        "code", "delisted_on", lit(True).alias("is_listed")
    )
    expected_last_day = least(store.agg(F.max("ngay")).scalar(), col("delisted_on"))
    symbols = quote_stats.join(listed_symbols, "code", "full").withColumn(
        "due_day", expected_last_day
    )

    trading_days = TradingDays(calendar)
    with_calendar = trading_days.locate(
        trading_days.locate(symbols, "last_day", "last"), "due_day", "due"
    )
    days_behind = col("due.n_through") - col("last.n_through")
    return with_calendar.select(
        "code",
        col("is_listed").isNotNull().alias("is_listed"),
        zeroifnull("n_quotes").alias("n_quotes"),
        "first_day",
        "last_day",
        when(days_behind < 0, 0).otherwise(days_behind).alias("days_behind"),
    )
