"""Per-symbol technical indicators. Each needs a single shuffle, by symbol."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    posexplode,
    product,
    size,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    try_sum,
    unix_date,
    when,
)

from quoteloom.analytics.arrays import RaggedArray
from quoteloom.analytics.series import (
    symbol_date_window,
    trailing_window,
    lag_by_date,
    prices,
    returns,
    row_no,
    preceding_window,
    get_valid_volumes,
)
from quoteloom.functions.numbers import (
    sum_columns,
    finite_or_null,
    is_positive,
    non_negative_or_null,
    positive_or_null,
)
from quoteloom.operators.trading_days import TradingDays
from quoteloom.schema import QUOTE_KEY

TRADING_DAYS_PER_YEAR = 252


def daily_returns(store: DataFrame) -> DataFrame:
    """Compute simple and log returns since the previous price, and the cumulative return since the first."""
    price = col("price")
    ratio = price / lag_by_date(price)
    return prices(store).withColumns(
        {
            "daily_return": ratio - 1,
            "log_return": log(ratio),
            "days_since": datediff("ngay", lag_by_date("ngay")),
            "total_return": price / first(price).over(symbol_date_window()) - 1,
        }
    )


def signed_changes(store: DataFrame) -> DataFrame:
    """Infer each stored change's sign from the previous price, and compute its percentage of the previous close."""
    price = positive_or_null("giadieuchinh")
    change = col("signed_change")
    prev_price = last(price, ignorenulls=True).over(preceding_window())
    magnitude = F.abs(finite_or_null("thaydoi"))
    signed = (
        when(magnitude == 0, 0.0)
        .when(price > prev_price, magnitude)
        .when(price < prev_price, -magnitude)
    )
    percent = when(
        is_positive("giadongcua"), 100 * change / positive_or_null("close_before")
    )
    return (
        store.withColumn("signed_change", signed)
        .withColumn("close_before", col("giadongcua") - change)
        .select(*QUOTE_KEY, change, percent.alias("change_pct"))
    )


def period_candles(
    store: DataFrame, grains: tuple[str, ...] = ("week", "month", "year")
) -> DataFrame:
    """Aggregate OHLCV candles per symbol and calendar period, using only finite, positive prices."""
    periods = (
        struct(lit(grain).alias("grain"), trunc("ngay", grain).alias("period_start"))
        for grain in grains
    )
    day = col("ngay")
    return (
        store.select("*", inline(array(*periods)))
        .groupBy("code", "grain", "period_start")
        .agg(
            count("*").alias("n_days"),
            min_by("giamocua", when(is_positive("giamocua"), day)).alias("open_price"),
            F.max(positive_or_null("giacaonhat")).alias("high_price"),
            F.min(positive_or_null("giathapnhat")).alias("low_price"),
            max_by("giadongcua", when(is_positive("giadongcua"), day)).alias(
                "close_price"
            ),
            try_sum(non_negative_or_null("khoiluongkhoplenh")).alias("matched_volume"),
            F.sum(non_negative_or_null("giatrikhoplenh")).alias("matched_value"),
        )
    )


def moving_average_signals(
    store: DataFrame, short: int = 20, long: int = 50
) -> DataFrame:
    """Compute short and long moving averages, and flag rows where the short one crosses 'up' or 'down'."""
    means = {
        f"mean_{n}": when(row_no() >= n, avg("price").over(trailing_window(n)))
        for n in (short, long)
    }
    short_mean, long_mean = map(col, means)
    # The tolerance prevents floating-point noise on flat prices from triggering a crossover.
    is_above = short_mean - long_mean > 1e-9 * long_mean
    was_above = lag_by_date(is_above)
    crossover = when(is_above & ~was_above, "up").when(~is_above & was_above, "down")
    return prices(store).withColumns(means).withColumn("crossing", crossover)


def crossover_trades(store: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Backtest buying at the first price after an 'up' crossover and selling at the first after the next 'down'.

    Open positions are marked to the symbol's last price. Growth is compounded over a symbol's trades and compared
    with buy-and-hold from its first entry.
    """
    signals = moving_average_signals(store, short, long)
    orders = signals.withColumns(
        {
            "signal": lag_by_date("crossing"),
            "is_last": lead("ngay").over(symbol_date_window()).isNull(),
        }
    )
    # Crossovers alternate, so the row after an entry is either its exit or the last price.
    trade_events = orders.filter(col("signal").isNotNull() | col("is_last"))
    exit_day, exit_price = (
        coalesce(lead(name).over(symbol_date_window()), name)
        for name in ("ngay", "price")
    )
    is_open = lead("signal").over(symbol_date_window()).isNull()
    trades = trade_events.withColumns(
        {"exit_day": exit_day, "exit_price": exit_price, "is_open": is_open}
    )
    growth = col("exit_price") / col("price")
    return trades.filter(col("signal") == "up").select(
        "code",
        col("ngay").alias("entry_day"),
        col("price").alias("entry_price"),
        *("exit_day", "exit_price", "is_open"),
        (growth - 1).alias("trade_return"),
        product(growth).over(symbol_date_window()).alias("strategy_growth"),
        (col("exit_price") / first("price").over(symbol_date_window())).alias(
            "hold_growth"
        ),
    )


def rolling_volatility(
    store: DataFrame, spans: tuple[int, ...] = (20, 60)
) -> DataFrame:
    """Compute the annualised rolling standard deviation of returns, starting once the shortest window is full."""
    annual_factor = math.sqrt(TRADING_DAYS_PER_YEAR)
    volatilities = {
        f"volatility_{n}": when(
            row_no() >= n, stddev_samp("ret").over(trailing_window(n)) * annual_factor
        )
        for n in spans
    }
    return (
        returns(store)
        .withColumns(volatilities)
        .filter(col(f"volatility_{min(spans)}").isNotNull())
        .drop("ret")
    )


def yearly_highs_lows(store: DataFrame, lookback_days: int = 52 * 7) -> DataFrame:
    """Compute the rolling high and low over `lookback_days`, and flag prices that set a strictly new high or low.

    A sliding frame would be re-aggregated for every row. Instead, dates are bucketed into periods of that length and
    each price gets a copy shifted forward by one period. A row's lookback window is then the original prices before
    it in its period plus the shifted copies from its date to the end of that period.
    """
    price = col("price")
    is_shifted = col("is_echo")
    timeline = (
        prices(store)
        .repartition("code")
        .withColumn("is_echo", explode(lit([False, True])))
        .withColumn("day", unix_date("ngay") + is_shifted.cast("int") * lookback_days)
        .withColumn("period", floor(col("day") / lookback_days))
    )
    period_window = Window.partitionBy("code", "period")
    segments = [
        (
            when(~is_shifted, price),
            period_window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1),
        ),
        (when(is_shifted, price), period_window.orderBy(desc("day"))),
    ]
    high = greatest(*(F.max(value).over(frame) for value, frame in segments))
    low = least(*(F.min(value).over(frame) for value, frame in segments))
    extremes = {
        "n_past": sum_columns(count(value).over(frame) for value, frame in segments),
        "high_52w": greatest(high, price),
        "low_52w": least(low, price),
        "is_new_high": (price > high).eqNullSafe(True),
        "is_new_low": (price < low).eqNullSafe(True),
    }
    return (
        timeline.withColumns(extremes)
        .filter(~is_shifted)
        .select(*QUOTE_KEY, price, *extremes)
    )


def max_drawdown(store: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    price = col("price")
    peak = col("peak")
    day = col("ngay")
    drawdowns = (
        prices(store)
        .withColumn("peak", F.max(price).over(symbol_date_window()))
        .withColumn("drawdown", 1 - price / peak)
    )
    worst_drawdown = F.min(struct((-col("drawdown")).alias("gain"), day, peak)).over(
        Window.partitionBy("code")
    )
    trough_day = col("worst.ngay")
    peak_before_trough = col("worst.peak")
    has_drawdown = col("worst.gain") < 0
    return (
        drawdowns.withColumn("worst", worst_drawdown)
        .groupBy("code")
        .agg(
            F.max("drawdown").alias("max_drawdown"),
            F.min(when(has_drawdown & (price == peak_before_trough), day)).alias(
                "peak_day"
            ),
            F.min(when(has_drawdown, trough_day)).alias("trough_day"),
            F.min(
                when(
                    has_drawdown & (day > trough_day) & (price >= peak_before_trough),
                    day,
                )
            ).alias("recovery_day"),
        )
    )


def volume_spikes(store: DataFrame, span: int = 20, factor: float = 5) -> DataFrame:
    """Return the days whose matched volume is at least `factor` times the median of the previous `span` days."""
    volume = col("volume")
    baseline = col("usual_volume")
    recent = col("recent")
    median = (get(recent, (span - 1) // 2).cast("double") + get(recent, span // 2)) / 2
    return (
        get_valid_volumes(store)
        .withColumn("recent", collect_list(volume).over(preceding_window(span)))
        .filter((size(recent) == span) & (volume >= array_min(recent) * float(factor)))
        .withColumn("recent", sort_array(recent))
        .withColumn("usual_volume", median)
        .filter((baseline > 0) & (volume >= factor * baseline))
        .select(
            *QUOTE_KEY,
            volume.alias("matched_volume"),
            baseline,
            (volume / baseline).alias("ratio"),
        )
    )


def adjustment_events(store: DataFrame, tolerance: float = 0.020001) -> DataFrame:
    """Detect jumps in the adjustment factor (adjusted price / close) caused by splits, dividends or bad closes."""
    factor = col("giadieuchinh") / col("giadongcua")
    return (
        store.filter(is_positive("giadieuchinh") & is_positive("giadongcua"))
        .select(
            *QUOTE_KEY,
            lag_by_date("ngay").alias("previous_day"),
            lag_by_date(factor).alias("factor_before"),
            factor.alias("factor_after"),
        )
        .withColumn("jump", try_divide("factor_after", "factor_before"))
        .filter(F.abs(col("jump") - 1) > tolerance)
    )


def filled_daily_panel(store: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill prices over every trading day from a symbol's first price to its last."""
    day = col("ngay")
    intervals = prices(store).withColumn(
        "held_until", coalesce(date_sub(lead(day).over(symbol_date_window()), 1), day)
    )
    return (
        TradingDays(calendar)
        .spread(intervals, day, col("held_until"))
        .select(
            "code",
            col("open_day").alias("ngay"),
            "price",
            day.alias("price_day"),
            (day < col("open_day")).alias("is_filled"),
        )
    )


def ema_macd(
    store: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, the MACD line and its signal line over the full price history."""

    def compute_macd(price: RaggedArray) -> list[np.ndarray]:
        # Track each EMA as an offset from the price, which is exactly 0 when prices are flat.
        fast_offset, slow_offset = (
            price.decayed_sums(-decay * _price_changes(price), decay)
            for decay in (_ema_decay(fast), _ema_decay(slow))
        )
        macd = fast_offset - slow_offset
        macd_signal = price.decayed_sums(
            (1 - _ema_decay(signal)) * macd, _ema_decay(signal)
        )
        return [
            price.values + fast_offset,
            price.values + slow_offset,
            macd,
            macd_signal,
        ]

    return _apply_recurrence(
        prices(store),
        compute_macd,
        [f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal"],
    )


def relative_strength(store: DataFrame, span: int = 14) -> DataFrame:
    """Compute the RSI with Wilder's smoothing, seeded with the mean gain and loss of the first `span` changes."""

    def wilder_smooth(price: RaggedArray) -> list[np.ndarray]:
        means = []
        for direction in (1, -1):
            scaled_changes = np.maximum(direction * _price_changes(price), 0) / span
            seeds = price.sums(np.where(price.steps <= span, scaled_changes, 0))[
                price.series
            ]
            inputs = np.select(
                [price.steps > span, price.steps == span], [scaled_changes, seeds], 0.0
            )
            means.append(price.decayed_sums(inputs, (span - 1) / span))
        return means

    means = _apply_recurrence(
        prices(store), wilder_smooth, ["mean_gain", "mean_loss"], skip=span
    )
    return means.withColumn(
        "rsi", 100 * try_divide("mean_gain", col("mean_gain") + col("mean_loss"))
    )


def _ema_decay(span: int) -> float:
    return 1 - 2 / (span + 1)


def _price_changes(price: RaggedArray) -> np.ndarray:
    return np.where(price.steps > 0, np.diff(price.values, prepend=0), 0)


def _apply_recurrence(
    prices_df: DataFrame,
    recurrence: Callable[[RaggedArray], list[np.ndarray]],
    output_cols: list[str],
    skip: int = 0,
) -> DataFrame:
    """Apply a recurrence to each symbol's prices in a batched Arrow UDF, since window frames cannot express it."""

    def apply_batch(series: pa.Array) -> pa.Array:
        price = RaggedArray(series)
        return price.to_lists(
            pa.StructArray.from_arrays(recurrence(price), output_cols)
        )

    recurrence_udf = arrow_udf(
        apply_batch,
        f"array<struct<{', '.join(f'{name}: double' for name in output_cols)}>>",
    )
    series = prices_df.groupBy("code").agg(
        sort_array(collect_list(struct("ngay", "price"))).alias("points")
    )
    computed = series.select(
        "code", "points.ngay", recurrence_udf("points.price").alias("line")
    )
    points = computed.select(
        "code", posexplode(arrays_zip("ngay", "line")).alias("step", "point")
    )
    return points.filter(col("step") >= skip).select(
        "code", "point.ngay", "point.line.*"
    )
