"""Per-symbol technical indicator queries, computed from adjusted prices and volumes in the keyed store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import indicators
from quoteloom.plans import shared_sql as sql
from quoteloom.plans import workspace
from quoteloom.sources.tables import read_table, read_tables


def _read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_store")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative returns for each symbol."""
    return indicators.daily_returns(_read_store(spark, data_dir))


DAILY_RETURNS_SQL = f"""
WITH {sql.RETURNS}
SELECT code, ngay, price, price / lag(price) OVER w - 1 AS daily_return, ln(price / lag(price) OVER w) AS log_return,
  (ngay - lag(ngay) OVER w)::INT AS days_since, price / first(price) OVER w - 1 AS total_return
FROM prices WINDOW w AS (PARTITION BY code ORDER BY ngay)
"""


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into weekly, monthly and yearly OHLCV candles for charting."""
    return indicators.period_candles(_read_store(spark, data_dir))


PERIOD_CANDLES_SQL = f"""
SELECT code, grain, date_trunc(grain, ngay)::DATE AS period_start, {sql.candle_aggregates},
  sum(giatrikhoplenh) FILTER (isfinite(giatrikhoplenh) AND giatrikhoplenh >= 0) AS matched_value
FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM quote_store) GROUP BY ALL
"""


def moving_average_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day and 50-day moving averages and their crossover signals."""
    return indicators.moving_average_signals(_read_store(spark, data_dir))


MOVING_AVERAGE_SIGNALS_SQL = f"""
WITH {sql.RETURNS},
means AS (
  SELECT code, ngay, price,
    CASE WHEN row_number() OVER w >= 20 THEN avg(price) OVER (w ROWS 19 PRECEDING) END AS mean_20,
    CASE WHEN row_number() OVER w >= 50 THEN avg(price) OVER (w ROWS 49 PRECEDING) END AS mean_50,
    (mean_20 - mean_50 > 1e-9 * mean_50)::INT AS above
  FROM prices WINDOW w AS (PARTITION BY code ORDER BY ngay))
SELECT * EXCLUDE (above),
  CASE above - lag(above) OVER (PARTITION BY code ORDER BY ngay) WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS crossing
FROM means
"""


def backtest_crossover_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving average crossover, returning each trade with compounded growth versus buy-and-hold."""
    return indicators.crossover_trades(_read_store(spark, data_dir))


BACKTEST_CROSSOVER_TRADES_SQL = f"""
WITH orders AS (
  SELECT code, ngay, price, lag(crossing) OVER (w ORDER BY ngay) AS signal, max(ngay) OVER w AS last_day,
    arg_max(price, ngay) OVER w AS last_price
  FROM ({MOVING_AVERAGE_SIGNALS_SQL}) WINDOW w AS (PARTITION BY code))
SELECT b.code, b.ngay AS entry_day, b.price AS entry_price, coalesce(s.ngay, b.last_day) AS exit_day,
  coalesce(s.price, b.last_price) AS exit_price, s.ngay IS NULL AS is_open, exit_price / b.price - 1 AS trade_return,
  product(exit_price / b.price) OVER t AS strategy_growth, exit_price / first(b.price) OVER t AS hold_growth
FROM (FROM orders WHERE signal = 'up') b
ASOF LEFT JOIN (FROM orders WHERE signal = 'down') s ON b.code = s.code AND b.ngay < s.ngay
WINDOW t AS (PARTITION BY b.code ORDER BY b.ngay)
"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's annualised volatility over rolling windows of 20 and 60 returns."""
    return indicators.rolling_volatility(_read_store(spark, data_dir))


ROLLING_VOLATILITY_SQL = f"""
WITH {sql.RETURNS}
SELECT code, ngay, stddev_samp(ret) OVER (w ROWS 19 PRECEDING) * sqrt(252) AS volatility_20,
  CASE WHEN row_number() OVER w >= 60 THEN stddev_samp(ret) OVER (w ROWS 59 PRECEDING) * sqrt(252) END AS volatility_60
FROM returns WINDOW w AS (PARTITION BY code ORDER BY ngay) QUALIFY row_number() OVER w >= 20
"""


def yearly_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with its symbol's 52-week high and low, flagging new highs and lows."""
    return indicators.yearly_highs_lows(_read_store(spark, data_dir))


YEARLY_HIGHS_LOWS_SQL = f"""
WITH {sql.RETURNS}
SELECT code, ngay, price, count(*) OVER w AS n_past,
  greatest(price, max(price) OVER w) AS high_52w, least(price, min(price) OVER w) AS low_52w,
  coalesce(price > max(price) OVER w, false) AS is_new_high, coalesce(price < min(price) OVER w, false) AS is_new_low
FROM prices
WINDOW w AS (PARTITION BY code ORDER BY ngay RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    return indicators.max_drawdown(_read_store(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.RETURNS},
falls AS (
  SELECT code, ngay, max(price) OVER (PARTITION BY code ORDER BY ngay) AS peak, 1 - price / peak AS fall FROM prices),
worst AS (FROM falls QUALIFY row_number() OVER (PARTITION BY code ORDER BY fall DESC, ngay) = 1)
SELECT code, fall AS max_drawdown,
  (SELECT min(ngay) FROM prices p WHERE p.code = w.code AND fall > 0 AND price = peak) AS peak_day,
  CASE WHEN fall > 0 THEN ngay END AS trough_day,
  (SELECT min(ngay) FROM prices p
    WHERE p.code = w.code AND fall > 0 AND price >= peak AND p.ngay > w.ngay) AS recovery_day
FROM worst w
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a symbol's matched volume is far above its trailing median."""
    return indicators.volume_spikes(_read_store(spark, data_dir))


VOLUME_SPIKES_SQL = """
SELECT code, ngay, khoiluongkhoplenh AS matched_volume, median(khoiluongkhoplenh::DOUBLE) OVER w AS usual_volume,
  matched_volume / usual_volume AS ratio
FROM quote_store WHERE khoiluongkhoplenh >= 0
WINDOW w AS (PARTITION BY code ORDER BY ngay ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 20 AND usual_volume > 0 AND matched_volume >= 5 * usual_volume
"""


def adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits, dividends and bad closes from jumps in the adjustment factor (adjusted price / close)."""
    return indicators.adjustment_events(_read_store(spark, data_dir))


ADJUSTMENT_EVENTS_SQL = f"""
WITH {sql.RETURNS}
SELECT code, ngay, lag(ngay) OVER w AS previous_day, lag(price / giadongcua) OVER w AS factor_before,
  price / giadongcua AS factor_after, factor_after / factor_before AS jump
FROM prices WHERE {sql.is_positive("giadongcua")}
WINDOW w AS (PARTITION BY code ORDER BY ngay) QUALIFY abs(jump - 1) > 0.020001
"""


def filled_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price panel with one row per symbol and trading day, forward-filling missing prices."""
    schema = "code string, ngay date, price double, price_day date, is_filled boolean"
    panel = workspace.create_keyed_table(spark, "panel", schema)
    panel.replace(
        indicators.filled_daily_panel(
            *read_tables(spark, data_dir, "quote_store", "market_calendar")
        )
    )
    return panel.read(spark)


FILLED_DAILY_PANEL_SQL = f"""
WITH {sql.RETURNS},
spans AS (SELECT code, min(ngay) AS first_day, max(ngay) AS last_day FROM prices GROUP BY code),
days AS (SELECT code, cal_date FROM spans JOIN market_calendar ON is_open AND cal_date BETWEEN first_day AND last_day)
SELECT d.code, cal_date AS ngay, price, p.ngay AS price_day, p.ngay < cal_date AS is_filled
FROM days d ASOF JOIN prices p ON d.code = p.code AND cal_date >= p.ngay
"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and its signal line over each symbol's full history."""
    return indicators.ema_macd(_read_store(spark, data_dir))


EMA_MACD_SQL = f"""
WITH {sql.RETURNS},
averages AS (
  SELECT code, ngay, list_reduce(so_far, lambda ema, x: ema + (x - ema) * 2 / 13) AS ema_12,
    list_reduce(so_far, lambda ema, x: ema + (x - ema) * 2 / 27) AS ema_26, ema_12 - ema_26 AS macd
  FROM (SELECT *, list(price) OVER (PARTITION BY code ORDER BY ngay) AS so_far FROM prices))
SELECT *, list_reduce(list(macd) OVER w, lambda ema, x: ema + (x - ema) * 2 / 10) AS macd_signal
FROM averages WINDOW w AS (PARTITION BY code ORDER BY ngay)
"""


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI) with Wilder smoothing over each symbol's full history."""
    return indicators.relative_strength(_read_store(spark, data_dir))


RELATIVE_STRENGTH_SQL = f"""
WITH {sql.RETURNS},
changes AS (
  SELECT *, price - lag(price) OVER (PARTITION BY code ORDER BY ngay) AS change FROM prices QUALIFY change IS NOT NULL),
moves AS (
  SELECT code, ngay, list(greatest(change, 0)) OVER w AS gain, list(greatest(-change, 0)) OVER w AS loss
  FROM changes WINDOW w AS (PARTITION BY code ORDER BY ngay))
SELECT code, ngay,
  list_reduce([list_avg(gain[:14])] || gain[15:], lambda mean, x: (13 * mean + x) / 14) AS mean_gain,
  list_reduce([list_avg(loss[:14])] || loss[15:], lambda mean, x: (13 * mean + x) / 14) AS mean_loss,
  100 * mean_gain / nullif(mean_gain + mean_loss, 0) AS rsi
FROM moves WHERE len(gain) >= 14
"""
