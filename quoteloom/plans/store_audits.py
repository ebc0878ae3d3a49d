"""Queries that audit the keyed store and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.audits import stores as audits
from quoteloom.plans import shared_sql as sql
from quoteloom.schema import MEASURE_COLUMNS, PRICE_COLUMNS
from quoteloom.sources.tables import read_tables


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes that differ between the keyed store and the warehouse, ignoring known type conversion differences."""
    return audits.reconcile(
        *read_tables(spark, data_dir, "quote_store", "warehouse_prices")
    )


RECONCILE_STORES_SQL = f"""
WITH {sql.COMPACTED},
w (code, ngay, {sql.measures}) AS (
  SELECT code, ngay, gia_dieu_chinh, gia_dong_cua, abs(thay_doi_gia), trunc(khoi_luong_khop_lenh), gia_tri_khop_lenh,
    trunc(kl_thoa_thuan), gt_thoa_thuan, gia_mo_cua, gia_cao_nhat, gia_thap_nhat
  FROM compacted)
SELECT code, ngay,
  CASE WHEN w.code IS NULL THEN 'store_only' WHEN s.code IS NULL THEN 'warehouse_only' ELSE 'differs' END AS status,
  CASE WHEN status = 'differs'
    THEN concat_ws(',', {sql.expand_template("CASE WHEN s.@ IS DISTINCT FROM w.@ THEN '@' END", MEASURE_COLUMNS)})
    END AS field_names
FROM quote_store s FULL JOIN w USING (code, ngay) WHERE field_names IS DISTINCT FROM ''
"""


def quote_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored quotes that violate basic data quality rules for daily bars, which neither loader enforces."""
    return audits.rule_violations(
        *read_tables(spark, data_dir, "quote_store", "market_calendar")
    )


QUOTE_RULE_VIOLATIONS_SQL = f"""
WITH bars AS (SELECT code, ngay, {sql.expand_template(sql.finite_or_null("@") + " AS @", MEASURE_COLUMNS)} FROM quote_store),
checked AS (
  SELECT code, ngay, {sql.expand_template("@ IS NULL", MEASURE_COLUMNS, " OR ")} AS missing_value,
    least({", ".join(PRICE_COLUMNS)}) <= 0 AS price_not_positive,
    least(khoiluongkhoplenh, giatrikhoplenh, klthoathuan, gtthoathuan) < 0 AS negative_amount,
    giacaonhat < giathapnhat AS high_below_low,
    greatest(giamocua, giadongcua) > giacaonhat OR least(giamocua, giadongcua) < giathapnhat AS outside_range,
    ngay NOT IN (SELECT cal_date FROM market_calendar WHERE is_open) AS closed_day
  FROM bars)
SELECT code, ngay, rule_name
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (code, ngay)) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
"""


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of trading days missing within each symbol's stored history, for backfilling."""
    return audits.missing_trading_days(
        *read_tables(spark, data_dir, "quote_store", "market_calendar")
    )


MISSING_TRADING_DAYS_SQL = """
WITH open_days AS (
  SELECT cal_date AS ngay, row_number() OVER (ORDER BY cal_date) AS nth FROM market_calendar WHERE is_open),
spans AS (SELECT code, min(ngay) AS first_day, max(ngay) AS last_day FROM quote_store GROUP BY code),
expected AS (SELECT code, ngay, nth FROM spans JOIN open_days ON ngay BETWEEN first_day AND last_day),
missing AS (
  SELECT *, nth - row_number() OVER (PARTITION BY code ORDER BY nth) AS stretch
  FROM expected ANTI JOIN quote_store USING (code, ngay))
SELECT code, min(ngay) AS gap_start, max(ngay) AS gap_end, count(*) AS n_days FROM missing GROUP BY code, stretch
"""


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the store's lag in trading days per symbol, including symbols with no quotes or no listing."""
    return audits.symbol_freshness(
        *read_tables(spark, data_dir, "quote_store", "listings", "market_calendar")
    )


SYMBOL_FRESHNESS_SQL = """
WITH quoted AS (
  SELECT code, count(*) AS n, min(ngay) AS first_day, max(ngay) AS last_day FROM quote_store GROUP BY code),
symbols AS (
  SELECT code, listings.code IS NOT NULL AS is_listed, coalesce(n, 0) AS n_quotes, first_day, last_day,
    least(max(last_day) OVER (), delisted_on) AS due_day
  FROM listings FULL JOIN quoted USING (code))
SELECT * EXCLUDE (due_day), CASE WHEN n_quotes > 0 THEN (
  SELECT count(*) FROM market_calendar WHERE is_open AND cal_date > last_day AND cal_date <= due_day) END AS days_behind
FROM symbols
"""
