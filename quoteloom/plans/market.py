"""Cross-symbol queries: market dashboards, indices and return correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import market, peers
from quoteloom.analytics.lookalikes import lookalike_pairs
from quoteloom.plans import shared_sql as sql
from quoteloom.sources.tables import read_table, read_tables

_PEERS_CTES = f"""{sql.RETURNS},
listed AS (SELECT code, ngay, ret, industry_id FROM returns JOIN listings USING (code)),
peers AS (
  SELECT industry_id, a.code, b.code AS peer_code, round(corr(a.ret, b.ret), 12) AS correlation, count(*) AS n_days
  FROM listed a JOIN listed b USING (industry_id, ngay) WHERE a.code <> b.code GROUP BY ALL
  HAVING n_days >= 60 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret))"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers, top ten losers and top ten symbols by traded value."""
    return market.top_movers(read_table(spark, data_dir, "warehouse_prices"))


TOP_MOVERS_SQL = f"""
WITH {sql.COMPACTED},
entries AS (
  SELECT *, if(thay_doi_phan_tram > 0, 'gainers', 'losers') AS board, thay_doi_phan_tram AS score FROM compacted
  WHERE score <> 0
  UNION ALL SELECT *, 'traded', gia_tri_khop_lenh FROM compacted WHERE gia_tri_khop_lenh > 0)
SELECT ngay, board, row_number() OVER (PARTITION BY ngay, board ORDER BY abs(score) DESC, code)::INT AS place,
  code, score, gia_dong_cua AS close_price
FROM entries WHERE isfinite(score) QUALIFY place <= 10
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per day and compute the cumulative advance-decline line."""
    return market.market_breadth(read_table(spark, data_dir, "warehouse_prices"))


MARKET_BREADTH_SQL = f"""
WITH {sql.COMPACTED},
days AS (
  SELECT ngay, count(*) FILTER (change > 0) AS n_up, count(*) FILTER (change < 0) AS n_down,
    count(*) FILTER (change = 0) AS n_flat, count(*) FILTER (change IS NULL) AS n_unknown,
    median({sql.finite_or_null("thay_doi_phan_tram")}) AS median_pct
  FROM (SELECT *, {sql.finite_or_null("thay_doi_gia")} AS change FROM compacted) GROUP BY ngay)
SELECT *, sum(n_up - n_down) OVER (ORDER BY ngay)::BIGINT AS advance_decline FROM days
"""


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly traded value by venue and sector, with subtotals."""
    return market.turnover_rollup(
        *read_tables(spark, data_dir, "warehouse_prices", "listings")
    )


TURNOVER_ROLLUP_SQL = f"""
WITH {sql.COMPACTED},
quotes AS (
  SELECT compacted.*, date_trunc('month', ngay)::DATE AS month_start,
    coalesce(venue, 'unknown') AS venue, coalesce(sector, 'unknown') AS sector
  FROM compacted LEFT JOIN listings USING (code))
SELECT month_start, CASE WHEN venue IS NULL THEN 'market' WHEN sector IS NULL THEN 'venue' ELSE 'sector' END AS grain,
  venue, sector, count(DISTINCT code) AS n_codes, count(*) AS n_quotes,
  coalesce(sum(gia_tri_khop_lenh) FILTER ({sql.is_positive("gia_tri_khop_lenh")}), 0) AS matched_value,
  coalesce(sum(gt_thoa_thuan) FILTER ({sql.is_positive("gt_thoa_thuan")}), 0) AS negotiated_value
FROM quotes GROUP BY month_start, ROLLUP (venue, sector)
"""


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily traded value per venue and year, for setting liquidity thresholds."""
    return market.turnover_quantiles(
        *read_tables(spark, data_dir, "quote_store", "listings")
    )


def negotiated_deal_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price and volume of negotiated block deals with order-matched trading, per symbol and month."""
    return market.negotiated_deal_premium(
        read_table(spark, data_dir, "warehouse_prices")
    )


NEGOTIATED_DEAL_PREMIUM_SQL = f"""
WITH {sql.COMPACTED}
SELECT code, date_trunc('month', ngay)::DATE AS month_start, count(*) AS n_deal_days, sum(gt_thoa_thuan) AS deal_value,
  deal_value / sum(kl_thoa_thuan * gia_tri_khop_lenh / khoi_luong_khop_lenh) AS price_ratio,
  sum(kl_thoa_thuan) / (sum(kl_thoa_thuan) + sum(khoi_luong_khop_lenh)) AS volume_share
FROM compacted
WHERE {sql.is_positive("kl_thoa_thuan")} AND {sql.is_positive("gt_thoa_thuan")}
  AND {sql.is_positive("khoi_luong_khop_lenh")} AND {sql.is_positive("gia_tri_khop_lenh")}
GROUP BY code, month_start
"""


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted, chain-linked price index for each sector."""
    return market.sector_index(*read_tables(spark, data_dir, "quote_store", "listings"))


SECTOR_INDEX_SQL = f"""
WITH {sql.RETURNS}
SELECT sector, ngay, count(*) AS n_codes, avg(ret) AS mean_return,
  100 * product(1 + avg(ret)) OVER (PARTITION BY sector ORDER BY ngay) AS index_level
FROM returns JOIN listings USING (code) WHERE sector IS NOT NULL GROUP BY sector, ngay
"""


def symbol_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta against the equal-weighted daily market return."""
    return market.symbol_beta(read_table(spark, data_dir, "quote_store"))


SYMBOL_BETA_SQL = f"""
WITH {sql.RETURNS}
SELECT code, count(*) AS n_returns,
  CASE WHEN min(market) < max(market) THEN regr_slope(ret, market) END AS beta,
  CASE WHEN min(market) < max(market) THEN regr_intercept(ret, market) END AS alpha,
  CASE WHEN min(market) < max(market) AND min(ret) < max(ret) THEN corr(ret, market) END AS correlation
FROM (SELECT *, avg(ret) OVER (PARTITION BY ngay) AS market FROM returns) GROUP BY code HAVING n_returns >= 30
"""


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols into quintiles by monthly return and compute each quintile's mean return the following month."""
    return market.momentum_quintiles(read_table(spark, data_dir, "quote_store"))


MOMENTUM_QUINTILES_SQL = f"""
WITH {sql.RETURNS},
closes AS (
  SELECT code, date_trunc('month', ngay)::DATE AS month_start, arg_max(price, ngay) AS price FROM prices GROUP BY ALL),
monthly AS (
  SELECT b.code, b.month_start, b.price / a.price - 1 AS ret
  FROM closes a JOIN closes b ON a.code = b.code AND a.month_start + INTERVAL 1 MONTH = b.month_start),
ranked AS (
  SELECT b.month_start, a.ret AS earlier, b.ret AS later, count(*) OVER (PARTITION BY b.month_start) AS n,
    row_number() OVER (PARTITION BY b.month_start ORDER BY a.ret, a.code) AS nth
  FROM monthly a JOIN monthly b ON a.code = b.code AND a.month_start + INTERVAL 1 MONTH = b.month_start)
SELECT month_start, (1 + 5 * (nth - 1) // n)::INT AS quintile, count(*) AS n_codes,
  avg(earlier) AS mean_before, avg(later) AS mean_after
FROM ranked GROUP BY ALL
"""


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's five most correlated peers within its industry."""
    return peers.correlated_peers(
        *read_tables(spark, data_dir, "quote_store", "listings")
    )


CORRELATED_PEERS_SQL = f"""
WITH {_PEERS_CTES}
SELECT code, row_number() OVER (PARTITION BY code ORDER BY correlation DESC, peer_code)::INT AS place,
  peer_code, correlation, n_days
FROM peers QUALIFY place <= 5
"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of symbols linked by strongly correlated returns within an industry."""
    return peers.comovement_groups(
        *read_tables(spark, data_dir, "quote_store", "listings")
    )


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {_PEERS_CTES},
links AS MATERIALIZED (SELECT code, peer_code FROM peers WHERE correlation >= 0.6),
reach AS (
  SELECT code, code AS member FROM listings
  UNION SELECT reach.code, peer_code FROM reach JOIN links ON links.code = member)
SELECT code, min(member) AS group_code, count(*) AS group_size,
  (SELECT count(*) FROM links WHERE code = reach.code) AS n_links
FROM reach GROUP BY code
"""


def correlation_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each industry's correlation graph to its maximum spanning tree."""
    return peers.correlation_spanning_forest(
        *read_tables(spark, data_dir, "quote_store", "listings")
    )


def approx_lookalike_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of symbols with nearly identical price movements during a quarter, regardless of industry."""
    return lookalike_pairs(read_table(spark, data_dir, "quote_store"))
