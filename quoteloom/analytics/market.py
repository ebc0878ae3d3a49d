"""Market-wide reports. Those that read the warehouse deduplicate quotes, keeping the most complete version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    covar_pop,
    desc,
    explode,
    floor,
    grouping,
    inline,
    lag,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    product,
    signum,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
    year,
    zeroifnull,
)

from quoteloom.analytics.series import prices, returns
from quoteloom.folders import materialize
from quoteloom.functions.numbers import (
    all_of,
    finite_or_null,
    is_non_negative,
    is_positive,
    positive_or_null,
)
from quoteloom.operators.joins import broadcast_if_small
from quoteloom.operators.ordering import keep_top_n, rank_rows
from quoteloom.operators.quantiles import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)
from quoteloom.operators.versions import deduplicate_quotes

UNKNOWN = "unknown"
TURNOVER_PERCENTILES = (5, 25, 50, 75, 95, 99)


def top_movers(warehouse: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top 'gainers', 'losers' and most 'traded' symbols. Ties are broken by ascending symbol."""
    leaderboards = [
        ("gainers", "thay_doi_phan_tram", 1),
        ("losers", "thay_doi_phan_tram", -1),
        ("traded", "gia_tri_khop_lenh", 1),
    ]
    entries = (
        struct(
            lit(name).alias("board"),
            col(score_col).alias("score"),
            (sign * col(score_col)).alias("merit"),
        )
        for name, score_col, sign in leaderboards
    )
    candidates = deduplicate_quotes(warehouse).select(
        "ngay", "code", "gia_dong_cua", inline(array(*entries))
    )
    ranked = keep_top_n(
        candidates.filter(is_positive("merit")),
        ["ngay", "board"],
        [desc("merit"), "code"],
        top_n,
    )
    return ranked.select(
        "ngay",
        "board",
        "place",
        "code",
        "score",
        col("gia_dong_cua").alias("close_price"),
    )


def market_breadth(warehouse: DataFrame) -> DataFrame:
    """Compute daily advancing, declining and flat counts, the exact median change, and the advance-decline line."""
    direction = signum(finite_or_null("thay_doi_gia")).alias("direction")
    change_counts = materialize(
        deduplicate_quotes(warehouse)
        .groupBy("ngay", direction, finite_or_null("thay_doi_phan_tram").alias("value"))
        .agg(count("*").alias("n")),
        "moves",
    )
    count_exprs = {
        name: F.sum(
            when(col("direction").eqNullSafe(sign), col("n")).otherwise(0)
        ).alias(name)
        for name, sign in [
            ("n_up", 1),
            ("n_down", -1),
            ("n_flat", 0),
            ("n_unknown", None),
        ]
    }
    daily_counts = change_counts.groupBy("ngay").agg(*count_exprs.values())
    median_bounds = values_at_ranks(
        change_counts,
        ["ngay"],
        {"lower": percentile_rank(50), "upper": upper_middle_rank},
    )
    # Only one row per day remains, so an unpartitioned window is cheap.
    return daily_counts.join(median_bounds, "ngay", "left").select(
        "ngay",
        *count_exprs,
        (col("lower") / 2 + col("upper") / 2).alias("median_pct"),
        F.sum(col("n_up") - col("n_down"))
        .over(Window.orderBy("ngay"))
        .alias("advance_decline"),
    )


def turnover_rollup(warehouse: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate monthly traded value by venue and sector, with venue subtotals and a market total."""
    amounts = {
        "matched_value": "gia_tri_khop_lenh",
        "negotiated_value": "gt_thoa_thuan",
    }
    symbol_months = (
        deduplicate_quotes(warehouse)
        .groupBy("code", _month_start())
        .agg(
            count("*").alias("n_quotes"),
            *(
                F.sum(positive_or_null(column)).alias(name)
                for name, column in amounts.items()
            ),
        )
    )
    levels = ["month_start", "venue", "sector"]
    grain = (
        when(grouping("venue") == 1, "market")
        .when(grouping("sector") == 1, "venue")
        .otherwise("sector")
    )
    # A symbol has one venue and one sector, so the row count equals the distinct symbol count at every level.
    totals = (
        _join_listing_attributes(symbol_months, listings, "venue", "sector")
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            grain.alias("grain"),
            count("*").alias("n_codes"),
            *(zeroifnull(F.sum(name)).alias(name) for name in ("n_quotes", *amounts)),
        )
    )
    return totals.select(
        "month_start", "grain", "venue", "sector", "n_codes", "n_quotes", *amounts
    )


def turnover_quantiles(
    store: DataFrame, listings: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of daily matched value per venue and year, with relative rank error <= 1 / `accuracy`."""
    turnover = _join_listing_attributes(
        store.filter(is_non_negative("giatrikhoplenh")), listings, "venue"
    )
    fractions = [percent / 100 for percent in TURNOVER_PERCENTILES]
    groups = turnover.groupBy("venue", year("ngay").alias("trade_year")).agg(
        count("*").alias("n_values"),
        percentile_approx("giatrikhoplenh", fractions, accuracy).alias("estimates"),
    )
    estimates = explode(
        map_from_arrays(lit(list(TURNOVER_PERCENTILES)), "estimates")
    ).alias("pct", "estimate")
    return groups.select("*", estimates).select(
        "venue", "trade_year", "pct", "n_values", "estimate"
    )


def negotiated_deal_premium(warehouse: DataFrame) -> DataFrame:
    """Compare the price and volume of negotiated deals with same-day matched trading, per symbol and month."""
    amounts = (
        "kl_thoa_thuan",
        "gt_thoa_thuan",
        "khoi_luong_khop_lenh",
        "gia_tri_khop_lenh",
    )
    deal_volume, deal_value, matched_volume, matched_value = map(col, amounts)
    return (
        deduplicate_quotes(warehouse)
        .filter(all_of(map(is_positive, amounts)))
        .groupBy("code", _month_start())
        .agg(
            count("*").alias("n_deal_days"),
            F.sum(deal_value).alias("deal_value"),
            try_divide(
                F.sum(deal_value), F.sum(deal_volume * (matched_value / matched_volume))
            ).alias("price_ratio"),
            (F.sum(deal_volume) / F.sum(deal_volume + matched_volume)).alias(
                "volume_share"
            ),
        )
    )


def sector_index(store: DataFrame, listings: DataFrame, base: float = 100) -> DataFrame:
    """Build an equal-weighted index per sector by compounding daily mean returns."""
    sector_returns = (
        returns(store)
        .join(listings.select("code", "sector").dropna(), "code")
        .groupBy("sector", "ngay")
        .agg(count("*").alias("n_codes"), avg("ret").alias("mean_return"))
    )
    growth = product(1 + col("mean_return")).over(
        Window.partitionBy("sector").orderBy("ngay")
    )
    return sector_returns.withColumn("index_level", base * growth)


def symbol_beta(store: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each symbol's OLS beta, alpha and correlation against the equal-weighted market return."""
    symbol_returns = materialize(returns(store), "returns")
    market_returns = symbol_returns.groupBy("ngay").agg(avg("ret").alias("market"))
    market_varies, symbol_varies = (
        F.min(name) < F.max(name) for name in ("market", "ret")
    )
    covariance = covar_pop("ret", "market")
    beta = when(market_varies, try_divide(covariance, var_pop("market")))
    correlation = try_divide(covariance, stddev_pop("ret") * stddev_pop("market"))
    regressions = (
        symbol_returns.join(broadcast_if_small(market_returns), "ngay")
        .groupBy("code")
        .agg(
            count("*").alias("n_returns"),
            beta.alias("beta"),
            (avg("ret") - beta * avg("market")).alias("alpha"),
            when(market_varies & symbol_varies, correlation).alias("correlation"),
        )
    )
    return regressions.filter(col("n_returns") >= min_returns)


def momentum_quintiles(store: DataFrame) -> DataFrame:
    """Rank each month's symbols into quintiles by prior-month return, and average the prior and current returns."""
    month = col("month_start")
    close = col("close")
    month_window = Window.partitionBy("code").orderBy(month)
    monthly_closes = (
        prices(store)
        .groupBy("code", _month_start())
        .agg(max_by("price", "ngay").alias("close"))
    )
    monthly_returns = monthly_closes.select(
        "code",
        month,
        (lag(close).over(month_window) / lag(close, 2).over(month_window) - 1).alias(
            "before"
        ),
        (close / lag(close).over(month_window) - 1).alias("after"),
        (lag(month, 2).over(month_window) == add_months(month, -2)).alias(
            "is_unbroken"
        ),
    ).filter("is_unbroken")
    quintile = 1 + floor(5 * (col("rank") - 1) / col("group_size")).cast("int")
    return (
        rank_rows(monthly_returns, keys=["month_start"], order=["before", "code"])
        .groupBy(month, quintile.alias("quintile"))
        .agg(
            count("*").alias("n_codes"),
            avg("before").alias("mean_before"),
            avg("after").alias("mean_after"),
        )
    )


def _month_start() -> Column:
    return trunc("ngay", "month").alias("month_start")


def _join_listing_attributes(
    df: DataFrame, listings: DataFrame, *attributes: str
) -> DataFrame:
    return df.join(listings.select("code", *attributes), "code", "left").fillna(
        UNKNOWN, list(attributes)
    )
