"""Check indicators and market views against hand-computed values on small synthetic datasets."""

from __future__ import annotations

from datetime import date
from math import inf, log, nan, sqrt

from quoteloom.plans import indicators, market
from quoteloom.plans.store import repair_change_sign
from tests.builders import (
    day,
    make_rows_from_returns,
    make_store_rows,
    make_warehouse_row,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_returns_skip_invalid_prices(check):
    store = make_store_rows(giadieuchinh=[10, None, 0, -1, nan, inf, 15, 12])
    expected = [
        ("A", day(0), 10, None, None, None, 0),
        ("A", day(6), 15, 0.5, log(1.5), 6, 0.5),
        ("A", day(7), 12, -0.2, log(0.8), 1, 0.2),
    ]
    check(indicators.daily_returns, expected, quote_store=store)


def test_candles_start_weeks_on_monday_and_validate_columns_independently(check):
    store = make_store_rows(
        first=5,
        giamocua=[0, 11, 12],
        giacaonhat=[14, inf, 13],
        giathapnhat=[9, -1, None],
        giadongcua=[10, nan, 8],
        khoiluongkhoplenh=[5, -3, 0],
        giatrikhoplenh=[1, 2, nan],
    )
    expected = [
        ("A", "week", day(0), 2, 11, 14, 9, 10, 5, 3),
        ("A", "week", day(7), 1, 12, 13, None, 8, 0, None),
    ]
    expected += [
        ("A", grain, JANUARY, 3, 11, 14, 9, 8, 5, 3) for grain in ("month", "year")
    ]
    check(indicators.period_candles, expected, quote_store=store)


def test_moving_averages_require_full_window_and_signal_after_fiftieth_price(check):
    store = make_store_rows(giadieuchinh=[10] * 50 + [15, 10, 5])
    expected = [
        ("A", day(n), 10, 10 if n >= 19 else None, 10 if n == 49 else None, None)
        for n in range(50)
    ]
    expected += [
        ("A", day(50), 15, 10.25, 10.1, "up"),
        ("A", day(51), 10, 10.25, 10.1, None),
    ]
    check(
        indicators.moving_average_signals,
        [*expected, ("A", day(52), 5, 10, 10, "down")],
        quote_store=store,
    )


def test_trades_fill_at_next_price_and_open_positions_use_last_price(check):
    series = {"A": [15, 8, 5, 12, 30, 20, 10], "LAST": [15, 16], "UNFILLED": [15]}
    store = [
        row
        for code, prices in series.items()
        for row in make_store_rows(code, giadieuchinh=[10] * 50 + prices)
    ]
    expected = [
        ("A", day(51), 8, day(53), 12, False, 0.5, 1.5, 1.5),
        ("A", day(55), 20, day(56), 10, True, -0.5, 0.75, 1.25),
        ("LAST", day(51), 16, day(51), 16, True, 0, 1, 1),
    ]
    check(indicators.backtest_crossover_trades, expected, quote_store=store)


def test_volatility_windows_span_exactly_twenty_and_sixty_returns(check):
    # A window with one return of 1 and n - 1 returns of 0 has sample variance 1 / n.
    expected = [
        ("A", day(20), sqrt(252 / 20), None),
        *(("A", day(n), 0, None) for n in range(21, 60)),
    ]
    expected += [("A", day(60), 0, sqrt(252 / 60)), ("A", day(61), 0, 0)]
    check(
        indicators.rolling_volatility,
        expected,
        quote_store=make_store_rows(giadieuchinh=[1] + [2] * 61),
    )


def test_yearly_highs_lows_look_back_364_days_and_do_not_flag_ties(check):
    store = [
        {"code": "A", "ngay": day(n), "giadieuchinh": p}
        for n, p in [(0, 20), (364, 10), (365, 15), (366, 15)]
    ]
    expected = [
        ("A", day(0), 20, 0, 20, 20, False, False),
        ("A", day(364), 10, 1, 20, 10, False, True),
        ("A", day(365), 15, 1, 15, 10, True, False),
        ("A", day(366), 15, 2, 15, 10, False, False),
    ]
    check(indicators.yearly_highs_lows, expected, quote_store=store)


def test_max_drawdown_breaks_ties_by_earliest_date(check):
    series = {"A": [10, 10, 5, 5, 10, 20, 10], "B": [1, 1, 2], "C": [4, 3]}
    store = [
        row
        for code, prices in series.items()
        for row in make_store_rows(code, giadieuchinh=prices)
    ]
    expected = [
        ("A", 0.5, day(0), day(2), day(4)),
        ("B", 0, None, None, None),
        ("C", 0.25, day(0), day(1), None),
    ]
    check(indicators.max_drawdown, expected, quote_store=store)


def test_volume_spike_threshold_is_five_times_twenty_period_median(check):
    baseline = [0] * 9 + [10, None, -5] + [30] * 10
    series = {
        "AT": [*baseline, 100],
        "UNDER": [*baseline, 99],
        "EARLY": [1] * 19 + [99],
        "IDLE": [0] * 20 + [9],
    }
    store = [
        row
        for code, volumes in series.items()
        for row in make_store_rows(code, khoiluongkhoplenh=volumes)
    ]
    check(indicators.volume_spikes, [("AT", day(22), 100, 20, 5)], quote_store=store)


def test_adjustment_events_require_factor_change_above_two_percent(check):
    store = make_store_rows(
        giadieuchinh=[50, 51, 9, 102, 99], giadongcua=[100, 100, nan, 100, 100]
    )
    expected = [
        ("A", day(3), day(1), 0.51, 1.02, 2),
        ("A", day(4), day(3), 1.02, 0.99, 99 / 102),
    ]
    check(indicators.adjustment_events, expected, quote_store=store)


def test_daily_panel_omits_non_trading_days_but_forward_fills_their_prices(check):
    store = make_store_rows(first=3, giadieuchinh=[10, None, 11, None, 0, 12, nan])
    expected = [(3, 10, 3), (4, 10, 3), (7, 11, 5), (8, 12, 8)]
    rows = [
        ("A", day(n), price, day(source_day), source_day < n)
        for n, price, source_day in expected
    ]
    check(indicators.filled_daily_panel, rows, quote_store=store)


def test_ema_macd_applies_smoothing_factors(check):
    expected = [
        ("A", day(0), 9, 9, 0, 0),
        ("A", day(1), 63, 35, 28, 5.6),
        ("A", day(3), 67, 39, 28, 10.08),
    ]
    check(
        indicators.ema_macd,
        expected,
        quote_store=make_store_rows(giadieuchinh=[9, 360, inf, 89]),
    )


def test_relative_strength_starts_at_fourteenth_price_change(check):
    series = {"A": [10, 52] + [38] * 13 + [41], "FLAT": [5] * 15, "SHORT": range(1, 15)}
    store = [
        row
        for code, prices in series.items()
        for row in make_store_rows(code, giadieuchinh=prices)
    ]
    expected = [
        ("A", day(14), 3, 1, 75),
        ("A", day(15), 3, 13 / 14, 4200 / 55),
        ("FLAT", day(14), 0, 0, None),
    ]
    check(indicators.relative_strength, expected, quote_store=store)


def test_change_sign_is_inferred_from_previous_price(check):
    store = make_store_rows(
        giadieuchinh=[10, 8, None, 9, 9, 12, 20],
        giadongcua=[10, 8, 8, 9, 9, 12, 3],
        thaydoi=[1, 2, 0, 1, 1, inf, 3],
    )
    changes = [
        (None, None),
        (-2, -20),
        (0, 0),
        (1, 12.5),
        (None, None),
        (None, None),
        (3, None),
    ]
    check(
        repair_change_sign,
        [("A", day(n), *change) for n, change in enumerate(changes)],
        quote_store=store,
    )


def test_top_movers_break_ties_by_symbol_and_are_limited_to_ten(check):
    rows = [make_warehouse_row(code, thay_doi_phan_tram=2) for code in "aJIHGFEDCBAA"]
    rows += [
        make_warehouse_row("X", thay_doi_phan_tram=-1, gia_tri_khop_lenh=7),
        make_warehouse_row("Y", thay_doi_phan_tram=-3),
    ]
    rows += [make_warehouse_row("Z", thay_doi_phan_tram=inf, gia_tri_khop_lenh=nan)]
    expected = [("gainers", rank, code, 2) for rank, code in enumerate("ABCDEFGHIJ", 1)]
    expected += [("losers", 1, "Y", -3), ("losers", 2, "X", -1), ("traded", 1, "X", 7)]
    check(
        market.top_movers,
        [(day(0), *row, 0) for row in expected],
        warehouse_prices=rows,
    )


def test_breadth_counts_each_quote_once(check):
    changes = [
        ("A", 1, 4),
        ("A", 1, 4),
        ("B", 2, 1),
        ("C", -1, -9),
        ("D", 0, 0),
        ("E", nan, inf),
    ]
    rows = [
        make_warehouse_row(code, thay_doi_gia=amount, thay_doi_phan_tram=percent)
        for code, amount, percent in changes
    ]
    rows += [
        make_warehouse_row(code, 1, thay_doi_gia=-1, thay_doi_phan_tram=None)
        for code in "ABC"
    ]
    expected = [(day(0), 2, 1, 1, 1, 0.5, 1), (day(1), 0, 3, 0, 0, None, -2)]
    check(market.market_breadth, expected, warehouse_prices=rows)


def test_turnover_rolls_up_by_sector_venue_and_market(check):
    values = [
        ("A", 0, 10, 1),
        ("A", 0, 10, 1),
        ("A", 30, 5, -1),
        ("B", 0, inf, 2),
        ("C", 0, 7, nan),
    ]
    rows = [
        make_warehouse_row(code, n, gia_tri_khop_lenh=matched, gt_thoa_thuan=negotiated)
        for code, n, matched, negotiated in values
    ]
    listings = [
        {"code": "A", "venue": "main", "sector": "banks"},
        {"code": "B", "venue": "main"},
    ]
    expected = [
        ("sector", "main", "banks", 1, 2, 15, 1),
        ("sector", "main", "unknown", 1, 1, 0, 2),
        ("sector", "unknown", "unknown", 1, 1, 7, 0),
        ("venue", "main", None, 2, 3, 15, 3),
        ("venue", "unknown", None, 1, 1, 7, 0),
        ("market", None, None, 3, 4, 22, 3),
    ]
    check(
        market.turnover_rollup,
        [(JANUARY, *row) for row in expected],
        warehouse_prices=rows,
        listings=listings,
    )


def test_negotiated_deal_premium_is_weighted_by_daily_deal_size(check):
    columns = (
        "kl_thoa_thuan",
        "gt_thoa_thuan",
        "khoi_luong_khop_lenh",
        "gia_tri_khop_lenh",
    )
    daily_amounts = [
        (10, 30, 100, 200),
        (20, 120, 20, 80),
        (5, 50, 0, 10),
        (5, inf, 1, 1),
    ]
    rows = [
        make_warehouse_row("A", n, **dict(zip(columns, amounts)))
        for n, amounts in enumerate(daily_amounts)
    ]
    check(
        market.negotiated_deal_premium,
        [("A", JANUARY, 2, 150, 1.5, 0.2)],
        warehouse_prices=rows,
    )


def test_sector_index_compounds_mean_returns(check):
    store = (
        make_rows_from_returns("A", [0.1, -0.5])
        + make_rows_from_returns("B", [0.3])
        + make_rows_from_returns("C", [9])
        + make_rows_from_returns("D", [9])
    )
    listings = [
        {"code": "A", "sector": "banks"},
        {"code": "B", "sector": "banks", "delisted_on": day(0)},
    ]
    listings.append({"code": "C"})
    expected = [("banks", day(1), 2, 0.2, 120), ("banks", day(2), 1, -0.5, 60)]
    check(market.sector_index, expected, quote_store=store, listings=listings)


def test_beta_includes_symbol_in_market_return(check):
    returns = [0.125, -0.125] * 15
    store = make_rows_from_returns(
        "A", [4 * r + 0.25 for r in returns]
    ) + make_rows_from_returns("FLAT", [0] * 30)
    store += make_rows_from_returns(
        "B", [-r - 0.25 for r in returns]
    ) + make_rows_from_returns("SHORT", returns[:29])
    expected = [
        ("A", 30, 4, 0.25, 1),
        ("B", 30, -1, -0.25, -1),
        ("FLAT", 30, 0, 0, None),
    ]
    check(market.symbol_beta, expected, quote_store=store)


def test_momentum_requires_three_consecutive_months_and_breaks_ties_by_symbol(check):
    closes = {
        "A": [10, 20, 10],
        "B": [1, 2, 3],
        "C": [10, 5, 5],
        "GAP": [1, None, 1, 1],
    }
    store = [
        {"code": code, "ngay": date(2024, month, 20), "giadieuchinh": price}
        for code, prices in closes.items()
        for month, price in enumerate(prices, 1)
    ]
    store.append({"code": "A", "ngay": FEBRUARY, "giadieuchinh": 99})
    expected = [(MARCH, 1, 1, -0.5, 0), (MARCH, 2, 1, 1, -0.5), (MARCH, 4, 1, 1, 0.5)]
    check(market.momentum_quintiles, expected, quote_store=store)
