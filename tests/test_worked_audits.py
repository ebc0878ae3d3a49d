"""Check audits, compaction and alerts against hand-computed values on small synthetic datasets."""

from __future__ import annotations

from datetime import date, timedelta
from math import inf, nan

from quoteloom.plans import fetching, store_audits, streams, topic_audits
from quoteloom.schema import MEASURE_COLUMNS
from tests.builders import (
    NOON,
    attempt,
    day,
    make_history_row,
    make_message,
    make_page_body,
    make_store_rows,
    make_warehouse_row,
    make_wire_quote,
)

VALID_PAGE = make_page_body([make_wire_quote()] * 2)


def stored(code, n=0, fill_value=0, **measures):
    return {
        "code": code,
        "ngay": day(n),
        **dict.fromkeys(MEASURE_COLUMNS, fill_value),
        **measures,
    }


def test_reconciliation_ignores_only_sign_and_truncation_differences(check):
    store = [
        stored("SAME", thaydoi=2, klthoathuan=-7, giamocua=nan),
        stored("ODD", giadongcua=None, giamocua=1),
    ]
    rows = [
        make_warehouse_row("SAME", thay_doi_gia=-2, kl_thoa_thuan=-7.9, gia_mo_cua=nan),
        make_warehouse_row("ODD"),
    ]
    expected = [
        ("ODD", "differs", "giadongcua,giamocua"),
        ("s", "store_only", None),
        ("S", "warehouse_only", None),
    ]
    check(
        store_audits.reconcile_stores,
        [(code, day(0), *rest) for code, *rest in expected],
        quote_store=[*store, stored("s")],
        warehouse_prices=[*rows, make_warehouse_row("S"), make_warehouse_row(None)],
    )


def test_trading_day_gaps_span_weekends_without_counting_them(check):
    store = [{"code": "A", "ngay": day(n)} for n in (0, 2, 5, 9)] + [
        {"code": "B", "ngay": day(n)} for n in (4, 7)
    ]
    check(
        store_audits.missing_trading_days,
        [("A", day(1), day(1), 1), ("A", day(3), day(8), 4)],
        quote_store=store,
    )


def test_validation_rules_do_not_compare_non_finite_values(check):
    cases = [
        (0, {}, []),
        (1, {"giacaonhat": -inf, "giamocua": nan}, ["missing_value"]),
        (2, {"giadieuchinh": 0, "klthoathuan": 0}, ["price_not_positive"]),
        (3, {"gtthoathuan": -1, "giadongcua": 6}, ["negative_amount", "outside_range"]),
        (4, {"giacaonhat": 4}, ["high_below_low", "outside_range"]),
        (5, {"thaydoi": None}, ["closed_day", "missing_value"]),
        (999, {}, ["closed_day"]),
    ]
    expected = [("A", day(n), rule) for n, _, rules in cases for rule in rules]
    store = [stored("A", n, 5, **measures) for n, measures, _ in cases]
    check(store_audits.quote_rule_violations, expected, quote_store=store)


def test_freshness_counts_trading_days_up_to_expected_last_date(check):
    store = make_store_rows("A", first=2, thaydoi=[1, None]) + [
        stored("GONE", 1),
        stored("OVER", 4),
        stored("NEW", 8),
    ]
    listings = [
        {"code": "A"},
        {"code": "NONE"},
        *({"code": code, "delisted_on": day(3)} for code in ("GONE", "OVER")),
    ]
    expected = [
        ("A", True, 2, day(2), day(3), 3),
        ("GONE", True, 1, day(1), day(1), 2),
        ("OVER", True, 1, day(4), day(4), 0),
        ("NEW", False, 1, day(8), day(8), 0),
        ("NONE", True, 0, None, None, None),
    ]
    check(store_audits.symbol_freshness, expected, quote_store=store, listings=listings)


def test_reports_all_scan_stop_reasons(check):
    attempts = [attempt(page, VALID_PAGE, run=1) for page in range(1, 63)] + [
        attempt(n, VALID_PAGE, run=2) for n in (1, 3)
    ]
    attempts += [
        attempt(1, make_page_body([]), run=3),
        attempt(1, '{"Success": false}', run=4),
    ]
    attempts += [
        attempt(1, VALID_PAGE, status=400, run=5),
        attempt(1, VALID_PAGE, attempt_no=6, run=5),
    ]
    expected = [(61, "page_limit", 60, 120, 2), (2, "absent", 1, 2, 1)]
    expected += [(1, reason, 0, 0, 0) for reason in ("empty", "refused", "failed")]
    check(
        fetching.scan_stop_reasons,
        [(n, "AAA", *row) for n, row in enumerate(expected, 1)],
        fetch_attempts=attempts,
    )


def test_latency_percentiles_use_nearest_rank(check):
    responses = [
        (200, "{}", 10),
        (399, "[]", 30),
        (200, None, 20),
        (400, "<html>", None),
        (None, None, None),
    ]
    attempts = [
        attempt(1, body, n, status) | {"elapsed_ms": ms}
        for n, (status, body, ms) in enumerate(responses, 1)
    ]
    attempts.append(
        attempt(2, "{}")
        | {"requested_at": NOON - timedelta(microseconds=1), "elapsed_ms": None}
    )
    expected = [
        (NOON, 5, 4, 1, 1, 2, 20, 30),
        (NOON - timedelta(hours=1), 1, 0, 0, 0, 0, None, None),
    ]
    check(fetching.endpoint_health, expected, fetch_attempts=attempts)


def test_corrections_compare_first_stored_with_latest_fetched_quote(check):
    latest_quote = make_wire_quote(
        KhoiLuongKhopLenh="1200.0", GiaDongCua="11", GiaMoCua="", GiaCaoNhat=""
    )
    attempts = [
        attempt(1, make_page_body([make_wire_quote(GiaThapNhat="1")])),
        attempt(1, make_page_body([latest_quote]), run=2),
    ]
    history = [
        make_history_row(2, GiaDongCua="11"),
        make_history_row(1, GiaCaoNhat=None),
    ]
    expected = [
        ("AAA", "02/01/2024", *field_diff, 2)
        for field_diff in [("giadongcua", "10.0", "11"), ("giamocua", "10.5", None)]
    ]
    check(
        fetching.ignored_corrections,
        expected,
        fetch_attempts=attempts,
        quote_history=history,
    )


def test_publish_report_distinguishes_empty_keys_from_null_keys(check):
    keys = [b"", b"k", b"k", None, None, None]
    messages = [
        make_message(offset, "é") | {"msg_key": key}
        for offset, key in enumerate(keys, 3)
    ] + [make_message(9, None, 1)]
    expected = [("quotes", 0, 6, 3, 8, 2, 3, 2, 12), ("quotes", 1, 1, 9, 9, 0, 1, 0, 0)]
    check(topic_audits.topic_publish_report, expected, quote_messages=messages)


def test_quote_exactly_at_watermark_is_not_dropped(check):
    events = [
        (0, "A", "10/01/2024"),
        (1, "A", "10/01/2024"),
        (1, "B", "03/01/2024"),
        (1, "B", "02/01/2024"),
    ]
    messages = [
        make_message(n, make_wire_quote(code, date_str), partition)
        for n, (partition, code, date_str) in enumerate(events)
    ]
    expected = [(0, delay, 1, 0, 0) for delay in (1, 7, 30, 90, 365)]
    expected += [
        (1, delay, 2, n_dropped, 8)
        for delay, n_dropped in [(1, 2), (7, 1), (30, 0), (90, 0), (365, 0)]
    ]
    check(topic_audits.late_quote_report, expected, quote_messages=messages)


def test_compare_loaders_counts_strict_and_lenient_differences(check):
    accepted_by_both = [
        make_wire_quote(),
        make_wire_quote(ThayDoi="+1(+2 %)"),
        make_wire_quote(ThayDoi="-0(0 %)", KLThoaThuan="1.5"),
    ]
    values = [
        *accepted_by_both,
        make_wire_quote(GiaMoCua="-"),
        make_wire_quote(day="2/1/2024"),
        make_wire_quote(None),
        "[]",
    ]
    messages = [
        make_message(n, value, sent_at=NOON + timedelta(hours=2 * n))
        for n, value in enumerate(values)
    ]
    expected = [
        (date(2024, 12, 2), 3, 1, 2, 0, 2, 1, 1),
        (date(2024, 12, 3), 0, 0, 0, 1, 0, 0, 0),
    ]
    check(topic_audits.compare_loaders, expected, quote_messages=messages)


def test_republished_quotes_are_compared_with_first_in_log_order(check):
    def make_close_message(offset, partition, close):
        return make_message(
            offset,
            f'{{"code":"A","Ngay":"02/01/2024","GiaDongCua":"{close}"}}',
            partition,
        )

    messages = [
        make_close_message(1, 1, "2.0"),
        make_close_message(1, 0, "NaN"),
        make_close_message(2, 0, "nan"),
        make_close_message(3, 0, "2.0"),
        make_message(4, make_wire_quote()),
    ]
    expected = [("A", 1, 1, 2, 4, 3 * 51), ("AAA", 1, 0, 0, 1, 0)]
    check(topic_audits.republish_overhead, expected, quote_messages=messages)


def test_heavy_hitter_threshold_is_one_in_five_hundred_messages(check):
    codes = ["HOT"] * 1995 + ["EDGE"] * 4 + ["RARE", None]
    expected = [
        ("code", "HOT", 1995, 2000),
        ("code", "EDGE", 4, 2000),
        ("date", "2024-01-02", 2000, 2000),
    ]
    messages = [
        make_message(offset, make_wire_quote(code)) for offset, code in enumerate(codes)
    ]
    check(topic_audits.approx_heavy_keys, expected, quote_messages=messages)


def test_race_is_flagged_only_when_first_messages_differ_across_partitions(check):
    events = [
        ("A", 0, "1"),
        ("A", 1, "1.0"),
        ("A", 1, "2"),
        ("B", 0, "1"),
        ("B", 2, "-"),
    ]
    events += [("C", 0, "1"), ("C", 0, "2")]
    messages = [
        make_message(n, make_wire_quote(code, GiaDongCua=close), partition)
        for n, (code, partition, close) in enumerate(events)
    ]
    expected = [("A", day(1), 2, 3, False), ("B", day(1), 2, 2, True)]
    check(
        topic_audits.quotes_split_across_partitions, expected, quote_messages=messages
    )


def test_limit_alert_fires_once_per_direction_from_half_point_before_limit(check):
    changes = [
        ("A", 6.49),
        ("A", 6.5),
        ("A", 9),
        ("A", -7),
        ("TIGHT", 0),
        ("ODD", 99),
        ("UNLISTED", 99),
    ]
    messages = [
        make_message(n, make_wire_quote(code, ThayDoi=f"1({percent} %)"))
        for n, (code, percent) in enumerate(changes)
    ]
    listings = [
        {"code": code, "band_pct": band}
        for code, band in [("A", 7), ("TIGHT", 0.5), ("ODD", -inf)]
    ]
    expected = [("A", day(1), "up", 6.5, 7, 0, 1), ("A", day(1), "down", -7, 7, 0, 3)]
    check(
        streams.stream_limit_alerts,
        expected,
        quote_messages=messages,
        listings=listings,
    )


def test_archive_partitions_republished_quotes_by_publish_date(check):
    sparse_quote = {"code": "AAA", "Ngay": "02/01/2024", "GiaDieuChinh": "inf"}
    midnight = NOON + timedelta(hours=12)
    messages = [
        make_message(1, make_wire_quote(), sent_at=midnight),
        make_message(2, sparse_quote, sent_at=midnight - timedelta(seconds=1)),
    ]
    expected = [
        (
            day(1),
            9.5,
            10,
            0.5,
            1200,
            12e6,
            0,
            0,
            10.5,
            10.6,
            9.9,
            "AAA",
            0,
            1,
            date(2024, 12, 3),
            0,
        ),
        (day(1), inf, *[None] * 9, "AAA", 0, 2, date(2024, 12, 2), 9),
    ]
    check(
        streams.stream_archive_messages,
        expected,
        quote_messages=[*messages, make_message(3, make_wire_quote(day="x"))],
    )
