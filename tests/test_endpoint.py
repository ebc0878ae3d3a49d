"""Tests for fetching pages from a stubbed HTTP endpoint. The URL and all responses are synthetic."""

from __future__ import annotations

import io
from itertools import permutations, product
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest

from quoteloom.jobs.refresh import fetch_and_refresh
from quoteloom.operators import pages
from quoteloom.sources.endpoint import (
    FetchResponse,
    FetchPolicy,
    HttpEndpoint,
    count_rows,
    fetch_symbol_pages,
)
from quoteloom.sources.history import CsvHistory
from tests.builders import (
    NOON,
    attempt,
    collect_column,
    frame,
    make_page_body,
    make_wire_quote,
)

URL = "https://quotes.invalid/history?market=main"
NO_DELAY_POLICY = FetchPolicy(pause_after_page=0, pause_after_failure=0)
TIMEOUT_RESPONSE = FetchResponse(NOON, None, None, None)


def make_response(body):
    return FetchResponse(NOON, 1, 200, body)


def make_page_response(n_rows):
    return make_response(make_page_body([make_wire_quote()] * n_rows))


@pytest.mark.parametrize(
    "script, requests, pauses",
    [
        (
            [make_page_response(20), make_page_response(7), make_page_response(0)],
            [(1, 1), (2, 1), (3, 1)],
            [1, 1],
        ),
        (
            [make_page_response(1), make_response('{"Success": false}')],
            [(1, 1), (2, 1)],
            [1],
        ),
        (
            [
                make_response('{"Success": true, "Data": null}'),
                make_response("<html>"),
                make_page_response(0),
            ],
            [(1, 1), (1, 2), (1, 3)],
            [2, 2],
        ),
        (
            [TIMEOUT_RESPONSE] * 4 + [make_page_response(1), make_page_response(0)],
            [*((1, attempt_no) for attempt_no in range(1, 6)), (2, 1)],
            [2, 2, 2, 2, 1],
        ),
        (
            [TIMEOUT_RESPONSE] * 5 + [make_page_response(1)],
            [(1, attempt_no) for attempt_no in range(1, 6)],
            [2] * 5,
        ),
        ([make_page_response(1)] * 61, [(page, 1) for page in range(1, 61)], [1] * 60),
    ],
    ids=[
        "short page",
        "refused",
        "bad bodies",
        "fifth try",
        "tries used up",
        "page limit",
    ],
)
def test_pagination_retries_throttles_and_terminates(
    monkeypatch, script, requests, pauses
):
    sleep_durations, responses = [], iter(script)
    monkeypatch.setattr("time.sleep", sleep_durations.append)
    attempts = fetch_symbol_pages(
        lambda page, attempt_no: next(responses), FetchPolicy(), pages.PAGE_LIMIT
    )
    assert [(page, attempt_no) for page, attempt_no, _ in attempts] == requests
    assert sleep_durations == pauses


def test_fetcher_and_log_reader_classify_attempts_consistently(spark):
    values = [
        "true",
        "false",
        "null",
        "1",
        '""',
        '"true"',
        '"[1]"',
        "[]",
        "[1, [2], {}]",
        "{}",
        '{"data": [1]}',
    ]
    success_fields = ['"success": true', *(f'"Success": {value}' for value in values)]
    data_fields = [
        '"data": 1',
        *(
            f'"Data": {data}'
            for value in values
            for data in (value, f'{{"Data": {value}, "n": 1}}')
        ),
    ]
    bodies = [
        f"{{{a}, {b}}}"
        for pair in product(success_fields, data_fields)
        for a, b in permutations(pair)
    ]
    bodies += [None, "", "[]", *(body[:-1] for body in bodies)]
    attempts = [
        attempt(1, body, status=status)
        for body in bodies
        for status in (200, 399, 400, None)
    ]
    for row in pages.classify_attempts(
        frame(spark, "fetch_attempts", attempts)
    ).collect():
        expected = None if row.status is None else len(row.rows or [])
        assert (
            count_rows(FetchResponse(NOON, 1, row.http_status, row.body)) == expected
        ), row.body


def test_pages_after_a_gap_are_not_read(spark):
    quotes_by_page = {
        1: [make_wire_quote(code="OTHER"), {}],
        2: [make_wire_quote()],
        4: [make_wire_quote()],
    }
    result_df = pages.fetched_rows(
        frame(
            spark,
            "fetch_attempts",
            [
                attempt(page, make_page_body(quotes_by_page[page]))
                for page in quotes_by_page
            ],
        )
    )
    assert sorted(result_df.select("code", "page_index", "pos").collect()) == [
        ("AAA", 1, 1),
        ("AAA", 1, 2),
        ("AAA", 2, 1),
    ]


def test_executors_fetch_each_symbol_once(spark, tmp_path, caplog):
    bodies = [
        make_page_body([make_wire_quote(day=f"0{page}/01/2024")]) for page in (1, 2)
    ] + [make_page_body([])]
    request_log = tmp_path / "requests"

    def fake_open_url(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        assert (query["market"], query["PageSize"], timeout) == ("main", "20", 20)
        with request_log.open("a") as log_file:
            log_file.write(f"{url}\n")
        if query["Symbol"] == "DOWN":
            raise HTTPError(url, 503, "unavailable", None, None)
        if query["Symbol"] == "SLOW":
            raise TimeoutError
        response = io.BytesIO(bodies[int(query["PageIndex"]) - 1].encode())
        response.status = 200
        return response

    symbols_df = spark.createDataFrame(
        [("A&B",), ("A&B",), ("DOWN",), ("SLOW",), (None,)], "code string"
    )
    endpoint = HttpEndpoint(URL, NO_DELAY_POLICY, connections=2, open_url=fake_open_url)
    attempts_df = fetch_and_refresh(symbols_df, endpoint, str(tmp_path / "history"))

    assert (
        collect_column(attempts_df, "http_status", "code")
        == [200] * 3 + [503] * 5 + [None] * 5
    )
    assert len(request_log.read_text().splitlines()) == 13
    assert "Scans that ended as 'failed': 2" in caplog.messages
    history_df = CsvHistory(str(tmp_path / "history")).read(spark)
    assert sorted(history_df.select("code", "line_no", "ngay").collect()) == [
        ("A&B", 1, "01/01/2024"),
        ("A&B", 2, "02/01/2024"),
    ]


@pytest.mark.parametrize("url", [f".{URL}", "file:///quotes", "https:quotes"])
def test_constructor_rejects_invalid_url(url):
    with pytest.raises(ValueError, match="Not an HTTP address"):
        HttpEndpoint(url)
