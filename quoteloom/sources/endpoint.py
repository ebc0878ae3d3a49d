"""Fetch paginated price histories on the executors.

A fetch returns a request log with one row per attempt. `operators.pages` parses that log into quotes, so live and
stored fetches are processed the same way, and a failed page is never mistaken for the end of a history.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from itertools import islice
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.folders import materialize
from quoteloom.operators.pages import FIRST_ERROR_STATUS, MAX_TRIES, PAGE_LIMIT
from quoteloom.schema import ATTEMPT_SCHEMA

_ATTEMPTS_PER_BATCH = 1024


@dataclass(frozen=True)
class FetchPolicy:
    """Pagination, retry and rate limit settings. The endpoint is known to tolerate the defaults from one connection."""

    page_size: int = 20
    max_tries: int = MAX_TRIES
    timeout_seconds: float = 20
    pause_after_page: float = 1
    pause_after_failure: float = 2


class FetchResponse(NamedTuple):
    """The result of one request. Status and body are None after a timeout or connection error."""

    requested_at: datetime
    elapsed_ms: int | None
    http_status: int | None
    body: str | None


FetchPage = Callable[[int, int], FetchResponse]


@dataclass(frozen=True)
class HttpEndpoint:
    """Client for the live endpoint. Fetches at most `connections` symbols concurrently, regardless of cluster size."""

    url: str
    policy: FetchPolicy = FetchPolicy()
    connections: int = 8
    open_url: Callable = urlopen

    def __post_init__(self) -> None:
        parts = urlsplit(self.url)
        if parts.scheme not in ("http", "https") or not parts.netloc:
            raise ValueError(f"Not an HTTP address: {self.url!r}")

    def fetch(
        self, symbols: DataFrame, run_id: int, page_limit: int = PAGE_LIMIT
    ) -> DataFrame:
        """Page through the history of every `code` in `symbols` and return one row per attempt."""
        schema = to_arrow_schema(StructType.fromDDL(ATTEMPT_SCHEMA))

        def fetch_symbol(code: str) -> Iterator[dict]:
            attempts = fetch_symbol_pages(
                lambda page_index, _attempt_no: self.request(code, page_index),
                self.policy,
                page_limit,
            )
            return (
                dict(zip(schema.names, (run_id, code, page, attempt, *response)))
                for page, attempt, response in attempts
            )

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            attempts = (
                row
                for batch in batches
                for code in batch["code"].to_pylist()
                for row in fetch_symbol(code)
            )
            while rows := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, schema)

        codes = (
            symbols.select("code")
            .dropna()
            .repartition(self.connections, "code")
            .distinct()
        )
        # Materialize now: recomputing the DataFrame would repeat the requests and could return different responses.
        return materialize(codes.mapInArrow(fetch_partition, ATTEMPT_SCHEMA), "fetch")

    def request(self, code: str, page_index: int) -> FetchResponse:
        """Request one page without retrying. Network and server errors are returned as responses, not raised."""
        # The query parameter names are defined by the endpoint.
        query = urlencode(
            {"Symbol": code, "PageIndex": page_index, "PageSize": self.policy.page_size}
        )
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        requested_at = datetime.now(timezone.utc)
        start_time = time.monotonic()
        try:
            with self.open_url(
                request_url, timeout=self.policy.timeout_seconds
            ) as response:
                status, body = response.status, response.read().decode(
                    "utf-8-sig", errors="replace"
                )
        except HTTPError as error:
            status, body = error.code, None
        except (OSError, HTTPException):
            status, body = None, None
        return FetchResponse(
            requested_at, int(1000 * (time.monotonic() - start_time)), status, body
        )


def fetch_symbol_pages(
    fetch_page: FetchPage, policy: FetchPolicy, page_limit: int
) -> Iterator[tuple[int, int, FetchResponse]]:
    """Yield (page index, attempt number, response) per request until a page is empty or exhausts its retries."""
    for page_index in range(1, page_limit + 1):
        n_rows, attempt_no = None, 0
        while n_rows is None and attempt_no < policy.max_tries:
            attempt_no += 1
            response = fetch_page(page_index, attempt_no)
            yield page_index, attempt_no, response
            n_rows = count_rows(response)
            if n_rows != 0:
                time.sleep(
                    policy.pause_after_page if n_rows else policy.pause_after_failure
                )
        if not n_rows:
            return


def count_rows(response: FetchResponse) -> int | None:
    """Return the number of quotes in a response, or None if the attempt failed and should be retried."""
    if response.http_status is None or response.http_status >= FIRST_ERROR_STATUS:
        return None
    try:
        payload = json.loads(response.body or "")
    except ValueError:
        return None
    match payload:
        case {"Success": True, "Data": {"Data": list(rows)}}:
            return len(rows)
        case {"Success": True, "Data": data} if not isinstance(data, dict):
            return None
        case dict():
            return 0
    return None
