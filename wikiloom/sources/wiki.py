"""Clients for the wiki's paginated content endpoint, backed by HTTP or recorded responses."""

import base64
import hashlib
import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    monotonically_increasing_id,
    url_encode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wikiloom.operators.responses import with_result_count
from wikiloom.settings import WikiSource
from wikiloom.sources.frontier import ATTEMPTS_SCHEMA, REQUEST_KEYS, CrawlFrontier
from wikiloom.sources.schemas import RESPONSES_SCHEMA
from wikiloom.sources.store import Store

_ATTEMPTS_SCHEMA_WITHOUT_ID = StructType(
    [field for field in ATTEMPTS_SCHEMA if field.name != "response_id"]
)
# A response id uses this many low bits for an id within the wave and the high bits for the wave number.
_WAVE_SHIFT = 53
_PAGINATION_TEMPLATE = "&start=%d&limit=%d"


def build_request_url(source: WikiSource) -> Column:
    """Build the request URL from a row's ``space_key`` and ``start_offset``."""
    pagination = format_string(
        _PAGINATION_TEMPLATE, "start_offset", lit(source.page_size)
    )
    return concat(_build_space_url(source), pagination)


class WikiServer(ABC):
    @abstractmethod
    def responses(self, source: WikiSource, spaces: DataFrame) -> DataFrame:
        """Return an attempt log covering every request made by a crawl of ``spaces``."""

    @abstractmethod
    def fetch(self, source: WikiSource, requests: DataFrame, wave: int) -> DataFrame:
        """Fetch one crawl wave as ``ATTEMPTS_SCHEMA`` rows. Offsets past a space's end may be skipped."""


@dataclass(frozen=True)
class SavedResponses(WikiServer):
    """Serves every request from the log of an earlier crawl, without network access."""

    log: DataFrame

    def responses(self, source: WikiSource, spaces: DataFrame) -> DataFrame:
        if source.space_keys:
            return self.log.where(col("space_key").isin(*source.space_keys))
        return self.log

    def fetch(self, source: WikiSource, requests: DataFrame, wave: int) -> DataFrame:
        """Look up requests in the log, treating each missing one as a single failed connection."""
        recorded = with_result_count(
            self.log.join(requests, REQUEST_KEYS, "left_semi"), source.list_key
        )
        missing = requests.join(self.log, REQUEST_KEYS, "left_anti")
        return recorded.unionByName(missing, allowMissingColumns=True)


class HttpResponse(NamedTuple):
    """The result of one HTTP attempt. Status and body are None if the connection failed."""

    status: int | None = None
    body: str | None = None
    retry_after: str | None = None


def http_get(
    url: str, headers: dict[str, str], timeout_seconds: float = 60
) -> HttpResponse:
    request = urllib.request.Request(url)
    for name, value in headers.items():
        # Credentials must not be forwarded on a redirect to another host.
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode("utf-8", "replace")
            return HttpResponse(
                response.status, body, response.headers.get("Retry-After")
            )
    except (OSError, http.client.HTTPException):
        return HttpResponse()


@dataclass(frozen=True)
class HttpWikiClient(WikiServer):
    """Fetches pages over HTTP on the executors, with at most ``connections`` concurrent requests.

    A ``CrawlFrontier`` schedules requests in waves, so losing an executor repeats only its requests.
    Setting ``journal`` to a directory dedicated to this crawl persists waves across applications:
    a rerun with the same directory skips completed waves and retries the spaces that failed.

    If the server returns fewer results than requested, the rest of the page is fetched from the
    next offset, and the partial responses are logged as a single response.
    """

    connections: int = 8
    max_attempts: int = 5
    first_delay_seconds: float = 1.0
    max_delay_seconds: float = 300.0
    transport: Callable[[str, dict[str, str]], HttpResponse] = http_get
    journal: str | None = None

    def responses(self, source: WikiSource, spaces: DataFrame) -> DataFrame:
        endpoint_hash = hashlib.sha256(
            f"{_build_url_prefix(source)} {source.page_size}".encode()
        ).hexdigest()
        journal_dir = self.journal and f"{self.journal}/{endpoint_hash[:16]}"
        frontier = CrawlFrontier(
            Store(spaces.sparkSession, journal_dir), source.page_size
        )
        frontier.advance(spaces, partial(self.fetch, source))
        return frontier.attempts().select(*RESPONSES_SCHEMA.names)

    def fetch(self, source: WikiSource, requests: DataFrame, wave: int) -> DataFrame:
        partitioned = requests.repartition(
            self.connections, *REQUEST_KEYS
        ).sortWithinPartitions(*REQUEST_KEYS)
        requests_with_url = partitioned.withColumn("url", _build_space_url(source))
        attempts = requests_with_url.mapInArrow(
            partial(self._fetch, source), _ATTEMPTS_SCHEMA_WITHOUT_ID
        )
        response_id = monotonically_increasing_id() + (wave << _WAVE_SHIFT)
        return attempts.withColumn("response_id", response_id)

    def _fetch(
        self, source: WikiSource, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(_ATTEMPTS_SCHEMA_WITHOUT_ID)
        space_to_skip = None
        for request in (request for batch in batches for request in batch.to_pylist()):
            if request["space_key"] == space_to_skip:
                continue
            attempts = [request | attempt for attempt in self._page(source, request)]
            if not attempts[-1]["result_count"]:
                space_to_skip = request["space_key"]
            yield pa.RecordBatch.from_pylist(attempts, schema)

    def _page(self, source: WikiSource, request: dict) -> Iterator[dict]:
        """Yield the failed attempts for one page, then its combined response if all parts succeeded."""
        parts: list[tuple[HttpResponse, list]] = []
        result_count = 0
        while result_count < source.page_size and (not parts or parts[-1][1]):
            pagination = _PAGINATION_TEMPLATE % (
                request["start_offset"] + result_count,
                source.page_size - result_count,
            )
            *failures, (response, results) = self._attempts(
                source, request["url"] + pagination
            )
            yield from (_to_attempt_record(failure) for failure, _ in failures)
            if results is None:
                yield _to_attempt_record(response)
                return
            parts.append((response, results))
            result_count += len(results)
        response, results = parts[0]
        if result_count > len(results):
            all_results = [item for _, part in parts for item in part]
            response = response._replace(
                body=json.dumps({source.list_key: all_results})
            )
        yield _to_attempt_record(response, result_count)

    def _attempts(
        self, source: WikiSource, url: str
    ) -> Iterator[tuple[HttpResponse, list | None]]:
        """Yield each attempt until success, a non-retryable error, or ``max_attempts``."""
        for attempt in range(1, self.max_attempts + 1):
            response = self.transport(url, _build_headers(source))
            results = _parse_results(response, source.list_key)
            yield response, results
            is_retryable = (
                response.status in (None, 200, 408, 429) or response.status >= 500
            )
            if results is not None or not is_retryable or attempt == self.max_attempts:
                return
            time.sleep(self.delay_seconds(attempt, response))

    def delay_seconds(self, attempt: int, response: HttpResponse) -> float:
        """Return the longer of exponential backoff and Retry-After, capped at ``max_delay_seconds``."""
        backoff = self.first_delay_seconds * 2 ** (attempt - 1)
        return min(
            max(backoff, _parse_retry_after(response.retry_after)),
            self.max_delay_seconds,
        )


def _build_url_prefix(source: WikiSource) -> str:
    """Build the URL prefix shared by all requests in a crawl, up to the space key."""
    expand = {"expand": ",".join(source.expand)} if source.expand else {}
    query = urllib.parse.urlencode(expand | dict(source.parameters) | {"spaceKey": ""})
    return f"{source.base_url.rstrip('/')}/{source.endpoint.lstrip('/')}?{query}"


def _build_space_url(source: WikiSource) -> Column:
    return concat(lit(_build_url_prefix(source)), url_encode("space_key"))


def _to_attempt_record(response: HttpResponse, result_count: int | None = None) -> dict:
    record = {
        "http_status": response.status,
        "fetched_at": datetime.now(UTC),
        "body": response.body,
    }
    return record | {"result_count": result_count}


def _build_headers(source: WikiSource) -> dict[str, str]:
    headers = {"Accept": "application/json"}
    if source.username is not None:
        token = base64.b64encode(f"{source.username}:{source.password or ''}".encode())
        headers["Authorization"] = f"Basic {token.decode()}"
    return headers


def _parse_results(response: HttpResponse, list_key: str) -> list | None:
    try:
        results = (
            json.loads(response.body)[list_key] if response.status == 200 else None
        )
    except (ValueError, TypeError, KeyError):
        return None
    return results if isinstance(results, list) else None


def _parse_retry_after(retry_after: str | None) -> float:
    """Parse a Retry-After header (seconds or an HTTP date) into a delay in seconds."""
    if retry_after and retry_after.isdecimal():
        return float(retry_after)
    try:
        return (parsedate_to_datetime(retry_after) - datetime.now(UTC)).total_seconds()
    except (ValueError, TypeError):
        return 0.0
