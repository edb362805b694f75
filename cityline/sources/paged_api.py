"""A paged JSON API as a Spark data source: one input partition per page, fetched on executors.

The feed serves records by ``$limit`` / ``$offset`` and signals its end with an empty page.
Partitions must be known before the scan, so the reader plans the page offsets on the driver:
from ``total_rows`` when the caller knows it, otherwise by one-record probes that double the
offset until a probe comes back empty and then bisect to the last record (a logarithmic number
of tiny requests). It then plans one page per ``page_size`` records plus the final page, which
must be empty.

Each partition fetches its page with a timeout and retries transient failures (HTTP 429 and
5xx, connection errors) with exponential backoff; a page that keeps failing fails the task and
hence the job, never returning partial data. Rows have the shape of the page table
(``api_pages``, with ``page_offset`` counted from ``start_offset``), so the same rules that
choose pages and parse records apply; land them once (``df.write``) so that later actions do
not fetch again.

Options: ``url``; ``page_size`` (default 100000); ``start_offset`` (default 0); ``total_rows``
(optional); ``params`` (extra query string, e.g. an ``$order`` that fixes page stability);
``pull_id`` (default 0); ``timeout`` seconds (default 60); ``retries`` (default 5);
``fetcher`` (``module:function`` taking (url, query) and returning (status, body), to replace
plain HTTP GET).
"""

from __future__ import annotations

import datetime as dt
import http.client
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cityline import schemas
from cityline.session import import_package_on_workers

TRANSIENT = {429, 500, 502, 503, 504}

Fetch = Callable[[int, int, int, int], dict]

PAGE_BATCH = pa.schema([
    ("page_id", pa.int64()), ("pull_id", pa.int64()), ("page_offset", pa.int64()), ("page_limit", pa.int32()),
    ("fetched_at", pa.timestamp("us", tz="UTC")), ("status_code", pa.int32()), ("body", pa.string())])


def http_get(url: str, query: str, timeout: float = 60.0) -> tuple[int, str]:
    """Plain HTTP GET of ``url?query``; returns (status, body) for any HTTP status."""
    full = f"{url}{'&' if '?' in url else '?'}{query}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _fetcher(options: dict):
    spec = options.get("fetcher")
    if not spec:
        timeout = float(options.get("timeout", 60))
        return lambda url, query: http_get(url, query, timeout)
    module, func = spec.split(":")
    return getattr(importlib.import_module(module), func)


def _query(limit: int, offset: int, params: str) -> str:
    q = urllib.parse.urlencode({"$limit": limit, "$offset": offset})
    return f"{q}&{params}" if params else q


def _fetch_with_retries(fetch, url: str, query: str, retries: int) -> tuple[int, str]:
    delay = 1.0
    for attempt in range(retries + 1):
        try:
            status, body = fetch(url, query)
        except (urllib.error.URLError, TimeoutError, ConnectionError):
            status, body = None, None
        if status is not None and status not in TRANSIENT:
            return status, body
        if attempt < retries:
            time.sleep(delay)
            delay *= 2
    raise RuntimeError(f"page fetch kept failing: {url}?{query}")


def http_feed(url: str, params: str = "", timeout: float = 60.0) -> Fetch:
    """Fetches pages of a live API for ``fetch_pulls``."""

    def fetch(pull_id: int, offset: int, limit: int, attempt: int) -> dict:
        status, body = http_get(url, _query(limit, offset, params), timeout)
        return {"status_code": status, "body": body}

    return fetch


def _usable_page(fetch: Fetch, pull_id: int, offset: int, limit: int, attempts: int, wait: float) -> tuple[dict, int]:
    """The first response that is a JSON array, and its length. Failures and cut-off bodies are asked for again."""
    for attempt in range(attempts):
        try:
            page = fetch(pull_id, offset, limit, attempt)
            records = json.loads(page["body"]) if page["status_code"] == 200 else None
        except (urllib.error.URLError, TimeoutError, ConnectionError, http.client.HTTPException, ValueError):
            records = None
        if isinstance(records, list):
            known = {"page_id": pull_id * 1_000_000 + offset // limit, "fetched_at": dt.datetime.now(dt.timezone.utc)}
            return known | page | {"pull_id": pull_id, "page_offset": offset, "page_limit": limit}, len(records)
        time.sleep(min(wait * 2 ** min(attempt, 10), 60))
    raise RuntimeError(f"pull {pull_id} got no usable page at offset {offset} in {attempts} attempts")


def _pages_of_pull(fetch: Fetch, pull_id: int, limit: int, attempts: int, wait: float) -> Iterator[dict]:
    offset, short = 0, False
    while True:
        page, records = _usable_page(fetch, pull_id, offset, limit, attempts, wait)
        if records and short:
            raise RuntimeError(f"pull {pull_id}: the page before offset {offset} holds fewer than {limit} records but isn't the last")
        yield page
        if not records:
            return
        offset, short = offset + limit, records < limit


def fetch_pulls(pulls: DataFrame, fetch: Fetch, attempts: int = 6, wait: float = 1.0, at_once: int = 8) -> DataFrame:
    """Page through the API for each row of ``pulls`` (``pull_id``, ``page_limit``) until a page comes back empty.

    Returns the first usable response of every offset in the shape of the page table. Each action
    on the result fetches again, so store it first. A pull needs its pages in order; ``at_once``
    pulls run side by side, and a task holds one page at a time. ``fetch(pull_id, offset, limit,
    attempt)`` returns ``status_code`` and ``body``, and ``page_id`` and ``fetched_at`` if it knows them.
    """
    import_package_on_workers(pulls.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pull in batch.to_pylist():
                for page in _pages_of_pull(fetch, pull["pull_id"], pull["page_limit"], attempts, wait):
                    yield pa.RecordBatch.from_pylist([page], schema=PAGE_BATCH)

    return pulls.select("pull_id", "page_limit").repartition(at_once).mapInArrow(run, schemas.API_PAGES_SCHEMA)


class PageRequest(InputPartition):
    def __init__(self, offset: int, expected: int):
        self.offset = offset
        self.expected = expected


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.url = self.options["url"]
        self.limit = int(self.options.get("page_size", 100_000))
        self.start = int(self.options.get("start_offset", 0))
        self.params = self.options.get("params", "")
        self.retries = int(self.options.get("retries", 5))

    def _count_records(self) -> int:
        """Number of records from ``start``: doubling probes, then bisection (driver side)."""
        fetch = _fetcher(self.options)

        def present(i: int) -> bool:
            status, body = _fetch_with_retries(fetch, self.url, _query(1, self.start + i, self.params), self.retries)
            if status != 200:
                raise RuntimeError(f"probe failed with HTTP {status}")
            return len(json.loads(body)) > 0

        if not present(0):
            return 0
        lo, hi = 0, 1
        while present(hi):
            lo, hi = hi, hi * 2
        while hi - lo > 1:
            mid = (lo + hi) // 2
            lo, hi = (mid, hi) if present(mid) else (lo, mid)
        return lo + 1

    def partitions(self):
        total = self.options.get("total_rows")
        n = int(total) if total is not None else self._count_records()
        pages = -(-n // self.limit)
        return [PageRequest(self.start + i * self.limit, max(0, min(self.limit, n - i * self.limit))) for i in range(pages + 1)]

    def read(self, partition: PageRequest):
        fetch = _fetcher(self.options)
        status, body = _fetch_with_retries(fetch, self.url, _query(self.limit, partition.offset, self.params), self.retries)
        if status == 200 and len(json.loads(body)) < partition.expected:
            # A server that caps the page size would otherwise lose the records between pages.
            raise RuntimeError(f"page at offset {partition.offset} holds fewer than the {partition.expected} records expected")
        page_no = (partition.offset - self.start) // self.limit
        pull = int(self.options.get("pull_id", 0))
        yield (pull * 1_000_000 + page_no, pull, partition.offset - self.start, self.limit,
               dt.datetime.now(dt.timezone.utc), status, body)


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_json_api").option("url", ...).load()``: one row per page fetch."""

    @classmethod
    def name(cls) -> str:
        return "paged_json_api"

    def schema(self):
        return schemas.API_PAGES_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedApiDataSource)
