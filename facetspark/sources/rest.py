"""The shop's paged REST endpoints as a Spark data source.

``spark.read.format("shop_rest")`` fetches pages of ``per_page`` records
(100 by default) on the executors: the page range is split into partitions
(at most ``max_partitions``, to respect the shop's rate limits), and each
page is fetched with up to four attempts, waiting 3, 6 and 12 seconds, after
network errors, 429, 5xx answers or bodies that are not JSON. Any other
non-2xx status fails the read at once. The number of pages comes from the
``pages`` option, else from the first page's ``X-WP-TotalPages`` header;
without either, pages are read in order until an empty one.

Transports are chosen by the ``transport`` option: ``http`` (with
``base_url``) or ``recorded`` (with ``root``), which replays responses saved
per page, one JSON line per attempt, as a test double for the shop.
"""

from __future__ import annotations

import glob
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

SCHEMA = StructType(
    [
        StructField("page_no", LongType()),
        StructField("status_code", IntegerType()),
        StructField("attempts", IntegerType()),
        StructField("body", StringType()),
    ]
)

ATTEMPTS = 4
BACKOFF_SECONDS = 3.0
TIMEOUT_SECONDS = 120


class FetchError(RuntimeError):
    """A page that could not be fetched; the read fails."""


class HttpTransport:
    """GET requests against the shop's REST base URL."""

    def __init__(self, base_url: str, timeout: float = TIMEOUT_SECONDS):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def get(self, path: str, params: dict, attempt: int) -> tuple[int, dict, str]:
        url = f"{self.base_url}/{path.lstrip('/')}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, dict(resp.headers), resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, dict(err.headers or {}), err.read().decode("utf-8", "replace")


class RecordedTransport:
    """Responses saved per page: ``<root>/page_no=<n>/*.json``, one JSON line per attempt.

    Each line holds ``status_code`` and ``body`` (and optionally
    ``fetched_at``, which orders the attempts). Attempt k gets the k-th
    response; later attempts repeat the last one. A missing page is an empty
    array.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def pages(self) -> int:
        return len(glob.glob(f"{self.root}/page_no=*"))

    def get(self, path: str, params: dict, attempt: int) -> tuple[int, dict, str]:
        page = int(params["page"])
        lines: list[dict] = []
        for name in sorted(glob.glob(f"{self.root}/page_no={page}/*.json")):
            with open(name, encoding="utf-8") as fh:
                lines.extend(json.loads(line) for line in fh if line.strip())
        headers = {"X-WP-TotalPages": str(self.pages())}
        if not lines:
            return 200, headers, "[]"
        lines.sort(key=lambda r: r.get("fetched_at") or "")
        chosen = lines[min(attempt, len(lines)) - 1]
        return int(chosen["status_code"]), headers, chosen["body"]


def make_transport(options: dict):
    kind = options.get("transport", "http")
    if kind == "recorded":
        return RecordedTransport(options["root"])
    if kind == "http":
        return HttpTransport(options["base_url"], float(options.get("timeout", TIMEOUT_SECONDS)))
    raise ValueError(f"unknown transport {kind!r}")


def _retryable(status: int, body: str) -> bool:
    if status == 429 or 500 <= status < 600:
        return True
    if 200 <= status < 300:
        try:
            json.loads(body)
        except ValueError:
            return True
    return False


def fetch_page(transport, path: str, page: int, per_page: int, params: dict,
               attempts: int = ATTEMPTS, backoff: float = BACKOFF_SECONDS, sleep=time.sleep) -> tuple[int, int, str, dict]:
    """(status, attempts used, body, headers) of one page, retrying as the shop's client does."""
    query = dict(params, page=page, per_page=per_page)
    last_error = ""
    for attempt in range(1, attempts + 1):
        try:
            status, headers, body = transport.get(path, query, attempt)
        except OSError as err:
            status, headers, body, last_error = -1, {}, "", str(err)
        if status != -1 and not _retryable(status, body):
            if not 200 <= status < 300:
                raise FetchError(f"page {page}: status {status}")
            return status, attempt, body, headers
        if status != -1:
            last_error = f"status {status}"
        if attempt < attempts:
            sleep(backoff * 2 ** (attempt - 1))
    raise FetchError(f"page {page}: gave up after {attempts} attempts ({last_error})")


class _Range(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.path = options.get("path", "products")
        self.per_page = int(options.get("per_page", 100))
        self.params = json.loads(options.get("params", '{"status": "publish"}'))
        self.backoff = float(options.get("backoff_seconds", BACKOFF_SECONDS))
        self.pages = int(options["pages"]) if "pages" in options else self._discover()

    def _discover(self) -> int:
        """Total pages from the first page's header; 0 when the shop sends none."""
        transport = make_transport(self.options)
        _, _, _, headers = fetch_page(transport, self.path, 1, self.per_page, self.params, backoff=self.backoff)
        total = {k.lower(): v for k, v in headers.items()}.get("x-wp-totalpages")
        return int(total) if total else 0

    def partitions(self) -> list[InputPartition]:
        if self.pages <= 0:
            return [_Range(1, -1)]
        n = max(1, min(int(self.options.get("max_partitions", 8)), self.pages))
        size = -(-self.pages // n)
        return [_Range(i, min(i + size - 1, self.pages)) for i in range(1, self.pages + 1, size)]

    def read(self, partition: _Range) -> Iterator[tuple]:
        transport = make_transport(self.options)
        page = partition.first
        while partition.last < 0 or page <= partition.last:
            status, used, body, _ = fetch_page(transport, self.path, page, self.per_page, self.params, backoff=self.backoff)
            if partition.last < 0 and json.loads(body) == []:
                return
            yield (page, status, used, body)
            page += 1


class ShopRestDataSource(DataSource):
    """``spark.read.format("shop_rest")``: one row per fetched page."""

    @classmethod
    def name(cls) -> str:
        return "shop_rest"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(dict(self.options))


def read_rest_pages(spark: SparkSession, **options) -> DataFrame:
    """Register the source and read pages with the given options."""
    spark.dataSource.register(ShopRestDataSource)
    return spark.read.format("shop_rest").options(**{k: str(v) for k, v in options.items()}).load()
