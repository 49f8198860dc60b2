"""Paged HTTP query service as a Spark data source.

``spark.read.format("query_service").option("query", sql).load()`` runs one
query on the service and returns one row per result page
``(page_offset, http_status, body)``; :func:`read_rest` decodes them into
records. The first page is fetched while planning: when it announces
``totalResults`` the remaining pages are split into offset ranges read by
parallel tasks (at most ``max_partitions``, to limit load on the service),
otherwise one task follows the ``hasMore`` markers page after page.

Pages come from a transport with ``fetch(query, offset, limit) -> (status,
body)``: ``http`` posts ``{"q": query}`` with ``prefer: transient``;
``module:Class`` names a custom transport constructed with the reader options.
"""

from __future__ import annotations

import importlib
import json
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from scorekeep.operators import pages as pg
from scorekeep.session import ensure_checkpoint_dir, ship_package

PAGE_SCHEMA = "page_offset int, http_status int, body string"
DEFAULT_PAGE_SIZE = 100
DEFAULT_TIMEOUT_S = 60
DEFAULT_MAX_PARTITIONS = 16


class RestQueryError(RuntimeError):
    """Raised when a page of a query's result could not be read."""


def host_label(account_id: str, override: str | None = None) -> str:
    """The service host label: the override, or the account id lower-cased with '_' as '-'."""
    return override or account_id.lower().replace("_", "-")


DEFAULT_QUERY_PATH = "/query/v1/sql"


class HttpTransport:
    """POSTs ``{"q": query}`` to ``<url>?limit=..&offset=..`` with the configured headers.

    ``url`` is the full endpoint; without it the endpoint is built as
    ``https://<host label>.<domain><path>`` from ``account_id``, ``domain``
    and ``path``. Authentication headers are passed as ``header.<name>``.
    """

    RETRY_STATUSES = (429, 500, 502, 503, 504)

    def __init__(self, options: dict):
        self.url = options.get("url") or (
            f"https://{host_label(options['account_id'], options.get('host_label'))}"
            f".{options['domain']}{options.get('path', DEFAULT_QUERY_PATH)}")
        self.timeout = float(options.get("timeout_s", DEFAULT_TIMEOUT_S))
        self.retries = int(options.get("retries", 2))
        self.backoff_s = float(options.get("backoff_s", 1.0))
        self.headers = {"Content-Type": "application/json", "prefer": "transient"}
        self.headers.update({k[len("header."):]: v for k, v in options.items() if k.startswith("header.")})

    def _once(self, query: str, offset: int, limit: int) -> tuple[int | None, str | None]:
        data = json.dumps({"q": query}).encode("utf-8")
        req = urllib.request.Request(f"{self.url}?limit={limit}&offset={offset}", data=data,
                                     headers=self.headers, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    def fetch(self, query: str, offset: int, limit: int) -> tuple[int | None, str | None]:
        """One page; throttling and server errors are retried with exponential backoff."""
        import time
        for attempt in range(self.retries + 1):
            status, body = self._once(query, offset, limit)
            if status not in self.RETRY_STATUSES or attempt == self.retries:
                return status, body
            time.sleep(self.backoff_s * (2 ** attempt))
        return status, body


TRANSPORTS = {"http": HttpTransport}


def make_transport(options: dict):
    kind = options.get("transport", "http")
    if kind in TRANSPORTS:
        return TRANSPORTS[kind](options)
    module, _, name = kind.partition(":")
    return getattr(importlib.import_module(module), name)(options)


def _envelope(body: str | None) -> dict:
    try:
        doc = json.loads(body or "")
    except ValueError:
        return {}
    return doc if isinstance(doc, dict) else {}


def _items(envelope: dict) -> int:
    items = envelope.get("items")
    return len(items) if isinstance(items, list) else 0


@dataclass
class PageRange(InputPartition):
    """Rows ``start`` to ``end`` of a result; ``follow`` reads on while pages announce more."""

    start: int
    end: int
    follow: bool = False
    first_page: tuple | None = None


class QueryServiceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.query = (self.options.get("query") or "").strip()
        if not self.query:
            raise ValueError("the query option is empty")
        self.page_size = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))
        self.max_partitions = max(1, int(self.options.get("max_partitions", DEFAULT_MAX_PARTITIONS)))

    def partitions(self):
        status, body = make_transport(self.options).fetch(self.query, 0, self.page_size)
        env = _envelope(body) if status == 200 else {}
        total, got, first = env.get("totalResults"), _items(env), (0, status, body)
        if status != 200 or not isinstance(total, int) or total <= got:
            return [PageRange(got, got, follow=env.get("hasMore") is True and got > 0, first_page=first)]
        start = got or self.page_size
        pages = -(-max(0, total - start) // self.page_size)
        step = -(-pages // self.max_partitions) * self.page_size or self.page_size
        parts = [PageRange(a, min(a + step, total)) for a in range(start, total, step)] or [PageRange(start, start)]
        parts[0].first_page, parts[-1].follow = first, True
        return parts

    def read(self, partition: PageRange):
        """Pages of the range; the next one starts after the rows received, however many were asked for."""
        transport = make_transport(self.options)
        more = False
        if partition.first_page is not None:
            yield partition.first_page
            more = _envelope(partition.first_page[2]).get("hasMore") is True
        offset = partition.start
        while offset < partition.end or (partition.follow and more):
            limit = min(self.page_size, partition.end - offset) if offset < partition.end else self.page_size
            status, body = transport.fetch(self.query, offset, limit)
            yield (offset, status, body)
            env = _envelope(body) if status == 200 else {}
            more = env.get("hasMore") is True and _items(env) > 0
            offset += _items(env) or limit


class QueryServiceDataSource(DataSource):
    """``format("query_service")``: the pages of one query's result."""

    @classmethod
    def name(cls) -> str:
        return "query_service"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return QueryServiceReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(QueryServiceDataSource)


def read_pages(spark: SparkSession, query: str, options: dict) -> DataFrame:
    """The raw result pages of one query."""
    ship_package(spark)
    register(spark)
    return spark.read.format("query_service").options(**{k: str(v) for k, v in options.items()}).option(
        "query", query).load()


def read_rest(spark: SparkSession, query: str, options: dict, strict: bool = True) -> DataFrame:
    """Every record of one query's result, one row per item with ``page_offset`` and ``item_pos``.

    With ``strict`` a failed or unreadable page raises :class:`RestQueryError`
    (after one pass over the pages, which are checkpointed so the service is
    not asked twice).
    """
    ensure_checkpoint_dir(spark)
    pages = read_pages(spark, query, options).checkpoint(eager=True)
    if strict:
        bad = pg.with_envelope(pages).where(~F.col("parsed")).agg(F.count("*").alias("n"), F.sort_array(F.collect_set("page_offset")).alias("offsets")).first()
        if bad["n"]:
            raise RestQueryError(f"{bad['n']} unreadable result pages, at offsets {bad['offsets']}")
    return pg.page_records(pages, keep=("page_offset",))
