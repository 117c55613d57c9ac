"""A partitioned Spark source over the paged feed API.

``spark.read.format("reelkit_feed_pages")`` plans one input partition per
range of pages of each feed; executors fetch their pages in parallel and
return raw responses ``(feed, page, http_status, body)``, which
:mod:`reelkit.sources.feed_api` accepts or rejects and parses on the JVM.

The transport is pluggable:

* ``http``: GET ``<endpoint>/<feed>?page=<n>&page_size=<size>`` with an
  ``Authorization: Bearer <token>`` header; both endpoint and token are
  options the caller supplies. Timeouts and retries are bounded.
* ``table``: serve pages from a Parquet table of recorded responses
  (``feed, page, http_status, body, request_id``), the latest request per
  page. Used to replay recorded traffic and in tests, without any network.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from reelkit.udf_shipping import ship_by_value

ship_by_value(__name__)

SOURCE_NAME = "reelkit_feed_pages"
SCHEMA = "feed string, page bigint, http_status int, body string"


@dataclass
class PageRange(InputPartition):
    feed: str
    first: int
    last: int


def _http_fetch(options: dict, feed: str, page: int) -> tuple[int, str]:
    import urllib.error
    import urllib.request

    url = f"{options['endpoint'].rstrip('/')}/{feed}?page={page}&page_size={options.get('page_size', '50')}"
    request = urllib.request.Request(url, headers={"Authorization": f"Bearer {options.get('token', '')}"})
    attempts = int(options.get("retries", "3")) + 1
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(request, timeout=float(options.get("timeout", "30"))) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            if err.code < 500 or attempt == attempts - 1:
                return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError) as err:
            if attempt == attempts - 1:
                return 0, str(err)
        time.sleep(min(2 ** attempt, 10))
    return 0, "no response"


def _table_pages(options: dict, feed: str, first: int, last: int) -> dict[int, tuple[int, str]]:
    import pyarrow.parquet as pq

    table = pq.read_table(options["path"], columns=["request_id", "feed", "page", "http_status", "body"],
                          filters=[("feed", "=", feed), ("page", ">=", first), ("page", "<=", last)])
    latest: dict[int, tuple[int, str]] = {}
    for row in table.sort_by([("request_id", "ascending")]).to_pylist():
        latest[row["page"]] = (row["http_status"], row["body"])
    return latest


class FeedPageReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        feeds = [f for f in self.options.get("feeds", "").split(",") if f]
        first = int(self.options.get("first_page", "1"))
        per = int(self.options.get("pages_per_partition", "10"))
        parts = []
        for feed in feeds:
            last = int(self.options.get(f"last_page.{feed}", self.options.get("last_page", "1")))
            for start in range(first, last + 1, per):
                parts.append(PageRange(feed, start, min(start + per - 1, last)))
        return parts

    def read(self, partition: PageRange):
        if self.options.get("transport", "http") == "table":
            pages = _table_pages(self.options, partition.feed, partition.first, partition.last)
            for page in range(partition.first, partition.last + 1):
                if page in pages:
                    status, body = pages[page]
                    yield partition.feed, page, status, body
            return
        for page in range(partition.first, partition.last + 1):
            status, body = _http_fetch(self.options, partition.feed, page)
            yield partition.feed, page, status, body


class FeedPageSource(DataSource):
    """Raw page responses of the feed API, one row per fetched page."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> FeedPageReader:
        return FeedPageReader(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FeedPageSource)


def read_pages(spark: SparkSession, feeds: list[str], last_pages: dict[str, int], transport: str = "http",
               pages_per_partition: int = 10, **options: str) -> DataFrame:
    """Read pages 1..last of each feed through the source."""
    register(spark)
    reader = (spark.read.format(SOURCE_NAME).option("feeds", ",".join(feeds)).option("transport", transport)
              .option("pages_per_partition", str(pages_per_partition)))
    for feed, last in last_pages.items():
        reader = reader.option(f"last_page.{feed}", str(last))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
