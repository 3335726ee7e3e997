"""Paginated JSON API source that fetches pages in parallel on the executors."""

import re
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from taplake.errors import ExtractionFailedError
from taplake.operators.paging import (
    COMPLETE,
    DATA,
    summarize_attempts_from_pages,
    classify_pages,
)
from taplake.sources.http_client import HttpClient, Response
from taplake.workspace import materialize

_RESPONSE_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "page_no": pa.int32(),
        "requested_at": pa.timestamp("us", "UTC"),
        "elapsed_ms": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_TOO_MANY_REQUESTS = 429
_BATCH_GROWTH_FACTOR = 8
_NON_EMPTY_ARRAY_START = re.compile(r"\s*\[\s*[^\s\]]")


@dataclass(frozen=True)
class PagedApi:
    """Client for an API that serves feeds as numbered pages of JSON arrays.

    ``concurrency`` limits the number of in-flight requests. A feed may have any number of pages.
    To guard against a server that never returns an empty page, set ``max_pages``: a feed that has
    not ended by then raises ``ExtractionFailedError``. A page is not retried if the server
    requests a delay longer than ``max_pause_seconds``.
    """

    page_size: int = 200
    concurrency: int = 8
    timeout_seconds: float = 30.0
    retries: int = 2
    backoff_seconds: float = 1.0
    max_pause_seconds: float = 300.0
    max_pages: int | None = None
    get: Callable[[str, float], Response | tuple] = field(default_factory=HttpClient)

    def extract(
        self, feeds: DataFrame, run_date: date, max_attempts: int = 2
    ) -> DataFrame:
        """Fetch every feed, retrying failed feeds from their first page.

        Only failed feeds are retried: with many feeds, a full restart might never succeed.
        """
        response_logs = [self.fetch(feeds, run_date)]
        for attempt_no in range(2, max_attempts + 1):
            failed = summarize_attempts_from_pages(response_logs[-1]).where(
                F.col("outcome") != COMPLETE
            )
            feeds = materialize(feeds.join(failed, "feed_id", "semi"))
            if feeds.isEmpty():
                break
            response_logs.append(self.fetch(feeds, run_date, attempt_no))
        return reduce(DataFrame.unionByName, response_logs)

    def fetch(self, feeds: DataFrame, run_date: date, attempt_no: int = 1) -> DataFrame:
        """Paginate through every feed and return the response log.

        ``feeds`` has one row per ``feed_id``, with a ``url`` template containing ``{page}`` and
        optionally ``{page_size}``. The page count is unknown, so pages are requested in
        exponentially growing batches until the feed ends or fails. Each batch is materialized
        immediately so that downstream actions never repeat a request.
        """
        batches = []
        first_page, last_page = 1, 2
        active_feeds = feeds.select(F.col("feed_id").cast("long"), "url")
        while True:
            last_page = min(last_page, self.max_pages or last_page)
            batches.append(materialize(self._wave(active_feeds, first_page, last_page)))
            unfinished = (
                classify_pages(batches[-1])
                .groupBy("feed_id")
                .agg(F.bool_and(F.col("outcome") == DATA).alias("unfinished"))
                .where("unfinished")
            )
            active_feeds = materialize(active_feeds.join(unfinished, "feed_id", "semi"))
            if (feed := active_feeds.first()) is None:
                break
            if last_page == self.max_pages:
                raise ExtractionFailedError(
                    f"feed {feed.feed_id} has not ended after {last_page} pages"
                )
            first_page = last_page + 1
            last_page = _BATCH_GROWTH_FACTOR * last_page
        responses = reduce(DataFrame.unionByName, batches)
        return responses.select(
            "feed_id",
            F.lit(run_date).alias("run_date"),
            F.lit(attempt_no).alias("attempt_no"),
            *responses.columns[1:],
        )

    def _wave(self, feeds: DataFrame, first_page: int, last_page: int) -> DataFrame:
        url = F.replace(F.col("url"), F.lit("{page_size}"), F.lit(str(self.page_size)))
        url = F.replace(url, F.lit("{page}"), F.col("page_no").cast("string"))
        partition_id = F.pmod(
            F.hash("feed_id").cast("long") + F.col("page_no"), F.lit(self.concurrency)
        )
        requests = (
            feeds.withColumn(
                "page_no", F.explode(F.sequence(F.lit(first_page), F.lit(last_page)))
            )
            .withColumn("url", url)
            .repartitionById(self.concurrency, partition_id.cast("int"))
            .sortWithinPartitions("feed_id", "page_no")
        )
        return requests.mapInArrow(self._answer, from_arrow_schema(_RESPONSE_SCHEMA))

    def _answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch a partition's pages in order, skipping the rest of a feed once it ends or fails."""
        stopped_feed_id = None
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            if request["feed_id"] != stopped_feed_id:
                response = self._request(request["url"])
                yield pa.RecordBatch.from_pylist([request | response], _RESPONSE_SCHEMA)
                if not _NON_EMPTY_ARRAY_START.match(response["body"] or ""):
                    stopped_feed_id = request["feed_id"]
        if isinstance(self.get, HttpClient):
            self.get.close()

    def _request(self, url: str) -> dict:
        """Request one page, retrying with backoff on no response, throttling or a server error."""
        for retry in range(self.retries + 1):
            requested_at = datetime.now(UTC)
            start_time = time.monotonic()
            status, body, retry_after = Response(*self.get(url, self.timeout_seconds))
            elapsed_ms = (
                None if status is None else int(1000 * (time.monotonic() - start_time))
            )
            is_retryable = (
                status is None or status >= 500 or status == _TOO_MANY_REQUESTS
            )
            if (
                not is_retryable
                or retry == self.retries
                or retry_after > self.max_pause_seconds
            ):
                break
            time.sleep(max(retry_after, self.backoff_seconds * 2**retry))
        return {
            "requested_at": requested_at,
            "elapsed_ms": elapsed_ms,
            "http_status": status,
            "body": body,
        }
