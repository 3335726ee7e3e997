"""Tests for fetching paginated feeds and parsing the logged API responses."""

import json

import pytest

from taplake.errors import ExtractionFailedError
from taplake.operators import paging
from taplake.sources.paged_api import PagedApi
from tests.comparison import collect_sorted_rows
from tests.made_up import make_attempt_pages, day, make_dataframe

BLOCK_PAGES = paging.PAGES_PER_BLOCK
# Responses, then the expected stop page, outcome, records read and pages ignored.
ATTEMPT_CASES = [
    ([200, 200, 50, 0], (4, "complete", 450, 0)),
    ([200, 3, 200, "{}"], (4, "complete", 403, 0)),
    ([200, "null", 200, (500, None)], (2, "complete", 200, 2)),
    ([200, (500, "[]"), 0], (2, "http_error", 200, 1)),
    ([0], (1, "complete", 0, 0)),
    ([(None, None)], (1, "no_response", 0, 0)),
    ([1, '[{"id":"1"},{"id":', 0], (2, "bad_body", 1, 1)),
    ([1, 1], (3, "missing_page", 2, 0)),
    ([1] * BLOCK_PAGES, (BLOCK_PAGES + 1, "missing_page", BLOCK_PAGES, 0)),
    ([1] * BLOCK_PAGES + [0], (BLOCK_PAGES + 1, "complete", BLOCK_PAGES, 0)),
    (
        [1] * (BLOCK_PAGES - 1) + [0, 1, 0],
        (BLOCK_PAGES, "complete", BLOCK_PAGES - 1, 2),
    ),
    (
        [1] * BLOCK_PAGES + [None] * BLOCK_PAGES + [1, 0],
        (BLOCK_PAGES + 1, "missing_page", BLOCK_PAGES, 2),
    ),
    ([None] * BLOCK_PAGES + [0], (1, "missing_page", 0, 1)),
]


def test_attempt_stops_at_first_page_without_data(spark):
    rows = [
        row
        for n, (pages, _) in enumerate(ATTEMPT_CASES)
        for row in make_attempt_pages(*pages, feed_id=n)
    ]
    actual = paging.summarize_attempts_from_pages(
        make_dataframe(spark, "api_pages", rows * 2)
    ).orderBy("feed_id")
    actual = actual.select(
        "stop_page", "outcome", "records_read", "ignored_pages"
    ).collect()
    assert list(map(tuple, actual)) == [expected for _, expected in ATTEMPT_CASES]


def test_records_from_last_successful_attempt_are_numbered_across_blocks(spark):
    page_sizes = [1 + page % 3 for page in range(2 * BLOCK_PAGES + 5)]
    expected_pages = make_attempt_pages(*page_sizes, 0, attempt_no=2)
    rows = (
        make_attempt_pages(1, 0)
        + expected_pages
        + expected_pages[::7]
        + make_attempt_pages(1, (500, None), attempt_no=3)
    )
    pages = make_dataframe(spark, "api_pages", rows)
    blocks = paging.filter_last_successful_attempts(
        paging.summarize_page_blocks(paging.classify_pages(pages))
    )
    actual = paging.read_records(pages, blocks).orderBy("record_pos").collect()
    expected = [
        record for page in expected_pages for record in json.loads(page["body"])
    ]
    assert [(r.record_pos, json.loads(r.payload)) for r in actual] == list(
        enumerate(expected, 1)
    )


@pytest.fixture
def feeds(spark, tmp_path):
    """Create three file-backed feeds: one multi-page, one empty and one truncated."""
    responses = {1: [2] * 10 + [0], 2: [0], 3: [2, 2, 2]}
    for feed_id, page_sizes in responses.items():
        for page in make_attempt_pages(*page_sizes, feed_id=feed_id):
            (tmp_path / f"{feed_id}-{page['page_no']}-by-2").write_text(page["body"])
    urls = [
        (n, f"{tmp_path.as_uri()}/{n}-{{page}}-by-{{page_size}}") for n in responses
    ]
    return spark.createDataFrame(urls, "feed_id long, url string")


def collect_attempt_outcomes(pages):
    return collect_sorted_rows(
        paging.summarize_attempts_from_pages(pages).select(
            "feed_id", "outcome", "records_read"
        )
    )


def test_fetch_paginates_each_feed_independently(feeds):
    pages = PagedApi(page_size=2, concurrency=2, retries=0).fetch(feeds, day(1))
    assert collect_attempt_outcomes(pages) == [
        (1, "complete", 20),
        (2, "complete", 0),
        (3, "no_response", 6),
    ]
    # Each of the two tasks requests at most one page without data per feed.
    assert collect_sorted_rows(pages.groupBy("feed_id").count()) == [
        (1, 10 + 2),
        (2, 0 + 2),
        (3, 3 + 2),
    ]


def test_extract_retries_only_failed_feeds(feeds):
    pages = PagedApi(page_size=2, concurrency=2, retries=0).extract(feeds, day(1))
    assert collect_sorted_rows(pages.groupBy("feed_id").max("attempt_no")) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_exceeding_max_pages_raises_error_with_feed_id(feeds):
    with pytest.raises(
        ExtractionFailedError, match="feed 1 has not ended after 5 pages"
    ):
        PagedApi(page_size=2, concurrency=2, retries=0, max_pages=5).extract(
            feeds, day(1)
        )


def test_transient_errors_are_retried_and_later_actions_do_not_refetch(spark, tmp_path):
    def flaky_get(url, timeout_seconds):
        request_log = tmp_path / url
        with request_log.open("a") as file:
            file.write("x")
        if url.startswith("gone"):
            return 404, None
        return [(None, None), (429, None), (200, "[]")][
            len(request_log.read_text()) - 1
        ]

    feeds = spark.createDataFrame(
        [(1, "flaky{page}"), (2, "gone{page}")], ["feed_id", "url"]
    )
    pages = PagedApi(concurrency=2, backoff_seconds=0, get=flaky_get).fetch(
        feeds, day(1)
    )
    assert (
        collect_attempt_outcomes(pages)
        == collect_attempt_outcomes(pages)
        == [(1, "complete", 0), (2, "http_error", 0)]
    )
    assert [(tmp_path / name).read_text() for name in ("flaky1", "gone1")] == [
        "xxx",
        "x",
    ]
