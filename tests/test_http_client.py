"""Tests for the HTTP client using injected connections. All servers and responses are mocked."""

import gzip
import time
from email import message_from_string
from types import SimpleNamespace

import pytest

from taplake.operators.paging import summarize_attempts_from_pages
from taplake.sources.http_client import HttpClient
from taplake.sources.paged_api import PagedApi
from tests.comparison import collect_sorted_rows
from tests.made_up import day


def make_mock_client(responses, log_path):
    """Build a client whose connections log opens and closes and replay each path's responses."""

    def log_event(event):
        with log_path.open("a") as file:
            print(event, file=file)

    class MockConnection:
        def __init__(self, scheme, host, timeout_seconds):
            log_event(f"open {host}")

        def request(self, method, target, headers):
            assert headers["Accept-Encoding"] == "gzip"
            self.answer = responses[target].pop(0)

        def getresponse(self):
            if isinstance(self.answer, Exception):
                raise self.answer
            status, headers, content = self.answer
            headers = message_from_string(headers)
            return SimpleNamespace(status=status, headers=headers, read=lambda: content)

        def close(self):
            log_event("close")

    return HttpClient(MockConnection)


@pytest.fixture
def log(tmp_path):
    return tmp_path / "connections"


@pytest.mark.parametrize(
    ("headers", "content", "body"),
    [
        ("", '\ufeff["é"]'.encode(), '["é"]'),
        ("Content-Type: application/json; charset=ISO-8859-1", b'["\xe9"]', '["é"]'),
        ("Content-Encoding: gzip", gzip.compress(b"[1]", mtime=0), "[1]"),
        ("", b'["\xe9"]', None),
        ("Content-Type: application/json; charset=unheard-of", b"[]", None),
        ("Content-Encoding: gzip", b"[]", None),
    ],
)
def test_decodes_body_strictly_or_returns_none(log, headers, content, body):
    client = make_mock_client({"/": [(200, headers, content)]}, log)
    assert client("https://api.example", 1) == (200, body, 0)


def test_task_reuses_connection_and_undecodable_body_fails_page(spark, log):
    responses = {
        f"/a?page={n}": [(200, "", b"[1]" if n < 9 else b"[]")] for n in range(1, 10)
    }
    responses["/b?page=1"] = [(200, "", b'["\xff"]')]
    urls = [
        (1, "https://api.example/a?page={page}"),
        (2, "https://api.example/b?page={page}"),
    ]
    api = PagedApi(concurrency=1, get=make_mock_client(responses, log))
    pages_df = api.fetch(spark.createDataFrame(urls, ["feed_id", "url"]), day(1))
    outcomes_df = summarize_attempts_from_pages(pages_df).select(
        "feed_id", "outcome", "records_read"
    )
    assert collect_sorted_rows(outcomes_df) == [(1, "complete", 8), (2, "bad_body", 0)]
    # The ten requests run in two batches of one task each.
    assert log.read_text().splitlines() == ["open api.example", "close"] * 2


def test_follows_redirects_and_reconnects_after_connection_reset(log):
    responses = {
        "/old": [(301, "Location: /new", b"")],
        "/new": [ConnectionResetError(), (200, "", b"[]"), TimeoutError()],
        "/trap": [(302, "Location: file:///etc/hostname", b"")],
    }
    client = make_mock_client(responses, log)
    assert client("https://api.example/old", 1) == (200, "[]", 0)
    assert client("https://api.example/new", 1) == (None, None, 0)
    assert client("https://api.example/trap", 1) == (302, None, 0)


def test_respects_retry_after_header(log, monkeypatch):
    header_values = [
        "7",
        "Mon, 01 Jan 2001 00:00:00 GMT",
        "soon",
        "Fri, 01 Jan 2100 00:00:00 GMT",
    ]
    client = make_mock_client(
        {"/": [(429, f"Retry-After: {value}", b"") for value in header_values]}, log
    )
    monkeypatch.setattr(time, "sleep", (retry_delays := []).append)
    assert (
        PagedApi(retries=9, get=client)._request("https://api.example")["http_status"]
        == 429
    )
    assert retry_delays == [7, 2, 4]
