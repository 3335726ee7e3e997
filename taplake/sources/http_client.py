"""HTTP client for GET requests over persistent (keep-alive) connections."""

import gzip
import http.client
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable
from datetime import UTC, datetime
from email.message import Message
from email.utils import parsedate_to_datetime
from typing import NamedTuple
from urllib.parse import urljoin, urlsplit

_HEADERS = {
    "Accept": "application/json",
    "Accept-Encoding": "gzip",
    "User-Agent": "taplake",
}
_CONNECTIONS = {
    "http": http.client.HTTPConnection,
    "https": http.client.HTTPSConnection,
}
_REDIRECTS = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 10


class Response(NamedTuple):
    """An HTTP response.

    ``status`` is None if no response was received. ``body`` is None if the request failed or
    the content could not be decoded.
    """

    status: int | None
    body: str | None
    retry_after_seconds: float = 0.0


def open_connection(
    scheme: str, host: str, timeout_seconds: float
) -> http.client.HTTPConnection:
    """Create a connection that opens lazily on the first request."""
    return _CONNECTIONS[scheme](host, timeout=timeout_seconds)


def _decode_body(content: bytes, headers: Message) -> str | None:
    try:
        if headers.get("Content-Encoding", "").lower() == "gzip":
            content = gzip.decompress(content)
        return content.decode(headers.get_content_charset("utf-8")).removeprefix(
            "\ufeff"
        )
    except (UnicodeError, LookupError, EOFError, gzip.BadGzipFile, zlib.error):
        return None


def _parse_retry_after(headers: Message) -> float:
    """Return the ``Retry-After`` delay in seconds; the header may hold seconds or an HTTP date."""
    value = headers.get("Retry-After", "0").strip()
    if value.isdecimal():
        return float(value)
    try:
        return (parsedate_to_datetime(value) - datetime.now(UTC)).total_seconds()
    except (TypeError, ValueError):
        return 0.0


class HttpClient:
    """HTTP GET client that reuses one connection per server. Each task uses its own copy."""

    def __init__(
        self,
        connection_factory: Callable[..., http.client.HTTPConnection] = open_connection,
    ):
        self._connect = connection_factory
        self._connections = {}

    def __call__(self, url: str, timeout_seconds: float) -> Response:
        try:
            status, headers, content = self._exchange(url, timeout_seconds)
            for _ in range(_MAX_REDIRECTS):
                url = urljoin(url, headers.get("Location", ""))
                if status not in _REDIRECTS or urlsplit(url).scheme not in _CONNECTIONS:
                    break
                status, headers, content = self._exchange(url, timeout_seconds)
        except (OSError, http.client.HTTPException):
            return Response(None, None)
        body = _decode_body(content, headers) if status < 300 else None
        return Response(status, body, _parse_retry_after(headers))

    def close(self) -> None:
        """Close all connections; a later request opens a new one."""
        while self._connections:
            self._connections.popitem()[1].close()

    def _exchange(self, url: str, timeout_seconds: float) -> tuple[int, Message, bytes]:
        scheme, host, path, query, _ = urlsplit(url)
        use_proxy = (
            scheme in urllib.request.getproxies()
            and not urllib.request.proxy_bypass(host)
        )
        if use_proxy or scheme not in _CONNECTIONS:
            return _fetch_with_urllib(url, timeout_seconds)
        cached_connection = self._connections.pop((scheme, host), None)
        connection = cached_connection or self._connect(scheme, host, timeout_seconds)
        try:
            connection.request(
                "GET", (path or "/") + (query and f"?{query}"), headers=_HEADERS
            )
            response = connection.getresponse()
            content = response.read()
        except (OSError, http.client.HTTPException) as error:
            connection.close()
            # A server may close an idle connection at any time, so retry on a new one.
            if cached_connection and isinstance(error, ConnectionError):
                return self._exchange(url, timeout_seconds)
            raise
        self._connections[scheme, host] = connection
        return response.status, response.headers, content


def _fetch_with_urllib(url: str, timeout_seconds: float) -> tuple[int, Message, bytes]:
    """Fetch proxied and ``file:`` URLs with urllib; the latter have no status, so report 200."""
    request = urllib.request.Request(url, headers=_HEADERS)
    try:
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return response.status or 200, response.headers, response.read()
    except urllib.error.HTTPError as error:
        return error.code, error.headers, b""
