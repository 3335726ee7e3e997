"""Reader for versions 1 and 2 of ARC, the web crawl archive format that preceded WARC."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Header line fields for each ARC version.
HEADER_FIELDS = {
    1: ("url", "ip", "date", "media_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "media_type",
        "status",
        "checksum",
        "location",
        "stated_offset",
        "file_name",
        "length",
    ),
}
CAPTURES_SCHEMA = """
    archive string, offset bigint, version int, url string, ip string, date string,
    media_type string, checksum string, http_head binary, payload binary, problem string
"""
_RECORDS_PER_BATCH = 512
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read files as ``path`` and ``content`` rows; each file must be under 2 GB."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(input_dir).select("path", "content")


def parse_files(
    files: DataFrame, parse: Callable[[BinaryIO], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream records from plain or gzipped files, adding the source path as ``archive``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BytesIO(data := content.as_py() or b"")
                if data.startswith(b"\x1f\x8b"):
                    stream = gzip.GzipFile(fileobj=stream)
                rows = (record | {"archive": path} for record in parse(stream))
                for chunk in batched(rows, _RECORDS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return files.select("path", "content").mapInArrow(parse_batches, schema)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt header cannot force a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_response(block: bytes) -> dict:
    """Split a response into its ``http_head`` (null if absent) and ``payload``."""
    header_end = block.startswith(b"HTTP/") and _HTTP_HEADER_END_PATTERN.search(block)
    payload_start = header_end.end() if header_end else 0
    return {
        "http_head": block[:payload_start] or None,
        "payload": block[payload_start:],
    }


def _parse_header(line: bytes, version: int) -> dict | None:
    """Parse a header line, splitting from the right because some crawlers left spaces in URLs."""
    names = HEADER_FIELDS[version]
    values = (
        line.decode(errors="backslashreplace")
        .rstrip("\r\n")
        .rsplit(" ", len(names) - 1)
    )
    header = dict(zip(names, values), version=version)
    if len(values) < len(names) or not re.fullmatch("[0-9]{1,18}", header["length"]):
        return None
    if not re.fullmatch("[0-9]{8,17}", raw_date := header["date"]):
        return None
    try:
        date = (
            datetime.fromisoformat(f"{raw_date[:8]}T{raw_date[8:14]:0<6}").isoformat()
            + "Z"
        )
    except ValueError:
        date = None
    return header | {"date": date}


def _iter_captures(stream: BinaryIO) -> Iterator[dict]:
    version, offset, is_resyncing = 1, 0, False
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            if not line.strip():
                continue
            if line.startswith(b"filedesc:"):
                version = 2 if _parse_header(line, 2) else 1
            if header := _parse_header(line, version):
                block = read_up_to(stream, length := int(header["length"]))
                offset += len(block)
                problem = "truncated" if len(block) < length else None
                yield header | split_http_response(block) | {
                    "offset": start,
                    "problem": problem,
                }
            elif not is_resyncing:
                yield {"offset": start, "payload": line, "problem": "bad_header"}
            is_resyncing = header is None
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"offset": offset, "payload": str(error).encode(), "problem": "bad_gzip"}


def parse_arc(files: DataFrame) -> DataFrame:
    """Parse ARC files (``path``, ``content``) into one row per record, including version blocks.

    Each version block sets the format of subsequent headers, and record length comes from the
    header regardless of content. ``offset`` counts uncompressed bytes, and ``date`` is ISO 8601,
    or null if invalid. Corruption is reported in ``problem``: a ``truncated`` record keeps its
    available bytes, unparseable lines yield one ``bad_header`` row and are skipped until the next
    valid header, and ``bad_gzip`` stops parsing of that file. Null or empty content yields no rows.
    """
    return parse_files(files, _iter_captures, CAPTURES_SCHEMA)
