"""Convert ARC captures to WARC 1.1 archives with deduplicated payloads."""

import gzip
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.llm.arc import parse_files, read_up_to, split_http_response
from taplake.sources.filesystem import rename_parts
from taplake.workspace import stage

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORDS_PER_FILE = 20_000
RECORDS_SCHEMA = """
    archive string, record_id string, record_type string, url string, date string,
    refers_to string, payload_digest string, http_head binary, payload binary
"""
_HEADER_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "url",
    "warc-date": "date",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "payload_digest",
}
_UNSAFE_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_PER_BATCH = 512


def _format_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def _escape_header_value(value: str | None) -> str | None:
    return value and _UNSAFE_CHAR_PATTERN.sub(lambda match: quote(match[0]), value)


def _record_id(*key_columns: Column | str) -> Column:
    """Build a deterministic SHA-1-based UUID, so record ids are stable across reruns."""
    digest = F.sha1(F.concat_ws(" ", *key_columns))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _with_warc_metadata(captures: DataFrame, precedence: Column) -> DataFrame:
    """Add the WARC record id, date, type and payload digest to each capture."""
    url, digest = F.col("url"), F.sha1("payload")
    record_type = (
        F.when(url.isNull(), "metadata")
        .when(url.startswith("filedesc:"), "warcinfo")
        .when(F.col("http_head").isNotNull(), "response")
        .otherwise("resource")
    )
    file_name = F.substring_index("archive", "/", -1)
    return captures.select(
        *("url", "ip", "media_type", "http_head", "payload", "problem"),
        _record_id(file_name, "offset", "url", "date", digest).alias("record_id"),
        F.coalesce("date", F.lit(UNKNOWN_DATE)).alias("date"),
        record_type.alias("record_type"),
        F.unhex(digest).alias("digest"),
        precedence.alias("precedence"),
    )


def _with_originals(records: DataFrame, min_bytes: int) -> DataFrame:
    """Add a reference to the ``original`` record for each response with a duplicate payload.

    The aggregation shuffles digests rather than payloads, after a map-side combine.
    """
    is_eligible = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    sort_key = F.struct(
        F.isnull("precedence").alias("last"), "precedence", "record_id", "url", "date"
    )
    groups = records.filter(is_eligible).groupBy(F.col("digest").alias("shared"))
    originals = groups.agg(
        F.min(sort_key).alias("original"), F.count("*").alias("copies")
    )
    duplicated = stage(
        originals.filter(F.col("copies") > 1).drop("copies"), "originals"
    )
    joined = records.join(
        duplicated, is_eligible & (F.col("digest") == F.col("shared")), "left"
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    return joined.withColumn("original", F.when(is_revisit, F.col("original"))).drop(
        "shared"
    )


def _serialise(record: dict) -> bytes:
    http_head = record["http_head"] or b""
    original = record["original"]
    is_capture = record["record_type"] in ("response", "resource")
    block = http_head if original else http_head + record["payload"]
    has_ip = is_capture and record["ip"] not in ("0.0.0.0", "-")
    media_type = (
        "application/http;msgtype=response" if http_head else record["media_type"]
    )
    headers = {
        "WARC-Type": "revisit" if original else record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": is_capture and _escape_header_value(record["url"]),
        "WARC-IP-Address": has_ip and _escape_header_value(record["ip"]),
        "WARC-Payload-Digest": is_capture and _format_digest(record["digest"]),
        "WARC-Block-Digest": _format_digest(sha1(block).digest()),
        "WARC-Profile": original and REVISIT_PROFILE,
        "WARC-Refers-To": original and original["record_id"],
        "WARC-Refers-To-Target-URI": original and _escape_header_value(original["url"]),
        "WARC-Refers-To-Date": original and original["date"],
        "WARC-Truncated": record["problem"] == "truncated" and "unspecified",
        "ARC-Problem": record["problem"],
        "Content-Type": _escape_header_value(media_type),
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])


def write_gzip_members(
    members: DataFrame,
    output_dir: str,
    suffix: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Concatenate the gzip members in the ``member`` column into files in a new directory.

    Uses Spark's text writer, so any Spark-supported file system works and failed tasks leave no
    partial output. The writer appends a line separator to every value. A member under 16 MB ends
    with a zero byte, so that byte is stripped and used as the separator. Larger members are
    followed by an empty member that provides the trailing zero byte.
    """
    member, zero_byte = F.col("member"), F.lit(b"\0")
    padded = F.concat(member, F.lit(gzip.compress(b"", mtime=0)[:-1]))
    stripped = F.when(
        F.substring(member, -1, 1) == zero_byte,
        F.substring(member, 1, F.length(member) - 1),
    )
    writer = members.select(stripped.otherwise(padded).cast("string")).write
    writer.options(
        lineSep="\0", compression="none", maxRecordsPerFile=records_per_file
    ).text(output_dir)
    rename_parts(members.sparkSession, output_dir, ".txt", suffix)


def convert(
    captures: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> None:
    """Write ``arc.parse_arc`` rows to a new directory of ``.warc.gz`` files, gzipped per record.

    Version blocks become ``warcinfo`` records, HTTP captures ``response``, other captures
    ``resource``, and unparseable data ``metadata``. Responses with identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the first by ``precedence`` (date by default, nulls
    last, ties broken by record id) keeps its payload, and the rest become ``revisit`` records that
    refer to it.

    Empty and very large payloads get no special handling, and missing dates default to
    ``UNKNOWN_DATE``. A capture repeated within an archive becomes a revisit, but a duplicate input
    row is written twice. Other columns are ignored. Empty input writes no records.
    """
    records = _with_warc_metadata(
        captures, F.col("date") if precedence is None else precedence
    )

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                rows = batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
                members = [
                    gzip.compress(_serialise(row), level, mtime=0) for row in rows
                ]
                yield pa.record_batch({"member": members})

    members = _with_originals(records, min_revisit_bytes).mapInArrow(
        compress, "member binary"
    )
    write_gzip_members(members, output_dir, ".warc.gz")


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip(" \t")
        block = read_up_to(stream, length := int(headers["content-length"]))
        expected = headers.get("warc-block-digest", "")
        digest_mismatch = expected.startswith("sha1:") and expected != _format_digest(
            sha1(block).digest()
        )
        if digest_mismatch or len(block) < length:
            raise ValueError(
                f"the WARC record {headers.get('warc-record-id')} is damaged"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        content = split_http_response(block) if is_http else {"payload": block}
        yield content | {
            column: headers.get(name) for name, column in _HEADER_TO_COLUMN.items()
        }


def parse_warc(files: DataFrame) -> DataFrame:
    """Parse files (``path``, ``content``) into one row per record; corrupt records fail the job."""
    return parse_files(files, _iter_records, RECORDS_SCHEMA)
