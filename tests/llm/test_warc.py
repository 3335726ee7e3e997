"""Test ARC parsing and WARC conversion on synthetic archives, both valid and corrupted."""

import gzip
import random
import uuid
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from taplake.llm import arc, warc
from tests.llm.samples import with_conflicting_columns

HTTP_RESPONSE_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://x/ 1.1.1.1 19960101000000 text/html 3\n\xff\x00\r\n\r\nWARC/1.1\r\n"
)


def record(version, url, content, date="19961104142103"):
    v2_fields = " 200 fac069 - 209 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def archive(version, *records):
    file_header = record(
        version, "filedesc://crawl.arc", f"{version} 0 Tester\nfields\n".encode()
    )
    return [file_header, *(record(version, *fields) for fields in records)]


def files(spark, *contents):
    rows = [(f"crawl/{index}.arc", content) for index, content in enumerate(contents)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "name string, content binary").coalesce(2)
    ).withColumn("path", F.col("name"))


def round_trip_warc(captures_df, output_dir, **options):
    warc.convert(with_conflicting_columns(captures_df), str(output_dir), **options)
    return warc.parse_warc(
        arc.read_archive_files(captures_df.sparkSession, str(output_dir))
    ).collect()


@pytest.mark.parametrize("version", [1, 2])
def test_parse_arc_splits_records_by_declared_length(spark, version):
    records = archive(
        version,
        ("http://a.example/two words", HTTP_RESPONSE_HEADERS + HEADER_LIKE_PAYLOAD),
        ("dns:a.example", b"a.example. IN A 192.0.2.1", "199611041421"),
        ("http://b.example/", b"", "19961332000000"),
    )
    parsed_df = arc.parse_arc(
        files(spark, b"".join(records), b"".join(map(gzip.compress, records)))
    )
    actual_df = parsed_df.select(
        "offset", "version", "url", "date", "http_head", "payload", "problem"
    )
    offsets = [sum(map(len, records[:n])) for n in (1, 2, 3)]
    expected = [
        (
            "http://a.example/two words",
            "1996-11-04T14:21:03Z",
            HTTP_RESPONSE_HEADERS,
            HEADER_LIKE_PAYLOAD,
        ),
        ("dns:a.example", "1996-11-04T14:21:00Z", None, b"a.example. IN A 192.0.2.1"),
        ("http://b.example/", None, None, b""),
    ]
    expected = [
        (offset, version, *fields, None) for offset, fields in zip(offsets, expected)
    ]
    assert list(map(tuple, actual_df.filter("offset > 0").collect())) == expected * 2


def test_reports_corruption_and_continues_parsing(spark, tmp_path):
    file_header, first, second = archive(
        2,
        ("http://a/", HTTP_RESPONSE_HEADERS + b"one"),
        ("http://b/", HTTP_RESPONSE_HEADERS + b"two"),
    )
    corrupt_archive = file_header + first + b"junk\nmore junk\n" + second[:-2]
    captures_df = arc.parse_arc(
        files(spark, corrupt_archive, gzip.compress(file_header)[:-9], b"", None)
    )
    parse_errors = [row.problem for row in captures_df.collect() if row.problem]
    assert parse_errors == ["bad_header", "truncated", "bad_gzip"]
    warc_records = round_trip_warc(captures_df, tmp_path / "warc")
    assert {row.payload for row in warc_records if row.record_type == "response"} == {
        b"one",
        b"tw",
    }
    assert sum(row.record_type == "metadata" for row in warc_records) == 2


def test_duplicate_payloads_become_revisits_of_earliest_capture(spark, tmp_path):
    large_payload = random.Random(1).randbytes(3_000_000)
    v1_records = archive(
        1,
        ("http://late/", HTTP_RESPONSE_HEADERS + large_payload, "19990101000000"),
        ("http://tiny/1", HTTP_RESPONSE_HEADERS),
    )
    v2_records = archive(
        2,
        *[("http://early/a b", HTTP_RESPONSE_HEADERS + large_payload)] * 2,
        ("http://tiny/2", HTTP_RESPONSE_HEADERS),
        ("ftp://f/", large_payload),
    )
    captures_df = arc.parse_arc(
        files(spark, b"".join(v1_records), b"".join(v2_records))
    )
    warc_records = round_trip_warc(captures_df, tmp_path / "warc", min_revisit_bytes=1)

    assert sorted(
        (row.record_type, row.url or "", len(row.payload)) for row in warc_records
    ) == [
        ("resource", "ftp://f/", len(large_payload)),
        ("response", "http://early/a%20b", len(large_payload)),
        ("response", "http://tiny/1", 0),
        ("response", "http://tiny/2", 0),
        ("revisit", "http://early/a%20b", 0),
        ("revisit", "http://late/", 0),
        *[("warcinfo", "", 18)] * 2,
    ]
    records_by_id = {row.record_id: row for row in warc_records}
    for row in (row for row in warc_records if row.record_type == "revisit"):
        assert (row.http_head, records_by_id[row.refers_to].payload) == (
            HTTP_RESPONSE_HEADERS,
            large_payload,
        )
        assert (
            row.payload_digest
            == "sha1:" + b32encode(sha1(large_payload).digest()).decode()
        )
    assert len(records_by_id) == len(warc_records) and {
        uuid.UUID(record_id[1:-1]).version for record_id in records_by_id
    } == {5}
    assert {
        row.record_id for row in round_trip_warc(captures_df, tmp_path / "again")
    } == set(records_by_id)


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = archive(
        1,
        ("http://a/", HTTP_RESPONSE_HEADERS + b"0" * (17 << 20)),
        ("http://b/", HTTP_RESPONSE_HEADERS + b"small"),
    )
    warc.convert(
        arc.parse_arc(files(spark, gzip.compress(b"".join(records)))),
        str(tmp_path / "w"),
    )
    data = b"".join(path.read_bytes() for path in tmp_path.glob("w/*.warc.gz"))
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert [(m[:10], m[-4:]) for m in members if m] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 3


def test_parse_warc_raises_on_digest_mismatch(spark):
    corrupt_record = b"WARC/1.1\r\nWARC-Block-Digest: sha1:AAAA\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    with pytest.raises(PythonException, match="damaged"):
        warc.parse_warc(files(spark, corrupt_record)).collect()


def test_empty_input(spark, tmp_path):
    assert round_trip_warc(arc.parse_arc(files(spark)), tmp_path / "warc") == []
