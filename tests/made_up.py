"""Synthetic input data for the tests, including intentionally malformed JSON."""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from taplake.feed import LISTINGS

TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
DAY = pa.date32()
COORDINATE_COLUMNS = ("longitude", "latitude")
TABLE_COLUMNS = {
    "api_pages": {
        "feed_id": pa.int64(),
        "run_date": DAY,
        "attempt_no": pa.int32(),
        "page_no": pa.int32(),
        "requested_at": TIME,
        "elapsed_ms": pa.int32(),
        "http_status": pa.int32(),
        "body": TEXT,
    },
    "bronze_files": {
        "file_path": TEXT,
        "storage_root": TEXT,
        "snapshot_date": DAY,
        "written_at": TIME,
        "file_text": TEXT,
    },
    "bronze_records": {
        "record_no": pa.int64(),
        "snapshot_date": DAY,
        "landed_at": TIME,
        "payload": TEXT,
    },
    "listing_snapshots": {
        "row_no": pa.int64(),
        "snapshot_date": DAY,
        "landed_at": TIME,
        **{name: TEXT for name in LISTINGS.schema.names if name != "address_3"},
        "tags": pa.list_(TEXT),
        "origin": pa.struct({"channel": TEXT, "verified": pa.bool_()}),
    },
    "silver_listings": {
        name: pa.float64() if name in COORDINATE_COLUMNS else TEXT
        for name in LISTINGS.schema.names
    },
}


def day(number: int) -> date:
    """Return the test date for a day number, where day 1 is 2030-01-01."""
    return date(2030, 1, 1) + timedelta(days=number - 1)


def make_timestamp(on: date, minutes: float = 0) -> datetime:
    """Return the timestamp ``minutes`` after midnight UTC on the given date."""
    return datetime.combine(on, time(), UTC) + timedelta(minutes=minutes)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, pa.schema(TABLE_COLUMNS[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(output_dir: Path, **table_rows: list[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for table in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table, table_rows.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def listing(id: str, **fields: object) -> dict:
    """Build a silver listing row, using defaults for omitted fields."""
    defaults = {
        name: None if name in COORDINATE_COLUMNS else ""
        for name in LISTINGS.schema.names
    }
    return {**defaults, "id": id, "country": "Norland", "state": "East", **fields}


def records(on: date, *payloads: dict | str, first_no: int = 1) -> list[dict]:
    """Build bronze records for one snapshot date."""
    return [
        {
            "record_no": record_no,
            "snapshot_date": on,
            "landed_at": make_timestamp(on),
            "payload": payload if isinstance(payload, str) else json.dumps(payload),
        }
        for record_no, payload in enumerate(payloads, first_no)
    ]


def make_attempt_pages(
    *responses: int | str | tuple | None,
    feed_id: int = 1,
    on: date = day(1),
    attempt_no: int = 1,
) -> list[dict]:
    """Build the ``api_pages`` rows for one extraction attempt.

    Each response is a record count, a body, a (status, body) tuple, or None for a missing page.
    """
    rows = []
    for page_no, response in enumerate(responses, 1):
        if isinstance(response, int):
            ids = (
                f"{feed_id}-{attempt_no}-{page_no}-{index}" for index in range(response)
            )
            response = json.dumps(
                [{"id": id, "country": "Norland", "state": "East"} for id in ids]
            )
        if response is not None:
            status, body = (200, response) if isinstance(response, str) else response
            rows.append(
                {
                    "feed_id": feed_id,
                    "run_date": on,
                    "attempt_no": attempt_no,
                    "page_no": page_no,
                    "requested_at": make_timestamp(
                        on, (7 * page_no + 3 * feed_id) % 25
                    ),
                    "elapsed_ms": None if status is None else 10 * page_no + feed_id,
                    "http_status": status,
                    "body": body,
                }
            )
    return rows


_EDGE_CASE_TEXT = {
    "id": [None, "", " ", "A", *(f"a{index}" for index in range(12))],
    "name": [
        None,
        "",
        "ab",
        "Old Mill Brewing",
        "OLD MILL BREWING Co",
        "Öl 🍺 𝒜𝒷𝒸",
        'a"\\\nb',
    ],
    "brewery_type": [None, "", "micro", "Micro ", "closed"],
    "city": [None, " ", "Eastport", " EASTPORT", "Eastport"],
    "country": [None, "", "  ", " Norland ", "Norland", "norland\t", "A/B=%41:é "],
    "state": [None, "", "01", "1", "São Paulo", "So Paulo", "서울", " "],
    "longitude": [
        None,
        "",
        " ",
        "n/a",
        "12,5",
        " +1.5e1 ",
        "-180",
        "181",
        "NaN",
        "1d",
        ".5",
        "5.",
    ],
    "latitude": [None, "0", "-90.0", "90.01", "Infinity", "1_0", "1\n"],
    "phone": ["", "n/a", "0000000", "555-0100", "(555) 0100", "5550101"],
    "website_url": [
        "",
        "http://",
        " HTTPS://WWW.A.example// ",
        "a.example",
        "a.example:80/x",
        "b",
    ],
}
_EDGE_CASE_JSON = [
    "{}",
    ' {\n"id" : "spaced"\r\n} ',
    '{"id":"first","id":"last","state":"x","state":null}',
    '{"ID":"a1","Name":"wrong case","":1,"owner":{"id":"inner","id":2}}',
    '{"id":7,"name":true,"city":[1,"a"],"country":{"a":null},"latitude":1.5,"longitude":[1]}',
    '{"id":"big","size":9223372036854775807,"mixed":1,"text":"{}"}',
    '{"id":"bigger","size":9223372036854775808,"mixed":"1","text":"true"}',
]
_INVALID_JSON_RECORDS = [
    "",
    " ",
    "null",
    "42",
    '"{}"',
    "[]",
    '[{"id":"a1"}]',
    '{"id":"a1"',
    '{"id":"a1"} x',
]


def _pick_fields(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in _EDGE_CASE_TEXT.items()}


def _make_edge_case_pages(rng: random.Random) -> list[dict]:
    random_body = json.dumps([_pick_fields(rng) for _ in range(6)], indent=1)
    edge_case_body = f"[{','.join(_EDGE_CASE_JSON)}]"
    mixed_type_body = '[1, "{}", null, [{"id": "nested"}], {"id": 7}]'
    failures = [None, (None, None), (500, "[]"), (429, "{}")]
    failures += ["", "[", "[1]]", '{"a":1}', (200, None)]
    rows = [
        *make_attempt_pages(200, 3, 0, 5, (500, None)),
        *make_attempt_pages(2, (503, ""), attempt_no=2),
        *make_attempt_pages(1, "{ }", feed_id=2),
        *make_attempt_pages(
            mixed_type_body,
            random_body,
            random_body,
            (304, edge_case_body),
            " null\n",
            feed_id=2,
            attempt_no=3,
        ),
        *make_attempt_pages(0, feed_id=3),
        *make_attempt_pages(None, 1, 0, feed_id=3, on=day(2)),
        *make_attempt_pages((204, edge_case_body), 0, on=day(4)),
    ]
    for feed_id, failure in enumerate(failures, 2):
        rows += make_attempt_pages(2, failure, 0, feed_id=feed_id, on=day(4))
    return rows + rng.sample(rows, 10)


def _make_edge_case_files(rng: random.Random) -> list[dict]:
    json_lines = (
        "\r\n".join(_INVALID_JSON_RECORDS) + '\r{"id":"x"}\n[{"id":"y"},2]\n[{},null]'
    )
    texts = [
        *_INVALID_JSON_RECORDS,
        *_EDGE_CASE_JSON[:3],
        json_lines,
        f"[{',\n'.join(_EDGE_CASE_JSON)}]",
        '[1,"a"]',
    ]
    path_templates = [
        "../up{}",
        "_hidden{}",
        ".dot/_x{}",
        "a b+c%20:*?{}",
        "/é//ü{}",
        "{}.gz",
        "a/{}.json",
    ]
    rows = []
    for index, text in enumerate(texts * 2):
        snapshot_date = day(1 + index // len(texts))
        for root in ("disk", "bucket", "tape"):
            if rng.random() < 0.9:
                rows.append(
                    {
                        "file_path": path_templates[index % len(path_templates)].format(
                            index
                        ),
                        "storage_root": root,
                        "snapshot_date": snapshot_date,
                        "written_at": make_timestamp(snapshot_date)
                        + timedelta(microseconds=rng.randrange(2)),
                        "file_text": text if rng.random() < 0.7 else rng.choice(texts),
                    }
                )
    return rows


def _make_edge_case_records(rng: random.Random) -> list[dict]:
    rows = []
    for day_no, extra_payloads in (
        (1, _INVALID_JSON_RECORDS),
        (2, _EDGE_CASE_JSON),
        (5, _EDGE_CASE_JSON + _INVALID_JSON_RECORDS),
    ):
        payloads = [
            *(_pick_fields(rng) for _ in range(10)),
            *extra_payloads,
            *extra_payloads[:3],
        ]
        payloads.append(dict.fromkeys(LISTINGS.schema.names))
        rows += records(day(day_no), *payloads, first_no=1000 - 100 * day_no)
    rows += records(day(3), "<html>")
    for row in rows:
        row["landed_at"] += timedelta(minutes=rng.choice([0, 15, 59.99, 60, 4000]))
    return rows


def _make_edge_case_snapshots(rng: random.Random) -> list[dict]:
    listings = [_pick_fields(rng) for _ in range(24)]
    rows = []
    for day_no in (1, 2, 3, 5, 6, 7, 8, 9, 10, 14):
        for fields in rng.choices(listings, k=rng.choice([8, 40])):
            if rng.random() < 0.2:
                changed_field = rng.choice(["name", "brewery_type", "latitude"])
                fields[changed_field] = rng.choice(_EDGE_CASE_TEXT[changed_field])
            landed_at = make_timestamp(
                day(day_no), rng.choice([-1, 0, 1439, 1440, 9000])
            )
            rows.append(
                {**fields, "snapshot_date": day(day_no), "landed_at": landed_at}
            )
    rng.shuffle(rows)
    return [{**row, "row_no": row_no} for row_no, row in enumerate(rows, -5)]


def _make_edge_case_listings(rng: random.Random) -> list[dict]:
    rows = []
    cluster_centres = [(10.0, 179.999), (-45.0, 20.0), (89.998, 0.0), (0.0, 0.0)]
    for index in range(120):
        fields = {name: value or "" for name, value in _pick_fields(rng).items()}
        latitude, longitude = cluster_centres[index % len(cluster_centres)]
        fields |= {
            "id": fields["id"] if index % 3 == 0 else f"b{index}",
            "country": rng.choice([None, None, "", "A/B=%41:é "]),
            "state": rng.choice([None, "01", "01", "1"]),
            "latitude": latitude + rng.uniform(-0.012, 0.012),
            "longitude": (longitude + rng.uniform(-0.012, 0.012) + 180) % 360 - 180,
        }
        rows.append(listing(**fields))
    points = [
        (0.0, 0.0),
        (-0.0, 5.0),
        (0.0, 5.0),
        (None, 1.0),
        (float("nan"), 1.0),
        (1.0, 181.0),
    ]
    points += [(20.0, -45.0), (45.0, 20.0), *[(-45.0, 20.0)] * 6]
    for index, (latitude, longitude) in enumerate(points):
        rows.append(
            listing(
                f"c{index}", city="Southend", latitude=latitude, longitude=longitude
            )
        )
    return rows + rng.sample(rows, 10)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables with many nulls, duplicates, boundary values and malformed rows."""
    rng = random.Random(seed)
    return {
        "api_pages": _make_edge_case_pages(rng),
        "bronze_files": _make_edge_case_files(rng),
        "bronze_records": _make_edge_case_records(rng),
        "listing_snapshots": _make_edge_case_snapshots(rng),
        "silver_listings": _make_edge_case_listings(rng),
    }
