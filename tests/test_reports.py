"""Tests for reports, using small synthetic datasets and hand-computed expected results."""

import json
from hashlib import sha256

import pytest

from taplake.cli import discover_queries
from taplake.feed import LISTINGS
from taplake.reports import raw_quality
from tests.comparison import collect_sorted_rows
from tests.made_up import (
    make_attempt_pages,
    day,
    listing,
    make_timestamp,
    records,
    write_tables,
)

COMPLETE_RECORD = dict.fromkeys(LISTINGS.schema.names) | {"id": ""}


@pytest.fixture
def report(spark, tmp_path_factory):
    def run_report(name, **tables):
        data_dir = write_tables(tmp_path_factory.mktemp(name), **tables)
        return collect_sorted_rows(discover_queries()[name](spark, data_dir))

    return run_report


def archive(columns, *rows):
    """Build snapshot rows from space-separated column names and (day number, *values) tuples."""
    return [
        {
            "row_no": row_no,
            "snapshot_date": day(day_no),
            "landed_at": make_timestamp(day(day_no)),
        }
        | dict(zip(columns.split(), values))
        for row_no, (day_no, *values) in enumerate(rows)
    ]


def test_null_ids_and_missing_columns_fail_quality_checks(report):
    invalid_rows = records(
        day(2), {"id": None, "name": "a"}, {"ID": "b", "city": None}, "[", {"id": "c"}
    )
    valid_rows = records(day(1), COMPLETE_RECORD)
    assert report(
        "snapshot_quality_checks", bronze_records=valid_rows + invalid_rows
    ) == [
        (day(1), "null_ids", 0, 0, True),
        (day(1), "required_columns", 16, 16, True),
        (day(1), "row_count", 1, 1, True),
        (day(2), "null_ids", 3, 0, False),
        (day(2), "required_columns", 3, 16, False),
        (day(2), "row_count", 4, 4, True),
    ]


def test_row_count_check_fails_when_cleaning_drops_rows(report, monkeypatch):
    original_curate = raw_quality.curate_payloads
    monkeypatch.setattr(
        raw_quality, "curate_payloads", lambda *args: original_curate(*args).distinct()
    )
    actual = report(
        "snapshot_quality_checks", bronze_records=records(day(1), "{}", "{}")
    )
    assert actual[-1] == (day(1), "row_count", 1, 2, False)


def test_required_columns_report(report):
    rows = records(
        day(1), {"id": None}, {"ID": 1, "x": {"name": 1}}, {"Name": 1, "id": 1}, "7"
    )
    actual = {
        row[1]: row[2:]
        for row in report("required_columns_report", bronze_records=rows)
    }
    assert (actual.pop("id"), actual.pop("name")) == ((2, 1, 1, True), (0, 3, 1, False))
    assert list(actual.values()) == [(0, 3, 0, False)] * 14


def test_typed_columns_check(report):
    snapshots = archive(
        "id country state", (1, "", None, "East"), (1, "a", "Norland", "East")
    )
    rows = report("typed_columns_check", listing_snapshots=snapshots)
    actual = {row[1]: row[2:] for row in rows if row[0] == "listing_snapshots"}
    assert [
        actual[name] for name in ("address_3", "country", "id", "latitude", "tags")
    ] == [
        ("missing", None, False),
        ("ok", 1, False),
        ("ok", 0, True),
        ("other_type", 2, True),
        ("extra", 2, True),
    ]
    assert [row[2:] for row in rows if row[0] == "silver_listings"] == [
        ("ok", 0, True)
    ] * 16


def test_null_key_rows(report):
    rows = archive("id country state", (1, None, "  ", "서울"), (1, " ", "", "-1"))
    assert report("null_key_rows", listing_snapshots=rows) == [
        (0, "country", day(1), "erased", "  "),
        (0, "id", day(1), "null", None),
        (0, "state", day(1), "erased", "서울"),
        (1, "country", day(1), "empty", ""),
    ]


def test_schema_drift(report):
    baseline_rows = records(
        day(1), {"id": "a", "latitude": "1"}, {"latitude": "2", "x": None}
    )
    drifted_rows = records(day(5), {"id": "a", "latitude": 1.5, "x": [1]})
    assert report("schema_drift", bronze_records=baseline_rows + drifted_rows) == [
        (day(5), "latitude", "number", "appeared", 1, True),
        (day(5), "latitude", "string", "vanished", 2, True),
        (day(5), "x", "array", "appeared", 1, False),
    ]


def test_json_schema_inference(report):
    first_day_rows = records(
        day(1),
        '{"id":7,\n"ID":true,"n":1,"m":1.50}',
        '{"n":2.5,"m":"x","a.b":[1]}',
        "[]",
    )
    assert report(
        "json_inferred_scan", bronze_records=first_day_rows + records(day(2), {"n": 3})
    ) == [
        (day(1), "7", "ID", "boolean", None, None, True, None, None),
        (day(1), "7", "id", "long", 7, None, None, None, None),
        (day(1), "7", "m", "string", None, None, None, "1.50", None),
        (day(1), "7", "n", "double", None, 1.0, None, None, None),
        (day(1), None, "a.b", "array", None, None, None, None, "[1]"),
        (day(1), None, "m", "string", None, None, None, "x", None),
        (day(1), None, "n", "double", None, 2.5, None, None, None),
        (day(2), None, "n", "long", 3, None, None, None, None),
    ]


def test_freshness_and_extract_checks(report):
    pages = (
        make_attempt_pages(5, 0)
        + make_attempt_pages(200, 1, 0, attempt_no=2)
        + make_attempt_pages(1, (500, None), on=day(4))
    )
    pages += make_attempt_pages((None, None), feed_id=2) * 2
    assert report("feed_freshness", api_pages=pages) == [
        (1, day(1), 201, 3, 1),
        (2, None, None, None, 1),
    ]
    assert report("extract_checks", api_pages=pages) == [
        (1, day(1), 2, True, 201, True, True),
        (1, day(4), 1, True, None, False, False),
        (2, day(1), 1, False, None, False, False),
    ]


def test_paging_overlaps(report):
    bodies = [
        json.dumps([{"id": listing_id.strip()} for listing_id in page])
        for page in ("aabb ", "c", "a ")
    ]
    pages = make_attempt_pages(*bodies, 0, bodies[1]) + make_attempt_pages(
        *bodies, feed_id=2
    )
    assert report("paging_overlaps", api_pages=pages) == [(1, day(1), 1, "a", 1, 3, 3)]


def test_listing_lifespans(report):
    rows = archive(
        "id", (1, "a"), (1, "a"), (1, "b"), (3, "b"), (4, "a"), (6, "a"), (6, "")
    )
    assert report("listing_lifespans", listing_snapshots=rows) == [
        ("a", day(1), day(6), 3, 1, None),
        ("b", day(1), day(3), 2, 0, day(4)),
    ]


def test_state_growth_trend(report):
    rows = archive(
        "id state",
        (1, "a", "East"),
        (1, "a", "East!"),
        (8, "a", "East"),
        (8, "b", "East"),
    )
    assert report("state_growth_trend", listing_snapshots=rows) == [
        (None, "East", day(1), 1, False, None),
        *((None, "East", day(day_no), 1, True, None) for day_no in range(2, 8)),
        (None, "East", day(8), 2, False, 1),
    ]


def test_snapshot_changes_type_transitions_and_deduplication(report):
    first_day_rows = [
        (1, "a", "closed"),
        (1, "a", "planning"),
        (1, "a", "planning"),
        (1, "b", "planning"),
    ]
    rows = archive(
        "id brewery_type",
        *first_day_rows,
        (2, "a", "Micro"),
        (3, "a", "Micro"),
        (3, "b", None)
    )
    assert report("snapshot_changes", listing_snapshots=rows) == [
        (day(2), "a", "changed", "brewery_type"),
        (day(2), "b", "removed", ""),
        (day(3), "b", "added", ""),
    ]
    assert report("type_transitions", listing_snapshots=rows) == [
        ("planning", "", 1, 1, 0.5),
        ("planning", "micro", 1, 1, 0.5),
    ]
    deduped_rows = report("snapshot_dedup", listing_snapshots=rows)
    assert (
        deduped_rows[0] == (day(1), "a", 2, None, "planning", None, None, 3, 2)
        and len(deduped_rows) == 5
    )


def test_gold_count_bridge(report):
    before = [
        ("goes", "East", "bar"),
        ("moves", "East", "bar"),
        ("turns", "East", "bar"),
    ]
    after = [
        ("moves", "West", None),
        ("turns", "East", "bar"),
        ("turns", "East!", "pub"),
    ]
    after += [("comes", "West", ""), (None, "West", "")]
    rows = archive(
        "id state brewery_type", *((1, *r) for r in before), *((3, *r) for r in after)
    )
    assert report("gold_count_bridge", listing_snapshots=rows) == [
        (day(3), None, "East", "bar", 3, 0, 1, 0, 1, 0, 1, 1, 1),
        (day(3), None, "East", "pub", 0, 0, 0, 0, 0, 1, 0, 0, 1),
        (day(3), None, "West", "", 0, 1, 0, 1, 0, 0, 0, 1, 3),
    ]


def test_canonical_locations_and_collisions(report):
    composed, decomposed = "São", "SÃO"
    locations = [
        ("BR", composed),
        ("BR", composed),
        ("b.r.", decomposed),
        ("BR", "So"),
        (None, "서울"),
    ]
    rows = archive(
        "country state", *((1, *location) for location in [*locations, (" ", "-")])
    )
    assert report("canonical_locations", listing_snapshots=rows) == [
        (" ", "-", None, None, 1, 1),
        ("BR", "So", "BR", "So", 1, 1),
        ("BR", composed, "BR", composed, 2, 3),
        ("b.r.", decomposed, "BR", composed, 1, 3),
        (None, "서울", None, "서울", 1, 1),
    ]
    assert report("state_cleaning_collisions", listing_snapshots=rows) == [
        ("BR", "So", "So", 1, 2),
        ("BR", composed, "So", 2, 2),
        (None, "-", None, 1, 2),
        (None, "서울", None, 1, 2),
    ]


def test_late_arrivals(report):
    arrivals = [("a", day(0)), (None, day(1)), ("a", day(3)), ("b", day(3))]
    rows = archive(
        "id landed_at",
        *(
            (1, listing_id, make_timestamp(arrival_date, 1439))
            for listing_id, arrival_date in arrivals
        )
    )
    actual = report("late_arrivals", listing_snapshots=rows)
    assert actual == [(day(1), 0, 2, 1, 0.5), (day(1), 2, 2, 1, 1.0)]


def test_volume_anomalies(report):
    rows = archive(
        "",
        *(
            (day_no,)
            for day_no, row_count in enumerate([4, 6, 5, 2, 7, 7], 1)
            for _ in range(row_count)
        )
    )
    assert [row[2:] for row in report("volume_anomalies", listing_snapshots=rows)] == [
        (4, None, "unknown"),
        (6, 4.0, "unknown"),
        (5, 5.0, "unknown"),
        (2, 5.0, "drop"),
        (7, 4.5, "spike"),
        (7, 5.0, "normal"),
    ]


def test_cast_losses_column_profile_and_raw_counts(report):
    raw_values = [None, "", "12,5", "12,5", " 1e2 "]
    rows = archive(
        "id longitude latitude", *((1, value, value, value) for value in raw_values)
    )
    assert report("coordinate_cast_losses", listing_snapshots=rows) == [
        (day(1), None, "latitude", 2, 2, 1, 0),
        (day(1), None, "longitude", 2, 2, 0, 1),
    ]
    assert (day(1), "id", 1, 1, 3, 2, 5, "12,5", 2) in report(
        "column_profile", listing_snapshots=rows
    )
    assert report("raw_grouped_count", listing_snapshots=rows) == [
        (day(1), None, None, None, 4, 5)
    ]


def test_location_rollup_and_type_concentration(report):
    rows = [
        listing("a"),
        listing("a"),
        listing(""),
        listing("a", state=None, brewery_type="bar"),
    ]
    assert report("location_rollup", silver_listings=rows) == [
        ("country", "Norland", None, None, 4, 1),
        ("state", "Norland", "East", None, 3, 1),
        ("state", "Norland", None, None, 1, 1),
        ("total", None, None, None, 4, 1),
        ("type", "Norland", "East", "", 3, 1),
        ("type", "Norland", None, "bar", 1, 1),
    ]
    assert report("type_concentration", silver_listings=rows) == [
        ("Norland", "East", "", 3, 1.0, pytest.approx(4 / 3)),
        ("Norland", "East", "bar", 0, 0.0, 0.0),
        ("Norland", None, "", 0, 0.0, 0.0),
        ("Norland", None, "bar", 1, 1.0, 4.0),
    ]


def test_top_cities_and_website_chains(report):
    rows = [
        listing("a", city="Ayr ", website_url="HTTPS://www.ale.example:80/a"),
        listing("b", city="AYR", website_url="ale.example?b"),
        listing("c", city="Cove", website_url="localhost"),
        listing("d", city="Bree", website_url="localhost"),
        listing("a", state="West", website_url="ale.example"),
    ]
    assert report("top_cities_per_state", silver_listings=rows) == [
        ("Norland", "East", 1, "ayr", 2, 0.5),
        ("Norland", "East", 2, "bree", 1, 0.25),
        ("Norland", "East", 3, "cove", 1, 0.25),
    ]
    assert report("website_chains", silver_listings=rows) == [("ale.example", 2, 1, 2)]


def test_geo_grid_density_and_coordinate_outliers(report):
    rows = [
        listing(listing_id, city="Ayr", longitude=-0.1, latitude=0.3)
        for listing_id in "abcd"
    ]
    assert report("geo_grid_density", silver_listings=rows) == [
        (1, -1, 0, 4, ""),
        (16, -2, 4, 4, ""),
        (4, -1, 1, 4, ""),
    ]
    rows.append(listing("far", city="Ayr", longitude=-0.1, latitude=1.3))
    assert report("coordinate_outliers", silver_listings=rows) == [
        ("far", "Norland", "East", "Ayr", 1.3, -0.1, pytest.approx(111.195, abs=0.001))
    ]


def test_audit_sample(report):
    ids = sorted(
        map(str, range(51)), key=lambda listing_id: sha256(listing_id.encode()).digest()
    )
    rows = [*map(listing, [*ids, *ids, ""]), listing("alone", state=None)]
    assert report("audit_sample", silver_listings=rows) == [
        *(("Norland", "East", listing_id, 51, 25.5) for listing_id in sorted(ids[:2])),
        ("Norland", None, "alone", 1, 1.0),
    ]
