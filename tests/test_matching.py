"""Tests for address parsing, fuzzy matching and golden records. All test data is synthetic."""

from itertools import combinations

import pytest

from taplake.matching.addresses import with_address_parts
from taplake.matching.duplicates import near_duplicates
from taplake.matching.golden import build_golden_records, build_golden_id_mapping
from taplake.queries.matching import golden_counts
from taplake.sources.tables import silver_listings
from tests.comparison import collect_sorted_rows
from tests.made_up import make_dataframe, listing

# The two input address lines, then the expected house number, street name and unit.
STREET_CASES = [
    ("12 Mill St.", "", "12", "MILL STREET", None),
    (" 12  mill street ", "Suite 4", "12", "MILL STREET", "SUITE 4"),
    (
        "7b N. St Mary's Ave, Ste #210",
        "",
        "7B",
        "NORTH SAINT MARY'S AVENUE",
        "SUITE 210",
    ),
    (
        "100-104 5th Ave SW #3",
        "Bldg C",
        "100-104",
        "5TH AVENUE SOUTHWEST",
        "UNIT 3, BUILDING C",
    ),
    ("9 E St", "Directions: past the hall, then left", "9", "E STREET", None),
    ("3 Hall Rd", "Hall 2", "3", "HALL ROAD", "HALL 2"),
    ("4410 Hwy 61", "", "4410", "HIGHWAY 61", None),
    ("Highway 61", "", None, "HIGHWAY 61", None),
    ("Hopfenstr. 15a", "", "15A", "HOPFENSTRASSE", None),
    ("Hopfenstraße 15a", "", "15A", "HOPFENSTRASSE", None),
    ("Rua do Malte, nº 88", "", "88", "RUA DO MALTE", None),
    ("ул. Хмельная, д. 4/2", "", "4/2", "УЛИЦА ХМЕЛЬНАЯ", None),
    ("P.O. Box 17", "", None, "PO BOX 17", None),
    ("", "", None, None, None),
]
POSTAL_CODE_CASES = {
    "01234": ("01234", None),
    "01234-5678": ("01234", "5678"),
    "zz1a1aa": ("ZZ1A 1AA", None),
    "z1z-0b1": ("Z1Z 0B1", None),
    "1234ab": ("1234 AB", None),
    "n/a": (None, None),
    "": (None, None),
}


def test_street_addresses_are_parsed_and_normalized(spark):
    rows = [
        listing("", address_1=line_1, address_2=line_2)
        for line_1, line_2, *_ in STREET_CASES
    ]
    parsed_df = with_address_parts(make_dataframe(spark, "silver_listings", rows))
    actual = parsed_df.select(
        "address_1", "address_2", "house_number", "street_name", "unit"
    ).collect()
    assert list(map(tuple, actual)) == STREET_CASES


def test_postal_codes_are_normalized(spark):
    rows = [
        listing("", postal_code=code, street="1 Mill Ln") for code in POSTAL_CODE_CASES
    ]
    parsed_rows = with_address_parts(
        make_dataframe(spark, "silver_listings", rows)
    ).collect()
    actual = {
        row.postal_code: (row.standard_postal_code, row.postal_extension)
        for row in parsed_rows
    }
    assert actual == POSTAL_CODE_CASES
    assert parsed_rows[0].standard_address == "1 MILL LANE, 01234"


def test_near_duplicates_returns_all_pairs_when_ids_per_name_exceed_tile_size(spark):
    names = ["Old Mill Brewing", "Old Mill Brewings"] * 10
    rows = [listing(f"{i:02}", name=name, city="X") for i, name in enumerate(names)]
    pairs = near_duplicates(make_dataframe(spark, "silver_listings", rows), tile_size=3)
    assert collect_sorted_rows(pairs.select("id_a", "id_b")) == list(
        combinations([r["id"] for r in rows], 2)
    )


@pytest.fixture(scope="module")
def town(spark):
    def make_listing(id, name, address, **fields):
        return listing(id, name=name, address_1=address, city="Eastport", **fields)

    phone = {"phone": "555-010-0001"}
    coordinates = {"latitude": 10.0, "longitude": 20.0}
    rows = [
        make_listing(
            "a1",
            "OLD MILL BREWING",
            "12 Mill St",
            phone="n/a",
            latitude=0.0,
            longitude=0.0,
        ),
        make_listing(
            "a2",
            "The Old Mill Brewing LLC",
            "12 Mill Street",
            brewery_type="Micro ",
            **phone,
        ),
        make_listing(
            "a3", "Old Mil Brewing", "12 mill st.", website_url="http://", **coordinates
        ),
        make_listing("a4", "Renamed Ales", "12 Mill St", **phone),
        make_listing("", "Old Mill Brewing", "12 Mill St"),
        make_listing("branch", "Old Mill Brewing", "900 Quay Rd", **phone),
        make_listing("neighbour", "Foxglove Brewing", "12 Mill St", **coordinates),
        *[make_listing("b1", "Heron Beer Works", "", phone="555 010 0002")] * 2,
        make_listing("b2", "Heron  Beerworks", "3 Dune Way", phone="(555) 0100002"),
        make_listing("nameless 1", "", ""),
        make_listing("nameless 2", "", ""),
    ]
    return make_dataframe(spark, "silver_listings", rows)


def test_spelling_variants_merge_but_branches_and_neighbours_do_not(town):
    merged = {
        id: golden_id
        for id, golden_id in build_golden_id_mapping(town).collect()
        if id != golden_id
    }
    assert merged == {"a2": "a1", "a3": "a1", "a4": "a1", "b2": "b1"}


def test_golden_record_applies_survivorship_rules_per_field(town):
    golden_by_id = {row.id: row for row in build_golden_records(town).collect()}
    record = golden_by_id["a1"]
    assert (record.brewery_type, record.phone, record.website_url) == (
        "micro",
        "555-010-0001",
        "",
    )
    assert (record.latitude, record.longitude, record.listing_count) == (10.0, 20.0, 5)
    assert not record.name.isupper()
    assert (
        golden_by_id["b1"][-2:] == (2, 3)
        and golden_by_id["b1"].address_1 == "3 Dune Way"
    )
    assert sum(row.row_count for row in golden_by_id.values()) == town.count()


def test_addresses_match_only_within_same_state_and_country(spark):
    mill_fields = {
        "name": "Old Mill Brewing",
        "address_1": "12 Main St",
        "city": "Springfield",
    }
    crown_fields = {"name": "Crown Brewery", "address_1": "1 High St", "city": "Perth"}
    rows = [
        listing("ohio 1", state="Ohio", **mill_fields),
        listing("ohio 2", state="OHIO", **mill_fields),
        listing("maine", state="Maine", **mill_fields),
        listing("either", state=None, **mill_fields),
        listing("scotland", country="Scotland", state=None, **crown_fields),
        listing("australia 1", country="Australia", state="WA", **crown_fields),
        listing("australia 2", country="australia", state=None, **crown_fields),
    ]
    merged_df = build_golden_id_mapping(
        make_dataframe(spark, "silver_listings", rows)
    ).filter("id != golden_id")
    assert collect_sorted_rows(merged_df) == [
        ("australia 2", "australia 1"),
        ("ohio 2", "ohio 1"),
    ]


def test_golden_location_comes_from_single_source_row(spark, medium_tables):
    relocated_rows = [
        listing(
            "moved",
            address_1="4 Ember Road",
            city="KEPLOSH",
            latitude=1.0,
            longitude=2.0,
        ),
        listing(
            "moved",
            address_1="37 GATE STREET",
            city="Skoureath",
            postal_code="7",
            state="West",
        ),
    ]
    listings = silver_listings(spark, medium_tables).union(
        make_dataframe(spark, "silver_listings", relocated_rows)
    )

    def get_location_key(row):
        columns = (
            "address_1",
            "address_2",
            "street",
            "city",
            "postal_code",
            "state",
            "country",
        )
        return tuple(" ".join((row[column] or "").split()) for column in columns)

    golden_id_mapping = dict(build_golden_id_mapping(listings).collect())
    source_locations = set()
    for row in listings.collect():
        for point in ((row.latitude, row.longitude), (None, None)):
            source_locations.add(
                (golden_id_mapping.get(row.id), get_location_key(row), point)
            )
    for row in build_golden_records(listings).collect():
        # Rows without an id have no entry in the golden id mapping.
        candidate_ids = (row.id, None)
        assert source_locations & {
            (golden_id, get_location_key(row), (row.latitude, row.longitude))
            for golden_id in candidate_ids
        }


def test_golden_counts_account_for_every_row(spark, awkward_tables):
    counts = golden_counts(spark, awkward_tables).collect()
    assert (
        sum(row.row_count for row in counts)
        == silver_listings(spark, awkward_tables).count()
    )
    assert all(row.brewery_count <= row.row_count for row in counts)
