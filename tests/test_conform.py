"""Tests for schema conformance, data cleaning and grouped counts."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import IntegerType, StringType, StructType

from taplake.feed import LISTINGS, Feed
from taplake.operators.conform import conform, curate
from taplake.operators.counts import grouped_count
from tests.comparison import collect_sorted_rows


def test_conform_matches_target_schema(spark):
    raw_df = spark.createDataFrame(
        [("x", 7, None, "wrong case", ["a"], "12.5")],
        "extra string, id int, name string, City string, phone array<string>, latitude string",
    )
    conformed_df = conform(raw_df, LISTINGS.schema)
    assert conformed_df.dtypes == [
        (c.name, c.dataType.simpleString()) for c in LISTINGS.schema
    ]
    expected = {"id": "7", "phone": '["a"]', "latitude": 12.5, "longitude": None}
    assert (
        conformed_df.first().asDict()
        == dict.fromkeys(LISTINGS.schema.names, "") | expected
    )


def test_only_decimal_strings_are_cast_to_coordinates(spark):
    valid = {" -1.5 ": -1.5, "+2e1": 20.0, ".5": 0.5, "5.": 5.0, "999": 999.0}
    invalid = [
        "",
        "n/a",
        "12,5",
        "NaN",
        "Infinity",
        "1.5d",
        "0x1p3",
        "1_0",
        "- 1",
        "1e",
        "٣",
    ]
    raw_df = spark.createDataFrame(
        [(t, t) for t in [*valid, *invalid]], "id string, latitude string"
    )
    actual = dict(conform(raw_df, LISTINGS.schema).select("id", "latitude").collect())
    assert actual == valid | dict.fromkeys(invalid)


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text(" \t\xa0aZ9-ã"), min_size=30, max_size=30)
)
def test_curate_applies_cleaning_rules_and_is_idempotent(spark, texts):
    raw_df = spark.createDataFrame(
        [(str(index), text, text) for index, text in enumerate(texts)],
        "id string, country string, state string",
    )
    curated_df = curate(raw_df, LISTINGS)
    rows = curated_df.collect()
    assert [(row.country, row.state) for row in rows] == [
        (
            (text or "").strip(" ") or None,
            re.sub("[^a-zA-Z0-9 ]", "", text or "") or None,
        )
        for text in texts
    ]
    assert curate(curated_df, LISTINGS).collect() == rows


def test_grouped_count_per_country_state_and_type(spark):
    df = spark.createDataFrame(
        [
            ("1", "Brazil", "Acre", "micro"),
            ("2", "Brazil", "Acre", "micro"),
            ("3", "Brazil", "Pernambuco", "brewpub"),
            ("4", "Canada", "Ontario", "regional"),
        ],
        "id string, country string, state string, brewery_type string",
    )
    assert collect_sorted_rows(grouped_count(df, LISTINGS)) == [
        ("Brazil", "Acre", "micro", 2),
        ("Brazil", "Pernambuco", "brewpub", 1),
        ("Canada", "Ontario", "regional", 1),
    ]


def test_grouped_count_skips_null_ids_but_keeps_their_groups(spark):
    df = spark.createDataFrame(
        [
            ("1", "Norland", "East", "micro"),
            ("1", "Norland", "East", "micro"),
            ("", "Norland", "West", "brewpub"),
            ("4", None, None, "regional"),
            (None, "Sudland", "Bay", "nano"),
        ],
        "id string, country string, state string, brewery_type string",
    )
    assert collect_sorted_rows(grouped_count(df, LISTINGS)) == [
        ("Norland", "East", "micro", 2),
        ("Norland", "West", "brewpub", 1),
        ("Sudland", "Bay", "nano", 0),
        (None, None, "regional", 1),
    ]


def test_feed_rejects_columns_missing_from_schema():
    schema = StructType().add("code", StringType()).add("year", IntegerType())
    with pytest.raises(ValueError, match="region"):
        Feed("wines", schema, "code", ("region",), ("year",), "wine_count")
