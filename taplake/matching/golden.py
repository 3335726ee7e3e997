"""Entity resolution: build one golden record per physical brewery.

Two listings match if they share a location block and have similar names. The blocking key is a
street address within a city or, where addresses do not conflict, rounded coordinates or a phone,
website or postal code within a city. Listings with the same phone and the same address or
coordinates match regardless of name. Branches of a chain share names, phones and websites but
not addresses, so they are not merged. Blocks never span multiple countries or states.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.feed import LISTINGS
from taplake.functions.contact import phone_key, site_key
from taplake.functions.geo import is_valid_point
from taplake.functions.text import (
    empty_to_null,
    trim_and_lower,
    normalize_alphanumeric,
    null_to_empty,
    collapse_whitespace,
    trigrams,
)
from taplake.matching.addresses import with_address_parts
from taplake.operators.components import build_edges_by_key, with_component
from taplake.operators.similarity import find_similar_pairs
from taplake.operators.skew import (
    null_safe_join,
    ensure_parallelism,
    with_group_aggregates,
)
from taplake.workspace import materialize

NAME_SIMILARITY_THRESHOLD = Fraction(13, 20)
_NAME_STOPWORDS_PATTERN = r"(?iU)\b(the|llc|inc|ltd|gmbh|co|company)\b"
_COORDINATE_DECIMALS = 3
_COORDINATE_COLUMNS = ("longitude", "latitude")
_ADDRESS_COLUMNS = (
    "address_1",
    "address_2",
    "address_3",
    "street",
    "city",
    "postal_code",
)
_LOCATION_COLUMNS = (
    *_ADDRESS_COLUMNS,
    "state_province",
    "state",
    "country",
    *_COORDINATE_COLUMNS,
)
_NON_KEY_COLUMNS = [name for name in LISTINGS.schema.names if name != LISTINGS.key]


def _prepare_match_records(listings: DataFrame) -> DataFrame:
    """Add normalized match keys. ``entry`` is the id, or a content hash if the id is empty."""
    columns = LISTINGS.schema.names
    content_hash = F.concat(F.lit("~"), F.sha2(F.to_json(F.struct(*columns)), 256))
    has_coordinates = is_valid_point(F.col("latitude"), F.col("longitude"))
    geo_key = F.concat_ws(
        ",", *(F.round(c, _COORDINATE_DECIMALS) for c in ("latitude", "longitude"))
    )
    name_without_stopwords = F.regexp_replace("name", _NAME_STOPWORDS_PATTERN, "")
    features = {
        "entry": F.coalesce(empty_to_null(F.col("id")), content_hash),
        "name_key": normalize_alphanumeric(name_without_stopwords),
        "city_key": empty_to_null(normalize_alphanumeric(F.col("city"))),
        "state_key": empty_to_null(normalize_alphanumeric(F.col("state"))),
        "country_key": empty_to_null(normalize_alphanumeric(F.col("country"))),
        "address_key": F.concat_ws(" ", "house_number", "street_name"),
        "phone_key": phone_key(F.col("phone")),
        "site_key": site_key(F.col("website_url")),
        "postal_key": F.col("standard_postal_code"),
        "spot": F.when(has_coordinates, geo_key),
    }
    return (
        with_address_parts(ensure_parallelism(listings))
        .withColumns(features)
        .withColumn("address_key", empty_to_null(F.col("address_key")))
        .select(*columns, *features)
    )


def _split_blocks_by_column(members: DataFrame, column: str) -> DataFrame:
    """Drop single-record blocks and split the rest by the values of ``column``.

    Members with a null value stay in the block if its non-null values all agree; otherwise they
    form their own sub-block.
    """
    # Aggregate hashes so Spark can use hash aggregation; strings would require a sort.
    id_hash = F.xxhash64("id")
    value_hash = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    members = materialize(members)
    block_stats = members.groupBy("place").agg(
        (F.min(id_hash) != F.max(id_hash)).alias("shared"),
        F.when(F.min(value_hash) == F.max(value_hash), F.min(value_hash)).alias(
            "agreed"
        ),
    )
    sub_block_key = F.concat_ws(
        "\n", "place", F.coalesce(value_hash, "agreed", F.lit(0))
    )
    candidates = null_safe_join(members, block_stats.filter("shared"), ["place"])
    return candidates.withColumn("place", sub_block_key).drop(
        "shared", "agreed", column
    )


def _assign_location_blocks(records: DataFrame) -> DataFrame:
    """Assign records to location blocks, each with at most one country, state and address."""

    def build_block(
        block_type: str, *key_columns: str, match_on_name: bool = True
    ) -> Column:
        block_key = F.concat(
            F.lit(block_type), *(F.concat(F.lit("\n"), c) for c in key_columns)
        )
        name_key = F.col("name_key") if match_on_name else F.lit("any name")
        return F.struct(block_key.alias("place"), name_key.alias("name_key"))

    blocks = F.array(
        build_block("address", "city_key", "address_key"),
        build_block("phone", "city_key", "phone_key"),
        build_block("site", "city_key", "site_key"),
        build_block("postal code", "city_key", "postal_key", "name_key"),
        build_block("spot", "spot"),
        build_block(
            "address and phone", "address_key", "phone_key", match_on_name=False
        ),
        build_block("spot and phone", "spot", "phone_key", match_on_name=False),
    )
    split_columns = ["country_key", "state_key", "address_key"]
    members = records.select(
        F.col("entry").alias("id"), *split_columns, F.inline(blocks)
    )
    members = members.filter(F.col("place").isNotNull() & (F.col("name_key") != ""))
    return reduce(_split_blocks_by_column, split_columns, members)


def _build_match_edges(records: DataFrame) -> DataFrame:
    members = materialize(_assign_location_blocks(records))
    names = materialize(
        members.groupBy("place", "name_key")
        .agg(F.min("id").alias("id"))
        .withColumn("tokens", trigrams(F.col("name_key")))
        .withColumn("set_no", F.monotonically_increasing_id())
    )
    fuzzy_edges = find_similar_pairs(
        names, ["place"], NAME_SIMILARITY_THRESHOLD
    ).select("a.id", "b.id")
    return build_edges_by_key(members, ["place", "name_key"]).union(fuzzy_edges)


def _resolve_entities(listings: DataFrame) -> DataFrame:
    records = materialize(_prepare_match_records(listings))
    return with_component(records, "entry", _build_match_edges(records))


def _golden_id() -> Column:
    return F.coalesce(F.min(empty_to_null(F.col("id"))), F.min("entry"))


def build_golden_id_mapping(listings: DataFrame) -> DataFrame:
    """Map each non-empty ``id`` to the ``golden_id`` of its brewery."""
    records = _resolve_entities(listings).select("id", "entry", "component").distinct()
    labeled = with_group_aggregates(records, ["component"], golden_id=_golden_id())
    return labeled.filter(F.col("id") != "").select("id", "golden_id")


def _clean_fields() -> dict[str, Column]:
    """Return the cleaned non-key columns, with empty and placeholder values set to null."""
    values = {
        name: empty_to_null(collapse_whitespace(F.col(name)))
        for name in _NON_KEY_COLUMNS
    }
    values["brewery_type"] = trim_and_lower(values["brewery_type"])
    values["phone"] = F.when(F.col("phone_key").isNotNull(), values["phone"])
    values["website_url"] = F.when(F.col("site_key").isNotNull(), values["website_url"])
    for name in _COORDINATE_COLUMNS:
        values[name] = F.when(F.col("spot").isNotNull(), F.col(name))
    return values


def build_golden_records(listings: DataFrame) -> DataFrame:
    """Return one row per brewery in the silver schema, plus ``listing_count`` and ``row_count``.

    Survivorship rules: ``id`` is the minimum listing id. All location fields, including
    coordinates, come from the row with the most complete location, so the addresses of a
    relocated brewery are never mixed. Every other field comes from the most complete row with a
    valid value for it. Mixed case is preferred over all uppercase or all lowercase.
    """

    def count_non_null(names: Sequence[str]) -> Column:
        return sum(F.col(name).isNotNull().cast("int") for name in names)

    def is_mixed_case(name: str) -> Column:
        return (F.col(name) != F.upper(name)) & (F.col(name) != F.lower(name))

    def select_best_value(name: str) -> Column:
        sort_key = F.struct(is_mixed_case(name), "fullness", name)
        return F.max(F.when(F.col(name).isNotNull(), sort_key))[name].alias(name)

    def to_silver_column(name: str) -> Column:
        value = F.col(f"location.{name}" if name in _LOCATION_COLUMNS else name)
        is_nullable = name in (*LISTINGS.partition_by, *_COORDINATE_COLUMNS)
        return (value if is_nullable else null_to_empty(value)).alias(name)

    location_sort_keys = (
        count_non_null(["address_1"]),
        count_non_null(_LOCATION_COLUMNS),
        is_mixed_case("address_1"),
        is_mixed_case("city"),
    )
    return (
        _resolve_entities(listings)
        .withColumns(_clean_fields())
        .withColumn("fullness", count_non_null(_NON_KEY_COLUMNS))
        .groupBy("component")
        .agg(
            _golden_id().alias("id"),
            F.max(F.struct(*location_sort_keys, "fullness", *_LOCATION_COLUMNS)).alias(
                "location"
            ),
            *(
                select_best_value(name)
                for name in _NON_KEY_COLUMNS
                if name not in _LOCATION_COLUMNS
            ),
            F.count_distinct("entry").alias("listing_count"),
            F.count("*").alias("row_count"),
        )
        .select(
            "id", *map(to_silver_column, _NON_KEY_COLUMNS), "listing_count", "row_count"
        )
    )
