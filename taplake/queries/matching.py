"""Entity resolution queries that match and merge related listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.feed import LISTINGS
from taplake.matching import addresses, duplicates, golden
from taplake.matching.locations import LOCATION_LOOKUP, build_location_lookup
from taplake.operators.skew import ensure_parallelism
from taplake.sources.lake import Lake
from taplake.sources.tables import listing_snapshots, silver_listings


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings in the same city with near-duplicate names."""
    return duplicates.near_duplicates(silver_listings(spark, data_dir))


NEAR_DUPLICATE_LISTINGS_SQL = r"""
WITH names AS (
    SELECT id, [country, state, lower(trim(city, ' '))] AS place,
           list_distinct([text[i:i + 2] FOR i IN range(1, length(text) - 1)]) AS grams
    FROM (SELECT *, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS text
          FROM silver_listings WHERE id <> '' AND trim(city, ' ') <> '')
    WHERE length(text) >= 3
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, len(list_intersect(a.grams, b.grams)) AS shared,
           len(a.grams) + len(b.grams) - shared AS total
    FROM names a JOIN names b ON a.place IS NOT DISTINCT FROM b.place AND a.id < b.id
)
SELECT id_a, id_b, max(shared / total) AS similarity
FROM pairs WHERE 10 * shared >= 7 * total GROUP BY ALL
"""


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into connected components linked by shared phone numbers or websites."""
    return duplicates.group_by_shared_contact(silver_listings(spark, data_dir))


OPERATOR_GROUPS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM silver_listings
    WHERE id <> '' AND length(contact) >= 7 AND replace(contact, contact[1], '') <> ''
    UNION
    SELECT id, rtrim(regexp_replace(lower(trim(website_url, ' ')), '^(https?://)?(www[.])?', ''),
                     '/') AS contact
    FROM silver_listings WHERE id <> '' AND contains(contact, '.')
), reached (id, origin) AS (
    SELECT DISTINCT id, id FROM silver_listings WHERE id <> ''
    UNION
    SELECT b.id, origin FROM reached JOIN contacts a USING (id) JOIN contacts b USING (contact)
    WHERE origin < b.id
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id
"""


def address_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's address into house number, street, unit and postal code."""
    parsed = addresses.with_address_parts(
        ensure_parallelism(silver_listings(spark, data_dir))
    )
    return parsed.select(
        "id", "country", "address_1", "postal_code", *addresses.ADDRESS_PART_COLUMNS
    )


def golden_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the listings of each physical brewery into one golden record."""
    return golden.build_golden_records(silver_listings(spark, data_dir))


def golden_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing id to its golden record so that merges can be traced and audited."""
    return golden.build_golden_id_mapping(silver_listings(spark, data_dir))


def golden_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physical breweries and their source rows per country, state and type."""
    return (
        golden_listings(spark, data_dir)
        .groupBy(*LISTINGS.group_by)
        .agg(F.count("*").alias("brewery_count"), F.sum("row_count").alias("row_count"))
    )


def canonical_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table mapping raw country and state spellings to canonical locations."""
    lake = Lake.scratch(spark)
    lake.replace(
        LOCATION_LOOKUP, build_location_lookup(listing_snapshots(spark, data_dir))
    )
    return lake.read(LOCATION_LOOKUP)


CANONICAL_LOCATIONS_SQL = r"""
WITH pairs AS (
    SELECT country AS raw_country, state AS raw_state, count(*) AS row_count,
           regexp_replace(lower(nfc_normalize(coalesce(country, ''))), '[^\pL\pM\p{Nd}]', '', 'g')
               AS c,
           regexp_replace(lower(nfc_normalize(coalesce(state, ''))), '[^\pL\pM\p{Nd}]', '', 'g')
               AS s
    FROM listing_snapshots GROUP BY country, state
), counted AS (
    SELECT *, sum(row_count) OVER (PARTITION BY raw_country) AS country_uses,
           sum(row_count) OVER (PARTITION BY c, raw_state) AS state_uses
    FROM pairs
)
SELECT raw_country, raw_state,
       first(CASE WHEN c <> '' THEN raw_country END)
           OVER (PARTITION BY c ORDER BY country_uses DESC, raw_country) AS country,
       first(CASE WHEN s <> '' THEN raw_state END)
           OVER (PARTITION BY c, s ORDER BY state_uses DESC, raw_state) AS state,
       row_count, (sum(row_count) OVER (PARTITION BY c, s))::BIGINT AS location_rows
FROM counted
"""
