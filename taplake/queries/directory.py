"""Queries on the composition of the brewery directory."""

from pyspark.sql import DataFrame, SparkSession

from taplake.reports import directory
from taplake.sources.tables import listing_snapshots, silver_listings


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold counts with state and country subtotals and a grand total."""
    return directory.rollup(silver_listings(spark, data_dir))


LOCATION_ROLLUP_SQL = """
SELECT CASE grouping(country, state, brewery_type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS level,
       country, state, brewery_type, count(*) AS brewery_count,
       count(DISTINCT nullif(id, '')) AS distinct_ids
FROM silver_listings GROUP BY ROLLUP (country, state, brewery_type)
"""


def type_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brewery type's location quotient: its state share over its country share."""
    return directory.type_concentration(silver_listings(spark, data_dir))


TYPE_CONCENTRATION_SQL = """
WITH types AS (
    SELECT country, brewery_type, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
    FROM silver_listings GROUP BY country, brewery_type
)
SELECT s.country, s.state, t.brewery_type,
       count(*) FILTER (s.brewery_type = t.brewery_type) AS brewery_count,
       brewery_count / count(*) AS state_share, state_share / t.share AS location_quotient
FROM silver_listings s JOIN types t ON s.country IS NOT DISTINCT FROM t.country
GROUP BY s.country, s.state, t.brewery_type, t.share
"""


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five cities in each state by brewery count."""
    return directory.find_top_cities(silver_listings(spark, data_dir))


TOP_CITIES_PER_STATE_SQL = """
SELECT country, state,
       (row_number() OVER (PARTITION BY country, state ORDER BY brewery_count DESC, city))::INTEGER
           AS city_rank,
       city, brewery_count,
       brewery_count / sum(brewery_count) OVER (PARTITION BY country, state) AS state_share
FROM (SELECT country, state, lower(trim(city, ' ')) AS city, count(DISTINCT id) AS brewery_count
      FROM silver_listings WHERE id <> '' GROUP BY 1, 2, 3)
WHERE city <> '' QUALIFY city_rank <= 5
"""


def website_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find website hosts shared by multiple listings, with their country and state counts."""
    return directory.website_chains(silver_listings(spark, data_dir))


WEBSITE_CHAINS_SQL = """
SELECT regexp_extract(lower(trim(website_url, ' ')), '^(https?://)?(www[.])?([^/?#:]*)', 3) AS host,
       count(DISTINCT id) AS listing_count, count(DISTINCT country) AS country_count,
       count(DISTINCT (country, state)) FILTER (country || state IS NOT NULL) AS state_count
FROM silver_listings WHERE id <> '' AND contains(host, '.')
GROUP BY host HAVING listing_count >= 2
"""


def approx_frequent_name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words found in at least 1% of archived names, for use as stop words."""
    words = directory.find_frequent_words(listing_snapshots(spark, data_dir), "name")
    return words.withColumnRenamed("rows", "estimated_rows")


APPROX_FREQUENT_NAME_WORDS_SQL = r"""
SELECT word, count(*) AS estimated_rows
FROM (SELECT unnest(list_distinct(regexp_extract_all(lower(name), '\p{L}+'))) AS word
      FROM listing_snapshots)
GROUP BY word HAVING 100 * count(*) >= (SELECT count(name) FROM listing_snapshots)
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 2% sample of listings, stratified by location, for manual review."""
    return directory.stratified_sample(silver_listings(spark, data_dir))


AUDIT_SAMPLE_SQL = """
SELECT *, count(*) OVER (PARTITION BY country, state) AS stratum_size,
       stratum_size / ceil(stratum_size / 50) AS weight
FROM (SELECT DISTINCT country, state, id FROM silver_listings WHERE id <> '')
QUALIFY row_number() OVER (PARTITION BY country, state ORDER BY sha256(id))
    <= ceil(stratum_size / 50)
"""
