"""Readers for the named queries' input tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas avoid the Spark job that infers them from Parquet footers.
API_PAGES_SCHEMA = """
    feed_id bigint, run_date date, attempt_no int, page_no int, requested_at timestamp,
    elapsed_ms int, http_status int, body string
"""
BRONZE_FILES_SCHEMA = """
    file_path string, storage_root string, snapshot_date date, written_at timestamp,
    file_text string
"""
BRONZE_RECORDS_SCHEMA = (
    "record_no bigint, snapshot_date date, landed_at timestamp, payload string"
)
LISTING_SNAPSHOTS_SCHEMA = """
    row_no bigint, snapshot_date date, landed_at timestamp, id string, name string,
    brewery_type string, address_1 string, address_2 string, city string, state_province string,
    postal_code string, country string, longitude string, latitude string, phone string,
    website_url string, state string, street string, tags array<string>,
    origin struct<channel: string, verified: boolean>
"""
SILVER_LISTINGS_SCHEMA = """
    id string, name string, brewery_type string, address_1 string, address_2 string,
    address_3 string, city string, state_province string, postal_code string, country string,
    longitude double, latitude double, phone string, website_url string, state string,
    street string
"""


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the merged schema of its files instead of the declared schema."""
    return spark.read.option("mergeSchema", True).parquet(f"{data_dir}/{name}.parquet")


def api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API response log, one row per request."""
    return _read(spark, data_dir, "api_pages", API_PAGES_SCHEMA)


def bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read whole raw snapshot files, one row per stored copy."""
    return _read(spark, data_dir, "bronze_files", BRONZE_FILES_SCHEMA)


def bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw daily snapshots, one row per JSON record."""
    return _read(spark, data_dir, "bronze_records", BRONZE_RECORDS_SCHEMA)


def listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily snapshot archive, parsed into columns but not cleaned."""
    return _read(spark, data_dir, "listing_snapshots", LISTING_SNAPSHOTS_SCHEMA)


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table written by a previous run."""
    return _read(spark, data_dir, "silver_listings", SILVER_LISTINGS_SCHEMA)
