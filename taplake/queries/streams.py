"""Queries that replay a table through a streaming job, stopping and resuming it mid-stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from taplake.feed import LISTINGS
from taplake.queries import sql_parts as sql
from taplake.sources.lake import Lake
from taplake.sources.tables import api_pages, bronze_records, listing_snapshots
from taplake.streaming import bronze, monitors, serving
from taplake.streaming.runner import replay
from taplake.streaming.sinks import BATCH


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each extraction to bronze once all its pages arrive; return the committed attempts."""
    lake = Lake.scratch(spark)
    replay(
        api_pages(spark, data_dir),
        "requested_at",
        partial(bronze.assemble_attempts, lake),
    )
    return lake.read_or_empty(bronze.COMMITTED_ATTEMPTS).drop(BATCH)


STREAM_BRONZE_INGEST_SQL = f"""{sql.WITH_ATTEMPTS}
SELECT feed_id, run_date, attempt_no, stop_page AS page_count, records_read AS record_count,
       make_timestamp(epoch_us(last_request)) AS completed_at
FROM attempts WHERE outcome = 'complete'
"""


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each snapshot's raw records, regardless of how late the duplicates arrive."""
    lake = Lake.scratch(spark)
    replay(
        bronze_records(spark, data_dir), "landed_at", partial(bronze.drop_repeats, lake)
    )
    return lake.read_or_empty(bronze.DISTINCT_RECORDS).select(
        "snapshot_date", "payload"
    )


STREAM_DEDUP_RECORDS_SQL = "SELECT DISTINCT snapshot_date, payload FROM bronze_records"


def stream_silver_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate incoming raw records and append each exactly once to silver with its snapshot date."""
    lake = Lake.scratch(spark)
    job = partial(serving.curate_arrivals, lake, LISTINGS)
    replay(bronze_records(spark, data_dir), "landed_at", job)
    return lake.read_or_empty(serving.streaming_silver_table(LISTINGS)).drop(BATCH)


STREAM_SILVER_CURATE_SQL = f"""
SELECT * FROM {sql.curated("bronze_records", "record_no", "snapshot_date")}
"""


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the gold counts for the latest snapshot as its rows arrive."""
    lake = Lake.scratch(spark)
    df = listing_snapshots(spark, data_dir)
    df = df.select("snapshot_date", "landed_at", LISTINGS.key, *LISTINGS.group_by)
    replay(df, "landed_at", partial(serving.count_arrivals, lake, LISTINGS))
    return lake.read_or_empty(serving.streaming_gold_table(LISTINGS))


STREAM_GOLD_COUNTS_SQL = f"""
SELECT snapshot_date, country, state, brewery_type, count(*) AS brewery_count
FROM {sql.CLEANED_ARCHIVE}
WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_snapshots) GROUP BY ALL
"""


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each listing's latest version as snapshot rows arrive."""
    lake = Lake.scratch(spark)
    df = listing_snapshots(spark, data_dir)
    df = df.select(
        "row_no", "snapshot_date", "landed_at", "id", *serving.CURRENT_FIELDS
    )
    replay(df, "landed_at", partial(serving.track_current_listings, lake))
    return lake.read_or_empty(serving.CURRENT_LISTINGS)


STREAM_CURRENT_LISTINGS_SQL = f"""
SELECT id, row_no, coalesce(name, '') AS name, brewery_type, coalesce(city, '') AS city, country,
       state, min(snapshot_date) OVER (PARTITION BY id) AS first_seen, snapshot_date AS last_seen
FROM {sql.CLEANED_ARCHIVE} WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, row_no DESC) = 1
"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor API error rate and latency in ten-minute tumbling windows."""
    lake = Lake.scratch(spark)
    requests = api_pages(spark, data_dir).drop("body")
    replay(requests, "requested_at", partial(monitors.watch_fetches, lake))
    return lake.read_or_empty(monitors.FETCH_HEALTH)


STREAM_FETCH_HEALTH_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTES, make_timestamp(epoch_us(requested_at))) AS window_start,
       count(*) AS request_count,
       count(*) FILTER (http_status IS NULL OR http_status >= 400) AS error_count,
       count(*) FILTER (http_status = 429) AS throttled_count,
       error_count / request_count AS error_share,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM api_pages) GROUP BY window_start
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming records for null ids and missing columns over a one-hour sliding window."""
    lake = Lake.scratch(spark)
    job = partial(monitors.watch_records, lake, LISTINGS)
    replay(bronze_records(spark, data_dir), "landed_at", job)
    return lake.read_or_empty(monitors.RECORD_QUALITY)


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTES, make_timestamp(epoch_us(landed_at))) - to_minutes(back)
           AS window_start,
       count(*) AS row_count, count(*) - count(doc) AS malformed_count,
       count(doc) - count({sql.value_of("id")}) AS null_id_count,
       count(*) FILTER (NOT list_has_all(keys, {sql.COLUMN_NAMES})) AS incomplete_count,
       malformed_count + null_id_count + incomplete_count = 0 AS passed
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {sql.parsed("bronze_records")})
GROUP BY window_start
"""
