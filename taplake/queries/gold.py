"""Queries that produce the gold counts, including the end-to-end daily job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.feed import LISTINGS
from taplake.operators.calendar import latest_date
from taplake.operators.counts import grouped_count
from taplake.plans import gold, sketches
from taplake.plans.ingest import last_complete_date, store_bronze, summarize_log
from taplake.plans.refresh import Retry, refresh, restart
from taplake.plans.silver import curate_day
from taplake.queries import sql_parts as sql
from taplake.queries.bronze import ROOTS
from taplake.sources import tables
from taplake.sources.lake import Lake, Table
from taplake.workspace import materialize

# The input is a static recording, so waiting between retries would not help.
_IMMEDIATE_RETRY = Retry(delay_seconds=0)


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and publish its counts per country, state and type to two storage roots."""
    lake = Lake.scratch(spark, *ROOTS)
    lake.primary.replace(LISTINGS.silver, tables.silver_listings(spark, data_dir))
    gold.aggregate(lake.primary, LISTINGS, publish_to=lake)
    return lake.read(LISTINGS.gold)


GOLD_AGGREGATE_SQL = f"""
SELECT country, state, brewery_type, count(id) AS brewery_count
FROM {sql.STORED_SILVER} GROUP BY ALL
"""


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for the latest date with no failed feeds and return the gold table."""
    lake = Lake.scratch(spark, *ROOTS)
    pages = tables.api_pages(spark, data_dir)
    summary = summarize_log(pages)
    if run_date := last_complete_date(summary):
        refresh(lake, LISTINGS, run_date, lambda _: pages, _IMMEDIATE_RETRY, summary)
    return lake.read_or_empty(LISTINGS.gold)


DAILY_REFRESH_SQL = f"""{sql.WITH_ATTEMPTS}, complete_dates AS (
    SELECT run_date FROM attempts GROUP BY run_date
    HAVING count(DISTINCT feed_id) = count(DISTINCT feed_id) FILTER (outcome = 'complete')
), snapshot AS (
    SELECT * FROM stored_records WHERE run_date = (SELECT max(run_date) FROM complete_dates)
)
SELECT country, state, brewery_type, count(*) AS brewery_count
FROM {sql.curated("snapshot")} GROUP BY ALL
"""


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh that fails after writing silver to only the primary root, then restart it.

    Returns silver row counts before and after, plus the gold total, per storage root and location.
    """
    lake = Lake.scratch(spark, *ROOTS)
    records = tables.bronze_records(spark, data_dir)
    group_cols = ["storage_root", *LISTINGS.partition_by]

    def read_from_all_roots(table: Table) -> DataFrame:
        replicas = zip(ROOTS, lake.copies())
        dfs = (
            copy.read(table).withColumn("storage_root", F.lit(root))
            for root, copy in replicas
        )
        return reduce(DataFrame.unionByName, dfs)

    def count_silver_rows(name: str) -> DataFrame:
        return (
            read_from_all_roots(LISTINGS.silver)
            .groupBy(*group_cols)
            .agg(F.count("*").alias(name))
        )

    lake.replace(LISTINGS.silver, tables.silver_listings(spark, data_dir))
    gold.aggregate(lake, LISTINGS)
    counts_before = materialize(count_silver_rows("rows_before"))
    if day := latest_date(records):
        store_bronze(
            lake.primary, LISTINGS, records.filter(F.col("snapshot_date") == day), [day]
        )
        curate_day(lake.primary, LISTINGS, day)
        restart(lake, LISTINGS, day, _IMMEDIATE_RETRY)

    counts = read_from_all_roots(LISTINGS.gold).withColumnRenamed(
        "brewery_count", "gold_total"
    )
    count_cols = ["rows_before", "rows_after", "gold_total"]
    return (
        counts_before.unionByName(
            count_silver_rows("rows_after"), allowMissingColumns=True
        )
        .unionByName(counts, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols))
    )


REFRESH_RESTART_SQL = f"""
SELECT unnest(['disk', 'bucket']) AS storage_root, *
FROM (SELECT country, state, count(*) FILTER (NOT is_new) AS rows_before,
             count(*) FILTER (is_new) AS rows_after, count(*) FILTER (is_new) AS gold_total
      FROM (SELECT country, state, false AS is_new FROM {sql.STORED_SILVER}
            UNION ALL SELECT country, state, true FROM {sql.curated(sql.LATEST_RECORDS)})
      GROUP BY country, state)
"""


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gold counts for every archived date and return the history."""
    lake = Lake.scratch(spark)
    gold.backfill(lake, LISTINGS, tables.listing_snapshots(spark, data_dir))
    return lake.read_or_empty(LISTINGS.dated_gold)


GOLD_BACKFILL_SQL = f"""
SELECT snapshot_date, country, state, brewery_type, count(*) AS brewery_count
FROM {sql.CLEANED_ARCHIVE} GROUP BY ALL
"""


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed gold from silver, update it from the latest raw snapshot and return the changes."""
    lake = Lake.scratch(spark)
    records = tables.bronze_records(spark, data_dir)
    listings = tables.silver_listings(spark, data_dir).replace(
        "", None, ["country", "state"]
    )
    lake.replace(LISTINGS.gold, grouped_count(listings, LISTINGS))
    latest_records = records.filter(F.col("snapshot_date") == latest_date(records))
    return gold.update_counts(lake, LISTINGS, latest_records)


GOLD_INCREMENTAL_UPDATE_SQL = f"""
SELECT country, state, brewery_type,
       count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count,
       CASE WHEN old_count = 0 THEN 'insert' WHEN new_count = 0 THEN 'delete' ELSE 'update' END
           AS action
FROM (SELECT *, false AS is_new FROM {sql.STORED_SILVER}
      UNION ALL SELECT *, true FROM {sql.curated(sql.LATEST_RECORDS)})
GROUP BY country, state, brewery_type HAVING old_count <> new_count
"""


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct id counts per country from stored sketches."""
    lake = Lake.scratch(spark)
    sketches.store_sketches(lake, tables.listing_snapshots(spark, data_dir))
    return sketches.estimate_distinct(lake)
