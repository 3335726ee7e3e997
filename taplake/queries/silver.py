"""Queries that build and maintain the typed, cleaned silver layer."""

import math
from dataclasses import replace
from functools import reduce
from itertools import batched, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taplake.feed import LISTINGS, SNAPSHOT_DATE
from taplake.functions.text import is_non_empty
from taplake.operators.calendar import distinct_dates, latest_date
from taplake.operators.comparison import compare_partitions
from taplake.operators.conform import conform, curate, curate_payloads
from taplake.operators.skew import ensure_parallelism
from taplake.plans import compaction, history, quarantine, silver, upsert
from taplake.plans.ingest import store_bronze
from taplake.queries import sql_parts as sql
from taplake.queries.bronze import ROOTS, store_snapshot_files
from taplake.session import temporary_settings
from taplake.sources import tables
from taplake.sources.lake import Lake, Table

_APPEND_TASK_ROWS = 1_000_000
_DATES_PER_APPEND = 16
_PUBLISH_RESULT_SCHEMA = pa.schema(
    {
        "snapshot_date": pa.date32(),
        "row_count": pa.int64(),
        "malformed_count": pa.int64(),
        "published": pa.bool_(),
        "serving_date": pa.date32(),
        "silver_rows": pa.int64(),
    }
)


def silver_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest snapshot to bronze, curate it under two storage roots and return silver."""
    lake = Lake.scratch(spark, *ROOTS)
    records = tables.bronze_records(spark, data_dir)
    if date := latest_date(records):
        store_bronze(
            lake.primary,
            LISTINGS,
            records.filter(F.col("snapshot_date") == date),
            [date],
        )
        silver.curate_day(lake, LISTINGS, date)
    return lake.read_or_empty(LISTINGS.silver)


SILVER_CURATE_SQL = f"SELECT * FROM {sql.curated(sql.LATEST_RECORDS)}"


def silver_curate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the bucket's latest whole-document files under two storage roots and return silver."""
    lake = Lake.scratch(spark, *ROOTS)
    files = tables.bronze_files(spark, data_dir).filter(
        F.col("storage_root") == "bucket"
    )
    if date := latest_date(files):
        root = store_snapshot_files(files.filter(F.col("snapshot_date") == date))
        silver.curate_documents(lake, LISTINGS, root, date)
    return lake.read_or_empty(LISTINGS.silver)


SILVER_CURATE_DOCUMENTS_SQL = f"""
WITH files AS (
    SELECT file_path, file_text AS text FROM bronze_files WHERE storage_root = 'bucket'
    QUALIFY snapshot_date = max(snapshot_date) OVER ()
)
SELECT * FROM {sql.curated(sql.document_payloads("files"))}
"""


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform archived rows to the silver schema without cleaning their values."""
    return conform(
        tables.listing_snapshots(spark, data_dir), LISTINGS.schema, keep=["row_no"]
    )


SCHEMA_CONFORM_SQL = f"""
SELECT row_no, {sql.COLUMNS}
FROM (SELECT row_no, '' AS address_3,
             {sql.number("longitude")} AS longitude, {sql.number("latitude")} AS latitude,
             coalesce(COLUMNS(* EXCLUDE (row_no, snapshot_date, landed_at, longitude, latitude,
                                         tags, origin)), '')
      FROM listing_snapshots)
"""


def location_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived row's raw country and state with their cleaned partition values."""
    snapshots = tables.listing_snapshots(spark, data_dir).withColumns(
        {f"raw_{name}": F.col(name) for name in LISTINGS.partition_by}
    )
    raw_cols = ["row_no", "raw_country", "raw_state"]
    return curate(snapshots, LISTINGS, keep=raw_cols).select(
        *raw_cols, *LISTINGS.partition_by
    )


LOCATION_CLEANING_SQL = f"""
SELECT row_no, country AS raw_country, state AS raw_state,
       {sql.clean_country()} AS country, {sql.clean_state()} AS state
FROM listing_snapshots
"""


def silver_partition_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table, then scan only its largest country/state partition."""
    lake = Lake.scratch(spark)
    listings = tables.silver_listings(spark, data_dir)
    lake.replace(LISTINGS.silver, listings)
    largest_partition = (
        listings.filter(is_non_empty(F.col("country")) & is_non_empty(F.col("state")))
        .groupBy("country", "state")
        .count()
        .orderBy(F.desc("count"), "country", "state")
        .first()
    )
    if largest_partition is None:
        return lake.no_rows(LISTINGS.silver)
    return lake.read_partition(
        LISTINGS.silver, largest_partition.country, largest_partition.state
    )


SILVER_PARTITION_SCAN_SQL = """
SELECT * FROM silver_listings SEMI JOIN (
    SELECT country, state FROM silver_listings WHERE country <> '' AND state <> ''
    GROUP BY ALL ORDER BY count(*) DESC, country, state LIMIT 1
) USING (country, state)
"""


def silver_replace_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which partitions the latest raw snapshot would add, remove or change in silver."""
    records = tables.bronze_records(spark, data_dir)
    latest = ensure_parallelism(
        records.filter(F.col("snapshot_date") == latest_date(records))
    )
    existing = tables.silver_listings(spark, data_dir).replace(
        "", None, ["country", "state"]
    )
    return compare_partitions(
        existing, curate_payloads(latest, LISTINGS), LISTINGS.partition_by
    )


SILVER_REPLACE_PREVIEW_SQL = f"""
SELECT country, state, sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after,
       CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed'
            WHEN bool_or(before <> after) THEN 'changed' ELSE 'none' END AS change
FROM (SELECT {sql.COLUMNS}, count(*) FILTER (NOT is_new) AS before,
             count(*) FILTER (is_new) AS after
      FROM (SELECT *, false AS is_new FROM {sql.STORED_SILVER}
            UNION ALL SELECT *, true FROM {sql.curated(sql.LATEST_RECORDS)})
      GROUP BY ALL)
GROUP BY country, state
"""


def silver_strict_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish snapshots to silver in date order, rejecting any that contain malformed JSON."""
    lake = Lake.scratch(spark)
    records = tables.bronze_records(spark, data_dir)
    result_rows = []
    for date in distinct_dates(records):
        snapshot = records.filter(F.col("snapshot_date") == date)
        result = silver.publish_if_valid(lake, LISTINGS, snapshot, date)
        serving = (
            silver.serving_date(lake, LISTINGS),
            lake.read_or_empty(LISTINGS.silver).count(),
        )
        values = (
            date,
            result.row_count,
            result.malformed_count,
            result.published,
            *serving,
        )
        result_rows.append(dict(zip(_PUBLISH_RESULT_SCHEMA.names, values)))
    return spark.createDataFrame(
        pa.Table.from_pylist(result_rows, _PUBLISH_RESULT_SCHEMA)
    )


SILVER_STRICT_PUBLISH_SQL = f"""
SELECT *, max(snapshot_date) FILTER (published) OVER so_far AS serving_date,
       coalesce(arg_max(row_count, snapshot_date) FILTER (published) OVER so_far, 0) AS silver_rows
FROM (SELECT snapshot_date, count(*) AS row_count, count(*) - count(doc) AS malformed_count,
             count(*) = count(doc) AS published
      FROM {sql.parsed("bronze_records")} GROUP BY snapshot_date)
WINDOW so_far AS (ORDER BY snapshot_date)
"""


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw records and return them with their rejection reasons."""
    lake = Lake.scratch(spark)
    quarantine.split_records(lake, tables.bronze_records(spark, data_dir))
    return lake.read(quarantine.REJECTED)


RECORD_QUARANTINE_SQL = f"""
SELECT record_no, snapshot_date, CASE
    WHEN doc IS NULL THEN 'malformed'
    WHEN coalesce({sql.value_of("id")}, '') = '' THEN 'no_id'
    WHEN {sql.clean_country(sql.value_of("country"))} IS NULL THEN 'no_country'
    WHEN coalesce({sql.value_of("state")}, '') = '' THEN 'no_state' END AS reason, payload
FROM {sql.parsed("bronze_records")} WHERE reason IS NOT NULL
"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, upsert the latest raw record for each id and return the merged table."""
    lake = Lake.scratch(spark)
    lake.replace(LISTINGS.silver, tables.silver_listings(spark, data_dir))
    upsert.upsert(lake, LISTINGS, tables.bronze_records(spark, data_dir))
    return lake.read(upsert.merged_silver_table(LISTINGS))


SILVER_UPSERT_SQL = f"""
WITH newest AS (
    SELECT {sql.COLUMNS}, snapshot_date AS source_date
    FROM {sql.curated("bronze_records", "snapshot_date", "record_no")} WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, record_no DESC) = 1
)
SELECT * FROM newest
UNION ALL SELECT *, NULL FROM {sql.STORED_SILVER} ANTI JOIN newest USING (id)
"""


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 listing history from earlier snapshots, then merge in the latest."""
    lake = Lake.scratch(spark)
    snapshots = tables.listing_snapshots(spark, data_dir)
    if date := latest_date(snapshots):
        history.rebuild(lake, snapshots.filter(F.col("snapshot_date") < date))
        history.merge_day(lake, snapshots, date)
    return lake.read_or_empty(history.HISTORY)


_TRACKED_COLUMNS = ", ".join(history.TRACKED_COLUMNS)
LISTING_HISTORY_SQL = f"""
WITH runs AS (
    SELECT *, date_no - row_number() OVER (PARTITION BY id, {_TRACKED_COLUMNS} ORDER BY date_no) AS run
    FROM {sql.DEDUPLICATED_SNAPSHOTS} JOIN {sql.calendar("listing_snapshots")} USING (snapshot_date)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(date_no)))::INTEGER AS version_no,
       {_TRACKED_COLUMNS}, min(snapshot_date) AS valid_from, arg_max_null(next_date, date_no) AS valid_to
FROM runs GROUP BY id, {_TRACKED_COLUMNS}, run
"""


def _append_by_date(lake: Lake, table: Table, df: DataFrame) -> None:
    """Write ``df`` with the file layout that daily appends would produce, without shuffling it.

    Each date gets its own scan and tasks. When there are too many dates to run a full scan for
    each, the input is first staged in a table partitioned by date.
    """
    date_counts = df.groupBy(F.col("snapshot_date").cast("string")).count().collect()
    if not date_counts:
        lake.append(table, df)
    if len(date_counts) > _DATES_PER_APPEND:
        staging = replace(
            table, path=f"{table.path}_by_date", partition_by=("snapshot_date",)
        )
        lake.append(staging, df)
        df = lake.read(staging)

    def select_snapshot(date: str | None, row_count: int) -> DataFrame:
        snapshot = df.filter(
            F.col("snapshot_date").eqNullSafe(F.lit(date).cast("date"))
        )
        return snapshot.coalesce(math.ceil(row_count / _APPEND_TASK_ROWS))

    # Spark would otherwise union single-partition snapshots into one task and write one file.
    with temporary_settings(lake.spark, {"spark.sql.unionOutputPartitioning": "false"}):
        for snapshots in batched(
            starmap(select_snapshot, date_counts), _DATES_PER_APPEND
        ):
            lake.append(table, reduce(DataFrame.union, snapshots))


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive partitioned by location with separate files per day, then compact it.

    Returns each partition's row and file counts after compaction.
    """
    lake = Lake.scratch(spark)
    snapshots = tables.listing_snapshots(spark, data_dir)
    schema = StructType([SNAPSHOT_DATE, *LISTINGS.schema])
    table = Table(
        "silver/listing_archive", schema, LISTINGS.partition_by, compression="zstd"
    )
    _append_by_date(lake, table, curate(snapshots, LISTINGS, keep=["snapshot_date"]))
    compaction.compact(lake, table)
    return compaction.file_layout(lake, table)


SILVER_COMPACTION_SQL = f"""
SELECT country, state, count(*) AS row_count,
       ceil(row_count / {compaction.MAX_FILE_ROWS})::BIGINT AS file_count,
       ceil(row_count / file_count)::BIGINT AS largest_file_rows
FROM {sql.CLEANED_ARCHIVE} GROUP BY country, state
"""
