"""Data quality queries for raw and archived snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.feed import LISTINGS
from taplake.queries import sql_parts as sql
from taplake.reports import archive_quality, raw_quality
from taplake.sources.tables import as_stored, bronze_records, listing_snapshots


def snapshot_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw snapshot for null ids, missing columns and rows dropped during cleaning."""
    return raw_quality.run_snapshot_checks(bronze_records(spark, data_dir), LISTINGS)


SNAPSHOT_QUALITY_CHECKS_SQL = f"""
WITH dates AS (
    SELECT snapshot_date, count(*) AS records, count(*) - count({sql.value_of("id")}) AS null_ids,
           len(list_intersect(flatten(list(DISTINCT keys)), {sql.COLUMN_NAMES})) AS found
    FROM {sql.parsed("bronze_records")} GROUP BY snapshot_date
)
SELECT *, observed = expected AS passed
FROM (SELECT snapshot_date, unnest(['null_ids', 'required_columns', 'row_count']) AS check_name,
             unnest([null_ids, found, records]) AS observed, unnest([0, 16, records]) AS expected
      FROM dates)
"""


def required_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per snapshot where each required column is present, missing or miscased."""
    return raw_quality.required_columns(bronze_records(spark, data_dir), LISTINGS)


REQUIRED_COLUMNS_REPORT_SQL = f"""
SELECT snapshot_date, field, count(*) FILTER (present) AS present_count,
       count(*) FILTER (NOT present) AS missing_count,
       count(*) FILTER (NOT present AND list_contains(lowered, field)) AS miscased_count,
       present_count > 0 AS passed
FROM (SELECT *, list_contains(keys, field) AS present
      FROM (SELECT snapshot_date, keys, unnest({sql.COLUMN_NAMES}) AS field,
                   [lower(key) FOR key IN keys IF strlen(key) = length(key)] AS lowered
            FROM {sql.parsed("bronze_records")}))
GROUP BY snapshot_date, field
"""


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw snapshot's top-level schema from all of its records."""
    return raw_quality.infer_schema(bronze_records(spark, data_dir))


JSON_SCHEMA_INFERENCE_SQL = f"SELECT * FROM {sql.INFERRED_TYPES}"


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and value types added or removed between snapshots."""
    return raw_quality.detect_schema_drift(bronze_records(spark, data_dir), LISTINGS)


SCHEMA_DRIFT_SQL = f"""
WITH seen AS (
    SELECT snapshot_date, previous_date, next_date, field,
           CASE WHEN type LIKE '%INT' OR type = 'DOUBLE' THEN 'number'
                WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_kind,
           count(*) AS record_count
    FROM {sql.FIELD_TYPES} JOIN {sql.calendar("bronze_records")} USING (snapshot_date)
    WHERE type <> 'NULL' GROUP BY ALL
)
SELECT *, list_contains({sql.COLUMN_NAMES}, field) AS in_schema FROM (
    SELECT snapshot_date, field, json_kind, 'appeared' AS change, record_count
    FROM seen a ANTI JOIN seen b
      ON (a.field, a.json_kind, a.previous_date) = (b.field, b.json_kind, b.snapshot_date)
    WHERE previous_date IS NOT NULL
    UNION ALL
    SELECT next_date, field, json_kind, 'vanished', record_count
    FROM seen a ANTI JOIN seen b
      ON (a.field, a.json_kind, a.next_date) = (b.field, b.json_kind, b.snapshot_date)
    WHERE next_date IS NOT NULL)
"""


def raw_grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ids and rows per date, location and type, without cleaning or filling nulls."""
    return archive_quality.count_raw_groups(
        listing_snapshots(spark, data_dir), LISTINGS
    )


RAW_GROUPED_COUNT_SQL = """
SELECT snapshot_date, country, state, brewery_type, count(id) AS brewery_count,
       count(*) AS row_count
FROM listing_snapshots GROUP BY ALL
"""


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose id, country or state is missing before or after cleaning."""
    return archive_quality.null_keys(listing_snapshots(spark, data_dir), LISTINGS)


NULL_KEY_ROWS_SQL = f"""
SELECT row_no, key_column, snapshot_date,
       CASE WHEN raw_value IS NULL THEN 'null' WHEN raw_value = '' THEN 'empty' ELSE 'erased' END
           AS reason, raw_value
FROM (SELECT row_no, snapshot_date, unnest(['id', 'country', 'state']) AS key_column,
             unnest([id, country, state]) AS raw_value,
             unnest([nullif(id, ''), {sql.clean_country()}, {sql.clean_state()}]) AS cleaned
      FROM listing_snapshots)
WHERE cleaned IS NULL
"""


def coordinate_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the coordinates that are cast to null or to an out-of-range value."""
    return archive_quality.count_cast_losses(listing_snapshots(spark, data_dir))


COORDINATE_CAST_LOSSES_SQL = f"""
SELECT snapshot_date, country, field,
       count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS absent_count,
       count(*) FILTER (trim(text, ' ') <> '' AND degrees IS NULL) AS lost_count,
       count(*) FILTER (abs(degrees) > bound) AS out_of_range_count,
       count(*) FILTER (abs(degrees) <= bound) AS usable_count
FROM (SELECT *, {sql.number("text")} AS degrees
      FROM (SELECT snapshot_date, country, unnest(['longitude', 'latitude']) AS field,
                   unnest([longitude, latitude]) AS text, unnest([180, 90]) AS bound
            FROM {sql.CLEANED_ARCHIVE}))
GROUP BY ALL
"""


def state_cleaning_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw state spellings that share a partition or become null after cleaning."""
    return archive_quality.find_state_collisions(listing_snapshots(spark, data_dir))


STATE_CLEANING_COLLISIONS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY country, state) AS spelling_count
FROM (SELECT {sql.clean_country()} AS country, state AS raw_state, {sql.clean_state()} AS state,
             count(*) AS row_count
      FROM listing_snapshots WHERE listing_snapshots.state <> '' GROUP BY 1, 2, 3)
QUALIFY state IS NULL OR spelling_count > 1
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column per snapshot."""
    return archive_quality.profile_columns(
        listing_snapshots(spark, data_dir), by=["snapshot_date"]
    )


COLUMN_PROFILE_SQL = f"""
SELECT snapshot_date, field,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
       coalesce(sum(n) FILTER (value <> ''), 0)::BIGINT AS filled_count,
       count(*) FILTER (value <> '') AS distinct_count,
       coalesce(max(length(value)), 0)::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM (SELECT snapshot_date, field, value, count(*) AS n
      FROM listing_snapshots
      UNPIVOT INCLUDE NULLS (value FOR field IN (id, {", ".join(sql.ARCHIVE_CONTENT)}))
      GROUP BY ALL)
GROUP BY ALL
"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a country's row count drops or spikes relative to its rolling median."""
    return archive_quality.volume_anomalies(listing_snapshots(spark, data_dir))


VOLUME_ANOMALIES_SQL = f"""
WITH counts AS (
    SELECT snapshot_date, country, sum(n)::BIGINT AS row_count
    FROM (SELECT snapshot_date, country, 1 AS n FROM {sql.CLEANED_ARCHIVE}
          UNION ALL
          SELECT unnest((SELECT list(DISTINCT snapshot_date) FROM listing_snapshots)), country, 0
          FROM (SELECT DISTINCT country FROM {sql.CLEANED_ARCHIVE}))
    GROUP BY ALL
)
SELECT *, median(row_count) OVER recent AS baseline,
       CASE WHEN count(*) OVER recent < 3 THEN 'unknown' WHEN row_count < baseline / 2 THEN 'drop'
            WHEN row_count > 1.5 * baseline THEN 'spike' ELSE 'normal' END AS verdict
FROM counts
WINDOW recent AS (
    PARTITION BY country ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's on-time and late-arriving rows by days of delay."""
    return archive_quality.late_arrivals(listing_snapshots(spark, data_dir))


LATE_ARRIVALS_SQL = """
WITH delays AS (
    SELECT snapshot_date, id,
           greatest(make_timestamp(epoch_us(landed_at))::DATE - snapshot_date, 0)::INTEGER
               AS days_late
    FROM listing_snapshots
)
SELECT snapshot_date, days_late, count(*) AS row_count,
       count(DISTINCT id) FILTER (id <> '' AND days_late = earliest) AS new_ids,
       sum(count(*)) OVER (PARTITION BY snapshot_date ORDER BY days_late)
           / sum(count(*)) OVER (PARTITION BY snapshot_date) AS cumulative_share
FROM (SELECT *, min(days_late) OVER (PARTITION BY snapshot_date, id) AS earliest FROM delays)
GROUP BY snapshot_date, days_late
"""


def typed_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored archive and silver columns against the declared schema."""
    archive_checks, silver_checks = (
        archive_quality.validate_schema(
            as_stored(spark, data_dir, name), LISTINGS.schema
        ).select(F.lit(name).alias("table_name"), "*")
        for name in ("listing_snapshots", "silver_listings")
    )
    return archive_checks.union(silver_checks)


TYPED_COLUMNS_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, field,
           CASE WHEN stored IS NULL THEN 'missing' WHEN declared IS NULL THEN 'extra'
                WHEN stored <> declared THEN 'other_type' ELSE 'ok' END AS status,
           null_count,
           stored IS NOT NULL AND (null_count = 0 OR field NOT IN ('id', 'country', 'state'))
               AS passed
    FROM (SELECT column_name AS field, column_type AS stored FROM (DESCRIBE {table}))
    JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME field VALUE null_count) USING (field)
    FULL JOIN (SELECT field, if(field LIKE '%itude', 'DOUBLE', 'VARCHAR') AS declared
               FROM unnest({sql.COLUMN_NAMES}) AS names(field)) USING (field)
    """ for table in ("listing_snapshots", "silver_listings"))
