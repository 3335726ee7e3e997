"""Queries that load, read and repair the bronze layer."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.feed import LISTINGS
from taplake.functions.json_text import extract_object_field
from taplake.operators.calendar import distinct_dates
from taplake.operators.skew import ensure_parallelism
from taplake.plans import ingest, mirror, plain_records, retention
from taplake.queries import sql_parts as sql
from taplake.sources import documents, tables
from taplake.sources.lake import Lake
from taplake.workspace import new_scratch_path

ROOTS = ("disk", "bucket")
_SCANNED_FIELDS = ("id", "name", "postal_code", "country", "state")


def store_snapshot_files(files: DataFrame) -> str:
    """Write ``bronze_files`` rows as files in date directories and return the root path."""
    root = new_scratch_path(files.sparkSession, "snapshots")
    path = F.concat_ws("/", "snapshot_date", documents.escape_path(F.col("file_path")))
    documents.write_files(
        ensure_parallelism(files).select(
            path.alias("file_path"), F.col("file_text").alias("text")
        ),
        root,
    )
    return root


def _read_stored_texts(
    spark: SparkSession, data_dir: str, root_name: str, whole_files: bool
) -> DataFrame:
    files = tables.bronze_files(spark, data_dir).filter(
        F.col("storage_root") == root_name
    )
    contents = documents.read_snapshots(
        spark, store_snapshot_files(files), whole_files=whole_files
    )
    return contents.withColumn("file_path", F.url_decode("file_path"))


def _bronze_with_ids(lake: Lake) -> DataFrame:
    return lake.read(LISTINGS.bronze).withColumn(
        "id", extract_object_field(F.col("payload"), "id")
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed's last successful extraction per date into two roots; return the records."""
    lake = Lake.scratch(spark, *ROOTS)
    ingest.ingest_pages(lake, LISTINGS, tables.api_pages(spark, data_dir))
    run_date = F.col("snapshot_date").alias("run_date")
    return _bronze_with_ids(lake).select(
        run_date, "feed_id", "record_pos", "attempt_no", "id", "payload"
    )


BRONZE_INGEST_SQL = f"""{sql.WITH_ATTEMPTS}
SELECT run_date, feed_id,
       row_number() OVER (PARTITION BY run_date, feed_id ORDER BY page_no, place) AS record_pos,
       attempt_no, {sql.value_of("id")} AS id, payload
FROM {sql.parsed("stored_records")}
"""


def json_line_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the disk root's files line by line, exploding arrays and flagging corrupt lines."""
    lines = _read_stored_texts(spark, data_dir, "disk", whole_files=False)
    return documents.scan_records(lines, _SCANNED_FIELDS)


_SCANNED_VALUES = ", ".join(
    f"{sql.value_of(name)} AS {name}" for name in _SCANNED_FIELDS
)
JSON_LINE_SCAN_SQL = f"""
WITH lines AS (
    SELECT file_path, snapshot_date, unnest(regexp_split_to_array(file_text, '[\\r\\n]')) AS text
    FROM bronze_files WHERE storage_root = 'disk'
)
SELECT file_path, snapshot_date, {_SCANNED_VALUES}, doc IS NULL AS is_corrupt
FROM {sql.parsed(sql.document_payloads("lines"))}
"""


def json_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each of the bucket's files as one JSON document, flagging corrupt files."""
    files = _read_stored_texts(spark, data_dir, "bucket", whole_files=True)
    return documents.scan_records(files, _SCANNED_FIELDS)


JSON_DOCUMENT_SCAN_SQL = f"""
WITH files AS (
    SELECT file_path, snapshot_date, file_text AS text
    FROM bronze_files WHERE storage_root = 'bucket'
)
SELECT file_path, snapshot_date, {_SCANNED_VALUES}, doc IS NULL AS is_corrupt
FROM {sql.parsed(sql.document_payloads("files"))}
"""


def bronze_to_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the bucket's whole-document snapshots to JSON Lines and return the records."""
    lake = Lake.scratch(spark)
    files = tables.bronze_files(spark, data_dir).filter(
        F.col("storage_root") == "bucket"
    )
    ingest.convert_documents(
        lake, LISTINGS, files.withColumnRenamed("file_text", "text")
    )
    records = _bronze_with_ids(lake)
    return records.select("file_path", "record_pos", "snapshot_date", "id", "payload")


BRONZE_TO_JSON_LINES_SQL = f"""
WITH files AS (
    SELECT *, CASE {sql.json_type("file_text")}
        WHEN 'OBJECT' THEN [json(file_text)]
        WHEN 'ARRAY' THEN json_extract(file_text, '$[*]') END AS elements
    FROM bronze_files WHERE storage_root = 'bucket'
), records AS (
    SELECT file_path, snapshot_date, unnest(range(len(elements))) + 1 AS record_pos,
           unnest(elements)::VARCHAR AS payload
    FROM files
)
SELECT file_path, record_pos, snapshot_date, {sql.value_of("id")} AS id, payload
FROM {sql.parsed("records")}
"""


def mirror_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both roots' files, repair them, and return each file's status and repair result."""
    files = tables.bronze_files(spark, data_dir).filter(
        F.col("storage_root").isin(*ROOTS)
    )
    files = files.withColumn("file_path", documents.escape_path(F.col("file_path")))
    base_dir = new_scratch_path(spark, "mirrors")
    path = F.concat_ws("/", "storage_root", "file_path").alias("file_path")
    documents.write_files(
        ensure_parallelism(files).select(path, F.col("file_text").alias("text")),
        base_dir,
    )

    roots = {name: f"{base_dir}/{name}" for name in ROOTS}
    report = mirror.repair(spark, roots, write_log=files)
    return report.withColumn("file_path", F.url_decode("file_path"))


MIRROR_REPAIR_SQL = f"""
SELECT file_path,
       CASE WHEN count(DISTINCT storage_root) = 1 THEN min(storage_root) || '_only'
            WHEN count(DISTINCT file_text) = 1 THEN 'same' ELSE 'differs' END AS status,
       first(storage_root ORDER BY written_at DESC, storage_root) FILTER (sound) AS source_root,
       sha256(first(file_text ORDER BY written_at DESC, storage_root) FILTER (sound)) AS text_sha256
FROM (SELECT *, {sql.json_type("file_text")} IN ('ARRAY', 'OBJECT') AS sound
      FROM bronze_files WHERE storage_root IN ('disk', 'bucket'))
GROUP BY file_path
"""


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and delete all but the latest bronze snapshot; return payload statistics per tier."""
    lake = Lake.scratch(spark, *ROOTS)
    records = tables.bronze_records(spark, data_dir)
    days = distinct_dates(records)
    ingest.store_bronze(lake, LISTINGS, records, days)
    expired = retention.archive_expired(
        lake, LISTINGS, cutoff=max(days, default=date.min)
    )
    lake.replace_days(LISTINGS.bronze, lake.no_rows(LISTINGS.bronze), expired)
    return retention.summarize_storage_tiers(lake, LISTINGS)


BRONZE_RETENTION_SQL = """
SELECT CASE WHEN snapshot_date < (SELECT max(snapshot_date) FROM bronze_records)
            THEN 'archive' ELSE 'live' END AS tier,
       payload, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(DISTINCT snapshot_date) AS date_count, count(*) AS row_count
FROM bronze_records GROUP BY tier, payload
"""


def json_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each snapshot as JSON Lines, infer its schema, and return its values in long format."""
    lake = Lake.scratch(spark)
    table = plain_records.plain_records_table(LISTINGS)
    days = plain_records.store_plain_records(
        lake, LISTINGS, tables.bronze_records(spark, data_dir)
    )

    def unpivot_snapshot(day: date) -> DataFrame:
        records = lake.read_days(table, [day]).withColumn(
            "id", extract_object_field(F.col("payload"), "id")
        )
        typed = plain_records.with_inferred_columns(
            records, keep=["snapshot_date", "id"]
        )
        return plain_records.unpivot_inferred_columns(typed)

    return reduce(DataFrame.union, map(unpivot_snapshot, days or [date.min]))


JSON_INFERRED_SCAN_SQL = f"""
SELECT snapshot_date, id, field, inferred_type,
       CASE WHEN inferred_type = 'long' THEN text::BIGINT END AS long_value,
       CASE WHEN inferred_type = 'double' THEN text::DOUBLE END AS double_value,
       CASE WHEN inferred_type = 'boolean' THEN text::BOOLEAN END AS boolean_value,
       CASE WHEN inferred_type = 'string' THEN text END AS string_value,
       CASE WHEN inferred_type IN ('array', 'struct') THEN text END AS nested_json
FROM {sql.FIELD_TYPES} JOIN {sql.INFERRED_TYPES} USING (snapshot_date, field)
WHERE type <> 'NULL'
"""
