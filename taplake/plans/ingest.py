"""Bronze ingestion jobs: write raw records unchanged, partitioned by date."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taplake.errors import ExtractionFailedError
from taplake.feed import Feed
from taplake.functions.json_text import parse_document_elements, is_document
from taplake.operators import paging
from taplake.operators.calendar import distinct_dates
from taplake.sources.documents import read_snapshots, list_skipped_files
from taplake.sources.lake import Lake, Table
from taplake.workspace import materialize

log = logging.getLogger(__name__)


def store_bronze(lake: Lake, feed: Feed, records: DataFrame, days: list[date]) -> None:
    """Overwrite the bronze partitions for ``days`` with ``records``.

    ``snapshot_date`` and ``payload`` are required; missing lineage columns are filled with nulls.
    """
    missing_columns = {
        column.name: F.lit(None).cast(column.dataType)
        for column in feed.bronze.schema
        if column.name not in records.columns
    }
    lake.replace_days(feed.bronze, records.withColumns(missing_columns), days)


def _store_attempts(
    lake: Lake, feed: Feed, pages: DataFrame, blocks: DataFrame, days: list[date]
) -> None:
    records = paging.read_records(pages, paging.filter_last_successful_attempts(blocks))
    store_bronze(
        lake, feed, records.withColumnRenamed("run_date", "snapshot_date"), days
    )


def _count_feeds_per_date(blocks: DataFrame) -> DataFrame:
    feed_statuses = blocks.groupBy(*paging.FEED_DAY).agg(
        F.max("succeeded").alias("succeeded")
    )
    return feed_statuses.groupBy("run_date").agg(
        F.count("*").alias("asked"), F.count_if(~F.col("succeeded")).alias("failed")
    )


def summarize_log(pages: DataFrame) -> DataFrame:
    """Materialize ``summarize_page_blocks`` for the log so responses are classified only once."""
    return materialize(paging.summarize_page_blocks(paging.classify_pages(pages)))


def ingest_pages(lake: Lake, feed: Feed, pages: DataFrame) -> list[date]:
    """Ingest the last successful attempt per feed and date, and return the dates written.

    Feeds with no successful attempt are skipped with a warning. If every feed failed on a date,
    its existing snapshot is left unchanged.
    """
    blocks = summarize_log(pages)
    feed_counts = sorted(_count_feeds_per_date(blocks).collect())
    for day, requested, failed in feed_counts:
        if failed:
            log.warning(
                "%d of %d feeds failed on %s and are not stored", failed, requested, day
            )
    days = [day for day, requested, failed in feed_counts if failed < requested]
    _store_attempts(lake, feed, pages, blocks, days)
    return days


def last_complete_date(summary: DataFrame) -> date | None:
    """Return the latest date in a ``summarize_log`` result when all requested feeds succeeded."""
    return (
        _count_feeds_per_date(summary)
        .filter(F.col("failed") == 0)
        .agg(F.max("run_date"))
        .first()[0]
    )


def ingest_day(
    lake: Lake,
    feed: Feed,
    pages: DataFrame,
    day: date,
    summary: DataFrame | None = None,
) -> None:
    """Ingest one date's snapshot, or raise without writing if any of its feeds failed.

    Pass a precomputed ``summarize_log(pages)`` as ``summary`` to avoid an extra scan.
    """
    date_filter = F.col("run_date") == day
    pages = pages.filter(date_filter)
    blocks = summarize_log(pages) if summary is None else summary.filter(date_filter)
    counts = _count_feeds_per_date(blocks).first()
    if counts is None:
        raise ExtractionFailedError(f"no feed was asked on {day}")
    if counts["failed"]:
        raise ExtractionFailedError(
            f"{counts['failed']} of {counts['asked']} feeds failed on {day}"
        )
    _store_attempts(lake, feed, pages, blocks, [day])


def unconverted_files_table(feed: Feed) -> Table:
    """Return the quarantine table for files that were skipped or are not JSON documents."""
    schema = StructType([feed.bronze.schema[c] for c in ("snapshot_date", "file_path")])
    return Table(f"quarantine/{feed.name}_files", schema, ("snapshot_date",))


def convert_documents(
    lake: Lake, feed: Feed, files: DataFrame, skipped_files: DataFrame | None = None
) -> None:
    """Convert whole-document snapshots to the splittable bronze format.

    ``files`` must have ``file_path``, ``snapshot_date`` and ``text`` columns. Its dates are
    overwritten in bronze and in ``unconverted_files_table``, which also lists ``skipped_files``.
    """
    days, text = distinct_dates(files), F.col("text")
    elements = F.posexplode(parse_document_elements(text)).alias("index", "payload")
    records = files.select("snapshot_date", "file_path", elements)
    record_pos = F.col("index").cast("long") + 1
    store_bronze(lake, feed, records.withColumn("record_pos", record_pos), days)

    report = files.filter(~is_document(text)).select("snapshot_date", "file_path")
    if skipped_files is not None:
        report = report.unionByName(skipped_files)
        days = {*days, *distinct_dates(skipped_files), None}
    lake.replace_days(unconverted_files_table(feed), report, days)
    log.info(
        "files that could not be converted are listed in %s",
        unconverted_files_table(feed).path,
    )


def convert_folder(lake: Lake, feed: Feed, root: str) -> None:
    """Convert the date directories under ``root``; every file is either ingested or reported."""
    skipped_files = materialize(list_skipped_files(lake.spark, root))
    convert_documents(
        lake, feed, read_snapshots(lake.spark, root, whole_files=True), skipped_files
    )
