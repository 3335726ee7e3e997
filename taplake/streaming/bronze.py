"""Streaming ingestion into the bronze layer.

State is kept in date-partitioned tables instead of Spark's state store. Late rows must not be
dropped, so state could never expire, whereas a table read is pruned to the dates in the batch.
This also allows duplicate rows to be combined map-side before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from taplake.feed import PAYLOAD, SNAPSHOT_DATE
from taplake.operators import paging
from taplake.operators.calendar import distinct_dates
from taplake.sources.lake import Lake, Table
from taplake.streaming.runner import StreamJob
from taplake.streaming.sinks import (
    BATCH,
    append_batch,
    batched_table,
    read_earlier_batches,
)
from taplake.workspace import materialize


def _attempt_table(path: str, *columns: StructField) -> Table:
    key_fields = [
        StructField("feed_id", LongType()),
        StructField("run_date", DateType()),
        StructField("attempt_no", IntegerType()),
    ]
    return batched_table(path, StructType([*key_fields, *columns]), "run_date")


RECEIVED_PAGES = _attempt_table(
    "landing/pages",
    StructField("page_no", IntegerType()),
    StructField("requested_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("outcome", StringType()),
    StructField("record_count", IntegerType()),
    StructField("body", StringType()),
)
ATTEMPT_RECORDS = _attempt_table(
    "bronze/attempt_records", StructField("record_pos", LongType()), PAYLOAD
)
COMMITTED_ATTEMPTS = _attempt_table(
    "bronze/attempts",
    StructField("page_count", IntegerType()),
    StructField("record_count", LongType()),
    StructField("completed_at", TimestampType()),
)
DISTINCT_RECORDS = batched_table(
    "bronze/distinct_records",
    StructType([SNAPSHOT_DATE, StructField("digest", BinaryType()), PAYLOAD]),
    "snapshot_date",
)


def commit_finished_attempts(lake: Lake, pages: DataFrame, batch_no: int) -> None:
    """Store a batch of API responses and commit the attempts that it completes.

    Each response body is classified once, on arrival. Completed attempts are detected from those
    outcomes alone, and bodies are re-read only from batches containing pages of those attempts.
    """
    run_dates = distinct_dates(pages, "run_date")
    attempt_keys = list(paging.ATTEMPT)
    append_batch(lake, RECEIVED_PAGES, paging.classify_pages(pages), batch_no)
    received = lake.read_days(RECEIVED_PAGES, run_dates)
    committed = read_earlier_batches(lake, COMMITTED_ATTEMPTS, run_dates, batch_no)
    pending = received.join(committed, attempt_keys, "anti")
    finished = materialize(paging.summarize_page_blocks(pending).filter("succeeded"))

    batch_numbers = (
        received.join(finished, attempt_keys, "semi")
        .agg(F.collect_set(BATCH))
        .first()[0]
    )
    records = paging.read_records(
        received.filter(F.col(BATCH).isin(batch_numbers)), finished
    )
    append_batch(lake, ATTEMPT_RECORDS, records, batch_no)
    summary = paging.summarize_attempts(finished).withColumnsRenamed(
        {
            "stop_page": "page_count",
            "records_read": "record_count",
            "last_request": "completed_at",
        }
    )
    append_batch(lake, COMMITTED_ATTEMPTS, summary, batch_no)


def assemble_attempts(lake: Lake, pages: DataFrame) -> StreamJob:
    """Commit each extraction attempt's records once all its pages have arrived, in any order."""
    writer = pages.writeStream.foreachBatch(
        lambda batch_df, batch_no: commit_finished_attempts(lake, batch_df, batch_no)
    )
    return StreamJob("assemble_attempts", lake, writer)


def append_deduplicated_records(lake: Lake, records: DataFrame, batch_no: int) -> None:
    """Append a batch's records, deduplicated per date within and across batches.

    Existing records are matched by SHA-256 digest to avoid re-reading their payloads.
    """
    dedup_keys = ["snapshot_date", "digest"]
    existing = read_earlier_batches(
        lake, DISTINCT_RECORDS, distinct_dates(records), batch_no
    )
    hashed = records.select("snapshot_date", "payload").withColumn(
        "digest", F.unhex(F.sha2("payload", 256))
    )
    new_records = hashed.dropDuplicates(dedup_keys).join(existing, dedup_keys, "anti")
    append_batch(lake, DISTINCT_RECORDS, new_records, batch_no)


def drop_repeats(lake: Lake, records: DataFrame) -> StreamJob:
    """Deduplicate payloads per snapshot date and append them to ``DISTINCT_RECORDS``."""
    writer = records.writeStream.foreachBatch(
        lambda batch_df, batch_no: append_deduplicated_records(lake, batch_df, batch_no)
    )
    return StreamJob("drop_repeats", lake, writer)
