"""Windowed monitors for API health and the data quality of incoming records.

No watermark is set, so late rows still update their windows. Spark's state store holds nothing
per row or request, only a few aggregates for each sliding window (at most 96 per day).
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from taplake.feed import Feed
from taplake.functions.json_text import has_value, parse_object_as_map
from taplake.operators.calendar import distinct_dates
from taplake.operators.paging import PAGE
from taplake.sources.lake import Lake, Table
from taplake.streaming.runner import StreamJob
from taplake.streaming.sinks import (
    append_batch,
    batched_table,
    append_partial_result,
    merge_on_read_table,
    read_earlier_batches,
)
from taplake.workspace import materialize

_HEALTH_SUMS = (
    "request_count",
    "error_count",
    "throttled_count",
    "timed_count",
    "elapsed_ms",
)
_HEALTH_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        *(StructField(name, LongType()) for name in _HEALTH_SUMS),
        StructField("max_elapsed_ms", IntegerType()),
    ]
)
COUNTED_REQUESTS = batched_table(
    "monitoring/counted_requests",
    StructType()
    .add("feed_id", LongType())
    .add("run_date", DateType())
    .add("attempt_no", IntegerType())
    .add("page_no", IntegerType()),
    "run_date",
)
RECORD_QUALITY = Table(
    "monitoring/record_quality",
    StructType()
    .add("window_start", TimestampType())
    .add("row_count", LongType())
    .add("malformed_count", LongType())
    .add("null_id_count", LongType())
    .add("incomplete_count", LongType())
    .add("passed", BooleanType()),
)


def _aggregate_by_window(sums: DataFrame) -> DataFrame:
    return sums.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in _HEALTH_SUMS),
        F.max("max_elapsed_ms").alias("max_elapsed_ms"),
    )


def _compute_health_metrics(sums: DataFrame) -> DataFrame:
    return _aggregate_by_window(sums).select(
        "window_start",
        "request_count",
        "error_count",
        "throttled_count",
        (F.col("error_count") / F.col("request_count")).alias("error_share"),
        F.try_divide("elapsed_ms", "timed_count").alias("mean_elapsed_ms"),
        "max_elapsed_ms",
    )


FETCH_HEALTH = merge_on_read_table(
    "monitoring/fetch_health", _HEALTH_SCHEMA, _compute_health_metrics
)


def count_requests(lake: Lake, pages: DataFrame, batch_no: int) -> None:
    """Add a batch's request metrics to ``FETCH_HEALTH``, skipping requests already counted."""
    run_dates = distinct_dates(pages, "run_date")
    status = F.col("http_status")
    counted = read_earlier_batches(lake, COUNTED_REQUESTS, run_dates, batch_no)
    requests = pages.select(*PAGE, "requested_at", status, "elapsed_ms").dropDuplicates(
        PAGE
    )
    new_requests = materialize(requests.join(counted, list(PAGE), "anti"))
    request_metrics = new_requests.select(
        F.window("requested_at", "10 minutes")["start"].alias("window_start"),
        F.lit(1).alias("request_count"),
        (status.isNull() | (status >= 400)).cast("int").alias("error_count"),
        status.eqNullSafe(429).cast("int").alias("throttled_count"),
        F.col("elapsed_ms").isNotNull().cast("int").alias("timed_count"),
        "elapsed_ms",
        F.col("elapsed_ms").alias("max_elapsed_ms"),
    )
    append_batch(lake, COUNTED_REQUESTS, new_requests, batch_no)
    append_partial_result(
        lake, FETCH_HEALTH, request_metrics, _aggregate_by_window, batch_no
    )


def watch_fetches(lake: Lake, pages: DataFrame) -> StreamJob:
    """Track API error rate and latency per ten-minute window in ``FETCH_HEALTH``."""
    writer = pages.writeStream.foreachBatch(partial(count_requests, lake))
    return StreamJob("watch_fetches", lake, writer)


def watch_records(lake: Lake, feed: Feed, records: DataFrame) -> StreamJob:
    """Track null-key and required-column checks over a sliding hour in ``RECORD_QUALITY``."""
    fields = F.col("members")
    missing_fields = F.array_except(F.lit(feed.schema.names), F.map_keys(fields))
    violations = {
        "malformed_count": fields.isNull(),
        "null_id_count": fields.isNotNull() & ~has_value(fields, feed.key),
        "incomplete_count": F.array_size(missing_fields) > 0,
    }
    flagged = records.withColumn(
        "members", parse_object_as_map(F.col("payload"))
    ).select(
        "landed_at", *(condition.alias(name) for name, condition in violations.items())
    )
    window_counts = flagged.groupBy(F.window("landed_at", "1 hour", "15 minutes")).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(name).alias(name) for name in violations),
    )
    result_columns = {
        "window_start": F.col("window.start"),
        "passed": F.greatest(*violations) == 0,
    }
    writer = window_counts.withColumns(result_columns).writeStream.outputMode(
        "complete"
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: lake.replace(RECORD_QUALITY, batch_df)
    )
    # Counts are aggregated map-side, and state is only a few numbers per window.
    return StreamJob(
        "watch_records", lake, writer, {"spark.sql.shuffle.partitions": "4"}
    )
