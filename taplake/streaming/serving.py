"""Streaming jobs that incrementally update the silver and gold layers."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from taplake.feed import LISTINGS, Feed
from taplake.functions.text import is_non_empty
from taplake.operators.conform import curate, curate_payloads
from taplake.operators.counts import grouped_count
from taplake.operators.skew import ensure_parallelism
from taplake.sources.lake import Lake, Table
from taplake.streaming.runner import StreamJob
from taplake.streaming.sinks import (
    append_batch,
    batched_table,
    append_partial_result,
    merge_on_read_table,
    merge_batch,
)

CURRENT_FIELDS = ("name", "brewery_type", "city", "country", "state")
_STATE_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("row_no", LongType()),
        *(StructField(name, StringType()) for name in CURRENT_FIELDS),
        StructField("first_seen", DateType()),
        StructField("last_seen", DateType()),
    ]
)


def streaming_silver_table(feed: Feed) -> Table:
    """Return the silver table that ``curate_arrivals`` appends to."""
    return batched_table(
        feed.dated_silver.path, feed.dated_silver.schema, "snapshot_date"
    )


def curate_arrivals(lake: Lake, feed: Feed, records: DataFrame) -> StreamJob:
    """Conform and clean incoming raw records, and append each exactly once."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        curated = curate_payloads(
            ensure_parallelism(batch_df), feed, keep=["record_no", "snapshot_date"]
        )
        append_batch(lake, streaming_silver_table(feed), curated, batch_no)

    return StreamJob(
        f"curate_{feed.name}", lake, records.writeStream.foreachBatch(process_batch)
    )


def streaming_gold_table(feed: Feed) -> Table:
    """Return the table that ``count_arrivals`` maintains: gold plus its snapshot date."""
    return replace(feed.dated_gold, path=f"{feed.gold.path}_live", partition_by=())


def count_arrivals(lake: Lake, feed: Feed, snapshots: DataFrame) -> StreamJob:
    """Maintain counts for the latest snapshot seen, ignoring late rows from older snapshots."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        def merge_counts(existing: DataFrame) -> DataFrame:
            dates = existing.select("snapshot_date").union(
                batch_df.select("snapshot_date")
            )
            is_latest = (
                F.col("snapshot_date") == dates.agg(F.max("snapshot_date")).scalar()
            )
            curated = curate(batch_df.filter(is_latest), feed, keep=["snapshot_date"])
            return (
                grouped_count(curated, feed, ["snapshot_date"])
                .unionByName(existing.filter(is_latest))
                .groupBy("snapshot_date", *feed.group_by)
                .agg(F.sum(feed.count_name).alias(feed.count_name))
            )

        merge_batch(lake, streaming_gold_table(feed), merge_counts, batch_no)

    return StreamJob(
        f"count_{feed.name}", lake, snapshots.writeStream.foreachBatch(process_batch)
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return each id's latest state and earliest ``first_seen``, whatever the order or duplicates."""
    merged = states.groupBy("id").agg(
        F.max(F.struct("last_seen", "row_no", *CURRENT_FIELDS)).alias("newest"),
        F.min("first_seen").alias("first_seen"),
    )
    return merged.select("id", "newest.*", "first_seen").select(*_STATE_SCHEMA.names)


CURRENT_LISTINGS = merge_on_read_table(
    "silver/current_listings", _STATE_SCHEMA, _get_latest_states
)


def merge_current(lake: Lake, snapshots: DataFrame, batch_no: int) -> None:
    """Upsert a batch of snapshot rows into ``CURRENT_LISTINGS``; cost scales with the batch."""
    curated = curate(
        snapshots.filter(is_non_empty(F.col("id"))),
        LISTINGS,
        ["row_no", "snapshot_date"],
    )
    states = curated.withColumns(
        {c: F.col("snapshot_date") for c in ("first_seen", "last_seen")}
    )
    append_partial_result(
        lake,
        CURRENT_LISTINGS,
        states.select(*_STATE_SCHEMA.names),
        _get_latest_states,
        batch_no,
    )


def track_current_listings(lake: Lake, snapshots: DataFrame) -> StreamJob:
    """Maintain the latest known state of every listing in ``CURRENT_LISTINGS``."""
    writer = snapshots.writeStream.foreachBatch(partial(merge_current, lake))
    return StreamJob("track_current_listings", lake, writer)
