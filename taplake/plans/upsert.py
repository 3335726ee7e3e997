"""Upsert newer raw records into silver by key, instead of overwriting the table."""

import json
from collections.abc import Sequence
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from taplake.feed import Feed
from taplake.functions.hashing import fingerprint
from taplake.operators.conform import curate_payloads
from taplake.operators.skew import null_safe_join, ensure_parallelism, top_k
from taplake.sources.lake import Label, Lake, Table
from taplake.workspace import materialize

# Each write lists its partitions in a filter so that all other partitions are pruned.
FOLDERS_PER_WRITE = 10_000
_BASE = "merged_into"
_RUNNING = "merging"
_FINISHED = "merged"


def merged_silver_table(feed: Feed) -> Table:
    """Return the silver table with a ``source_date`` column, which is null for unmerged rows."""
    schema = StructType([*feed.schema, StructField("source_date", DateType())])
    return replace(feed.silver, schema=schema)


def _get_latest_records(records: DataFrame, feed: Feed) -> DataFrame:
    curated = curate_payloads(
        ensure_parallelism(records), feed, keep=["snapshot_date", "record_no"]
    )
    latest = top_k(
        curated, [feed.key], [F.desc("snapshot_date"), F.desc("record_no")], 1
    )
    latest = latest.select(
        *feed.schema.names, F.col("snapshot_date").alias("source_date")
    )
    # Filtering on the key any earlier would make Spark parse every payload twice.
    return materialize(latest).filter(F.col(feed.key).cast("string") != "")


def _drop_stale_updates(updates: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    merged_dates = existing.select(
        key, F.col("source_date").alias("merged_date")
    ).dropna()
    return (
        updates.join(merged_dates, key, "left")
        .filter(F.coalesce(F.col("source_date") >= F.col("merged_date"), F.lit(True)))
        .drop("merged_date")
    )


def _find_affected_partitions(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each partition (``folder``) that gains or loses a row, with its JSON ``name``.

    ``has_rows`` indicates whether the partition is non-empty after the merge.
    """
    partition = F.struct(*keys)
    row_changes = existing.select(
        partition, F.when(F.col("replaced"), "leaves").otherwise("stays")
    )
    row_changes = row_changes.union(updates.select(partition, F.lit("arrives"))).toDF(
        "folder", "fate"
    )
    partitions = row_changes.groupBy("folder").agg(
        F.bool_or(F.col("fate") != "leaves").alias("has_rows"),
        F.bool_or(F.col("fate") != "stays").alias("touched"),
    )
    return partitions.filter("touched").withColumn("name", F.to_json("folder"))


def _merge_into_replica(replica: Lake, feed: Feed, latest: DataFrame) -> None:
    table, key = merged_silver_table(feed), feed.key
    existing = replica.read(table)
    updates = materialize(_drop_stale_updates(latest, existing, key))
    existing = null_safe_join(
        existing, updates.select(key, F.lit(True).alias("replaced")), [key], "left"
    )
    merged = (
        existing.filter(F.col("replaced").isNull())
        .drop("replaced")
        .unionByName(updates)
    )
    partition_name = F.to_json(F.struct(*table.partition_by))
    affected = materialize(
        _find_affected_partitions(existing, updates, table.partition_by)
    )
    for batch in batched(affected.toLocalIterator(), FOLDERS_PER_WRITE):
        non_empty_names = [partition.name for partition in batch if partition.has_rows]
        replica.replace_partitions(
            table, merged.filter(partition_name.isin(non_empty_names))
        )
        for emptied_partition in (
            partition for partition in batch if not partition.has_rows
        ):
            replica.empty_partition(table, *emptied_partition.folder)


def _fingerprint_records(records: DataFrame) -> str:
    """Return a deterministic, order-independent fingerprint of the records."""
    checksum = F.sum(fingerprint(*records.columns).cast("decimal(38)"))
    return records.agg(F.hex(F.xxhash64(checksum))).first()[0]


def _record_merge_state(replica: Lake, table: Table, merge_id: str, state: str) -> None:
    """Record a merge's state in the replica's label, preserving the original pre-merge label."""
    label = replica.label(table) or {}
    if _BASE not in label:
        label = {_BASE: json.dumps(label, sort_keys=True)}
    replica.set_label(table, {**label, merge_id: state})


def has_unfinished_merge(label: Label | None) -> bool:
    """Return whether the label records a running or interrupted merge."""
    return _RUNNING in (label or {}).values()


def upsert(lake: Lake, feed: Feed, records: DataFrame) -> None:
    """Upsert the latest record per key into silver, replacing all existing rows with that key.

    The latest record has the greatest ``snapshot_date``, then the highest ``record_no``. Records
    with no key, or dated before the record already merged for their key, are ignored, so snapshots
    can be replayed or merged out of order.

    Only partitions that gain or lose a row are rewritten. Each replica is merged independently,
    and its label tracks started and finished merges. After an interruption, gold aggregation is
    therefore blocked until the same records are merged again, which repairs every replica.
    """
    table = merged_silver_table(feed)
    latest = _get_latest_records(records, feed)
    merge_id = _fingerprint_records(latest)
    source = lake.whole_copy(table)
    for replica in lake.copies():
        if not replica.is_whole(table):
            replica.replace(table, source.read(table), source.label(table), stage=False)
    for replica in lake.copies():
        _record_merge_state(replica, table, merge_id, _RUNNING)
        _merge_into_replica(replica, feed, latest)
        _record_merge_state(replica, table, merge_id, _FINISHED)
