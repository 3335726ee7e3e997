"""Compute, diff and incrementally update the gold counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.feed import Feed
from taplake.operators.skew import null_safe_join


def grouped_count(
    df: DataFrame, feed: Feed, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows with a non-null key by ``extra_keys`` and ``feed.group_by``; keep null groups."""
    return df.groupBy(*extra_keys, *feed.group_by).agg(
        F.count(feed.key).alias(feed.count_name)
    )


def diff_counts(old_df: DataFrame, new_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the groups whose counts differ, each with an insert, update or delete ``action``."""
    count, zero = F.col(feed.count_name), F.lit(0)
    combined = old_df.select(
        *feed.group_by, count.alias("old"), zero.alias("new")
    ).unionByName(new_df.select(*feed.group_by, zero.alias("old"), count.alias("new")))
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    action = (
        F.when(old_count == 0, "insert")
        .when(new_count == 0, "delete")
        .otherwise("update")
    )
    return (
        combined.groupBy(*feed.group_by)
        .agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count"))
        .filter(old_count != new_count)
        .withColumn("action", action)
    )


def apply_count_changes(counts: DataFrame, changes: DataFrame, feed: Feed) -> DataFrame:
    """Apply changes from ``diff_counts``. Idempotent, since they hold new totals, not deltas."""
    unchanged = null_safe_join(
        counts, changes.select(*feed.group_by), feed.group_by, "anti"
    )
    upserts = changes.filter(F.col("action") != "delete").select(
        *feed.group_by, F.col("new_count").alias(feed.count_name)
    )
    return unchanged.unionByName(upserts)
