"""Jobs that publish the gold counts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.errors import IncompleteTableError
from taplake.feed import Feed
from taplake.operators.calendar import distinct_dates
from taplake.operators.conform import curate, curate_payloads
from taplake.operators.counts import apply_count_changes, diff_counts, grouped_count
from taplake.plans.upsert import has_unfinished_merge
from taplake.sources.lake import Lake
from taplake.workspace import materialize


def aggregate(lake: Lake, feed: Feed, publish_to: Lake | None = None) -> None:
    """Overwrite gold with counts from the silver table, which must be consistent across replicas.

    Gold is small, so ``publish_to`` may replicate it to more storage roots than silver.
    """
    label, *other_labels = (replica.label(feed.silver) for replica in lake.copies())
    replicas_differ = any(other != label for other in other_labels)
    if replicas_differ or has_unfinished_merge(label) or not lake.is_whole(feed.silver):
        raise IncompleteTableError(
            f"the last write of {feed.silver.path} did not reach every root"
        )
    (publish_to or lake).replace(
        feed.gold, grouped_count(lake.read(feed.silver), feed), label
    )


def update_counts(lake: Lake, feed: Feed, records: DataFrame) -> DataFrame:
    """Update gold from a snapshot of raw ``records`` and return the groups that changed.

    Only the key and grouping fields are parsed, and silver is neither read nor written.
    """
    curated = curate_payloads(
        records, feed, names=list(dict.fromkeys([feed.key, *feed.group_by]))
    )
    stored_counts = lake.read_or_empty(feed.gold)
    changes = materialize(
        diff_counts(stored_counts, grouped_count(curated, feed), feed)
    )
    lake.replace(feed.gold, apply_count_changes(stored_counts, changes, feed))
    return changes


def backfill(
    lake: Lake, feed: Feed, snapshots: DataFrame, rebuild: Collection[date] = ()
) -> list[date]:
    """Backfill counts for archived dates that lack them or are listed in ``rebuild``.

    All dates are aggregated in one pass. A date is complete only once it is committed on every
    replica, so repeating the call resumes an interrupted run. Returns the dates written.
    """
    table = feed.dated_gold
    archived_dates = distinct_dates(snapshots)
    days = [
        day
        for day in archived_dates
        if day in rebuild or not lake.is_whole(table.partition(day))
    ]
    if days:
        curated = curate(
            snapshots.filter(F.col("snapshot_date").isin(days)), feed, ["snapshot_date"]
        )
        lake.replace_days(table, grouped_count(curated, feed, ["snapshot_date"]), days)
    return days
