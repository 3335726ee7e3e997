"""Reports on how the directory changes across archived snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taplake.feed import LISTINGS
from taplake.functions.text import trim_and_lower, is_non_empty, null_to_empty
from taplake.operators.calendar import densify, distinct_dates, with_adjacent_dates
from taplake.operators.conform import curate
from taplake.operators.skew import with_group_aggregates
from taplake.operators.versions import (
    change_feed,
    deduplicate_snapshots,
    id_date_window,
)

_LOCATION_KEYS = ["country", "state"]


def content_columns(snapshots: DataFrame) -> list[str]:
    """Return the non-key listing columns present in the archive."""
    return [
        c for c in LISTINGS.schema.names if c in snapshots.columns and c != LISTINGS.key
    ]


def deduplicate(snapshots: DataFrame) -> DataFrame:
    """Return the last row per date and id, with counts of ``copies`` and distinct ``variants``."""
    variants = (
        snapshots.filter(is_non_empty(F.col("id")))
        .groupBy("snapshot_date", "id", *content_columns(snapshots))
        .agg(F.max("row_no").alias("row_no"), F.count("*").alias("copies"))
    )
    output_struct = F.struct("row_no", "name", "brewery_type", "country", "state")
    return (
        variants.groupBy("id", "snapshot_date")
        .agg(
            F.max_by(output_struct, "row_no").alias("last"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select("snapshot_date", "id", "last.*", "copies", "variants")
    )


def detect_changes(snapshots: DataFrame) -> DataFrame:
    """Return the listings added, removed or updated in each snapshot."""
    return change_feed(snapshots, content_columns(snapshots))


def type_transitions(snapshots: DataFrame) -> DataFrame:
    """Count brewery type transitions between consecutive observations of each listing."""
    transitions = (
        deduplicate_snapshots(snapshots, ["brewery_type"])
        .withColumn(
            "to_type", trim_and_lower(null_to_empty(F.col("content.brewery_type")))
        )
        .withColumn("from_type", F.lag("to_type").over(id_date_window()))
        .filter(F.col("from_type") != F.col("to_type"))
        .groupBy("from_type", "to_type")
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("id").alias("listing_count"),
        )
    )
    transitions = with_group_aggregates(
        transitions, ["from_type"], departures=F.sum("transition_count")
    )
    share = F.col("transition_count") / F.col("departures")
    return transitions.withColumn("from_share", share).drop("departures")


def compute_lifespans(snapshots: DataFrame) -> DataFrame:
    """Compute when each listing entered and left the directory, and how often it reappeared."""
    date_pairs = F.collect_set(F.struct("snapshot_date", "next_date"))
    seen_dates = F.col("days.snapshot_date")
    next_dates = F.col("days.next_date")
    active_period_count = F.size(F.array_except(seen_dates, next_dates))
    return (
        with_adjacent_dates(
            snapshots.filter(is_non_empty(F.col("id"))), distinct_dates(snapshots)
        )
        .groupBy("id")
        .agg(F.sort_array(date_pairs).alias("days"))
        .select(
            "id",
            F.element_at(seen_dates, 1).alias("first_seen"),
            F.element_at(seen_dates, -1).alias("last_seen"),
            F.size(seen_dates).cast("long").alias("dates_seen"),
            (active_period_count - 1).cast("long").alias("comebacks"),
            F.element_at(next_dates, -1).alias("left_on"),
        )
    )


def compute_state_growth(snapshots: DataFrame) -> DataFrame:
    """Compute daily listing counts per state, with the week-over-week change.

    Days without a snapshot are forward-filled from the previous snapshot.
    """
    dates = distinct_dates(snapshots)
    counts = (
        curate(snapshots, LISTINGS, keep=["snapshot_date"])
        .groupBy(*_LOCATION_KEYS, "snapshot_date")
        .agg(F.count_distinct(F.nullif("id", F.lit(""))).alias("listing_count"))
    )
    snapshot_date = F.col("snapshot_date")
    count = F.col("listing_count")
    fill_dates = F.sequence(
        snapshot_date, F.coalesce(F.date_sub("next_date", 1), snapshot_date)
    )
    prev_week_count = F.lag(count, 7).over(
        Window.partitionBy(*_LOCATION_KEYS).orderBy("calendar_date")
    )
    return (
        with_adjacent_dates(
            densify(counts, _LOCATION_KEYS, "listing_count", dates), dates
        )
        .withColumn("calendar_date", F.explode(fill_dates))
        .select(
            *_LOCATION_KEYS,
            "calendar_date",
            count,
            (F.col("calendar_date") != snapshot_date).alias("carried"),
            (count - prev_week_count).alias("week_change"),
        )
    )
