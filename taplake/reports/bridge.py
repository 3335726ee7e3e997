"""Reconciliation of gold count changes between consecutive snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.feed import LISTINGS
from taplake.operators.calendar import distinct_dates, with_adjacent_dates
from taplake.operators.conform import curate
from taplake.operators.versions import with_previous_content

_GROUP_KEYS = list(LISTINGS.group_by)
_INFLOWS = ("added", "moved_in", "retyped_in")
_OUTFLOWS = ("removed", "moved_out", "retyped_out")


def _flow_entry(date_col: str, group: Column, metric: Column, count: Column) -> Column:
    return F.struct(
        F.col(date_col).alias("day"),
        group.alias("group"),
        metric.alias("account"),
        count.alias("rows"),
    )


def _build_flows(cleaned: DataFrame) -> DataFrame:
    """Emit an inflow row for each id entering a group and an outflow row for each id leaving."""
    curr = F.col("content")
    prev = F.col("before")
    unit_count = F.lit(1)
    same_location = curr["country"].eqNullSafe(prev["country"]) & curr[
        "state"
    ].eqNullSafe(prev["state"])
    change_type = F.when(
        curr != prev, F.when(same_location, "retyped").otherwise("moved")
    )
    inflow_type = F.when(prev.isNull(), "added").otherwise(
        F.concat(change_type, F.lit("_in"))
    )
    flows = F.array(
        _flow_entry("snapshot_date", curr, inflow_type, unit_count),
        _flow_entry(
            "snapshot_date", prev, F.concat(change_type, F.lit("_out")), unit_count
        ),
        _flow_entry("next_date", curr, F.when(F.col("leaves"), "removed"), unit_count),
    )
    return (
        with_previous_content(cleaned, _GROUP_KEYS)
        .select(F.inline(flows))
        .dropna(subset="account")
    )


def build_count_bridge(snapshots: DataFrame) -> DataFrame:
    """Return the old count, inflows, outflows and new count for each date and gold group.

    Each id is assigned to the group of its last row in a snapshot. Duplicate rows and rows
    without an id still count in gold, so their net change is the residual ``surplus_change``.
    """
    dates = distinct_dates(snapshots)
    cleaned = curate(snapshots, LISTINGS, ["row_no", "snapshot_date"])
    totals = with_adjacent_dates(
        cleaned.groupBy("snapshot_date", *_GROUP_KEYS).count(), dates
    )
    count_entries = F.array(
        _flow_entry(
            "snapshot_date", F.struct(*_GROUP_KEYS), F.lit("new_count"), F.col("count")
        ),
        _flow_entry(
            "next_date", F.struct(*_GROUP_KEYS), F.lit("old_count"), F.col("count")
        ),
    )
    flow_cols = [metric for pair in zip(_INFLOWS, _OUTFLOWS) for metric in pair]
    agg_exprs = [
        F.sum(F.when(F.col("account") == metric, F.col("rows")).otherwise(0)).alias(
            metric
        )
        for metric in ("old_count", *flow_cols, "new_count")
    ]
    expected_count = (
        F.col("old_count") + sum(map(F.col, _INFLOWS)) - sum(map(F.col, _OUTFLOWS))
    )
    return (
        totals.select(F.inline(count_entries))
        .unionByName(_build_flows(cleaned))
        .filter(F.col("day").isin(dates[1:]))
        .select(F.col("day").alias("snapshot_date"), "group.*", "account", "rows")
        .groupBy("snapshot_date", *_GROUP_KEYS)
        .agg(*agg_exprs)
        .withColumn("surplus_change", F.col("new_count") - expected_count)
        .select(
            "snapshot_date",
            *_GROUP_KEYS,
            "old_count",
            *flow_cols,
            "surplus_change",
            "new_count"
        )
    )
