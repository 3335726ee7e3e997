"""Approximate distinct listing counts over any date range, using compact daily sketches.

Each theta sketch stores the lowest hashes of a country's IDs on one date. These depend only on
the set of IDs, so duplicates and row order do not affect the estimates.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from taplake.feed import LISTINGS, SNAPSHOT_DATE
from taplake.functions.text import is_non_empty
from taplake.operators.calendar import distinct_dates
from taplake.operators.conform import curate
from taplake.sources.lake import Lake, Table

# 2^14 hashes: at most 256 KB per sketch, exact up to that many IDs, about 0.8% error beyond that.
_LOG2_HASHES = 14

DAILY_SKETCHES = Table(
    "gold/listing_sketches",
    StructType([SNAPSHOT_DATE])
    .add("country", StringType())
    .add("sketch", BinaryType()),
    ("snapshot_date",),
)


def store_sketches(lake: Lake, snapshots: DataFrame) -> None:
    """Overwrite the sketches for the dates in ``snapshots``, leaving other dates unchanged."""
    sketches = (
        curate(
            snapshots.filter(is_non_empty(F.col("id"))),
            LISTINGS,
            keep=["snapshot_date"],
        )
        .groupBy("snapshot_date", "country")
        .agg(F.theta_sketch_agg("id", _LOG2_HASHES).alias("sketch"))
    )
    lake.replace_days(DAILY_SKETCHES, sketches, distinct_dates(snapshots))


def estimate_distinct(lake: Lake) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct ID counts per date and country."""
    country_window = Window.partitionBy("country").orderBy(F.unix_date("snapshot_date"))

    def estimate_over(window: WindowSpec) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg("sketch", _LOG2_HASHES).over(window)
        )

    return lake.read(DAILY_SKETCHES).select(
        "snapshot_date",
        "country",
        estimate_over(country_window.rangeBetween(0, 0)).alias("day_ids"),
        estimate_over(country_window.rangeBetween(-6, 0)).alias("week_ids"),
        estimate_over(country_window.rangeBetween(Window.unboundedPreceding, 0)).alias(
            "total_ids"
        ),
    )
