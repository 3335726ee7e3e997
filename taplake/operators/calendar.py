"""Helpers for working with a table's snapshot dates.

There is at most one entry per calendar day regardless of table size, so these results are
safe to collect or broadcast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_date(df: DataFrame, column: str = "snapshot_date") -> date | None:
    """Return the latest date, or None if the DataFrame is empty."""
    return df.agg(F.max(column)).first()[0]


def distinct_dates(df: DataFrame, column: str = "snapshot_date") -> list[date]:
    """Return the distinct dates in ascending order."""
    return sorted(df.agg(F.collect_set(column)).first()[0])


def date_array(dates: list[date]) -> Column:
    """Return the dates as a constant array column."""
    dates_csv = ",".join(day.isoformat() for day in dates)
    return (F.split(F.lit(dates_csv), ",") if dates else F.array()).cast("array<date>")


def build_calendar(spark: SparkSession, dates: list[date]) -> DataFrame:
    """Return each ``snapshot_date`` with its ``previous_date`` and ``next_date`` (null if none)."""
    dates_col = date_array(dates)
    position = F.col("position")
    indexed_dates = spark.range(1, numPartitions=1).select(
        F.posexplode(dates_col).alias("position", "snapshot_date")
    )
    return indexed_dates.select(
        "snapshot_date",
        F.get(dates_col, position - 1).alias("previous_date"),
        F.get(dates_col, position + 1).alias("next_date"),
    )


def with_adjacent_dates(df: DataFrame, dates: list[date]) -> DataFrame:
    """Add the previous and next snapshot dates to each row."""
    return df.join(F.broadcast(build_calendar(df.sparkSession, dates)), "snapshot_date")


def densify(
    counts: DataFrame, keys: Sequence[str], count_col: str, dates: list[date]
) -> DataFrame:
    """Return a row for every key and date, filling missing counts with 0."""
    series = F.map_from_entries(F.collect_list(F.struct("snapshot_date", count_col)))
    return (
        counts.groupBy(*keys)
        .agg(series.alias("series"))
        .withColumn("snapshot_date", F.explode(date_array(dates)))
        .withColumn(
            count_col, F.coalesce(F.col("series")[F.col("snapshot_date")], F.lit(0))
        )
        .drop("series")
    )
