"""Data quality checks on the parsed but uncleaned archive, including data loss from cleaning."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from taplake.feed import LISTINGS, Feed
from taplake.functions.text import (
    parse_double,
    is_non_empty,
    null_to_empty,
    trim_spaces,
)
from taplake.operators.calendar import densify, distinct_dates
from taplake.operators.conform import curate_text
from taplake.operators.skew import (
    most_frequent_value,
    ensure_parallelism,
    with_group_aggregates,
)

_COORDINATE_LIMITS = {"longitude": 180, "latitude": 90}
_MICROS_PER_DAY = 86_400_000_000
_BASELINE_DATES, _MIN_BASELINE_DATES = 7, 3
_DROP_FACTOR, _SPIKE_FACTOR = 0.5, 1.5


def _clean_country() -> Column:
    return curate_text(F.col("country"), "country", LISTINGS)


def count_raw_groups(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Compute the gold count and row count on uncleaned rows; null keys explain any difference."""
    return snapshots.groupBy("snapshot_date", *feed.group_by).agg(
        F.count(feed.key).alias(feed.count_name), F.count("*").alias("row_count")
    )


def null_keys(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Report each required value that is null, is empty, or would be empty after cleaning."""

    def is_missing(name: str) -> Column:
        return null_to_empty(curate_text(F.col(name), name, feed)) == ""

    def check_column(name: str) -> Column:
        raw = F.col(name)
        reason = (
            F.when(raw.isNull(), "null")
            .when(raw == "", "empty")
            .when(is_missing(name), "erased")
        )
        return F.struct(
            F.lit(name).alias("key_column"),
            reason.alias("reason"),
            raw.alias("raw_value"),
        )

    return (
        snapshots.filter(reduce(operator.or_, map(is_missing, feed.required)))
        .select(
            "row_no",
            "snapshot_date",
            F.inline(F.array(*map(check_column, feed.required))),
        )
        .filter(F.col("reason").isNotNull())
        .select("row_no", "key_column", "snapshot_date", "reason", "raw_value")
    )


def count_cast_losses(snapshots: DataFrame) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values by date, country and coordinate."""

    def count_outcomes(field: str, limit: int) -> Column:
        is_present = is_non_empty(trim_spaces(F.col(field)))
        parsed = F.col(f"{field}_number")
        return F.struct(
            F.lit(field).alias("field"),
            F.count_if(~is_present).alias("absent_count"),
            F.count_if(is_present & parsed.isNull()).alias("lost_count"),
            F.count_if(F.abs(parsed) > limit).alias("out_of_range_count"),
            F.count_if(F.abs(parsed) <= limit).alias("usable_count"),
        ).alias(field)

    parsed_cols = {
        f"{field}_number": parse_double(F.col(field)) for field in _COORDINATE_LIMITS
    }
    return (
        snapshots.withColumns(parsed_cols)
        .groupBy("snapshot_date", _clean_country())
        .agg(
            *(
                count_outcomes(field, limit)
                for field, limit in _COORDINATE_LIMITS.items()
            )
        )
        .select("snapshot_date", "country", F.inline(F.array(*_COORDINATE_LIMITS)))
    )


def find_state_collisions(snapshots: DataFrame) -> DataFrame:
    """Find raw state spellings that collide with another or become null after cleaning."""
    spellings = (
        snapshots.filter(is_non_empty(F.col("state")))
        .groupBy(_clean_country(), F.col("state").alias("raw_state"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("state", curate_text(F.col("raw_state"), "state", LISTINGS))
    )
    return (
        with_group_aggregates(
            spellings, ["country", "state"], spelling_count=F.count("*")
        )
        .filter(F.col("state").isNull() | (F.col("spelling_count") > 1))
        .select("country", "raw_state", "state", "row_count", "spelling_count")
    )


def profile_columns(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Profile string columns per group: exact missing and distinct counts, max length and mode."""
    string_cols = [
        c.name for c in df.schema if c.dataType == StringType() and c.name not in by
    ]
    value, count = F.col("value"), F.col("count")
    is_populated = is_non_empty(value)

    def count_when(condition: Column) -> Column:
        return F.when(condition, count).otherwise(0)

    return (
        ensure_parallelism(df)
        .unpivot(list(by), string_cols, "field", "value")
        .groupBy(*by, "field", "value")
        .count()
        .groupBy(*by, "field")
        .agg(
            F.sum(count_when(value.isNull())).alias("null_count"),
            F.sum(count_when(value == "")).alias("empty_count"),
            F.sum(count_when(is_populated)).alias("filled_count"),
            F.count_if(is_populated).alias("distinct_count"),
            F.coalesce(F.max(F.length(value)), F.lit(0)).alias("max_length"),
            most_frequent_value(F.when(is_populated, value), count).alias("top_value"),
            F.max(count_when(is_populated)).alias("top_count"),
        )
    )


def volume_anomalies(snapshots: DataFrame) -> DataFrame:
    """Flag drops and spikes in each country's row count against its trailing median."""
    counts = snapshots.groupBy("snapshot_date", _clean_country()).agg(
        F.count("*").alias("row_count")
    )
    counts = densify(counts, ["country"], "row_count", distinct_dates(snapshots))

    country_window = Window.partitionBy("country").orderBy("snapshot_date")
    baseline_window = country_window.rowsBetween(-_BASELINE_DATES, -1)
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(F.count("*").over(baseline_window) < _MIN_BASELINE_DATES, "unknown")
        .when(row_count < _DROP_FACTOR * baseline, "drop")
        .when(row_count > _SPIKE_FACTOR * baseline, "spike")
        .otherwise("normal")
    )
    return counts.withColumn(
        "baseline", F.percentile(row_count, 0.5).over(baseline_window)
    ).select("snapshot_date", "country", row_count, baseline, status.alias("verdict"))


def late_arrivals(snapshots: DataFrame) -> DataFrame:
    """Count rows and first-seen ids per snapshot and arrival delay in days."""
    # Use UTC days since the epoch so the result is independent of the session time zone.
    landed_day = F.floor(F.unix_micros("landed_at") / _MICROS_PER_DAY)
    days_late = F.greatest(landed_day - F.unix_date("snapshot_date"), F.lit(0)).cast(
        "int"
    )
    arrivals = snapshots.select("snapshot_date", "id", days_late.alias("days_late"))
    delay_keys = ["snapshot_date", "days_late"]
    new_id_counts = (
        arrivals.filter(is_non_empty(F.col("id")))
        .groupBy("snapshot_date", "id")
        .agg(F.min("days_late").alias("days_late"))
        .groupBy(*delay_keys)
        .agg(F.count("*").alias("new_ids"))
    )
    date_window = Window.partitionBy("snapshot_date")
    row_total = F.sum("row_count")
    share = row_total.over(date_window.orderBy("days_late")) / row_total.over(
        date_window
    )
    return (
        arrivals.groupBy(*delay_keys)
        .agg(F.count("*").alias("row_count"))
        .join(new_id_counts, delay_keys, "left")
        .fillna({"new_ids": 0})
        .withColumn("cumulative_share", share)
    )


def validate_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Report ``status``, ``null_count`` and ``passed`` for each column in ``schema`` or ``df``.

    Missing columns and nulls in non-nullable columns fail. Extra columns and type mismatches
    pass, since the conform step handles them. Column names are case-sensitive.
    """
    declared = {c.name: c for c in schema}
    positions = {name: i for i, name in enumerate(df.columns)}

    def check_column(name: str) -> Column:
        if name not in positions:
            status = "missing"
            null_count = F.lit(None).cast("long")
            passed = F.lit(False)
        else:
            expected = declared.get(name)
            null_count = F.count_if(F.isnull(f"_{positions[name]}"))
            type_matches = (
                expected and expected.dataType == df.schema[positions[name]].dataType
            )
            status = "extra" if not expected else "ok" if type_matches else "other_type"
            passed = F.lit(not expected or expected.nullable) | (null_count == 0)
        return F.struct(
            F.lit(name).alias("field"),
            F.lit(status).alias("status"),
            null_count.alias("null_count"),
            passed.alias("passed"),
        )

    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    results = positional_df.agg(
        F.array(*map(check_column, declared | positions)).alias("findings")
    )
    return results.select(F.inline("findings"))
