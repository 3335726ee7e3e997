"""Data quality checks on raw JSON snapshots, run before schema conformance masks any issues.

Checks report findings and never raise; the caller decides whether to fail the job.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.feed import Feed
from taplake.functions.json_text import (
    get_entry_name,
    infer_entry_type,
    has_value,
    parse_object_as_map,
    parse_typed_entries,
)
from taplake.functions.text import ascii_lower
from taplake.operators.calendar import distinct_dates, with_adjacent_dates
from taplake.operators.conform import curate_payloads
from taplake.operators.skew import ensure_parallelism


def _count_key_lists(records: DataFrame, feed: Feed) -> DataFrame:
    """Count records per date and JSON key list, then explode to one row per schema ``field``.

    Key lists have low cardinality, so downstream steps process few rows. ``keys`` and
    ``present`` are null for malformed records.
    """
    members = F.col("members")
    return (
        ensure_parallelism(records)
        .withColumn("members", parse_object_as_map(F.col("payload")))
        .withColumns(
            {"keys": F.map_keys(members), "identified": has_value(members, feed.key)}
        )
        .groupBy("snapshot_date", "keys", "identified")
        .count()
        .withColumn("field", F.explode(F.lit(feed.schema.names)))
        .withColumn("present", F.array_contains("keys", F.col("field")))
    )


def _count_records_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def required_columns(records: DataFrame, feed: Feed) -> DataFrame:
    """Count records per date where each schema column is present, missing or in the wrong case."""
    is_present = F.col("present")
    is_present_ignoring_case = F.array_contains(
        F.transform("keys", ascii_lower), ascii_lower(F.col("field"))
    )
    return (
        _count_key_lists(records, feed)
        .groupBy("snapshot_date", "field")
        .agg(
            _count_records_where(is_present).alias("present_count"),
            _count_records_where(~is_present).alias("missing_count"),
            _count_records_where(~is_present & is_present_ignoring_case).alias(
                "miscased_count"
            ),
        )
        .withColumn("passed", F.col("present_count") > 0)
    )


def run_snapshot_checks(records: DataFrame, feed: Feed) -> DataFrame:
    """Check each snapshot for null keys, missing columns and rows dropped during cleaning."""
    is_key_field = F.col("field") == feed.key
    raw_stats = (
        _count_key_lists(records, feed)
        .groupBy("snapshot_date")
        .agg(
            _count_records_where(is_key_field).alias("raw_rows"),
            _count_records_where(is_key_field & ~F.col("identified")).alias(
                "null_keys"
            ),
            F.size(F.collect_set(F.when(F.col("present"), F.col("field")))).alias(
                "columns"
            ),
        )
    )
    cleaned_counts = (
        curate_payloads(records, feed, ["snapshot_date"])
        .groupBy("snapshot_date")
        .count()
    )

    def build_check(name: str, observed: Column, expected: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            observed.cast("long").alias("observed"),
            expected.cast("long").alias("expected"),
            (observed == expected).alias("passed"),
        )

    checks = F.array(
        build_check("null_ids", F.col("null_keys"), F.lit(0)),
        build_check("required_columns", F.col("columns"), F.lit(len(feed.schema))),
        build_check("row_count", F.coalesce("count", F.lit(0)), F.col("raw_rows")),
    )
    return raw_stats.join(cleaned_counts, "snapshot_date", "left").select(
        "snapshot_date", F.inline(checks)
    )


def _count_value_kinds(records: DataFrame) -> DataFrame:
    return (
        ensure_parallelism(records)
        .select("snapshot_date", F.inline(parse_typed_entries(F.col("payload"))))
        .groupBy("snapshot_date", "key", infer_entry_type(F.col("value")).alias("kind"))
        .agg(F.count("*").alias("records"))
        .withColumn("field", get_entry_name(F.col("key")))
    )


def infer_schema(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each top-level key, per date."""
    value_type = F.col("kind")

    def all_types_in(*allowed_types: str) -> Column:
        return F.bool_and(F.when(value_type != "null", value_type.isin(*allowed_types)))

    inferred_type = (
        F.when(all_types_in("long"), "long")
        .when(all_types_in("long", "double"), "double")
        .when(all_types_in("boolean"), "boolean")
        .when(all_types_in("array"), "array")
        .when(all_types_in("object"), "struct")
        .otherwise("string")
    )
    return (
        _count_value_kinds(records)
        .groupBy("snapshot_date", "field")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum("records").alias("present_count"),
            F.sum(F.when(value_type == "null", F.col("records")).otherwise(0)).alias(
                "null_count"
            ),
        )
    )


def detect_schema_drift(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the keys and JSON types that appear or disappear between consecutive snapshots."""
    value_type = F.col("kind")
    json_type = (
        F.when(value_type.isin("long", "double"), "number")
        .otherwise(value_type)
        .alias("json_kind")
    )
    type_counts = (
        _count_value_kinds(records)
        .filter(value_type != "null")
        .groupBy("snapshot_date", "field", json_type)
        .agg(F.sum("records").alias("record_count"))
    )
    window = Window.partitionBy("field", "json_kind").orderBy("snapshot_date")

    def build_drift_event(
        change: str, date_column: str, adjacent_date_column: str, observed_date: Column
    ) -> Column:
        is_absent = F.col(adjacent_date_column).isNotNull() & ~observed_date.over(
            window
        ).eqNullSafe(F.col(adjacent_date_column))
        return F.when(
            is_absent,
            F.struct(F.col(date_column).alias("day"), F.lit(change).alias("change")),
        )

    events = F.array(
        build_drift_event(
            "appeared", "snapshot_date", "previous_date", F.lag("snapshot_date")
        ),
        build_drift_event(
            "vanished", "next_date", "next_date", F.lead("snapshot_date")
        ),
    )
    return (
        with_adjacent_dates(type_counts, distinct_dates(records))
        .withColumn("events", events)
        .select("*", F.inline(F.array_compact("events")))
        .select(
            F.col("day").alias("snapshot_date"),
            "field",
            "json_kind",
            "change",
            "record_count",
            F.col("field").isin(feed.schema.names).alias("in_schema"),
        )
    )
