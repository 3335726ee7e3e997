"""Change data capture and SCD Type 2 history from dated full snapshots.

Rows are first deduplicated by id and date, so partial aggregation reduces a hot id within each
task. Every subsequent window partition holds at most one row per calendar day.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from taplake.functions.hashing import fingerprint
from taplake.functions.text import is_non_empty
from taplake.operators.calendar import distinct_dates, with_adjacent_dates


def id_date_window() -> WindowSpec:
    """Return a window partitioned by id and ordered by snapshot date."""
    return Window.partitionBy("id").orderBy("snapshot_date")


def deduplicate_snapshots(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``content`` struct with the highest ``row_no`` per non-empty ``id`` and date."""
    return (
        snapshots.filter(is_non_empty(F.col("id")))
        .groupBy("id", "snapshot_date")
        .agg(
            F.struct(*(F.max_by(c, "row_no").alias(c) for c in columns)).alias(
                "content"
            )
        )
    )


def with_previous_content(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate snapshots and add each id's content from the previous snapshot as ``before``.

    ``before`` is null if the id is missing from the previous snapshot.
    """
    deduplicated = with_adjacent_dates(
        deduplicate_snapshots(snapshots, columns), distinct_dates(snapshots)
    )
    in_previous = F.lag("snapshot_date").over(id_date_window()) == F.col(
        "previous_date"
    )
    in_next = (
        F.lead("snapshot_date").over(id_date_window()).eqNullSafe(F.col("next_date"))
    )
    return deduplicated.withColumns(
        {
            "before": F.when(in_previous, F.lag("content").over(id_date_window())),
            "leaves": ~in_next,
        }
    )


def change_feed(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ids added, removed or changed in each snapshot relative to the previous one.

    Fields are compared by 64-bit hash, so no text is shuffled and only the window needs a sort.
    """
    digests = snapshots.withColumns({name: fingerprint(name) for name in columns})
    before = F.col("before")
    content = F.col("content")
    changed_fields = [
        F.when(~before[c].eqNullSafe(content[c]), c) for c in sorted(columns)
    ]

    def build_event(date_column: str, change_type: str, fields: Column) -> Column:
        return F.struct(
            F.col(date_column).alias("snapshot_date"),
            F.lit(change_type).alias("change"),
            fields.alias("changed_fields"),
        )

    upsert_event = (
        F.when(F.col("previous_date").isNull(), None)
        .when(before.isNull(), build_event("snapshot_date", "added", F.lit("")))
        .when(
            before != content,
            build_event("snapshot_date", "changed", F.concat_ws(",", *changed_fields)),
        )
    )
    delete_event = F.when(
        F.col("leaves"), build_event("next_date", "removed", F.lit(""))
    )
    return (
        with_previous_content(digests, columns)
        .select("id", F.inline(F.array(upsert_event, delete_event)))
        .filter(F.col("change").isNotNull())
        .select("snapshot_date", "id", "change", "changed_fields")
    )


def build_history(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one version per run of consecutive snapshots where an id's ``columns`` are unchanged.

    ``valid_to`` is the first snapshot date after the run, or null while the version is open.
    """
    is_new_version = ~F.col("before").eqNullSafe(F.col("content"))
    return (
        with_previous_content(snapshots, columns)
        .withColumn(
            "version_no",
            F.sum(is_new_version.cast("int")).over(id_date_window()).cast("int"),
        )
        .groupBy("id", "version_no", "content")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "snapshot_date").alias("valid_to"),
        )
        .select("id", "version_no", "content.*", "valid_from", "valid_to")
    )


def advance_history(
    open_versions: DataFrame,
    closed_versions: DataFrame,
    snapshot: DataFrame,
    day: date,
    columns: Sequence[str],
) -> DataFrame:
    """Apply the full snapshot of ``day`` and return the versions it closes plus all open ones.

    ``open_versions`` and ``closed_versions`` are the history before that day. Closed versions are
    read only for their version numbers, so that numbering continues when a removed id reappears.
    """
    content = F.struct(*columns).alias("content")
    inputs = (
        open_versions.select("id", "version_no", content, "valid_from"),
        closed_versions.select("id", "version_no"),
        snapshot.filter(is_non_empty(F.col("id"))).select("id", "row_no", content),
    )
    state_by_id = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inputs)
        .groupBy("id")
        .agg(
            F.coalesce(F.max("version_no"), F.lit(0)).alias("version_no"),
            F.max("valid_from").alias("valid_from"),
            F.max_by("content", "valid_from").alias("before"),
            F.max_by("content", "row_no").alias("today"),
        )
    )

    def build_version(
        version_no: Column, values: Column, valid_from: Column, valid_to: Column
    ) -> Column:
        return F.struct(
            version_no.alias("version_no"),
            values.alias("content"),
            valid_from.alias("valid_from"),
            valid_to.cast("date").alias("valid_to"),
        )

    version_no = F.col("version_no")
    before = F.col("before")
    after = F.col("today")
    has_changed = ~before.eqNullSafe(after)
    old_version = build_version(
        version_no, before, F.col("valid_from"), F.when(has_changed, day)
    )
    new_version = build_version(
        version_no + 1, F.when(has_changed, after), F.lit(day), F.lit(None)
    )
    return (
        state_by_id.select("id", F.inline(F.array(old_version, new_version)))
        .filter(F.col("content").isNotNull())
        .select("id", "version_no", "content.*", "valid_from", "valid_to")
    )
