"""Joins and rankings that stay parallel when keys are heavily skewed."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.workspace import materialize

_SKETCH_ACCURACY = 10_000
_MAX_COMMON_KEYS = 10_000


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before an expensive per-row step.

    Intended for plain scans. A large input already has enough splits and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > cores else df.repartition(cores)


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has few rows per key, treating null keys as equal.

    The null-safe condition also forces a separate shuffle of the lookup when it was just
    aggregated by the same keys. Adaptive query execution (AQE) needs that to split a hot key over
    several tasks, and switches to a broadcast join if the lookup turns out to be small.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def skew_safe_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left ``null_safe_join`` for a stored ``df`` dominated by a few hot keys.

    AQE detects skew by compressed size, so a task may have to sort gigabytes of narrow rows
    before they are split. Here the lookup entries for the hot keys, which are bounded in number,
    are broadcast, and only the rows of the remaining keys are shuffled.
    """
    lookup = materialize(lookup)
    is_hot = F.col("count") > df.count() // _MAX_COMMON_KEYS
    hot_keys = df.groupBy(*keys).count().filter(is_hot).select(*keys)
    hot_lookup = F.broadcast(
        materialize(null_safe_join(hot_keys, lookup, keys, "left"))
    )
    remaining_df = null_safe_join(df, hot_lookup, keys, "anti")
    return null_safe_join(df, hot_lookup, keys).unionByName(
        null_safe_join(remaining_df, lookup, keys, "left")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window that would put a group in one task."""
    df = materialize(df)
    groups = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return null_safe_join(df, groups, keys)


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark limits each task's output to ``k`` rows per group before the shuffle (for ``k`` up to
    1000), so a large group is never collected in a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def most_frequent_value(value: Column | str, count: Column | str) -> Column:
    """Aggregate counted values to the one with the highest count; ties go to the lowest value.

    Null values are ignored. Unlike ``mode`` this keeps one value per group in memory.
    """
    value, count = (F.col(c) if isinstance(c, str) else c for c in (value, count))
    sort_key = F.struct((-count).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's non-null count ``n`` and ``median``, the value at position ceil(n / 2).

    A quantile sketch gives lower and upper bounds for the median. Values below the bounds are only
    counted, and only the distinct values between them, about one in two thousand, are sorted.
    """
    margin = 2 / _SKETCH_ACCURACY
    bounds = df.groupBy(*keys).agg(
        F.count(column).alias("n"),
        F.percentile_approx(
            column, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
        ).alias("bracket"),
    )
    low = F.col("bracket")[0]
    high = F.col("bracket")[1]
    histogram = (
        null_safe_join(df.select(*keys, column), bounds, keys)
        .filter(F.col(column) <= high)
        .groupBy(*keys, "n", F.greatest(column, low).alias("median"))
        .count()
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("median"))
    return (
        histogram.withColumn("reached", cumulative_count)
        .filter(2 * F.col("reached") >= F.col("n"))
        .groupBy(*keys, "n")
        .agg(F.min("median").alias("median"))
    )
