"""Compare two versions of a table partition by partition, without shuffling their rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.functions.hashing import fingerprint


def compare_partitions(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each partition's row counts and its ``change``: added, removed, changed or none.

    Contents are compared by the sum of row hashes, a checksum that ignores row order but is
    sensitive to duplicates.
    """
    row_hash = fingerprint(*before.columns).cast("decimal(20, 0)")
    combined = before.select(
        *keys, F.lit(False).alias("is_after"), (-row_hash).alias("hash")
    ).union(after.select(*keys, F.lit(True), row_hash))
    rows_before = F.count_if(~F.col("is_after"))
    rows_after = F.count_if("is_after")
    change_type = (
        F.when(
            (rows_before == rows_after) & (F.coalesce(F.sum("hash"), F.lit(0)) == 0),
            "none",
        )
        .when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .otherwise("changed")
    )
    return combined.groupBy(*keys).agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        change_type.alias("change"),
    )
