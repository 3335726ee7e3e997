"""Idempotent micro-batch writers that are safe when Spark retries a batch."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from taplake.sources.lake import Lake, Table

BATCH = "batch_no"
BATCHES_PER_COMPACTION = 64

Transform = Callable[[DataFrame], DataFrame]


def batched_table(path: str, schema: StructType, date_col: str) -> Table:
    """Define a table partitioned by date and then by micro-batch number."""
    return Table(
        path, StructType([*schema, StructField(BATCH, LongType())]), (date_col, BATCH)
    )


def append_batch(lake: Lake, table: Table, df: DataFrame, batch_no: int) -> None:
    """Append rows to a ``batched_table``. A retried batch overwrites its own partitions."""
    lake.replace_partitions(table, df.withColumn(BATCH, F.lit(batch_no).cast("long")))


def read_earlier_batches(
    lake: Lake, table: Table, days: list[date], batch_no: int
) -> DataFrame:
    """Read the rows that earlier batches wrote to a ``batched_table`` for the given dates."""
    return lake.read_days(table, days).filter(F.col(BATCH) < batch_no)


def merge_on_read_table(path: str, schema: StructType, resolve: Transform) -> Table:
    """Define a table that stores one partial result per batch and merges them on read."""
    schema = StructType([*schema, StructField(BATCH, LongType())])
    return Table(path, schema, (BATCH,), resolve=resolve)


def append_partial_result(
    lake: Lake, table: Table, df: DataFrame, combine: Transform, batch_no: int
) -> None:
    """Append ``combine(df)`` to a ``merge_on_read_table`` without reading its existing rows.

    Periodically, a batch instead compacts all partial results into its own to keep reads cheap.
    The compacted result is written to a staging table first, so a retried batch can resume from it.
    """
    if (batch_no + 1) % BATCHES_PER_COMPACTION:
        return append_batch(lake, table, combine(df), batch_no)
    primary = lake.primary
    label = {BATCH: str(batch_no)}
    staging_table = replace(table.as_stored, path=f"progress/{table.path}")
    if primary.label(staging_table) != label:
        existing = (
            primary.read(table.as_stored).filter(F.col(BATCH) < batch_no).drop(BATCH)
        )
        compacted = combine(existing.unionByName(df)).withColumn(BATCH, F.lit(batch_no))
        primary.replace(staging_table, compacted, label, stage=False)
    lake.replace(table, primary.read(staging_table), stage=False)


def merge_batch(lake: Lake, table: Table, merge: Transform, batch_no: int) -> None:
    """Overwrite a small table by applying ``merge`` to its current rows, exactly once per batch.

    The result is written to one of two alternating staging tables and published from there. The
    other still holds the previous batch's result, so a retried batch starts from the same rows
    regardless of where its first attempt stopped.
    """

    def get_staging_table(n: int) -> Table:
        return replace(table, path=f"progress/{table.path}_{('even', 'odd')[n & 1]}")

    primary = lake.primary
    current = (
        primary.read(get_staging_table(batch_no - 1))
        if batch_no
        else lake.no_rows(table)
    )
    primary.replace(get_staging_table(batch_no), merge(current), stage=False)
    lake.replace(table, primary.read(get_staging_table(batch_no)), stage=False)
