"""Compact the small files of a partitioned Parquet table into fewer, evenly sized files."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taplake.errors import CountMismatchError
from taplake.sources.lake import Lake, Table
from taplake.workspace import materialize

MAX_FILE_ROWS = 100_000
# About 50 MB of paths. Longer file lists use a shuffle join instead of a broadcast.
_MAX_BROADCAST_FILES = 250_000


def _file_sizes(df: DataFrame, table: Table) -> DataFrame:
    file = F.col("_metadata.file_path").alias("file")
    return df.groupBy(*table.partition_by, file).agg(F.count("*").alias("file_rows"))


def file_layout(lake: Lake, table: Table) -> DataFrame:
    """Return the row count, file count and largest file's row count for each stored partition."""
    return (
        _file_sizes(lake.read(table), table)
        .groupBy(*table.partition_by)
        .agg(
            F.sum("file_rows").alias("row_count"),
            F.count("*").alias("file_count"),
            F.max("file_rows").alias("largest_file_rows"),
        )
    )


def _find_files_to_rewrite(df: DataFrame, table: Table, max_rows: int) -> DataFrame:
    """Return the files of partitions that need compaction.

    ``rows_before`` is each file's row offset and ``wanted`` is its partition's target file count.
    """
    file_window = Window.partitionBy(*table.partition_by).orderBy("file")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_files = F.ceil(F.sum("file_rows").over(full_window) / max_rows)
    needs_rewrite = (F.count("*").over(full_window) > target_files) | (
        F.max("file_rows").over(full_window) > max_rows
    )
    row_offset = F.sum("file_rows").over(file_window) - F.col("file_rows")
    files = _file_sizes(df, table).withColumns(
        {"wanted": target_files, "untidy": needs_rewrite, "rows_before": row_offset}
    )
    return files.filter("untidy")


def _with_stored_columns(lake: Lake, table: Table) -> Table:
    """Extend the table schema with undeclared columns in its files, such as those from a merge."""
    stored_schema = (
        lake.spark.read.option("mergeSchema", True).parquet(lake.location(table)).schema
    )
    extra_columns = [
        column for column in stored_schema if column.name not in table.schema.names
    ]
    return replace(table, schema=StructType([*table.schema, *extra_columns]))


def _compact_replica(lake: Lake, table: Table, max_rows: int) -> None:
    files = materialize(_find_files_to_rewrite(lake.read(table), table, max_rows))
    num_input_files, max_target_files = files.agg(F.count("*"), F.max("wanted")).first()
    if not num_input_files:
        return
    table = _with_stored_columns(lake, table)
    keys, df = table.partition_by, lake.read(table)
    offsets = files.select("file", "rows_before", "wanted")
    if num_input_files <= _MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)

    # Adding the file's row offset to the row index numbers a partition's rows without a sort.
    # Distributing rows round-robin by that number produces evenly sized files, and each of a
    # partition's output files is written by a separate task.
    num_tasks = max(
        max_target_files, int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    file_no = F.pmod(F.col("rows_before") + F.col("row_index"), "wanted")
    task_id = F.pmod(F.hash(*keys) + file_no, F.lit(num_tasks)).cast("int")
    repartitioned = (
        df.select(
            "*", F.col("_metadata.file_path").alias("file"), "_metadata.row_index"
        )
        .join(offsets, "file")
        .repartitionById(num_tasks, task_id)
    )

    def verify_row_counts(rewritten: DataFrame) -> None:
        expected = files.select(*keys, "file_rows")
        actual = rewritten.select(*keys, F.lit(-1).alias("file_rows"))
        count_diffs = (
            expected.unionByName(actual)
            .groupBy(*keys)
            .agg(F.sum("file_rows").alias("rows_lost"))
        )
        if mismatch := count_diffs.filter(F.col("rows_lost") != 0).first():
            raise CountMismatchError(
                f"compaction of {table.path} stopped: {mismatch.asDict()}"
            )

    lake.replace_partitions(
        replace(table, cluster=False), repartitioned, verify_row_counts
    )


def compact(lake: Lake, table: Table, max_rows: int = MAX_FILE_ROWS) -> None:
    """Compact each partition into the fewest files of at most ``max_rows`` rows.

    Partitions that are already compact are skipped. The others are swapped only after their new
    row counts are verified, and keep every stored column, whether ``table`` declares it or not.
    There must be no concurrent writes to the table.
    """
    for replica in lake.copies():
        _compact_replica(replica, table, max_rows)
