"""Read and write tables replicated across one or more storage roots."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from taplake.errors import IncompleteTableError
from taplake.session import temporary_settings
from taplake.sources import filesystem
from taplake.workspace import materialize, new_scratch_path

_COMMIT_MARKER = "_SUCCESS"
_LABEL_FILE = "_LABEL"
# Match Spark's encoding of partition values in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_PATH_ESCAPES = {
    code: f"%{code:02X}" for code in (*range(1, 32), *b"\"#%'*/:=?[\\]^{\x7f")
}
# Opening a file has a fixed cost regardless of row count, so use every core even for small writes.
_CLUSTERING_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Compressed text files are not splittable, so cap the number of rows per file.
_COMPRESSED_FILE_LINES = 100_000
# Concurrent text writers use far less memory than sorting a task's rows by partition.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

Label = Mapping[str, str]


@dataclass(frozen=True)
class Table:
    """A table's root-relative path, schema and storage layout.

    ``cluster`` rebalances rows by the partition columns before writing, producing fewer, larger
    files while still splitting partitions too big for one task. The shuffle is not worthwhile
    when a write touches only a few partitions, such as a single date. A table with ``resolve``
    stores partial results, which that function merges on read.

    ``compression`` sets the codec for new files; files written with other codecs stay readable.
    """

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    cluster: bool = False
    resolve: Callable[[DataFrame], DataFrame] | None = None
    compression: str | None = None

    @property
    def as_stored(self) -> "Table":
        """A raw view for copying or counting rows, without clustering, merging or JSON parsing."""
        raw_table = replace(self, cluster=False, resolve=None)
        if self.format != "json":
            return raw_table
        fields = [
            StructField("line", StringType()),
            *(self.schema[c] for c in self.partition_by),
        ]
        return replace(raw_table, schema=StructType(fields), format="text")

    def partition(self, value: object) -> "Table":
        """Return the partition where the first partition column equals ``value``, as a table."""
        partition_column, *remaining_columns = self.partition_by
        schema = StructType(
            [field for field in self.schema if field.name != partition_column]
        )
        escaped_value = (
            _NULL_PARTITION
            if value in (None, "")
            else str(value).translate(_PARTITION_PATH_ESCAPES)
        )
        path = f"{self.path}/{partition_column}={escaped_value}"
        return replace(
            self,
            path=path,
            schema=schema,
            partition_by=tuple(remaining_columns),
            resolve=None,
        )


def _resolve_rows(table: Table, df: DataFrame) -> DataFrame:
    return table.resolve(df) if table.resolve else df


@dataclass(frozen=True)
class Lake:
    """Replicated storage roots: writes go to all replicas, reads to the first committed one.

    Replicas are written sequentially, so with two or more an interrupted write always leaves a
    complete copy. A write may attach a label: brief metadata describing the table's contents.
    """

    spark: SparkSession
    roots: tuple[str, ...]

    def __post_init__(self) -> None:
        if isinstance(self.roots, str) or not self.roots:
            raise ValueError("a lake needs a sequence of at least one root")

    @classmethod
    def scratch(cls, spark: SparkSession, *root_names: str) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        scratch_dir = new_scratch_path(spark, "lake")
        return cls(
            spark, tuple(f"{scratch_dir}/{name}" for name in root_names or ("main",))
        )

    @property
    def primary(self) -> "Lake":
        """The first replica, as a single-root lake."""
        return self.copies()[0]

    def copies(self) -> list["Lake"]:
        """Return each replica as a single-root lake."""
        return [Lake(self.spark, (root,)) for root in self.roots]

    def location(self, table: Table) -> str:
        """Return the table's directory in the primary replica."""
        return f"{self.roots[0].rstrip('/')}/{table.path}"

    def exists(self, table: Table) -> bool:
        """Return whether the table's directory exists in any replica, committed or not."""
        return any(
            filesystem.exists(self.spark, replica.location(table))
            for replica in self.copies()
        )

    def is_whole(self, table: Table) -> bool:
        """Return whether the table's last overwrite was committed in every replica."""
        markers = (
            f"{replica.location(table)}/{_COMMIT_MARKER}" for replica in self.copies()
        )
        return all(filesystem.exists(self.spark, marker) for marker in markers)

    def label(self, table: Table) -> Label | None:
        """Return the table's label, or None if it is missing or differs between replicas."""
        paths = (
            f"{replica.location(table)}/{_LABEL_FILE}" for replica in self.copies()
        )
        primary_json, *mirror_jsons = (
            filesystem.read_marker(self.spark, path) for path in paths
        )
        return (
            json.loads(primary_json)
            if primary_json and all(other == primary_json for other in mirror_jsons)
            else None
        )

    def set_label(self, table: Table, label: Label) -> None:
        """Write the table's label to every replica."""
        for replica in self.copies():
            replica._mark(table, _LABEL_FILE, json.dumps(label, sort_keys=True))

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema, so partition values like ``01`` stay strings."""
        return _resolve_rows(table, self.whole_copy(table)._load(table, [table]))

    def read_partition(self, table: Table, *partition_values: object) -> DataFrame:
        """Read one partition directory without listing the others."""
        return self.whole_copy(table)._load(
            table, [reduce(Table.partition, partition_values, table)]
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it was never written."""
        return (
            self.read(table)
            if self.exists(table)
            else _resolve_rows(table, self.no_rows(table))
        )

    def read_days(self, table: Table, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions from the primary replica without listing the others."""
        return self.primary._load(table, map(table.partition, days))

    def no_rows(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's columns."""
        null_exprs = (
            f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in table.schema
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def replace(
        self,
        table: Table,
        df: DataFrame,
        label: Label | None = None,
        *,
        stage: bool = True,
    ) -> None:
        """Overwrite the entire table, dropping partitions that are absent from ``df``.

        ``df`` is fully computed before an existing table is modified, so bad input cannot
        destroy it and ``df`` may read from the table it replaces. This requires a checkpoint,
        except for a replicated table with ``cluster``: its shuffle materializes the rows, the
        replica serving reads is written last, and the first replica written is copied to the rest.
        Pass ``stage=False`` to skip the checkpoint when ``df`` is already materialized or the
        existing table is disposable.
        """
        stage = (
            stage and self.exists(table) and not (table.cluster and len(self.roots) > 1)
        )
        committed = [replica for replica in self.copies() if replica.is_whole(table)]
        write_order = [
            replica for replica in self.copies() if replica not in committed
        ] + committed[::-1]
        for replica in write_order:
            if replica is write_order[0]:
                with self._prepared(table, df, stage) as prepared_df:
                    replica._write(table, prepared_df, "overwrite")
            else:
                replica._write(
                    table.as_stored, write_order[0].read(table.as_stored), "overwrite"
                )
            if label is not None:
                replica.set_label(table, label)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark swaps the directories only after all new files are written. ``verify`` is called
        with the materialized rows beforehand and may raise to abort the write.
        """
        with self._prepared(
            table, df, len(self.roots) > 1 or verify is not None
        ) as prepared_df:
            if verify:
                verify(prepared_df)
            for replica in self.copies():
                replica._write(table, prepared_df, "overwrite", partitions="dynamic")

    def replace_days(
        self, table: Table, df: DataFrame, days: Iterable[date | None]
    ) -> None:
        """Overwrite the date partitions in ``days`` with ``df`` and commit each one.

        A date with no rows becomes an empty partition. Other dates are unchanged. ``df`` is
        computed once, for the primary replica, and then copied to the others.
        """
        days, (primary, *mirrors) = list(days), self.copies()
        primary._swap_days(table, df, days)
        for mirror in mirrors:
            mirror._swap_days(
                table.as_stored, primary.read_days(table.as_stored, days), days
            )

    def empty_partition(self, table: Table, *partition_values: object) -> None:
        """Truncate one partition, which ``replace_partitions`` cannot do."""
        partition = reduce(Table.partition, partition_values, table)
        for replica in self.copies():
            replica._write(partition, self.no_rows(partition), "overwrite")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        with self._prepared(table, df, len(self.roots) > 1) as prepared_df:
            for replica in self.copies():
                replica._write(table, prepared_df, "append")

    def whole_copy(self, table: Table) -> "Lake":
        """Return the replica that serves reads: the first in which the table is committed."""
        for replica in self.copies():
            if replica.is_whole(table):
                return replica
        raise IncompleteTableError(f"no whole copy of {table.path} under {self.roots}")

    def _swap_days(self, table: Table, df: DataFrame, days: list[date | None]) -> None:
        partitions = [table.partition(day) for day in days]
        old_files = [
            filesystem.find_data_file(self.spark, self.location(p)) for p in partitions
        ]
        self.replace_partitions(table, df)
        for day, partition, old_file in zip(days, partitions, old_files):
            # Dynamic overwrite skips partitions with no new rows, so a remaining old file is stale.
            is_stale = old_file is not None and filesystem.exists(self.spark, old_file)
            if is_stale or not self.exists(partition):
                self.empty_partition(table, day)
            self._mark(partition, _COMMIT_MARKER, "")

    def _load(self, table: Table, partitions: Iterable[Table]) -> DataFrame:
        paths = [
            self.location(partition)
            for partition in partitions
            if self.exists(partition)
        ]
        if not paths:
            return self.no_rows(table)
        reader = self.spark.read.format(table.format).schema(table.schema)
        df = reader.load(paths, basePath=self.location(table), mode="FAILFAST")
        return df.select(*table.schema.names)

    @contextmanager
    def _prepared(
        self, table: Table, df: DataFrame, stage: bool
    ) -> Iterator[DataFrame]:
        df = df.select(*table.schema.names)
        if table.cluster:
            df = df.hint("rebalance", *table.partition_by)
        with temporary_settings(
            self.spark, _CLUSTERING_SETTINGS if table.cluster else {}
        ):
            yield materialize(df) if stage else df

    def _write(
        self, table: Table, df: DataFrame, mode: str, partitions: str = "static"
    ) -> None:
        writer = (
            df.write.format(table.format).mode(mode).partitionBy(*table.partition_by)
        )
        is_compressed_text = table.compression and table.as_stored.format == "text"
        if table.compression:
            writer.option("compression", table.compression)
        if is_compressed_text:
            writer.option("maxRecordsPerFile", _COMPRESSED_FILE_LINES)
        with temporary_settings(
            self.spark, _UNSORTED_WRITE_SETTINGS if is_compressed_text else {}
        ):
            writer.option("partitionOverwriteMode", partitions).save(
                self.location(table)
            )
        # Spark omits _SUCCESS after a dynamic partition overwrite or when markers are disabled.
        if not self.is_whole(table):
            self._mark(table, _COMMIT_MARKER, "")

    def _mark(self, table: Table, file_name: str, text: str) -> None:
        filesystem.write_marker(self.spark, f"{self.location(table)}/{file_name}", text)
