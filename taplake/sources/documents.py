"""Read and write raw JSON files, preserving the file names that external tools give them.

Snapshots are stored in date directories, ``<root>/<YYYY-MM-DD>/<file>``. Spark skips empty files
and names that start with ``.`` or ``_``; ``list_skipped_files`` reports the affected files.
"""

import hashlib
import os
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import chain

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.errors import IncompleteTableError
from taplake.functions.json_text import parse_document_records
from taplake.sources import filesystem
from taplake.workspace import materialize

# Matches a dot that would make Spark skip a file or try to decompress it.
_DOT_ESCAPE_PATTERN = (
    r"(?i)\A\.|\.(?=(_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z)"
)


def _relative_path(spark: SparkSession, root: str) -> Column:
    # Spark reports URIs, where "+" is literal; escape it so it is not decoded as a space.
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.substr(path, F.lit(len(filesystem.qualify(spark, root)) + 2))


def _read_text(spark: SparkSession, root: str, whole_files: bool) -> DataFrame:
    if not filesystem.exists(spark, root):
        return spark.createDataFrame(
            [], "file_path string, modified_at timestamp, text string"
        )
    source_format, content_column = (
        ("binaryFile", "content") if whole_files else ("text", "value")
    )
    return spark.read.load(root, source_format, recursiveFileLookup=True).select(
        _relative_path(spark, root).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col(content_column).cast("string").alias("text"),
    )


def _parse_dated_path() -> list[Column]:
    """Split a root-relative ``file_path`` into the path within its date directory and the date."""
    parts = F.split("file_path", "/", 2)
    snapshot_date = F.when(F.size(parts) == 2, parts[0].try_cast("date"))
    path = F.when(snapshot_date.isNotNull(), F.get(parts, 1)).otherwise(
        F.col("file_path")
    )
    return [path.alias("file_path"), snapshot_date.alias("snapshot_date")]


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under ``root`` as one row of ``file_path``, ``modified_at`` and ``text``."""
    return _read_text(spark, root, whole_files=True)


def read_snapshots(
    spark: SparkSession, root: str, *, whole_files: bool, day: date | None = None
) -> DataFrame:
    """Read the files or lines of one or all date directories, adding ``snapshot_date``.

    ``file_path`` is relative to the date directory. Raises if the directory for ``day`` is
    missing, so that a wrong date is not mistaken for an empty snapshot.
    """
    if day is not None:
        snapshot_dir = f"{root}/{day.isoformat()}"
        if not filesystem.exists(spark, snapshot_dir):
            raise IncompleteTableError(f"there is no snapshot at {snapshot_dir}")
        text_df = _read_text(spark, snapshot_dir, whole_files)
        return text_df.select("file_path", F.lit(day).alias("snapshot_date"), "text")
    text_df = _read_text(spark, root, whole_files).select(*_parse_dated_path(), "text")
    return text_df.filter(F.col("snapshot_date").isNotNull())


def list_skipped_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``file_path`` and ``snapshot_date`` of every file that ``read_snapshots`` skips.

    Files outside a date directory have a null date and a root-relative path. Tasks list the
    directories through Arrow because Spark's own file listing filters out some names.
    """
    if not filesystem.exists(spark, root):
        raise IncompleteTableError(f"there is no folder {root}")
    root_uri = filesystem.qualify(spark, root)
    parallelism = spark.sparkContext.defaultParallelism

    def list_entries(directories: DataFrame, recursive: bool) -> DataFrame:
        def list_directories(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for path in chain.from_iterable(
                batch["file_path"].to_pylist() for batch in batches
            ):
                yield ArrowFolder(root_uri).entries(path, recursive)

        return directories.mapInArrow(
            list_directories, "file_path string, is_file boolean"
        )

    root_entries = materialize(
        list_entries(spark.range(1, numPartitions=1).selectExpr("'' file_path"), False)
    )
    nested_entries = list_entries(
        root_entries.filter("NOT is_file").repartition(parallelism), True
    )
    files = (
        root_entries.union(nested_entries)
        .filter("is_file")
        .select(*_parse_dated_path())
    )
    return files.join(
        read_snapshots(spark, root, whole_files=True), files.columns, "anti"
    )


def scan_records(text_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse each ``text`` (a file or a line) into records with ``field_names`` as string columns.

    An array of objects yields one row per element, and an object yields one row. Any other
    non-blank text yields one row of nulls with ``is_corrupt`` set. Other columns pass through.
    """
    passthrough_columns = [name for name in text_df.columns if name != "text"]
    record = F.col("record")
    exploded = text_df.select(
        *passthrough_columns,
        F.explode(parse_document_records(F.col("text"), field_names)).alias("record"),
    )
    fields = [record[name].alias(name) for name in field_names]
    return exploded.select(
        *passthrough_columns, *fields, record.isNull().alias("is_corrupt")
    )


def escape_path(path: Column) -> Column:
    """Escape a relative path so that any file system accepts it and Spark reads it as plain text.

    Ordinary paths are unchanged; ``url_decode`` reverses the escaping.
    """
    escaped = F.regexp_replace(F.url_encode(path), "(?<=.)%2F(?=[A-Za-z0-9])", "/")
    return F.regexp_replace(
        F.regexp_replace(escaped, _DOT_ESCAPE_PATTERN, "%2E"), r"\A_", "%5F"
    )


class ArrowFolder:
    """Arrow-based access to a root directory from tasks, which cannot use Hadoop file systems."""

    def __init__(self, uri: str) -> None:
        if uri.startswith("file:"):
            self._filesystem = arrow_fs.LocalFileSystem()
            self._base = uri.removeprefix("file:")
        else:
            self._filesystem, self._base = arrow_fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )

    def _locate(self, file_path: str) -> str:
        if {"", ".", ".."} & set(file_path.split("/")):
            raise ValueError(f"{file_path!r} is not a plain path below the root")
        return f"{self._base}/{file_path}"

    def entries(self, directory: str, recursive: bool) -> pa.RecordBatch:
        selector = arrow_fs.FileSelector(
            f"{self._base}/{directory}".rstrip("/"), recursive=recursive
        )
        file_infos = self._filesystem.get_file_info(selector)
        paths = pa.array(
            [entry.path[len(self._base) + 1 :] for entry in file_infos], pa.string()
        )
        is_file = pa.array([entry.is_file for entry in file_infos], pa.bool_())
        return pa.record_batch({"file_path": paths, "is_file": is_file})

    def read(self, file_path: str) -> bytes:
        with self._filesystem.open_input_stream(
            self._locate(file_path), compression=None
        ) as file:
            return file.read()

    def write(self, file_path: str, content: bytes) -> None:
        path = self._locate(file_path)
        is_local = isinstance(self._filesystem, arrow_fs.LocalFileSystem)
        # The driver creates the root up front, so a missing root means the disk is not shared.
        if is_local and not os.path.isdir(self._base):
            raise FileNotFoundError(
                f"{self._base} is not a folder that this executor shares"
            )
        self._filesystem.create_dir(path.rpartition("/")[0])
        with self._filesystem.open_output_stream(path, compression=None) as file:
            file.write(content)


def write_files(files: DataFrame, root: str) -> int:
    """Write each row's ``text`` to its ``file_path`` under ``root`` and return the file count.

    Spark's writers choose their own file names, so the tasks write through Arrow. Task retries
    are idempotent: they write the same bytes to the same paths.
    """
    root = filesystem.qualify(files.sparkSession, root)
    filesystem.make_folder(files.sparkSession, root)

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_dir = ArrowFolder(root)
        for batch in batches:
            for file_path, content in zip(*batch.columns):
                root_dir.write(file_path.as_py(), content.as_py())
            yield batch.select(["file_path"])

    contents = files.select("file_path", F.col("text").cast("binary"))
    return contents.mapInArrow(write_batches, "file_path string").count()


def copy_files(copy_plan: DataFrame, roots: dict[str, str]) -> DataFrame:
    """Copy each ``file_path`` from ``source_root`` to ``target_root``, both keys of ``roots``.

    File contents are copied directly and never shuffled. Returns each path with its
    ``text_sha256`` checksum, computed by reading back the target file.
    """
    spark = copy_plan.sparkSession
    roots = {name: filesystem.qualify(spark, uri) for name, uri in roots.items()}
    for uri in roots.values():
        filesystem.make_folder(spark, uri)

    def copy_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_dirs = {name: ArrowFolder(uri) for name, uri in roots.items()}
        for batch in batches:
            digests = []
            for file_path, source, target in zip(*batch.to_pydict().values()):
                root_dirs[target].write(file_path, root_dirs[source].read(file_path))
                digests.append(
                    hashlib.sha256(root_dirs[target].read(file_path)).hexdigest()
                )
            yield pa.record_batch(
                {"file_path": batch["file_path"], "text_sha256": digests}
            )

    partitioned_plan = copy_plan.select(
        "file_path", "source_root", "target_root"
    ).repartition(spark.sparkContext.defaultParallelism, "file_path")
    return materialize(
        partitioned_plan.mapInArrow(
            copy_batches, "file_path string, text_sha256 string"
        )
    )
