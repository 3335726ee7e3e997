"""Marker file and directory helpers for any Hadoop file system that Spark can access."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    filesystem, path = _resolve(spark, uri)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, path = _resolve(spark, uri)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, uri: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, path = _resolve(spark, uri)
    filesystem.mkdirs(path)


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any non-hidden entry in a directory, or None if there is none."""
    filesystem, path = _resolve(spark, directory)
    if filesystem.exists(path):
        entries = filesystem.listStatusIterator(path)
        while entries.hasNext():
            entry = entries.next().getPath()
            if not entry.getName().startswith((".", "_")):
                return entry.toString()
    return None


def read_marker(spark: SparkSession, uri: str) -> str | None:
    """Return the text of a small marker file, or None if it is missing."""
    filesystem, path = _resolve(spark, uri)
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, uri: str, text: str) -> None:
    """Create or overwrite a small marker file."""
    filesystem, path = _resolve(spark, uri)
    stream = filesystem.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def rename_parts(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the suffix of the part files that Spark has just written to a new directory."""
    filesystem, pattern = _resolve(spark, f"{directory}/part-*{old_suffix}")
    for entry in filesystem.globStatus(pattern):
        path = entry.getPath()
        _, new_path = _resolve(
            spark, path.toString().removesuffix(old_suffix) + new_suffix
        )
        if not filesystem.rename(path, new_path):
            raise OSError(f"could not rename {path.toString()}")
