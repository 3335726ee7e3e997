"""Compare mirrored storage roots and repair raw files from the preferred replica.

File contents are reduced to a digest and a validity flag on read, so they are never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake.functions.json_text import is_document
from taplake.operators.comparison import compare_partitions
from taplake.sources.documents import copy_files, read_files
from taplake.sources.lake import Lake, Table
from taplake.workspace import materialize


def _read_replicas(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """Return each file replica's ``text_sha256``, flagging JSON arrays and objects as ``sound``."""
    replicas = (
        read_files(spark, uri).select(
            "file_path",
            F.lit(name).alias("storage_root"),
            "modified_at",
            F.sha2("text", 256).alias("text_sha256"),
            is_document(F.col("text")).alias("sound"),
        )
        for name, uri in roots.items()
    )
    return reduce(DataFrame.unionByName, replicas)


def compare_replicas(
    spark: SparkSession, roots: dict[str, str], write_log: DataFrame | None = None
) -> DataFrame:
    """Return each file's ``status`` and the ``source_root`` and digest of its preferred replica.

    ``roots`` maps two root names to directories. The most recently written valid replica is
    preferred, with ties going to the second root.

    Copying a lake resets modification times, and Spark skips empty files. To handle both cases,
    pass a ``write_log`` with ``file_path``, ``storage_root`` and ``written_at`` columns.
    """
    first, second = roots
    replicas = _read_replicas(spark, roots)
    written_at = F.col("modified_at")
    if write_log is not None:
        latest_writes = (
            write_log.filter(F.col("storage_root").isin(first, second))
            .groupBy("file_path", "storage_root")
            .agg(F.max("written_at").alias("written_at"))
        )
        replicas = replicas.join(latest_writes, ["file_path", "storage_root"], "full")
        written_at = F.coalesce("written_at", written_at)

    root = F.col("storage_root")

    def get_digest(root_name: str) -> Column:
        return F.max(
            F.when(root == root_name, F.coalesce("text_sha256", F.sha2(F.lit(""), 256)))
        )

    tiebreaker = (root == second).alias("wins_tie")
    sort_key = F.struct(written_at.alias("written_at"), tiebreaker, root, "text_sha256")
    source = F.max(F.when(F.col("sound"), sort_key))
    status = (
        F.when(get_digest(second).isNull(), f"{first}_only")
        .when(get_digest(first).isNull(), f"{second}_only")
        .when(get_digest(first) == get_digest(second), "same")
        .otherwise("differs")
    )
    return replicas.groupBy("file_path").agg(
        status.alias("status"),
        source["storage_root"].alias("source_root"),
        source["text_sha256"].alias("text_sha256"),
    )


def repair(
    spark: SparkSession, roots: dict[str, str], write_log: DataFrame | None = None
) -> DataFrame:
    """Rewrite only the replicas that are missing or differ from their source.

    Returns the ``compare_replicas`` result, using the read-back digest for each rewritten file.
    Files with no valid replica are left unchanged.
    """
    first, second = roots
    comparison = materialize(compare_replicas(spark, roots, write_log))
    source = F.col("source_root")
    files_to_copy = comparison.filter(
        source.isNotNull() & (F.col("status") != "same")
    ).withColumn("target_root", F.when(source == first, second).otherwise(first))
    rewritten = copy_files(files_to_copy, roots).withColumnRenamed(
        "text_sha256", "read_back"
    )
    return comparison.join(rewritten, "file_path", "left").select(
        "file_path",
        "status",
        source,
        F.coalesce("read_back", "text_sha256").alias("text_sha256"),
    )


def find_drifted_partitions(lake: Lake, table: Table) -> DataFrame:
    """Return the table partitions where a mirror ``root`` differs from the primary (first) root."""
    if len(lake.roots) < 2:
        raise ValueError("a lake with one root has no mirror")
    primary, *mirrors = (replica.read(table) for replica in lake.copies())
    comparisons = (
        compare_partitions(primary, mirror, table.partition_by).withColumn(
            "root", F.lit(root)
        )
        for root, mirror in zip(lake.roots[1:], mirrors)
    )
    return reduce(DataFrame.unionByName, comparisons).filter(F.col("change") != "none")
