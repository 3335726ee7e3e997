"""A deduplicated archive of expired bronze snapshots.

Most records do not change from day to day. The archive stores each payload once, keyed by its
SHA-256 digest, along with per-date digest counts from which each snapshot can be restored.
"""

from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from taplake.errors import CountMismatchError
from taplake.feed import PAYLOAD, SNAPSHOT_DATE, Feed
from taplake.sources.lake import Lake, Table

_DIGEST = StructField("digest", BinaryType())
_COPIES_PER_TASK = 100_000


def archived_payloads_table(feed: Feed) -> Table:
    """Return the table of distinct payloads from expired snapshots."""
    schema = StructType([_DIGEST, PAYLOAD])
    return Table(f"archive/{feed.name}_payloads", schema, compression="zstd")


def archived_dates_table(feed: Feed) -> Table:
    """Return the table of occurrence counts (``copies``) per expired date and payload digest."""
    schema = StructType([SNAPSHOT_DATE, _DIGEST, StructField("copies", LongType())])
    return Table(f"archive/{feed.name}_dates", schema, ("snapshot_date",))


def _payload_digest() -> Column:
    return F.unhex(F.sha2("payload", 256)).alias("digest")


def read_archived_counts(lake: Lake, feed: Feed) -> DataFrame:
    """Return the number of ``copies`` for each archived ``snapshot_date`` and ``payload``."""
    counts, payloads = map(
        lake.read_or_empty, (archived_dates_table(feed), archived_payloads_table(feed))
    )
    return counts.join(payloads, "digest").drop("digest")


def restore(lake: Lake, feed: Feed, day: date) -> DataFrame:
    """Return an archived date's ``snapshot_date`` and ``payload`` rows, including duplicates."""
    copies, start = F.col("copies"), F.col("first")
    return (
        read_archived_counts(lake, feed)
        .filter(F.col("snapshot_date") == day)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_TASK)))
        )
        .repartition("payload", "first")
        .withColumn(
            "copy",
            F.explode(F.sequence(start, F.least(copies, start + _COPIES_PER_TASK - 1))),
        )
        .select("snapshot_date", "payload")
    )


def _verify_archive(replica: Lake, feed: Feed, days: list[date]) -> None:
    """Verify the archive against bronze, recomputing the digests on both sides.

    Digest counts must match bronze for each date, and each referenced digest must map to exactly
    one stored payload that still hashes to it. Only digests are shuffled.
    """
    archived_counts = replica.read_or_empty(archived_dates_table(feed)).filter(
        F.col("snapshot_date").isin(days)
    )
    bronze_digests = replica.read_days(feed.bronze, days).select(
        "snapshot_date", _payload_digest(), F.lit(-1)
    )
    count_mismatches = (
        archived_counts.union(bronze_digests)
        .groupBy("snapshot_date", "digest")
        .agg(F.sum("copies").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )
    payload_checks = replica.read_or_empty(archived_payloads_table(feed)).select(
        "digest",
        F.coalesce(F.col("digest") == _payload_digest(), F.lit(False)).alias("intact"),
    )
    unrestorable = (
        archived_counts.unionByName(payload_checks, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.min("snapshot_date").alias("snapshot_date"),
            ((F.count("intact") == 1) & F.every("intact")).alias("restorable"),
        )
        .filter(F.col("snapshot_date").isNotNull() & ~F.col("restorable"))
    )
    failed_dates = count_mismatches.select("snapshot_date").union(
        unrestorable.select("snapshot_date")
    )
    if day := failed_dates.agg(F.min("snapshot_date")).first()[0]:
        raise CountMismatchError(f"{replica.roots[0]} cannot restore {day}")


def _fingerprint_replica(
    replica: Lake, feed: Feed, cutoff: date
) -> tuple[frozenset[Row], Row]:
    """Return row counts and checksums for a replica's expired dates and archived payloads."""

    def count_and_checksum(column: str) -> tuple[Column, Column]:
        return F.count("*"), F.sum(F.xxhash64(column).cast("decimal(38, 0)"))

    is_expired = F.col("snapshot_date") < F.lit(cutoff.isoformat()).cast("date")
    by_date = replica.read(feed.bronze).filter(is_expired).groupBy("snapshot_date")
    archive_stats = replica.read_or_empty(archived_payloads_table(feed)).agg(
        *count_and_checksum("digest")
    )
    return (
        frozenset(by_date.agg(*count_and_checksum("payload")).collect()),
        archive_stats.first(),
    )


def _archive(lake: Lake, feed: Feed, days: list[date]) -> None:
    """Archive ``days`` on identical replicas, computing the result from the first one only."""
    payloads_table, (primary, *mirrors) = archived_payloads_table(feed), lake.copies()
    records = primary.read_days(feed.bronze, days)
    existing = primary.read_or_empty(payloads_table)
    existing_files = [path.rpartition("/")[2] for path in existing.inputFiles()]
    distinct_payloads = (
        records.select("payload").distinct().select(_payload_digest(), "payload")
    )
    primary.append(payloads_table, distinct_payloads.join(existing, "digest", "anti"))
    for mirror in mirrors:
        is_new = ~F.col("_metadata.file_name").isin(existing_files)
        mirror.append(payloads_table, primary.read(payloads_table).filter(is_new))
    counts = records.groupBy("snapshot_date", _payload_digest()).agg(
        F.count("*").alias("copies")
    )
    lake.replace_days(archived_dates_table(feed), counts, days)
    for replica in lake.copies():
        _verify_archive(replica, feed, days)


def archive_expired(lake: Lake, feed: Feed, cutoff: date) -> list[date]:
    """Archive bronze snapshots before ``cutoff`` and return the dates that are safe to delete.

    Returns only after verifying that every root can restore them; deletion is left to the lake's
    owner. The operation is idempotent, and a later cutoff appends only new payloads. Record
    lineage and position are not archived.
    """
    roots_by_fingerprint = defaultdict(list)
    for replica in lake.copies():
        roots_by_fingerprint[_fingerprint_replica(replica, feed, cutoff)].extend(
            replica.roots
        )
    expired = set()
    for (date_stats, _), roots in roots_by_fingerprint.items():
        if days := sorted(row.snapshot_date for row in date_stats):
            _archive(Lake(lake.spark, tuple(roots)), feed, days)
            expired.update(days)
    return sorted(expired)


def summarize_storage_tiers(lake: Lake, feed: Feed) -> DataFrame:
    """Return the date range and counts per payload in the ``archive`` and ``live`` bronze tiers."""

    def summarize_tier(
        df: DataFrame, tier: str, key: str, date_count: Column
    ) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(
                F.min("snapshot_date").alias("first_date"),
                F.max("snapshot_date").alias("last_date"),
                date_count.cast("long").alias("date_count"),
                F.sum("copies").alias("row_count"),
            )
            .select(F.lit(tier).alias("tier"), "*")
        )

    records = lake.read(feed.bronze).withColumn("copies", F.lit(1))
    live = summarize_tier(
        records, "live", "payload", F.size(F.collect_set("snapshot_date"))
    )
    counts, payloads = map(
        lake.read_or_empty, (archived_dates_table(feed), archived_payloads_table(feed))
    )
    archive = summarize_tier(counts, "archive", "digest", F.count("*")).join(
        payloads, "digest"
    )
    return archive.select(*live.columns).union(live)
