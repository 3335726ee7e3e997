"""Jobs that overwrite silver with one date's snapshot."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.feed import Feed
from taplake.functions.json_text import is_object
from taplake.operators.conform import curate, curate_payloads
from taplake.operators.skew import ensure_parallelism
from taplake.sources import filesystem
from taplake.sources.documents import read_snapshots, scan_records
from taplake.sources.lake import Label, Lake


def bronze_label(lake: Lake, feed: Feed, day: date) -> Label:
    """Build a snapshot's label from its date and the write ID embedded in its file names."""
    partition = feed.bronze.partition(day)
    path = (
        filesystem.find_data_file(
            lake.spark, lake.whole_copy(partition).location(partition)
        )
        or ""
    )
    write_id = re.sub(r"part-[0-9]+-(.{36}).*", r"\1", path.rpartition("/")[2])
    return {"snapshot_date": day.isoformat(), "bronze_write": write_id}


def serving_date(lake: Lake, feed: Feed) -> date | None:
    """Return the snapshot date shared by all silver replicas, if there is one."""
    day = (lake.label(feed.silver) or {}).get("snapshot_date")
    return date.fromisoformat(day) if day else None


def curate_day(lake: Lake, feed: Feed, day: date, *, resume: bool = False) -> None:
    """Overwrite silver with the bronze snapshot for ``day``, one row per record.

    With ``resume``, skip roots that already contain this exact snapshot.
    """
    label = bronze_label(lake, feed, day)
    pending_roots = [
        r.roots[0] for r in lake.copies() if not resume or r.label(feed.silver) != label
    ]
    if pending_roots:
        curated = curate_payloads(lake.read(feed.bronze.partition(day)), feed)
        Lake(lake.spark, tuple(pending_roots)).replace(feed.silver, curated, label)


def curate_documents(
    lake: Lake, feed: Feed, root: str, day: date, *, whole_files: bool = True
) -> None:
    """Overwrite silver from the plain JSON files in ``<root>/<day>``.

    Each file is one document if ``whole_files`` is set; otherwise each line is. A corrupt document
    produces one blank row.
    """
    documents = read_snapshots(lake.spark, root, whole_files=whole_files, day=day)
    curated = curate(scan_records(documents.select("text"), feed.schema.names), feed)
    lake.replace(feed.silver, curated, {"snapshot_date": day.isoformat()})


@dataclass(frozen=True)
class PublishResult:
    """Snapshot validation counts returned by ``publish_if_valid``."""

    row_count: int
    malformed_count: int

    @property
    def published(self) -> bool:
        """Whether the snapshot was published to silver."""
        return self.malformed_count == 0


def publish_if_valid(
    lake: Lake, feed: Feed, records: DataFrame, day: date
) -> PublishResult:
    """Overwrite silver from the raw ``records`` for ``day`` if every payload is a JSON object."""
    records = ensure_parallelism(records)
    result = PublishResult(
        *records.agg(F.count("*"), F.count_if(~is_object(F.col("payload")))).first()
    )
    if result.published:
        label = {"snapshot_date": day.isoformat()}
        lake.replace(feed.silver, curate_payloads(records, feed), label)
    return result
