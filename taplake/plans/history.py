"""Maintain the SCD Type 2 listing history incrementally, one snapshot at a time.

The table is partitioned by ``valid_to``. Closed versions are immutable, so a daily merge writes
only two partitions: the versions closed that day and the versions still open.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from taplake.operators.calendar import latest_date
from taplake.operators.versions import advance_history, build_history
from taplake.sources.lake import Lake, Table

TRACKED_COLUMNS = ("name", "brewery_type", "address_1", "city", "country", "state")
HISTORY = Table(
    "silver/listing_history",
    StructType(
        [
            StructField("id", StringType()),
            StructField("version_no", IntegerType()),
            *(StructField(name, StringType()) for name in TRACKED_COLUMNS),
            StructField("valid_from", DateType()),
            StructField("valid_to", DateType()),
        ]
    ),
    ("valid_to",),
    cluster=True,
)


def rebuild(lake: Lake, snapshots: DataFrame) -> None:
    """Rebuild the history table from all of ``snapshots``."""
    watermark = latest_date(snapshots) or date.min
    lake.replace(
        HISTORY,
        build_history(snapshots, TRACKED_COLUMNS),
        {"through": watermark.isoformat()},
    )


def merge_day(lake: Lake, snapshots: DataFrame, day: date) -> None:
    """Merge the snapshot of ``day`` into the history table without reading other snapshots.

    The latest date may be merged again, for example to pick up late-arriving rows. Earlier dates
    require a ``rebuild``. A day without a snapshot is a no-op.
    """
    for label in filter(None, (replica.label(HISTORY) for replica in lake.copies())):
        if day < date.fromisoformat(label["through"]):
            raise ValueError(
                f"the history already reaches {label['through']}, past {day}"
            )
    snapshot = snapshots.filter(F.col("snapshot_date") == day)
    if snapshot.isEmpty():
        return
    history = lake.read_or_empty(HISTORY).filter(F.col("valid_from") < day)
    valid_to = F.col("valid_to")
    open_versions = history.filter(valid_to.isNull() | (valid_to == day)).drop(
        "valid_to"
    )
    versions = advance_history(
        open_versions, history.filter(valid_to < day), snapshot, day, TRACKED_COLUMNS
    )
    lake.replace_days(HISTORY, versions, [day, None])
    lake.set_label(HISTORY, {"through": day.isoformat()})
