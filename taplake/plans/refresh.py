"""The daily job: API pages to bronze, bronze to silver, silver to gold.

Each stage reads the previous stage's stored output, and all take the same explicit date, so a run
that crosses midnight or is restarted days later still processes the same snapshot.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.errors import CountMismatchError
from taplake.feed import Feed
from taplake.plans.gold import aggregate
from taplake.plans.ingest import ingest_day
from taplake.plans.silver import curate_day
from taplake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Retry:
    """Maximum number of retries for a failed stage, and the delay between attempts."""

    times: int = 3
    delay_seconds: float = 60.0

    def run(self, name: str, stage: Callable[[], None]) -> None:
        """Run the stage with retries, raising the last error if every attempt fails."""
        for _ in range(self.times):
            try:
                return stage()
            except Exception as error:
                log.warning(
                    "%s failed, retrying in %gs: %s", name, self.delay_seconds, error
                )
                time.sleep(self.delay_seconds)
        return stage()


def reconcile(lake: Lake, feed: Feed, day: date) -> int:
    """Check silver's row count against bronze and its non-null key count against the gold total.

    Returns the record count.
    """
    silver = lake.read(feed.silver)
    # Bronze has one record per line, so it can be counted without parsing.
    bronze_lines = feed.bronze.partition(day).as_stored
    totals = {
        "bronze_rows": lake.read(bronze_lines).agg(F.count("*")),
        "silver": silver.agg(
            F.struct(F.count("*").alias("rows"), F.count(feed.key).alias("keys"))
        ),
        "gold_total": lake.read(feed.gold).agg(
            F.coalesce(F.sum(feed.count_name), F.lit(0))
        ),
    }
    scalars = [total.scalar().alias(name) for name, total in totals.items()]
    counts = lake.spark.range(1, numPartitions=1).select(*scalars).first()
    if counts["silver"] != (counts["bronze_rows"], counts["gold_total"]):
        raise CountMismatchError(
            f"the layers of {day} disagree: {counts.asDict(recursive=True)}"
        )
    return counts["bronze_rows"]


def refresh(
    lake: Lake,
    feed: Feed,
    day: date,
    extract: Callable[[date], DataFrame],
    retry: Retry = Retry(),
    summary: DataFrame | None = None,
) -> int:
    """Run all three stages for ``day`` and return the record count.

    ``extract`` returns the date's API response log and is called again on every retry.
    If it always returns the same recorded log, pass its ``summary`` for ``ingest_day`` to reuse.
    If ingestion fails after all retries, silver and gold are left unchanged.
    """
    retry.run("ingest", lambda: ingest_day(lake, feed, extract(day), day, summary))
    return restart(lake, feed, day, retry)


def restart(lake: Lake, feed: Feed, day: date, retry: Retry = Retry()) -> int:
    """Resume a refresh from stored bronze without re-extracting, and return the record count."""
    retry.run("curate", lambda: curate_day(lake, feed, day, resume=True))
    retry.run("aggregate", lambda: aggregate(lake, feed))
    return reconcile(lake, feed, day)
