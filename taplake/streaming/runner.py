"""Shared source, checkpoint and trigger handling for streaming jobs."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from taplake.session import temporary_settings
from taplake.sources.lake import Lake
from taplake.workspace import new_scratch_path

# Prevents jobs started from different threads from picking up each other's settings.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A named streaming query that is ready to start.

    Its checkpoint is stored in the lake alongside its output tables, so starting the same job on
    the same lake resumes it. The checkpoint and the tables must only be reset together.
    ``settings`` are SQL settings that apply only to this query.
    """

    name: str
    lake: Lake
    writer: DataStreamWriter
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with the given trigger interval."""
        return self._start(self.writer.trigger(processingTime=every))

    def drain(self) -> None:
        """Process all available input, then stop."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A streaming query copies the session's settings when it starts.
        with _START_LOCK, temporary_settings(self.lake.spark, self.settings):
            return writer.start(
                checkpointLocation=f"{self.lake.roots[0]}/progress/{self.name}"
            )


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_batch_bytes: int = 256 * 2**30,
) -> DataFrame:
    """Stream Parquet files from ``input_dir``, splitting any backlog into size-limited batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(input_dir)


def replay(
    df: DataFrame,
    arrival_col: str,
    job_factory: Callable[[DataFrame], StreamJob],
    deliveries: int = 2,
) -> None:
    """Replay a stored table through a streaming job, ordered by the ``arrival_col`` timestamp.

    All rows are delivered, in roughly equal chunks. The job stops after each chunk and resumes
    from its checkpoint for the next, as it does when a scheduler starts it periodically.
    """
    input_dir = new_scratch_path(df.sparkSession, "inbox")
    arrival_micros = F.unix_micros(arrival_col)
    quantiles = [chunk / deliveries for chunk in range(1, deliveries + 1)]
    bounds = (
        df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
    )[:-1]
    chunk_index = sum(
        (F.when(arrival_micros > bound, 1).otherwise(0) for bound in bounds), F.lit(0)
    )
    for chunk in range(len(bounds) + 1):
        df.filter(chunk_index == chunk).write.mode("append").parquet(input_dir)
        job_factory(read_file_stream(df.sparkSession, input_dir, df.schema)).drain()
