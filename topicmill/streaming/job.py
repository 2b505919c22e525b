"""Base class and helpers for streaming jobs: checkpointing, startup and exactly-once output."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicmill.session import default_settings, is_single_machine

# A query copies the session config on startup and must not pick up another query's settings.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output under ``folder``.

    Restarting a job with the same folder resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "5 seconds"), or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _QUERY_START_LOCK, default_settings(self.spark, self._settings()):
            writer = self._writer(*streams).queryName(self.folder).trigger(**trigger)
            return writer.option("checkpointLocation", self.checkpoint).start()

    def run(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams).awaitTermination()

    def close(self) -> None:
        """Mark the stopped streams as ended and flush any pending output."""
        # Accessing spark.streams also starts the coordinator needed to read state in a new session.
        if any(query.name == self.folder for query in self.spark.streams.active):
            raise RuntimeError(f"the job in {self.folder} is still running")

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def _settings(self) -> dict[str, str]:
        """Return the default Spark config for this query. Session settings take precedence."""
        if not is_single_machine(self.spark):
            return {}
        # Stateful shuffles are not coalesced, and every partition commits files in every batch.
        return {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }


def make_idempotent_batch_writer(
    write_fn: Callable[[DataFrame, str], bool],
) -> Callable[[DataFrame, int], None]:
    """Wrap a ``BatchTable`` write for ``foreachBatch``, which may replay a batch after a failure.

    An already committed batch is still evaluated so that Spark updates its state store.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_fn(batch_df, batch_label(batch_id)):
            batch_df.write.format("noop").mode("append").save()

    return write_batch


def batch_label(batch_id: int) -> str:
    """Return the label under which a micro-batch's output is stored."""
    return f"stream-{batch_id}"
