"""Raise an alert for each acknowledged message that misses its delivery deadline."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from topicmill.functions.numbers import floor_div
from topicmill.functions.times import MINUTE
from topicmill.sources import files
from topicmill.sources.batch_table import BatchTable
from topicmill.streaming.job import StreamJob, batch_label

_EVENTS_SCHEMA = "topic string, key binary, request_id bigint, at bigint, batch_id bigint, kind string"
_ALERTS_SCHEMA = "message_id string, topic string, request_id bigint, started_at timestamp, deadline timestamp"
# Event kinds: a fetched record, an acknowledged write, or any other write (only advances time).
_SIGHTING = "sighting"
_WRITE = "write"
_TICK = "tick"
_CLOSING_LABEL = "closed"
_MAX_TIMESTAMP = 2**62


class _StreamProgress(NamedTuple):
    """The event-time watermark of each stream and the earliest batch that is still needed."""

    writes: int = -_MAX_TIMESTAMP
    records: int = -_MAX_TIMESTAMP
    first_batch: int = 0


class DeliveryDeadlineMonitor(StreamJob):
    """Join send outcomes (ordered by start time) with records (ordered by fetch time).

    A write is delivered if a record with the same topic and its message ID as key is fetched within
    ``timeout_micros`` of its start. Either stream may run ahead of the other or be idle. Events
    are stored once, on arrival. Each write is evaluated once, when the record watermark passes its
    deadline, and batches that have expired for both streams are never read again.

    Spark's stream-stream outer join would keep every duplicate of a hot key in one task's state,
    and could not flush its remaining rows when the streams end.
    """

    def __init__(self, spark: SparkSession, folder: str, timeout_micros: int = MINUTE):
        super().__init__(spark, folder)
        self.limit = timeout_micros
        self._events = BatchTable(spark, f"{folder}/events", _EVENTS_SCHEMA)
        self._alerts = BatchTable(spark, f"{folder}/alerts", _ALERTS_SCHEMA)

    def result(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._alerts.read()

    def close(self) -> None:
        """Permanently close the stopped job and report all pending unmatched writes as overdue."""
        super().close()
        batch_count = self._events.batch_count()
        if batch_count:
            self._judge_batch(batch_count - 1)
        progress = self._clocks_after(batch_count - 1)
        alerts_df = self._overdue(
            progress, progress._replace(records=_MAX_TIMESTAMP), batch_count
        )
        self._alerts.append(alerts_df, _CLOSING_LABEL)

    def _writer(
        self, outcomes_df: DataFrame, records_df: DataFrame
    ) -> DataStreamWriter:
        if self._alerts.has(_CLOSING_LABEL):
            raise RuntimeError(
                f"the streams in {self.folder} were closed and cannot go on"
            )
        write_events_df = outcomes_df.select(
            "topic",
            when(col("ok"), col("message_id").cast("binary")).alias("key"),
            "request_id",
            unix_micros("started_at").alias("at"),
            when(col("ok"), _WRITE).otherwise(_TICK).alias("kind"),
        )
        fetch_events_df = records_df.select(
            "topic",
            col("record_key").alias("key"),
            unix_micros("fetched_at").alias("at"),
            lit(_SIGHTING).alias("kind"),
        )
        events_df = write_events_df.unionByName(
            fetch_events_df, allowMissingColumns=True
        )
        return events_df.writeStream.foreachBatch(self._take_batch)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        self._events.append(events_df, batch_label(batch_id))
        self._judge_batch(batch_id)

    def _judge_batch(self, batch_id: int) -> None:
        previous = self._clocks_after(batch_id - 1)
        current = self._clocks_after(batch_id)
        self._alerts.append(
            self._overdue(previous, current, batch_id), batch_label(batch_id)
        )

    def _clocks_after(self, batch_id: int) -> _StreamProgress:
        """Return the stream progress after a batch, computed once from its events and persisted."""
        if batch_id < 0:
            return _StreamProgress()
        path = f"{self.folder}/clocks/{batch_id}"
        if cached_progress := files.read_json_file(self.spark, path):
            return _StreamProgress(*cached_progress)
        events_df = self._events.read_numbers([batch_id])
        max_event_times = dict(
            events_df.groupBy(col("kind") == _SIGHTING).max("at").collect()
        )
        write_watermark, record_watermark, first_batch = self._clocks_after(
            batch_id - 1
        )
        write_watermark = max(
            write_watermark, max_event_times.get(False, write_watermark)
        )
        record_watermark = max(
            record_watermark, max_event_times.get(True, record_watermark)
        )
        expiry_cutoff = min(write_watermark, record_watermark - self.limit)
        while (
            first_batch < batch_id
            and max(self._clocks_after(first_batch)[:2]) < expiry_cutoff
        ):
            first_batch += 1
        files.write_json_file(
            self.spark, path, [write_watermark, record_watermark, first_batch]
        )
        return _StreamProgress(write_watermark, record_watermark, first_batch)

    def _overdue(
        self, previous: _StreamProgress, current: _StreamProgress, batch_id: int
    ) -> DataFrame:
        """Return unmatched writes whose deadline passed in this batch or before they arrived."""
        event_time = col("at")
        kind = col("kind")
        is_new = col("batch_id") == batch_id
        events_df = self._events.read_numbers(
            range(previous.first_batch, self._events.batch_count())
        )
        # The latest writes may be redelivered, so keep them in range for deduplication.
        is_recent = (
            event_time >= min(previous.writes, previous.records - self.limit)
        ) | is_new
        due_writes_df = (
            events_df.filter(
                (kind == _WRITE)
                & is_recent
                & (event_time < current.records - self.limit)
            )
            .groupBy("key", "topic", "request_id", "at")
            .agg(F.min("batch_id").alias("batch_id"))
            .filter((event_time >= previous.records - self.limit) | is_new)
        )

        # A `limit`-long window containing any record of a bucket also contains its first or last.
        fetch_buckets_df = (
            events_df.filter(
                (kind == _SIGHTING)
                & is_recent
                & (event_time <= current.writes + self.limit)
            )
            .groupBy("key", "topic", floor_div(event_time, self.limit))
            .agg(F.min(event_time).alias("first"), F.max(event_time).alias("last"))
        )
        deadline = event_time + self.limit
        is_on_time = col("first").between(event_time, deadline) | col("last").between(
            event_time, deadline
        )
        return (
            due_writes_df.join(fetch_buckets_df, ["key", "topic"], "left")
            .groupBy("key", "topic", "request_id", "at")
            .agg(bool_or(is_on_time).alias("met"))
            .filter("met IS NOT TRUE")
            .select(
                col("key").cast("string").alias("message_id"),
                "topic",
                "request_id",
                timestamp_micros(event_time).alias("started_at"),
                timestamp_micros(deadline).alias("deadline"),
            )
        )
