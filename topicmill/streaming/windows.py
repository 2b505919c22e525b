"""Streaming aggregations over time windows."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from topicmill.functions.numbers import BIGINT_MAX
from topicmill.functions.text import byte_length
from topicmill.functions.times import (
    MINUTE,
    SECOND,
    micros_between,
    time_bucket_index,
    time_bucket_start,
)
from topicmill.operators.decode import decode_records, messages, timestamped_messages
from topicmill.schemas import TOPIC_LOG, column_names
from topicmill.sources.batch_table import BatchTable, MergeTable
from topicmill.streaming.job import StreamJob, batch_label, make_idempotent_batch_writer

# How far out of order fetch times may be across micro-batches before a record counts as late.
DEFAULT_WATERMARK_DELAY = MINUTE


class Throughput(StreamJob):
    """Count records and bytes per topic in one-minute tumbling windows of record time.

    Records can arrive days late and must still be counted, so no window can ever be evicted. Each
    micro-batch is therefore merged into the output table instead of Spark's state store.
    """

    _SCHEMA = (
        "topic string, window_start timestamp, records bigint, value_bytes bigint, "
        "late_records bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, late_after: int = MINUTE):
        super().__init__(spark, folder)
        self.late_after = late_after
        self._counts = MergeTable(spark, f"{folder}/counts", self._SCHEMA, self._add_up)

    def result(self) -> DataFrame:
        """Return one row per topic and non-empty one-minute window."""
        return self._counts.read()

    def _writer(self, records_df: DataFrame) -> DataStreamWriter:
        is_late = micros_between("record_ts", "fetched_at") > self.late_after
        counts_df = records_df.select(
            "topic",
            time_bucket_start("record_ts", MINUTE).alias("window_start"),
            lit(1).alias("records"),
            byte_length("record_value").alias("value_bytes"),
            is_late.cast("bigint").alias("late_records"),
        )
        return counts_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(self._counts.merge)
        )

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ["records", "value_bytes", "late_records"]
        )
        return counts_df.groupBy("topic", "window_start").agg(*sum_exprs)


class LatencyWindows(StreamJob):
    """Aggregate latency per topic in ten-minute windows of fetch time, sliding every five minutes.

    Like ``Throughput``, this job merges each micro-batch into its output table, so partial results
    are visible for the latest windows and late records are always counted.
    """

    _SCHEMA = (
        "topic string, window_start timestamp, messages bigint, slow_messages bigint, "
        "total_us double, max_us bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, slow_above: int = SECOND):
        super().__init__(spark, folder)
        self.slow_above = slow_above
        self._windows = MergeTable(
            spark, f"{folder}/windows", self._SCHEMA, self._add_up
        )

    def result(self) -> DataFrame:
        """Return one row per topic and window that contains timestamped messages."""
        cols = "topic", "window_start", "messages", "slow_messages"
        return self._windows.read().selectExpr(
            *cols, "total_us / messages AS mean_us", "max_us"
        )

    def _writer(self, records_df: DataFrame) -> DataStreamWriter:
        latency = col("latency_us")
        windows_df = timestamped_messages(records_df).select(
            "topic",
            window("fetched_at", "10 minutes", "5 minutes")["start"].alias(
                "window_start"
            ),
            lit(1).alias("messages"),
            (latency > self.slow_above).cast("bigint").alias("slow_messages"),
            latency.cast("double").alias("total_us"),
            latency.alias("max_us"),
        )
        return windows_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(self._windows.merge)
        )

    @staticmethod
    def _add_up(windows_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ["messages", "slow_messages", "total_us"]
        )
        max_latency = F.max("max_us").alias("max_us")
        return windows_df.groupBy("topic", "window_start").agg(*sum_exprs, max_latency)


class _FinalizedWindowJob(StreamJob):
    """Base class for jobs that emit each window once, after the watermark passes its end.

    The watermark is the latest fetch time minus ``delay`` microseconds. Spark's built-in
    watermarking silently drops late records, so this class routes them to a ``late_records`` table
    and persists the open windows and the watermark between micro-batches.
    """

    _SCHEMA: str
    _CLOSING_LABEL = "closed"

    def __init__(self, spark: SparkSession, folder: str, delay: int):
        super().__init__(spark, folder)
        self.delay = delay
        self._output = BatchTable(spark, f"{folder}/output", self._SCHEMA)
        self._windows = BatchTable(
            spark, f"{folder}/windows", f"{self._SCHEMA}, watermark bigint"
        )
        self._late = BatchTable(spark, f"{folder}/late", TOPIC_LOG)

    def result(self) -> DataFrame:
        """Return the output rows of all finalized windows."""
        return self._output.read()

    def late_records(self) -> DataFrame:
        """Return the raw records that arrived too late to be aggregated."""
        return self._late.read()

    def close(self) -> None:
        """Permanently close the stopped stream and flush the remaining open windows."""
        super().close()
        if batch_count := self._windows.batch_count():
            self._write_finished(self._windows.label_of(batch_count - 1))
        open_df = self._windows.read().filter(self._last_instant() >= self._watermark())
        self._output.append(
            self._report(open_df.drop("watermark")), self._CLOSING_LABEL
        )

    def _writer(self, records_df: DataFrame) -> DataStreamWriter:
        if self._output.has(self._CLOSING_LABEL):
            raise RuntimeError(
                f"the stream in {self.folder} was closed and cannot go on"
            )
        return records_df.writeStream.foreachBatch(self._take_batch)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        watermark = self._watermark()
        is_late = self._due_by(col("fetched_at")) < watermark
        self._late.append(batch_df.filter(is_late), label)
        on_time_df = batch_df.filter(~is_late)
        on_time_df = on_time_df.withColumn(
            "watermark", unix_micros("fetched_at") - self.delay
        )
        open_df = self._windows.read().filter(self._last_instant() >= watermark)
        self._windows.replace(
            self._merged(self._pieces(on_time_df).unionByName(open_df)), label
        )
        self._write_finished(label)

    def _write_finished(self, label: str) -> None:
        finalized_df = self._windows.read().filter(
            self._last_instant() < self._watermark()
        )
        self._output.append(self._report(finalized_df.drop("watermark")), label)

    def _watermark(self) -> int:
        max_watermark = coalesce(F.max("watermark"), lit(-BIGINT_MAX))
        return self._windows.read().agg(max_watermark).first()[0]

    @abstractmethod
    def _pieces(self, records_df: DataFrame) -> DataFrame:
        """Convert records to partial aggregates that match the window state schema."""

    @abstractmethod
    def _merged(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per window."""

    @abstractmethod
    def _last_instant(self) -> Column:
        """Return the inclusive end of a window, in epoch microseconds."""

    @abstractmethod
    def _due_by(self, fetched_at: Column) -> Column:
        """Return the highest watermark at which no window the record could join is finalized."""

    def _report(self, windows_df: DataFrame) -> DataFrame:
        """Return the output rows for finalized windows."""
        return windows_df


class RejectAlerts(_FinalizedWindowJob):
    """Emit an alert per topic and five-minute window of fetch time with too many rejected records.

    An alert requires at least ``min_rejects`` rejects and a reject rate of at least ``1 / one_in``.
    """

    _SCHEMA = (
        "topic string, window_start timestamp, records bigint, rejects bigint, "
        "first_reject_at timestamp"
    )
    _LENGTH = 5 * MINUTE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_rejects: int = 3,
        one_in: int = 5,
        delay: int = DEFAULT_WATERMARK_DELAY,
    ):
        super().__init__(spark, folder, delay)
        self.min_rejects = min_rejects
        self.one_in = one_in

    def _pieces(self, records_df: DataFrame) -> DataFrame:
        is_reject = col("error").isNotNull()
        return decode_records(records_df).select(
            "topic",
            time_bucket_start("fetched_at", self._LENGTH).alias("window_start"),
            lit(1).alias("records"),
            is_reject.cast("bigint").alias("rejects"),
            when(is_reject, col("fetched_at")).alias("first_reject_at"),
            "watermark",
        )

    def _merged(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("topic", "window_start").agg(
            F.sum("records").alias("records"),
            F.sum("rejects").alias("rejects"),
            F.min("first_reject_at").alias("first_reject_at"),
            F.max("watermark").alias("watermark"),
        )

    def _last_instant(self) -> Column:
        return self._due_by(col("window_start"))

    def _due_by(self, fetched_at: Column) -> Column:
        return (
            unix_micros(time_bucket_start(fetched_at, self._LENGTH)) + self._LENGTH - 1
        )

    def _report(self, windows_df: DataFrame) -> DataFrame:
        rejects = col("rejects")
        meets_rate_threshold = rejects * self.one_in >= col("records")
        return windows_df.filter((rejects >= self.min_rejects) & meets_rate_threshold)


class TrafficBursts(_FinalizedWindowJob):
    """Sessionize messages per topic and source; inactivity over ``gap`` microseconds ends a burst."""

    _SCHEMA = (
        "topic string, source string, first_at timestamp, last_at timestamp, messages bigint, "
        "sequence_starts bigint, max_seq bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: int = 30 * SECOND,
        delay: int = DEFAULT_WATERMARK_DELAY,
    ):
        super().__init__(spark, folder, delay)
        self.gap = gap

    def _pieces(self, records_df: DataFrame) -> DataFrame:
        """Pre-aggregate into ``gap``-sized buckets to reduce rows; a bucket never spans two bursts."""
        per_message_df = messages(records_df).select(
            "topic",
            "source",
            col("fetched_at").alias("first_at"),
            col("fetched_at").alias("last_at"),
            lit(1).alias("messages"),
            (col("seq_number") == 0).cast("bigint").alias("sequence_starts"),
            col("seq_number").alias("max_seq"),
            "watermark",
        )
        return self._add_up(
            per_message_df.withColumn("burst", time_bucket_index("last_at", self.gap))
        )

    def _merged(self, partials_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("topic", "source").orderBy("first_at")
        preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        is_new_burst = unix_micros("first_at") > F.max(self._last_instant()).over(
            preceding_rows
        )
        flagged_df = partials_df.withColumn("after_pause", is_new_burst)
        return self._add_up(
            flagged_df.withColumn("burst", count_if("after_pause").over(window_spec))
        )

    @staticmethod
    def _add_up(partials_df: DataFrame) -> DataFrame:
        aggregated_df = partials_df.groupBy("topic", "source", "burst").agg(
            F.min("first_at").alias("first_at"),
            *(F.max(name).alias(name) for name in ["last_at", "max_seq", "watermark"]),
            *(F.sum(name).alias(name) for name in ["messages", "sequence_starts"]),
        )
        return aggregated_df.drop("burst")

    def _last_instant(self) -> Column:
        return unix_micros("last_at") + self.gap

    def _due_by(self, fetched_at: Column) -> Column:
        return unix_micros(fetched_at)
