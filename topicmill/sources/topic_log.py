"""A topic log stored as an appendable Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topicmill.schemas import PARTITION_KEY, TOPIC_LOG, column_names
from topicmill.sources import files
from topicmill.sources.batch_table import BatchTable, new_batch_label

# Record provenance. These are stored as separate columns, never in the record value, and are null
# where not applicable.
_ORIGIN_SCHEMA = (
    "request_id bigint, batch_id bigint, seq_number bigint, "
    "old_topic string, old_partition int, old_offset bigint"
)
_END_OFFSETS_SCHEMA = "topic string, partition_no int, end_offset bigint"
_MAX_TRACKED_TOPICS = 256


class TopicLog:
    """A record log stored under ``path``, optionally extending ``base``.

    ``base`` is an existing log that is treated as read-only and is not copied.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base
        self.appended = BatchTable(spark, path, f"{TOPIC_LOG}, {_ORIGIN_SCHEMA}")
        self.stored_ends = self.side_table("end_offsets", _END_OFFSETS_SCHEMA)

    def side_table(self, name: str, schema: str) -> BatchTable:
        """Return an auxiliary table stored with the log but hidden from readers of its records."""
        return BatchTable(self.spark, f"{self.path}/_{name}", schema)

    def append(self, records_df: DataFrame, label: str) -> None:
        """Append records with assigned partitions and offsets, unless the label is committed.

        Columns outside the record and provenance schemas are dropped.
        """
        self.appended.append(self._stored_columns(records_df), label)

    def batch(self, label: str) -> DataFrame:
        """Read the records appended under this label, including provenance columns."""
        return self.appended.read_batches(label)

    def read(self) -> DataFrame:
        """Read all records. Provenance columns are available through ``appended``."""
        records_df = self.appended.read().select(*column_names(TOPIC_LOG))
        return (
            records_df
            if self.base is None
            else records_df.union(self.base.select(*records_df.columns))
        )

    def end_offsets(self) -> DataFrame | None:
        """Return the next offset of every partition ever written to, or None for a new log.

        Offsets are computed incrementally. The result is stored with the number of batches it
        covers as its label, so each record is scanned only once across repeated appends.
        """
        batch_count = self.appended.batch_count()
        snapshot_count = self.stored_ends.batch_count()
        if snapshot_count:
            processed_count = int(self.stored_ends.label_of(snapshot_count - 1))
            unprocessed_df = self.appended.read_numbers(
                range(processed_count, batch_count)
            )
        elif batch_count or self.base is not None:
            unprocessed_df = self.read()
        else:
            return None
        next_offsets_df = unprocessed_df.select(
            *PARTITION_KEY, col("record_offset") + 1
        )
        self.store_end_offsets(self.stored_ends.read().union(next_offsets_df))
        return self.stored_ends.read()

    def ends_of(self, topic: str) -> list[int]:
        """Return a topic's end offsets by partition. Needs no Spark job after ``append_dealt``."""
        cached_offsets = self._noted_ends()
        if topic in cached_offsets:
            return cached_offsets[topic]
        if (end_offsets_df := self.end_offsets()) is None:
            return []
        offsets = dict(
            end_offsets_df.filter(col("topic") == topic).drop("topic").collect()
        )
        return [
            offsets.get(partition, 0)
            for partition in range(max(offsets, default=-1) + 1)
        ]

    def append_dealt(
        self, records_df: DataFrame, topic: str, new_end_offsets: list[int]
    ) -> None:
        """Append one topic's records and cache the caller's end offsets in the batch metadata."""
        other_entries = [
            entry for entry in self._noted_ends().items() if entry[0] != topic
        ]
        cached_offsets = dict(
            [(topic, new_end_offsets), *other_entries[: _MAX_TRACKED_TOPICS - 1]]
        )
        self.appended.append(
            self._stored_columns(records_df), new_batch_label(), note=cached_offsets
        )

    def _noted_ends(self) -> dict[str, list[int]]:
        """Return the end offsets cached in the latest batch. Any other append invalidates them."""
        return self.appended.last_note() or {}

    def _stored_columns(self, records_df: DataFrame) -> DataFrame:
        schema_columns = column_names(self.appended.schema)
        return records_df.select(
            *(name for name in schema_columns if name in records_df.columns)
        )

    def store_end_offsets(self, end_offsets_df: DataFrame) -> None:
        """Persist each partition's maximum ``end_offset`` so that it survives record deletion."""
        max_offsets_df = end_offsets_df.groupBy(*PARTITION_KEY).agg(
            F.max("end_offset").alias("end_offset")
        )
        self.stored_ends.replace(max_offsets_df, str(self.appended.batch_count()))
