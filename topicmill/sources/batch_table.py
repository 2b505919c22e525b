"""Output tables with atomic, idempotent batch writes.

``foreachBatch`` and job retries may deliver the same rows twice, and a plain append can fail
partway through. Each write therefore goes to a hidden staging directory and is committed by a
rename. Its label is the idempotency key: a label that is already committed is skipped. Like
Structured Streaming checkpoints, this requires atomic renames and a single writer at a time.

Batches are numbered consecutively and looked up by path. This avoids listing the directory, so
the cost of a write is roughly independent of the number of existing batches.

Nothing is ever deleted. Superseded batches and orphaned directories in ``_pending`` are left to
the storage system's retention policy.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.joins import prefilter_for_join
from topicmill.sources import files
from topicmill.sources.tables import empty_table

_BATCH_PREFIX = "batch="
_WRITE_OPTIONS = {
    # The atomic rename already marks a batch as complete, so no _SUCCESS file is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Keys and values are nearly unique, so Parquet would build dictionaries only to discard them.
    "parquet.enable.dictionary#record_key": "false",
    "parquet.enable.dictionary#record_value": "false",
}


def new_batch_label() -> str:
    """Generate a unique label for a write that is never a retry of an earlier one."""
    return uuid.uuid4().hex


class BatchTable:
    """A directory of labelled batches, each committed atomically."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self._known_count = 0

    def batch_count(self) -> int:
        """Return the number of committed batches, by exponential search from the cached count."""

        def is_missing(batch_number: int) -> bool:
            return not files.exists(self.spark, self._folder(batch_number))

        low, step = self._known_count, 1
        while not is_missing(low + step - 1):
            low, step = low + step, 2 * step
        if low == 0 and any(
            _BATCH_PREFIX in name for name in files.list_names(self.spark, self.path)
        ):
            raise RuntimeError(f"{self.path} holds batches, but not {self._folder(0)}")
        self._known_count = bisect_left(
            range(low + step - 1), True, low, key=is_missing
        )
        return self._known_count

    def number_of(self, label: str) -> int | None:
        """Return the label's batch number, ignoring stale index entries from interrupted writes."""
        for batch_number in map(
            int, files.list_names(self.spark, f"{self.path}/_labels/{label}")
        ):
            if self.label_of(batch_number) == label:
                return batch_number
        return None

    def label_of(self, batch_number: int) -> str | None:
        """Return the label of the given batch."""
        return self._about(batch_number).get("label")

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return self.number_of(label) is not None

    def append(
        self,
        df: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        note: object = None,
    ) -> bool:
        """Append a batch. Return False without writing if the label is already committed."""
        return self._write(df, label, partition_by, replaces=False, note=note)

    def last_note(self) -> object:
        """Return the JSON metadata stored as the latest batch's ``note``, if any."""
        count = self.batch_count()
        return self._about(count - 1).get("note") if count else None

    def replace(self, df: DataFrame, label: str) -> bool:
        """Overwrite the table with ``df``, which may be derived from its current contents."""
        return self._write(df, label, (), replaces=True, note=None)

    def read(self) -> DataFrame:
        """Read the current snapshot: the latest overwrite and all subsequent appends."""
        return self.read_numbers(self._live_batches())

    def read_batches(self, *labels: str) -> DataFrame:
        """Read the batches with the given labels."""
        batch_numbers = map(self.number_of, labels)
        return self.read_numbers(
            [number for number in batch_numbers if number is not None]
        )

    def read_numbers(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Read the batches with the given numbers."""
        if not batch_numbers:
            return empty_table(self.spark, self.schema)
        batch_paths = list(map(self._folder, batch_numbers))
        df = self.spark.read.load(
            batch_paths, self.file_format, self.schema, basePath=self.path
        )
        return df.drop("batch")

    def _folder(self, batch_number: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_number:010d}"

    def _about(self, batch_number: int) -> dict:
        return (
            files.read_json_file(self.spark, f"{self._folder(batch_number)}/_about")
            or {}
        )

    def _live_batches(self) -> range:
        count = self.batch_count()
        return range(self._about(count - 1)["first_live"] if count else 0, count)

    def _write(
        self,
        df: DataFrame,
        label: str,
        partition_by: Sequence[str],
        replaces: bool,
        note: object,
    ) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, - and _, not {label!r}"
            )
        if self.has(label):
            return False
        active = self._live_batches()
        staging_path = f"{self.path}/_pending/{new_batch_label()}"
        df.write.partitionBy(*partition_by).save(
            staging_path, self.file_format, **_WRITE_OPTIONS
        )
        metadata = {
            "label": label,
            "first_live": active.stop if replaces else active.start,
            "note": note,
        }
        files.write_json_file(self.spark, f"{staging_path}/_about", metadata)
        files.make_folder(self.spark, f"{self.path}/_labels/{label}/{active.stop}")
        # The commit fails without adding data if a concurrent writer has used this batch number.
        files.rename(self.spark, staging_path, self._folder(active.stop))
        return True


class MergeTable(BatchTable):
    """A keyed merge-on-read table whose upsert cost scales with the update, not the table size.

    ``combine`` aggregates all rows for a key into one. It must preserve the table schema and
    produce the same result regardless of how its input is batched. Updates are appended and
    merged on read; after ``max_batches`` batches the table is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        max_batches: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.combine = combine
        self.max_batches = max_batches

    def merge(self, updates_df: DataFrame, label: str) -> bool:
        """Upsert rows by key. Return False if the label is already committed."""
        if len(self._live_batches()) < self.max_batches:
            return self.append(self.combine(updates_df), label)
        return self.replace(self.combine(super().read().unionByName(updates_df)), label)

    def compact(self) -> None:
        """Rewrite the table as a single merged batch so that reads need no shuffle."""
        if len(self._live_batches()) > 1:
            self.replace(self.read(), new_batch_label())

    def read(self) -> DataFrame:
        """Read the merged table, with one row per key."""
        batches = self._live_batches()
        stored_df = self.read_numbers(batches)
        return self.combine(stored_df) if len(batches) > 1 else stored_df

    def read_matching(self, keys_df: DataFrame, join_keys: list[str]) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``; efficient when ``keys_df`` is small."""
        return self.combine(prefilter_for_join(super().read(), keys_df, join_keys))
