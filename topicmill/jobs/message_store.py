"""Maintain a table with the latest version of every message id."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from topicmill.jobs.quarantine import Quarantine
from topicmill.operators.decode import decode_records
from topicmill.operators.joins import (
    broadcast_if_small,
    join_lookup,
    prefilter_for_join,
)
from topicmill.operators.outcomes import RECEIVED, raw_bytes_where, record_status
from topicmill.schemas import POSITION_JOIN_KEY, TOPIC_LOG, column_names
from topicmill.session import run_concurrently, default_settings
from topicmill.sources.batch_table import BatchTable, new_batch_label
from topicmill.sources.scratch import stage_as_parquet

_MESSAGE_SCHEMA = (
    "topic string, id string, payload string, source string, seq_number bigint, "
    "produced_at timestamp, partition_no int, record_offset bigint, first_fetched timestamp"
)
_STORE_SCHEMA = f"{_MESSAGE_SCHEMA}, is_revision boolean"
_MERGE_KEY = ["id", "topic"]
_MESSAGE_FIELDS = ["id", "payload", "source", "seq_number", "produced_at"]
# Each task keeps one file open per status to avoid sorting payloads by status. With the row group
# size halved, the two writers buffer no more than a single default one would.
_CONCURRENT_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "parquet.block.size": str(64 * 2**20),
}


class MessageStore:
    """Merge-on-read table with one row per topic and id, stored under ``path/messages``.

    Invalid records are quarantined in ``path/set_aside``. Versions are compared without their
    payloads. A merge appends only changes, so each payload is stored once. Updating an existing id
    also adds a revision: a row without a payload that holds the id's first fetch time and
    supersedes its older versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.set_aside = Quarantine(spark, f"{path}/set_aside")
        self._table = BatchTable(spark, f"{path}/messages", _STORE_SCHEMA)

    def merge(self, records: DataFrame) -> None:
        """Upsert messages by topic and id. Merges are idempotent and order-independent.

        Undecodable records are quarantined, as are messages without an id (error ``no_id``).
        """
        is_valid = col("status") == RECEIVED
        observation = Observation()
        with default_settings(self.spark, _CONCURRENT_WRITE_CONF):
            decoded = stage_as_parquet(
                decode_records(records)
                .withColumn("error", coalesce("error", when(col("id") == "", "no_id")))
                .withColumns(raw_bytes_where(col("error").isNotNull()))
                .select(
                    *column_names(TOPIC_LOG), "error", *_MESSAGE_FIELDS, record_status()
                )
                .observe(observation, count_if(is_valid).alias("usable")),
                "status",
            )
        valid_records = decoded.filter(is_valid).withColumnRenamed(
            "fetched_at", "first_fetched"
        )
        invalid_records = decoded.filter(~is_valid).drop(*_MESSAGE_FIELDS, "status")
        comparison = self._compared(valid_records, observation.get.get("usable"))
        run_concurrently(
            self.spark,
            lambda: self._append_changes(valid_records, comparison),
            lambda: self.set_aside.add(invalid_records),
        )

    def compact(self) -> None:
        """Rewrite the store without superseded versions. Call when they make up a large share of it."""
        self._table.replace(
            self.read().withColumn("is_revision", lit(False)), new_batch_label()
        )

    def read(self) -> DataFrame:
        """Return the latest version of each id, with the time the id was first fetched."""
        stored = self._table.read()
        # In batches written without the ``is_revision`` column, any row may supersede another.
        revisions = stored.filter("is_revision IS NOT FALSE")
        revised_ids = stage_as_parquet(
            _summarize_versions(revisions, bool_or("is_revision").alias("is_revised"))
            .filter("is_revised OR versions > 1")
            .select(*_MERGE_KEY, "newest", "earliest")
        )
        return (
            stored.filter("payload IS NOT NULL")
            .join(broadcast_if_small(revised_ids), _MERGE_KEY, "left")
            .filter(col("newest").isNull() | (col("newest") <= _version_sort_key()))
            .withColumn("first_fetched", coalesce("earliest", "first_fetched"))
            .select(*column_names(_MESSAGE_SCHEMA))
        )

    def _compared(self, incoming: DataFrame, row_count: int | None) -> DataFrame:
        """Compare each id's latest incoming version with the store, and flag changes and conflicts."""
        existing = _summarize_versions(
            prefilter_for_join(self._table.read(), incoming, _MERGE_KEY, row_count)
        )
        existing = existing.select(
            *_MERGE_KEY, struct("newest", "earliest").alias("known")
        )
        is_existing = col("known").isNotNull()
        is_newer = ~is_existing | (col("newest") > col("known.newest"))
        return (
            _summarize_versions(incoming)
            .join(existing, _MERGE_KEY, "left")
            .select(
                *_MERGE_KEY,
                "newest",
                least("earliest", "known.earliest").alias("earliest"),
                is_existing.alias("is_known"),
                is_newer.alias("wins"),
                (is_newer | (col("earliest") < col("known.earliest"))).alias("changed"),
                (is_existing | (col("versions") > 1)).alias("contested"),
            )
        )

    def _append_changes(self, incoming: DataFrame, comparison: DataFrame) -> None:
        """Append new and updated messages, plus a revision row for each existing id that changed.

        A new id that occurs once is inserted as is, so the lookup holds only conflicting
        (``contested``) ids. If a merge mostly replays earlier ones, there are fewer changed ids,
        and those are used as the lookup instead.
        """
        observation = Observation()
        counts = (count_if(flag).alias(flag) for flag in ["changed", "contested"])
        lookup = stage_as_parquet(
            comparison.observe(observation, *counts).filter("contested")
        )
        how = "left"
        if not observation.get.get("changed"):
            return
        if observation.get["changed"] < observation.get["contested"]:
            lookup = stage_as_parquet(comparison.filter("changed"))
            how = "inner"

        upserts = (
            join_lookup(
                incoming,
                lookup.select(*_MERGE_KEY, "newest", "earliest", "wins"),
                _MERGE_KEY,
                how,
            )
            .filter(
                col("newest").isNull()
                | (col("wins") & (col("newest") == _version_sort_key()))
            )
            .withColumn("first_fetched", coalesce("earliest", "first_fetched"))
            .select(*column_names(_MESSAGE_SCHEMA), lit(False).alias("is_revision"))
        )
        revisions = lookup.filter("is_known AND changed").selectExpr(
            *_MERGE_KEY, "newest.*", "earliest AS first_fetched", "true AS is_revision"
        )
        changes = upserts.unionByName(revisions, allowMissingColumns=True)
        self._table.append(changes.dropna(subset=POSITION_JOIN_KEY), new_batch_label())


def _version_sort_key() -> Column:
    """Order versions by ``produced_at`` (nulls first), partition and offset; the highest is the latest."""
    return struct("produced_at", "partition_no", "record_offset")


def _summarize_versions(versions: DataFrame, *extra_aggs: Column) -> DataFrame:
    return versions.groupBy(*_MERGE_KEY).agg(
        F.max(_version_sort_key()).alias("newest"),
        F.min("first_fetched").alias("earliest"),
        count("*").alias("versions"),
        *extra_aggs,
    )
