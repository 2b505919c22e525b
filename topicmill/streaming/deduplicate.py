"""Deduplicate a message stream by topic and message ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, current_timestamp, struct, when
from pyspark.sql.streaming import DataStreamWriter

from topicmill.operators.decode import messages
from topicmill.schemas import column_names
from topicmill.sources.batch_table import BatchTable
from topicmill.streaming.job import StreamJob, make_idempotent_batch_writer

_DEDUPLICATED_SCHEMA = (
    "topic string, partition_no int, record_offset bigint, fetched_at timestamp, id string, "
    "seq_number bigint, produced_at timestamp"
)
# IDs never expire, so state is stored on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Deduplicator(StreamJob):
    """Keep the first message per topic and ID, with no time limit, and all messages without an ID.

    This uses an aggregation because ``dropDuplicates`` would keep an arbitrary duplicate within
    a micro-batch and shuffle every duplicate of a hot key to one task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._kept = BatchTable(spark, f"{folder}/kept", _DEDUPLICATED_SCHEMA)

    def result(self) -> DataFrame:
        """Return the deduplicated messages."""
        return self._kept.read()

    def _writer(self, records_df: DataFrame) -> DataStreamWriter:
        fallback_key = concat_ws(":", "partition_no", "record_offset")
        sort_key = struct(
            "fetched_at", "partition_no", "record_offset", "seq_number", "produced_at"
        )
        deduplicated_df = (
            messages(records_df)
            # current_timestamp() is constant within a micro-batch and stable across retries.
            .withColumn("batch_time", current_timestamp())
            .groupBy(
                "id",
                "topic",
                when(col("id") == "", fallback_key).alias("place_without_id"),
            )
            .agg(
                F.min(sort_key).alias("first"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
            .select("topic", "id", "first.*")
            .select(*column_names(_DEDUPLICATED_SCHEMA))
        )
        return deduplicated_df.writeStream.outputMode("update").foreachBatch(
            make_idempotent_batch_writer(self._kept.append)
        )

    def _settings(self) -> dict[str, str]:
        return super()._settings() | _ROCKSDB_STATE_STORE_CONF
