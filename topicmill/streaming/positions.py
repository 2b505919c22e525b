"""Track consumer group positions and lag from offset commits that may be late or duplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from topicmill.operators.offsets import last_committed_offset
from topicmill.schemas import (
    GROUP_PARTITION_KEY,
    PARTITION_KEY,
    POSITION_KEY,
    column_names,
)
from topicmill.sources.batch_table import BatchTable, MergeTable
from topicmill.streaming.job import StreamJob, make_idempotent_batch_writer

_POSITIONS_SCHEMA = (
    "group_id string, topic string, partition_no int, current_offset bigint, "
    "committed_at timestamp, commit_id bigint, member_id string, highest_offset bigint"
)
_LAG_SCHEMA = (
    "group_id string, topic string, partitions bigint, behind_partitions bigint, "
    "total_lag bigint, max_lag bigint, worst_partition int"
)


class GroupPositions(StreamJob):
    """Upsert commits into a positions table. Offset rewinds move a position; stale commits do not."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        # The table size is independent of message volume, so every merge can rewrite it.
        self._positions = MergeTable(
            spark,
            f"{folder}/positions",
            _POSITIONS_SCHEMA,
            self._last_commits,
            max_batches=1,
        )

    def result(self) -> DataFrame:
        """Return the latest commit and highest committed offset for each group and partition."""
        return self._positions.read()

    def _writer(self, commits_df: DataFrame) -> DataStreamWriter:
        offset = col("committed_offset")
        positions_df = commits_df.withColumns(
            {"current_offset": offset, "highest_offset": offset}
        )
        return positions_df.select(
            *column_names(_POSITIONS_SCHEMA)
        ).writeStream.foreachBatch(make_idempotent_batch_writer(self._positions.merge))

    @staticmethod
    def _last_commits(positions_df: DataFrame) -> DataFrame:
        latest_commit = F.max(
            struct("committed_at", "commit_id", "current_offset", "member_id")
        )
        return (
            positions_df.groupBy(*GROUP_PARTITION_KEY)
            .agg(
                latest_commit.alias("last"),
                F.max("highest_offset").alias("highest_offset"),
            )
            .select("*", "last.*")
            .select(*column_names(_POSITIONS_SCHEMA))
        )


class ConsumerLagMonitor(StreamJob):
    """Refresh a table of lag per group and topic whenever records or commits arrive.

    Both streams feed one aggregation, whose state has one row per partition end offset (with a null
    group) and one per group position. State size scales with partitions, not message volume.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lag = BatchTable(spark, f"{folder}/lag", _LAG_SCHEMA)

    def result(self) -> DataFrame:
        """Return the consumer lag as of the latest micro-batch."""
        return self._lag.read()

    def _writer(self, records_df: DataFrame, commits_df: DataFrame) -> DataStreamWriter:
        offsets_df = (
            records_df.select(*POSITION_KEY)
            .unionByName(commits_df, allowMissingColumns=True)
            .groupBy(*GROUP_PARTITION_KEY)
            .agg(
                (F.max("record_offset") + 1).alias("end"),
                last_committed_offset().alias("position"),
            )
        )
        write_batch = make_idempotent_batch_writer(self._refresh)
        return offsets_df.writeStream.outputMode("complete").foreachBatch(write_batch)

    def _refresh(self, offsets_df: DataFrame, label: str) -> bool:
        lag = col("lag")
        lag_summary_df = (
            offsets_df.withColumn(
                "end", F.max("end").over(Window.partitionBy(*PARTITION_KEY))
            )
            .withColumn("lag", col("end") - col("position"))
            .filter(lag.isNotNull())
            .groupBy("group_id", "topic")
            .agg(
                count("*").alias("partitions"),
                count_if(lag > 0).alias("behind_partitions"),
                F.sum(lag).alias("total_lag"),
                F.max(lag).alias("max_lag"),
                min_by("partition_no", struct(-lag, "partition_no")).alias(
                    "worst_partition"
                ),
            )
        )
        return self._lag.replace(lag_summary_df, label)
