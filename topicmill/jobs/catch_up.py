"""Consume each configured consumer group's topic up to its end offsets, in one pass over the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from topicmill.functions.numbers import zero_if_null
from topicmill.operators.decode import decode_records
from topicmill.operators.joins import join_lookup
from topicmill.operators.offsets import initial_positions, group_positions
from topicmill.operators.outcomes import (
    OUTCOME_SCHEMA,
    RECEIVED,
    REJECTED,
    consumer_outcomes,
)
from topicmill.schemas import GROUP_PARTITION_KEY, PARTITION_KEY
from topicmill.sources.batch_table import BatchTable

_START_OFFSET_SCHEMA = "group_id string, topic string, partition_no int, start_reason string, from_offset bigint"
_GROUP_OUTCOME_SCHEMA = f"group_id string, {OUTCOME_SCHEMA}"
_POSITION_SCHEMA = (
    f"{_START_OFFSET_SCHEMA}, receipts bigint, rejects bigint, next_offset bigint"
)


class GroupCatchUp:
    """Batch consumer that stores all groups' receipts, rejects and positions under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.outcomes = BatchTable(spark, f"{folder}/outcomes", _GROUP_OUTCOME_SCHEMA)
        self.positions = BatchTable(spark, f"{folder}/positions", _POSITION_SCHEMA)
        self._starts = BatchTable(spark, f"{folder}/starts", _START_OFFSET_SCHEMA)

    def run(self, log: DataFrame, groups: DataFrame, commits: DataFrame) -> DataFrame:
        """Consume each group's unread records and return the progress per group and partition.

        Start offsets, outcomes and new positions are written in that order, labeled with the run
        number. If a run is interrupted between writes, the next one completes it without duplicates.
        """
        label = f"run-{self.positions.batch_count() + 1}"
        self._starts.replace(self._find_starts(log, groups, commits), label)
        start_offsets = self._starts.read()

        min_offsets = start_offsets.groupBy(*PARTITION_KEY).agg(
            F.min("from_offset").alias("earliest")
        )
        unread = join_lookup(log, min_offsets, PARTITION_KEY).filter(
            "record_offset >= earliest"
        )
        group_records = join_lookup(
            decode_records(unread), start_offsets, PARTITION_KEY
        )
        consumed = group_records.filter("record_offset >= from_offset")
        self.outcomes.append(
            consumer_outcomes(consumed, "group_id"), label, partition_by=["status"]
        )

        status = col("status")
        progress = (
            self.outcomes.read_batches(label)
            .groupBy(*GROUP_PARTITION_KEY)
            .agg(
                count_if(status == RECEIVED).alias("receipts"),
                count_if(status == REJECTED).alias("rejects"),
                (F.max("record_offset") + 1).alias("next_offset"),
            )
        )
        positions = start_offsets.join(
            progress, GROUP_PARTITION_KEY, "left"
        ).withColumns(
            {
                "receipts": zero_if_null("receipts"),
                "rejects": zero_if_null("rejects"),
                "next_offset": coalesce("next_offset", "from_offset"),
            }
        )
        self.positions.replace(positions, label)
        return self.positions.read()

    def _find_starts(
        self, log: DataFrame, groups: DataFrame, commits: DataFrame
    ) -> DataFrame:
        """Resolve start offsets: prefer a saved position, then a commit, then the group's start setting."""
        position = coalesce("next_offset", "current_offset")
        start_reason = when(position.isNotNull(), "committed").otherwise(
            col("start_reason")
        )
        return (
            initial_positions(log, groups)
            .join(group_positions(commits), GROUP_PARTITION_KEY, "left")
            # The full join keeps a saved position even if its group or its partition's records are absent.
            .join(
                self.positions.read().drop("start_reason"), GROUP_PARTITION_KEY, "full"
            )
            .select(
                *GROUP_PARTITION_KEY,
                start_reason.alias("start_reason"),
                coalesce(position, "first_offset").alias("from_offset"),
            )
        )
