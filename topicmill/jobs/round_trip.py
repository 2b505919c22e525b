"""Run the pipeline end to end, and reconcile produced and consumed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from topicmill.jobs.produce import produce
from topicmill.operators.offsets import partition_extents
from topicmill.operators.outcomes import RECEIVED, REJECTED
from topicmill.operators.routing import DEFAULT_PARTITIONS
from topicmill.schemas import PARTITION_KEY
from topicmill.sources.batch_table import BatchTable
from topicmill.sources.topic_log import TopicLog
from topicmill.streaming.consumer import consume

_JOB_NAME = "round-trip"
_POSITION_SCHEMA = (
    "group_id string, topic string, partition_no int, current_offset bigint"
)


def produce_and_consume(
    requests: DataFrame, folder: str, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Produce to ``folder/log``, stream it with a consumer group, and compare counts per partition.

    In a successful run, ``receipts`` and ``distinct_ids`` equal ``end_offset``, and ``rejects`` and
    ``lag`` are 0.
    """
    spark = requests.sparkSession
    log = TopicLog(spark, f"{folder}/log")
    produce(requests, log, partitions, label=_JOB_NAME)
    group = consume(spark, log.path, folder, group_id=_JOB_NAME)
    positions = BatchTable(spark, f"{folder}/positions", _POSITION_SCHEMA)
    positions.replace(group.positions(), _JOB_NAME)

    consumer_stats = (
        group.outcomes()
        .groupBy(*PARTITION_KEY)
        .agg(
            count_if(col("status") == RECEIVED).alias("receipts"),
            count_if(col("status") == REJECTED).alias("rejects"),
            count_distinct("id").alias("distinct_ids"),
            F.sum("seq_number").alias("seq_sum"),
        )
    )
    return (
        partition_extents(log.read())
        .join(consumer_stats, PARTITION_KEY, "left")
        .join(positions.read(), PARTITION_KEY, "left")
        .fillna(0)
        .selectExpr(
            *PARTITION_KEY,
            "end_offset",
            "receipts",
            "rejects",
            "distinct_ids",
            "seq_sum",
            "end_offset - current_offset AS lag",
        )
    )
