"""Copy topics into new, evenly partitioned ones, and maintain a map from old to new positions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from topicmill.operators.offsets import exclude_stored_positions
from topicmill.operators.ordered import (
    preceding_sum,
    sampled_block,
    with_preceding_aggregates,
)
from topicmill.operators.routing import DEFAULT_PARTITIONS, route_records
from topicmill.schemas import POSITION_KEY
from topicmill.sources.batch_table import new_batch_label
from topicmill.sources.topic_log import TopicLog

_OLD_POSITION_COLUMNS = ["old_topic", "old_partition", "old_offset"]
_NEW_POSITION_COLUMNS = ["new_topic", "new_partition", "new_offset"]
_POSITION_MAP_SCHEMA = (
    "topic string, partition_no int, record_offset bigint, "
    "new_topic string, new_partition int, new_offset bigint"
)


def republish(
    log: DataFrame,
    target: TopicLog,
    suffix: str = ".replay",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Copy each topic's records, unchanged, to a topic with the same name plus ``suffix``.

    Records are distributed round-robin, ordered by offset and then partition, so those that share
    both their old and new partition keep their order. Records already in the target are skipped,
    so reruns are incremental. Returns the full position map.
    """
    new_topic = concat("old_topic", lit(suffix))
    if target.appended.batch_count():
        already_copied = target.appended.read().filter(col("topic") == new_topic)
        log = exclude_stored_positions(
            log, already_copied.select(*_OLD_POSITION_COLUMNS).toDF(*POSITION_KEY)
        )
    order_by = ["old_offset", "old_partition"]
    source_records = log.withColumnsRenamed(
        dict(zip(POSITION_KEY, _OLD_POSITION_COLUMNS))
    )
    numbered = with_preceding_aggregates(
        source_records,
        ["old_topic"],
        order_by,
        sampled_block(source_records, *order_by),
        number=preceding_sum(lit(1)),
    ).withColumn("topic", new_topic)
    target.append(
        route_records(numbered, partitions, target.end_offsets()), new_batch_label()
    )

    # The map has one batch per log batch, so this also backfills it for a run interrupted here.
    position_map = target.side_table("position_map", _POSITION_MAP_SCHEMA)
    unmapped_batches = range(position_map.batch_count(), target.appended.batch_count())
    for label in map(target.appended.label_of, unmapped_batches):
        copied_records = target.batch(label).filter("old_topic IS NOT NULL")
        positions = copied_records.select(*_OLD_POSITION_COLUMNS, *POSITION_KEY)
        position_map.append(
            positions.toDF(*POSITION_KEY, *_NEW_POSITION_COLUMNS), label
        )
    return position_map.read()
