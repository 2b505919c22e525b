"""Apply each topic's retention policy to a log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from topicmill.functions.numbers import zero_if_null
from topicmill.functions.text import byte_length
from topicmill.operators.joins import join_lookup
from topicmill.operators.offsets import retained_extents
from topicmill.schemas import PARTITION_KEY
from topicmill.sources.scratch import checkpoint
from topicmill.sources.topic_log import TopicLog

_BATCH_LABEL = "retained"


def expire_records(
    log: DataFrame,
    topics: DataFrame,
    target: TopicLog,
    previous_end_offsets: DataFrame | None = None,
) -> DataFrame:
    """Copy retained records into a new log, and return kept and deleted counts per partition.

    Age is measured from the log's latest fetch time. Each partition is truncated only up to its
    first unexpired record, so no new offset gaps appear. The target stores the end offset of an
    emptied partition, and later appends continue from there. If retention has already been applied
    to the input log, pass its stored end offsets as ``previous_end_offsets``.
    """
    if target.appended.batch_count() > int(target.appended.has(_BATCH_LABEL)):
        raise ValueError(f"{target.path} already holds other records")
    value_bytes = F.sum(byte_length("record_value"))
    extents = retained_extents(log, topics, value_bytes.alias("bytes"))
    bounds = checkpoint(extents.withColumn("start_offset", col("retained_from")))

    start_offsets = bounds.select(*PARTITION_KEY, "start_offset")
    retained = join_lookup(log, start_offsets, PARTITION_KEY).filter(
        "record_offset >= start_offset"
    )
    target.append(retained, _BATCH_LABEL)
    retained_stats = (
        target.batch(_BATCH_LABEL)
        .groupBy(*PARTITION_KEY)
        .agg(count("*").alias("kept"), value_bytes.alias("kept_bytes"))
    )
    ends = bounds.select(*PARTITION_KEY, "end_offset")
    target.store_end_offsets(
        ends if previous_end_offsets is None else ends.unionByName(previous_end_offsets)
    )
    return bounds.join(retained_stats, PARTITION_KEY, "left").select(
        *PARTITION_KEY,
        "start_offset",
        "end_offset",
        zero_if_null("kept").alias("kept"),
        (col("records") - zero_if_null("kept")).alias("deleted"),
        (col("bytes") - zero_if_null("kept_bytes")).alias("deleted_bytes"),
    )
