"""What the topics and their partitions hold. Nothing here decodes a value."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    lag,
    lead,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from topicmill.functions.numbers import zero_if_null
from topicmill.functions.text import byte_length, decode_utf8
from topicmill.functions.times import HOUR, time_bucket_index
from topicmill.operators.joins import join_lookup
from topicmill.operators.offsets import (
    catalog_partitions,
    partition_extents,
    with_record_count_from,
)
from topicmill.operators.ordered import offset_block
from topicmill.schemas import PARTITION_KEY
from topicmill.sources.scratch import checkpoint


def record_bytes() -> Column:
    """The size of a record's key and value together."""
    return byte_length("record_key") + byte_length("record_value")


def partition_summaries(log: DataFrame) -> DataFrame:
    """Each partition's extents, ``total_bytes`` and time range: all that the overviews need.

    Columns that a report doesn't use are pruned, along with the scan that would fill them.
    """
    return partition_extents(
        log,
        F.sum(record_bytes()).alias("total_bytes"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )


def end_offsets(summaries: DataFrame, topics: DataFrame) -> DataFrame:
    """First offset, next offset and record count of every partition; 0 for an empty one."""
    figures = ["start_offset", "end_offset", "records"]
    return summaries.join(catalog_partitions(topics), PARTITION_KEY, "full").select(
        *PARTITION_KEY, *(zero_if_null(name).alias(name) for name in figures)
    )


def describe_topics(summaries: DataFrame, topics: DataFrame) -> DataFrame:
    """Configured and used partitions, size and time range of every listed or used topic."""
    used = summaries.groupBy("topic").agg(
        F.count("*").alias("partitions_used"),
        F.sum("records").alias("records"),
        F.sum("total_bytes").alias("total_bytes"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    listed = topics.select("topic", "partition_count")
    counts = ["partitions_used", "records", "total_bytes"]
    return listed.join(used, "topic", "full").fillna(0, counts)


def partition_balance(summaries: DataFrame, topics: DataFrame) -> DataFrame:
    """How evenly each used topic is spread. ``imbalance`` is the largest size over the mean."""
    return (
        end_offsets(summaries, topics)
        .groupBy("topic")
        .agg(
            F.count("*").alias("partitions"),
            count_if(col("records") == 0).alias("empty_partitions"),
            F.min("records").alias("min_records"),
            F.max("records").alias("max_records"),
            min_by("partition_no", struct(-col("records"), "partition_no")).alias(
                "busiest_partition"
            ),
            try_divide(F.max("records"), avg("records")).alias("imbalance"),
        )
        .filter("max_records > 0")
    )


def peek(log: DataFrame, count: int = 10) -> DataFrame:
    """Each topic's first raw records by offset, then partition.

    Each task keeps just its own best before the shuffle, and is given only likely ones to sort.
    """
    from_start = Window.partitionBy("topic").orderBy("record_offset", "partition_no")
    return (
        _earliest_record_candidates(log, count)
        .withColumn("place", row_number().over(from_start))
        .filter(col("place") <= count)
        .select(
            "topic",
            "place",
            "partition_no",
            "record_offset",
            F.hex("record_key").alias("key_hex"),
            decode_utf8(col("record_value")).alias("value_text"),
            "record_ts",
        )
    )


def _earliest_record_candidates(log: DataFrame, count: int) -> DataFrame:
    """A few records of each topic, among which are its first ``count``.

    The positions are split into ``count`` classes. Each class has a record at or below the
    highest of the classes' lowest offsets, so no higher offset can be among the first ``count``.
    """
    offset = col("record_offset")
    classes = log.groupBy(
        "topic", pmod(F.hash("partition_no", offset), lit(max(count, 1)))
    )
    enough = when(F.count("*") >= count, F.max("lowest")).otherwise(F.max("highest"))
    bounds = checkpoint(
        classes.agg(F.min(offset).alias("lowest"), F.max(offset).alias("highest"))
        .groupBy("topic")
        .agg(F.min("lowest").alias("low"), enough.alias("high"))
    )
    # Merged by their order of magnitude, the bounds make few enough ranges for Parquet to skip by.
    ranges = (
        bounds.groupBy(length(F.bin("low"))).agg(F.min("low"), F.max("high")).collect()
    )
    inside = (offset.between(low, high) for _, low, high in ranges)
    nearby = log.filter(reduce(operator.or_, inside, lit(False)))
    return join_lookup(nearby, bounds, ["topic"]).filter(offset <= col("high"))


def offset_gaps(log: DataFrame) -> DataFrame:
    """Stretches of offsets missing inside a partition, with the record times around them.

    Records are sorted only inside blocks of offsets. The gaps between blocks come from one row
    for each, so no task sees the whole of a long partition.
    """

    def gaps(
        spans: DataFrame, within: list[str], last_offset: str, last_ts: str
    ) -> DataFrame:
        neighbours = Window.partitionBy(*within).orderBy(offset)
        previous = lag(last_offset).over(neighbours)
        return spans.select(
            *PARTITION_KEY,
            (previous + 1).alias("from_offset"),
            (offset - 1).alias("to_offset"),
            (offset - previous - 1).alias("missing"),
            lag(last_ts).over(neighbours).alias("ts_before"),
            col("record_ts").alias("ts_after"),
        ).filter("missing > 0")

    offset = col("record_offset")
    records = log.withColumn("block", offset_block(offset))
    blocks = records.groupBy(*PARTITION_KEY, "block").agg(
        F.min(offset).alias("record_offset"),
        min_by("record_ts", offset).alias("record_ts"),
        F.max(offset).alias("last_offset"),
        max_by("record_ts", offset).alias("last_ts"),
    )
    inside_blocks = gaps(
        records, [*PARTITION_KEY, "block"], "record_offset", "record_ts"
    )
    return inside_blocks.unionByName(
        gaps(blocks, PARTITION_KEY, "last_offset", "last_ts")
    )


def offsets_for_times(log: DataFrame) -> DataFrame:
    """Where to restart in each partition to replay everything since each hour the log has.

    Times need not rise with offsets, so an hour's restart point is the lowest offset of that or
    any later hour. Windows and the list of hours here grow with the calendar, not with the log.
    """
    hourly = checkpoint(
        log.groupBy(
            *PARTITION_KEY, time_bucket_index("record_ts", HOUR).alias("hour")
        ).agg(
            F.min("record_offset").alias("lowest"),
            F.max("record_offset").alias("highest"),
        )
    )
    hours = hourly.select("hour").distinct()
    hours = hours.withColumn("rank", row_number().over(Window.orderBy("hour")))
    ranked = hourly.join(hours, "hour")
    rank = col("rank")

    # A restart point serves the log's hours from just after its partition's previous one.
    backwards = Window.partitionBy(*PARTITION_KEY).orderBy(desc("hour"))
    restarts = ranked.select(
        *PARTITION_KEY,
        (lead(rank, default=0).over(backwards) + 1).alias("first_rank"),
        rank.alias("last_rank"),
        F.min("lowest").over(backwards).alias("start_offset"),
    )
    past_the_end = ranked.groupBy(*PARTITION_KEY).agg(
        (F.max(rank) + 1).alias("first_rank"),
        lit(hours.count()).alias("last_rank"),
        (F.max("highest") + 1).alias("start_offset"),
        lit(0).alias("records_from"),
    )
    return (
        with_record_count_from(checkpoint(restarts), "start_offset", log)
        .unionByName(past_the_end.filter("first_rank <= last_rank"))
        .withColumn("rank", explode(sequence("first_rank", "last_rank")))
        .join(hours, "rank")
        .select(
            *PARTITION_KEY,
            timestamp_micros(col("hour") * HOUR).alias("replay_from"),
            "start_offset",
            col("records_from").alias("records_to_read"),
        )
    )
