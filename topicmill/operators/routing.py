"""Assign messages to a topic's partitions round-robin, ignoring their keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from topicmill.functions.numbers import trunc_div, zero_if_null
from topicmill.operators.joins import join_lookup
from topicmill.schemas import PARTITION_KEY

DEFAULT_PARTITIONS = 50


def with_partition_count(rows: DataFrame, topics: DataFrame) -> DataFrame:
    """Add the topic's ``partition_count`` to each row, using the default for unlisted topics."""
    joined = join_lookup(
        rows, topics.select("topic", "partition_count"), ["topic"], "left"
    )
    return joined.fillna(DEFAULT_PARTITIONS, "partition_count")


def route_records(
    numbered: DataFrame,
    partitions: Column | int = DEFAULT_PARTITIONS,
    ends: DataFrame | None = None,
    *,
    from_first_partition: bool = False,
) -> DataFrame:
    """Replace ``number``, the 0-based message index within a topic, with a partition and offset.

    Both are computed per row, so the messages are neither shuffled nor sorted.

    If ``ends`` gives the end offsets of an existing log, new offsets continue from them without
    gaps. The round-robin also resumes where it left off, so that many small batches don't skew
    toward partition 0. Set ``from_first_partition`` to start at partition 0 instead.
    """
    _validate_partition_count(partitions)
    number = round_robin_index = col("number")
    if ends is not None and not from_first_partition:
        prior_counts = ends.groupBy("topic").agg(F.sum("end_offset").alias("_dealt"))
        numbered = join_lookup(numbered, prior_counts, ["topic"], "left")
        round_robin_index = number + zero_if_null("_dealt")
    routed = numbered.withColumns(
        {
            "partition_no": (round_robin_index % partitions).cast("int"),
            "record_offset": trunc_div(number, partitions),
        }
    ).drop("number", "_dealt")
    if ends is None:
        return routed
    return (
        join_lookup(routed, ends, PARTITION_KEY, "left")
        .withColumn("record_offset", col("record_offset") + zero_if_null("end_offset"))
        .drop("end_offset")
    )


def route_one_topic(
    numbered: DataFrame, message_count: int, partitions: int, ends: list[int]
) -> tuple[DataFrame, list[int]]:
    """Route one topic's messages like ``route_records``, also returning the new end offsets.

    The current end offsets are embedded as literals, so no join or job is needed before the write.
    """
    _validate_partition_count(partitions)
    ends = ends + [0] * (partitions - len(ends))
    number, prior_count = col("number"), sum(ends)
    partition = ((number + prior_count % partitions) % partitions).cast("int")
    base_offset = expr(f"array({', '.join(f'{end}L' for end in ends)})")[partition]
    position_columns = {
        "partition_no": partition,
        "record_offset": base_offset + trunc_div(number, partitions),
    }
    new_ends = [
        (
            end
            + len(range((index - prior_count) % partitions, message_count, partitions))
            if index < partitions
            else end
        )
        for index, end in enumerate(ends)
    ]
    return numbered.withColumns(position_columns).drop("number"), new_ends


def _validate_partition_count(partitions: Column | int) -> None:
    if isinstance(partitions, int) and partitions < 1:
        raise ValueError(f"a topic needs at least one partition, not {partitions}")
