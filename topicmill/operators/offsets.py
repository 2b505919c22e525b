"""Compute partition offset ranges, consumer group positions and record counts by offset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from topicmill.functions.times import DAY, MILLISECOND
from topicmill.operators.bitsets import (
    bit_mask,
    to_bitsets,
    without_numbers,
    word_index,
)
from topicmill.operators.joins import join_lookup, join_salted
from topicmill.operators.ordered import (
    preceding_sum,
    offset_block,
    with_preceding_aggregates,
)
from topicmill.schemas import GROUP_PARTITION_KEY, PARTITION_KEY, POSITION_KEY
from topicmill.sources.scratch import checkpoint

DEFAULT_RETENTION_MS = 7 * DAY // MILLISECOND
# A group with this start_offset starts at the latest offset; any other value means earliest.
START_AT_LATEST = -1


def partition_extents(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Per partition with records: ``start_offset``, ``end_offset``, ``records`` and ``more``."""
    return log.groupBy(*PARTITION_KEY).agg(
        F.min("record_offset").alias("start_offset"),
        (F.max("record_offset") + 1).alias("end_offset"),
        count("*").alias("records"),
        *extra_aggs,
    )


def retained_extents(
    log: DataFrame, topics: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return ``partition_extents`` with ``retained_from``, the first offset retention would keep.

    This is the first record within the retention period as of the log's latest fetch, or the
    partition's end offset if there is none. A negative retention keeps all records.
    """
    latest_fetch_us = log.agg(unix_micros(F.max("fetched_at"))).first()[0]
    retention_ms = coalesce("retention_ms", lit(DEFAULT_RETENTION_MS)).cast(
        "decimal(19,0)"
    )
    age_us = lit(latest_fetch_us).cast("bigint") - unix_micros("record_ts")
    is_retained = (retention_ms < 0) | (age_us <= retention_ms * MILLISECOND)
    first_retained = F.min(when(is_retained, col("record_offset")))
    return partition_extents(
        join_lookup(log, topics.select("topic", "retention_ms"), ["topic"], "left"),
        coalesce(first_retained, F.max("record_offset") + 1).alias("retained_from"),
        *extra_aggs,
    )


def catalog_partitions(topics: DataFrame) -> DataFrame:
    """Return one row per partition in the topic catalog."""
    partition_numbers = sequence(lit(0), col("partition_count") - 1)
    return topics.select("topic", explode(partition_numbers).alias("partition_no"))


def last_committed_offset(among: Column | bool = True) -> Column:
    """Aggregate to the offset of the latest commit by time, then id; it may not be the highest."""
    commit = struct("committed_at", "commit_id", "committed_offset")
    return F.max(when(lit(among), commit))["committed_offset"]


def group_positions(commits: DataFrame) -> DataFrame:
    """Return each group's ``current_offset`` for every partition it has committed to."""
    return commits.groupBy(*GROUP_PARTITION_KEY).agg(
        last_committed_offset().alias("current_offset")
    )


def initial_positions(log: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each group's offset before any commit, per non-empty partition of its topic.

    ``first_offset`` is the partition's start offset or, if ``start_reason`` is latest, its end
    offset at the time the group first started.
    """
    offset = col("record_offset")
    skips_until = when(col("start_offset") == START_AT_LATEST, col("started_at"))
    settings = groups.select("group_id", "topic", skips_until.alias("skips_until"))
    last_skipped = F.max(when(col("fetched_at") < col("skips_until"), offset))
    reason = when(col("skips_until").isNull(), "earliest").otherwise("latest")
    return (
        join_lookup(log.select(*POSITION_KEY, "fetched_at"), settings, ["topic"])
        .groupBy(*GROUP_PARTITION_KEY, reason.alias("start_reason"))
        .agg(coalesce(last_skipped + 1, F.min(offset)).alias("first_offset"))
    )


def with_committing_groups(groups: DataFrame, commits: DataFrame) -> DataFrame:
    """Append a row with default settings for each group and topic found only in ``commits``."""
    join_keys = ["group_id", "topic"]
    unlisted_groups = (
        commits.select(*join_keys).distinct().join(groups, join_keys, "left_anti")
    )
    return groups.unionByName(unlisted_groups, allowMissingColumns=True)


def exclude_stored_positions(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop records whose positions are in ``stored``, with no shuffle if it is compact enough."""
    bitsets = checkpoint(to_bitsets(stored, PARTITION_KEY, "record_offset"))
    return without_numbers(records, bitsets, PARTITION_KEY, "record_offset")


def with_record_count_from(
    positions: DataFrame, offset_col: str, log: DataFrame
) -> DataFrame:
    """Add ``records_from``, the number of records in a row's partition at or above ``offset_col``.

    Positions are never joined to individual records. The log is compressed into bitsets, with a
    word for every position, and a running count is taken over the words in descending order.
    ``positions`` is read several times, so checkpoint it first.
    """
    bitset_words = (
        log.select(
            *PARTITION_KEY,
            word_index("record_offset"),
            bit_mask("record_offset").alias("bits"),
        )
        .unionByName(
            positions.select(
                *PARTITION_KEY, word_index(offset_col), lit(0).alias("bits")
            )
        )
        .groupBy(*PARTITION_KEY, "word")
        .agg(bit_or("bits").alias("bits"))
    )
    running_counts = with_preceding_aggregates(
        bitset_words,
        PARTITION_KEY,
        ["word"],
        offset_block("word"),
        descending=True,
        beyond=preceding_sum(bit_count("bits")),
    )
    remaining_in_word = bit_count(
        expr(f"shiftrightunsigned(bits, int({offset_col} & 63))")
    )
    return join_salted(
        positions.select("*", word_index(offset_col)),
        running_counts,
        ["word", *PARTITION_KEY],
    ).select(
        *positions.columns, (col("beyond") + remaining_in_word).alias("records_from")
    )


def with_record_count_between(
    ranges: DataFrame, start_col: str, end_col: str, log: DataFrame
) -> DataFrame:
    """Add ``records``, the partition's record count in ``[start_col, end_col)``.

    The rows of ``ranges`` must be distinct.
    """
    endpoints = checkpoint(ranges).withColumn(
        "_mark", explode(array(start_col, end_col))
    )
    return (
        with_record_count_from(endpoints, "_mark", log)
        .groupBy(*ranges.columns)
        .agg((F.max("records_from") - F.min("records_from")).alias("records"))
    )
