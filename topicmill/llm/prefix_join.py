"""A sort-merge range join that matches keys to their prefixes.

In byte order, the keys that start with a given prefix form an interval, and any two such intervals
are either nested or disjoint. A sweep line over the sorted keys and interval endpoints can thus
track the open intervals on a stack, which holds exactly the prefixes that match the current key.

The key space is range-partitioned into blocks with similar row counts. Each interval is replicated
to every block it overlaps, so blocks are processed independently and neither side is broadcast.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    get,
    inline,
    last,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from topicmill.llm.columns import nested_literal
from topicmill.session import shuffle_partitions

_OPEN, _PROBE, _CLOSE = 1, 0, -1
_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 2**14
_SAMPLES_PER_BLOCK = 8
_MAX_BOUNDARY_LENGTH = 256


def join_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column to ``probes`` with the values of all matching prefixes, shortest first.

    ``probes`` has a string ``key`` and a bigint ``row_id``, which spreads a skewed key across many
    blocks. ``prefixes`` has a unique string ``key`` and a ``value``. Keys must not be null.
    Both inputs are read more than once.
    """
    key = col("key")
    min_row_id = lit(-1).cast("bigint")
    sort_keys = probes.select("key", "row_id").union(prefixes.select("key", min_row_id))
    find_block = _build_range_partitioner(sort_keys)

    # Byte 0xFF never occurs in UTF-8, so this sorts after every key that starts with the prefix.
    upper_bound = concat(key.cast("binary"), lit(b"\xff"))
    endpoints = array(_sweep_event(key, _OPEN), _sweep_event(upper_bound, _CLOSE))
    blocks = explode(
        sequence(find_block(key, min_row_id), find_block(upper_bound, min_row_id))
    )
    prefix_events = prefixes.withColumn("block", blocks).select(
        "block", "value", inline(endpoints)
    )
    probe_events = probes.select(
        struct("*").alias("probe"),
        find_block(key, col("row_id")).alias("block"),
        inline(array(_sweep_event(key, _PROBE))),
    )

    window = Window.partitionBy("block").orderBy("position", desc("step"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depth = F.sum("step").over(window).cast("int")
    max_depth = (
        prefix_events.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )

    def last_pushed(level: int) -> Column:
        pushed = when((col("step") == _OPEN) & (col("depth") == level), col("value"))
        return last(pushed, ignorenulls=True).over(window)

    values_by_level = array(*(last_pushed(level) for level in range(1, max_depth + 1)))
    return (
        prefix_events.unionByName(probe_events, allowMissingColumns=True)
        .withColumn("depth", depth)
        .withColumn("stack", F.slice(values_by_level, 1, col("depth")))
        .filter(col("step") == _PROBE)
        .select("probe.*", "stack")
    )


def _sweep_event(position: Column, step: int) -> Column:
    return struct(position.cast("binary").alias("position"), lit(step).alias("step"))


def _build_range_partitioner(
    sort_keys: DataFrame,
) -> Callable[[Column, Column], Column]:
    """Return a function that maps ``(key, row_id)`` to its block by binary search.

    Block boundaries come from a bounded sample and affect only load balance, not correctness.
    """
    num_blocks = min(
        _BLOCKS_PER_TASK * shuffle_partitions(sort_keys.sparkSession), _MAX_BLOCKS
    )
    fraction = min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(sort_keys.count(), 1))
    truncated = sort_keys.withColumn("key", substring("key", 1, _MAX_BOUNDARY_LENGTH))
    sample = sorted(truncated.sample(fraction, seed=0).collect())
    block_starts = [
        row.asDict() for row in sample[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    ]
    boundaries = nested_literal(
        block_starts, "array<struct<key string, row_id bigint>>"
    )
    boundaries = boundaries.cast("array<struct<key binary, row_id bigint>>")
    step_sizes = lit(
        [2**power for power in range(len(block_starts).bit_length(), -1, -1)]
    )

    def find_block(key: Column, row_id: Column) -> Column:
        sort_key = struct(key.cast("binary").alias("key"), row_id.alias("row_id"))

        def advance(index: Column, step: Column) -> Column:
            return index + when(
                get(boundaries, index + step - 1) <= sort_key, step
            ).otherwise(0)

        return aggregate(step_sizes, lit(0), advance)

    return find_block
