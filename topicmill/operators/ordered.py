"""Skew-resistant running aggregates and top-N queries that avoid sorting a key in one task.

A window partitioned by key sends all of that key's rows to one task, and a single topic, partition
or pod may hold much of the data. The sort order is therefore split into *blocks*. Rows are sorted
only within their block, and preceding blocks contribute through one summary row per block.

A block id is any integer that is non-decreasing in the sort order. The functions below assign
blocks of bounded size for three kinds of sort key.
"""

import json
import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    col,
    dense_rank,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    shiftright,
    spark_partition_id,
    when,
)

from topicmill.functions.numbers import zero_if_null

OFFSET_BLOCK_BITS = 16
INSTANT_BLOCK_BITS = 24
SAMPLED_BLOCK_ROWS = 2**16
_MAX_SAMPLED_BLOCKS = 2**14
_SAMPLES_PER_BLOCK = 8


def offset_block(number: Column | str) -> Column:
    """Assign blocks of at most 65,536 rows to numbers that are unique per key, such as offsets."""
    return shiftright(number, OFFSET_BLOCK_BITS)


def timestamp_block(micros: Column | str) -> Column:
    """Assign 17-second blocks (5,150 per day) to rows already grouped by microsecond."""
    return shiftright(micros, INSTANT_BLOCK_BITS)


def sampled_block(
    df: DataFrame, *order_by: Column | str, row_count: int | None = None
) -> Column | None:
    """Assign blocks of roughly equal row count over bigint sort columns of any distribution.

    The boundaries come from a sample of bounded size and are embedded as literals, so they are
    the same for every use of the expression and every task retry. They affect only load balance,
    never results. Returns None if all rows fit in one block.
    """
    row_count = df.count() if row_count is None else row_count
    num_blocks = min(math.ceil(row_count / SAMPLED_BLOCK_ROWS), _MAX_SAMPLED_BLOCKS)
    if num_blocks <= 1:
        return None
    sort_key = array(*order_by)
    sample = df.select(sort_key).sample(
        min(1.0, num_blocks * _SAMPLES_PER_BLOCK / row_count), seed=0
    )
    block_starts = sorted(row[0] for row in sample.collect())[
        _SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK
    ]
    boundaries = from_json(lit(json.dumps(block_starts)), "array<array<bigint>>")

    def binary_search_step(index: Column, step: Column) -> Column:
        return index + when(
            get(boundaries, index + step - 1) <= sort_key, step
        ).otherwise(0)

    step_sizes = [
        2**power for power in range(max(len(block_starts).bit_length() - 1, 0), -1, -1)
    ]
    return aggregate(lit(step_sizes), lit(0), binary_search_step)


class PrecedingAggregate(NamedTuple):
    """An aggregate over the rows preceding the current row; see ``with_preceding_aggregates``."""

    over_rows: Column
    over_blocks: Callable[[str], Column]
    combine: Callable[[str, str], Column]


def preceding_sum(value: Column | str) -> PrecedingAggregate:
    """Build the sum over the preceding rows, which is 0 for the first row."""
    return PrecedingAggregate(
        F.sum(value),
        F.sum,
        lambda left, right: zero_if_null(left) + zero_if_null(right),
    )


def preceding_max(value: Column | str) -> PrecedingAggregate:
    """Build the maximum over the preceding rows, which is null if they have no value."""
    return PrecedingAggregate(F.max(value), F.max, greatest)


def preceding_min(value: Column | str) -> PrecedingAggregate:
    """Build the minimum over the preceding rows, which is null if they have no value."""
    return PrecedingAggregate(F.min(value), F.min, least)


def with_preceding_aggregates(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    block: Column | None,
    *,
    descending: bool = False,
    **aggregates: PrecedingAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, over the strictly preceding rows with the same key.

    ``order_by`` must be unique within a key, and neither it nor the keys may be null. ``df`` is
    read twice, so it should be a scan or end in a shuffle that Spark can reuse. Pass None for
    ``block`` only if the input is known to be small.
    """
    direction = desc if descending else asc
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    row_window = preceding_frame.partitionBy(*keys, "_block").orderBy(
        *map(direction, order_by)
    )
    block_window = preceding_frame.partitionBy(*keys).orderBy(direction("_block"))

    # The join would add null filters at a different depth on each side. Applying them up front
    # keeps both subplans identical, so Spark computes an upstream shuffle only once.
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    blocked_df = df.filter(keys_not_null).withColumn("_block", zero_if_null(lit(block)))
    totals = blocked_df.withColumns(
        {name: agg.over_rows.over(row_window) for name, agg in aggregates.items()}
    )
    if block is None:
        totals = totals.withColumns({f"_{name}": lit(None) for name in aggregates})
    else:
        preceding_block_totals = (
            blocked_df.groupBy(*keys, "_block")
            .agg(*(agg.over_rows.alias(f"_{name}") for name, agg in aggregates.items()))
            .withColumns(
                {
                    f"_{name}": agg.over_blocks(f"_{name}").over(block_window)
                    for name, agg in aggregates.items()
                }
            )
        )
        totals = totals.join(preceding_block_totals, [*keys, "_block"])
    combined = (
        agg.combine(name, f"_{name}").alias(name) for name, agg in aggregates.items()
    )
    return totals.select(*df.columns, *combined)


def first_distinct_rows(
    df: DataFrame, keys: list[str], order_by: list[Column], count: int
) -> DataFrame:
    """Return the top ``count`` distinct rows per key, with their rank in ``place``.

    Only exact duplicates may tie in ``order_by``. Each task emits just its local top rows, so
    only those, rather than the whole table, are deduplicated before the final ranking.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = dense_rank().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("place", rank).filter(col("place") <= count)

    top_per_task = take_top_n(
        df.withColumn("_task", spark_partition_id()), *keys, "_task"
    )
    return take_top_n(top_per_task.select(*df.columns).distinct(), *keys)
