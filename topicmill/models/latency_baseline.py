"""Per-topic baseline latency range, computed by sigma clipping.

Clipping can take dozens of iterations, so it runs on a histogram whose bins (*cells*) hold exact
sums instead of on the raw latencies. The result is exact unless a clipping bound falls inside a
cell. Such cells are split and clipping is rerun, which takes only a few passes over the latencies
in total.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, log2

from topicmill.operators.decode import timestamped_messages
from topicmill.operators.joins import join_lookup
from topicmill.sources.scratch import checkpoint, stage_as_parquet

# A cell is 2^shift wide. There are 256 cells per doubling of the latency, and per split.
_SPLIT_BITS = 8
# Keeps a cell's sum of squares within 38 digits of decimal precision.
_MAX_SHIFT = 40
# Bounds move slightly after a cell is split, so also split this many cells on either side.
_NEIGHBOURS = 3

# `base` is a cell's lower edge; `origin` is the base of the top-level cell it was split from.
_CELL_SCHEMA = (
    "topic string, origin bigint, shift int, base bigint, size bigint, low bigint, high bigint, "
    "total decimal(38,0), squares decimal(38,0)"
)
_CLIP_RESULT_SCHEMA = (
    "kept boolean, to_split boolean, rounds int, mean_us double, stddev_us double"
)
_BASE = "shiftleft(shiftright(latency_us, shift), shift)"

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def latency_baseline(log: DataFrame, deviations: float = 3) -> DataFrame:
    """Iteratively drop latencies over ``deviations`` standard deviations from their topic's mean.

    Returns one row per topic with the total count (``messages``), the retained count (``kept``),
    the number of iterations that dropped outliers (``rounds``), and the range, mean and population
    standard deviation of the retained latencies.
    """
    if deviations < 1:
        raise ValueError("with less than one deviation, every latency could be dropped")
    latencies = (
        stage_as_parquet(timestamped_messages(log).select("topic", "latency_us"))
        .withColumn("shift", _shift_for_range(F.abs("latency_us")))
        .withColumn("origin", expr(_BASE))
    )

    def clip_by_topic(cells: DataFrame) -> DataFrame:
        schema = f"{_CELL_SCHEMA}, {_CLIP_RESULT_SCHEMA}"
        by_topic = cells.groupBy("topic")
        return checkpoint(
            by_topic.applyInPandas(lambda pdf: _sigma_clip(pdf, deviations), schema)
        )

    cells = clip_by_topic(_aggregate_cells(latencies))
    while not (cells_to_split := cells.where("to_split")).isEmpty():
        width = col("high") - col("low")
        splits = cells_to_split.select(
            "topic", "origin", "low", "high", _shift_for_range(width)
        )
        candidates = join_lookup(latencies.drop("shift"), splits, ["topic", "origin"])
        subcells = _aggregate_cells(candidates.where("latency_us BETWEEN low AND high"))
        cells = clip_by_topic(
            subcells.unionByName(cells.where("NOT to_split").select(*subcells.columns))
        )

    return cells.groupBy("topic").agg(
        F.sum("size").alias("messages"),
        expr("sum(size) FILTER (WHERE kept) AS kept"),
        F.max("rounds").alias("rounds"),
        expr("min(low) FILTER (WHERE kept) AS low_us"),
        expr("max(high) FILTER (WHERE kept) AS high_us"),
        F.max("mean_us").alias("mean_us"),
        F.max("stddev_us").alias("stddev_us"),
    )


def _shift_for_range(width: Column) -> Column:
    """Return the ``shift`` that divides a range of this width into a few hundred cells."""
    magnitude = log2(greatest(width, lit(2**_SPLIT_BITS))).cast("int")
    return least(magnitude - _SPLIT_BITS, lit(_MAX_SHIFT)).alias("shift")


def _aggregate_cells(latencies: DataFrame) -> DataFrame:
    """Bin latencies into cells of width ``2^shift``, with sums relative to each cell's base."""
    distance = (col("latency_us") - col("base")).cast("decimal(18,0)")
    return (
        latencies.withColumn("base", expr(_BASE))
        .groupBy("topic", "origin", "shift", "base")
        .agg(
            count("*").alias("size"),
            F.min("latency_us").alias("low"),
            F.max("latency_us").alias("high"),
            F.sum(distance).alias("total"),
            F.sum(distance * distance).alias("squares"),
        )
    )


def _sigma_clip(cells: pd.DataFrame, deviations: float) -> pd.DataFrame:
    """Sigma-clip one topic's cells, using integer arithmetic so values on a bound are retained."""
    cells = cells.sort_values("low", ignore_index=True)
    lows = cells["low"].tolist()
    highs = cells["high"].tolist()
    stats = [
        tuple(map(int, cell))
        for cell in cells[["size", "base", "total", "squares"]].values
    ]
    cum_sizes = [0, *accumulate(n for n, _, _, _ in stats)]
    cum_totals = [0, *accumulate(n * base + total for n, base, total, _ in stats)]
    cum_squares = [
        0,
        *accumulate((n * base + 2 * total) * base + sq for n, base, total, sq in stats),
    ]

    start, end, rounds = 0, len(cells), 0
    near_bound = pd.Series(False, cells.index)
    while True:
        n, total, sum_squares = (
            sums[end] - sums[start] for sums in (cum_sizes, cum_totals, cum_squares)
        )
        # Scale the mean and margin by n, and the variance by n^2, so that they remain integers.
        scaled_variance = n * sum_squares - total**2
        margin = math.isqrt(int(Fraction(deviations) ** 2 * scaled_variance))
        lower = -((margin - total) // n)
        upper = (total + margin) // n
        kept_range = bisect_left(highs, lower, start, end), bisect_right(
            lows, upper, start, end
        )
        # Once a bound falls inside a cell, all later bounds are approximate and may do so too.
        for edge in (kept_range[0], kept_range[1] - 1):
            if lows[edge] < lower or highs[edge] > upper or near_bound.any():
                near_bound.iloc[max(edge - _NEIGHBOURS, 0) : edge + _NEIGHBOURS + 1] = (
                    True
                )
        if kept_range == (start, end):
            break
        (start, end), rounds = kept_range, rounds + 1

    return cells.assign(
        kept=(cells.index >= start) & (cells.index < end),
        to_split=near_bound & (cells["low"] < cells["high"]),
        rounds=rounds,
        mean_us=total / n,
        stddev_us=math.sqrt(scaled_variance) / n,
    )
