"""Exact integer percentiles for groups too large to sort or hold in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, greatest, lit, signum, sqrt, when

from topicmill.functions.numbers import trunc_div
from topicmill.operators.joins import join_lookup
from topicmill.sources.scratch import checkpoint, stage_as_parquet


def percentile_rank(count: Column, percent: int) -> Column:
    """Return the 1-based ascending rank ``ceil(percent * count / 100)``."""
    return greatest(trunc_div(count * percent + 99, 100), lit(1))


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    percentiles: dict[str, int],
    **sums: Column
) -> DataFrame:
    """Compute ``count``, a column for each of ``percentiles``, and ``sums`` per key.

    Percentiles use the nearest-rank method; 0 gives the minimum and 100 the maximum. ``sums``
    are expressions over ``value_col`` to sum in the same pass. Keys and values must not be null.

    A histogram identifies the buckets containing the target ranks, and only their values are
    shuffled and sorted. Values are bucketed by integer square root, so both the bucket count and
    the distinct values per bucket stay within a small multiple of the square root of the largest
    value, regardless of row count.
    """
    bucket = (signum(value_col) * sqrt(F.abs(value_col))).cast("bigint")
    bucketed_df = stage_as_parquet(df.select(*keys, value_col)).withColumn(
        "_bucket", bucket
    )

    key_window = Window.partitionBy(*keys)
    ranks = {
        name: percentile_rank(col("count"), percent)
        for name, percent in percentiles.items()
    }
    contains_target_rank = exists(
        array(*ranks.values()),
        lambda rank: (rank - col("_below")).between(1, col("_size")),
    )
    target_buckets = checkpoint(
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(
            F.count("*").alias("_size"),
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
        )
        .withColumns(
            {
                "_below": F.sum("_size").over(key_window.orderBy("_bucket"))
                - col("_size"),
                "count": F.sum("_size").over(key_window),
                **{name: F.sum(name).over(key_window) for name in sums},
            }
        )
        .filter(contains_target_rank)
    )

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    return (
        join_lookup(bucketed_df, target_buckets, [*keys, "_bucket"])
        .groupBy(*target_buckets.columns, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_reached", col("_below") + F.sum("_rows").over(bucket_window))
        .groupBy(*keys, "count", *sums)
        .agg(
            *(
                F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            ),
        )
    )
