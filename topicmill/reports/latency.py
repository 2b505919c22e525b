"""Message latency reports. All latencies are signed microseconds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    when,
)

from topicmill.functions.evaluation import task_bucket
from topicmill.functions.numbers import trunc_div
from topicmill.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    micros_between,
    time_bucket_start,
    utc_day,
)
from topicmill.operators.decode import timestamped_messages
from topicmill.operators.log_lines import once_per_line, receipts
from topicmill.operators.ordered import first_distinct_rows
from topicmill.operators.percentiles import exact_percentiles, percentile_rank
from topicmill.reports.delivery import acknowledged_writes, first_receipts
from topicmill.schemas import MESSAGE_JOIN_KEY

# Exclusive upper bounds of the histogram buckets. The last bucket is unbounded.
LATENCY_TARGETS = (
    0,
    MILLISECOND,
    10 * MILLISECOND,
    100 * MILLISECOND,
    SECOND,
    MINUTE,
    HOUR,
)
# Each of these settings adds a relative rank error of at most 1 / 2,000.
_SKETCH_ACCURACY = 2_000
_QUANTILE_POINTS = 1_000


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Compute exact end-to-end latency percentiles per topic and day."""
    keys = ["topic", "fetch_day"]
    percentiles = {"min_us": 0, "p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    latencies = timestamped_messages(log).withColumn("fetch_day", utc_day("fetched_at"))
    decimal_latency = col("latency_us").cast("decimal(19,0)")
    return exact_percentiles(
        latencies, keys, "latency_us", percentiles, total=decimal_latency
    ).select(
        *keys,
        col("count").alias("messages"),
        *percentiles,
        (col("total").cast("double") / col("count")).alias("mean_us"),
    )


def estimated_latency_percentiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate latency percentiles per topic and overall (null topic), shuffling only sketches.

    Each task bucket summarizes a topic's latencies as evenly spaced quantiles, weighted by its
    message count. The estimates are weighted percentiles of those quantiles. The overall estimates
    use separate sketches, so they process no more quantile points than a single topic does.
    """
    fractions = expr(
        f"array({', '.join(f'{(n + 0.5) / _QUANTILE_POINTS}D' for n in range(_QUANTILE_POINTS))})"
    )
    topic_window = Window.partitionBy("topic")
    cumulative_share = F.sum("weight").over(topic_window.orderBy("point")) / F.sum(
        "weight"
    ).over(topic_window)
    estimates = (
        struct(
            lit(percentile).alias("pct"),
            trunc_div(F.sum("weight"), _QUANTILE_POINTS).alias("messages"),
            F.min(when(col("reached") >= percentile / 100, col("point"))).alias(
                "latency_us"
            ),
        )
        for percentile in percentiles
    )
    return (
        timestamped_messages(log)
        .select("latency_us", explode(array("topic", lit(None))).alias("topic"))
        .groupBy("topic", task_bucket())
        .agg(
            F.count("*").alias("weight"),
            percentile_approx("latency_us", fractions, _SKETCH_ACCURACY).alias(
                "points"
            ),
        )
        .select("topic", "weight", explode("points").alias("point"))
        .withColumn("reached", cumulative_share)
        .groupBy("topic")
        .agg(array(*estimates).alias("estimates"))
        .select("topic", inline("estimates"))
    )


def latency_anomalies(log: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Find hours whose median latency is more than ``mad_threshold`` MADs above the baseline.

    The baseline is the median of the topic's hourly medians, and MAD is their median absolute
    deviation. The windows process one row per topic and hour, not individual messages.
    """
    topic_window = Window.partitionBy("topic")

    def with_topic_median(hourly: DataFrame, name: str, value: Column) -> DataFrame:
        is_median = row_number().over(topic_window.orderBy(value)) == percentile_rank(
            F.count("*").over(topic_window), 50
        )
        marked = hourly.withColumn(name, when(is_median, value))
        return marked.withColumn(name, F.max(name).over(topic_window))

    keys = ["topic", "hour_start"]
    median = col("median_us")
    baseline = col("usual_us")
    latencies = timestamped_messages(log).withColumn(
        "hour_start", time_bucket_start("fetched_at", HOUR)
    )
    return (
        exact_percentiles(latencies, keys, "latency_us", {"median_us": 50})
        .withColumnRenamed("count", "messages")
        .transform(with_topic_median, "usual_us", median)
        .transform(with_topic_median, "spread_us", F.abs(median - baseline))
        .filter(median > baseline + mad_threshold * col("spread_us"))
    )


def latency_stages(outcomes: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute write and read latency percentiles per consumer group and topic."""
    acknowledged = acknowledged_writes(outcomes.filter("finished_at IS NOT NULL"))
    keys = ["group_id", "topic"]
    percentiles = {"p50_us": 50, "p99_us": 99}
    stages = {
        "write": micros_between("started_at", "finished_at"),
        "read": micros_between("finished_at", "received_at"),
    }
    stage_latencies = (
        first_receipts(logs)
        .join(acknowledged, MESSAGE_JOIN_KEY)
        .withColumns(stages)
        .unpivot(keys, list(stages), "stage", "wait")
    )
    return (
        exact_percentiles(stage_latencies, [*keys, "stage"], "wait", percentiles)
        .groupBy(*keys)
        .agg(
            F.max("count").alias("messages"),
            *(
                F.max(when(col("stage") == stage, col(name))).alias(f"{stage}_{name}")
                for stage in stages
                for name in percentiles
            ),
        )
    )


def latency_histogram(
    logs: DataFrame, targets: Sequence[int] = LATENCY_TARGETS
) -> DataFrame:
    """Count receipts per consumer group and latency bucket, with the cumulative share.

    ``targets`` are the buckets' exclusive upper bounds, in ascending order.
    """
    latency = col("latency_us")
    cumulative_counts = array(
        *(count_if(latency < target) for target in targets), F.count(latency)
    )
    previous_cumulative = coalesce(get("met", col("bucket") - 1), lit(0))
    return (
        once_per_line(
            receipts(logs.filter("group_id IS NOT NULL")), "group_id", "latency_us"
        )
        .groupBy("group_id")
        .agg(cumulative_counts.alias("met"), F.count(latency).alias("total"))
        .filter("total > 0")
        .select("*", posexplode("met").alias("bucket", "cumulative"))
        .select(
            "group_id",
            "bucket",
            (col("cumulative") - previous_cumulative).alias("receipts"),
            (col("cumulative") / col("total")).alias("cumulative_share"),
        )
    )


def slowest_receipts(logs: DataFrame, count: int = 20) -> DataFrame:
    """Return each consumer group's slowest deliveries, breaking ties by lowest ``line_id``."""
    detail_cols = [
        "line_id",
        "pod",
        "topic",
        "id",
        "partition_no",
        "record_offset",
        "latency_us",
    ]
    received = receipts(logs.filter("group_id IS NOT NULL")).select(
        "group_id", *detail_cols
    )
    slowest_first = [desc_nulls_last("latency_us"), asc("line_id")]
    return (
        first_distinct_rows(received, ["group_id"], slowest_first, count)
        .filter("latency_us IS NOT NULL")
        .select("group_id", "place", *detail_cols)
    )
