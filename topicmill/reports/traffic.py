"""Topic traffic reports: throughput, peaks, hot keys and id cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from topicmill.functions.evaluation import task_bucket
from topicmill.functions.numbers import floor_div, zero_if_null
from topicmill.functions.times import (
    SECOND,
    time_bucket_index,
    utc_day,
    utc_hour_of_day,
)
from topicmill.operators.decode import messages
from topicmill.operators.joins import join_lookup
from topicmill.operators.ordered import (
    preceding_sum,
    timestamp_block,
    with_preceding_aggregates,
)
from topicmill.reports.topics import record_bytes
from topicmill.schemas import PARTITION_KEY
from topicmill.sources.scratch import checkpoint

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_SKETCH_LOG_REGISTERS = 14
_BUCKETS_PER_HEAVY_KEY = 64
BLOCK_SECONDS = 2**16


def throughput_rollup(log: DataFrame) -> DataFrame:
    """Roll up records and bytes per topic and hour, per topic and day, per topic, and overall."""
    hourly = log.groupBy(
        *PARTITION_KEY,
        utc_day("record_ts").alias("record_day"),
        utc_hour_of_day("record_ts").alias("record_hour"),
    ).agg(
        count("*").alias("records"),
        F.sum(record_bytes()).alias("total_bytes"),
        F.max(record_bytes()).alias("max_record_bytes"),
    )
    grain = (
        when(col("topic").isNull(), "all")
        .when(col("record_day").isNull(), "topic")
        .when(col("record_hour").isNull(), "day")
        .otherwise("hour")
    )
    return (
        hourly.withColumn("partition", struct(*PARTITION_KEY))
        .rollup("topic", "record_day", "record_hour")
        .agg(
            F.sum("records").alias("records"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max("max_record_bytes").alias("max_record_bytes"),
            count_distinct("partition").alias("active_partitions"),
        )
        .select(grain.alias("grain"), "*")
    )


def peak_throughput(
    log: DataFrame, span_seconds: Sequence[int] = (1, 60, 3600)
) -> DataFrame:
    """Find each topic's busiest sliding window of each length, starting at a record timestamp.

    Exact timestamps matter only in seconds where a peak could start or end. All other timestamps
    are truncated to the second, so their records aggregate to one row per second before shuffling.

    A single sweep-line pass then handles all lengths. Records *enter* a window once its start is
    less than one window length before them, and *leave* it once the start has passed them.
    """
    timestamps = log.select(
        "topic", "record_ts", time_bucket_index("record_ts", SECOND).alias("second")
    )
    boundaries = checkpoint(_candidate_peak_boundaries(timestamps, span_seconds))
    exact_micros = when(col("is_edge"), unix_micros("record_ts"))
    # Length 0 marks the timestamp itself. It sorts before entry events at the same time, which
    # makes window ends exclusive.
    events = (
        join_lookup(timestamps, boundaries, ["topic", "second"], "left")
        .groupBy(
            "topic", coalesce(exact_micros, col("second") * SECOND).alias("instant")
        )
        .count()
        .withColumn("length", explode(lit([0, *span_seconds])))
        .withColumn("at", col("instant") - col("length").cast("bigint") * SECOND)
    )
    running_totals = with_preceding_aggregates(
        events,
        ["topic"],
        ["at", "length"],
        timestamp_block("at"),
        **{
            f"passed_{length}": preceding_sum(
                when(col("length") == length, col("count"))
            )
            for length in [0, *span_seconds]
        },
    )
    window_counts = (
        struct(
            lit(length).alias("span_seconds"),
            (col(f"passed_{length}") - col("passed_0")).alias("records"),
        )
        for length in span_seconds
    )
    peak = F.max(struct("records", (-col("at")).alias("earliness")))
    return (
        running_totals.filter("length = 0")
        .select("topic", "at", inline(array(*window_counts)))
        .groupBy("topic", "span_seconds")
        .agg(
            peak["records"].alias("peak_records"),
            timestamp_micros(-peak["earliness"]).alias("peak_start"),
        )
    )


def _candidate_peak_boundaries(
    timestamps: DataFrame, span_seconds: Sequence[int]
) -> DataFrame:
    """Return the seconds in which a peak may start or end, based on per-second record counts.

    The busiest ``n``-second window starting in a given second contains at least the records of the
    next ``n`` whole seconds, and at most those of ``n + 1``. Counts are summed in overlapping
    blocks per topic: each block includes a copy of the later seconds that its windows can cover.
    """
    second = col("second")
    max_span = max(span_seconds)
    block_seconds = max(BLOCK_SECONDS, max_span)
    primary_block = floor_div(second, block_seconds)
    overlapping_blocks = sequence(
        floor_div(second - max_span, block_seconds), primary_block
    )
    block_window = Window.partitionBy("topic", "block").orderBy(second)

    def cumulative_count(seconds: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, seconds - 1)
        return zero_if_null(F.sum("count").over(frame))

    bounds = {
        f"next_{seconds}": cumulative_count(seconds) - cumulative_count(0)
        for length in span_seconds
        for seconds in (length, length + 1)
    }
    window_starts = checkpoint(
        timestamps.groupBy("topic", second)
        .count()
        .withColumn("block", explode(overlapping_blocks))
        .withColumns(bounds)
        .filter(col("block") == primary_block)
    )
    peak_lower_bounds = window_starts.groupBy("topic").agg(
        *(F.max(f"next_{length}").alias(f"assured_{length}") for length in span_seconds)
    )
    candidate_lengths = (
        when(col(f"next_{length + 1}") >= col(f"assured_{length}"), length)
        for length in span_seconds
    )
    return (
        join_lookup(window_starts, peak_lower_bounds, ["topic"])
        .withColumn("lengths", array(*candidate_lengths))
        .withColumn("length", explode("lengths"))
        .filter("length IS NOT NULL")
        .select("topic", explode(array(second, second + col("length"))).alias("second"))
        .distinct()
        .withColumn("is_edge", lit(True))
    )


def heavy_keys(log: DataFrame, one_in: int = 500) -> DataFrame:
    """Find and count heavy hitters: keys found in at least ``1 / one_in`` of the keyed records.

    Records are first counted per hash bucket. A heavy key's bucket must also reach the threshold,
    so only those few buckets are counted by key, and most keys that occur once are never shuffled.
    """
    keyed_records = log.filter("record_key IS NOT NULL")
    bucket = pmod(xxhash64("record_key"), lit(one_in * _BUCKETS_PER_HEAVY_KEY))
    bucket_counts = checkpoint(keyed_records.groupBy(bucket.alias("bucket")).count())
    total = bucket_counts.agg(zero_if_null(F.sum("count"))).first()[0]
    is_heavy = col("count") * one_in >= total
    return (
        keyed_records.filter(
            bucket.isin(
                [row.bucket for row in bucket_counts.filter(is_heavy).collect()]
            )
        )
        .groupBy("record_key")
        .count()
        .filter(is_heavy)
        .select(
            F.hex("record_key").alias("key_hex"),
            col("count").alias("estimated_records"),
            lit(total).cast("bigint").alias("keyed_records"),
        )
    )


def id_sketches(log: DataFrame) -> DataFrame:
    """Count messages with an id and build a HyperLogLog ``sketch`` of the ids per topic and day."""
    return (
        messages(log)
        .filter("id != ''")
        .groupBy("topic", utc_day("fetched_at").alias("fetch_day"), task_bucket())
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg("id", _SKETCH_LOG_REGISTERS).alias("sketch"),
        )
        .groupBy("topic", "fetch_day")
        .agg(
            F.sum("messages").alias("messages"), hll_union_agg("sketch").alias("sketch")
        )
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per topic and day, per topic and overall, from ``id_sketches``."""
    return sketches.rollup("topic", "fetch_day").agg(
        F.sum("messages").alias("messages"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_ids"),
    )
