"""Load test that produces while a group consumes, measuring each message's wall-clock latency."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, unix_micros

from topicmill.functions.numbers import trunc_div
from topicmill.functions.times import MILLISECOND, wall_clock
from topicmill.jobs.produce import produce
from topicmill.operators.outcomes import RECEIVED
from topicmill.operators.percentiles import exact_percentiles
from topicmill.operators.routing import DEFAULT_PARTITIONS
from topicmill.schemas import POSITION_JOIN_KEY
from topicmill.sources import files
from topicmill.sources.batch_table import new_batch_label
from topicmill.sources.scratch import stage_as_parquet
from topicmill.sources.topic_log import TopicLog
from topicmill.streaming.consumer import ConsumerGroup

_PERCENTILES = {"p50_us": 50, "p99_us": 99, "max_us": 100}


def run_load_test(
    requests: DataFrame,
    log: TopicLog,
    group_id: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Return sent and received counts, duration and latency percentiles per accepted request.

    The group reads only the written log, and stores its receipts in the log's ``_groups`` folder.
    ``send_times`` and ``receive_times`` count the distinct producer and consumer timestamps.
    """
    files.make_folder(log.spark, log.path)
    group = ConsumerGroup(log.spark, f"{log.path}/_groups", group_id)
    label = new_batch_label()
    records = group.subscribe(log.path).withColumn("fetched_at", wall_clock())
    query = group.start(records, every="100 milliseconds")
    try:
        start_time_us = time.time_ns() // 1000
        results = produce(requests, log, partitions, label, by_wall_clock=True)
        query.processAllAvailable()
    finally:
        query.stop()

    receipts = group.outcomes().filter(col("status") == RECEIVED)
    timings = stage_as_parquet(
        log.batch(label)
        .select(
            *POSITION_JOIN_KEY, "request_id", unix_micros("record_ts").alias("sent_at")
        )
        .join(receipts, POSITION_JOIN_KEY, "left")
        .select("request_id", "sent_at", "fetched_at", "latency_us")
    )
    timing_stats = timings.groupBy("request_id").agg(
        count("fetched_at").alias("received"),
        F.min("sent_at").alias("first_sent_at"),
        count_distinct("sent_at").alias("send_times"),
        count_distinct("fetched_at").alias("receive_times"),
    )
    latencies = exact_percentiles(
        timings.dropna(), ["request_id"], "latency_us", _PERCENTILES
    )
    startup_delay_ms = trunc_div(col("first_sent_at") - start_time_us, MILLISECOND)
    return (
        results.join(timing_stats, "request_id")
        .join(latencies, "request_id", "left")
        .select(
            *["request_id", "topic", "total_sent", "total_errors", "received"],
            greatest(col("duration_ms") - startup_delay_ms, lit(0)).alias(
                "duration_ms"
            ),
            *["send_times", "receive_times", *_PERCENTILES],
        )
    )
