"""Producer write reports, based on one outcome row per attempted message."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from topicmill.functions.numbers import trunc_div, zero_if_null
from topicmill.functions.times import (
    HOUR,
    MILLISECOND,
    micros_between,
    time_bucket_start,
)
from topicmill.operators.bitsets import explode_runs, to_bitsets
from topicmill.operators.ordered import timestamp_block
from topicmill.operators.requests import MAX_COUNT, accepted_requests, validate_requests


def deduplicate_outcomes(outcomes: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``message_id`` and ``columns``, dropping duplicate rows."""
    return outcomes.select("message_id", *columns).distinct()


def publish_summary(outcomes: DataFrame) -> DataFrame:
    """Count sent, failed and unanswered messages per request, with its duration in whole ms."""
    ok = col("ok")
    elapsed = micros_between(F.min("started_at"), F.max("finished_at"))
    return (
        deduplicate_outcomes(outcomes, "request_id", "ok", "started_at", "finished_at")
        .groupBy("request_id")
        .agg(
            count_if(ok).alias("total_sent"),
            count_if(~ok).alias("total_errors"),
            count_if(ok.isNull()).alias("unanswered"),
            trunc_div(elapsed, MILLISECOND).alias("duration_ms"),
        )
    )


def request_reconciliation(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Reconcile each request's outcomes with its requested count and classify any mismatch."""
    expected = col("expected")
    unaccounted = col("unaccounted")
    expected_counts = validate_requests(requests).select(
        "request_id", expr("if(accepted, requested_count, 0) AS expected")
    )
    actual_counts = publish_summary(outcomes).selectExpr(
        "request_id", "total_sent AS sent", "total_errors AS errors", "unanswered"
    )
    status = (
        when(expected.isNull(), "unknown_request")
        .when(expected == 0, "refused")
        .when(unaccounted == expected, "not_started")
        .when(unaccounted > 0, "cut_short")
        .when(unaccounted < 0, "excess")
        .otherwise("complete")
    )
    return (
        expected_counts.join(actual_counts, "request_id", "full")
        .fillna(0, ["sent", "errors", "unanswered"])
        .withColumn("unaccounted", expr("expected - sent - errors - unanswered"))
        .withColumn("status", status)
    )


def missing_sequence_ranges(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Find the ranges of unacknowledged sequence numbers in each accepted request.

    These are the gaps between acknowledged ranges, with the requested count appended as a sentinel,
    so the missing numbers are never materialized. ``MAX_COUNT`` bounds the size of each window.
    """
    acknowledged = outcomes.filter(
        col("ok") & col("seq_number").between(0, MAX_COUNT - 1)
    )
    sentinels = accepted_requests(requests).selectExpr(
        "request_id", "topic", "requested_count", "requested_count AS first"
    )
    request_window = Window.partitionBy("request_id").orderBy("first", "last")
    full_frame = request_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        to_bitsets(acknowledged, ["request_id"], "seq_number")
        .select("request_id", explode_runs())
        .unionByName(sentinels, allowMissingColumns=True)
        .select(
            "request_id",
            F.max("topic").over(full_frame).alias("topic"),
            (lag("last", default=-1).over(request_window) + 1).alias("from_seq"),
            (col("first") - 1).alias("to_seq"),
            F.max("requested_count").over(full_frame).alias("requested_count"),
        )
        .filter("from_seq <= to_seq AND to_seq < requested_count")
        .withColumn("missing", expr("to_seq - from_seq + 1"))
        .drop("requested_count")
    )


def writes_in_flight(outcomes: DataFrame) -> DataFrame:
    """Compute each topic's peak write concurrency, its first occurrence, and the total busy time.

    A sweep line runs over each time block independently, with a relative ``level`` starting at 0.
    Adding the writes in flight at the block's start gives the absolute peak, and shows whether the
    block's lowest level was idle time.
    """
    writes = deduplicate_outcomes(
        outcomes.filter("finished_at > started_at"),
        "topic",
        "started_at",
        "finished_at",
    )
    event_time = col("at")
    level = col("level")
    is_start = col("edge") == "started_at"
    block_window = Window.partitionBy("topic", "block").orderBy(event_time)
    blocks = (
        writes.unpivot("topic", ["started_at", "finished_at"], "edge", "instant")
        .groupBy("topic", unix_micros("instant").alias("at"))
        .agg(
            count_if(is_start).alias("writes"),
            F.sum(when(is_start, 1).otherwise(-1)).alias("step"),
        )
        .withColumn("block", timestamp_block(event_time))
        .withColumns(
            {
                "level": F.sum("step").over(block_window),
                "lasts": lead(event_time).over(block_window) - event_time,
            }
        )
        .groupBy("topic", "block", level)
        .agg(
            *(F.sum(name).alias(name) for name in ["writes", "step", "lasts"]),
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
        )
        .groupBy("topic", "block")
        .agg(
            *(F.sum(name).alias(name) for name in ["writes", "step"]),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max(level).alias("highest"),
            max_by("first", level).alias("highest_at"),
            F.min(level).alias("lowest"),
            min_by(zero_if_null("lasts"), level).alias("lowest_for"),
        )
    )

    topic_window = Window.partitionBy("topic").orderBy("block")
    initial_in_flight = F.sum("step").over(topic_window) - col("step")
    busy_since = when(initial_in_flight > 0, lag("last").over(topic_window)).otherwise(
        col("first")
    )
    idle_time = when(
        initial_in_flight + col("lowest") == 0, col("lowest_for")
    ).otherwise(0)
    earliest_peak = min_by("highest_at", struct(-col("peak"), "block"))
    return (
        blocks.withColumns(
            {
                "peak": initial_in_flight + col("highest"),
                "busy": col("last") - busy_since - idle_time,
            }
        )
        .groupBy("topic")
        .agg(
            F.sum("writes").alias("writes"),
            F.max("peak").alias("peak_open"),
            timestamp_micros(earliest_peak).alias("peak_at"),
            F.sum("busy").alias("busy_us"),
        )
    )


def write_error_rates(outcomes: DataFrame) -> DataFrame:
    """Compute the error rate of answered writes and the most frequent error per topic and hour."""
    ok = col("ok")
    counts_by_error = (
        deduplicate_outcomes(
            outcomes,
            "topic",
            "ok",
            time_bucket_start("started_at", HOUR).alias("hour_start"),
            when(~ok, col("error_text")).alias("error_text"),
        )
        .groupBy("topic", "hour_start", "error_text")
        .agg(
            count("*").alias("attempts"),
            count_if(~ok).alias("errors"),
            count_if(ok.isNull()).alias("unanswered"),
        )
    )
    error_sort_key = when(
        col("error_text").isNotNull(), struct(-col("errors"), "error_text")
    )
    return counts_by_error.groupBy("topic", "hour_start").agg(
        *(F.sum(name).alias(name) for name in ["attempts", "errors", "unanswered"]),
        try_divide(F.sum("errors"), F.sum("attempts") - F.sum("unanswered")).alias(
            "error_rate"
        ),
        F.min(error_sort_key)["error_text"].alias("top_error"),
    )
