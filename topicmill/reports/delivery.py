"""Delivery reports that reconcile producer sends, stored records and consumer receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    when,
    xxhash64,
)

from topicmill.functions.ids import is_in_sample
from topicmill.functions.numbers import zero_if_null
from topicmill.functions.times import micros_between
from topicmill.operators.bitsets import to_bitsets, without_numbers
from topicmill.operators.decode import decode_records, messages
from topicmill.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_salted,
    sample_for_skew,
    prefilter_duplicate_keys,
)
from topicmill.operators.log_lines import labelled_receipts, once_per_line, receipts
from topicmill.operators.requests import PRODUCER_SOURCE
from topicmill.schemas import (
    MESSAGE_JOIN_KEY,
    POSITION_JOIN_KEY,
    GROUP_PARTITION_KEY,
    PARTITION_KEY,
    POSITION_KEY,
)
from topicmill.sources.scratch import checkpoint

_GROUP_POSITION_KEY = ["group_id", *POSITION_KEY]


def delivery_audit(outcomes: DataFrame, log: DataFrame) -> DataFrame:
    """Classify the delivery status of each message sent by, or attributed to, the producer.

    Uses a union and aggregation instead of a join, so partial aggregation reduces a heavily
    duplicated id to one row per task before the shuffle.
    """
    ok, copies = col("ok"), col("copies")
    stored = messages(log).select(
        "topic",
        col("id").alias("message_id"),
        (col("source") == PRODUCER_SOURCE).alias("from_producer"),
    )
    delivery_status = (
        when(col("request_id").isNull(), "unexpected")
        .when(ok & (copies == 0), "lost")
        .when(ok & (copies == 1), "delivered")
        .when(ok, "duplicated")
        .when(~ok & (copies == 0), "failed")
        .when(~ok, "stored_despite_error")
        .when(copies == 0, "unanswered_missing")
        .otherwise("unanswered_stored")
    )
    return (
        outcomes.select("topic", "message_id", "request_id", "ok")
        .unionByName(stored, allowMissingColumns=True)
        .groupBy("topic", "message_id")
        .agg(
            F.max("request_id").alias("request_id"),
            F.max("ok").alias("ok"),
            count("from_producer").alias("copies"),
            F.max("from_producer").alias("from_producer"),
        )
        .filter("request_id IS NOT NULL OR (from_producer AND message_id != '')")
        .select(
            "topic",
            "message_id",
            "request_id",
            "copies",
            delivery_status.alias("verdict"),
        )
    )


def screen_missing_messages(outcomes: DataFrame, log: DataFrame) -> DataFrame:
    """Find acknowledged messages whose id matches no record key in their topic.

    Both sides are compared by 64-bit hash, and only the few unmatched hashes are joined back to
    the sends. There are no false positives; a false negative requires a hash collision.
    """
    sent = outcomes.filter("ok").withColumn(
        "fingerprint", xxhash64("topic", col("message_id").cast("binary"))
    )
    stored = log.filter("record_key IS NOT NULL").select(
        xxhash64("topic", "record_key").alias("fingerprint"),
        lit(True).alias("is_stored"),
    )
    missing_hashes = checkpoint(
        stored.union(sent.select("fingerprint", lit(False)))
        .groupBy("fingerprint")
        .agg(bool_or("is_stored").alias("is_stored"))
        .filter("NOT is_stored")
    )
    missing_messages = join_lookup(sent, missing_hashes, ["fingerprint"])
    return missing_messages.select(
        "message_id", "topic", "request_id", "seq_number"
    ).distinct()


def lost_receipts(log: DataFrame, service_logs: DataFrame) -> DataFrame:
    """Find messages within a consumer group's received offset range that have no receipt."""
    range_aggs = [
        F.min("record_offset").alias("lowest"),
        F.max("record_offset").alias("highest"),
    ]
    received = checkpoint(
        to_bitsets(
            labelled_receipts(service_logs),
            GROUP_PARTITION_KEY,
            "record_offset",
            *range_aggs,
        )
    )
    offset_ranges = received.groupBy(*GROUP_PARTITION_KEY).agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )

    def find_skipped(records: DataFrame) -> DataFrame:
        return (
            join_lookup(records, offset_ranges, PARTITION_KEY)
            .filter("record_offset BETWEEN lowest AND highest")
            .transform(without_numbers, received, GROUP_PARTITION_KEY, "record_offset")
        )

    # Filter first to avoid decoding most of the log, unless that would shuffle full record values.
    skipped = (
        messages(find_skipped(log))
        if fits_broadcast(received)
        else find_skipped(messages(log))
    )
    return skipped.select(*_GROUP_POSITION_KEY, "id", "fetched_at")


def unmatched_receipts(log: DataFrame, service_logs: DataFrame) -> DataFrame:
    """Find receipts whose offset has no record, a rejected record or a different message.

    A write acknowledged only by the leader can be lost after it is consumed, and its offset can be
    reused. These receipts are the only evidence of such a loss.
    """
    content_hash = xxhash64("id", "seq_number")
    stored = decode_records(log).select(
        *POSITION_KEY, "error", content_hash.alias("stored_content")
    )
    logs_with_topic = service_logs.filter("topic IS NOT NULL")
    receipt_cols = ["pod", *_GROUP_POSITION_KEY, "id", "seq_number"]
    received = receipts(logs_with_topic).select("line_id", *receipt_cols)
    problem = (
        when(col("stored_content").isNull(), "no_record")
        .when(col("error").isNotNull(), "reject")
        .when(col("stored_content") != content_hash, "other_message")
    )
    return (
        join_salted(
            received,
            stored,
            POSITION_JOIN_KEY,
            "left",
            sample=receipts(sample_for_skew(logs_with_topic)),
        )
        .filter(problem.isNotNull())
        .transform(once_per_line, *receipt_cols, problem.alias("problem"))
    )


def redelivered_records(service_logs: DataFrame) -> DataFrame:
    """Find records for which the same consumer group logged more than one receipt."""
    duplicate_candidates = prefilter_duplicate_keys(
        labelled_receipts(service_logs),
        _GROUP_POSITION_KEY,
        labelled_receipts(sample_for_skew(service_logs)),
    )
    return (
        once_per_line(duplicate_candidates, *_GROUP_POSITION_KEY, "pod", "logged_at")
        .groupBy(*_GROUP_POSITION_KEY)
        .agg(
            count("*").alias("deliveries"),
            count_distinct("pod").alias("pods"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
        .filter("deliveries > 1")
    )


def first_receipts(service_logs: DataFrame) -> DataFrame:
    """Return the earliest receipt time per group, topic and message as ``received_at``."""
    return (
        labelled_receipts(service_logs)
        .groupBy("group_id", "topic", col("id").alias("message_id"))
        .agg(F.min("logged_at").alias("received_at"))
    )


def acknowledged_writes(outcomes: DataFrame) -> DataFrame:
    """Return deduplicated acknowledged messages, partitioned for a join on id and topic."""
    agg_exprs = (
        F.max(name).alias(name) for name in ["request_id", "started_at", "finished_at"]
    )
    # Filter null keys up front. A join would otherwise add these filters, preventing shuffle reuse.
    acknowledged = outcomes.filter(
        "ok AND topic IS NOT NULL AND message_id IS NOT NULL"
    )
    return acknowledged.groupBy(*MESSAGE_JOIN_KEY).agg(*agg_exprs)


def request_drain_time(outcomes: DataFrame, service_logs: DataFrame) -> DataFrame:
    """Compute how long each group on a topic took to receive a request's acknowledged messages."""
    request_key = ["request_id", "topic"]
    writes = acknowledged_writes(outcomes)
    # Writes aggregate under a null group_id, and receipts of unknown messages under a null
    # request_id.
    totals = checkpoint(
        first_receipts(service_logs)
        .join(writes, MESSAGE_JOIN_KEY, "left")
        .unionByName(writes, allowMissingColumns=True)
        .groupBy(*request_key, "group_id")
        .agg(
            count("*").alias("messages"),
            micros_between(F.min("started_at"), F.max("received_at")).alias("elapsed"),
        )
    )
    sent = totals.filter("group_id IS NULL").selectExpr(
        *request_key, "messages AS acknowledged"
    )
    progress = totals.filter("group_id IS NOT NULL")
    return (
        join_lookup(sent, progress.select("topic", "group_id").distinct(), ["topic"])
        .join(progress, [*request_key, "group_id"], "left")
        .select(
            *request_key,
            "group_id",
            "acknowledged",
            zero_if_null("messages").alias("received"),
            when(col("messages") == col("acknowledged"), col("elapsed")).alias(
                "drain_us"
            ),
        )
    )


def message_traces(
    outcomes: DataFrame,
    log: DataFrame,
    service_logs: DataFrame,
    sample_buckets: int = 8,
) -> DataFrame:
    """Return all sent, stored and received events for a deterministic sample of message ids.

    The sampling rate is ``sample_buckets / 256``.
    """

    def sample_events(
        df: DataFrame, stage_name: str, time_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.filter(is_in_sample(col("id"), sample_buckets)).select(
            "id",
            lit(stage_name).alias("stage"),
            col(time_col).alias("event_at"),
            *extra_cols,
        )

    sent = sample_events(
        outcomes.withColumnRenamed("message_id", "id"), "sent", "started_at", "topic"
    )
    stored = sample_events(messages(log), "stored", "record_ts", *POSITION_KEY)
    received = sample_events(
        receipts(service_logs),
        "received",
        "logged_at",
        *POSITION_KEY,
        "group_id",
        "line_id",
    )
    return (
        sent.distinct()
        .unionByName(stored, allowMissingColumns=True)
        .unionByName(received.distinct(), allowMissingColumns=True)
    )
