"""Producer jobs: validate requests, generate their messages, and publish them."""

import logging
import random
import time
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    spark_partition_id,
    when,
)

from topicmill.functions.numbers import zero_if_null
from topicmill.functions.times import format_rfc3339
from topicmill.operators.encode import (
    encode_plain_records,
    encode_records,
    encode_stamped_records,
)
from topicmill.operators.joins import broadcast_if_small, prefilter_for_join
from topicmill.operators.log_lines import PRODUCE_COMPLETE
from topicmill.operators.ordered import (
    preceding_sum,
    sampled_block,
    with_preceding_aggregates,
)
from topicmill.operators.requests import (
    generate_request_messages,
    generate_messages,
    validate_requests,
    to_sequence_ranges,
)
from topicmill.operators.routing import (
    DEFAULT_PARTITIONS,
    route_one_topic,
    route_records,
    with_partition_count,
)
from topicmill.reports.writes import missing_sequence_ranges
from topicmill.sources.batch_table import BatchTable, new_batch_label
from topicmill.sources.broker import Broker
from topicmill.sources.scratch import checkpoint, scratch_folder, stage_as_parquet
from topicmill.sources.topic_log import TopicLog

_RESULT_SCHEMA = (
    "request_id bigint, topic string, error string, total_sent bigint, total_errors bigint, "
    "first_partition int, first_offset bigint, duration_ms bigint"
)
_FAILURE_SCHEMA = "request_id bigint, failed bigint"
_REQUEST_SEQ_KEY = ["request_id", "seq_number"]

logger = logging.getLogger(__name__)


class SendResult(NamedTuple):
    total_sent: int
    total_errors: int
    duration_ms: int


def get_request_results_table(log: TopicLog) -> BatchTable:
    """Return the table with the result or validation error of every request processed for this log."""
    return log.side_table("request_results", _RESULT_SCHEMA)


def send(
    spark: SparkSession,
    target: TopicLog | Broker,
    topic: str,
    count: int,
    partitions: int | None = None,
) -> SendResult:
    """Produce ``count`` messages, each timestamped at creation, to a log or a live broker.

    If ``partitions`` is None, a log uses the default partition count and a broker uses the topic's.
    """
    start_time, error_count = time.monotonic(), 0
    messages = generate_request_messages(spark, topic, count, seed=new_batch_label())
    messages = messages.withColumn("number", col("seq_number"))
    if isinstance(target, TopicLog):
        partitions = DEFAULT_PARTITIONS if partitions is None else partitions
        routed, end_offsets = route_one_topic(
            messages, count, partitions, target.ends_of(topic)
        )
        target.append_dealt(encode_stamped_records(routed), topic, end_offsets)
    elif (unacknowledged := _try_write(target, messages, partitions)) is not None:
        error_count = unacknowledged.count()
    result = SendResult(count - error_count, error_count, _elapsed_millis(start_time))
    logger.info(PRODUCE_COMPLETE, *result)
    return result


def produce(
    requests: DataFrame,
    log: TopicLog,
    partitions: int = DEFAULT_PARTITIONS,
    label: str | None = None,
    by_wall_clock: bool = False,
) -> DataFrame:
    """Produce the requested messages to a log, then store and return one result per request.

    Totals are counted from the written records. All requests are processed together, so they share
    one ``duration_ms``. Retrying with the same ``label`` only completes the unfinished steps.
    Messages use their request's timestamp, or their own creation time if ``by_wall_clock`` is set.
    """
    label = label or new_batch_label()
    start_time = time.monotonic()
    validated = checkpoint(validate_requests(requests))
    messages = _generate_numbered_messages(to_sequence_ranges(validated), seed=label)
    encode = encode_stamped_records if by_wall_clock else encode_plain_records
    log.append(encode(route_records(messages, partitions, log.end_offsets())), label)
    duration_ms = _elapsed_millis(start_time)

    stored = log.batch(label)
    is_first = col("seq_number") == 0
    write_stats = stored.groupBy("request_id").agg(
        F.count("*").alias("written"),
        F.min(when(is_first, col("partition_no"))).alias("first_partition"),
        F.min(when(is_first, col("record_offset"))).alias("first_offset"),
    )
    request_stats = validated.join(write_stats, "request_id", "left")
    results_table = get_request_results_table(log)
    results_table.append(
        _results(request_stats, duration_ms, "first_partition", "first_offset"), label
    )
    return results_table.read_batches(label)


def produce_to_broker(
    requests: DataFrame, broker: Broker, partitions: int | None = None
) -> DataFrame:
    """Produce to a live broker with wall-clock timestamps, and return one result per request.

    A task's messages count as sent once the broker has acknowledged all of them. The others count
    as errors, although some may have been stored. Ids are the same across retries and resubmitted
    requests, so consumers can deduplicate.
    """
    start_time = time.monotonic()
    validated = stage_as_parquet(validate_requests(requests))
    failures = _write_to_broker(
        broker, _generate_numbered_messages(to_sequence_ranges(validated)), partitions
    )
    written_count = col("requested_count") - zero_if_null("failed")
    request_stats = validated.join(failures, "request_id", "left").withColumn(
        "written", written_count
    )
    return _results(request_stats, _elapsed_millis(start_time))


def resend_unacknowledged(
    requests: DataFrame, outcomes: DataFrame, log: TopicLog, topics: DataFrame
) -> DataFrame:
    """Resend every message of an accepted request that was neither acknowledged nor stored.

    A write reported as failed may still have been stored, so ids that already exist as keys in
    their topic are skipped. Lost messages keep their original id; only those never attempted get a
    new one. A second run sends nothing. Returns the ``resent`` count and sequence range per request.
    """
    label = new_batch_label()
    attempts = stage_as_parquet(_find_unacknowledged_attempts(outcomes, log.read()))
    appended = (
        log.appended.read().filter("request_id IS NOT NULL").select(*_REQUEST_SEQ_KEY)
    )
    stored = attempts.filter("is_stored").select(*_REQUEST_SEQ_KEY).union(appended)
    acks = outcomes.select(*_REQUEST_SEQ_KEY, "ok").union(
        stored.withColumn("ok", lit(True))
    )
    missing_ranges = stage_as_parquet(
        missing_sequence_ranges(requests, acks)
        .join(requests.select("request_id", "requested_at"), "request_id")
        .transform(with_partition_count, topics)
    )
    records = (
        _generate_numbered_messages(missing_ranges, seed=label)
        .join(broadcast_if_small(attempts), _REQUEST_SEQ_KEY, "left")
        .withColumn("id", coalesce("message_id", "id"))
        .transform(route_records, col("partition_count"), log.end_offsets())
        .transform(encode_records)
    )
    log.append(records, label)
    return (
        log.batch(label)
        .groupBy("request_id", "topic")
        .agg(
            F.count("*").alias("resent"),
            F.min("seq_number").alias("min_seq"),
            F.max("seq_number").alias("max_seq"),
        )
    )


def _find_unacknowledged_attempts(outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """Return the id and ``is_stored`` flag per failed or unacknowledged request and sequence number."""
    join_keys = ["record_key", "topic"]
    attempts = outcomes.filter("ok IS NOT TRUE")
    attempts = attempts.withColumn("record_key", col("message_id").cast("binary"))
    key_counts = (
        prefilter_for_join(records.select(*join_keys), attempts, join_keys)
        .groupBy(*join_keys)
        .count()
    )
    return (
        attempts.join(key_counts, join_keys, "left")
        .groupBy(*_REQUEST_SEQ_KEY)
        .agg(
            F.min("message_id").alias("message_id"),
            (F.count("count") > 0).alias("is_stored"),
        )
    )


def _generate_numbered_messages(ranges: DataFrame, seed: str = "") -> DataFrame:
    """Expand sequence ranges into messages, numbered within each topic by request and sequence.

    The numbers come from a running sum of range lengths, which avoids shuffling the messages.
    """
    order_by = ["request_id", "from_seq"]
    range_length = expr("to_seq - from_seq + 1")
    range_count, message_count = ranges.agg(
        F.count("*"), zero_if_null(F.sum(range_length))
    ).first()
    block = sampled_block(ranges, *order_by, row_count=range_count)
    return (
        with_preceding_aggregates(
            ranges, ["topic"], order_by, block, dealt=preceding_sum(range_length)
        )
        .withColumn("time_text", format_rfc3339(col("requested_at")))
        .transform(generate_messages, seed, message_count)
        .withColumn("number", expr("dealt + seq_number - from_seq"))
    )


def _write_to_broker(
    broker: Broker, messages: DataFrame, partitions: int | None
) -> DataFrame:
    """Write all topics in one job, and return the ``failed`` message count per request.

    One failing topic aborts the whole job, so the remaining messages are retried topic by topic.
    """
    spark = messages.sparkSession
    failures = BatchTable(spark, scratch_folder(spark, "failures"), _FAILURE_SCHEMA)
    if (remaining := _try_write(broker, messages, partitions)) is not None:
        remaining = stage_as_parquet(remaining)
        for (topic,) in remaining.select("topic").distinct().toLocalIterator():
            failed = _try_write(
                broker, remaining.filter(col("topic") == topic), partitions
            )
            if failed is not None:
                failure_counts = failed.groupBy("request_id").agg(
                    F.count("*").alias("failed")
                )
                failures.append(failure_counts, new_batch_label())
    return failures.read()


def _try_write(
    broker: Broker, messages: DataFrame, partitions: int | None
) -> DataFrame | None:
    """Write to the broker; return None on success, or else the messages of the unfinished tasks."""
    task_id = spark_partition_id()
    observation = Observation()
    task_ids = collect_set("task").alias("tasks")
    observed = messages.withColumn("task", task_id).observe(observation, task_ids)
    records = encode_stamped_records(observed)
    if partitions is not None:
        # End offsets are unknown here, so start at a random partition to avoid skew from small sends.
        shifted_number = col("number") + random.getrandbits(32)
        records = route_records(
            records.withColumn("number", shifted_number), partitions
        )
    try:
        broker.write(records)
    except (Py4JJavaError, PythonException):
        logger.exception("failed to write messages")
        return messages.filter(
            ~task_id.isin(_get_finished_tasks(observed, observation))
        )
    return None


def _get_finished_tasks(observed: DataFrame, observation: Observation) -> list[int]:
    """Return the ids of the successful tasks, the only ones for which Spark reports observed metrics."""
    # If the write never started, the observation is still waiting for its first action, so run one.
    observed.limit(0).collect()
    try:
        return observation.get.get("tasks", [])
    except Py4JJavaError:
        return []


def _results(
    request_stats: DataFrame, duration_ms: int, *extra_columns: str
) -> DataFrame:
    sent_count = when(col("accepted"), zero_if_null("written").cast("bigint"))
    return request_stats.select(
        "request_id",
        "topic",
        "error",
        sent_count.alias("total_sent"),
        (col("requested_count") - sent_count).alias("total_errors"),
        *extra_columns,
        when(col("accepted"), duration_ms).cast("bigint").alias("duration_ms"),
    )


def _elapsed_millis(start_time: float) -> int:
    return int((time.monotonic() - start_time) * 1000)
