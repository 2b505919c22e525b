"""Publish the messages in an outbox table to a log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, struct, when

from topicmill.operators.decode import messages
from topicmill.operators.encode import encode_records
from topicmill.operators.joins import join_salted, sample_for_skew, prefilter_for_join
from topicmill.operators.ordered import (
    preceding_sum,
    sampled_block,
    with_preceding_aggregates,
)
from topicmill.operators.routing import route_records, with_partition_count
from topicmill.schemas import MESSAGE_JOIN_KEY
from topicmill.sources.batch_table import BatchTable, new_batch_label
from topicmill.sources.scratch import stage_as_parquet
from topicmill.sources.topic_log import TopicLog

MAX_PAYLOAD_BYTES = 2**20

_OUTBOX_KEY = ["batch_id", "seq_number"]
_REPORT_COLUMNS = [*_OUTBOX_KEY, "topic", "message_id"]


def get_batch_totals_table(log: TopicLog) -> BatchTable:
    """Return the table of sent and rejected counts per outbox batch, for each publish to this log."""
    return log.side_table(
        "batch_totals", "batch_id bigint, total_sent bigint, total_errors bigint"
    )


def encode_outbox(outbox: DataFrame) -> DataFrame:
    """Return the encoded key and value, as strings, of each outbox message that has an id."""
    with_ids = (
        outbox.filter("message_id != ''")
        .distinct()
        .withColumnRenamed("message_id", "id")
    )
    return encode_records(with_ids).select(
        *_OUTBOX_KEY,
        "topic",
        col("record_key").cast("string"),
        col("record_value").cast("string"),
    )


def publish_outbox(
    outbox: DataFrame, log: TopicLog, topics: DataFrame, label: str | None = None
) -> DataFrame:
    """Append the outbox to the log, and return each message's position or ``error``.

    Idempotent per ``label``: a retry only completes the steps the earlier call did not finish.
    """
    label = label or new_batch_label()
    validated = outbox.withColumn("error", _rejection_reason())
    block = sampled_block(outbox, *_OUTBOX_KEY)
    sent = _append_to_log(
        validated.filter("error IS NULL").distinct(), block, log, topics, label
    ).select(
        *_OUTBOX_KEY,
        "topic",
        col("record_key").cast("string").alias("message_id"),
        "partition_no",
        "record_offset",
    )
    rejected = (
        validated.filter("error IS NOT NULL")
        .select(*_REPORT_COLUMNS, "error")
        .distinct()
    )
    results = rejected.unionByName(sent, allowMissingColumns=True)
    totals = results.groupBy("batch_id").agg(
        count("record_offset").alias("total_sent"), count("error").alias("total_errors")
    )
    get_batch_totals_table(log).append(totals, label)
    return results


def publish_missing(outbox: DataFrame, log: TopicLog, topics: DataFrame) -> DataFrame:
    """Append the first message of each id missing from its topic, and return each row's ``action``.

    Messages are deduplicated against the log's contents, so this completes any interrupted publish
    and a second run appends nothing.
    """
    is_rejected = _rejection_reason().isNotNull()
    sort_key = struct(*_OUTBOX_KEY)
    stored = (
        messages(log.read())
        .withColumnRenamed("id", "message_id")
        .select(*MESSAGE_JOIN_KEY)
    )
    first_missing = (
        outbox.filter(~is_rejected)
        .groupBy(*MESSAGE_JOIN_KEY)
        .agg(F.min(sort_key).alias("first_place"))
        .join(
            prefilter_for_join(stored, outbox, MESSAGE_JOIN_KEY).distinct(),
            MESSAGE_JOIN_KEY,
            "left_anti",
        )
    )
    action = (
        when(is_rejected, "refused")
        .when(col("first_place").isNull(), "already_stored")
        .when(col("first_place") < sort_key, "repeat")
        .otherwise("published")
    )
    joined = join_salted(
        outbox.distinct(),
        first_missing,
        MESSAGE_JOIN_KEY,
        "left",
        sample_for_skew(outbox),
    )
    classified = stage_as_parquet(
        joined.select(*outbox.columns, action.alias("action"))
    )
    missing = classified.filter("action = 'published'")
    _append_to_log(
        missing, sampled_block(missing, *_OUTBOX_KEY), log, topics, new_batch_label()
    )
    return classified.select(*_REPORT_COLUMNS, "action")


def _rejection_reason() -> Column:
    return when(coalesce("message_id", lit("")) == "", "no id").when(
        octet_length("payload") > MAX_PAYLOAD_BYTES, "too large"
    )


def _append_to_log(
    rows: DataFrame, block: Column | None, log: TopicLog, topics: DataFrame, label: str
) -> DataFrame:
    """Append distinct outbox rows round-robin in batch and sequence order; return the written records."""
    partition_count = col("partition_count")
    end_offsets = log.end_offsets()
    records = (
        with_preceding_aggregates(
            rows, ["topic"], _OUTBOX_KEY, block, number=preceding_sum(lit(1))
        )
        .transform(with_partition_count, topics)
        .transform(
            route_records, partition_count, end_offsets, from_first_partition=True
        )
        .withColumnRenamed("message_id", "id")
        .transform(encode_records)
    )
    log.append(records, label)
    return log.batch(label)
