"""Validate produce requests and expand the accepted ones into messages."""

import math
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)

from topicmill.functions import strict_json
from topicmill.functions.evaluation import with_pushdown_barrier
from topicmill.functions.ids import deterministic_uuid
from topicmill.functions.numbers import trunc_div

MAX_COUNT = 1_000_000
# Error responses for rejected requests, and the constant parts of generated messages.
INVALID_BODY = "invalid request body"
COUNT_OUT_OF_RANGE = f"count must be between 1 and {MAX_COUNT}"
PAYLOAD_PREFIX = "message payload "
PRODUCER_SOURCE = "producer"

_CHUNK_MESSAGES = 2_000
_MIN_TASK_MESSAGES = 10_000
_MAX_TASK_MESSAGES = 4_000_000


def validate_requests(requests: DataFrame) -> DataFrame:
    """Replace each request's ``body`` with ``requested_count``, ``accepted`` and ``error``.

    Only the first JSON value in a body is parsed. It must be null, or an object whose ``count``
    fields (ASCII case-insensitive) are null or 64-bit integers. The last one is used, defaulting
    to 0 if there is none. ``requested_count`` is null for a malformed body.
    """
    flat_body, requested_count = _build_body_parser()
    count = col("requested_count")
    in_range = count.between(1, MAX_COUNT)
    error = when(count.isNull(), INVALID_BODY).when(~in_range, COUNT_OUT_OF_RANGE)
    passthrough_cols = [name for name in requests.columns if name != "body"]
    return (
        requests.withColumn("_flat", flat_body)
        .select(
            *passthrough_cols, with_pushdown_barrier(requested_count=requested_count)
        )
        .withColumns({"accepted": error.isNull(), "error": error})
    )


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass validation, with their ``requested_count``."""
    return validate_requests(requests).filter("accepted").drop("accepted", "error")


def to_sequence_ranges(validated_requests: DataFrame) -> DataFrame:
    """Convert each accepted request to an inclusive range from ``from_seq`` to ``to_seq``."""
    return validated_requests.filter("accepted").selectExpr(
        "request_id",
        "topic",
        "requested_at",
        "0L AS from_seq",
        "requested_count - 1 AS to_seq",
    )


def generate_messages(
    ranges: DataFrame, seed: str = "", total: int | None = None
) -> DataFrame:
    """Expand each range to one row per sequence number, with its columns and the message fields.

    Ranges are split into chunks and only the chunks are shuffled, so a very large request is
    spread across many tasks. Messages are assigned to tasks deterministically. Pass the ``total``
    number of messages, if known, to avoid an extra job to count them.
    """
    if total is None:
        total = ranges.agg(expr("sum(to_seq - from_seq + 1)")).first()[0] or 0
    num_tasks = _task_count(ranges.sparkSession, total)
    chunk_starts = sequence("from_seq", "to_seq", lit(_CHUNK_MESSAGES))
    round_robin_index = F.hash("request_id", "from_seq") + trunc_div(
        col("_first"), _CHUNK_MESSAGES
    )
    chunks = (
        ranges.withColumn("_first", explode(chunk_starts)).repartitionById(
            num_tasks, pmod(round_robin_index, lit(num_tasks)).cast("int")
        )
        # Sorting the chunks is cheap and enables data skipping when readers filter by topic.
        .sortWithinPartitions("topic", "request_id", "_first")
    )
    seq_numbers = sequence(
        "_first", least(col("_first") + _CHUNK_MESSAGES - 1, "to_seq")
    )
    numbered = chunks.select(*ranges.columns, explode(seq_numbers).alias("seq_number"))
    return _with_message_fields(numbered, seed)


def generate_request_messages(
    spark: SparkSession, topic: str, count: int, seed: str
) -> DataFrame:
    """Generate the messages for a single request at the current time, without a shuffle."""
    if not 1 <= count <= MAX_COUNT:
        raise ValueError(COUNT_OUT_OF_RANGE)
    numbered = spark.range(count, numPartitions=_task_count(spark, count)).select(
        lit(None).cast("bigint").alias("request_id"),
        lit(topic).alias("topic"),
        current_timestamp().alias("requested_at"),
        col("id").alias("seq_number"),
    )
    return _with_message_fields(numbered, seed)


def _task_count(spark: SparkSession, messages: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, messages // _MIN_TASK_MESSAGES
    )
    return max(math.ceil(messages / _MAX_TASK_MESSAGES), parallelism, 1)


def _with_message_fields(numbered: DataFrame, seed: str) -> DataFrame:
    """Add the message fields to rows with ``request_id``, ``requested_at`` and ``seq_number``.

    Ids are derived from those columns and ``seed``, so a retried task generates identical
    messages and readers can detect the duplicates.
    """
    return numbered.withColumn("_seed", lit(seed)).select(
        *numbered.columns, *_message_fields()
    )


@cache
def _message_fields() -> list[Column]:
    return [
        deterministic_uuid(
            "_seed", unix_micros("requested_at"), "request_id", "seq_number"
        ).alias("id"),
        concat(lit(PAYLOAD_PREFIX), col("seq_number").cast("string")).alias("payload"),
        col("requested_at").alias("produced_at"),
        lit(PRODUCER_SOURCE).alias("source"),
    ]


@cache
def _build_body_parser() -> tuple[Column, Column]:
    """Build expressions for the flattened body (null if malformed) and the count parsed from it."""
    body, flat_col = col("body"), col("_flat")
    flat_body = (
        when(strict_json.is_flat_object(body), body)
        .when(strict_json.starts_with_pattern(body, "null"), "{}")
        .when(strict_json.starts_with_object(body), strict_json.flatten(body))
    )
    type_mismatch = strict_json.has_type_mismatch(
        flat_col, {"count": strict_json.INTEGER_VALUE_PATTERN}
    )
    return flat_body, when(~type_mismatch, strict_json.last_integer(flat_col, "count"))
