"""Format and parse consumer and producer log lines."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_extract,
    split,
    when,
)

from topicmill.functions.durations import (
    DURATION_PATTERN,
    parse_duration_micros,
    format_duration,
)
from topicmill.functions.evaluation import with_pushdown_barrier
from topicmill.functions.numbers import (
    BIGINT_MAX,
    BIGINT_PATTERN,
    INT_MAX,
    build_digit_range_pattern,
)
from topicmill.functions.text import byte_slice

# Log messages emitted by the services.
RECEIVED = "message received"
DECODE_FAILED = "failed to unmarshal message at offset "
READ_FAILED = "failed to read message"
STARTING = "starting consumer"
STOPPING = "shutting down consumer"
PRODUCE_COMPLETE = "produce complete: sent=%d errors=%d duration=%dms"

_RECEIPT_PATTERN = (
    f"{RECEIVED}: id=([^ ]* seq={BIGINT_PATTERN} partition={build_digit_range_pattern(INT_MAX)}"
    rf' offset={build_digit_range_pattern(BIGINT_MAX)} latency={DURATION_PATTERN})(?=[ "]|\z)'
)


@cache
def consumer_line() -> Column:
    """Format a record's consumer log line: a receipt, or an error if decoding failed."""
    offset = col("record_offset").cast("string")
    receipt_line = concat(
        lit(f"{RECEIVED}: id="),
        col("id"),
        lit(" seq="),
        col("seq_number").cast("string"),
        lit(" partition="),
        col("partition_no").cast("string"),
        lit(" offset="),
        offset,
        lit(" latency="),
        format_duration(col("latency_us")),
    )
    error_line = concat(lit(DECODE_FAILED), offset)
    return (
        when(col("error").isNull(), receipt_line)
        .otherwise(error_line)
        .alias("log_line")
    )


def consumer_lines(logs: DataFrame) -> DataFrame:
    """Return the log rows emitted by consumer pods."""
    return logs.filter(col("app") == "consumer")


def line_contains(phrase: str) -> Column:
    """Check whether the log line contains ``phrase``; false for a null line."""
    return coalesce(col("log_line").contains(phrase), lit(False))


def is_receipt() -> Column:
    """Check whether the log line contains a complete receipt, ignoring surrounding text or JSON."""
    return coalesce(col("log_line").rlike(_RECEIPT_PATTERN), lit(False))


def parse_receipt_lines(logs: DataFrame) -> DataFrame:
    """Parse consumer rows that mention a receipt, adding a ``parsed`` flag and the receipt fields.

    The fields are ``id``, ``seq_number``, ``partition_no``, ``record_offset`` and ``latency_us``,
    all null if the receipt is incomplete. Rows that were shipped twice are not deduplicated.
    """
    receipt_text, field_columns = _build_receipt_parser()
    candidate_lines = consumer_lines(logs).filter(col("log_line").contains(RECEIVED))
    return candidate_lines.select("*", receipt_text).select(
        *logs.columns, *field_columns
    )


def receipts(logs: DataFrame) -> DataFrame:
    """Return the complete receipts from ``parse_receipt_lines``."""
    return parse_receipt_lines(logs).filter("parsed")


def labelled_receipts(logs: DataFrame) -> DataFrame:
    """Return the complete receipts from pods with a known consumer group and topic."""
    return receipts(logs.filter("group_id IS NOT NULL AND topic IS NOT NULL"))


def once_per_line(lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``line_id`` and ``columns`` and deduplicate, without shuffling the log text."""
    return lines.select("line_id", *columns).distinct()


@cache
def _build_receipt_parser() -> tuple[Column, list[Column]]:
    """Build expressions for the receipt text (from the id on, empty if absent) and its fields."""
    is_parsed = col("_receipt") != ""
    tokens = split(when(is_parsed, col("_receipt")), " ")

    def extract_field(index: int, name: str) -> Column:
        return byte_slice(
            tokens[index], len(f"{name}=") + 1, octet_length(tokens[index])
        )

    return with_pushdown_barrier(
        _receipt=regexp_extract("log_line", _RECEIPT_PATTERN, 1)
    ), [
        is_parsed.alias("parsed"),
        tokens[0].alias("id"),
        extract_field(1, "seq").cast("bigint").alias("seq_number"),
        extract_field(2, "partition").cast("int").alias("partition_no"),
        extract_field(3, "offset").cast("bigint").alias("record_offset"),
        parse_duration_micros(extract_field(4, "latency")).alias("latency_us"),
    ]
