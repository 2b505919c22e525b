"""Encode messages as keyed records in the wire format."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, current_timestamp, lit, when

from topicmill.functions.json_escapes import escape_quotes, escape_unsafe
from topicmill.functions.times import NULL_TIME_TEXT, format_rfc3339, wall_clock

# Values of ts_type, which indicates whether the writer or the log set a record's timestamp.
WRITER_CLOCK, LOG_CLOCK = 0, 1


def encode_records(messages: DataFrame) -> DataFrame:
    """Add the record key, value and timestamp columns to rows that have the five message fields.

    The key is the message id. The value is compact JSON, with a null payload or source written as
    an empty string and a null ``produced_at`` as the ``NULL_TIME_TEXT`` sentinel. ``fetched_at``
    is set to the write time, the earliest a consumer could fetch the record.
    """
    return messages.withColumns(_escaped_record())


def encode_plain_records(messages: DataFrame) -> DataFrame:
    """Encode messages that need no JSON escaping, at half the cost of ``encode_records``.

    Expects a preformatted ``time_text`` column, so a shared timestamp is formatted only once.
    """
    return messages.withColumns(_plain_record())


def encode_stamped_records(messages: DataFrame) -> DataFrame:
    """Encode messages that need no JSON escaping, timestamping each with the wall-clock time."""
    return messages.withColumns(_timestamp_columns()).withColumns(_timestamped_record())


@cache
def _escaped_record() -> dict[str, Column]:
    time_text = coalesce(format_rfc3339(col("produced_at")), lit(NULL_TIME_TEXT))
    document = _message_json(
        lambda name: escape_quotes(coalesce(name, lit(""))), time_text
    )
    return _record_columns(escape_unsafe(document))


@cache
def _plain_record() -> dict[str, Column]:
    return _record_columns(_message_json(col, col("time_text")))


@cache
def _timestamp_columns() -> dict[str, Column]:
    return {"produced_at": wall_clock()}


@cache
def _timestamped_record() -> dict[str, Column]:
    """Build record columns without ``current_timestamp()``, so all requests share generated code."""
    produced_at = col("produced_at")
    timestamp_cols = {"record_ts": produced_at, "fetched_at": produced_at}
    return (
        _record_columns(_message_json(col, format_rfc3339(produced_at)))
        | timestamp_cols
    )


def _message_json(format_field: Callable[[str], Column], time_text: Column) -> Column:
    return concat(
        lit('{"id":"'),
        format_field("id"),
        lit('","payload":"'),
        format_field("payload"),
        lit('","timestamp":"'),
        time_text,
        lit('","source":"'),
        format_field("source"),
        lit('","seq_number":'),
        col("seq_number").cast("string"),
        lit("}"),
    )


def _record_columns(document: Column) -> dict[str, Column]:
    return {
        "record_key": col("id").cast("binary"),
        "record_value": document.cast("binary"),
        "record_ts": coalesce("produced_at", current_timestamp()),
        "ts_type": when(col("produced_at").isNull(), LOG_CLOCK).otherwise(WRITER_CLOCK),
        "fetched_at": current_timestamp(),
    }
