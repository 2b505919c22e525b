"""Decode raw records into typed messages. Works on batches and streams, and never shuffles.

A value is valid if it is exactly one strict JSON value, either ``null`` or an object whose known
fields have the expected types. Field names are matched ignoring ASCII case, duplicate fields
resolve to the last non-null value, and unknown fields are ignored.

Nearly all records use the producer's exact layout. A fast path detects those with a single regex
and extracts their fields by position; only the rest fall back to general JSON parsing.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get_json_object,
    split,
    substring_index,
    timestamp_micros,
    when,
)

from topicmill.functions import strict_json
from topicmill.functions.evaluation import with_pushdown_barrier
from topicmill.functions.text import printable_ascii_class, decode_utf8
from topicmill.functions.times import (
    NULL_TIME_MICROS,
    RFC3339_PATTERN,
    micros_between,
    parse_rfc3339_micros,
)

_PLAIN_CHAR = printable_ascii_class(excluded='"\\')
# Excludes surrogate escapes and U+FFFD (possibly invalid bytes), which need the fallback's repair.
_SPECIAL_CHAR = r'\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])\p{XDigit}{4}|[^\x00-\x7e\ufffd]'
_PRODUCER_LAYOUT = (
    rf'\A\{{"id":"{_PLAIN_CHAR}*","payload":"{_PLAIN_CHAR}*(?:(?:{_SPECIAL_CHAR}){_PLAIN_CHAR}*)*+",'
    rf'"timestamp":"{RFC3339_PATTERN}","source":"{_PLAIN_CHAR}*","seq_number":-?(?:0|[1-9][0-9]{{0,17}})\}}\z'
)
_DECODED_COLUMNS = [
    "error",
    "id",
    "payload",
    "produced_at",
    "source",
    "seq_number",
    "latency_us",
]
_FIELD_TYPES = {
    "id|payload|timestamp|source": strict_json.STRING_VALUE_PATTERN,
    "seq_number": strict_json.INTEGER_VALUE_PATTERN,
}


def decode_records(log: DataFrame) -> DataFrame:
    """Add ``error``, the five message fields and ``latency_us`` to every record.

    ``error`` is null for valid messages. For rejected records it is the first applicable of
    ``empty``, ``syntax``, ``not_object``, ``wrong_type`` and ``bad_timestamp``, and the message
    fields are null. Latency is ``fetched_at`` minus ``produced_at``; it can be negative, and is
    null if the message has no timestamp.
    """
    intermediate_cols, output_cols = _build_decoder_columns()
    decoded = log
    for column in intermediate_cols:
        decoded = decoded.select("*", column)
    return decoded.select(
        *(name for name in log.columns if name not in _DECODED_COLUMNS), *output_cols
    )


def messages(log: DataFrame) -> DataFrame:
    """Return the successfully decoded records with their message fields."""
    return decode_records(log).filter(col("error").isNull())


def timestamped_messages(log: DataFrame) -> DataFrame:
    """Return records whose message has a timestamp, adding ``produced_at`` and ``latency_us``."""
    return (
        decode_records(log)
        .select(*log.columns, with_pushdown_barrier(produced_at=col("produced_at")))
        .filter(col("produced_at").isNotNull())
        .withColumn("latency_us", micros_between("produced_at", "fetched_at"))
    )


def rejected_records(log: DataFrame) -> DataFrame:
    """Return the records that fail to decode, with their original columns and ``error``."""
    return (
        decode_records(log)
        .filter(col("error").isNotNull())
        .select(*log.columns, "error")
    )


def matches_producer_layout(value: Column) -> Column:
    """Return whether the bytes are a valid five-field message in the producer's exact layout."""
    return value.cast("string").rlike(_PRODUCER_LAYOUT)


def json_text(value: Column) -> Column:
    """Decode the bytes as JSON text, replacing invalid Unicode with U+FFFD."""
    return strict_json.replace_lone_surrogates(decode_utf8(value))


@cache
def _build_decoder_columns() -> tuple[list[Column], list[Column]]:
    """Build the intermediate columns, in dependency order, and the output columns.

    Cached because constructing each expression node takes several JVM calls.
    """
    value, fallback_text, flat_json, timestamp_text, micros = map(
        col, ["record_value", "_foreign", "_flat", "_stamp", "_micros"]
    )
    fast_path_fields = _extract_fields_by_position(value.cast("string"))
    is_valid = col("error").isNull()

    def extract_field(name: str) -> Column:
        parse = (
            strict_json.last_integer
            if name == "seq_number"
            else strict_json.last_string
        )
        return when(fallback_text.isNull(), fast_path_fields[name]).when(
            is_valid, parse(flat_json, name)
        )

    intermediate_cols = [
        when(value.isNull(), "")
        .when(~matches_producer_layout(value), json_text(value))
        .alias("_foreign"),
        when(fallback_text.isNotNull(), _flatten_object(fallback_text)).alias("_flat"),
        with_pushdown_barrier(
            error=when(
                fallback_text.isNotNull(), _decode_error(fallback_text, flat_json)
            )
        ),
        extract_field("timestamp").alias("_stamp"),
        parse_rfc3339_micros(timestamp_text).alias("_micros"),
    ]
    produced_at = when(micros != NULL_TIME_MICROS, timestamp_micros(micros))
    derived = {
        "error": col("error"),
        "produced_at": produced_at,
        "latency_us": micros_between(produced_at, "fetched_at"),
    }
    output_cols = [
        (derived[name] if name in derived else extract_field(name)).alias(name)
        for name in _DECODED_COLUMNS
    ]
    return intermediate_cols, output_cols


def _extract_fields_by_position(text: Column) -> dict[str, Column]:
    """Extract fields from text in the producer's layout by counting quotes from either end.

    Only the payload can contain escaped quotes. Fields before it are counted from the start and
    fields after it from the end, so those quotes never affect the positions.
    """

    def after_quote(count: int) -> Column:
        return split(text, '"', count + 2)[count]

    def after_quote_from_end(count: int) -> Column:
        return substring_index(substring_index(text, '"', -count), '"', 1)

    unescaped_payload = get_json_object(text, "$.payload")
    seq_number_text = substring_index(substring_index(text, ":", -1), "}", 1)
    return {
        "id": after_quote(3),
        "payload": when(text.contains("\\"), unescaped_payload).otherwise(
            after_quote(7)
        ),
        "timestamp": after_quote_from_end(8),
        "source": after_quote_from_end(4),
        "seq_number": seq_number_text.try_cast("bigint"),
    }


def _flatten_object(text: Column) -> Column:
    """Flatten a JSON object.

    Returns ``{}`` for JSON null, an empty string for other non-objects, and null if malformed.
    """
    flattened = (
        when(strict_json.starts_with_pattern(text, r"\{"), strict_json.flatten(text))
        .when(strict_json.starts_with_pattern(text, "null"), "{}")
        .otherwise("")
    )
    return when(strict_json.is_flat_object(text), text).when(
        strict_json.is_single_value(text), flattened
    )


def _decode_error(text: Column, flat_json: Column) -> Column:
    return (
        when(text == "", "empty")
        .when(flat_json.isNull(), "syntax")
        .when(flat_json == "", "not_object")
        .when(strict_json.has_type_mismatch(flat_json, _FIELD_TYPES), "wrong_type")
        .when(
            strict_json.has_type_mismatch(
                flat_json, {"timestamp": f'"{RFC3339_PATTERN}"'}
            ),
            "bad_timestamp",
        )
    )
