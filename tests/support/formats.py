"""Pure-Python reference parsers for the text formats, used to verify the Spark parsers."""

import codecs
import json
import re
from datetime import date
from fractions import Fraction

codecs.register_error("replace_each_byte", lambda error: ("\ufffd", error.start + 1))

_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4})-(\d\d)-(\d\d)T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))",
    re.ASCII,
)
_DURATION_TERM = r"(\d+(?:\.\d+)?)(h|ms|m|s|µs|ns)"
_RECEIPT_PATTERN = re.compile(
    r"(?=message received: id=([^ ]*) seq=(-?\d+) partition=(\d+) offset=(\d+)"
    rf' latency=(-?(?:{_DURATION_TERM})+)(?:[ "]|\Z))',
    re.ASCII,
)
_UNIT_NANOS = {
    "h": 3600 * 10**9,
    "m": 60 * 10**9,
    "s": 10**9,
    "ms": 10**6,
    "µs": 10**3,
    "ns": 1,
}
_DAYS_IN_400_YEARS = 146_097


class JsonEntries(list):
    """A JSON object represented as a list of key-value pairs, preserving duplicate keys."""

    def named(self, name: str) -> list:
        matching_values = (
            value for key, value in self if key.isascii() and key.lower() == name
        )
        return [value for value in matching_values if value is not None]


def _reject_constant(constant: str):
    raise ValueError(constant)


_JSON_DECODER = json.JSONDecoder(
    object_pairs_hook=JsonEntries, parse_constant=_reject_constant
)


def _is_bigint(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def _replace_surrogates(text: str) -> str:
    return re.sub("[\ud800-\udfff]", "\ufffd", text)


def parse_timestamp_micros(text: str) -> int | None:
    if not (match := _TIMESTAMP_PATTERN.fullmatch(text)):
        return None
    year, month, day, hour, minute, second = map(int, match.groups()[:6])
    try:
        days = (date(2000 + year % 400, month, day) - date(1970, 1, 1)).days
    except ValueError:
        return None
    days += (year // 400 - 5) * _DAYS_IN_400_YEARS
    utc_offset_minutes = (
        int(f"{match[8]}{int(match[9]) * 60 + int(match[10])}") if match[8] else 0
    )
    seconds = ((days * 24 + hour) * 60 + minute - utc_offset_minutes) * 60 + second
    return seconds * 10**6 + int((match[7] or "").ljust(6, "0")[:6])


def decode(value: bytes | None) -> tuple:
    """Decode a record value into (error, id, payload, epoch microseconds, source, seq_number)."""

    def error_row(error: str) -> tuple:
        return (error, None, None, None, None, None)

    if not value:
        return error_row("empty")
    try:
        document = _JSON_DECODER.decode(value.decode(errors="replace_each_byte"))
    except ValueError:
        return error_row("syntax")
    entries = JsonEntries() if document is None else document
    if not isinstance(entries, JsonEntries):
        return error_row("not_object")

    string_fields = {
        name: entries.named(name) for name in ["id", "payload", "timestamp", "source"]
    }
    seq_numbers = [0, *entries.named("seq_number")]
    all_strings = all(
        isinstance(text, str) for values in string_fields.values() for text in values
    )
    if not all_strings or not all(map(_is_bigint, seq_numbers)):
        return error_row("wrong_type")
    timestamps = [
        parse_timestamp_micros(text)
        for text in ["0001-01-01T00:00:00Z", *string_fields["timestamp"]]
    ]
    if None in timestamps:
        return error_row("bad_timestamp")

    last_values = {
        name: _replace_surrogates(["", *values][-1])
        for name, values in string_fields.items()
    }
    timestamp = None if timestamps[-1] == timestamps[0] else timestamps[-1]
    return (
        None,
        last_values["id"],
        last_values["payload"],
        timestamp,
        last_values["source"],
        seq_numbers[-1],
    )


def parse_field_types(value: bytes | None) -> set[tuple[str, str]]:
    """Return top-level (field name, JSON type) pairs; empty unless ``value`` is exactly one object."""
    types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        JsonEntries: "object",
    }
    try:
        document = _JSON_DECODER.decode(
            (value or b"").decode(errors="replace_each_byte")
        )
    except ValueError:
        return set()
    entries = document if isinstance(document, JsonEntries) else []
    return {
        (_replace_surrogates(name), types.get(type(field_value), "number"))
        for name, field_value in entries
    }


def requested_count(body: str | None) -> int | None:
    try:
        document, _ = _JSON_DECODER.raw_decode((body or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    entries = JsonEntries() if document is None else document
    if not isinstance(entries, JsonEntries):
        return None
    counts = [0, *entries.named("count")]
    return counts[-1] if all(map(_is_bigint, counts)) else None


def parse_duration_micros(text: str) -> int | None:
    nanos = sum(
        Fraction(number) * _UNIT_NANOS[unit]
        for number, unit in re.findall(_DURATION_TERM, text)
    )
    if nanos >= 2**63 - 1:
        return None
    return (nanos // 1000) * (-1 if text.startswith("-") else 1)


def parse_receipt(line: str) -> tuple | None:
    for match in _RECEIPT_PATTERN.finditer(line):
        seq, partition, offset = map(int, match.group(2, 3, 4))
        if _is_bigint(seq) and partition < 2**31 and _is_bigint(offset):
            return (match[1], seq, partition, offset, parse_duration_micros(match[5]))
    return None
