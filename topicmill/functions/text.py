"""Helpers for binary and string columns."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    encode,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    substr,
    when,
)

# Matches a valid UTF-8 byte sequence (RFC 3629), with each byte decoded as one character.
_VALID_UTF8_SEQUENCE = (
    r"[\x00-\x7f]"
    r"|[\xc2-\xdf][\x80-\xbf]"
    r"|\xe0[\xa0-\xbf][\x80-\xbf]"
    r"|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
    r"|\xed[\x80-\x9f][\x80-\xbf]"
    r"|\xf0[\x90-\xbf][\x80-\xbf]{2}"
    r"|[\xf1-\xf3][\x80-\xbf]{3}"
    r"|\xf4[\x80-\x8f][\x80-\xbf]{2}"
)
_UP_TO_INVALID_BYTE = rf"\G((?:{_VALID_UTF8_SEQUENCE})*+)[\x80-\xff]"


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte with U+FFFD.

    ``make_valid_utf8`` alone emits a single replacement for a truncated multi-byte sequence, so
    invalid bytes are first mapped to 0xFF, which never forms a sequence with adjacent bytes.
    """
    text = raw_bytes.cast("string")
    masked = regexp_replace(
        decode(raw_bytes, "ISO-8859-1"), _UP_TO_INVALID_BYTE, "$1\xff"
    )
    repaired = make_valid_utf8(encode(masked, "ISO-8859-1").cast("string"))
    return when(is_valid_utf8(text), text).otherwise(repaired)


def byte_length(value: Column | str) -> Column:
    """Return the length in bytes as a bigint, or 0 for null."""
    return coalesce(octet_length(value), lit(0)).cast("bigint")


def byte_slice(ascii_text: Column, start: int, length: Column | int) -> Column:
    """Slice ASCII text by byte position, avoiding the cost of counting characters."""
    return substr(ascii_text.cast("binary"), lit(start), lit(length)).cast("string")


def printable_ascii_class(excluded: str) -> str:
    """Build a regex character class of printable ASCII without the ``excluded`` characters.

    Characters are listed individually because Java matches such a class with a single table
    lookup, which is more than twice as fast as a union of ranges.
    """
    allowed_chars = (
        chr(code) for code in range(0x20, 0x7F) if chr(code) not in excluded
    )
    return f"[{re.escape(''.join(allowed_chars))}]"
