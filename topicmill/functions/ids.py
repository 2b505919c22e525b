"""Message ID generation, validation and sampling."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, md5

from topicmill.functions.text import byte_slice

_UUID_V4_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)


def deterministic_uuid(*parts: Column | str) -> Column:
    """Build a version 4 UUID whose random bits come from the MD5 digest of ``parts``."""
    digest = md5(concat_ws(":", *parts))
    return concat(
        byte_slice(digest, 1, 8),
        lit("-"),
        byte_slice(digest, 9, 4),
        lit("-4"),
        byte_slice(digest, 13, 3),
        lit("-8"),
        byte_slice(digest, 16, 3),
        lit("-"),
        byte_slice(digest, 19, 12),
    )


def is_uuid_v4(text: Column) -> Column:
    """Check whether the text is a lowercase version 4 UUID."""
    return text.rlike(_UUID_V4_PATTERN)


def is_in_sample(message_id: Column, sampled_buckets: int) -> Column:
    """Check whether an ID is in a hash-based sample that is consistent across tables and runs.

    A non-empty ID is sampled if the first byte of its MD5 digest is below ``sampled_buckets``,
    giving a sampling rate of ``sampled_buckets / 256``.
    """
    max_digest = f"{sampled_buckets - 1:02x}".ljust(32, "f")
    return (message_id != "") & (md5(message_id) <= max_digest)
