"""Column expressions for processing a document's full text within a single row."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from topicmill.functions.evaluation import with_pushdown_barrier, bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with null replaced by an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key() -> Column:
    """Return a non-null key that distinguishes rows by id and text, and sorts by id with nulls last."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        xxhash64(sanitized_text()).alias("text_hash"),
    )


def pack_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns, and alias the original columns by position to avoid name collisions."""
    return docs.select("*", *columns.values()).toDF(
        *_build_column_aliases(docs).values(), *columns
    )


def original_column(docs: DataFrame, name: str) -> Column:
    """Reference an original column of ``docs`` by the alias that ``pack_columns`` gave it."""
    return col(_build_column_aliases(docs)[name])


def unpack_columns(
    packed: DataFrame,
    docs: DataFrame,
    text: Column | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Restore the columns of ``docs``, updating the text and ``n_chars`` where ``text`` is not null.

    The working columns in ``extra_columns`` are appended, replacing originals of the same name.
    """
    columns = {
        name: original_column(docs, name)
        for name in docs.columns
        if name.lower() not in extra_columns
    }
    if text is not None:
        packed = packed.select("*", with_pushdown_barrier(new_text=text))
        columns["text"] = coalesce("new_text", columns["text"].cast("string"))
        if "n_chars" in columns:
            columns["n_chars"] = coalesce(length("new_text"), columns["n_chars"])
    return packed.select(
        *(column.alias(name) for name, column in columns.items()), *extra_columns
    )


def _build_column_aliases(docs: DataFrame) -> dict[str, str]:
    return {name: f"original_{index}" for index, name in enumerate(docs.columns)}


def extract_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a regex pattern."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of regex matches as a bigint."""
    return regexp_count(text, lit(pattern)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z, using the much faster ``lower`` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON. Catalyst parses it once, during query planning."""
    return from_json(lit(json.dumps(value)), schema)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(n log n) time (Hillis-Steele)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_preceding(value: Column, index: Column) -> Column:
            return when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            )

        return transform(acc, combine_with_preceding)

    def scan(array: Column) -> Column:
        strides = nested_literal([2**power for power in range(31)], "array<int>")
        return aggregate(
            F.filter(strides, lambda stride: stride < size(array)), array, scan_step
        )

    return bind_once(values, scan)
