"""Find and replace text spans using built-in functions.

A span has a zero-based ``start`` and an exclusive ``end``, both in code points. Runtime is close
to linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    split,
    struct,
    substring,
    transform,
    when,
)

from topicmill.functions.evaluation import bind_once
from topicmill.llm.columns import extract_matches, prefix_scan

Slicer = Callable[[Column, Column], Column]
_MAX_SLICE_LENGTH = 2**28


def find_spans(text: Column, pattern: str) -> Column:
    """Return ``(start, end, value)`` for the leftmost non-overlapping matches of ``pattern``.

    The pattern must not produce empty matches.
    """

    def locate_matches(parts: Column) -> Column:
        gaps, values = parts["gaps"], parts["values"]

        def make_span(end: Column, index: Column) -> Column:
            start = end - length(values[index])
            return struct(
                start.alias("start"), end.alias("end"), values[index].alias("value")
            )

        strides = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            prefix_scan(strides, lambda left, right: left + right), make_span
        )

    gaps = split(text, pattern)
    values = extract_matches(text, pattern)
    return bind_once(struct(gaps.alias("gaps"), values.alias("values")), locate_matches)


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Call ``body`` with a function that slices ``text`` by start and end position.

    ``substring`` scans a string from the beginning on every call. Encoding it as fixed-width
    UTF-32 lets positions map directly to byte offsets.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                substring(utf32_bytes, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        return body(slice_text)

    return bind_once(encode(text, "UTF-32"), apply_body)


def running_max_ends(spans: Column) -> Column:
    """Return the maximum end before each span, followed by the overall maximum.

    ``spans`` must be sorted by start.
    """
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. ``spans`` must be sorted by start.

    Spans fully covered by earlier spans are skipped.
    """

    def rewrite_text(slice_text: Slicer, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prefix = slice_text(
                max_ends[index], greatest(span["start"], max_ends[index])
            )
            return when(
                span["end"] > max_ends[index], concat(prefix, span["replacement"])
            )

        tail = slice_text(element_at(max_ends, -1), lit(_MAX_SLICE_LENGTH))
        return concat_ws("", transform(spans, build_segment), tail)

    return bind_once(
        running_max_ends(spans),
        lambda max_ends: with_slicer(
            text, lambda slice_text: rewrite_text(slice_text, max_ends)
        ),
    )
