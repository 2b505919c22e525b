"""Deduplicate passages using a sliding window of sentences.

A span of consecutive sentences starts at every sentence. Spans are hashed, and only their hashes
and offsets are shuffled. The first occurrence of each span is kept; sentences covered by later
occurrences are removed from their documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from topicmill.functions.evaluation import bind_once
from topicmill.functions.numbers import BIGINT_MAX, zero_if_null
from topicmill.llm import hashing
from topicmill.llm.columns import (
    original_column,
    pack_columns,
    unpack_columns,
    sanitized_text,
)
from topicmill.llm.spans import running_max_ends
from topicmill.operators.joins import join_lookup, join_salted
from topicmill.sources.scratch import stage_as_parquet

_SPAN_SCHEMA = (
    "rank bigint, variant int, span bigint, start int, end int, again boolean"
)
_TERMINATORS = list(b".!?")
_CLOSERS = list(b"\"')]")


@dataclass(frozen=True)
class SpanRule:
    """Span length settings: ``sentences`` sentences per span, subject to word count limits.

    Short sentences repeat by chance, so a span is extended until it has ``min_words`` words.
    Long sentences do not, so a span ends early at the sentence that reaches ``enough_words``.
    A run of at least ``sentences`` sentences with fewer than ``min_words`` words is also a span,
    but is compared with its context: it is a duplicate if any ``min_words``-word window containing
    it is a duplicate.
    """

    sentences: int = 3
    min_words: int = 25
    enough_words: int = 30


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return ``doc_id``, ``n_repeated_spans``, ``removed_chars`` and remaining ``text`` per row.

    A sentence ends at a line break, or at whitespace after ``.``, ``!`` or ``?`` and an optional
    closing quote or bracket. Spans are compared word by word, ignoring ASCII case and whitespace
    differences. The first occurrence is the earliest one in the document with the lowest id.
    Sentences are removed with their trailing whitespace. Spans with the same start count as one.

    Null text stays null, text too short for a span is unchanged, and long text is not truncated.
    Null ids sort last. Rows with the same id tie and are not deduplicated against each other.
    Other columns are ignored, and empty input produces empty output.
    """
    deduplicated = _with_removal_ranges(docs, rule).withColumn(
        "left", _remaining_text()
    )
    return deduplicated.select(
        original_column(docs, "doc_id").alias("doc_id"),
        zero_if_null("n_spans").alias("n_repeated_spans"),
        zero_if_null(length("text") - length("left")).alias("removed_chars"),
        coalesce("left", original_column(docs, "text").cast("string")).alias("text"),
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return all rows and columns, with text deduplicated as in ``find_repeated_spans``."""
    return unpack_columns(_with_removal_ranges(docs, rule), docs, _remaining_text())


def _with_removal_ranges(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return packed documents with the sorted byte ranges to remove, or null if there are none."""
    rank = coalesce(col("doc_id").cast("bigint"), lit(BIGINT_MAX))
    packed = pack_columns(
        docs, rank=rank, variant=F.hash(sanitized_text()), text=sanitized_text()
    )

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in hashing.iter_chunk_slices(batch["text"]):
                yield _extract_spans(batch[chunk], rule)

    spans = stage_as_parquet(
        packed["rank", "variant", "text"].mapInArrow(hash_spans, _SPAN_SCHEMA)
    )
    rank_bounds = spans.groupBy("span").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    shared_spans = stage_as_parquet(rank_bounds.filter("first < last").drop("last"))
    removal_ranges = (
        join_salted(spans, shared_spans, ["span"], "left")
        .filter("again OR rank > first")
        .groupBy("rank", "variant")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
        .withColumn("n_spans", size(array_distinct("spans.start")))
        .select("rank", "variant", "n_spans", _merged(col("spans")))
    )
    return join_lookup(
        packed, stage_as_parquet(removal_ranges), ["rank", "variant"], "left"
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping spans into disjoint ranges. ``spans`` must be sorted by start."""

    def make_range(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def merge_ranges(max_ends: Column) -> Column:
        def is_range_end(end: Column, index: Column) -> Column:
            return (index > 0) & coalesce(end < get(spans, index)["start"], lit(True))

        first_spans = F.filter(
            spans, lambda span, index: (index == 0) | (max_ends[index] < span["start"])
        )
        return zip_with(
            first_spans["start"], F.filter(max_ends, is_range_end), make_range
        )

    return bind_once(running_max_ends(spans), merge_ranges).alias("cuts")


def _extract_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    content, offsets = hashing.get_text_buffers(batch["text"])
    words = hashing.tokenize_whitespace(batch["text"])
    edges = _sentence_boundaries(content, words)

    span_bounds = np.hstack(
        [
            find(edges, words.bounds, rule)
            for find in (_long_span_bounds, _short_span_bounds)
        ]
    )
    compare_start, compare_end, first_word, end_word = span_bounds[
        :, np.argsort(span_bounds[0], stable=True)
    ]
    doc_index = np.searchsorted(words.bounds, first_word, "right") - 1

    hashes = hashing.run_hashes(words.hashes().values, compare_start, compare_end)
    end = np.minimum(
        np.append(words.starts, offsets[-1])[end_word], offsets[doc_index + 1]
    )
    is_repeat_in_doc = np.ones(len(hashes), bool)
    is_repeat_in_doc[
        np.unique(hashes + doc_index.astype(np.uint64), return_index=True)[1]
    ] = False
    columns = {
        "rank": batch["rank"].take(doc_index),
        "variant": batch["variant"].take(doc_index),
        "span": hashes.view(np.int64),
        "start": (words.starts[first_word] - offsets[doc_index]).astype(np.int32),
        "end": (end - offsets[doc_index]).astype(np.int32),
        "again": is_repeat_in_doc,
    }
    return pa.record_batch(columns)


def _long_span_bounds(
    edges: np.ndarray, bounds: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return one column of word indices per span: the range to compare, then the one to remove."""
    first_word = edges[:-1]
    target_edge = np.arange(len(first_word)) + rule.sentences
    min_edge = np.searchsorted(edges, first_word + rule.min_words)
    max_edge = np.searchsorted(edges, first_word + rule.enough_words)
    last_edge = np.maximum(min_edge, np.minimum(target_edge, max_edge))
    in_bounds = last_edge <= np.searchsorted(
        edges, bounds[np.searchsorted(bounds, first_word, "right")]
    )
    return np.stack([first_word[in_bounds], edges[last_edge[in_bounds]]] * 2)


def _short_span_bounds(
    edges: np.ndarray, bounds: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return bounds for short runs of complete sentences within each ``min_words``-word window.

    A run needs at least ``rule.sentences`` sentences. The layout matches ``_long_span_bounds``.
    """
    text_ends = np.repeat(bounds[1:], np.diff(bounds))
    start = np.flatnonzero(np.arange(bounds[-1]) + rule.min_words <= text_ends)
    end = start + rule.min_words
    first = np.searchsorted(edges, start)
    last = np.searchsorted(edges, end, "right") - 1
    is_short = (last - first >= rule.sentences) & (
        edges[last] - edges[first] < rule.min_words
    )
    return np.stack([start, end, edges[first], edges[last]])[:, is_short]


def _sentence_boundaries(
    content: np.ndarray, words: hashing.TokenizedTexts
) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    second_last_byte = words.data[words.ends - 2]
    is_quoted_end = np.isin(last_byte, _CLOSERS) & np.isin(
        second_last_byte, _TERMINATORS
    )
    ends_sentence = np.isin(last_byte, _TERMINATORS) | (
        is_quoted_end & (words.ends - words.starts > 1)
    )
    is_boundary = np.concatenate([[True], ends_sentence])
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(content == ord("\n")))] = (
        True
    )
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def _remaining_text() -> Column:
    ranges = col("cuts")

    def remove_ranges(text_bytes: Column) -> Column:
        def segment_before(byte_range: Column, index: Column) -> Column:
            start = coalesce(get(ranges, index - 1)["end"], lit(0))
            return substring(
                text_bytes, start + 1, greatest(byte_range["start"] - start, lit(0))
            )

        tail = substr(text_bytes, element_at(ranges, -1)["end"] + 1)
        segments = array_append(transform(ranges, segment_before), tail)
        return concat_ws("", segments.cast("array<string>"))

    return when(
        ranges.isNotNull(), bind_once(col("text").cast("binary"), remove_ranges)
    )
