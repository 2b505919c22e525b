"""Detect benchmark items in documents using MinHash containment search.

A short item and a long document have near-zero Jaccard similarity even if the document contains the
item, so their MinHashes would rarely collide. As in LSH Ensemble (Zhu et al., VLDB 2016), items are
partitioned by size and each partition is tuned independently. For each partition, documents are
sketched in windows sized to fit the partition's largest item.

An item with ``s`` shingles, ``k`` of which occur in the document, shares a given MinHash with some
window of ``w`` shingles with probability at least ``k / (s + w)``. This bound holds regardless of
document length or shingle positions, and it determines the number of hashes for each partition.
Every candidate is then verified against the full shingle sets.

Items are sketched on the executors. If their index is small enough to broadcast, the documents are
scanned once without a shuffle. Otherwise, documents and items are joined on their MinHashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from topicmill.llm import hashing
from topicmill.llm.columns import pack_columns, row_key, unpack_columns, sanitized_text
from topicmill.llm.hashing import Ragged
from topicmill.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_salted,
    sample_for_skew,
    prefilter_for_join,
)
from topicmill.sources.scratch import stage_as_parquet

_ITEM_SCHEMA = "item_id bigint, window bigint, shingles array<bigint>"
_SMALLEST_WINDOW = 16
_SCREEN_BITS, _JOIN_SCREEN_BITS = 22, 27


class _IndexPartition(NamedTuple):
    """Inverted index from sorted, distinct MinHashes to items of similar size.

    ``screen`` is a bitmap prefilter that avoids most index lookups.
    """

    window: int
    n_hashes: int
    screen: np.ndarray
    minima: np.ndarray
    postings: Ragged


class _MinHashIndex(NamedTuple):
    item_ids: list[int | None]
    shingles: Ragged
    partitions: list[_IndexPartition]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return each row's ``doc_id`` and matching benchmark ``items`` as ``(item_id, containment)``.

    Containment is the fraction of an item's distinct word shingles that also occur in the document,
    ignoring case and punctuation. An item at ``min_containment`` is missed with a probability of
    about ``miss_rate``, and items below that threshold are never reported. The number of document
    scans does not grow with the size of the benchmark.

    Null items are ignored, as are items shorter than one shingle, which would match by chance.
    Duplicate items count once, but identical items with different ids are all reported. Null or
    empty documents have no matches, and long documents are not truncated. Duplicate rows and null
    ids are searched like any other row. Other columns are ignored. Empty ``docs`` produces no rows,
    and an empty ``benchmark`` produces no matches.
    """
    matches = _find_contained_items(
        docs, benchmark, min_containment, shingle_words, miss_rate
    )
    joined = join_lookup(
        docs.select("doc_id", row_key().alias("row")), matches, ["row"], "left"
    )
    return joined.select("doc_id", coalesce("items", array()).alias("items"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving all columns."""
    matches = _find_contained_items(
        docs, benchmark, min_containment, shingle_words, miss_rate
    )
    flags = matches.select("row", lit(True).alias("contaminated"))
    joined = join_lookup(pack_columns(docs, row=row_key()), flags, ["row"], "left")
    return unpack_columns(joined.filter("contaminated IS NULL"), docs)


def _find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
) -> DataFrame:
    texts = docs.select(row_key().alias("row"), sanitized_text().alias("text"))
    items, n_hashes_by_window = _sketch_items(
        benchmark, threshold, shingle_words, miss_rate
    )
    if not n_hashes_by_window or fits_broadcast(items):
        matches = _search_by_index(
            texts,
            _build_index(items.toArrow(), n_hashes_by_window),
            threshold,
            shingle_words,
        )
    else:
        matches = _search_by_join(
            texts, items, n_hashes_by_window, threshold, shingle_words
        )
    matched_items = sort_array(collect_set(struct("item_id", "containment")))
    return stage_as_parquet(matches.groupBy("row").agg(matched_items.alias("items")))


def _sketch_items(
    benchmark: DataFrame, threshold: float, shingle_words: int, miss_rate: float
) -> tuple[DataFrame, dict[int, int]]:
    """Return items with their MinHashes (``minima``) and hash counts by ascending window size."""
    texts = benchmark.select(col("item_id").cast("bigint"), sanitized_text()).toDF(
        "item_id", "text"
    )
    shingle_sets = stage_as_parquet(
        _map_chunks(
            texts,
            lambda batch: [_build_item_shingle_sets(batch, shingle_words)],
            _ITEM_SCHEMA,
        )
    )
    min_sizes = sorted(
        shingle_sets.groupBy("window").agg(F.min(F.size("shingles"))).collect()
    )
    n_hashes_by_window = {
        window: _required_num_hashes(window, size, threshold, miss_rate)
        for window, size in min_sizes
    }

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _add_minhashes(batch, n_hashes_by_window)

    return (
        stage_as_parquet(
            shingle_sets.mapInArrow(
                sketch_batches, f"{_ITEM_SCHEMA}, minima array<bigint>"
            )
        ),
        n_hashes_by_window,
    )


def _build_item_shingle_sets(
    batch: pa.RecordBatch, shingle_words: int
) -> pa.RecordBatch:
    word_hashes = hashing.tokenize_normalized(batch["text"]).hashes()
    shingle_sets = hashing.shingles(word_hashes, shingle_words).distinct()
    windows = 2 ** np.ceil(
        np.log2(np.maximum(shingle_sets.sizes(), _SMALLEST_WINDOW))
    ).astype(np.int64)
    columns = {
        "item_id": batch["item_id"],
        "window": windows,
        "shingles": _to_list_array(shingle_sets),
    }
    return pa.record_batch(columns).filter(
        pa.array(word_hashes.sizes() >= shingle_words)
    )


def _required_num_hashes(
    window: int, min_item_size: int, threshold: float, miss_rate: float
) -> int:
    collision_prob = threshold * min_item_size / (min_item_size + window)
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _add_minhashes(
    batch: pa.RecordBatch, n_hashes_by_window: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    windows = batch["window"].to_numpy()
    for window in np.unique(windows):
        items = batch.filter(pa.array(windows == window))
        values, bounds = _to_ragged(items["shingles"])
        multipliers = hashing.permutation_multipliers(n_hashes_by_window[window])
        minhashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, bounds[:-1])
                for multiplier in multipliers
            ]
        )
        sketches = Ragged(
            minhashes.T.ravel(), len(multipliers) * np.arange(len(bounds))
        )
        yield items.append_column("minima", _to_list_array(sketches))


def _build_index(items: pa.Table, n_hashes_by_window: dict[int, int]) -> _MinHashIndex:
    windows = items["window"].to_numpy()
    sketches = _to_ragged(items["minima"])

    def build_partition(window: int, n_hashes: int) -> _IndexPartition:
        item_indices = np.flatnonzero(windows == window)
        minhashes = sketches.take(item_indices).values
        bitmap = np.zeros(2**_SCREEN_BITS, bool)
        bitmap[_bitmap_positions(minhashes)] = True
        sort_order = np.argsort(minhashes)
        unique_minhashes, starts = np.unique(minhashes[sort_order], return_index=True)
        postings = Ragged(
            item_indices[sort_order // n_hashes], np.append(starts, len(minhashes))
        )
        return _IndexPartition(window, n_hashes, bitmap, unique_minhashes, postings)

    partitions = [build_partition(*params) for params in n_hashes_by_window.items()]
    return _MinHashIndex(
        items["item_id"].to_pylist(), _to_ragged(items["shingles"]), partitions
    )


def _search_by_index(
    texts: DataFrame, index: _MinHashIndex, threshold: float, shingle_words: int
) -> DataFrame:
    def find_matches(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = _compute_shingles(batch, shingle_words)
        row_indices, item_ids, scores = [], [], []
        for row_idx, candidates in _find_candidates(shingles, index):
            containment = _compute_containment(
                index.shingles, candidates, shingles.of(row_idx)
            )
            for match_idx in np.flatnonzero(containment >= threshold):
                row_indices.append(row_idx)
                item_ids.append(index.item_ids[candidates[match_idx]])
                scores.append(containment[match_idx])
        row_keys = batch["row"].take(pa.array(row_indices, pa.int64()))
        columns = [
            row_keys,
            pa.array(item_ids, pa.int64()),
            pa.array(scores, pa.float64()),
        ]
        return pa.record_batch(columns, ["row", "item_id", "containment"])

    schema = _build_keyed_schema(texts, "item_id bigint, containment double")
    return _map_chunks(
        texts, lambda batch: [find_matches(batch)] if index.partitions else [], schema
    )


def _search_by_join(
    texts: DataFrame,
    items: DataFrame,
    n_hashes_by_window: dict[int, int],
    threshold: float,
    shingle_words: int,
) -> DataFrame:
    def build_shingle_sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = _to_list_array(
            _compute_shingles(batch, shingle_words).distinct()
        )
        yield pa.record_batch({"row": batch["row"], "held": shingle_sets})

    items = items.withColumn("item", xxhash64("shingles"))
    postings = items.select("item", "window", explode("minima").alias("minimum"))
    probes = stage_as_parquet(
        _build_probes(
            texts, _build_bitmap_filter(postings), n_hashes_by_window, shingle_words
        )
    )
    candidate_pairs = join_salted(probes, postings, ["window", "minimum"]).select(
        "row", "item"
    )
    candidate_pairs = stage_as_parquet(candidate_pairs.distinct())

    candidate_items = join_salted(
        candidate_pairs, items.select("item", "item_id", "shingles"), ["item"]
    )
    schema = _build_keyed_schema(texts, "held array<bigint>")
    doc_shingles = _map_chunks(
        prefilter_for_join(texts, candidate_pairs, ["row"]), build_shingle_sets, schema
    )
    containment = F.size(array_intersect("held", "shingles")) / F.size("shingles")
    return (
        join_salted(
            candidate_items,
            doc_shingles,
            ["row"],
            sample=sample_for_skew(candidate_pairs),
        )
        .select("row", "item_id", containment.alias("containment"))
        .filter(col("containment") >= threshold)
    )


def _build_bitmap_filter(postings: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap that filters out most non-matching MinHashes before the shuffle."""
    slots = postings.select(pmod("minimum", lit(2**_JOIN_SCREEN_BITS)).alias("slot"))
    bits = expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    bitmap_words = (
        slots.groupBy(shiftright("slot", 6).alias("word")).agg(bits).toArrow()
    )
    bitmap = np.zeros(2**_JOIN_SCREEN_BITS // 64, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _build_probes(
    texts: DataFrame,
    bitmap: np.ndarray,
    n_hashes_by_window: dict[int, int],
    shingle_words: int,
) -> DataFrame:
    """Return ``(row, window, minimum)`` for each window MinHash that passes the bitmap filter."""

    def generate_probes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for window, (sketches, text_indices) in zip(
            n_hashes_by_window,
            _compute_window_sketches(
                _compute_shingles(batch, shingle_words), n_hashes_by_window
            ),
        ):
            slots = _bitmap_positions(sketches, _JOIN_SCREEN_BITS)
            window_indices, hash_indices = np.nonzero(
                (bitmap[slots >> 6] >> (slots & 63)) & 1
            )
            columns = {
                "row": batch["row"].take(text_indices[window_indices]),
                "window": np.full(len(window_indices), window, np.int64),
                "minimum": sketches[window_indices, hash_indices].view(np.int64),
            }
            yield pa.record_batch(columns)

    return _map_chunks(
        texts,
        generate_probes,
        _build_keyed_schema(texts, "window bigint, minimum bigint"),
    )


def _map_chunks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in hashing.iter_chunk_slices(batch["text"]):
                yield from func(batch[chunk])

    return texts.mapInArrow(process_batches, schema)


def _build_keyed_schema(texts: DataFrame, fields: str) -> str:
    return f"row {texts.schema['row'].dataType.simpleString()}, {fields}"


def _compute_shingles(batch: pa.RecordBatch, shingle_words: int) -> Ragged:
    return hashing.shingles(
        hashing.tokenize_normalized(batch["text"]).hashes(), shingle_words
    )


def _to_list_array(hashes: Ragged) -> pa.Array:
    return pa.ListArray.from_arrays(
        hashes.bounds.astype(np.int32), hashes.values.view(np.int64)
    )


def _to_ragged(list_array: pa.Array | pa.ChunkedArray) -> Ragged:
    sizes = pc.list_value_length(list_array).to_numpy()
    return Ragged(
        pc.list_flatten(list_array).to_numpy().view(np.uint64),
        hashing.sizes_to_bounds(sizes),
    )


def _find_candidates(
    shingles: Ragged, index: _MinHashIndex
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(text index, item indices)`` for items that share a MinHash with a text's windows.

    Postings are read one text at a time, so memory use stays bounded by the index size even when
    all items and texts share a common prompt.
    """
    hits_by_partition = list(_find_minhash_hits(shingles, index))
    for text_idx in np.flatnonzero(sum(hits.sizes() for hits in hits_by_partition)):
        postings = [
            partition.postings.take(minhash_indices).values
            for partition, hits in zip(index.partitions, hits_by_partition)
            if len(minhash_indices := hits.of(text_idx))
        ]
        yield text_idx, hashing.sorted_unique(np.concatenate(postings))


def _find_minhash_hits(shingles: Ragged, index: _MinHashIndex) -> Iterator[Ragged]:
    """For each partition, yield the indices of its MinHashes that occur in each text's windows."""
    n_hashes_by_window = {
        partition.window: partition.n_hashes for partition in index.partitions
    }
    n_texts = len(shingles.sizes())
    for partition, (sketches, text_indices) in zip(
        index.partitions, _compute_window_sketches(shingles, n_hashes_by_window)
    ):
        window_indices, minhash_indices = _find_collisions(sketches, partition)
        hit_texts = text_indices[window_indices]
        n_minhashes = len(partition.minima)
        hit_texts, minhash_indices = np.divmod(
            hashing.sorted_unique(hit_texts * n_minhashes + minhash_indices),
            n_minhashes,
        )
        yield Ragged(
            minhash_indices,
            hashing.sizes_to_bounds(np.bincount(hit_texts, minlength=n_texts)),
        )


def _compute_window_sketches(
    shingles: Ragged, n_hashes_by_window: dict[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each partition, yield the MinHash sketch and source text index of every window."""
    # Pad with each text's last shingle to equalise window lengths without changing any MinHash.
    sizes = shingles.sizes()
    padded_sizes = -(-sizes // _SMALLEST_WINDOW) * _SMALLEST_WINDOW
    positions = np.minimum(
        hashing.segment_positions(padded_sizes), np.repeat(sizes - 1, padded_sizes)
    )
    padded_shingles = shingles.values[
        np.repeat(shingles.bounds[:-1], padded_sizes) + positions
    ]
    window_matrix = np.ascontiguousarray(
        padded_shingles.reshape(-1, _SMALLEST_WINDOW).T
    )
    multipliers = hashing.permutation_multipliers(max(n_hashes_by_window.values()))
    sketches = np.stack(
        [(window_matrix * multiplier).min(axis=0) for multiplier in multipliers], axis=1
    )
    window_counts = padded_sizes // _SMALLEST_WINDOW
    window = _SMALLEST_WINDOW

    for target_window, n_hashes in n_hashes_by_window.items():
        while window < target_window:
            sketches, window_counts = _merge_adjacent_sketches(sketches, window_counts)
            window *= 2
        yield sketches[:, :n_hashes], np.repeat(
            np.arange(len(window_counts)), window_counts
        )


def _merge_adjacent_sketches(
    sketches: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent window pairs and return their sketches and the new window count per text."""
    merged_counts = (window_counts + 1) // 2
    bounds = hashing.sizes_to_bounds(window_counts)
    left = np.repeat(bounds[:-1], merged_counts) + 2 * hashing.segment_positions(
        merged_counts
    )
    right = np.minimum(left + 1, np.repeat(bounds[1:] - 1, merged_counts))
    return np.minimum(sketches[left], sketches[right]), merged_counts


def _find_collisions(
    sketches: np.ndarray, partition: _IndexPartition
) -> tuple[np.ndarray, np.ndarray]:
    window_indices, hash_indices = np.nonzero(
        partition.screen[_bitmap_positions(sketches)]
    )
    minhashes = sketches[window_indices, hash_indices]
    minhash_indices = np.searchsorted(partition.minima, minhashes) % len(
        partition.minima
    )
    is_match = partition.minima[minhash_indices] == minhashes
    return window_indices[is_match], minhash_indices[is_match]


def _bitmap_positions(minhashes: np.ndarray, bits: int = _SCREEN_BITS) -> np.ndarray:
    return minhashes.view(np.int64) & (2**bits - 1)


def _compute_containment(
    shingle_sets: Ragged, item_indices: np.ndarray, doc_shingles: np.ndarray
) -> np.ndarray:
    item_shingles = shingle_sets.take(item_indices)
    sorted_doc = np.sort(doc_shingles)
    in_doc = (
        sorted_doc[np.searchsorted(sorted_doc, item_shingles.values) % len(sorted_doc)]
        == item_shingles.values
    )
    return (
        np.add.reduceat(in_doc, item_shingles.bounds[:-1], dtype=np.int64)
        / item_shingles.sizes()
    )
