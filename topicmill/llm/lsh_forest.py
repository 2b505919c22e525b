"""An LSH forest (Bawa et al., WWW 2005) represented as sorted MinHash signatures.

A signature holds a one-byte *label* per MinHash, and each tree reads the signature from a
different offset. Sorting by those labels lists a tree's leaves from left to right, so each set is
adjacent to the entries that share its longest common prefix.

Entries with the same first eight labels in a tree form a *region* (an LSH bucket). Sets that share
no region are assumed to be dissimilar, and the number of trees is chosen to make false negatives
rare. Below that depth the search is adaptive: a set's neighbours come from the deepest levels at
which it has any, which are deep in a dense region and shallow in a sparse one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    inline,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from topicmill.llm import hashing
from topicmill.llm.hashing import Ragged

REGION_DEPTH = 8


def required_tree_count(similarity: float, miss_rate: float) -> int:
    """Return the number of trees needed to miss pairs of this similarity at most at ``miss_rate``."""
    tree_miss_rate = 1 - similarity**REGION_DEPTH
    return (
        math.ceil(math.log(miss_rate) / math.log(tree_miss_rate))
        if tree_miss_rate
        else 1
    )


def compute_signatures(sets: Ragged, num_trees: int) -> np.ndarray:
    """Compute eight labels per set and tree, packed into a bigint. Empty sets get zeros."""
    values = sets.values.astype(np.uint32)
    non_empty = sets.sizes() > 0
    starts = sets.bounds[:-1][non_empty]
    permuted = np.empty_like(values)
    multipliers = hashing.permutation_multipliers(num_trees * REGION_DEPTH).astype(
        np.uint32
    )
    minhashes = [
        np.minimum.reduceat(np.multiply(values, m, permuted), starts)
        for m in multipliers
    ]
    labels = np.zeros((len(non_empty), len(multipliers)), np.uint8)
    labels[non_empty] = np.stack(minhashes).astype(np.uint8).T
    return labels.view(np.int64)


def find_colliding_entries(signatures: DataFrame, num_trees: int) -> DataFrame:
    """Sort ``(node, signature)`` rows into the forest and keep the entries that share a region.

    Returns ``(region, node, neighbour, depth)``, where ``neighbour`` is the next node in the
    region, if any, and ``depth`` is the length of their common prefix. Range partitioning spreads
    a skewed region across many tasks.
    """
    tree = col("tree")
    entries = signatures.select(
        "*", posexplode("signature").alias("tree", "top")
    ).select(
        xxhash64(tree, "top").alias("region"),
        col("signature")[(tree + 1) % num_trees].alias("deeper"),
        "node",
    )
    # Break ties differently in each tree so that equal signatures are connected within a few hops.
    sort_keys = ("region", "deeper", xxhash64("node", "region"))
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_entries.mapInArrow(
        _scan_sorted_entries, "region bigint, node bigint, neighbour bigint, depth int"
    )


def nearest_neighbours(entries: DataFrame, k: int) -> DataFrame:
    """Return ``(node, partner)`` for each node's top ``k`` neighbours by common prefix length."""
    both_directions = array(
        struct(col("node"), col("neighbour").alias("partner")),
        struct(col("neighbour").alias("node"), col("node").alias("partner")),
    )
    deepest_first = sort_array(collect_list(struct("depth", "partner")), asc=False)
    return (
        entries.filter("neighbour IS NOT NULL")
        .select("depth", inline(both_directions))
        .groupBy("node")
        .agg(F.slice(array_distinct(deepest_first["partner"]), 1, k).alias("partners"))
        .select("node", explode("partners").alias("partner"))
    )


def _scan_sorted_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each entry with the next one in its region, dropping single-entry regions.

    A partition's first and last entries are always kept, since their regions may span partitions.
    """
    last_entry = np.empty((3, 0), np.int64)
    last_shares_region = True
    for batch in batches:
        rows = np.hstack([last_entry, [column.to_numpy() for column in batch.columns]])
        region, next_labels, node = rows
        matches_next = region[:-1] == region[1:]
        matches_previous = np.concatenate([[last_shares_region], matches_next])
        keep_idx = np.flatnonzero(matches_next | matches_previous[:-1])
        depth = REGION_DEPTH + _common_prefix_length(
            next_labels[keep_idx], next_labels[keep_idx + 1]
        )
        neighbour = pa.array(node[keep_idx + 1], mask=~matches_next[keep_idx])
        yield _build_entry_batch(region[keep_idx], node[keep_idx], neighbour, depth)
        last_entry = rows[:, -1:]
        last_shares_region = matches_previous[-1]
    yield _build_entry_batch(
        last_entry[0],
        last_entry[2],
        pa.nulls(last_entry.shape[1], pa.int64()),
        np.zeros_like(last_entry[0]),
    )


def _build_entry_batch(region, node, neighbour, depth) -> pa.RecordBatch:
    columns = {"region": region, "node": node, "neighbour": neighbour}
    return pa.record_batch(columns | {"depth": depth.astype(np.int32)})


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differing_bits = (left ^ right).view(np.uint64)
    return sum(differing_bits >> np.uint64(shift) == 0 for shift in range(0, 64, 8))
