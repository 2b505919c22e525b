"""Find the similarity edges that the nearest-neighbour search missed.

Once all sets in a region belong to one connected component, no edge within it can change the
result. In every other region, the nodes outside the largest component (flagged ``stray``) are
compared with all members. Comparisons run in tiles of bounded size, so a skewed region is spread
across many tasks.

A passage shared by many documents fills regions with otherwise unrelated sets. These are pruned
up front, in linear time, by counting the shingles that occur in no other component.

Tiles compare bitmaps in which each shingle flips one bit (Sandes et al., "Bitmap Filter", 2017).
The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric
difference, so the filter rejects nearly all dissimilar pairs with no false negatives.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from topicmill.operators.joins import join_lookup
from topicmill.sources.scratch import checkpoint

TILE_SHINGLES = 2**19
_BITS_PER_SHINGLE, _MIN_BITS = 4, 128


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a shingle set's bitmap. Its length is a power of two so that it can be XOR-folded."""
    n_bits = max(1 << (_BITS_PER_SHINGLE * len(shingles) - 1).bit_length(), _MIN_BITS)
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts & 1).tobytes()


def find_linkable_nodes(
    shingle_sets: DataFrame, components: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return ``(node, size)`` for sets that overlap other components enough to link to one.

    A shingle exclusive to one component is counted for at most two of the nodes that contain it.
    This avoids a join, and at worst retains a set that could have been pruned.
    """
    min_max_nodes = array_distinct(array(F.min("node"), F.max("node")))
    shingle_counts = (
        _with_component(shingle_sets, components)
        .select("node", "component", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            when(F.min("component") == F.max("component"), min_max_nodes).alias(
                "holders"
            )
        )
        .select(explode("holders").alias("node"), lit(0).alias("size"))
        .union(shingle_sets.select("node", "size"))
        .groupBy("node")
        .agg(F.max("size").alias("size"), (count("*") - 1).alias("private"))
    )
    n_shared = col("size") - col("private")
    is_linkable = similarity.denominator * n_shared >= similarity.numerator * col(
        "size"
    )
    return checkpoint(shingle_counts.filter(is_linkable).drop("private"))


def find_unresolved_regions(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``(region, node, size)`` members of regions that span multiple components.

    Adds each member's ``component``, a ``stray`` flag for those outside the region's largest
    component, and the region's tile counts.
    """
    assigned = join_lookup(
        members.select("region", "node", "size"), components, ["node"], "left"
    )
    assigned = assigned.withColumn("component", coalesce("root", "node")).drop("root")
    total_shingles = F.sum("shingles")
    largest_component = F.max(struct("shingles", "component"))
    regions = (
        assigned.groupBy("region", "component")
        .agg(F.sum(greatest("size", lit(_MIN_BITS))).alias("shingles"))
        .groupBy("region")
        .agg(
            largest_component["component"].alias("core"),
            ceil(
                (total_shingles - largest_component["shingles"]) / TILE_SHINGLES
            ).alias("stray_blocks"),
            ceil(total_shingles / TILE_SHINGLES).alias("member_blocks"),
        )
    )
    unresolved = join_lookup(
        assigned, checkpoint(regions.filter("stray_blocks > 0")), ["region"]
    )
    return checkpoint(unresolved.withColumn("stray", col("component") != col("core")))


def find_candidate_pairs(
    members: DataFrame, bitmaps: DataFrame, similarity: Fraction, max_candidates: int
) -> DataFrame:
    """Return up to ``max_candidates`` ``(node, partner, rank)`` pairs per ``stray`` node.

    Pairs are ranked by ascending distance.
    """

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity, max_candidates)

    rank_window = Window.partitionBy("node").orderBy("distance", "partner")
    return (
        join_lookup(members, bitmaps, ["node"])
        .select(
            "region", "node", "size", "component", "bitmap", inline(_assign_tiles())
        )
        .groupBy("region", "stray_block", "member_block")
        .applyInArrow(compare, "node bigint, partner bigint, distance bigint")
        .repartition("node")
        .distinct()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= max_candidates)
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(nodes, components, ["node"], "left")
    return joined.withColumn("component", coalesce("root", "node")).drop("root")


def _assign_tiles() -> Column:
    """Replicate each member across one column of its region's tile grid.

    A ``stray`` node is also replicated across one row as a probe, with ``seeks`` set to true.
    """

    def make_tile(stray_block: Column, member_block: Column, is_probe: bool) -> Column:
        blocks = stray_block.alias("stray_block"), member_block.alias("member_block")
        return struct(*blocks, lit(is_probe).alias("seeks"))

    def hash_block(count_col: str) -> Column:
        return pmod(xxhash64("node"), count_col)

    def all_blocks(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    column_tiles = transform(
        all_blocks("stray_blocks"),
        lambda i: make_tile(i, hash_block("member_blocks"), False),
    )
    row_tiles = transform(
        all_blocks("member_blocks"),
        lambda i: make_tile(hash_block("stray_blocks"), i, True),
    )
    return when(col("stray"), concat(column_tiles, row_tiles)).otherwise(column_tiles)


def _compare_tile(
    tile: pa.Table, similarity: Fraction, max_candidates: int
) -> pa.Table:
    column_names = ("node", "size", "component", "seeks")
    node, size, component, is_probe = (tile[name].to_numpy() for name in column_names)
    bitmaps = [np.frombuffer(bits, np.uint64) for bits in tile["bitmap"].to_pylist()]
    width = np.array([len(bits) for bits in bitmaps])
    num = similarity.numerator
    denom = similarity.denominator

    pairs = [np.empty((3, 0), np.int64)]
    for probe_width in set(width[is_probe]):
        for member_width in set(width[~is_probe]):
            common_width = min(probe_width, member_width)
            members = np.flatnonzero(~is_probe & (width == member_width))
            member_bitmaps = np.stack(
                [_xor_fold(bitmaps[member], common_width) for member in members]
            )
            for probe in np.flatnonzero(is_probe & (width == probe_width)):
                diff_bits = np.bitwise_count(
                    member_bitmaps ^ _xor_fold(bitmaps[probe], common_width)
                )
                distance = np.maximum(
                    diff_bits.sum(1, np.int64), abs(size[members] - size[probe])
                )
                is_near = distance * (denom + num) <= (denom - num) * (
                    size[members] + size[probe]
                )
                candidates = np.flatnonzero(
                    is_near & (component[members] != component[probe])
                )
                top_k = candidates[
                    np.lexsort([node[members[candidates]], distance[candidates]])[
                        :max_candidates
                    ]
                ]
                pairs.append(
                    [
                        np.full(len(top_k), node[probe]),
                        node[members[top_k]],
                        distance[top_k],
                    ]
                )
    return pa.table(list(np.hstack(pairs)), ["node", "partner", "distance"])


def _xor_fold(bits: np.ndarray, width: int) -> np.ndarray:
    return (
        bits if len(bits) == width else np.bitwise_xor.reduce(bits.reshape(-1, width))
    )
