"""Near-duplicate document detection using MinHash and an LSH forest.

1. Documents with identical shingle sets are collapsed into a single *node*.
2. Each node is compared with its nearest neighbours in the forest; see ``lsh_forest``. In a large
   group of near-duplicates, this connects almost all nodes with only a few edges per node.
3. Forest regions that still span several components are searched exhaustively; see
   ``region_sweep``. The number of neighbours therefore affects only performance.

Every edge is verified against the full shingle sets. Pairs within a component are never enumerated.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    size,
)

from topicmill.llm import hashing, lsh_forest
from topicmill.llm.columns import pack_columns, row_key, unpack_columns, sanitized_text
from topicmill.llm.hashing import Ragged
from topicmill.llm.region_sweep import (
    bitmap,
    find_candidate_pairs,
    find_linkable_nodes,
    find_unresolved_regions,
)
from topicmill.operators.components import connected_components
from topicmill.operators.joins import join_lookup
from topicmill.sources.scratch import checkpoint, stage_as_parquet

LINKS_PER_TASK = 2**19
NEIGHBOURS = 2
_QUOTA_GROWTH = 64


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_size: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two texts are linked if the Jaccard similarity of their word shingle sets is at least
    ``similarity``. Words are split on ASCII whitespace, with only A-Z lowercased, and a text shorter
    than ``shingle_size`` words forms a single shingle. ``miss_rate`` is the false negative rate at
    the threshold; more similar pairs are missed far less often. ``component_id`` is the lowest id
    in the connected component, and rows with that id are marked as kept.

    Null or blank texts have no shingles and no links. Long texts are not truncated. Links are based
    on text rather than id: duplicate rows get the same result, and rows that share only an id are
    not linked. Null ids sort last. Other columns are ignored. Empty input gives empty output.
    """
    return _assign_duplicate_groups(docs, similarity, shingle_size, miss_rate).select(
        "row.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        col("row.doc_id").eqNullSafe(col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_size: int = 5,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return exactly one kept row per ``find_near_duplicates`` group, with all its columns."""
    grouped = _assign_duplicate_groups(docs, similarity, shingle_size, miss_rate)
    key_counts = grouped.groupBy(
        "row", (col("row") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = stage_as_parquet(
        key_counts.filter("NOT leads OR count > 1").drop("count")
    )
    rows = pack_columns(docs, row=row_key())
    deduplicated = join_lookup(rows, duplicate_keys, ["row"], "left").filter(
        "leads IS NULL"
    )
    if not (repeated_leaders := duplicate_keys.filter("leads")).isEmpty():
        deduplicated = deduplicated.union(
            join_lookup(rows, repeated_leaders, ["row"]).dropDuplicates(["row"])
        )
    return unpack_columns(deduplicated, docs)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: float, shingle_size: int, miss_rate: float
) -> DataFrame:
    """Return each row's key, its shingle set ``size``, and its group's lowest key as ``leader``."""
    num_trees = lsh_forest.required_tree_count(similarity, miss_rate)
    texts = docs.select(row_key().alias("row"), sanitized_text().alias("text"))
    sketches = stage_as_parquet(_compute_sketches(texts, shingle_size, num_trees))
    nodes = stage_as_parquet(
        sketches.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(
            F.min("row").alias("row"),
            first("signature").alias("signature"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(
        texts, nodes, Fraction(similarity).limit_denominator(), shingle_size, num_trees
    )

    roots = components.select(col("root").alias("node"), "root").distinct()
    duplicate_nodes = checkpoint(
        nodes.join(components.union(roots), "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("fingerprint", "row", coalesce("root", "node").alias("root"))
    )
    leaders = checkpoint(
        duplicate_nodes.groupBy("root").agg(F.min("row").alias("leader"))
    )
    leader_by_fingerprint = join_lookup(duplicate_nodes, leaders, ["root"]).select(
        "fingerprint", "leader"
    )
    rows = join_lookup(sketches, leader_by_fingerprint, ["fingerprint"], "left")
    return rows.select("row", "size", coalesce("leader", "row").alias("leader"))


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: Fraction,
    shingle_size: int,
    num_trees: int,
) -> DataFrame:
    entries = stage_as_parquet(
        lsh_forest.find_colliding_entries(nodes.select("node", "signature"), num_trees)
    )
    candidate_nodes = checkpoint(
        entries.select("node").distinct().join(nodes["node", "row"], "node")
    )
    shingle_sets = stage_as_parquet(
        _build_shingle_table(
            join_lookup(texts, candidate_nodes, ["row"]).dropDuplicates(["node"]),
            shingle_size,
        )
    )
    neighbours = lsh_forest.nearest_neighbours(entries, NEIGHBOURS)
    components = _merge_components(
        _verify_candidate_pairs(neighbours, shingle_sets, similarity)
    )

    members = join_lookup(
        entries, find_linkable_nodes(shingle_sets, components, similarity), ["node"]
    )
    bitmaps = shingle_sets.select("node", "bitmap")
    quota = NEIGHBOURS
    exhausted = False
    while not exhausted:
        members = find_unresolved_regions(members, components)
        pairs = checkpoint(find_candidate_pairs(members, bitmaps, similarity, quota))
        max_rank = pairs.agg(F.max("rank")).first()[0] or 0
        if max_rank:
            components = _merge_components(
                components.union(
                    _verify_candidate_pairs(pairs, shingle_sets, similarity)
                )
            )
        exhausted = max_rank < quota
        quota = quota * _QUOTA_GROWTH
    return components


def _shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    return hashing.shingles(
        hashing.tokenize_whitespace(texts).hashes(), shingle_size
    ).distinct()


def _compute_sketches(texts: DataFrame, shingle_size: int, num_trees: int) -> DataFrame:
    """Compute the size, 128-bit fingerprint and MinHash signature of each row's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in hashing.iter_chunk_slices(batch["text"]):
                shingle_sets = _shingle_sets(batch["text"][chunk], shingle_size)
                rehashed = Ragged(
                    hashing.mix64(shingle_sets.values), shingle_sets.bounds
                )
                fingerprints = np.column_stack(
                    [hashing.segment_sums(shingle_sets), hashing.segment_sums(rehashed)]
                )
                columns = {
                    "row": batch["row"][chunk],
                    "size": shingle_sets.sizes(),
                    "fingerprint": [
                        fingerprint.tobytes() for fingerprint in fingerprints
                    ],
                    "signature": list(
                        lsh_forest.compute_signatures(shingle_sets, num_trees)
                    ),
                }
                yield pa.record_batch(columns)

    row_type = texts.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, size bigint, fingerprint binary, signature array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _build_shingle_table(texts: DataFrame, shingle_size: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in hashing.iter_chunk_slices(batch["text"]):
                shingle_sets = _shingle_sets(batch["text"][chunk], shingle_size).lists()
                columns = {
                    "node": batch["node"][chunk],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "shingles": [shingles.view(np.int64) for shingles in shingle_sets],
                    "bitmap": [bitmap(shingles) for shingles in shingle_sets],
                }
                yield pa.record_batch(columns)

    schema = "node bigint, size bigint, shingles array<bigint>, bitmap binary"
    return texts.select("node", "text").mapInArrow(shingle_batches, schema)


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Keep the ``(node, partner)`` pairs whose exact Jaccard similarity meets the threshold."""
    ordered_pair = greatest("node", "partner").alias("node"), least(
        "node", "partner"
    ).alias("partner")
    partner_sets = shingle_sets.select(
        col("node").alias("partner"), col("shingles").alias("theirs")
    )
    intersection_size = size(array_intersect("shingles", "theirs")).cast("bigint")
    total_size = size("shingles").cast("bigint") + size("theirs")
    numerator = similarity.numerator
    denominator = similarity.denominator
    return (
        pairs.select(*ordered_pair)
        .distinct()
        .join(partner_sets, "partner")
        .join(shingle_sets, "node")
        .filter(intersection_size * (denominator + numerator) >= numerator * total_size)
        .select("node", "partner")
    )


def _merge_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, merging per partition first to reduce distributed passes."""
    edges = checkpoint(edges)
    num_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    return connected_components(
        edges.coalesce(num_partitions).mapInArrow(_local_union_find, edges.schema)
    )


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition, flushing whenever it exceeds ``LINKS_PER_TASK`` nodes."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent_node := parent.get(node, node)) != node:
            parent[node] = node = parent.get(parent_node, parent_node)
        return node

    def flush() -> pa.RecordBatch:
        nodes = list(parent)
        columns = [
            pa.array(ids, pa.int64()) for ids in (nodes, list(map(find_root, nodes)))
        ]
        parent.clear()
        return pa.record_batch(columns, ["node", "root"])

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            low, high = sorted(map(find_root, edge))
            parent[high] = low
        if len(parent) > LINKS_PER_TASK:
            yield flush()
    yield flush()
