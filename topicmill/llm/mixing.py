"""Weighted mixing of data sources with exact word budgets.

Each source's documents are ordered by a hash of their id and text. The source's word budget is
filled with full passes over it (epochs), followed by a partial pass in hash order that stops at
the exact word where the budget is reached.

The hash is uniform, so its top bits split a source of any size into evenly sized ranges. Documents
are sorted only within their range, and each range's word offset is a prefix sum of range totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from topicmill.functions.numbers import trunc_div, zero_if_null
from topicmill.llm.columns import (
    WORD_PATTERN,
    WORD_END_PATTERN,
    count_matches,
    original_column,
    pack_columns,
    unpack_columns,
    sanitized_text,
)
from topicmill.operators.joins import join_lookup
from topicmill.session import shuffle_partitions
from topicmill.sources.scratch import checkpoint

_RANGES_PER_TASK = 4
# Unlike double sums, decimal sums do not depend on the order in which tasks finish.
_WEIGHT_DECIMAL_TYPE = "decimal(38,20)"


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, null last."""
    order = asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(order)
    # Range boundaries are sampled, so checkpoint to give both uses the same partitioning.
    partitioned = checkpoint(sources.withColumn("name_range", spark_partition_id()))
    counts = partitioned.groupBy("name_range").count()
    offsets = counts.withColumn(
        "range_start", _preceding_sum("count", [], "name_range")
    )
    rank_in_range = row_number().over(Window.partitionBy("name_range").orderBy(order))
    source_index = col("range_start") + rank_in_range - 1
    weight = lit([float(weight) for weight in weights])[source_index % len(weights)]
    return partitioned.join(offsets, "name_range").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target`` and the words ``taken`` for each row.

    The total budget is ``fraction`` times the corpus word count, split according to the
    ``(source, weight)`` table. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed to the other sources by weight. The words taken from a source,
    including repeats, sum to exactly its rounded target.

    A null source is treated like any other. Sources without a positive weight get no budget. Null
    or empty texts have size 0, and long texts are counted in full. Duplicate rows are counted
    separately and sort next to each other, and null ids are hashed normally. The result does not
    depend on partitioning. Other columns are ignored. Empty input gives empty output.
    """
    doc_metrics = (
        docs.select("doc_id", "source", "text")
        .withColumns(_document_metrics(seed))
        .drop("text")
    )
    allocated = _allocate_words(doc_metrics, weights, fraction, max_epochs)
    return allocated.select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix``, returning one row per sampled document and epoch with all its columns.

    Adds or replaces ``epoch`` (zero-based) and ``taken``, the number of words used in that epoch.
    In each source, the document that exhausts the budget is truncated after its last taken word.
    """
    allocated = _allocate_words(
        pack_columns(docs, **_document_metrics(seed)), weights, fraction, max_epochs
    )
    doc_epochs = (
        allocated.filter("taken > 0")
        .withColumn("epoch", explode(sequence(lit(0), expr("(taken - 1) div size"))))
        .withColumn("taken", least("size", col("taken") - col("epoch") * col("size")))
    )
    truncated = _truncate_to_words(
        original_column(docs, "text").cast("string"), col("taken")
    )
    return unpack_columns(
        doc_epochs,
        docs,
        when(col("taken") < col("size"), truncated),
        ["epoch", "taken"],
    )


def _document_metrics(seed: int) -> dict[str, Column]:
    return {
        "source_key": _source_key(),
        "size": count_matches(sanitized_text(), WORD_PATTERN),
        "order_key": xxhash64(lit(seed), "doc_id", sanitized_text()),
    }


def _source_key() -> Column:
    """Return a null-safe join key for the source."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _allocate_words(
    doc_metrics: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    range_bits = (
        _RANGES_PER_TASK * shuffle_partitions(doc_metrics.sparkSession)
    ).bit_length()
    bucketed = doc_metrics.withColumn(
        "key_range", shiftright("order_key", 64 - range_bits)
    )
    keys = ["source_key", "key_range"]
    range_sizes = checkpoint(
        bucketed.groupBy(*keys).agg(F.sum("size").alias("range_size"))
    )
    source_sizes = range_sizes.groupBy("source_key").agg(
        F.sum("range_size").alias("source_size")
    )
    ranges = checkpoint(
        range_sizes.withColumn(
            "range_start", _preceding_sum("range_size", ["source_key"], "key_range")
        )
        .join(
            _compute_source_targets(source_sizes, weights, fraction, max_epochs),
            "source_key",
        )
        .drop("range_size")
    )

    budget = F.round("target").cast("bigint")
    size = col("size")
    epoch_size = greatest("source_size", lit(1))
    word_offset = col("range_start") + _preceding_sum("size", keys, "order_key", "size")
    partial_epoch_words = least(
        size, greatest(budget % epoch_size - word_offset, lit(0))
    )
    words_taken = trunc_div(budget, epoch_size) * size + partial_epoch_words
    return join_lookup(bucketed, ranges, keys).withColumn("taken", words_taken)


def _compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's word target, proportional to its weight and capped at its capacity."""
    weights_by_source = weights.filter("weight > 0").groupBy(
        _source_key().alias("source_key")
    )
    sources = checkpoint(
        source_sizes.join(
            weights_by_source.agg(F.max("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .fillna(0.0, "weight")
        .withColumn("capacity", max_epochs * col("source_size"))
    )
    target = least(col("weight") * _words_per_weight(sources, fraction), "capacity")
    return sources.select("source_key", "source_size", target.alias("target"))


def _words_per_weight(sources: DataFrame, fraction: float) -> float:
    """Compute the words per unit of weight by water-filling.

    The excess from capped sources is redistributed until no further source reaches its capacity.
    Each iteration runs one aggregation and halves either the excess or the uncapped weight, so
    this converges quickly even with millions of sources.
    """
    level = 0.0
    while True:
        is_capped = col("weight") * level > col("capacity")
        remaining_budget, uncapped_weight = sources.agg(
            fraction * F.sum("source_size")
            - zero_if_null(F.sum(when(is_capped, col("capacity")))),
            F.sum(when(~is_capped, col("weight").cast(_WEIGHT_DECIMAL_TYPE))).cast(
                "double"
            ),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return level
        level = remaining_budget / uncapped_weight


def _preceding_sum(
    value_col: str, partition_by: list[str], *order_by: Column | str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zero_if_null(F.sum(value_col).over(window))


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    """Truncate the text after ``num_words`` words, which must be less than its word count."""
    parts = split(text, WORD_END_PATTERN, (num_words + 1).cast("int"))
    return left(text, length(text) - length(element_at(parts, -1)))
