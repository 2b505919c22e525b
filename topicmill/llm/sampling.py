"""Draw a size-limited sample of labelled texts for training a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, length, lit, pmod, xxhash64

from topicmill.llm.columns import nested_literal, sanitized_text
from topicmill.operators.joins import join_lookup
from topicmill.sources.scratch import checkpoint, stage_as_parquet


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_chars: int
) -> tuple[list[str], list]:
    """Return up to ``max_documents`` full texts, totalling at most ``max_chars``, and their labels.

    ``labels`` has columns ``doc_id`` and ``label``. The sample is balanced across labels as far as
    the data allows, and texts are deduplicated. Selection and ordering are hash-based, so they do
    not depend on partitioning. Nulls and empty texts are excluded.
    """
    valid_labels = labels.dropna()
    label_counts = checkpoint(valid_labels.groupBy("label").count())
    # Scale by the label count so that about n documents per label have a rank below n.
    sample_rank = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52 * col("count")
    sampled_labels = (
        join_lookup(valid_labels, label_counts, ["label"])
        .select("doc_id", "label", sample_rank.alias("turn"))
        .filter(col("turn") <= max_documents)
        .distinct()
        .orderBy("turn", "doc_id", "label")
        .limit(max_documents)
    )
    examples = stage_as_parquet(
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text", "label")
        .agg(F.min("turn").alias("turn"))
        .withColumns({"key": xxhash64("text", "label"), "chars": length("text")})
    )

    keys, remaining_chars = [], max_chars
    ranked_examples = examples.orderBy("turn", "key").limit(max_documents)
    for key, n_chars in ranked_examples.select("key", "chars").collect():
        if 0 < n_chars <= remaining_chars:
            keys.append(key)
            remaining_chars -= n_chars
    one_row = examples.sparkSession.range(1, numPartitions=1)
    selected_keys = one_row.select(
        explode(nested_literal(keys, "array<bigint>")).alias("key")
    )
    sample = examples.join(broadcast(selected_keys), "key").toArrow().sort_by("key")
    return sample["text"].to_pylist(), sample["label"].to_pylist()
