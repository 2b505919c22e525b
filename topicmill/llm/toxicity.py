"""Score documents for toxicity with a convolutional classifier; see ``text_cnn``.

The model is trained on a size-limited sample. Scoring is a scan with no shuffle, and each
language's threshold is calibrated on a score histogram of all its labelled documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    struct,
)

from topicmill.llm import text_cnn
from topicmill.llm.columns import sanitized_text
from topicmill.llm.sampling import sample_training_data
from topicmill.llm.text_cnn import TextCnn
from topicmill.operators.joins import join_lookup
from topicmill.sources.scratch import checkpoint, stage_as_parquet

DEFAULT_THRESHOLD = 0.5
_SCORE_BINS = 100


def assess_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_chars: int = 16_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for every row.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). The score ranges from 0 to 1 and
    depends only on the text; ``lang`` just selects the threshold. See ``train_toxicity`` for
    ``max_documents`` and ``max_chars``.

    Null text is scored as empty, and long text is not truncated. Null labels and null ids are
    excluded from training, and an id with conflicting labels counts as toxic. Nothing is flagged
    if there are no toxic examples. Duplicate rows get the same score. Other columns are ignored,
    and empty input produces empty output.
    """
    model = train_toxicity(docs, labels, max_documents, max_chars)
    scored = stage_as_parquet(score_toxicity(docs, model))
    thresholds = checkpoint(calibrate_thresholds(scored, labels))
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return (
        join_lookup(scored, thresholds, ["lang"], "left")
        .select(*scored.columns, threshold.alias("threshold"))
        .withColumn("flagged", col("score") >= col("threshold"))
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_chars: int = 16_000_000,
) -> TextCnn:
    """Train the model on up to ``max_documents`` full texts, totalling at most ``max_chars``."""
    texts, targets = sample_training_data(
        docs, _deduplicate_labels(labels), max_documents, max_chars
    )
    encoded = list(text_cnn.encode(pa.array(texts, pa.string())))
    return text_cnn.fit(encoded, np.array(targets, np.int64))


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``(doc_id, lang, score)`` for every row."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(
                map(model.probability, text_cnn.encode(batch["text"])), pa.float64()
            )
            yield batch.drop_columns("text").append_column("score", scores)

    key_cols = col("doc_id").cast("bigint"), col("lang").cast("string")
    texts = docs.select(*key_cols, sanitized_text().alias("text"))
    return texts.mapInArrow(score_batches, "doc_id bigint, lang string, score double")


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the ``(lang, threshold)`` that maximises F1 for each language.

    Ties are broken by proximity to the default threshold. Languages with fewer than
    ``min_examples`` examples of either class are omitted.
    """
    score_bin = least(floor(col("score") * _SCORE_BINS), lit(_SCORE_BINS - 1))
    histogram = (
        scored.filter("lang IS NOT NULL")
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", score_bin.alias("bin"))
        .agg(F.sum("label").alias("toxic"), count("*").alias("documents"))
    )

    # All cutoffs between a bin and the next lower non-empty bin flag the same documents.
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("bin"))
    min_cutoff = coalesce(lead("bin").over(desc_window) + 1, lit(0)) / _SCORE_BINS
    cutoff = least(
        greatest(lit(DEFAULT_THRESHOLD), min_cutoff), col("bin") / _SCORE_BINS
    )
    n_toxic = F.sum("toxic").over(lang_window)
    n_docs = F.sum("documents").over(lang_window)
    f1 = (
        2
        * F.sum("toxic").over(desc_window)
        / (F.sum("documents").over(desc_window) + n_toxic)
    )
    sort_key = struct("f1", -F.abs(col("cut") - DEFAULT_THRESHOLD), "cut")
    return (
        histogram.withColumns(
            {"cut": cutoff, "f1": f1, "rarer": least(n_toxic, n_docs - n_toxic)}
        )
        .filter(col("rarer") >= min_examples)
        .groupBy("lang")
        .agg(F.max(sort_key)["cut"].alias("threshold"))
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    is_toxic = (col("toxic").cast("int") > 0).cast("int")
    return labels.groupBy("doc_id").agg(F.max(is_toxic).alias("label")).dropna()
