"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from topicmill.llm.decontamination import find_contamination
from topicmill.llm.identifiers import IDENTIFIER_TYPES
from topicmill.llm.language_id import identify_languages, train_language_model
from topicmill.llm.license_templates import COMMON_MENTIONS
from topicmill.llm.licenses import scan_licenses
from topicmill.llm.mixing import assign_cyclic_weights, plan_mix
from topicmill.llm.near_duplicates import find_near_duplicates
from topicmill.llm.personal_data import find_personal_data
from topicmill.llm.quality import assess_quality
from topicmill.llm.repeated_spans import find_repeated_spans
from topicmill.llm.toxicity import assess_toxicity
from topicmill.llm.url_filters import apply_url_rules, create_rule_table
from topicmill.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema, since a corpus may have extra metadata columns."""
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and max containment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return matches.select(
        "doc_id",
        (size("items") > 0).alias("contaminated"),
        coalesce(array_max("items.containment"), lit(0.0)).alias("containment"),
        size("items").cast("bigint").alias("n_items"),
        concat_ws(",", col("items.item_id").cast("array<string>")).alias("item_ids"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% ``held_out`` fold from training."""
    held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return assess_toxicity(
        read_corpus_table(spark, data_dir, "documents"), labels
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling through 5, 2 and 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


URL_VERDICTS_SQL = rf"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT row_number() OVER () AS row_id, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking pairs with similarity >= 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), similarity=0.85
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document.

    The ``base`` columns and word positions cover only matches of ``COMMON_MENTIONS``.
    """

    def format_labels(column_name: str) -> Column:
        return array_join(sort_array(array_distinct(f"{column_name}.label")), ",")

    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(COMMON_MENTIONS)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end`` and a hash of its identifier spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    kinds = [identifier.kind for identifier in IDENTIFIER_TYPES]
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier passages removed."""
    deduplicated = find_repeated_spans(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("has_repeats", col("n_repeated_spans") > 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` fold from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line statistics and whether it passes the quality rules."""
    assessed = assess_quality(read_corpus_table(spark, data_dir, "documents")).drop(
        "clean_text"
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return assessed.select(
        *leading_cols, *(name for name in assessed.columns if name not in leading_cols)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Null ids belong to no fold.

    CRC-32 is used so that other tools can reproduce the split.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
