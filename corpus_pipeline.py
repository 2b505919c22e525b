"""Build a training mix from raw documents: clean, deduplicate, decontaminate, redact and resample.

Each stage consumes the output of the previous stage. All stages except the last preserve the
input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from topicmill.llm.decontamination import drop_contaminated
from topicmill.llm.mixing import assign_cyclic_weights, mix_sources
from topicmill.llm.near_duplicates import drop_near_duplicates
from topicmill.llm.personal_data import sanitize
from topicmill.llm.quality import clean_documents
from topicmill.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from topicmill.sources.scratch import stage_as_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are short, repetitive or mostly junk."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that could be used to re-identify it."""
    return sanitize(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source by weight, returning a row per document and ``epoch``."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix for ``sf_dir``, writing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir))
    return docs
