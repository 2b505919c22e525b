"""Helpers for building small synthetic corpora and edge cases that every operator must handle."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators also use, included to catch name collisions.
CONFLICTING_COLUMNS = "original_0 row size count node rank score label kept spans cuts taken epoch _salt a.b".split()


def create_df(spark, rows: list[tuple], schema: dict | pa.Schema) -> DataFrame:
    schema = pa.schema(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def create_docs_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])``, adding conflicting columns."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return create_df(spark, padded_rows, SCHEMA).selectExpr("*", *extra_columns)


def generate_words(
    seed: object, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def generate_text(seed: object, count: int, words_per_sentence: int = 10) -> str:
    """Generate a text of ``count`` words. Texts from different seeds share no phrases."""
    words = generate_words(seed, count)
    sentences = (
        words[i : i + words_per_sentence] for i in range(0, count, words_per_sentence)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
