"""Input table readers. Each table is a Parquet file or directory read with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import StructType

from topicmill.schemas import TABLES

# Split a large backlog into micro-batches to limit reprocessing after a restart.
MAX_BATCH_BYTES = 2**40


class Selection(str):
    """A data directory path with optional ``topics`` and ``groups`` filters.

    Any query accepts it in place of a plain path. Each filter applies to tables with that column.
    """

    wanted: dict[str, Sequence[str]]

    def __new__(
        cls, data_dir: str, topics: Sequence[str] = (), groups: Sequence[str] = ()
    ):
        selection = super().__new__(cls, data_dir)
        selection.wanted = {"topic": topics, "group_id": groups}
        return selection


def apply_selection(df: DataFrame, data_dir: str) -> DataFrame:
    """Apply the filters of a ``Selection``. For a plain path, return ``df`` unchanged."""
    filters = data_dir.wanted if isinstance(data_dir, Selection) else {}
    for column, values in filters.items():
        if values and column in df.columns:
            df = df.filter(col(column).isin(*values))
    return df


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot of the named table. Files added later are not included."""
    return apply_selection(
        spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name)), data_dir
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read snapshots of the named tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Recursively read the Parquet files currently under ``path``."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Recursively stream existing and new Parquet files under ``path``.

    Each micro-batch reads all new files, or up to roughly ``max_bytes``, oldest first.
    """
    rate_limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(path)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can optimize out of joins and unions."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
