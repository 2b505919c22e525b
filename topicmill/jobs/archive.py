"""Archive records partitioned by topic and day. Loads are idempotent and their inputs may overlap."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, url_decode, url_encode

from topicmill.functions.numbers import INT_MAX
from topicmill.functions.text import byte_length
from topicmill.functions.times import utc_day
from topicmill.operators.decode import decode_records
from topicmill.operators.offsets import exclude_stored_positions
from topicmill.operators.outcomes import (
    RECEIVED,
    REJECTED,
    raw_bytes_where,
    record_status,
)
from topicmill.schemas import TOPIC_LOG, column_names
from topicmill.sources import files
from topicmill.sources.tables import empty_table

_MESSAGE_SCHEMA = (
    "id string, payload string, produced_at timestamp, source string, seq_number bigint"
)
_SCHEMA = (
    f"{TOPIC_LOG}, {_MESSAGE_SCHEMA}, error string, status string, record_day date"
)
_PARTITION_COLUMNS = ["status", "topic", "record_day"]


class Archive:
    """Stores decoded messages in ``path/status=received`` and raw rejects in ``path/status=rejected``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, records: DataFrame) -> None:
        """Append the records whose log positions are not archived yet.

        Writes are append-only, so late records are added to their day's partition without
        rewriting existing files, and rerunning an interrupted load completes it.
        """
        new_df = records.withColumn("record_day", utc_day("record_ts"))
        if files.exists(self.spark, self.path):
            days = [
                row.record_day
                for row in new_df.select("record_day").distinct().collect()
            ]
            new_df = exclude_stored_positions(
                new_df, self._read().filter(col("record_day").isin(days))
            )
        (
            decode_records(new_df)
            .withColumns(raw_bytes_where(col("error").isNotNull()))
            # URL-encode topic names so they are safe on any file system; ordinary names are unchanged.
            .withColumns({"topic": url_encode("topic"), "status": record_status()})
            .select(*column_names(_SCHEMA))
            # Rebalance to avoid small files while still writing large partitions in parallel.
            .hint("rebalance", *_PARTITION_COLUMNS)
            .write.partitionBy(*_PARTITION_COLUMNS)
            # Use a separate staging directory so this load cannot commit a killed load's files.
            .option("mapreduce.job.application.attempt.id", secrets.randbelow(INT_MAX))
            .parquet(self.path, mode="append")
        )

    def messages(self) -> DataFrame:
        """Return the archived messages. Filtering on ``record_day`` enables partition pruning."""
        received_df = self._read().filter(col("status") == RECEIVED)
        return received_df.drop("status", "error", "record_key", "record_value")

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their errors and raw bytes."""
        rejected_df = self._read().filter(col("status") == REJECTED)
        return rejected_df.drop("status", *column_names(_MESSAGE_SCHEMA))

    def contents(self) -> DataFrame:
        """Return message counts, reject counts and total payload bytes per topic and day."""
        return (
            self._read()
            .groupBy("topic", "record_day")
            .agg(
                count_if(col("status") == RECEIVED).alias("messages"),
                count_if(col("status") == REJECTED).alias("rejects"),
                F.sum(byte_length("payload")).alias("payload_bytes"),
            )
        )

    def _read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, _SCHEMA)
        archive_df = self.spark.read.schema(_SCHEMA).parquet(self.path)
        # Spark reads an empty-string partition value back as null.
        return archive_df.withColumn("topic", url_decode(coalesce("topic", lit(""))))
