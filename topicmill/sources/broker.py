"""Kafka source and sink. Requires the ``spark-sql-kafka-0-10`` package on Spark's classpath."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicmill.functions.times import wall_clock

# Writes are acknowledged by the partition leader only and compressed with Snappy. Producer
# idempotence is disabled because it requires acks=all.
_WRITE_OPTIONS = {
    "kafka.acks": "1",
    "kafka.compression.type": "snappy",
    "kafka.enable.idempotence": "false",
}


@dataclass(frozen=True)
class Broker:
    """A Kafka connection. ``options`` are passed to the connector, e.g. security or rate limits."""

    servers: str
    options: dict[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def write(self, records_df: DataFrame) -> None:
        """Write records to their topics. The broker assigns the offsets.

        Without a ``partition_no`` column, the producer partitions by key across existing partitions.
        """
        partition_exprs = (
            ["partition_no AS partition"]
            if "partition_no" in records_df.columns
            else []
        )
        kafka_df = records_df.selectExpr(
            "topic", *partition_exprs, "record_key AS key", "record_value AS value"
        )
        kafka_df.write.save(
            format=self.connector, mode="append", **self._options(_WRITE_OPTIONS)
        )

    def read(self, spark: SparkSession, topics: str) -> DataFrame:
        """Read comma-separated topics in the topic log schema. Each action re-reads from Kafka."""
        options = self._options({"subscribe": topics})
        return _to_topic_log(spark.read.load(format=self.connector, **options))

    def stream(
        self, spark: SparkSession, topic: str, starting_offsets: str
    ) -> DataFrame:
        """Stream a topic in the topic log schema, with ``fetched_at`` set to the current time.

        ``starting_offsets`` is ``earliest`` or ``latest``. It applies only to a query's first run;
        restarts resume from the checkpoint.
        """
        options = self._options(
            {"subscribe": topic, "startingOffsets": starting_offsets}
        )
        return _to_topic_log(spark.readStream.load(format=self.connector, **options))

    def _options(self, defaults: dict[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | defaults | self.options


def _to_topic_log(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        col("timestamp").alias("record_ts"),
        col("timestampType").alias("ts_type"),
        wall_clock().alias("fetched_at"),
    )
