"""Streaming producer service that processes produce requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import DataStreamWriter

from topicmill.jobs.produce import produce, get_request_results_table
from topicmill.operators.routing import DEFAULT_PARTITIONS
from topicmill.sources.topic_log import TopicLog
from topicmill.streaming.job import StreamJob, batch_label


class ProducerService(StreamJob):
    """Process each produce request exactly once, writing to a topic log with contiguous offsets."""

    def __init__(self, log: TopicLog, partitions: int = DEFAULT_PARTITIONS):
        super().__init__(log.spark, f"{log.path}/_producer")
        self.log = log
        self.partitions = partitions

    def result(self) -> DataFrame:
        """Return the result or rejection of every request processed for this log."""
        return get_request_results_table(self.log).read()

    def spread(self) -> DataFrame:
        """Summarize the log by request: record and ID counts, sequence range and partition usage."""
        records_df = self.log.appended.read().filter("request_id IS NOT NULL")
        distinct_id_count = count_distinct("record_key").alias("distinct_ids")
        id_counts_df = records_df.groupBy("request_id").agg(distinct_id_count)
        return (
            records_df.groupBy("request_id", "topic", "partition_no")
            .agg(
                count("*").alias("records"),
                F.min("seq_number").alias("min_seq"),
                F.max("seq_number").alias("max_seq"),
            )
            .join(id_counts_df, "request_id")
            .groupBy("request_id", "topic")
            .agg(
                F.sum("records").alias("records"),
                F.max("distinct_ids").alias("distinct_ids"),
                F.min("min_seq").alias("min_seq"),
                F.max("max_seq").alias("max_seq"),
                count("*").alias("partitions_used"),
                F.max("records").alias("largest_partition"),
            )
        )

    def _writer(self, requests_df: DataFrame) -> DataStreamWriter:
        return requests_df.writeStream.foreachBatch(self._serve)

    def _serve(self, requests_df: DataFrame, batch_id: int) -> None:
        produce(requests_df, self.log, self.partitions, batch_label(batch_id))
