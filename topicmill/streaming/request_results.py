"""Report each produce request's result as soon as all of its writes have an outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, when
from pyspark.sql.streaming import DataStreamWriter

from topicmill.operators.bitsets import bit_mask, word_index
from topicmill.operators.joins import join_lookup, prefilter_for_join
from topicmill.operators.requests import accepted_requests
from topicmill.sources.batch_table import MergeTable
from topicmill.sources.scratch import stage_as_parquet
from topicmill.streaming.job import StreamJob, batch_label

_REQUEST_KEY_COLUMNS = ["request_id", "topic", "requested_count"]
_PROGRESS_SCHEMA = (
    "request_id bigint, topic string, requested_count bigint, word bigint, answered bigint, "
    "acknowledged bigint, completed_at timestamp"
)
_RESULTS_SCHEMA = (
    "request_id bigint, topic string, total_sent bigint, total_errors bigint, "
    "completed_at timestamp"
)


class RequestResults(StreamJob):
    """Track request completion by joining unordered send outcomes with a static requests table.

    Progress is stored as bitsets, with 64 sequence numbers per row. Setting a bit is idempotent,
    so duplicate outcomes need no deduplication, and the largest request takes only 15,625 rows.
    Bitsets of completed requests are retained so that late outcomes can still correct a result.
    """

    def __init__(self, spark: SparkSession, folder: str, requests: DataFrame):
        super().__init__(spark, folder)
        self._accepted = stage_as_parquet(
            accepted_requests(requests).select(*_REQUEST_KEY_COLUMNS)
        )
        self._answers = MergeTable(
            spark, f"{folder}/answers", _PROGRESS_SCHEMA, _merge_bitsets
        )
        self._results = MergeTable(
            spark, f"{folder}/results", _RESULTS_SCHEMA, _get_latest_results
        )

    def result(self) -> DataFrame:
        """Return one row per accepted request that has an outcome for every sequence number."""
        return self._results.read()

    def _writer(self, outcomes_df: DataFrame) -> DataStreamWriter:
        statuses_df = outcomes_df.select(
            "request_id", "seq_number", "ok", "finished_at"
        )
        return statuses_df.filter("ok IS NOT NULL").writeStream.foreachBatch(
            self._merge
        )

    def _merge(self, outcomes_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        requests_df = prefilter_for_join(self._accepted, outcomes_df, ["request_id"])
        bitsets_df = (
            join_lookup(outcomes_df, requests_df, ["request_id"])
            .filter("seq_number >= 0 AND seq_number < requested_count")
            .select(
                *_REQUEST_KEY_COLUMNS,
                word_index("seq_number"),
                bit_mask("seq_number").alias("answered"),
                when(col("ok"), bit_mask("seq_number"))
                .otherwise(0)
                .alias("acknowledged"),
                col("finished_at").alias("completed_at"),
            )
        )
        self._answers.merge(bitsets_df, label)

        sent_count = F.sum(bit_count("acknowledged"))
        completed_df = (
            self._answers.read_matching(
                self._answers.read_batches(label), ["request_id"]
            )
            .groupBy(*_REQUEST_KEY_COLUMNS)
            .agg(
                F.sum(bit_count("answered")).alias("answered"),
                sent_count.alias("total_sent"),
                (col("requested_count") - sent_count).alias("total_errors"),
                F.max("completed_at").alias("completed_at"),
            )
            .filter("answered = requested_count")
        )
        self._results.merge(completed_df.drop("requested_count", "answered"), label)


def _merge_bitsets(answers: DataFrame) -> DataFrame:
    return answers.groupBy(*_REQUEST_KEY_COLUMNS, "word").agg(
        bit_or("answered").alias("answered"),
        bit_or("acknowledged").alias("acknowledged"),
        F.max("completed_at").alias("completed_at"),
    )


def _get_latest_results(results: DataFrame) -> DataFrame:
    """Return each request's latest result. Updates only convert errors to successes or end later."""
    return results.groupBy("request_id", "topic").agg(
        F.max("total_sent").alias("total_sent"),
        F.min("total_errors").alias("total_errors"),
        F.max("completed_at").alias("completed_at"),
    )
