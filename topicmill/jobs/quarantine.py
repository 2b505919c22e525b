"""Store the records that a consumer skips, for repair or replay."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.decode import rejected_records
from topicmill.schemas import POSITION_JOIN_KEY, TOPIC_LOG
from topicmill.sources.batch_table import BatchTable, new_batch_label


class Quarantine:
    """Dead-letter table of raw records and their ``error``, with one row per log position."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, f"{TOPIC_LOG}, error string")

    def add(self, records: DataFrame) -> None:
        """Append the records that are not yet quarantined. The input must have an ``error`` column."""
        new_records = records.join(
            self.read().select(*POSITION_JOIN_KEY), POSITION_JOIN_KEY, "left_anti"
        )
        self._table.append(new_records, new_batch_label())

    def add_rejects(self, log: DataFrame) -> None:
        """Quarantine the log's records that fail to decode."""
        self.add(rejected_records(log))

    def read(self) -> DataFrame:
        """Return all quarantined records with their original key and value."""
        return self._table.read()
