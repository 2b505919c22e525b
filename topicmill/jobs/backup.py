"""Back up raw records as JSON Lines and restore them byte for byte.

Keys and values are Base64-encoded and timestamps are epoch microseconds, so backups do not depend
on text encodings, line breaks or time zones. Each line includes its topic, so every file is
self-contained.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    from_json,
    get,
    split,
    timestamp_micros,
    unix_micros,
    url_encode,
)

from topicmill.functions import strict_json
from topicmill.functions.evaluation import with_pushdown_barrier
from topicmill.schemas import POSITION_KEY, TOPIC_LOG, column_names
from topicmill.session import default_settings

_TIMESTAMP_COLUMNS = ["record_ts", "fetched_at"]
_REQUIRED_COLUMNS = [*POSITION_KEY, "ts_type", *_TIMESTAMP_COLUMNS]
_LINE_SCHEMA = TOPIC_LOG.replace("timestamp", "bigint") + ", corrupt string"
# Text writers have small buffers, so each task keeps one file open per topic instead of sorting its
# payloads by topic. A task that reaches this limit falls back to sorting its remaining records.
_CONCURRENT_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class CorruptBackupError(Exception):
    """Raised when a backup contains corrupt lines, after all valid lines have been restored."""


def dump_log(log_df: DataFrame, backup_folder: str, compression: str = "none") -> None:
    """Write one JSON line per record to a new directory, partitioned by topic."""
    backup_df = log_df.select(*column_names(TOPIC_LOG)).withColumns(
        {"folder": url_encode("topic")}
        | {name: unix_micros(name) for name in _TIMESTAMP_COLUMNS}
    )
    # Compression codecs need large buffers per open file, so write compressed files sequentially.
    with default_settings(
        log_df.sparkSession, _CONCURRENT_WRITE_CONF if compression == "none" else {}
    ):
        backup_df.write.partitionBy("folder").json(
            backup_folder, compression=compression
        )


def restore_log(spark: SparkSession, backup_folder: str, target_path: str) -> DataFrame:
    """Restore a backup to a new table at ``target_path`` and return the restored log.

    If any lines are corrupt, the valid ones are still restored. The corrupt lines are written with
    their file paths to ``target_path/_unreadable/lines``, and ``CorruptBackupError`` is raised.
    """
    lines_df = _read_lines(spark, backup_folder)
    observation = Observation()
    (
        lines_df.observe(observation, count_if(~col("readable")).alias("unreadable"))
        .filter("readable")
        .select(*column_names(TOPIC_LOG))
        .withColumns({name: timestamp_micros(name) for name in _TIMESTAMP_COLUMNS})
        .write.parquet(target_path)
    )
    if corrupt_count := observation.get.get("unreadable"):
        report_path = f"{target_path}/_unreadable/lines"
        lines_df.filter("NOT readable").select("file", "line").write.parquet(
            report_path
        )
        raise CorruptBackupError(
            f"{corrupt_count} unreadable lines in {backup_folder}; see {report_path}"
        )
    return spark.read.schema(TOPIC_LOG).parquet(target_path)


def _read_lines(spark: SparkSession, backup_folder: str) -> DataFrame:
    """Parse backup lines and flag which ones are readable.

    Files are read as text because the JSON reader would skip blank lines and text after an object.
    """
    line = col("line")
    record = from_json(line, _LINE_SCHEMA, {"columnNameOfCorruptRecord": "corrupt"})
    ends_at_first_brace = get(split(line, r"\}", 2), 1).eqNullSafe("")
    is_well_formed = col("corrupt").isNull() & (
        ends_at_first_brace | strict_json.is_single_value(line)
    )
    has_required_columns = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)
    )
    return (
        spark.read.schema("line string")
        .text(backup_folder, recursiveFileLookup=True)
        .select(
            line,
            col("_metadata.file_path").alias("file"),
            with_pushdown_barrier(record=record),
        )
        .select("line", "file", "record.*")
        .withColumn("readable", has_required_columns & is_well_formed)
    )
