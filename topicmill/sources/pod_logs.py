"""Read pod logs from text files, such as the output of ``kubectl logs --timestamps``."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
)

from topicmill.functions.text import decode_utf8
from topicmill.functions.times import RFC3339_PATTERN, parse_rfc3339_micros

_TIME_PREFIX = rf"\A({RFC3339_PATTERN}) "


def read_pod_logs(
    spark: SparkSession,
    log_dir: str,
    app: str,
    group_id: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Recursively read ``POD.log`` files as ``service_logs`` rows with the given labels.

    Lines without a timestamp prefix fall back to the file's modification time. Line IDs increase
    from a random base on each call, so write the result to a table before using it. Separate
    imports can then be appended to the same table.
    """
    decoded_text = decode_utf8(col("value").cast("binary"))
    line_timestamp = timestamp_micros(parse_rfc3339_micros(col("time")))
    base_id = lit(secrets.randbits(62))
    return (
        spark.read.text(log_dir, recursiveFileLookup=True)
        .select(
            decoded_text.alias("text"),
            "_metadata.file_name",
            "_metadata.file_modification_time",
        )
        .withColumn("time", regexp_extract("text", _TIME_PREFIX, 1))
        .select(
            (base_id + monotonically_increasing_id()).alias("line_id"),
            regexp_replace("file_name", r"\.log(\.\w+)?\z", "").alias("pod"),
            lit(app).alias("app"),
            lit(group_id).cast("string").alias("group_id"),
            lit(topic).cast("string").alias("topic"),
            coalesce(line_timestamp, "file_modification_time").alias("logged_at"),
            regexp_replace("text", _TIME_PREFIX, "").alias("log_line"),
        )
    )
