"""Query plans for archiving, backing up, compacting, expiring and copying the topic log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, octet_length

from topicmill.jobs import retention
from topicmill.jobs.archive import Archive
from topicmill.jobs.backup import dump_log, restore_log
from topicmill.jobs.message_store import MessageStore
from topicmill.jobs.republish import republish
from topicmill.plans.shared_sql import MESSAGES_CTE, RETENTION_CTE
from topicmill.schemas import POSITION_KEY
from topicmill.sources.scratch import scratch_folder
from topicmill.sources.tables import read_table, read_tables
from topicmill.sources.topic_log import TopicLog
from topicmill.streaming.replay import split_by_day


def archive_topics(
    spark: SparkSession,
    data_dir: str,
    first_until: datetime = datetime(2025, 3, 7, tzinfo=UTC),
    second_from: datetime = datetime(2025, 3, 6, tzinfo=UTC),
) -> DataFrame:
    """Archive the log in two batches with overlapping fetch times and summarize the archive.

    Returns one row per topic and record date. Overlapping records are deduplicated, so the result
    matches that of a single load.
    """
    log = read_table(spark, data_dir, "topic_log")
    archive = Archive(spark, scratch_folder(spark, "archive"))
    archive.load(log.filter(col("fetched_at") < first_until))
    archive.load(log.filter(col("fetched_at") >= second_from))
    return archive.contents()


ARCHIVE_TOPICS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, record_ts::DATE AS record_day, count(id) AS messages, count(error) AS rejects,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM records GROUP BY ALL
"""


def dump_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the log as JSON Lines, restore it, and checksum each restored record.

    Verifies the backup round trip: positions, timestamps, keys and value checksums must all match
    the original log.
    """
    backup_dir = scratch_folder(spark, "backup")
    dump_log(read_table(spark, data_dir, "topic_log"), backup_dir)
    return restore_log(spark, backup_dir, scratch_folder(spark, "restored")).select(
        *POSITION_KEY,
        "record_ts",
        "ts_type",
        "fetched_at",
        F.hex("record_key").alias("key_hex"),
        octet_length("record_value").cast("bigint").alias("value_bytes"),
        md5("record_value").alias("value_md5"),
    )


DUMP_AND_RESTORE_SQL = """
SELECT topic, partition_no, record_offset, record_ts, ts_type, fetched_at,
       hex(record_key) AS key_hex, octet_length(record_value) AS value_bytes,
       md5(record_value) AS value_md5
FROM topic_log
"""


def upsert_message_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a new message store in daily batches and return its contents.

    The last batch is merged twice to exercise idempotency. Returns one row per topic and id: the
    version with the latest message timestamp, regardless of arrival order.
    """
    daily_batches = split_by_day(read_table(spark, data_dir, "topic_log"), "fetched_at")
    store = MessageStore(spark, scratch_folder(spark, "store"))
    for batch in daily_batches + daily_batches[-1:]:
        store.merge(batch)
    return store.read()


UPSERT_MESSAGE_STORE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, id, payload, source, seq_number, produced_at, partition_no, record_offset,
       min(fetched_at) OVER (PARTITION BY topic, id) AS first_fetched
FROM messages WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY topic, id
    ORDER BY produced_at DESC NULLS LAST, partition_no DESC, record_offset DESC) = 1
"""


def expire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the log with each topic's retention applied and report what was deleted.

    Returns one row per partition that had records. Retention defaults to seven days for topics
    that do not configure it.
    """
    log, topics = read_tables(spark, data_dir, "topic_log", "topics")
    return retention.expire_records(
        log, topics, TopicLog(spark, scratch_folder(spark, "retained"))
    )


EXPIRE_RECORDS_SQL = f"""
WITH {RETENTION_CTE}
SELECT bounds.*, count(*) FILTER (record_offset >= start_offset) AS kept,
       count(*) FILTER (record_offset < start_offset) AS deleted,
       coalesce(sum(octet_length(record_value)) FILTER (record_offset < start_offset), 0)::BIGINT
           AS deleted_bytes
FROM bounds JOIN topic_log USING (topic, partition_no) GROUP BY ALL
"""


def replay_to_new_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish each topic to a new topic with 50 balanced partitions and return the offset map.

    Intended for topics that need more partitions. Consumers can use the map to translate their
    saved offsets.
    """
    target_log = TopicLog(spark, scratch_folder(spark, "log"))
    return republish(read_table(spark, data_dir, "topic_log"), target_log)


REPLAY_TO_NEW_TOPICS_SQL = """
SELECT topic, partition_no, record_offset, topic || '.replay' AS new_topic,
       (k % 50)::INTEGER AS new_partition, k // 50 AS new_offset
FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY record_offset, partition_no) - 1 AS k
      FROM topic_log)
"""
