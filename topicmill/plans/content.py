"""Queries on the content and data quality of topic records."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.plans.shared_sql import MESSAGES_CTE, TEXTS_CTE
from topicmill.reports import content as reports
from topicmill.sources.tables import read_table


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undecodable records by reason, topic and day.

    ``share`` is the fraction of all the topic's records that day, which distinguishes a broken
    writer from an isolated bad record.
    """
    return reports.reject_reasons(read_table(spark, data_dir, "topic_log"))


REJECT_REASONS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, fetched_at::DATE AS fetch_day, error AS reason, count(*) AS rejects,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, fetch_day) AS share
FROM records GROUP BY 1, 2, 3 QUALIFY reason IS NOT NULL
"""


def message_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decodable messages that violate the producer's conventions, per topic and source.

    The consumer silently accepts these violations: empty or non-UUID ids, keys that differ from
    the id, and missing or future timestamps.
    """
    return reports.message_quality(read_table(spark, data_dir, "topic_log"))


MESSAGE_QUALITY_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, source, count(*) AS messages, count(*) FILTER (id = '') AS empty_ids,
       count(*) FILTER (id <> '' AND NOT regexp_full_match(id,
           '[0-9a-f]{{8}}-[0-9a-f]{{4}}-4[0-9a-f]{{3}}-[89ab][0-9a-f]{{3}}-[0-9a-f]{{12}}'))
           AS odd_ids,
       count(*) FILTER (record_key IS DISTINCT FROM encode(id)) AS key_mismatches,
       count(*) FILTER (produced_at IS NULL) AS missing_times,
       count(*) FILTER (produced_at > fetched_at) AS future_times,
       max(strlen(payload)) AS max_payload_bytes
FROM messages GROUP BY ALL
"""


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each topic, distinguishing resends from conflicting content.

    Returns one row per duplicate id. ``versions`` above 1 means that the decoded fields differ, not
    just the JSON formatting.
    """
    return reports.duplicate_messages(read_table(spark, data_dir, "topic_log"))


DUPLICATE_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, id, count(*) AS copies, count(DISTINCT partition_no) AS partitions,
       count(DISTINCT (payload, source, seq_number, produced_at)) AS versions,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM messages WHERE id <> '' GROUP BY ALL HAVING copies > 1
"""


def message_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of event-time order the messages in each partition are.

    A message's delay is how far its timestamp lags the latest one at a lower offset. The maximum
    delay is how long a reader must wait to process messages in event-time order.
    """
    return reports.message_disorder(read_table(spark, data_dir, "topic_log"))


MESSAGE_DISORDER_SQL = f"""
WITH {MESSAGES_CTE},
delays AS (
    SELECT topic, partition_no, max(epoch_us(produced_at)) OVER (
               PARTITION BY topic, partition_no ORDER BY record_offset)
           - epoch_us(produced_at) AS delay
    FROM messages WHERE produced_at IS NOT NULL)
SELECT topic, partition_no, count(*) AS messages, count(*) FILTER (delay > 0) AS out_of_order,
       count(*) FILTER (delay > 60000000) AS over_minute, max(delay) AS max_delay_us
FROM delays GROUP BY ALL
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields and types that writers send, including those the consumer ignores.

    Returns one row per topic, top-level field name and type, with when it was first and last seen.
    Objects that fail to decode are included.
    """
    return reports.schema_drift(read_table(spark, data_dir, "topic_log"))


SCHEMA_DRIFT_SQL = f"""
WITH {TEXTS_CTE}
SELECT topic, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       lower(key) IN ('id', 'payload', 'timestamp', 'source', 'seq_number') AS known,
       count(DISTINCT (partition_no, record_offset)) AS records,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM texts, json_each(document) WHERE json_type(document) = 'OBJECT' GROUP BY ALL
"""


def search_messages(
    spark: SparkSession, data_dir: str, phrase: str = "timeout"
) -> DataFrame:
    """Search all topics for messages whose payload contains the phrase.

    Matching is ASCII case-insensitive, and ``hits`` counts non-overlapping occurrences.
    """
    return reports.search_messages(read_table(spark, data_dir, "topic_log"), phrase)


SEARCH_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_no, record_offset, id, source, payload,
       len(split(translate(payload, 'TIMEOU', 'timeou'), 'timeout')) - 1 AS hits
FROM messages WHERE hits > 0
"""
