"""Query plans for producing records from requests and outbox messages."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.jobs import load_test
from topicmill.jobs import outbox as outbox_jobs
from topicmill.jobs import produce as producer
from topicmill.jobs.round_trip import produce_and_consume
from topicmill.operators import requests as request_operators
from topicmill.plans.shared_sql import MESSAGES_CTE, OFFSETS_CTE, REQUESTS_CTE
from topicmill.sources.scratch import scratch_folder
from topicmill.sources.tables import read_table, read_tables
from topicmill.sources.topic_log import TopicLog
from topicmill.streaming.producer import ProducerService
from topicmill.streaming.replay import replay, split_by_time


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its requested message count, without publishing anything.

    Returns one row per request. ``requested_count`` is null if the body cannot be parsed, and
    ``error`` is the error response the caller would receive.
    """
    validated = request_operators.validate_requests(
        read_table(spark, data_dir, "produce_requests")
    )
    return validated.select("request_id", "requested_count", "accepted", "error")


VALIDATE_REQUESTS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, requested_count, error IS NULL AS accepted, error FROM requests
"""


def generate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the messages for every accepted request.

    Returns one row per request and sequence number, using the request's timestamp. Nothing is
    written, so this serves as a dry run of a load test.
    """
    validated = request_operators.validate_requests(
        read_table(spark, data_dir, "produce_requests")
    )
    return request_operators.generate_messages(
        request_operators.to_sequence_ranges(validated)
    ).select(
        "request_id", "seq_number", "topic", "id", "payload", "produced_at", "source"
    )


GENERATE_MESSAGES_SQL = rf"""
WITH {REQUESTS_CTE}
SELECT request_id, seq_number, topic,
       regexp_replace(md5(concat_ws(':', '', epoch_us(requested_at), request_id, seq_number)),
                      '(.{{8}})(.{{4}})(...)(...)(.{{12}})..', '\1-\2-4\3-8\4-\5') AS id,
       'message payload ' || seq_number AS payload, requested_at AS produced_at,
       'producer' AS source
FROM accepted, unnest(range(requested_count)) AS t(seq_number)
"""


def produce_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce all requests to a new log and return each request's result or error.

    Returns one row per request. ``total_sent`` is counted from the written log; ``first_partition``
    and ``first_offset`` locate the message with sequence number 0. A rejected request has only an
    ``error``.
    """
    log = TopicLog(spark, scratch_folder(spark, "log"))
    return producer.produce(read_table(spark, data_dir, "produce_requests"), log)


def produce_service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the requests in three batches, restarting between them, and summarize the output log.

    Returns one row per accepted request. If the restarts caused no data loss or duplicates,
    ``records`` and ``distinct_ids`` both equal the requested count.
    """
    service = ProducerService(TopicLog(spark, scratch_folder(spark, "log")))
    requests = read_table(spark, data_dir, "produce_requests")
    replay(service, split_by_time(requests, "requested_at", deliveries=3))
    return service.spread()


PRODUCE_SERVICE_STREAM_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, topic, requested_count AS records, requested_count AS distinct_ids,
       0::BIGINT AS min_seq, requested_count - 1 AS max_seq,
       least(requested_count, 50) AS partitions_used,
       (requested_count + 49) // 50 AS largest_partition
FROM accepted
"""


def produce_consume_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce all requests, consume the written log, and reconcile the two per partition.

    This is an end-to-end deployment check: a partition with rejected records, lag, or fewer
    receipts than its ``end_offset`` indicates a failure.
    """
    requests = read_table(spark, data_dir, "produce_requests")
    return produce_and_consume(requests, scratch_folder(spark, "round-trip"))


PRODUCE_CONSUME_ROUND_TRIP_SQL = f"""
WITH {REQUESTS_CTE},
numbered AS (
    SELECT topic, seq, row_number() OVER (PARTITION BY topic ORDER BY request_id, seq) - 1 AS k
    FROM accepted, unnest(range(requested_count)) AS t(seq))
SELECT topic, (k % 50)::INTEGER AS partition_no, max(k // 50) + 1 AS end_offset,
       count(*) AS receipts, 0::BIGINT AS rejects, count(*) AS distinct_ids,
       sum(seq)::BIGINT AS seq_sum, 0::BIGINT AS lag
FROM numbered GROUP BY ALL
"""


def run_load_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce all requests while a group consumes them, and report measured latencies per request.

    Each message gets its own wall-clock timestamp when it is created and when it is received.
    """
    requests = read_table(spark, data_dir, "produce_requests")
    log = TopicLog(spark, scratch_folder(spark, "log"))
    return load_test.run_load_test(requests, log, "load-test")


def resend_unacknowledged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the accepted requests by resending their missing messages.

    Covers writes that failed, got no response or were never attempted, skipping messages already in
    their topic. Returns one row per request with at least one resent message.
    """
    requests, outcomes, base_log, topics = read_tables(
        spark, data_dir, "produce_requests", "send_outcomes", "topic_log", "topics"
    )
    log = TopicLog(spark, scratch_folder(spark, "log"), base=base_log)
    return producer.resend_unacknowledged(requests, outcomes, log, topics)


RESEND_UNACKNOWLEDGED_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, topic, count(*) AS resent, min(seq_number) AS min_seq, max(seq_number) AS max_seq
FROM (SELECT request_id, topic, unnest(range(requested_count)) AS seq_number FROM accepted)
     ANTI JOIN (FROM send_outcomes o
                WHERE ok OR EXISTS (FROM topic_log l
                                    WHERE l.topic = o.topic AND record_key = encode(message_id)))
     USING (request_id, seq_number)
GROUP BY ALL
"""


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the outbox messages to record keys and values in the wire format.

    Returns one row per distinct message that has an id, with the key and value as strings.
    """
    return outbox_jobs.encode_outbox(read_table(spark, data_dir, "outbox"))


def _json_string_sql(column: str) -> str:
    return rf"""'"' || coalesce(array_to_string(list_transform(
        regexp_extract_all({column}, '(?s)[\w ]+|.'),
        lambda c: CASE WHEN unicode(c) IN (8, 9, 10, 12, 13, 34, 92) THEN substr(to_json(c), 2, 2)
                       WHEN unicode(c) < 32 OR unicode(c) IN (38, 60, 62, 8232, 8233)
                       THEN printf('\u%04x', unicode(c)) ELSE c END), ''), '') || '"'"""


ENCODE_RECORDS_SQL = f"""
SELECT DISTINCT batch_id, seq_number, topic, message_id AS record_key,
       '{{"id":' || {_json_string_sql("message_id")}
       || ',"payload":' || {_json_string_sql("payload")}
       || ',"timestamp":"'
       || coalesce(rtrim(rtrim(strftime(produced_at, '%Y-%m-%dT%H:%M:%S.%f'), '0'), '.'),
                   '0001-01-01T00:00:00')
       || 'Z","source":' || {_json_string_sql("source")}
       || ',"seq_number":' || seq_number || '}}' AS record_value
FROM outbox WHERE message_id <> ''
"""


def publish_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the outbox to a log that extends the existing one, and return each message's position.

    Returns one row per distinct message. A message with no id or a payload over 1 MiB gets an
    ``error`` instead of a partition and offset, and does not block the others.
    """
    outbox, base_log, topics = read_tables(
        spark, data_dir, "outbox", "topic_log", "topics"
    )
    log = TopicLog(spark, scratch_folder(spark, "log"), base=base_log)
    return outbox_jobs.publish_outbox(outbox, log, topics)


_CHECKED_OUTBOX = """
checked AS (
    SELECT DISTINCT batch_id, seq_number, topic, message_id,
           CASE WHEN coalesce(message_id, '') = '' THEN 'no id'
                WHEN strlen(payload) > 1048576 THEN 'too large' END AS error
    FROM outbox)"""

PUBLISH_OUTBOX_SQL = f"""
WITH {OFFSETS_CTE}, {_CHECKED_OUTBOX},
dealt AS (
    SELECT batch_id, seq_number, topic,
           ((row_number() OVER (PARTITION BY topic ORDER BY batch_id, seq_number) - 1)
            % coalesce(partition_count, 50))::INTEGER AS partition_no
    FROM checked LEFT JOIN topics USING (topic) WHERE error IS NULL),
placed AS (
    SELECT batch_id, seq_number, partition_no,
           coalesce(end_offset, 0) - 1 + row_number() OVER (
               PARTITION BY topic, partition_no ORDER BY batch_id, seq_number) AS record_offset
    FROM dealt LEFT JOIN extents USING (topic, partition_no))
SELECT * FROM checked LEFT JOIN placed USING (batch_id, seq_number)
"""


def publish_missing_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the outbox messages missing from the log, and return the action taken for each.

    Use this to resume an interrupted publish. Each distinct message's ``action`` is ``refused``,
    ``already_stored``, ``repeat`` (duplicate of an earlier message's id) or ``published``.
    """
    outbox, base_log, topics = read_tables(
        spark, data_dir, "outbox", "topic_log", "topics"
    )
    log = TopicLog(spark, scratch_folder(spark, "log"), base=base_log)
    return outbox_jobs.publish_missing(outbox, log, topics)


PUBLISH_MISSING_ONLY_SQL = f"""
WITH {MESSAGES_CTE}, {_CHECKED_OUTBOX}
SELECT batch_id, seq_number, topic, message_id,
       CASE WHEN error IS NOT NULL THEN 'refused'
            WHEN EXISTS (FROM messages m WHERE m.topic = c.topic AND m.id = c.message_id)
            THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY topic, message_id, error
                                    ORDER BY batch_id, seq_number) > 1 THEN 'repeat'
            ELSE 'published' END AS action
FROM checked c
"""
