"""Queries on producer write outcomes and message delivery to the log and its consumers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicmill.models import produce_duration, write_failures
from topicmill.plans.shared_sql import (
    MESSAGES_CTE,
    OUTCOMES_CTE,
    RECEIPTS_CTE,
    REQUESTS_CTE,
)
from topicmill.reports import delivery, writes
from topicmill.sources.scratch import scratch_folder
from topicmill.sources.tables import read_table, read_tables


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sent messages, failed messages and duration for each produce request.

    Writes with no response are counted separately. The duration runs from the start of the first
    write to the last response.
    """
    return writes.publish_summary(read_table(spark, data_dir, "send_outcomes"))


PUBLISH_SUMMARY_SQL = f"""
WITH {OUTCOMES_CTE}
SELECT request_id, count(*) FILTER (ok) AS total_sent, count(*) FILTER (NOT ok) AS total_errors,
       count(*) FILTER (ok IS NULL) AS unanswered,
       (epoch_us(max(finished_at)) - epoch_us(min(started_at))) // 1000 AS duration_ms
FROM outcomes GROUP BY ALL
"""


def request_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each request's send outcomes with its requested count.

    ``status`` is ``complete``, ``cut_short`` (e.g. cancelled), ``excess``, ``not_started``,
    ``refused``, or ``unknown_request`` for outcomes with no matching request.
    """
    tables = read_tables(spark, data_dir, "produce_requests", "send_outcomes")
    return writes.request_reconciliation(*tables)


REQUEST_RECONCILIATION_SQL = f"""
WITH {REQUESTS_CTE}, {OUTCOMES_CTE},
counted AS (
    SELECT request_id, if(error IS NULL, requested_count, 0) AS expected,
           count(*) FILTER (ok) AS sent, count(*) FILTER (NOT ok) AS errors,
           count(message_id) FILTER (ok IS NULL) AS unanswered
    FROM requests FULL JOIN outcomes USING (request_id) GROUP BY ALL)
SELECT *, expected - sent - errors - unanswered AS unaccounted,
       CASE WHEN expected IS NULL THEN 'unknown_request' WHEN expected = 0 THEN 'refused'
            WHEN sent + errors + unanswered = 0 THEN 'not_started'
            WHEN unaccounted > 0 THEN 'cut_short' WHEN unaccounted < 0 THEN 'excess'
            ELSE 'complete' END AS status
FROM counted
"""


def missing_sequence_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sequence ranges of each request that must be resent.

    Returns one row per contiguous range of unacknowledged sequence numbers, with inclusive bounds.
    """
    tables = read_tables(spark, data_dir, "produce_requests", "send_outcomes")
    return writes.missing_sequence_ranges(*tables)


MISSING_SEQUENCE_RANGES_SQL = f"""
WITH {REQUESTS_CTE},
unacknowledged AS (
    SELECT *, seq_number - row_number() OVER (PARTITION BY request_id ORDER BY seq_number) AS run
    FROM (SELECT request_id, topic, unnest(range(requested_count)) AS seq_number FROM accepted)
         ANTI JOIN (FROM send_outcomes WHERE ok) USING (request_id, seq_number))
SELECT request_id, topic, min(seq_number) AS from_seq, max(seq_number) AS to_seq,
       count(*) AS missing
FROM unacknowledged GROUP BY request_id, topic, run
"""


def writes_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure concurrent in-flight writes per topic, for sizing the producer.

    A write is in flight from its start (inclusive) to its response (exclusive). ``busy_us`` is the
    total time with at least one write in flight.
    """
    return writes.writes_in_flight(read_table(spark, data_dir, "send_outcomes"))


WRITES_IN_FLIGHT_SQL = f"""
WITH {OUTCOMES_CTE},
edges AS (
    SELECT topic, unnest([started_at, finished_at]) AS instant, unnest([1, -1]) AS step
    FROM outcomes WHERE finished_at > started_at),
levels AS (
    SELECT *, sum(step) OVER w AS level,
           epoch_us(lead(instant) OVER w) - epoch_us(instant) AS lasts
    FROM edges WINDOW w AS (PARTITION BY topic ORDER BY instant))
SELECT topic, count(*) // 2 AS writes, max(level)::BIGINT AS peak_open,
       first(instant ORDER BY level DESC, instant) AS peak_at,
       (sum(lasts) FILTER (level > 0))::BIGINT AS busy_us
FROM levels GROUP BY ALL
"""


def write_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the producer's error rate and most frequent error per topic and hour.

    ``error_rate`` excludes writes with no response.
    """
    return writes.write_error_rates(read_table(spark, data_dir, "send_outcomes"))


WRITE_ERROR_RATES_SQL = f"""
WITH {OUTCOMES_CTE},
hourly AS (
    SELECT *, date_trunc('hour', started_at) AS hour_start,
           count(*) OVER (PARTITION BY topic, hour_start, ok, error_text) AS alike
    FROM outcomes)
SELECT topic, hour_start, count(*) AS attempts, count(*) FILTER (NOT ok) AS errors,
       count(*) FILTER (ok IS NULL) AS unanswered, avg((NOT ok)::INTEGER) AS error_rate,
       first(error_text ORDER BY alike DESC, error_text)
           FILTER (NOT ok AND error_text IS NOT NULL) AS top_error
FROM hourly GROUP BY ALL
"""


def fit_produce_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's fixed and per-message produce time by linear regression.

    A request for n messages is predicted to take ``base_ms + n * per_message_ms``; ``r_squared``
    gives the goodness of fit.
    """
    return produce_duration.fit_produce_duration(
        read_table(spark, data_dir, "send_outcomes")
    )


FIT_PRODUCE_DURATION_SQL = f"""
WITH {OUTCOMES_CTE},
points AS (
    SELECT topic, request_id, count(*) AS x,
           (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1000 AS y
    FROM outcomes GROUP BY ALL HAVING count(finished_at) FILTER (ok) = count(*))
SELECT topic, count(*) AS requests,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS base_ms,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS per_message_ms,
       if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points GROUP BY ALL
"""


def predict_write_failures(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = datetime(2025, 3, 8, tzinfo=UTC),
) -> DataFrame:
    """Train and save a failure model on writes before ``train_until``, then score the rest.

    Returns one row per write at or after ``train_until``. The score depends only on the write's
    topic and hour of day.
    """
    outcomes = read_table(spark, data_dir, "send_outcomes")
    is_training_row = col("started_at") < train_until
    model_path = scratch_folder(spark, "failure-model")
    write_failures.train_failure_model(outcomes.filter(is_training_row)).write.parquet(
        model_path
    )
    model = write_failures.load_failure_model(spark, model_path)
    return write_failures.score_writes(outcomes.filter(~is_training_row), model)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the producer's send outcomes with the topic log, message by message.

    ``verdict`` combines the write's outcome with the number of ``copies`` of its id in the topic.
    Investigate ``lost``, ``duplicated`` and ``unexpected`` (a producer message with no matching
    write) first.
    """
    return delivery.delivery_audit(
        *read_tables(spark, data_dir, "send_outcomes", "topic_log")
    )


DELIVERY_AUDIT_SQL = f"""
WITH {MESSAGES_CTE}, {OUTCOMES_CTE},
stored AS (
    SELECT topic, id AS message_id, count(*) AS n, bool_or(source = 'producer') AS from_producer
    FROM messages GROUP BY ALL)
SELECT topic, message_id, request_id, coalesce(n, 0) AS copies,
       CASE WHEN request_id IS NULL THEN 'unexpected'
            WHEN ok THEN ['lost', 'delivered', 'duplicated'][1 + least(copies, 2)]
            WHEN NOT ok THEN if(copies = 0, 'failed', 'stored_despite_error')
            ELSE if(copies = 0, 'unanswered_missing', 'unanswered_stored') END AS verdict
FROM outcomes FULL JOIN stored USING (topic, message_id)
WHERE request_id IS NOT NULL OR (from_producer AND message_id <> '')
"""


def approx_missing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acknowledged messages that are missing from the log, without decoding it.

    Matches on record keys. The result has no false positives.
    """
    tables = read_tables(spark, data_dir, "send_outcomes", "topic_log")
    return delivery.screen_missing_messages(*tables)


APPROX_MISSING_MESSAGES_SQL = """
SELECT DISTINCT message_id, topic, request_id, seq_number FROM send_outcomes o
WHERE ok AND NOT EXISTS (
    FROM topic_log l WHERE l.topic = o.topic AND record_key = encode(message_id))
"""


def lost_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that a consumer group advanced past without logging a receipt.

    This happens when a pod dies between committing and logging. Only offsets between a group's
    lowest and highest receipt in a partition are checked.
    """
    return delivery.lost_receipts(
        *read_tables(spark, data_dir, "topic_log", "service_logs")
    )


LOST_RECEIPTS_SQL = f"""
WITH {MESSAGES_CTE}, {RECEIPTS_CTE},
covered AS (
    SELECT group_id, topic, partition_no, min(record_offset) AS low, max(record_offset) AS high
    FROM labelled GROUP BY ALL)
SELECT group_id, topic, partition_no, record_offset, id, fetched_at
FROM covered JOIN messages USING (topic, partition_no)
     ANTI JOIN labelled USING (group_id, topic, partition_no, record_offset)
WHERE record_offset BETWEEN low AND high
"""


def unbacked_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts with no matching message in the log at their partition and offset.

    Returns one row per log line. ``problem`` is ``no_record``, ``reject`` or ``other_message``.
    """
    return delivery.unmatched_receipts(
        *read_tables(spark, data_dir, "topic_log", "service_logs")
    )


UNBACKED_RECEIPTS_SQL = f"""
WITH {MESSAGES_CTE}, {RECEIPTS_CTE}
SELECT line_id, pod, group_id, topic, partition_no, record_offset, r.id, r.seq_number,
       CASE WHEN fetched_at IS NULL THEN 'no_record' WHEN error IS NOT NULL THEN 'reject'
            WHEN r.id <> s.id OR r.seq_number <> s.seq_number THEN 'other_message' END AS problem
FROM receipts r LEFT JOIN records s USING (topic, partition_no, record_offset)
WHERE topic IS NOT NULL AND problem IS NOT NULL
"""


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that the same consumer group processed more than once.

    ``pods`` above 1 suggests a rebalance. A log line that was only shipped twice does not count as
    a redelivery.
    """
    return delivery.redelivered_records(read_table(spark, data_dir, "service_logs"))


REDELIVERED_RECORDS_SQL = f"""
WITH {RECEIPTS_CTE}
SELECT group_id, topic, partition_no, record_offset, count(*) AS deliveries,
       count(DISTINCT pod) AS pods, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM labelled GROUP BY ALL HAVING deliveries > 1
"""


def request_drain_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each consumer group took to receive all of a request's messages.

    Returns one row per request and group that consumes its topic. ``drain_us`` is null until the
    group has received every acknowledged message.
    """
    tables = read_tables(spark, data_dir, "send_outcomes", "service_logs")
    return delivery.request_drain_time(*tables)


REQUEST_DRAIN_TIME_SQL = f"""
WITH {RECEIPTS_CTE}, {OUTCOMES_CTE},
firsts AS (
    SELECT group_id, topic, id AS message_id, min(logged_at) AS received_at
    FROM labelled GROUP BY ALL)
SELECT request_id, topic, group_id, count(*) AS acknowledged, count(received_at) AS received,
       CASE WHEN count(received_at) = count(*)
            THEN epoch_us(max(received_at)) - epoch_us(min(started_at)) END AS drain_us
FROM outcomes JOIN (SELECT DISTINCT group_id, topic FROM labelled) USING (topic)
     LEFT JOIN firsts USING (group_id, topic, message_id)
WHERE ok GROUP BY ALL
"""


def sample_message_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace a 1-in-32 sample of message ids through send, storage and receipt.

    Returns one row per event. Sampling depends only on the id, so each trace is complete and stays
    in the sample as the data grows.
    """
    tables = read_tables(spark, data_dir, "send_outcomes", "topic_log", "service_logs")
    return delivery.message_traces(*tables)


SAMPLE_MESSAGE_TRACES_SQL = f"""
WITH {MESSAGES_CTE}, {RECEIPTS_CTE}, {OUTCOMES_CTE},
events(id, stage, event_at, topic, partition_no, record_offset, group_id, line_id) AS (
    SELECT id, 'received', logged_at, topic, partition_no, record_offset, group_id, line_id
    FROM receipts
    UNION ALL SELECT id, 'stored', record_ts, topic, partition_no, record_offset, NULL, NULL
    FROM messages
    UNION ALL SELECT message_id, 'sent', started_at, topic, NULL, NULL, NULL, NULL FROM outcomes)
SELECT * FROM events WHERE id <> '' AND md5(id) < '08'
"""
