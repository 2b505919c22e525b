"""Query plans that replay historical data through the streaming monitors.

Each input table is split into batches, and the job is stopped and restarted between them.
"""

from pyspark.sql import DataFrame, SparkSession

from topicmill.plans.shared_sql import MESSAGES_CTE, OFFSETS_CTE, REQUESTS_CTE
from topicmill.schemas import POSITION_KEY
from topicmill.sources.scratch import scratch_folder
from topicmill.sources.tables import read_table, read_tables
from topicmill.streaming.deadlines import DeliveryDeadlineMonitor
from topicmill.streaming.deduplicate import Deduplicator
from topicmill.streaming.positions import GroupPositions, ConsumerLagMonitor
from topicmill.streaming.replay import replay, split_by_hash, split_by_time
from topicmill.streaming.request_results import RequestResults
from topicmill.streaming.windows import (
    LatencyWindows,
    RejectAlerts,
    Throughput,
    TrafficBursts,
)


def _log_deliveries(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    """Split the log into batches by fetch time, selecting only ``columns`` and ``fetched_at``."""
    log = read_table(spark, data_dir, "topic_log")
    return split_by_time(log.select(*columns, "fetched_at"), "fetched_at")


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and bytes per topic and minute, updating the totals as late data arrives.

    Records are windowed by event time. ``late_records`` counts those fetched more than a minute
    after their event time.
    """
    job = Throughput(spark, scratch_folder(spark, "throughput"))
    replay(job, _log_deliveries(spark, data_dir, "topic", "record_value", "record_ts"))
    return job.result()


STREAM_THROUGHPUT_SQL = """
SELECT topic, date_trunc('minute', record_ts) AS window_start, count(*) AS records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (fetched_at > record_ts + INTERVAL 60 SECOND) AS late_records
FROM topic_log GROUP BY ALL
"""


def stream_latency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each topic's latency over ten-minute sliding windows.

    The slide interval is five minutes. ``slow_messages`` counts latencies above one second.
    """
    job = LatencyWindows(spark, scratch_folder(spark, "latency"))
    replay(job, _log_deliveries(spark, data_dir, "topic", "record_value"))
    return job.result()


STREAM_LATENCY_WINDOWS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(back) AS window_start,
       count(*) AS messages, count(*) FILTER (latency_us > 1000000) AS slow_messages,
       avg(latency_us) AS mean_us, max(latency_us) AS max_us
FROM messages, unnest([0, 5]) AS t(back) WHERE latency_us IS NOT NULL GROUP BY ALL
"""


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each topic and five-minute tumbling window with a high decode failure rate.

    An alert requires at least three rejected records, making up at least 20 percent of the window.
    """
    job = RejectAlerts(spark, scratch_folder(spark, "reject-alerts"))
    replay(job, _log_deliveries(spark, data_dir, "topic", "record_value"))
    job.close()
    return job.result()


STREAM_REJECT_ALERTS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS records,
       count(error) AS rejects, min(fetched_at) FILTER (error IS NOT NULL) AS first_reject_at
FROM records GROUP BY ALL HAVING rejects >= 3 AND rejects * 5 >= count(*)
"""


def stream_traffic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize traffic per topic and source to identify produce runs without a request id.

    A gap of more than 30 seconds ends a session. ``sequence_starts`` counts the session's messages
    with sequence number 0, which gives its number of requests.
    """
    job = TrafficBursts(spark, scratch_folder(spark, "bursts"))
    replay(job, _log_deliveries(spark, data_dir, "topic", "record_value"))
    job.close()
    return job.result()


STREAM_TRAFFIC_BURSTS_SQL = f"""
WITH {MESSAGES_CTE},
paused AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at))
              OVER (PARTITION BY topic, source ORDER BY fetched_at) AS pause
    FROM messages)
SELECT topic, source, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       count(*) AS messages, count(*) FILTER (seq_number = 0) AS sequence_starts,
       max(seq_number) AS max_seq
FROM (SELECT *, count(*) FILTER (pause > 30000000)
                OVER (PARTITION BY topic, source ORDER BY fetched_at) AS burst FROM paused)
GROUP BY topic, source, burst
"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by topic and message id, keeping the earliest.

    Records are ordered by fetch time, then partition and offset. Duplicates are dropped no matter
    how far apart they arrive. Messages without an id are always kept.
    """
    job = Deduplicator(spark, scratch_folder(spark, "deduplicate"))
    replay(job, _log_deliveries(spark, data_dir, *POSITION_KEY, "record_value"))
    return job.result()


STREAM_DEDUPLICATE_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, partition_no, record_offset, fetched_at, id, seq_number, produced_at FROM messages
QUALIFY id = '' OR row_number() OVER (
    PARTITION BY topic, id ORDER BY fetched_at, partition_no, record_offset) = 1
"""


def stream_delivery_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each acknowledged message that did not appear in the log within a minute.

    A record keyed by the message id must be fetched between the start of the write and its
    ``deadline``. A record that arrives later does not retract the alert.
    """
    job = DeliveryDeadlineMonitor(spark, scratch_folder(spark, "deadlines"))
    outcome_batches = split_by_time(
        read_table(spark, data_dir, "send_outcomes"), "started_at"
    )
    replay(
        job, outcome_batches, _log_deliveries(spark, data_dir, "topic", "record_key")
    )
    job.close()
    return job.result()


STREAM_DELIVERY_DEADLINE_SQL = """
SELECT DISTINCT message_id, topic, request_id, started_at,
       started_at + INTERVAL 60 SECOND AS deadline
FROM send_outcomes o
WHERE ok AND NOT EXISTS (
    FROM topic_log l WHERE l.topic = o.topic AND record_key = encode(message_id)
                       AND fetched_at BETWEEN started_at AND started_at + INTERVAL 60 SECOND)
"""


def stream_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag per group and topic after replaying all records and commits.

    The table is refreshed after each batch. ``worst_partition`` is the partition with the highest
    lag.
    """
    job = ConsumerLagMonitor(spark, scratch_folder(spark, "lag"))
    commit_batches = split_by_hash(
        read_table(spark, data_dir, "offset_commits"), "commit_id"
    )
    replay(job, _log_deliveries(spark, data_dir, *POSITION_KEY), commit_batches)
    return job.result()


STREAM_CONSUMER_LAG_SQL = f"""
WITH {OFFSETS_CTE}
SELECT group_id, topic, count(*) AS partitions, count(*) FILTER (behind > 0) AS behind_partitions,
       sum(behind)::BIGINT AS total_lag, max(behind) AS max_lag,
       first(partition_no ORDER BY behind DESC, partition_no) AS worst_partition
FROM (SELECT *, end_offset - current_offset AS behind
      FROM positions JOIN extents USING (topic, partition_no))
GROUP BY ALL
"""


def merge_group_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order commits into the group positions table and return the result.

    Returns one row per group and partition, with its latest commit by timestamp and the
    ``highest_offset`` it ever committed.
    """
    job = GroupPositions(spark, scratch_folder(spark, "positions"))
    commits = read_table(spark, data_dir, "offset_commits")
    replay(job, split_by_hash(commits, "commit_id", deliveries=3))
    return job.result()


MERGE_GROUP_POSITIONS_SQL = f"""
WITH {OFFSETS_CTE}
SELECT group_id, topic, partition_no, current_offset, p.committed_at, p.commit_id, p.member_id,
       max(c.committed_offset) AS highest_offset
FROM positions p JOIN offset_commits c USING (group_id, topic, partition_no) GROUP BY ALL
"""


def stream_request_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate out-of-order send outcomes into one result per completed request.

    A request is complete once all its writes have succeeded or failed. Its result is written in the
    batch that completes it, so a cancelled request never appears.
    """
    requests, outcomes = read_tables(
        spark, data_dir, "produce_requests", "send_outcomes"
    )
    job = RequestResults(spark, scratch_folder(spark, "request-results"), requests)
    replay(job, split_by_hash(outcomes, "message_id"))
    return job.result()


STREAM_REQUEST_RESULTS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, accepted.topic, count(DISTINCT seq_number) FILTER (ok) AS total_sent,
       requested_count - total_sent AS total_errors, max(finished_at) AS completed_at
FROM accepted JOIN send_outcomes USING (request_id)
WHERE ok IS NOT NULL AND seq_number BETWEEN 0 AND requested_count - 1
GROUP BY request_id, accepted.topic, requested_count
HAVING count(DISTINCT seq_number) = requested_count
"""
