"""Query plans for message latency."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.models import latency_baseline as baseline_model
from topicmill.plans.shared_sql import (
    MESSAGES_CTE,
    OUTCOMES_CTE,
    RECEIPTS_CTE,
    percentile,
)
from topicmill.reports import latency as reports
from topicmill.sources.tables import read_table, read_tables


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact end-to-end latency percentiles per topic and day.

    Percentiles are observed values, not interpolated. Messages without a timestamp are excluded;
    negative latencies are included.
    """
    return reports.latency_percentiles(read_table(spark, data_dir, "topic_log"))


LATENCY_PERCENTILES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, fetched_at::DATE AS fetch_day, count(*) AS messages, min(latency_us) AS min_us,
       {percentile("latency_us", 50)} AS p50_us, {percentile("latency_us", 95)} AS p95_us,
       {percentile("latency_us", 99)} AS p99_us, max(latency_us) AS max_us,
       avg(latency_us) AS mean_us
FROM messages WHERE latency_us IS NOT NULL GROUP BY ALL
"""


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per topic and overall.

    Returns one row per topic and ``pct``; a null topic marks the aggregate over all topics. Uses a
    single pass over the log, with a rank error of at most 0.2 percent.
    """
    return reports.estimated_latency_percentiles(
        read_table(spark, data_dir, "topic_log")
    )


def latency_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a topic's median latency was far above its baseline.

    The baseline is the median of the topic's hourly medians, so the threshold is robust to a few
    slow messages or a few anomalous hours.
    """
    return reports.latency_anomalies(read_table(spark, data_dir, "topic_log"))


LATENCY_ANOMALIES_SQL = f"""
WITH {MESSAGES_CTE},
hours AS (
    SELECT topic, date_trunc('hour', fetched_at) AS hour_start, count(*) AS messages,
           {percentile("latency_us", 50)} AS median_us
    FROM messages WHERE latency_us IS NOT NULL GROUP BY ALL),
usual AS (SELECT topic, {percentile("median_us", 50)} AS usual_us FROM hours GROUP BY ALL),
spreads AS (
    SELECT topic, usual_us, {percentile("abs(median_us - usual_us)", 50)} AS spread_us
    FROM hours JOIN usual USING (topic) GROUP BY ALL)
SELECT * FROM hours JOIN spreads USING (topic) WHERE median_us > usual_us + 6 * spread_us
"""


def latency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's baseline latency range, excluding outliers from backlogs and clock skew.

    Uses iterative sigma clipping: latencies more than three standard deviations from the mean are
    dropped until convergence. ``low_us`` and ``high_us`` can be used to set alert thresholds.
    """
    return baseline_model.latency_baseline(read_table(spark, data_dir, "topic_log"))


LATENCY_BASELINE_SQL = f"""
WITH RECURSIVE {MESSAGES_CTE},
steps(topic, messages, rounds, kept) AS (
    SELECT topic, count(*), 0, list(latency_us)
    FROM messages WHERE latency_us IS NOT NULL GROUP BY topic
    UNION ALL
    SELECT topic, messages, rounds + 1, list_filter(kept, lambda v: abs(v - mean) <= reach)
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) AS reach FROM steps)
    WHERE list_max(kept) - mean > reach OR mean - list_min(kept) > reach)
SELECT topic, messages, len(steps.kept) AS kept, rounds, list_min(steps.kept) AS low_us,
       list_max(steps.kept) AS high_us, list_avg(steps.kept) AS mean_us,
       list_stddev_pop(steps.kept) AS stddev_us
FROM steps QUALIFY rounds = max(rounds) OVER (PARTITION BY topic)
"""


def latency_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split latency into write (send to ack) and read (ack to receipt) stages.

    Returns p50 and p99 per group and topic, to distinguish a slow broker from a slow consumer.
    Only a group's first receipt of each message is used.
    """
    return reports.latency_stages(
        *read_tables(spark, data_dir, "send_outcomes", "service_logs")
    )


LATENCY_STAGES_SQL = f"""
WITH {RECEIPTS_CTE}, {OUTCOMES_CTE},
pairs AS (
    SELECT group_id, o.topic, message_id, epoch_us(finished_at) - epoch_us(started_at) AS writing,
           min(epoch_us(logged_at) - epoch_us(finished_at)) AS reading
    FROM outcomes o JOIN labelled r ON o.topic = r.topic AND message_id = id
    WHERE ok AND finished_at IS NOT NULL GROUP BY ALL)
SELECT group_id, topic, count(*) AS messages,
       {percentile("writing", 50)} AS write_p50_us, {percentile("writing", 99)} AS write_p99_us,
       {percentile("reading", 50)} AS read_p50_us, {percentile("reading", 99)} AS read_p99_us
FROM pairs GROUP BY ALL
"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a latency histogram per group, with the cumulative share of receipts at each bucket.

    Bucket 0 holds negative latencies. Buckets 1 to 6 have exclusive upper bounds of 1 ms, 10 ms,
    100 ms, 1 second, 1 minute and 1 hour. Bucket 7 is the overflow bucket.
    """
    return reports.latency_histogram(read_table(spark, data_dir, "service_logs"))


LATENCY_HISTOGRAM_SQL = f"""
WITH {RECEIPTS_CTE},
sorted AS (
    SELECT group_id, len(list_filter([0, 1000, 10000, 100000, 1000000, 60000000, 3600000000],
                                     lambda target: target <= latency_us)) AS own
    FROM receipts WHERE group_id IS NOT NULL AND latency_us IS NOT NULL)
SELECT group_id, bucket::INTEGER AS bucket, count(*) FILTER (own = t.bucket) AS receipts,
       avg((own <= t.bucket)::INTEGER) AS cumulative_share
FROM sorted, unnest(range(8)) AS t(bucket) GROUP BY ALL
"""


def slowest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-latency receipts for each consumer group.

    Each row includes the pod, partition and offset for troubleshooting. ``place`` is the rank, with
    1 being the slowest.
    """
    return reports.slowest_receipts(read_table(spark, data_dir, "service_logs"))


SLOWEST_RECEIPTS_SQL = f"""
WITH {RECEIPTS_CTE}
SELECT group_id,
       row_number() OVER (PARTITION BY group_id ORDER BY latency_us DESC, line_id)::INT AS place,
       line_id, pod, topic, id, partition_no, record_offset, latency_us
FROM receipts WHERE group_id IS NOT NULL AND latency_us IS NOT NULL QUALIFY place <= 20
"""
