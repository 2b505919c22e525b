"""Query plans for pod log analysis."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.models import log_templates
from topicmill.plans.shared_sql import (
    MESSAGES_CTE,
    OUTCOMES_CTE,
    RECEIPTS_CTE,
    percentile,
)
from topicmill.reports import pods as reports
from topicmill.sources.tables import read_table, read_tables


def tail_pod_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 50 log lines of each pod, including terminated pods."""
    return reports.last_lines(read_table(spark, data_dir, "service_logs"))


TAIL_POD_LOGS_SQL = """
SELECT pod,
       row_number() OVER (PARTITION BY pod ORDER BY logged_at DESC, line_id DESC)::INT AS place,
       line_id, app, logged_at, log_line
FROM (SELECT DISTINCT * FROM service_logs) QUALIFY place <= 50
"""


def partition_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each partition's ownership history, showing every reassignment between pods.

    Returns one row per ownership period: a run of consecutive receipts by the same pod within a
    group and partition. ``stint_no`` numbers the periods from 1.
    """
    return reports.partition_ownership(read_table(spark, data_dir, "service_logs"))


PARTITION_OWNERSHIP_SQL = f"""
WITH {RECEIPTS_CTE},
marked AS (
    SELECT *, pod IS DISTINCT FROM lag(pod) OVER (
        PARTITION BY group_id, topic, partition_no ORDER BY logged_at, line_id) AS takes_over
    FROM labelled),
numbered AS (
    SELECT *, count(*) FILTER (takes_over) OVER (
        PARTITION BY group_id, topic, partition_no ORDER BY logged_at, line_id) AS stint_no
    FROM marked)
SELECT group_id, topic, partition_no, stint_no, pod,
       min(logged_at) AS first_at, max(logged_at) AS last_at,
       min(record_offset) AS min_offset, max(record_offset) AS max_offset, count(*) AS receipts
FROM numbered GROUP BY ALL
"""


def pod_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each consumer pod's runs, distinguishing graceful shutdowns from crashes.

    Returns one row per startup log line. ``ending`` is ``clean`` if a shutdown was logged,
    ``crash`` if the pod restarted without logging one, and ``open`` otherwise.
    """
    return reports.pod_runs(read_table(spark, data_dir, "service_logs"))


POD_RUNS_SQL = f"""
WITH {RECEIPTS_CTE},
numbered AS (
    SELECT *, contains(log_line, 'starting consumer') AS starts,
           count(*) FILTER (starts) OVER (PARTITION BY pod ORDER BY logged_at, line_id) AS run,
           count(*) FILTER (starts) OVER (PARTITION BY pod) AS runs,
           line_id IN (SELECT line_id FROM receipts) AS is_receipt
    FROM lines WHERE app = 'consumer')
SELECT max(line_id) FILTER (starts) AS start_line_id, pod, min(logged_at) AS started_at,
       max(logged_at) AS last_at, count(*) FILTER (is_receipt) AS receipts,
       count(*) FILTER (contains(log_line, 'failed to read message')) AS read_errors,
       CASE WHEN bool_or(contains(log_line, 'shutting down consumer')) THEN 'clean'
            WHEN run < runs THEN 'crash' ELSE 'open' END AS ending
FROM numbered WHERE run > 0 GROUP BY pod, run, runs
"""


def read_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each pod's read errors into outages and report when the pod recovered.

    Errors at most ten seconds apart belong to the same outage. ``recovered_at`` is the time of the
    pod's next receipt, or null if there is none.
    """
    return reports.read_outages(read_table(spark, data_dir, "service_logs"))


READ_OUTAGES_SQL = f"""
WITH {RECEIPTS_CTE},
failures AS (
    SELECT pod, logged_at, epoch_us(logged_at)
           - lag(epoch_us(logged_at)) OVER (PARTITION BY pod ORDER BY logged_at) AS pause
    FROM lines WHERE app = 'consumer' AND contains(log_line, 'failed to read message')),
outages AS (
    SELECT pod, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS failures
    FROM (SELECT *, count(*) FILTER (pause > 10000000)
                    OVER (PARTITION BY pod ORDER BY logged_at) AS outage FROM failures)
    GROUP BY pod, outage)
SELECT *, (SELECT min(logged_at) FROM receipts r WHERE r.pod = o.pod AND logged_at > ended_at)
          AS recovered_at
FROM outages o
"""


def pod_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consumer pods whose clocks run behind the producer's.

    A receipt cannot precede its write, so negative gaps (counted in ``impossible``) indicate clock
    skew. If ``clock_behind`` is true, the pod's latency measurements are unreliable.
    """
    return reports.pod_clock_skew(
        *read_tables(spark, data_dir, "service_logs", "send_outcomes")
    )


POD_CLOCK_SKEW_SQL = f"""
WITH {RECEIPTS_CTE}, {OUTCOMES_CTE}
SELECT pod, count(*) AS receipts, count(*) FILTER (gap < 0) AS impossible, min(gap) AS min_gap_us,
       {percentile("gap", 50)} AS median_gap_us, {percentile("gap", 50)} < 0 AS clock_behind
FROM (SELECT pod, epoch_us(logged_at) - epoch_us(started_at) AS gap
      FROM receipts JOIN outcomes ON id = message_id)
GROUP BY ALL
"""


def pod_handover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of pods linked by partition reassignments.

    A component shows how far one pod's failure could have propagated. Returns one row per pod with
    labelled receipts; ``set_id`` is the smallest pod name in its component.
    """
    return reports.pod_handover_groups(read_table(spark, data_dir, "service_logs"))


POD_HANDOVER_GROUPS_SQL = f"""
WITH RECURSIVE {RECEIPTS_CTE},
readers AS (SELECT DISTINCT pod, (group_id, topic, partition_no) AS place FROM labelled),
reaches(pod, other) AS (
    SELECT pod, pod FROM readers
    UNION
    SELECT reaches.pod, b.pod
    FROM reaches JOIN readers a ON a.pod = other JOIN readers b USING (place)),
members AS (SELECT pod, min(other) AS set_id FROM reaches GROUP BY ALL),
sizes AS (
    SELECT set_id, count(DISTINCT pod) AS set_pods,
           count(DISTINCT (group_id, topic, partition_no)) AS set_partitions,
           count(*) AS set_receipts
    FROM members JOIN labelled USING (pod) GROUP BY ALL)
SELECT * FROM members JOIN sizes USING (set_id)
"""


def locate_decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join decode-failure log lines, which give an offset but no partition, to their records.

    ``candidates`` counts the topic's rejected records at that offset; ``partition_no`` is set only
    if there is exactly one.
    """
    tables = read_tables(spark, data_dir, "service_logs", "topic_log")
    return reports.locate_decode_failures(*tables)


LOCATE_DECODE_FAILURES_SQL = rf"""
WITH {MESSAGES_CTE},
failures AS (
    SELECT DISTINCT line_id, pod, topic, try_cast(digits AS BIGINT) AS record_offset
    FROM (SELECT *, regexp_extract(log_line, 'failed to unmarshal message at offset (\d+)', 1)
                    AS digits FROM service_logs)
    WHERE app = 'consumer' AND digits <> '')
SELECT failures.*, count(error) AS candidates,
       if(count(error) = 1, min(partition_no), NULL) AS partition_no
FROM failures LEFT JOIN (FROM records WHERE error IS NOT NULL) USING (topic, record_offset)
GROUP BY ALL
"""


def produce_results_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load-test throughput per producer pod and day.

    Parses the producers' completion log lines, which also cover runs not recorded in any other
    table.
    """
    return reports.produce_results(read_table(spark, data_dir, "service_logs"))


PRODUCE_RESULTS_FROM_LOGS_SQL = r"""
WITH completions AS (
    SELECT DISTINCT *, regexp_extract(log_line,
        'produce complete: sent=(\d{1,9}) errors=(\d{1,9}) duration=(\d{1,9})ms',
        ['sent', 'errors', 'ms']) AS m
    FROM service_logs WHERE app = 'producer' AND m['sent'] <> '')
SELECT pod, logged_at::DATE AS log_day, count(*) AS runs,
       count(*) FILTER (m.errors::BIGINT > 0) AS runs_with_errors,
       sum(m.sent::BIGINT)::BIGINT AS total_sent, sum(m.errors::BIGINT)::BIGINT AS total_errors,
       sum(m.ms::BIGINT)::BIGINT AS total_ms, max(m.ms::BIGINT) AS max_ms,
       1000 * total_sent / nullif(total_ms, 0) AS messages_per_second
FROM completions GROUP BY 1, 2
"""


def mine_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring templates from all pods' log lines and flag the new and rare ones.

    Variable tokens are replaced with ``<*>``. New or rare templates can reveal unknown failure
    modes.
    """
    return log_templates.mine_log_templates(read_table(spark, data_dir, "service_logs"))
