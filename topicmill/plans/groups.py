"""Query plans for consumer group offsets, lag and partition assignments."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.jobs import inspection
from topicmill.operators.offsets import group_positions, partition_extents
from topicmill.plans.shared_sql import OFFSETS_CTE, RETENTION_CTE
from topicmill.reports import groups as reports
from topicmill.sources.scratch import scratch_folder
from topicmill.sources.tables import read_tables


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per group and partition.

    ``lag`` is the partition's end offset minus the group's latest committed offset. It is null if
    there is no commit, and negative if the committed offset exceeds the end offset.
    """
    log, commits, groups = read_tables(
        spark, data_dir, "topic_log", "offset_commits", "consumer_groups"
    )
    return reports.consumer_lag(
        partition_extents(log), group_positions(commits), groups
    )


CONSUMER_LAG_SQL = f"""
WITH {OFFSETS_CTE}
SELECT group_id, topic, partition_no, current_offset, end_offset, end_offset - current_offset AS lag
FROM (SELECT group_id, topic FROM consumer_groups UNION SELECT group_id, topic FROM offset_commits)
     JOIN extents USING (topic) LEFT JOIN positions USING (group_id, topic, partition_no)
"""


def member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partitions and records assigned to each group member.

    Idle members are included with zero counts; they indicate that a group has more members than
    partitions.
    """
    log, members = read_tables(spark, data_dir, "topic_log", "group_members")
    return reports.member_report(partition_extents(log), members)


MEMBER_REPORT_SQL = f"""
WITH {OFFSETS_CTE}
SELECT group_id, member_id, count(topic || partition_no) AS partitions,
       coalesce(sum(records), 0)::BIGINT AS records
FROM (SELECT DISTINCT * FROM group_members) LEFT JOIN extents USING (topic, partition_no)
GROUP BY ALL
"""


def inspect_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cluster inspection reports and return a summary of each consumer group.

    Returns one row per group that has configuration, commits or members, with its member counts,
    number of partitions without a commit, and total and maximum lag.
    """
    tables = read_tables(spark, data_dir, *inspection.INPUT_TABLES)
    return inspection.inspect_cluster(
        *tables, report_folder=scratch_folder(spark, "reports")
    )


INSPECT_CLUSTER_SQL = f"""
WITH {OFFSETS_CTE},
subscriptions AS (
    SELECT group_id, topic FROM consumer_groups UNION SELECT group_id, topic FROM offset_commits
    UNION SELECT group_id, topic FROM group_members),
staffing AS (
    SELECT group_id, count(DISTINCT member_id) AS known,
           count(DISTINCT member_id) FILTER (topic || partition_no IS NOT NULL) AS busy
    FROM group_members GROUP BY ALL)
SELECT group_id, if(known IS NULL, 'empty', 'active') AS group_state,
       coalesce(known, 0) AS members, coalesce(known - busy, 0) AS idle_members,
       count(end_offset) AS partitions,
       count(end_offset) - count(current_offset) AS uncommitted_partitions,
       coalesce(sum(records), 0)::BIGINT AS records,
       sum(end_offset - current_offset)::BIGINT AS total_lag,
       max(end_offset - current_offset) AS max_lag
FROM subscriptions LEFT JOIN staffing USING (group_id) LEFT JOIN extents USING (topic)
     LEFT JOIN positions USING (group_id, topic, partition_no)
GROUP BY ALL
"""


def assignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partitions that are unassigned, assigned to multiple members, or assigned but missing.

    Returns one row per group and partition with a ``problem``; ``records`` is the number of
    affected records.
    """
    log, topics, groups, members = read_tables(
        spark, data_dir, "topic_log", "topics", "consumer_groups", "group_members"
    )
    return reports.assignment_problems(partition_extents(log), topics, groups, members)


ASSIGNMENT_CHECK_SQL = f"""
WITH {OFFSETS_CTE},
existing AS (
    SELECT topic, partition_no, true AS found FROM extents UNION SELECT *, true FROM listed),
considered AS (
    SELECT group_id, NULL AS member_id, topic, partition_no
    FROM consumer_groups JOIN existing USING (topic)
    UNION SELECT * FROM group_members WHERE topic IS NOT NULL AND partition_no IS NOT NULL)
SELECT group_id, topic, partition_no,
       CASE WHEN max(found) IS NULL THEN 'no_such_partition'
            WHEN count(member_id) = 0 THEN 'unowned'
            WHEN count(member_id) > 1 THEN 'shared' END AS problem,
       count(member_id) AS owners, coalesce(max(records), 0) AS records
FROM considered LEFT JOIN existing USING (topic, partition_no)
     LEFT JOIN extents USING (topic, partition_no)
GROUP BY ALL HAVING problem IS NOT NULL
"""


def backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each group's backlog by record count, size in bytes and age.

    Offset lag is misleading when offsets have gaps or records vary in size. ``age_us`` is the time
    from the oldest unread record to the latest fetch in the log.
    """
    return reports.backlog_age(
        *read_tables(spark, data_dir, "topic_log", "offset_commits")
    )


BACKLOG_AGE_SQL = f"""
WITH {OFFSETS_CTE}
SELECT group_id, p.topic, p.partition_no, current_offset, count(record_offset) AS unread_records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS unread_bytes,
       min(record_ts) AS oldest_ts,
       (SELECT epoch_us(max(fetched_at)) FROM topic_log) - epoch_us(min(record_ts)) AS age_us
FROM positions p LEFT JOIN topic_log l
     ON p.topic = l.topic AND p.partition_no = l.partition_no AND record_offset >= current_offset
GROUP BY 1, 2, 3, 4
"""


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a group's offset and count the records subject to replay.

    Returns one row per commit whose offset is lower than the group's previous commit for that
    partition. Rewinds explain spikes in duplicate processing.
    """
    return reports.commit_rewinds(
        *read_tables(spark, data_dir, "topic_log", "offset_commits")
    )


COMMIT_REWINDS_SQL = """
WITH rewinds AS (
    SELECT commit_id, group_id, topic, partition_no, committed_at,
           lag(committed_offset) OVER (PARTITION BY group_id, topic, partition_no
                                       ORDER BY committed_at, commit_id) AS from_offset,
           committed_offset AS to_offset
    FROM (SELECT DISTINCT * FROM offset_commits) QUALIFY to_offset < from_offset)
SELECT rewinds.*,
       count(*) FILTER (record_offset >= to_offset AND record_offset < from_offset)
           AS replayed_records
FROM rewinds LEFT JOIN topic_log USING (topic, partition_no) GROUP BY ALL
"""


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct hourly snapshots of each group's lag from the log and offset commits.

    Returns one row per group, topic and hour boundary, aggregated over the partitions that had both
    a record and a commit by that time.
    """
    return reports.lag_history(
        *read_tables(spark, data_dir, "topic_log", "offset_commits")
    )


LAG_HISTORY_SQL = """
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(fetched_at)), max(fetched_at),
                                  INTERVAL 1 HOUR)) + INTERVAL 1 HOUR AS as_of
    FROM topic_log),
ends AS (
    SELECT topic, partition_no, as_of, max(record_offset) + 1 AS end_offset
    FROM topic_log JOIN hours ON fetched_at < as_of GROUP BY ALL),
positions AS (
    SELECT group_id, topic, partition_no, as_of,
           arg_max(committed_offset, (committed_at, commit_id)) AS current_offset
    FROM offset_commits JOIN hours ON committed_at < as_of GROUP BY ALL)
SELECT group_id, topic, as_of, count(*) AS partitions,
       sum(end_offset - current_offset)::BIGINT AS total_lag,
       max(end_offset - current_offset) AS max_lag
FROM positions JOIN ends USING (topic, partition_no, as_of) GROUP BY ALL
"""


def lag_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each group's lag trend over the last 24 hours and estimate its catch-up time.

    ``outlook`` is ``caught_up``, ``stalled``, ``not_gaining`` or ``catching_up``; ``hours_left`` is
    set only for ``catching_up``. Lag, arrivals and consumption are measured in offsets.
    """
    tables = read_tables(
        spark, data_dir, "topic_log", "offset_commits", "consumer_groups"
    )
    return reports.lag_forecast(*tables)


# standing: each group's effective offset in every non-empty partition of its topics, whether or
# not it has committed.
_STANDING = """
standing AS (
    SELECT group_id, topic, partition_no,
           coalesce(max(record_offset + 1) FILTER (start_offset = -1 AND fetched_at < started_at),
                    min(record_offset)) AS first_offset,
           coalesce(max(committed_offset), first_offset) AS current_offset
    FROM (SELECT group_id, topic FROM consumer_groups UNION SELECT group_id, topic FROM positions)
         LEFT JOIN consumer_groups USING (group_id, topic) JOIN topic_log USING (topic)
         LEFT JOIN positions USING (group_id, topic, partition_no)
    GROUP BY group_id, topic, partition_no)"""

LAG_OUTLOOK_SQL = f"""
WITH {OFFSETS_CTE}, {_STANDING},
since AS (SELECT max(fetched_at) - INTERVAL 24 HOUR FROM topic_log),
old_ends AS (
    SELECT topic, partition_no, max(record_offset) + 1 AS old_end
    FROM topic_log WHERE fetched_at < (FROM since) GROUP BY ALL),
old_positions AS (
    SELECT group_id, topic, partition_no,
           arg_max(committed_offset, (committed_at, commit_id)) AS old_offset
    FROM offset_commits WHERE committed_at < (FROM since) GROUP BY ALL),
totals AS (
    SELECT group_id, topic, sum(greatest(end_offset - current_offset, 0))::BIGINT AS total_lag,
           sum(end_offset - coalesce(old_end, start_offset))::BIGINT AS arrived,
           sum(greatest(coalesce(old_end, start_offset) - coalesce(old_offset, first_offset), 0))
               ::BIGINT AS old_lag
    FROM standing JOIN extents USING (topic, partition_no)
         LEFT JOIN old_ends USING (topic, partition_no)
         LEFT JOIN old_positions USING (group_id, topic, partition_no)
    GROUP BY ALL)
SELECT group_id, topic, total_lag, arrived, old_lag + arrived - total_lag AS consumed,
       CASE WHEN total_lag = 0 THEN 'caught_up' WHEN consumed <= 0 THEN 'stalled'
            WHEN total_lag >= old_lag THEN 'not_gaining' ELSE 'catching_up' END AS outlook,
       if(outlook = 'catching_up', total_lag / (old_lag - total_lag) * 24, NULL) AS hours_left
FROM totals
"""


def unread_before_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unread records that would expire if each topic's retention were applied now.

    Run this check before expiring records. Returns one row per affected group and partition.
    """
    table_names = "topic_log", "topics", "offset_commits", "consumer_groups"
    return reports.unread_before_expiry(*read_tables(spark, data_dir, *table_names))


UNREAD_BEFORE_EXPIRY_SQL = f"""
WITH {OFFSETS_CTE}, {RETENTION_CTE}, {_STANDING}
SELECT group_id, topic, partition_no, current_offset, start_offset AS retained_from,
       count(*) AS unread_records
FROM standing JOIN bounds USING (topic, partition_no) JOIN topic_log USING (topic, partition_no)
WHERE record_offset >= current_offset AND record_offset < start_offset GROUP BY ALL
"""
