"""Query plans for topic contents and throughput."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from topicmill.models import traffic_forecast
from topicmill.plans.shared_sql import OFFSETS_CTE, RECORD_BYTES, TEXTS_CTE
from topicmill.reports import topics as reports
from topicmill.reports import traffic
from topicmill.sources.scratch import stage_as_parquet
from topicmill.sources.tables import read_table, read_tables


def end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's start offset, exclusive end offset and record count.

    Includes empty partitions from the catalog. If a partition has offset gaps, the difference
    between its end and start offsets exceeds ``records``.
    """
    log, topics = read_tables(spark, data_dir, "topic_log", "topics")
    return reports.end_offsets(reports.partition_summaries(log), topics)


END_OFFSETS_SQL = f"""
WITH {OFFSETS_CTE}
SELECT topic, partition_no, coalesce(start_offset, 0) AS start_offset,
       coalesce(end_offset, 0) AS end_offset, coalesce(records, 0) AS records
FROM extents FULL JOIN listed USING (topic, partition_no)
"""


def describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all topics with their configured and used partition counts, size and time range.

    Topics missing from the catalog have a null ``partition_count``, which often indicates a
    misspelled topic name.
    """
    log, topics = read_tables(spark, data_dir, "topic_log", "topics")
    return reports.describe_topics(reports.partition_summaries(log), topics)


DESCRIBE_TOPICS_SQL = f"""
SELECT topic, partition_count, count(DISTINCT partition_no) AS partitions_used,
       count(record_offset) AS records, sum({RECORD_BYTES})::BIGINT AS total_bytes,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM topics FULL JOIN topic_log USING (topic) GROUP BY ALL
"""


def peek_topics(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` raw records of each topic.

    Intended for inspecting producer output, so values are not parsed or truncated. ``place`` is
    the 1-based row number within the topic.
    """
    return reports.peek(read_table(spark, data_dir, "topic_log"), count)


PEEK_TOPICS_SQL = f"""
WITH {TEXTS_CTE}
SELECT topic,
       row_number() OVER (PARTITION BY topic ORDER BY record_offset, partition_no)::INT AS place,
       partition_no, record_offset, hex(record_key) AS key_hex, text AS value_text, record_ts
FROM texts QUALIFY place <= 10
"""


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew for each topic.

    Returns one row per non-empty topic. An ``imbalance`` well above 1 means that one consumer
    handles a disproportionate share of the load.
    """
    log, topics = read_tables(spark, data_dir, "topic_log", "topics")
    return reports.partition_balance(reports.partition_summaries(log), topics)


PARTITION_BALANCE_SQL = f"""
SELECT topic, count(*) AS partitions, count(*) FILTER (records = 0) AS empty_partitions,
       min(records) AS min_records, max(records) AS max_records,
       first(partition_no ORDER BY records DESC, partition_no) AS busiest_partition,
       max(records) / avg(records) AS imbalance
FROM ({END_OFFSETS_SQL}) WHERE topic IN (SELECT topic FROM topic_log) GROUP BY ALL
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges within each partition, which can indicate data loss.

    Returns one row per gap, with inclusive bounds and the timestamps of the adjacent records.
    """
    return reports.offset_gaps(read_table(spark, data_dir, "topic_log"))


OFFSET_GAPS_SQL = """
SELECT topic, partition_no, lag(record_offset) OVER w + 1 AS from_offset,
       record_offset - 1 AS to_offset, record_offset - lag(record_offset) OVER w - 1 AS missing,
       lag(record_ts) OVER w AS ts_before, record_ts AS ts_after
FROM topic_log WINDOW w AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing > 0
"""


def offsets_for_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset to seek to in each partition to replay all records since a given hour.

    Returns one row per non-empty partition and hour in which the log has records.
    ``records_to_read`` is the number of records the replay would consume.
    """
    return reports.offsets_for_times(read_table(spark, data_dir, "topic_log"))


OFFSETS_FOR_TIMES_SQL = f"""
WITH {OFFSETS_CTE},
asked AS (
    SELECT *, unnest((SELECT list(DISTINCT date_trunc('hour', record_ts)) FROM topic_log))
              AS replay_from
    FROM extents),
starts AS (
    SELECT topic, partition_no, replay_from,
           min(if(record_ts >= replay_from, record_offset, end_offset)) AS start_offset
    FROM asked JOIN topic_log USING (topic, partition_no) GROUP BY ALL)
SELECT starts.*, count(*) FILTER (record_offset >= start_offset) AS records_to_read
FROM starts JOIN topic_log USING (topic, partition_no) GROUP BY ALL
"""


def throughput_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record and byte counts by topic, day and hour, with subtotals and a grand total.

    ``grain`` identifies each row's aggregation level; finer-grained columns are null. Byte counts
    include both keys and values.
    """
    return traffic.throughput_rollup(read_table(spark, data_dir, "topic_log"))


THROUGHPUT_ROLLUP_SQL = f"""
SELECT ['hour', 'day', 'topic', 'all'][1 + bit_count(grouping(topic, record_day, record_hour))]
           AS grain,
       topic, record_day, record_hour, count(*) AS records, sum(bytes)::BIGINT AS total_bytes,
       max(bytes) AS max_record_bytes, count(DISTINCT (topic, partition_no)) AS active_partitions
FROM (SELECT *, record_ts::DATE AS record_day, hour(record_ts)::INTEGER AS record_hour,
             {RECORD_BYTES} AS bytes
      FROM topic_log)
GROUP BY ROLLUP (topic, record_day, record_hour) HAVING count(*) > 0
"""


def peak_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's busiest second, minute and hour, for sizing partitions and consumers.

    Uses sliding rather than tumbling windows, so a burst that crosses a minute boundary is not
    undercounted.
    """
    return traffic.peak_throughput(read_table(spark, data_dir, "topic_log"))


PEAK_THROUGHPUT_SQL = """
WITH spans AS (
    SELECT topic, span_seconds, record_ts, count(*) OVER (
               PARTITION BY topic, span_seconds ORDER BY epoch_us(record_ts)
               RANGE BETWEEN CURRENT ROW AND span_seconds::BIGINT * 1000000 - 1 FOLLOWING) AS n
    FROM topic_log, unnest([1, 60, 3600]) AS t(span_seconds))
SELECT topic, span_seconds, max(n) AS peak_records,
       first(record_ts ORDER BY n DESC, record_ts) AS peak_start
FROM spans GROUP BY ALL
"""


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that would overload a partition if records were partitioned by key.

    Returns one row per key that accounts for at least 1 in 500 keyed records.
    """
    return traffic.heavy_keys(read_table(spark, data_dir, "topic_log"))


APPROX_HEAVY_KEYS_SQL = """
SELECT hex(record_key) AS key_hex, count(*) AS estimated_records,
       (SELECT count(record_key) FROM topic_log) AS keyed_records
FROM topic_log WHERE record_key IS NOT NULL
GROUP BY record_key HAVING count(*) * 500 >= (SELECT count(record_key) FROM topic_log)
"""


def approx_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cardinality sketch per topic and day, then estimate distinct message ids from them.

    Rows with a null day, or a null day and topic, are rollups in which each id is counted once.
    The standard error is below 1%.
    """
    sketches = traffic.id_sketches(read_table(spark, data_dir, "topic_log"))
    return traffic.estimate_distinct_ids(stage_as_parquet(sketches))


def forecast_topic_traffic(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 9)
) -> DataFrame:
    """Forecast each topic's hourly record count on ``day`` from the preceding days.

    Intended for capacity planning. ``actual_records`` is included for comparison only and is not
    an input to the forecast.
    """
    return traffic_forecast.forecast_topic_traffic(
        read_table(spark, data_dir, "topic_log"), day
    )
