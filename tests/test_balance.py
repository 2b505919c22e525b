"""Data skew tests: shuffles stay balanced even when a third of all rows share the same keys.

Task metrics come from the Spark event log, so queries run in a subprocess with its own session.
"""

import json
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tests.support.builders import BASE_TIME
from tests.support.odd_tables import write_tables
from topicmill.operators import joins, ordered
from topicmill.operators.encode import encode_records
from topicmill.operators.log_lines import consumer_line
from topicmill.plans.catalog import QUERIES
from topicmill.schemas import TABLES, column_names
from topicmill.session import build_session
from topicmill.sources.tables import read_table, table_path

ROW_COUNT = 30_000
SORT_OR_JOIN_QUERIES = [
    "commit_rewinds",
    "delivery_audit",
    "duplicate_messages",
    "latency_percentiles",
    "latency_stages",
    "lost_receipts",
    "message_disorder",
    "offset_gaps",
    "partition_ownership",
    "peak_throughput",
    "pod_clock_skew",
    "pod_runs",
    "publish_missing_only",
    "publish_outbox",
    "read_outages",
    "redelivered_records",
    "replay_to_new_topics",
    "slowest_receipts",
    "stream_deduplicate",
    "stream_delivery_deadline",
    "stream_traffic_bursts",
    "writes_in_flight",
]


def plain_window(spark, folder: str):
    row_number = expr("row_number() OVER (PARTITION BY topic ORDER BY record_offset)")
    return read_table(spark, folder, "topic_log").select(row_number)


def write_skewed_tables(spark, folder: Path) -> None:
    timestamp_expr = f"timestamp_seconds({BASE_TIME.timestamp():.0f} + spread div 10)"
    timestamp_columns = ["produced_at", "started_at", "committed_at", "logged_at"]
    base_df = (
        spark.range(ROW_COUNT, numPartitions=16)
        .toDF("n")
        .selectExpr(
            "if(n % 3 = 0, 0, n) AS spread",
            *(
                f"string(spread % 40) AS {name}"
                for name in ["topic", "pod", "group_id", "member_id"]
            ),
            *(
                f"n AS {name}"
                for name in ["record_offset", "seq_number", "commit_id", "line_id"]
            ),
            *(f"spread AS {name}" for name in ["request_id", "batch_id", "latency_us"]),
            *(f"string(spread) AS {name}" for name in ["id", "message_id"]),
            *(f"{timestamp_expr} AS {name}" for name in timestamp_columns),
            *(
                f"string(null) AS {name}"
                for name in ["payload", "source", "error", "error_text"]
            ),
            f"{timestamp_expr} + INTERVAL 1 SECOND AS finished_at",
            *[
                "0 AS partition_no",
                "n % 2 AS committed_offset",
                "true AS ok",
                "'consumer' AS app",
            ],
        )
    )
    records_df = encode_records(base_df).withColumn("fetched_at", col("finished_at"))
    tables = {
        "topic_log": records_df,
        "outbox": records_df,
        "offset_commits": records_df,
        "send_outcomes": records_df.withColumn(
            "message_id", col("seq_number").cast("string")
        ),
        "service_logs": records_df.withColumn("record_offset", col("spread")),
    }
    write_tables(folder, {"topics": []})
    for name, df in tables.items():
        projected_df = df.select("*", consumer_line()).select(
            *column_names(TABLES[name])
        )
        projected_df.write.parquet(table_path(str(folder), name))


def run_on_skewed_tables(folder: Path) -> None:
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "16",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
    }
    spark = build_session("balance", "local[*]", settings)
    ordered.OFFSET_BLOCK_BITS, ordered.SAMPLED_BLOCK_ROWS, joins.MAX_BROADCAST_BYTES = (
        8,
        256,
        -1,
    )
    write_skewed_tables(spark, folder)

    def run_query(name: str) -> None:
        spark.sparkContext.setLocalProperty("query", name)
        result = QUERIES.get(name, plain_window)(spark, str(folder))
        result.write.format("noop").mode("append").save()

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(run_query, [*SORT_OR_JOIN_QUERIES, "plain_window"]))
    spark.stop()


@pytest.fixture(scope="module")
def most_rows_in_a_task(tmp_path_factory) -> dict[str, int]:
    folder = tmp_path_factory.mktemp("balance")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_on_skewed_tables, folder).result()

    query_by_stage = {}
    task_rows_by_stage = defaultdict(list)
    for file in folder.glob("eventlog*/events*"):
        for event in map(json.loads, file.read_bytes().splitlines()):
            if event["Event"] == "SparkListenerJobStart":
                query = event["Properties"].get("query")
                query_by_stage |= dict.fromkeys(event["Stage IDs"], query)
            elif event["Event"] == "SparkListenerTaskEnd":
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                task_rows_by_stage[event["Stage ID"]].append(records_read)

    max_rows_by_query = defaultdict(int)
    for stage, row_counts in task_rows_by_stage.items():
        max_rows_by_query[query_by_stage[stage]] = max(
            max_rows_by_query[query_by_stage[stage]], *row_counts
        )
    return max_rows_by_query


def test_plain_window_produces_skewed_task(most_rows_in_a_task):
    assert most_rows_in_a_task["plain_window"] >= ROW_COUNT / 3


@pytest.mark.parametrize("name", SORT_OR_JOIN_QUERIES)
def test_each_task_reads_under_half_of_hot_key_rows(most_rows_in_a_task, name):
    assert 0 < most_rows_in_a_task[name] < ROW_COUNT / 6
