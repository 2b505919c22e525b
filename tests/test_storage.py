"""Test output tables and the jobs that persist copies of a log, including crash recovery."""

import json
from contextlib import nullcontext
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.support.builders import (
    timestamp_at,
    create_df,
    make_message,
    make_record,
    make_request,
)
from tests.support.compare import collect_sorted
from tests.support.large_data import paths_of_large_data
from topicmill.jobs.archive import Archive
from topicmill.jobs.backup import CorruptBackupError, dump_log, restore_log
from topicmill.jobs.inspection import INPUT_TABLES, inspect_cluster
from topicmill.jobs.message_store import MessageStore
from topicmill.jobs.produce import produce
from topicmill.jobs.quarantine import Quarantine
from topicmill.jobs.republish import republish
from topicmill.jobs.retention import expire_records
from topicmill.operators.decode import messages, rejected_records
from topicmill.operators.joins import join_lookup
from topicmill.plans.catalog import QUERIES
from topicmill.schemas import POSITION_KEY
from topicmill.sources import files, scratch
from topicmill.sources.batch_table import BatchTable, MergeTable
from topicmill.sources.tables import read_table, read_tables
from topicmill.sources.topic_log import TopicLog

RAW_COLUMNS = [*POSITION_KEY, "record_key", "record_value"]


@pytest.fixture
def odd_log(spark, odd_dir):
    return read_table(spark, odd_dir, "topic_log")


def test_batch_writes_are_atomic_and_idempotent_per_label(
    spark, tmp_path, crash_before
):
    table = BatchTable(spark, f"{tmp_path}/numbers", "id bigint")
    assert table.append(spark.range(2), "first")
    assert not table.append(spark.range(5), "first")
    with crash_before("numbers"):
        table.replace(spark.range(9), "second")
    assert collect_sorted(table.read()) == [(0,), (1,)]

    assert table.replace(table.read().selectExpr("id + 10 AS id"), "second")
    table.append(spark.range(1), "third")
    assert collect_sorted(table.read()) == [(0,), (10,), (11,)]
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../outside")


def test_append_to_table_with_many_batches_avoids_full_listing(
    spark, tmp_path, monkeypatch
):
    for batch_no in range(17_280):
        (tmp_path / f"batch={batch_no:010d}").mkdir()
    (tmp_path / "batch=0000017279/_about").write_text(
        '{"label": "last", "first_live": 0}'
    )
    exists_spy = Mock(wraps=files.exists)
    list_names_spy = Mock(wraps=files.list_names)
    monkeypatch.setattr(files, "exists", exists_spy)
    monkeypatch.setattr(files, "list_names", list_names_spy)

    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), "next")
    assert table.number_of("next") == 17_280
    assert exists_spy.call_count < 40
    assert str(tmp_path) not in [call.args[1] for call in list_names_spy.call_args_list]


def test_merges_are_idempotent_across_compaction(spark, tmp_path):
    def sum_counts(counts_df):
        return counts_df.groupBy("id").agg(F.sum("seen").alias("seen"))

    table = MergeTable(
        spark, str(tmp_path), "id bigint, seen bigint", sum_counts, max_batches=2
    )
    for label, size in [("a", 1), ("b", 2), ("c", 3), ("a", 1), ("c", 3)]:
        table.merge(spark.range(size).withColumn("seen", lit(1)), label)
    assert collect_sorted(table.read()) == [(0, 3), (1, 2), (2, 1)]
    assert set(table.read().inputFiles()) == set(table.read_batches("c").inputFiles())

    table.merge(spark.range(1).withColumn("seen", lit(1)), "d")
    table.compact()
    assert collect_sorted(spark.read.parquet(*table.read().inputFiles())) == [
        (0, 4),
        (1, 2),
        (2, 1),
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.scratch_folder(
        spark, "test"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(cluster_session, "test")


def test_quarantine_stores_rejected_records_unchanged_without_duplicates(
    spark, tmp_path, odd_log
):
    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.add_rejects(odd_log.filter("partition_no = 0"))
    quarantine.add_rejects(odd_log)
    assert collect_sorted(quarantine.read()) == collect_sorted(
        rejected_records(odd_log)
    )


def test_archive_deduplicates_overlapping_loads(spark, tmp_path, odd_log):
    archive = Archive(spark, f"{tmp_path}/archive")
    for condition in ["record_offset % 2 = 0", "partition_no < 2", "true"]:
        archive.load(odd_log.filter(condition))
    decoded_columns = [
        *POSITION_KEY,
        "id",
        "payload",
        "produced_at",
        "source",
        "seq_number",
    ]
    assert collect_sorted(archive.messages(), *decoded_columns) == collect_sorted(
        messages(odd_log), *decoded_columns
    )
    assert collect_sorted(
        archive.quarantine(), *RAW_COLUMNS, "error"
    ) == collect_sorted(rejected_records(odd_log), *RAW_COLUMNS, "error")


def test_archive_load_recovers_from_partial_commit(spark, tmp_path):
    log_df = create_df(
        spark,
        "topic_log",
        [
            make_record(0),
            make_record(1, record_ts=timestamp_at(-1)),
            make_record(2, b""),
        ],
    )
    archive_dir = tmp_path / "archive"
    archive = Archive(spark, str(archive_dir))
    archive.load(log_df)

    # Simulate a job killed mid-commit: one day's partition is still in the staging directory.
    partition_path = "status=received/topic=t/record_day=2025-03-05"
    staged_dir = archive_dir / "_temporary/0/task_1_0001_m_000000" / partition_path
    staged_dir.parent.mkdir(parents=True)
    (archive_dir / partition_path).rename(staged_dir)

    archive.load(log_df)
    assert collect_sorted(archive.contents()) == [
        ("t", date(2025, 3, 5), 1, 0, 1),
        ("t", date(2025, 3, 6), 1, 1, 1),
    ]
    stored_files = set(archive_dir.rglob("*.parquet"))
    archive.load(log_df)
    assert set(archive_dir.rglob("*.parquet")) == stored_files


def test_backup_is_json_lines_partitioned_by_topic_and_round_trips(
    spark, tmp_path, odd_log
):
    dump_log(odd_log, f"{tmp_path}/backup")
    for topic_dir in (tmp_path / "backup").glob("*=*"):
        lines = [
            line
            for file in topic_dir.glob("*.json")
            for line in file.read_bytes().splitlines()
        ]
        assert len({json.loads(line)["topic"] for line in lines}) == 1
    assert collect_sorted(
        restore_log(spark, f"{tmp_path}/backup", f"{tmp_path}/log")
    ) == collect_sorted(odd_log)


@pytest.mark.parametrize(("compression", "sorts"), [("none", False), ("gzip", True)])
def test_dump_sorts_records_only_when_compressed(
    spark, tmp_path, monkeypatch, compression, sorts
):
    table_name, plans = f"lines_{compression}", []
    spark.sql(
        f"CREATE TABLE {table_name} (id bigint, folder string) USING json PARTITIONED BY (folder)"
    )

    def capture_write_plan(*_, **__):
        insert_sql = f"INSERT INTO {table_name} SELECT id, string(id % 2) FROM range(4)"
        plans.append(spark.sql(f"EXPLAIN {insert_sql}").first().plan)

    monkeypatch.setattr(DataFrameWriter, "json", capture_write_plan)
    dump_log(
        create_df(spark, "topic_log", [make_record(0)]),
        f"{tmp_path}/backup",
        compression,
    )
    capture_write_plan()
    assert ["Sort" in plan for plan in plans] == [sorts, True]


@pytest.mark.parametrize("topic_count", [3, 100])
def test_backup_preserves_interleaved_topics_and_edge_case_records(
    spark, tmp_path, topic_count
):
    topics = [None, "", "a b/%", *(f"t{i}" for i in range(topic_count))]
    values = [(0, None), (1, b""), (2, b"\xff\n"), (2, b"\xff\n")]
    records = [
        make_record(offset, value, topic=topic)
        for offset, value in values
        for topic in topics
    ]
    log_df = create_df(spark, "topic_log", records).coalesce(1)
    dump_log(log_df, f"{tmp_path}/backup")
    # Null and empty topic names share one partition directory.
    assert len(list((tmp_path / "backup").glob("*=*"))) == len(topics) - 1

    with pytest.raises(CorruptBackupError, match="^4 unreadable lines"):
        restore_log(spark, f"{tmp_path}/backup", f"{tmp_path}/log")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/log")) == collect_sorted(
        log_df.filter("topic IS NOT NULL")
    )


def test_restore_reports_corrupt_lines_and_loads_valid_ones(spark, tmp_path):
    log_df = create_df(spark, "topic_log", [make_record(0)])
    dump_log(log_df, f"{tmp_path}/backup")
    (backup_file,) = (tmp_path / "backup").rglob("*.json")
    valid_line = backup_file.read_text().strip()
    # These corruptions are synthetic.
    invalid_base64_line = valid_line.replace('"record_value":"', '"record_value":"?')
    corrupt_lines = [
        "",
        "{}",
        valid_line[:-5],
        valid_line + valid_line,
        invalid_base64_line,
    ]
    backup_file.with_name("damaged.json").write_text("\n".join(corrupt_lines))

    with pytest.raises(CorruptBackupError, match="5 unreadable lines"):
        restore_log(spark, f"{tmp_path}/backup", f"{tmp_path}/log")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/log")) == collect_sorted(
        log_df
    )
    reported_rows = collect_sorted(
        spark.read.parquet(f"{tmp_path}/log/_unreadable/lines"), "line"
    )
    assert [line for (line,) in reported_rows] == sorted(corrupt_lines)


def test_store_keeps_latest_version_after_interrupted_merge(
    spark, tmp_path, crash_before
):
    def create_changes_df(*records):
        return create_df(spark, "topic_log", list(records))

    store = MessageStore(spark, str(tmp_path))
    store.merge(
        create_changes_df(
            make_record(
                0, make_message("a", "second", timestamp_at(2)), timestamp_at(10)
            ),
            make_record(1, b"{}"),
        )
    )
    second_batch_df = create_changes_df(
        make_record(2, make_message("a", "first", timestamp_at(1)), timestamp_at(5)),
        make_record(3, b'{"id":"a","payload":"timeless"}', timestamp_at(20)),
        make_record(4, make_message("b", "only")),
        make_record(5, b"{"),
    )
    with crash_before("messages"):
        store.merge(second_batch_df)
    assert collect_sorted(store.read(), "id", "payload", "first_fetched") == [
        ("a", "second", timestamp_at(10))
    ]

    store.merge(second_batch_df)
    assert collect_sorted(store.read(), "id", "payload", "first_fetched") == [
        ("a", "second", timestamp_at(5)),
        ("b", "only", timestamp_at(0)),
    ]
    quarantined_rows = collect_sorted(store.set_aside.read(), "error", "record_value")
    assert quarantined_rows == [("no_id", b"{}"), ("syntax", b"{")]


def test_store_writes_each_payload_once(spark, tmp_path):
    newer_df = create_df(
        spark,
        "topic_log",
        [make_record(1, make_message("a", "newer", timestamp_at(2)), timestamp_at(10))],
    )
    older_df = create_df(
        spark,
        "topic_log",
        [make_record(0, make_message("a", "older", timestamp_at(1)), timestamp_at(5))],
    )
    store = MessageStore(spark, str(tmp_path))
    for batch_df in (newer_df, older_df, newer_df.union(older_df)):
        store.merge(batch_df)
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/messages"), "payload") == [
        (None,),
        ("newer",),
    ]
    store.compact()
    assert collect_sorted(store.read(), "payload", "first_fetched") == [
        ("newer", timestamp_at(5))
    ]


def test_store_merge_scans_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    log_df = create_df(
        spark, "topic_log", [make_record(0, make_message("a")), make_record(1, b"{")]
    )
    store = MessageStore(spark, str(tmp_path))
    store.merge(log_df.mapInArrow(count_rows, log_df.schema))
    assert collect_sorted(store.read(), "id") == [("a",)]
    assert rows_read.value == 2


def test_store_looks_up_and_updates_only_affected_ids(spark, tmp_path, monkeypatch):
    join_spy = Mock(wraps=join_lookup)
    monkeypatch.setattr("topicmill.jobs.message_store.join_lookup", join_spy)
    initial_records = [
        make_record(offset, make_message(message_id))
        for offset, message_id in enumerate("aabcde")
    ]
    new_records = [
        make_record(8, make_message("b", "newer"), timestamp_at(9)),
        make_record(9, make_message("f")),
    ]
    store = MessageStore(spark, str(tmp_path))
    for records in (initial_records, initial_records, initial_records + new_records):
        store.merge(create_df(spark, "topic_log", records))

    lookup_ids = [
        collect_sorted(call.args[1], "id") for call in join_spy.call_args_list
    ]
    assert lookup_ids == [[("a",)], [("b",), ("f",)]]
    revisions_df = spark.read.parquet(f"{tmp_path}/messages").filter("is_revision")
    assert collect_sorted(revisions_df, "id", "first_fetched") == [
        ("b", timestamp_at(0))
    ]
    assert collect_sorted(store.read(), "id", "record_offset") == list(
        zip("abcdef", [1, 8, 3, 4, 5, 9])
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_store_handles_nulls_duplicates_and_empty_batches(spark, tmp_path, is_large):
    first_batch = [
        *[make_record(0, make_message("copied"))] * 2,
        make_record(1, make_message("no topic"), topic=None),
        make_record(2, make_message("no partition"), partition_no=None),
        make_record(None, make_message("a", "loses", timestamp_at(1)), timestamp_at(3)),
        make_record(3, make_message("a", "stays", timestamp_at(2)), timestamp_at(4)),
        make_record(4, make_message("unfetched"), None),
        make_record(5, None),
    ]
    second_batch = [
        make_record(
            None, make_message("a", "has no place", timestamp_at(9)), timestamp_at(1)
        ),
        make_record(6, make_message("unfetched", "older", timestamp_at(-1))),
        *[make_record(7, make_message("copied", "newer"), timestamp_at(5))] * 2,
    ]
    store = MessageStore(spark, str(tmp_path))
    with paths_of_large_data(spark) if is_large else nullcontext():
        for records in ([], first_batch, [make_record(8, b"")], second_batch):
            store.merge(create_df(spark, "topic_log", records))
        assert collect_sorted(store.read(), "id", "payload", "first_fetched") == [
            ("a", "stays", timestamp_at(3)),
            *[("copied", "newer", timestamp_at(0))] * 2,
            ("unfetched", "p", None),
        ]
    assert collect_sorted(store.set_aside.read(), "record_offset", "error") == [
        (5, "empty"),
        (8, "empty"),
    ]


def test_store_supports_existing_batches_without_revision_flag(spark, tmp_path):
    schema = "id string, payload string, record_offset bigint, first_fetched timestamp"
    existing_rows = [
        ("a", "old", 0, timestamp_at(1)),
        ("a", "new", 1, timestamp_at(2)),
        ("b", "only", 3, timestamp_at(4)),
        ("b", None, 2, timestamp_at(3)),
        ("c", "old", 4, timestamp_at(5)),
    ]
    partition_columns = {"topic": lit("t"), "partition_no": lit(0)}
    table = BatchTable(spark, f"{tmp_path}/messages", schema)
    table.append(
        create_df(spark, schema, existing_rows).withColumns(partition_columns),
        "unmarked",
    )

    store = MessageStore(spark, str(tmp_path))
    store.merge(
        create_df(
            spark,
            "topic_log",
            [make_record(5, make_message("c", "new"), timestamp_at(6))],
        )
    )
    assert collect_sorted(store.read(), "id", "payload", "first_fetched") == [
        ("a", "new", timestamp_at(1)),
        ("b", "only", timestamp_at(3)),
        ("c", "new", timestamp_at(5)),
    ]


def test_retention_deletes_only_expired_prefix_and_preserves_end_offsets(
    spark, tmp_path
):
    expired_ts = timestamp_at(-61)
    cutoff_ts = timestamp_at(-60)
    records = [
        make_record(0, time=expired_ts),
        make_record(1, b"\xff", time=cutoff_ts),
        make_record(2, time=expired_ts),
        make_record(3),
        make_record(41, time=expired_ts, topic="emptied"),
    ]
    topic_configs = [
        {"topic": name, "retention_ms": 60_000} for name in ["t", "emptied"]
    ]
    log_df = create_df(spark, "topic_log", records)
    target = TopicLog(spark, f"{tmp_path}/retained")
    report_df = expire_records(
        log_df, create_df(spark, "topics", topic_configs), target
    )
    assert collect_sorted(
        report_df, "topic", "start_offset", "end_offset", "kept", "deleted"
    ) == [
        ("emptied", 42, 42, 0, 1),
        ("t", 1, 4, 3, 1),
    ]
    assert collect_sorted(target.read(), *log_df.columns) == collect_sorted(
        create_df(spark, "topic_log", records[1:4])
    )

    next_day_target = TopicLog(spark, f"{tmp_path}/next-day")
    expire_records(
        target.read(),
        create_df(spark, "topics", []),
        next_day_target,
        target.stored_ends.read(),
    )
    for retained_log in (target, next_day_target):
        result_df = produce(
            create_df(spark, "produce_requests", [make_request(1, topic="emptied")]),
            retained_log,
            1,
        )
        assert collect_sorted(result_df, "first_offset") == [(42,)]


def test_republish_rerun_copies_only_new_records(
    spark, tmp_path, odd_log, crash_before
):
    target = TopicLog(spark, str(tmp_path))
    with crash_before("_position_map"):
        republish(odd_log.filter("partition_no = 0"), target, partitions=7)
    republish(odd_log, target, partitions=7)
    position_map_df = republish(odd_log, target, partitions=7)

    content_columns = ["record_key", "record_value", "record_ts", "ts_type"]
    mapped_df = odd_log.join(position_map_df, POSITION_KEY)
    assert collect_sorted(
        mapped_df, "new_topic", "new_partition", "new_offset", *content_columns
    ) == collect_sorted(target.read(), *POSITION_KEY, *content_columns)
    assert mapped_df.count() == odd_log.count()
    round_robin_df = target.read().selectExpr(
        "topic", "record_offset * 7 + partition_no AS k"
    )
    topic_balance_df = round_robin_df.groupBy("topic").agg(
        expr("max(k) + 1 = count(DISTINCT k) AS is_even")
    )
    assert topic_balance_df.filter("NOT is_even").isEmpty()


def test_republish_ignores_unrelated_records_in_target(spark, tmp_path):
    log_df = create_df(spark, "topic_log", [make_record(7)])
    target = TopicLog(spark, str(tmp_path))
    produce(
        create_df(spark, "produce_requests", [make_request(1, topic="t.b")]), target, 1
    )
    republish(log_df, target, ".a", 1)
    position_map_df = republish(log_df, target, ".b", 1)
    assert collect_sorted(position_map_df) == [
        ("t", 0, 7, "t.a", 0, 0),
        ("t", 0, 7, "t.b", 0, 1),
    ]


def test_inspect_cluster_writes_all_reports(spark, tmp_path, odd_dir):
    inspect_cluster(
        *read_tables(spark, odd_dir, *INPUT_TABLES), report_folder=str(tmp_path)
    )
    query_by_report = {
        "topics": "describe_topics",
        "end_offsets": "end_offsets",
        "lag": "consumer_lag",
        "members": "member_report",
        "first_records": "peek_topics",
    }
    for report_name, query_name in query_by_report.items():
        report_df = spark.read.parquet(f"{tmp_path}/{report_name}")
        assert collect_sorted(report_df) == collect_sorted(
            QUERIES[query_name](spark, odd_dir)
        )
