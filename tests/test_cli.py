"""End-to-end tests that chain CLI commands the way an operator would."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.builders import timestamp_at, make_receipt
from tests.support.compare import collect_sorted
from topicmill import cli
from topicmill.jobs.archive import Archive
from topicmill.jobs.message_store import MessageStore
from topicmill.plans.catalog import QUERIES
from topicmill.sources.tables import read_table, table_path


def total(df, column: str) -> int:
    return df.agg(F.sum(column)).first()[0]


def test_consume_reads_all_produced_served_and_published_records(
    command, tmp_path, odd_dir
):
    requests_path = table_path(odd_dir, "produce_requests")
    outbox_path = table_path(odd_dir, "outbox")
    log_dir = tmp_path / "log"
    sent_count = total(
        command("produce", requests_path, log_dir, "--partitions", 3), "total_sent"
    )
    receipts_df = command("consume", log_dir, tmp_path / "groups", "readers")
    assert receipts_df.count() == sent_count
    assert collect_sorted(receipts_df.select("partition_no").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]

    assert (
        total(command("serve", requests_path, log_dir), "total_sent") == 2 * sent_count
    )
    sent_count += (
        sent_count
        + command("publish", outbox_path, log_dir).filter("error IS NULL").count()
    )
    assert (
        command("publish-missing", outbox_path, log_dir)
        .filter("action = 'published'")
        .isEmpty()
    )
    assert (
        command("consume", log_dir, tmp_path / "groups", "readers").count()
        == sent_count
    )
    assert command(
        "consume", log_dir, tmp_path / "groups", "newcomers", "--start", "latest"
    ).isEmpty()


def test_round_trip_has_no_rejects_or_lag(command, tmp_path, odd_dir):
    report_df = command(
        "round-trip", table_path(odd_dir, "produce_requests"), tmp_path / "trip"
    )
    assert set(collect_sorted(report_df, "rejects", "lag")) == {(0, 0)}


def test_lag_counts_records_sent_since_last_consume(command, tmp_path, capsys):
    log_dir = str(tmp_path / "log")
    groups_dir = tmp_path / "groups"
    cli.main(["send", "demo", "100", log_dir])
    response = json.loads(capsys.readouterr().out)
    assert response.pop("duration_ms") > 0
    assert response == {"total_sent": 100, "total_errors": 0}

    receipts_df = command("consume", log_dir, groups_dir, "readers", "--wall-clock")
    assert collect_sorted(receipts_df.filter("latency_us > 0"), "seq_number") == [
        (n,) for n in range(100)
    ]
    cli.main(["send", "demo", "7", log_dir])
    assert total(command("lag", log_dir, groups_dir, "readers"), "lag") == 7
    with pytest.raises(ValueError, match="count must be between 1 and 1000000"):
        cli.main(["send", "demo", "0", log_dir])


def test_restored_log_is_valid_input_for_downstream_jobs(
    spark, command, tmp_path, odd_dir
):
    log_dir = tmp_path / "restored"
    since = "2025-03-09T00:00:00Z"
    options = ["--since", since, "--compression", "gzip"]
    cli.main(["dump", table_path(odd_dir, "topic_log"), f"{tmp_path}/backup", *options])
    cli.main(["restore", f"{tmp_path}/backup", str(log_dir)])
    record_count = (
        read_table(spark, odd_dir, "topic_log")
        .filter(col("fetched_at") >= since)
        .count()
    )

    cli.main(["archive", str(log_dir), f"{tmp_path}/archive"])
    archive = Archive(spark, f"{tmp_path}/archive")
    assert archive.messages().count() + archive.quarantine().count() == record_count

    cli.main(["upsert", str(log_dir), f"{tmp_path}/store"])
    ids_df = archive.messages().filter("id != ''").select("topic", "id").distinct()
    assert collect_sorted(
        MessageStore(spark, f"{tmp_path}/store").read(), "topic", "id"
    ) == collect_sorted(ids_df)

    assert (
        total(command("expire", log_dir, tmp_path / "retained"), "kept") == record_count
    )
    assert (
        command("republish", tmp_path / "retained", tmp_path / "copy").count()
        == record_count
    )


@pytest.mark.parametrize(
    ("words", "query"),
    [
        ("inspect", "inspect_cluster"),
        ("resend", "resend_unacknowledged"),
        ("monitor --close deadlines", "stream_delivery_deadline"),
        ("monitor positions", "merge_group_positions"),
        ("monitor lag", "stream_consumer_lag"),
        ("monitor --close rejects", "stream_reject_alerts"),
        ("monitor requests", "stream_request_results"),
    ],
)
def test_command_output_matches_catalog_query(
    spark, command, tmp_path, odd_dir, words, query
):
    result_df = command(*words.split(), odd_dir, tmp_path / "job")
    assert collect_sorted(result_df) == collect_sorted(QUERIES[query](spark, odd_dir))


def test_result_is_printed_when_no_output_path_is_given(command, odd_dir, capsys):
    cli.main(["query", "end_offsets", odd_dir])
    assert "|start_offset|" in capsys.readouterr().out


def test_query_accepts_topic_group_and_query_specific_options(command, data_dir, spark):
    group, topic = collect_sorted(
        QUERIES["consumer_lag"](spark, data_dir), "group_id", "topic"
    )[0]
    peek_df = command("query", "peek_topics", data_dir, "--topic", topic, "--count", 2)
    assert collect_sorted(peek_df, "topic", "place") == [(topic, 1), (topic, 2)]
    lag_df = command("query", "consumer_lag", data_dir, "--group", group)
    assert set(collect_sorted(lag_df, "group_id")) == {(group,)}
    matches = collect_sorted(
        command("query", "search_messages", data_dir, "--phrase", "payload 12"),
        "payload",
    )
    assert matches and all("payload 12" in payload for (payload,) in matches)
    with pytest.raises(SystemExit, match="--count"):
        command("query", "end_offsets", data_dir, "--count", 2)
