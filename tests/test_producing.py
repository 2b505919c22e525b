"""Tests for producer job output, including crash recovery and idempotent reruns."""

import json
from collections import Counter

import pytest

from tests.support import formats
from tests.support.builders import (
    timestamp_at,
    create_df,
    make_message,
    make_outbox_row,
    make_outcome,
    make_record,
    make_request,
)
from tests.support.compare import collect_sorted
from topicmill.jobs.load_test import run_load_test
from topicmill.jobs.outbox import (
    get_batch_totals_table,
    publish_missing,
    publish_outbox,
)
from topicmill.jobs.produce import (
    produce,
    get_request_results_table,
    resend_unacknowledged,
    send,
)
from topicmill.jobs.round_trip import produce_and_consume
from topicmill.operators.decode import messages
from topicmill.schemas import POSITION_KEY
from topicmill.sources.tables import read_table
from topicmill.sources.topic_log import TopicLog


@pytest.fixture
def log(spark, tmp_path):
    return TopicLog(spark, f"{tmp_path}/log")


@pytest.fixture
def continued_log(spark, tmp_path):
    existing_records = [
        make_record(7, make_message("stored")),
        make_record(8, b"not a message"),
    ]
    return TopicLog(
        spark, f"{tmp_path}/log", base=create_df(spark, "topic_log", existing_records)
    )


@pytest.fixture
def two_partitions(spark):
    return create_df(spark, "topics", [{"topic": "t", "partition_count": 2}])


def assert_contiguous_offsets(log: TopicLog) -> None:
    positions = collect_sorted(log.read(), *POSITION_KEY)
    partition_sizes = Counter(position[:2] for position in positions)
    assert positions == [
        (*topic_partition, n)
        for topic_partition, size in partition_sizes.items()
        for n in range(size)
    ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_produce_matches_sequential_request_processing(
    spark, log, as_if_large, tables, request
):
    requests_df = read_table(spark, request.getfixturevalue(tables), "produce_requests")
    results_df = produce(requests_df, log)

    sent_by_topic = Counter()
    expected_records = []
    expected_results = []
    for request_id, topic, body in collect_sorted(
        requests_df, "request_id", "topic", "body"
    ):
        count = formats.requested_count(body)
        if count is None or not 1 <= count <= 1_000_000:
            expected_results.append((request_id, True, None, None, None, None, None))
            continue
        offset, partition = divmod(sent_by_topic[topic], 50)
        expected_results.append((request_id, False, count, 0, partition, offset, True))
        for seq_number in range(count):
            offset, partition = divmod(sent_by_topic[topic], 50)
            expected_records.append((topic, partition, offset, request_id, seq_number))
            sent_by_topic[topic] += 1

    actual_results_df = results_df.selectExpr(
        "request_id",
        "error IS NOT NULL AS refused",
        *["total_sent", "total_errors", "first_partition", "first_offset"],
        "duration_ms >= 0 AS timed",
    )
    assert collect_sorted(actual_results_df) == expected_results
    actual_records = collect_sorted(
        log.appended.read(), *POSITION_KEY, "request_id", "seq_number"
    )
    assert actual_records == sorted(expected_records)


def test_record_is_keyed_by_message_id_and_value_omits_request_id(spark, log):
    produce(
        create_df(
            spark,
            "produce_requests",
            [make_request(5, requested_at=timestamp_at(1.000001))],
        ),
        log,
    )
    ((key, value),) = collect_sorted(log.read(), "record_key", "record_value")
    assert value == make_message(
        key.decode(), "message payload 0", timestamp_at(1.000001)
    )


def test_labelled_run_recovers_from_crash_and_is_idempotent(spark, log, crash_before):
    requests_df = create_df(spark, "produce_requests", [make_request(1, 120)])
    with crash_before("_request_results"):
        produce(requests_df, log, label="monday")
    for _ in range(2):
        assert collect_sorted(
            produce(requests_df, log, label="monday"), "total_sent"
        ) == [(120,)]
    assert log.read().count() == 120

    produce(requests_df, log, label="tuesday")
    assert log.read().select("record_key").distinct().count() == 240
    assert get_request_results_table(log).read().count() == 2
    assert_contiguous_offsets(log)


def test_round_trip_is_idempotent(spark, tmp_path):
    requests_df = create_df(
        spark, "produce_requests", [make_request(1, 3), make_request(2, 2)]
    )
    for _ in range(2):
        report_df = produce_and_consume(requests_df, str(tmp_path), partitions=2)
        assert collect_sorted(report_df) == [
            ("t", 0, 3, 3, 0, 3, 3, 0),
            ("t", 1, 2, 2, 0, 2, 1, 0),
        ]


def test_resend_appends_unacknowledged_messages_once(
    spark, continued_log, two_partitions
):
    requests_df = create_df(spark, "produce_requests", [make_request(1, 5)])
    outcomes = [
        make_outcome(f"m{n}", ok, seq_number=n)
        for n, ok in enumerate([True, False, True, None])
    ]
    resend_args = (
        requests_df,
        create_df(spark, "send_outcomes", outcomes),
        continued_log,
        two_partitions,
    )

    assert collect_sorted(resend_unacknowledged(*resend_args)) == [(1, "t", 3, 1, 4)]
    assert collect_sorted(resend_unacknowledged(*resend_args)) == []
    resent_df = messages(continued_log.appended.read())
    assert collect_sorted(
        resent_df, "seq_number", "payload", "partition_no", "record_offset"
    ) == [
        (1, "message payload 1", 1, 0),
        (3, "message payload 3", 0, 9),
        (4, "message payload 4", 1, 1),
    ]


def test_resend_preserves_ids_and_skips_stored_messages(
    spark, tmp_path, two_partitions
):
    existing_records = [make_record(0, make_message("stored"), record_key=b"stored")]
    existing_records.append(
        make_record(0, make_message('lo"st'), record_key=b'lo"st', topic="other")
    )
    log = TopicLog(
        spark, str(tmp_path), base=create_df(spark, "topic_log", existing_records)
    )
    outcomes = [
        make_outcome("stored", False),
        *[make_outcome('lo"st', None, seq_number=1)] * 2,
    ]
    requests_df = create_df(spark, "produce_requests", [make_request(1, 3)])
    resend_unacknowledged(
        requests_df, create_df(spark, "send_outcomes", outcomes), log, two_partitions
    )

    lost_row, unattempted_row = collect_sorted(
        messages(log.appended.read()), "seq_number", "id", "record_key"
    )
    assert lost_row == (1, 'lo"st', b'lo"st')
    assert unattempted_row[0] == 2 and len(unattempted_row[1]) == 36


def test_send_keeps_offsets_contiguous_across_calls_and_writers(
    spark, log, crash_before, monkeypatch
):
    send(spark, log, "t", 4, partitions=3)
    produce(
        create_df(spark, "produce_requests", [make_request(1, 4)]), log, partitions=3
    )
    send(spark, log, "t", 3, partitions=3)
    monkeypatch.delattr(TopicLog, "end_offsets")
    with crash_before("log"):
        send(spark, log, "t", 2, partitions=3)
    send(spark, TopicLog(spark, log.path), "t", 2989, partitions=3)

    assert_contiguous_offsets(log)
    assert (
        collect_sorted(log.read().groupBy("partition_no").count(), "count")
        == [(1000,)] * 3
    )
    timestamps = collect_sorted(messages(log.read()), "produced_at", "record_ts")
    assert (
        all(produced_at == record_ts for produced_at, record_ts in timestamps)
        and len(set(timestamps)) > 1000
    )


def test_load_test_records_send_and_receive_times_per_message(spark, log):
    requests = [
        make_request(1, 1000),
        make_request(2, 0),
        make_request(3, 1, topic="other"),
    ]
    result_df = run_load_test(create_df(spark, "produce_requests", requests), log, "g")
    bulk_row, single_row = sorted(result_df.collect())
    assert (bulk_row[:5], single_row[:5]) == (
        (1, "t", 1000, 0, 1000),
        (3, "other", 1, 0, 1),
    )
    assert (
        bulk_row.send_times > 1
        and bulk_row.receive_times > 1
        and bulk_row.duration_ms > 0
    )
    assert 0 < bulk_row.p50_us <= bulk_row.p99_us <= bulk_row.max_us
    assert (single_row.send_times, single_row.receive_times, single_row.p50_us) == (
        1,
        1,
        single_row.max_us,
    )


def test_publish_outbox_resumes_from_end_offsets_and_counts_rejected_rows(
    spark, continued_log, two_partitions, crash_before
):
    outbox_df = create_df(
        spark,
        "outbox",
        [
            make_outbox_row(0, "a", payload='"é"\n'),
            make_outbox_row(0, "a", payload='"é"\n'),
            make_outbox_row(1, ""),
            make_outbox_row(2, "a"),
            make_outbox_row(0, "b", batch_id=2, payload="é" * (2**19 + 1)),
        ],
    )
    with crash_before("_batch_totals"):
        publish_outbox(outbox_df, continued_log, two_partitions, label="once")
    publish_outbox(outbox_df, continued_log, two_partitions, label="once")

    appended_rows = collect_sorted(
        continued_log.appended.read(), *POSITION_KEY, "record_key", "record_value"
    )
    assert [
        (*rest, json.loads(value)["payload"]) for *rest, value in appended_rows
    ] == [
        ("t", 0, 9, b"a", '"é"\n'),
        ("t", 1, 0, b"a", "p"),
    ]
    assert continued_log.read().count() == 4
    assert collect_sorted(get_batch_totals_table(continued_log).read()) == [
        (1, 2, 1),
        (2, 0, 1),
    ]


def test_publish_missing_is_idempotent(spark, continued_log, two_partitions):
    ids = ["stored", "new", "new", None]
    outbox_df = create_df(
        spark, "outbox", [make_outbox_row(*seq_and_id) for seq_and_id in enumerate(ids)]
    )

    def publish_and_get_actions():
        result_df = publish_missing(outbox_df, continued_log, two_partitions)
        return [
            action for _, action in collect_sorted(result_df, "seq_number", "action")
        ]

    assert publish_and_get_actions() == [
        "already_stored",
        "published",
        "repeat",
        "refused",
    ]
    assert publish_and_get_actions() == ["already_stored"] * 3 + ["refused"]
    stored_df = messages(continued_log.read())
    assert collect_sorted(stored_df, "id", "record_offset") == [
        ("new", 9),
        ("stored", 7),
    ]
