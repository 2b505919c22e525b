"""Test report queries on small handcrafted datasets against manually computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.support.builders import (
    timestamp_at,
    make_commit,
    line,
    make_message,
    make_outcome,
    make_receipt,
    make_record,
    make_request,
)
from tests.support.compare import sort_rows, collect_sorted
from tests.support.odd_tables import write_tables
from topicmill.functions.durations import NULL_DURATION_TEXT
from topicmill.plans.catalog import QUERIES
from topicmill.schemas import TABLES

HOUR, DAY = 3600, 86_400
EARLIER, YESTERDAY, TODAY, TOMORROW = (date(2025, 3, day) for day in range(4, 8))

# In topic "t", partition 0 has an offset gap and a rejected record, partition 1 has no committed
# offset, and partition 2 is empty. Topic "T" is missing from the topics table.
CLUSTER_TABLES = {
    "topic_log": [
        make_record(10, b"{}", timestamp_at(-2 * DAY), record_key=b"k"),
        make_record(11, None, timestamp_at(-2 * DAY)),
        make_record(14, b"\xff", timestamp_at(0), record_key=b""),
        make_record(10, b"{}", timestamp_at(-2 * DAY), partition_no=1),
        make_record(11, b"{}", timestamp_at(-HOUR), partition_no=1),
        make_record(0, b"", topic="T"),
    ],
    "topics": [
        ("t", 3, DAY * 1000, timestamp_at(0)),
        ("unused", 1, None, timestamp_at(0)),
    ],
    "offset_commits": [
        make_commit(1, 14, timestamp_at(-2 * DAY)),
        make_commit(2, 15, timestamp_at(-5)),
        *[make_commit(3, 11, timestamp_at(-5))] * 2,
        make_commit(4, 5, group_id="unlisted", topic="T"),
        make_commit(5, 7, partition_no=2),
    ],
    "consumer_groups": [
        ("g", "t", -2, timestamp_at(0)),
        ("never", "t", None, timestamp_at(0)),
        ("tail", "t", -1, timestamp_at(-DAY - 1)),
    ],
    "group_members": [
        *[("g", "a", "t", 0)] * 2,
        ("g", "a", "t", 9),
        ("g", "b", "t", 0),
        ("g", "b", "t", 2),
        ("g", "idle", None, None),
    ],
}
CLUSTER_EXPECTED = {
    "end_offsets: topic partition_no start_offset end_offset records": [
        ("t", 0, 10, 15, 3),
        ("t", 1, 10, 12, 2),
        ("t", 2, 0, 0, 0),
        ("T", 0, 0, 1, 1),
        ("unused", 0, 0, 0, 0),
    ],
    "describe_topics: topic partition_count partitions_used records total_bytes first_ts last_ts": [
        ("t", 3, 2, 5, 8, timestamp_at(-2 * DAY), timestamp_at(0)),
        ("T", None, 1, 1, 0, timestamp_at(0), timestamp_at(0)),
        ("unused", 1, 0, 0, 0, None, None),
    ],
    "peek_topics: topic place partition_no record_offset key_hex value_text": [
        ("t", 1, 0, 10, "6B", "{}"),
        ("t", 2, 1, 10, None, "{}"),
        ("t", 3, 0, 11, None, None),
        ("t", 4, 1, 11, None, "{}"),
        ("t", 5, 0, 14, "", "�"),
        ("T", 1, 0, 0, None, ""),
    ],
    "partition_balance: topic partitions empty_partitions max_records imbalance": [
        ("t", 3, 1, 3, pytest.approx(1.8)),
        ("T", 1, 0, 1, 1.0),
    ],
    "throughput_rollup: grain topic record_day record_hour records total_bytes active_partitions": [
        ("hour", "t", EARLIER, 0, 3, 5, 2),
        ("hour", "t", YESTERDAY, 23, 1, 2, 1),
        ("hour", "t", TODAY, 0, 1, 1, 1),
        ("hour", "T", TODAY, 0, 1, 0, 1),
        ("day", "t", EARLIER, None, 3, 5, 2),
        ("day", "t", YESTERDAY, None, 1, 2, 1),
        ("day", "t", TODAY, None, 1, 1, 1),
        ("day", "T", TODAY, None, 1, 0, 1),
        ("topic", "t", None, None, 5, 8, 2),
        ("topic", "T", None, None, 1, 0, 1),
        ("all", None, None, None, 6, 8, 3),
    ],
    "offset_gaps: partition_no from_offset to_offset missing ts_before ts_after": [
        (0, 12, 13, 2, timestamp_at(-2 * DAY), timestamp_at(0)),
    ],
    "offsets_for_times: topic partition_no replay_from start_offset records_to_read": [
        ("t", 0, timestamp_at(-2 * DAY), 10, 3),
        ("t", 0, timestamp_at(-HOUR), 14, 1),
        ("t", 0, timestamp_at(0), 14, 1),
        ("t", 1, timestamp_at(-2 * DAY), 10, 2),
        ("t", 1, timestamp_at(-HOUR), 11, 1),
        ("t", 1, timestamp_at(0), 12, 0),
        *(("T", 0, timestamp_at(time), 0, 1) for time in (-2 * DAY, -HOUR, 0)),
    ],
    "consumer_lag: group_id topic partition_no current_offset end_offset lag": [
        ("g", "t", 0, 11, 15, 4),
        *((group, "t", 0, None, 15, None) for group in ("never", "tail")),
        *((group, "t", 1, None, 12, None) for group in ("g", "never", "tail")),
        ("unlisted", "T", 0, 5, 1, -4),
    ],
    "member_report: member_id partitions records": [
        ("a", 2, 3),
        ("b", 2, 3),
        ("idle", 0, 0),
    ],
    "assignment_check: group_id partition_no problem owners": [
        ("g", 0, "shared", 2),
        ("g", 1, "unowned", 0),
        ("g", 9, "no_such_partition", 1),
        *(
            (group, partition_no, "unowned", 0)
            for group in ("never", "tail")
            for partition_no in range(3)
        ),
    ],
    "backlog_age: group_id partition_no unread_records unread_bytes age_us": [
        ("g", 0, 2, 1, 2 * DAY * 10**6),
        ("g", 2, 0, 0, None),
        ("unlisted", 0, 0, 0, None),
    ],
    "commit_rewinds: commit_id from_offset to_offset replayed_records": [
        (3, 15, 11, 2)
    ],
    "lag_history: group_id as_of partitions total_lag": [
        *(("g", timestamp_at(hour * HOUR), 1, -2) for hour in range(-47, 0)),
        ("g", timestamp_at(0), 1, 1),
        ("g", timestamp_at(HOUR), 1, 4),
        ("unlisted", timestamp_at(HOUR), 1, -4),
    ],
    "lag_outlook: group_id total_lag arrived consumed outlook": [
        ("g", 6, 4, -1, "stalled"),
        ("never", 7, 4, 0, "stalled"),
        ("tail", 4, 4, 0, "stalled"),
        ("unlisted", 0, 1, 1, "caught_up"),
    ],
    "unread_before_expiry: group_id partition_no current_offset retained_from unread_records": [
        ("g", 0, 11, 14, 1),
        ("g", 1, 10, 11, 1),
        ("never", 0, 10, 14, 2),
        ("never", 1, 10, 11, 1),
    ],
}

# In request 1, message "a" is duplicated, "b" is stored despite a send error, "c" is lost, and
# "d" never got a response.
DELIVERY_TABLES = {
    "produce_requests": [make_request(1, 6), make_request(2, 0), make_request(3, 2)],
    "send_outcomes": [
        *[make_outcome("a", finished_at=timestamp_at(micros=1999))] * 2,
        make_outcome(
            "b",
            False,
            seq_number=1,
            error_text="timeout",
            finished_at=timestamp_at(micros=500),
        ),
        make_outcome(
            "c",
            time=timestamp_at(micros=500),
            seq_number=2,
            finished_at=timestamp_at(micros=900),
        ),
        make_outcome("d", None, seq_number=3, finished_at=None),
        make_outcome("x", None, timestamp_at(HOUR), request_id=9, finished_at=None),
    ],
    "topic_log": [
        make_record(0, make_message("a"), timestamp_at(1), record_key=b"a"),
        make_record(
            1, make_message("b", seq_number=1), timestamp_at(2), record_key=b"b"
        ),
        make_record(2, b"[]"),
        make_record(3, make_message("a", "changed"), timestamp_at(3), record_key=b"a"),
        make_record(4, make_message("stray", produced_at=timestamp_at(2))),
    ],
    "service_logs": [
        *[line(1, make_receipt("a"), timestamp_at(1))] * 2,
        line(2, make_receipt("a"), timestamp_at(40), pod="q"),
        line(3, make_receipt("gone", offset=2), timestamp_at(30)),
        line(4, make_receipt("other", offset=4), timestamp_at(31)),
        line(5, make_receipt("beyond", offset=5), timestamp_at(32)),
        line(6, "message received: id=b seq=1 partition=0 offset=1", timestamp_at(33)),
        *(
            line(7 + n, "failed to read message", timestamp_at(time))
            for n, time in enumerate([5, 15, 50])
        ),
    ],
}
DELIVERY_EXPECTED = {
    "publish_summary: request_id total_sent total_errors unanswered duration_ms": [
        (1, 2, 1, 1, 1),
        (9, 0, 0, 1, None),
    ],
    "request_reconciliation: request_id expected unaccounted status": [
        (1, 6, 2, "cut_short"),
        (2, 0, 0, "refused"),
        (3, 2, 2, "not_started"),
        (9, None, None, "unknown_request"),
    ],
    "missing_sequence_ranges: request_id from_seq to_seq": [
        (1, 1, 1),
        (1, 3, 5),
        (3, 0, 1),
    ],
    "resend_unacknowledged: request_id resent min_seq max_seq": [
        (1, 3, 3, 5),
        (3, 2, 0, 1),
    ],
    "write_error_rates: hour_start attempts errors unanswered error_rate top_error": [
        (timestamp_at(0), 4, 1, 1, 1 / 3, "timeout"),
        (timestamp_at(HOUR), 1, 0, 1, None, None),
    ],
    "writes_in_flight: writes peak_open peak_at busy_us": [
        (3, 2, timestamp_at(0), 1999)
    ],
    "delivery_audit: message_id copies verdict": [
        ("a", 2, "duplicated"),
        ("b", 1, "stored_despite_error"),
        ("c", 0, "lost"),
        ("d", 0, "unanswered_missing"),
        ("stray", 1, "unexpected"),
        ("x", 0, "unanswered_missing"),
    ],
    "message_receipts: record_offset id latency_us": [
        (0, "a", 1_000_000),
        (1, "b", 2_000_000),
        (3, "a", 3_000_000),
        (4, "stray", -2_000_000),
    ],
    "duplicate_messages: id copies versions first_fetched last_fetched": [
        ("a", 2, 2, timestamp_at(1), timestamp_at(3)),
    ],
    "reject_reasons: fetch_day reason rejects share": [(TODAY, "not_object", 1, 0.2)],
    "latency_percentiles: messages min_us p50_us p95_us mean_us": [
        (4, -2e6, 1e6, 3e6, 1e6)
    ],
    "peak_throughput: span_seconds peak_records peak_start": [
        (1, 2, timestamp_at(0)),
        (60, 5, timestamp_at(0)),
        (3600, 5, timestamp_at(0)),
    ],
    "redelivered_records: record_offset deliveries pods first_at last_at": [
        (0, 2, 2, timestamp_at(1), timestamp_at(40)),
    ],
    "lost_receipts: record_offset id": [(1, "b"), (3, "a")],
    "unbacked_receipts: line_id problem": [
        (3, "reject"),
        (4, "other_message"),
        (5, "no_record"),
    ],
    "read_outages: started_at ended_at failures recovered_at": [
        (timestamp_at(5), timestamp_at(15), 2, timestamp_at(30)),
        (timestamp_at(50), timestamp_at(50), 1, None),
    ],
}

# Enough topics, records and log lines to exceed the limits of the peek and tail reports.
HIGH_CARDINALITY_TABLES = {
    "topic_log": [
        make_record(7 ** (t % 20) + n, topic=f"t{t}")
        for t in range(100)
        for n in range(30)
    ],
    "service_logs": [line(n, "tick", timestamp_at(n // 2)) for n in range(61)] * 2,
}
HIGH_CARDINALITY_EXPECTED = {
    "peek_topics: topic record_offset": [
        (f"t{t}", 7 ** (t % 20) + n) for t in range(100) for n in range(10)
    ],
    "tail_pod_logs: line_id": [(n,) for n in range(11, 61)],
}

# Pod "p" crashes once and shares a partition with "q", which shares another with "r". The clock on
# pod "s" runs behind. Only message ID "168" is selected by trace sampling.
PRODUCER_COLUMNS = {"app": "producer", "pod": "w"}
POD_TABLES = {
    "service_logs": [
        line(1, "starting consumer"),
        *[line(2, make_receipt("a", latency="-1µs"), timestamp_at(1))] * 2,
        line(3, "failed to read message", timestamp_at(2)),
        line(4, "starting consumer", timestamp_at(3)),
        line(5, make_receipt("b", offset=1), timestamp_at(4), pod="q"),
        line(6, make_receipt("b", offset=1), timestamp_at(4)),
        line(7, "shutting down consumer", timestamp_at(5)),
        line(8, None, timestamp_at(6)),
        line(9, "starting consumer", timestamp_at(7), pod="q"),
        line(
            10,
            make_receipt("168", partition=1, latency="1h0m0s"),
            timestamp_at(8),
            pod="q",
        ),
        line(
            11,
            make_receipt("x", partition=1, offset=1, latency=NULL_DURATION_TEXT),
            timestamp_at(9),
            pod="r",
        ),
        line(
            12,
            make_receipt("a", latency="999µs"),
            timestamp_at(-1),
            pod="s",
            group_id="h",
        ),
        line(13, "failed to unmarshal message at offset 7", pod="r"),
        line(14, "failed to unmarshal message at offset 8: empty", pod="r"),
        line(15, f"failed to unmarshal message at offset {2**63}", pod="r"),
        *[
            line(
                16,
                "produce complete: sent=10 errors=0 duration=5ms",
                **PRODUCER_COLUMNS,
            )
        ]
        * 2,
        line(
            17, "produce complete: sent=20 errors=2 duration=10ms", **PRODUCER_COLUMNS
        ),
        line(18, "produce complete: sent=20 errors=2", **PRODUCER_COLUMNS),
        line(
            19,
            "produce complete: sent=1 errors=0 duration=0ms",
            timestamp_at(DAY),
            **PRODUCER_COLUMNS,
        ),
    ],
    "send_outcomes": [
        *[make_outcome("a", finished_at=timestamp_at(micros=1000))] * 2,
        make_outcome("b", seq_number=1, finished_at=timestamp_at(micros=3000)),
        make_outcome("168", request_id=2, finished_at=timestamp_at(micros=2000)),
        make_outcome("d", False, request_id=3),
    ],
    "topic_log": [
        make_record(0, make_message("168"), timestamp_at(2), partition_no=1),
        make_record(7, b"[]"),
        make_record(8, None),
        make_record(8, b"", partition_no=1),
    ],
}
POD_EXPECTED = {
    "pod_runs: start_line_id pod last_at receipts read_errors ending": [
        (1, "p", timestamp_at(2), 1, 1, "crash"),
        (4, "p", timestamp_at(6), 1, 0, "clean"),
        (9, "q", timestamp_at(8), 1, 0, "open"),
    ],
    "partition_ownership: group_id partition_no stint_no pod receipts": [
        *(("g", 0, period_no, pod, 1) for period_no, pod in enumerate("pqp", 1)),
        *(("g", 1, period_no, pod, 1) for period_no, pod in enumerate("qr", 1)),
        ("h", 0, 1, "s", 1),
    ],
    "pod_handover_groups: pod set_id set_pods set_partitions set_receipts": [
        *((pod, "p", 3, 2, 5) for pod in "pqr"),
        ("s", "s", 1, 1, 1),
    ],
    "pod_clock_skew: pod receipts impossible min_gap_us median_gap_us clock_behind": [
        ("p", 2, 0, 1e6, 1e6, False),
        ("q", 2, 0, 4e6, 4e6, False),
        ("s", 1, 1, -1e6, -1e6, True),
    ],
    "latency_histogram: group_id bucket receipts cumulative_share": [
        *zip("g" * 8, range(8), [1, 0, 2, 0, 0, 0, 0, 1], [0.25, 0.25, *[0.75] * 5, 1]),
        *zip("h" * 8, range(8), [0, 1, 0, 0, 0, 0, 0, 0], [0, *[1] * 7]),
    ],
    "slowest_receipts: group_id place line_id latency_us": [
        ("g", 1, 10, HOUR * 10**6),
        ("g", 2, 5, 1000),
        ("g", 3, 6, 1000),
        ("g", 4, 2, -1),
        ("h", 1, 12, 999),
    ],
    "latency_stages: group_id messages write_p50_us write_p99_us read_p50_us read_p99_us": [
        ("g", 3, 2000, 3000, 3_997_000, 7_998_000),
        ("h", 1, 1000, 1000, -1_001_000, -1_001_000),
    ],
    "request_drain_time: request_id group_id acknowledged received drain_us": [
        (1, "g", 2, 2, 4e6),
        (1, "h", 2, 1, None),
        (2, "g", 1, 1, 8e6),
        (2, "h", 1, 0, None),
    ],
    "fit_produce_duration: requests base_ms per_message_ms r_squared": [
        (2, *[pytest.approx(1)] * 3),
    ],
    "sample_message_traces: id stage event_at partition_no line_id": [
        ("168", "sent", timestamp_at(0), None, None),
        ("168", "stored", timestamp_at(2), 1, None),
        ("168", "received", timestamp_at(8), 1, 10),
    ],
    "reject_records: partition_no record_offset value_bytes value_hex": [
        (0, 7, 2, "5B5D"),
        (0, 8, None, None),
        (1, 8, 0, ""),
    ],
    "locate_decode_failures: line_id record_offset candidates partition_no": [
        (13, 7, 1, 0),
        (14, 8, 2, None),
        (15, None, 0, None),
    ],
    "produce_results_from_logs: log_day runs runs_with_errors max_ms messages_per_second": [
        (TODAY, 2, 1, 10, 2000),
        (TOMORROW, 1, 0, 0, None),
    ],
}

# One message per hour: the third arrives late and out of order, and the fourth has a future
# timestamp.
UUID = "00000000-0000-4000-8000-000000000000"
CONTENT_TABLES = {
    "topic_log": [
        make_record(
            0, make_message(UUID, "é"), timestamp_at(1), record_key=UUID.encode()
        ),
        make_record(
            1,
            make_message("odd", produced_at=timestamp_at(HOUR)),
            timestamp_at(HOUR + 1),
        ),
        make_record(
            2,
            make_message("odd", produced_at=timestamp_at(HOUR - 61)),
            timestamp_at(2 * HOUR),
            record_key=b"odd",
        ),
        make_record(
            3,
            make_message("", produced_at=timestamp_at(3 * HOUR + 1)),
            timestamp_at(3 * HOUR),
            record_key=b"",
        ),
        make_record(4, b"{}", partition_no=1),
    ],
}
CONTENT_EXPECTED = {
    "message_quality: source empty_ids odd_ids key_mismatches missing_times future_times": [
        ("producer", 1, 2, 1, 0, 1),
        ("", 1, 0, 1, 1, 0),
    ],
    "message_disorder: partition_no messages out_of_order over_minute max_delay_us": [
        (0, 4, 1, 1, 61e6),
    ],
    "latency_anomalies: hour_start messages median_us usual_us spread_us": [
        (timestamp_at(2 * HOUR), 1, 3661e6, 1e6, 0),
    ],
}

SCENARIOS = [
    (CLUSTER_TABLES, CLUSTER_EXPECTED),
    (DELIVERY_TABLES, DELIVERY_EXPECTED),
    (HIGH_CARDINALITY_TABLES, HIGH_CARDINALITY_EXPECTED),
    (POD_TABLES, POD_EXPECTED),
    (CONTENT_TABLES, CONTENT_EXPECTED),
]
EXPECTED_RESULTS = {
    query_spec: rows
    for _, expected in SCENARIOS
    for query_spec, rows in expected.items()
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(query_spec: str, data_dir: str) -> list[tuple]:
        query_name, columns = query_spec.split(":")
        return collect_sorted(QUERIES[query_name](spark, data_dir), *columns.split())

    futures = {}
    with ThreadPoolExecutor(4) as pool:
        for tables, expected in SCENARIOS:
            all_tables = dict.fromkeys(TABLES, []) | tables
            data_dir = write_tables(tmp_path_factory.mktemp("tables"), all_tables)
            futures |= {
                query_spec: pool.submit(run_query, query_spec, data_dir)
                for query_spec in expected
            }
    return futures


@pytest.mark.parametrize(
    "question", EXPECTED_RESULTS, ids=lambda query_spec: query_spec.split(":")[0]
)
def test_report_returns_expected_rows(results, question):
    assert results[question].result() == sort_rows(EXPECTED_RESULTS[question])
