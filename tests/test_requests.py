"""Test produce request validation, message generation and round-robin partition routing."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import formats
from tests.support.builders import BASE_TIME, create_df, make_request
from tests.support.compare import collect_sorted
from tests.support.fuzz import Fuzzer
from topicmill.operators.requests import (
    generate_messages,
    validate_requests,
    to_sequence_ranges,
)
from topicmill.operators.routing import route_records

INVALID = "invalid request body"
OUT_OF_RANGE = "count must be between 1 and 1000000"


def validate_bodies(spark, bodies: list) -> dict:
    requests = [
        make_request(request_id, body=body) for request_id, body in enumerate(bodies)
    ]
    validated_df = validate_requests(create_df(spark, "produce_requests", requests))
    results = collect_sorted(
        validated_df, "request_id", "requested_count", "accepted", "error"
    )
    return {bodies[request_id]: tuple(rest) for request_id, *rest in results}


def generate_request_messages(spark, requests, **options):
    validated_df = validate_requests(create_df(spark, "produce_requests", requests))
    return generate_messages(to_sequence_ranges(validated_df), **options)


def test_validation_enforces_count_bounds_and_reports_errors(spark):
    expected = {
        '{"count": 1}': (1, True, None),
        '{"count": 1000000}': (1_000_000, True, None),
        '{"count": 9, "COUNT": 2, "count": null}, more': (2, True, None),
        '{"count": 0}': (0, False, OUT_OF_RANGE),
        '{"count": -1}': (-1, False, OUT_OF_RANGE),
        '{"count": 1000001}': (1_000_001, False, OUT_OF_RANGE),
        '{"options": {"count": 5}}': (0, False, OUT_OF_RANGE),
        "null": (0, False, OUT_OF_RANGE),
    }
    invalid_bodies = [
        None,
        "",
        "5",
        "[5]",
        '{"count":',
        '{"count": "5"}',
        '{"count": 1.5, "count": 5}',
    ]
    expected |= dict.fromkeys(invalid_bodies, (None, False, INVALID))
    assert validate_bodies(spark, list(expected)) == expected


def test_body_parsing_matches_reference_parser(spark):
    fuzzer = Fuzzer(2)
    bodies = [fuzzer.document().decode(errors="replace") for _ in range(30_000)]
    counts = [
        (body, result[0]) for body, result in validate_bodies(spark, bodies).items()
    ]
    assert [(body, n) for body, n in counts if n != formats.requested_count(body)] == []


def test_sequence_numbers_start_at_zero_per_request(spark):
    messages_df = generate_request_messages(
        spark, [make_request(1, 2), make_request(2, 0), make_request(3, 2)]
    )
    assert collect_sorted(
        messages_df, "request_id", "seq_number", "payload", "source", "produced_at"
    ) == [
        (request_id, seq_number, f"message payload {seq_number}", "producer", BASE_TIME)
        for request_id in (1, 3)
        for seq_number in (0, 1)
    ]


def test_message_ids_are_unique_uuids_and_deterministic_per_seed(spark):
    def generate_ids(seed: str) -> set[str]:
        messages_df = generate_request_messages(
            spark, [make_request(1, 4001), make_request(11, 12)], seed=seed
        )
        return {message_id for (message_id,) in collect_sorted(messages_df, "id")}

    ids = generate_ids("a")
    assert len(ids) == 4013
    assert all(
        str(uuid.UUID(message_id, version=4)) == message_id for message_id in ids
    )
    assert generate_ids("a") == ids
    assert not generate_ids("b") & ids


def test_max_size_request_is_distributed_evenly_across_cores(spark):
    by_partition = generate_request_messages(
        spark, [make_request(1, 1_000_000)]
    ).groupBy(spark_partition_id())
    _, sizes, sums = zip(*by_partition.agg(count("*"), F.sum("seq_number")).collect())
    assert sum(sums) == sum(range(1_000_000))
    assert max(sizes) < 1.3 * 1_000_000 / min(
        spark.sparkContext.defaultParallelism, 100
    )


def test_round_robin_routing_resumes_from_end_offsets(spark):
    numbered_df = create_df(
        spark, "topic string, number bigint, k int", [("t", k, k) for k in range(4)]
    )
    end_offsets_df = create_df(
        spark, "topic string, partition_no int, end_offset bigint", [("t", 0, 1)]
    )

    def get_positions(*args, **kwargs):
        routed_df = route_records(numbered_df, 3, *args, **kwargs)
        return [
            row[1:]
            for row in collect_sorted(routed_df, "k", "partition_no", "record_offset")
        ]

    assert get_positions() == [(0, 0), (1, 0), (2, 0), (0, 1)]
    assert get_positions(end_offsets_df) == [(1, 0), (2, 0), (0, 1), (1, 1)]
    assert get_positions(end_offsets_df, from_first_partition=True) == [
        (0, 1),
        (1, 0),
        (2, 0),
        (0, 2),
    ]
    with pytest.raises(ValueError, match="at least one partition"):
        route_records(numbered_df, 0)


def test_body_parsing_has_no_nesting_depth_limit(spark):
    nested = "[" * 5_000 + "]" * 5_000
    bodies = [
        f'{{"count":5,"x":{nested}}} and more',
        f'{{"count":5,"x":{nested[:-1]}}}',
    ]
    requests_df = create_df(
        spark, "request_id bigint, body string", list(enumerate(bodies))
    )
    assert collect_sorted(
        validate_requests(requests_df), "request_id", "requested_count"
    ) == [(0, 5), (1, None)]
