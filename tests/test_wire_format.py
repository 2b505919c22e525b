"""Test record encoding and decoding. All corrupt values in this module are synthetic."""

import json
import time
from collections import Counter
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_micros

from tests.support import formats
from tests.support.builders import (
    BASE_TIME,
    timestamp_at,
    create_df,
    make_message,
    make_record,
)
from tests.support.compare import collect_sorted
from tests.support.fuzz import Fuzzer
from topicmill.functions.text import decode_utf8
from topicmill.operators.decode import decode_records
from topicmill.operators.encode import encode_records
from topicmill.reports.content import schema_drift, search_messages

MESSAGE_SCHEMA = (
    "id string, payload string, produced_at timestamp, source string, seq_number bigint"
)
MESSAGE_FIELDS = ["id", "payload", "produced_at", "source", "seq_number"]


def create_log_df(spark, values):
    return create_df(
        spark,
        "topic_log",
        [make_record(offset, value) for offset, value in enumerate(values)],
    )


def decode_and_collect(spark, values) -> dict:
    decoded_df = decode_records(create_log_df(spark, values))
    micros_df = decoded_df.withColumn("produced_at", unix_micros("produced_at"))
    return {
        row[0]: row[1:]
        for row in collect_sorted(micros_df, "record_value", "error", *MESSAGE_FIELDS)
    }


def test_decoding_classifies_invalid_values_by_error(spark):
    values_by_error = {
        "empty": [None, b""],
        "syntax": [
            b" ",
            b'{"id":"a"',
            b'{"id":"a"} x',
            b"{'id':'a'}",
            b'{"id":"a"}] x',
            b"{}{}",
        ],
        "not_object": [b'[{"id":"a"}]', b"42", b'"id"', b"true"],
        "wrong_type": [
            b'{"id":7}',
            b'{"id":7,"id":"a"}',
            b'{"payload":{"k":1}}',
            b'{"seq_number":"7"}',
            b'{"seq_number":1.0}',
            b'{"seq_number":1e2}',
            b'{"seq_number":9223372036854775808}',
            b'{"timestamp":1704067200}',
            b'{"timestamp":"never","source":false}',
        ],
        "bad_timestamp": [
            b'{"timestamp":""}',
            b'{"timestamp":"2024-01-01T00:00:00"}',
            b'{"timestamp":"2024-02-30T00:00:00Z"}',
        ],
    }
    expected = {
        value: (error, *[None] * 5)
        for error, values in values_by_error.items()
        for value in values
    }
    assert decode_and_collect(spark, expected) == expected


def test_decodes_edge_case_messages(spark):
    new_year_us = 1_704_067_200_000_000
    expected_fields = {
        b"null": ("", "", None, "", 0),
        b' {"id":null,"timestamp":null,"seq_number":null}\n': ("", "", None, "", 0),
        b'{"ID":"a","Seq_Number":2,"extra":{"id":[1]}}': ("a", "", None, "", 2),
        b'{"id":"a","id":"b","id":null}': ("b", "", None, "", 0),
        b'{"id":"a\xe2\x82","payload":"\\ud800"}': (
            "a\ufffd\ufffd",
            "\ufffd",
            None,
            "",
            0,
        ),
        b'{"seq_number":-9223372036854775808}': ("", "", None, "", -(2**63)),
        b'{"timestamp":"0001-01-01T00:00:00Z"}': ("", "", None, "", 0),
        b'{"timestamp":"2024-01-01T00:00:00.123456789Z"}': (
            "",
            "",
            new_year_us + 123_456,
            "",
            0,
        ),
        b'{"timestamp":"2023-12-31T21:00:00.5-03:00"}': (
            "",
            "",
            new_year_us + 500_000,
            "",
            0,
        ),
    }
    assert decode_and_collect(spark, expected_fields) == {
        value: (None, *fields) for value, fields in expected_fields.items()
    }


def test_decoding_matches_reference_parser(spark):
    fuzzer = Fuzzer(0)
    expected = {
        value: formats.decode(value)
        for value in (fuzzer.document() for _ in range(40_000))
    }
    assert len({fields[0] for fields in expected.values()}) == 6
    actual = decode_and_collect(spark, expected)
    assert [
        (value, actual[value]) for value in expected if actual[value] != expected[value]
    ] == []


def test_decodes_large_and_deeply_nested_values(spark):
    values = [
        make_message(payload='é"\\' * 400_000),
        b'{"Payload":"' + b"\\u00e9\xff\\ud800" * 100_000 + b'"}',
        b"{" + b'"x":1,' * 100_000 + b'"id":"a"}',
        b'{"id":"a","x":' + b"[" * 900 + b"]" * 900 + b"}",
        b'{"id":"' + b'\\"' * 200_000,
    ]
    actual = decode_and_collect(spark, values)
    assert [actual[value] == formats.decode(value) for value in values] == [True] * len(
        values
    )


def test_million_digit_number_does_not_stall_decoding(spark):
    digits = b"7" * 10**6
    in_unknown_field, in_seq_number = (
        b'{"x":[],"%s":%s}' % (name, digits) for name in [b"y", b"seq_number"]
    )
    start_time = time.monotonic()
    actual = decode_and_collect(spark, [in_unknown_field, in_seq_number])
    assert time.monotonic() - start_time < 15
    assert (actual[in_unknown_field][0], actual[in_seq_number][0]) == (
        None,
        "wrong_type",
    )


def test_nesting_depth_and_field_name_length_are_unlimited(spark):
    field_name = "n" * 60_000
    prefix = b'[{"id":7,"y":' * 5_000
    suffix = b"}]" * 5_000
    with_long_name = b'{"id":"a","x":[],"%s":1}' % field_name.encode()
    deeply_nested = b'{"x":%s0%s,"id":"a"}' % (prefix, suffix)
    unbalanced = b'{"x":%s0%s,"id":"a"}' % (prefix, suffix[:-1])
    values = [with_long_name, deeply_nested, unbalanced, prefix + b"0" + suffix]
    actual = decode_and_collect(spark, values)
    assert [tuple(actual[value][:2]) for value in values] == [
        (None, "a"),
        (None, "a"),
        ("syntax", None),
        ("not_object", None),
    ]
    field_counts = collect_sorted(
        schema_drift(create_log_df(spark, values)), "field_name", "json_type", "records"
    )
    assert field_counts == [
        ("id", "string", 2),
        (field_name, "number", 1),
        ("x", "array", 2),
    ]


def test_schema_drift_matches_reference_parser(spark):
    fuzzer = Fuzzer(1)
    values = [fuzzer.document() for _ in range(10_000)]
    expected = Counter(
        entry for value in values for entry in formats.parse_field_types(value)
    )
    field_counts = collect_sorted(
        schema_drift(create_log_df(spark, values)), "field_name", "json_type", "records"
    )
    assert {
        (name, json_type): count for name, json_type, count in field_counts
    } == expected


def test_latency_is_signed_and_null_when_timestamp_is_missing(spark):
    log_df = create_log_df(
        spark,
        [
            make_message(produced_at=timestamp_at(-1.5)),
            make_message(produced_at=timestamp_at(micros=7)),
            b"{}",
        ],
    )
    latencies = collect_sorted(decode_records(log_df), "record_offset", "latency_us")
    assert latencies == [(0, 1_500_000), (1, -7), (2, None)]


def test_search_decodes_escapes_and_ignores_only_ascii_case(spark):
    values = [
        make_message(payload="A.É a.é a.É"),
        b'{"payload":"\\u0061.\\u00c9"}',
        make_message(id="a.É", payload="axÉ"),
        '{"payload":"a.É"'.encode(),
    ]
    matches_df = search_messages(create_log_df(spark, values), "a.É")
    assert collect_sorted(matches_df, "record_offset", "hits") == [(0, 2), (1, 1)]


def test_encoding_produces_expected_wire_format(spark):
    special_chars = '<a href="\\">&\b\f\n\r\t\x00\x1f\x7f\u2028\u2029é/'
    messages = [
        ("a", special_chars, timestamp_at(0.25), "s", -1),
        ("b", None, None, None, 0),
        ("c", "", BASE_TIME, "", 1),
    ]
    encoded_df = encode_records(create_df(spark, MESSAGE_SCHEMA, messages))
    assert [
        value.decode()
        for _, value in collect_sorted(encoded_df, "record_key", "record_value")
    ] == [
        r'{"id":"a","payload":"\u003ca href=\"\\\"\u003e\u0026\b\f\n\r\t\u0000\u001f'
        '\x7f\\u2028\\u2029é/","timestamp":"2025-03-06T00:00:00.25Z","source":"s","seq_number":-1}',
        '{"id":"b","payload":"","timestamp":"0001-01-01T00:00:00Z","source":"","seq_number":0}',
        '{"id":"c","payload":"","timestamp":"2025-03-06T00:00:00Z","source":"","seq_number":1}',
    ]


timestamp_strategy = st.datetimes(min_value=datetime(1, 1, 2), timezones=st.just(UTC))
message_strategy = st.tuples(
    st.text(),
    st.text(),
    st.none() | timestamp_strategy,
    st.text(),
    st.integers(-(2**63), 2**63 - 1),
)
few_examples_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@few_examples_settings
@given(st.lists(message_strategy, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, messages):
    original_df = create_df(spark, MESSAGE_SCHEMA, messages)
    encoded_df = encode_records(original_df).drop(*MESSAGE_FIELDS)
    assert collect_sorted(
        decode_records(encoded_df), *MESSAGE_FIELDS
    ) == collect_sorted(original_df)
    for key, value in collect_sorted(encoded_df, "record_key", "record_value"):
        assert json.loads(value)["id"].encode() == key


@few_examples_settings
@given(
    st.lists(st.binary() | st.text().map(lambda text: text.encode()[:-1]), min_size=50)
)
def test_each_invalid_utf8_byte_becomes_one_replacement_character(spark, values):
    text_col = decode_utf8(col("record_value")).alias("text")
    decoded_df = create_log_df(spark, values).select("record_offset", text_col)
    assert collect_sorted(decoded_df) == list(
        enumerate(v.decode(errors="replace_each_byte") for v in values)
    )
