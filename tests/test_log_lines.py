"""Tests for formatting and parsing durations and receipt log lines."""

from random import Random

from pyspark.sql.functions import col

from tests.support import formats
from tests.support.builders import (
    timestamp_at,
    create_df,
    line,
    make_message,
    make_receipt,
    make_record,
)
from tests.support.compare import collect_sorted
from tests.support.fuzz import Fuzzer
from topicmill.functions.durations import parse_duration_micros, format_duration
from topicmill.operators.decode import decode_records
from topicmill.operators.log_lines import consumer_line, is_receipt, parse_receipt_lines

RECEIPT_COLUMNS = ["id", "seq_number", "partition_no", "record_offset", "latency_us"]


def test_format_duration(spark):
    expected = {
        None: "2562047h47m16.854775807s",
        0: "0s",
        750: "750µs",
        1000: "1ms",
        -2500: "-2.5ms",
        100_000: "100ms",
        999_999: "999.999ms",
        10_000_000: "10s",
        60_000_001: "1m0.000001s",
        61_500_000: "1m1.5s",
        3_600_000_000: "1h0m0s",
        -90_000_000_000: "-25h0m0s",
        9_223_372_036_854_775: "2562047h47m16.854775s",
        9_223_372_036_854_776: "2562047h47m16.854775807s",
        -9_223_372_036_854_775: "-2562047h47m16.854775s",
        -9_223_372_036_854_776: "-2562047h47m16.854775808s",
    }
    durations_df = create_df(spark, "micros bigint", [(micros,) for micros in expected])
    assert (
        dict(
            collect_sorted(
                durations_df.withColumn("text", format_duration(col("micros")))
            )
        )
        == expected
    )


def test_duration_round_trips_through_format_and_parse(spark):
    rng = Random(0)
    rows = [
        (rng.randint(-(10**power), 10**power),)
        for power in range(16)
        for _ in range(200)
    ]
    durations_df = create_df(spark, "micros bigint", rows)
    formatted_df = durations_df.withColumn("text", format_duration(col("micros")))
    assert collect_sorted(
        formatted_df.select(parse_duration_micros(col("text")).alias("micros"))
    ) == sorted(rows)


def test_parse_duration_uses_full_fractional_precision(spark):
    expected = {
        "0.00000000027777777777777778h": 1,
        "0.00000000027777777777777777h": 0,
        "0.9999999999999999999s0.0000000000000000001s": 1_000_000,
        f"-0.{'9' * 500}s0.{'0' * 499}1s": -1_000_000,
        f"0.{'9' * 500}s0.{'0' * 500}1s": 999_999,
    }
    durations_df = create_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(
            collect_sorted(
                durations_df.withColumn("micros", parse_duration_micros(col("text")))
            )
        )
        == expected
    )


def test_parse_receipt_lines_matches_reference_parser(spark):
    fuzzer = Fuzzer(3)
    texts = [fuzzer.line() for _ in range(30_000)]
    logs_df = create_df(
        spark,
        "service_logs",
        [line(line_id, text) for line_id, text in enumerate(texts)],
    )
    parsed_df = parse_receipt_lines(logs_df).withColumn("matches", is_receipt())
    results = collect_sorted(
        parsed_df, "log_line", "parsed", "matches", *RECEIPT_COLUMNS
    )
    assert len(results) == len(texts)
    for text, is_parsed, is_match, *values in results:
        expected = formats.parse_receipt(text)
        assert is_parsed == is_match == (expected is not None), text
        assert tuple(values) == (expected or (None,) * 5), text


def test_parse_receipt_lines_keeps_only_consumer_receipt_lines(spark):
    lines = [
        line(1, make_receipt(latency="-2.5009ms")),
        line(2, make_receipt()[:30]),
        line(3, make_receipt(), app="producer"),
        line(4, make_receipt().upper()),
        line(5, None),
    ]
    parsed_df = parse_receipt_lines(create_df(spark, "service_logs", lines))
    assert collect_sorted(parsed_df, "line_id", "parsed", "latency_us") == [
        (1, True, -2500),
        (2, False, None),
    ]


def test_consumer_line_formats_receipts_and_decode_errors(spark):
    records = [
        make_record(
            4,
            make_message("a", produced_at=timestamp_at(-61.5), seq_number=9),
            partition_no=2,
        ),
        make_record(5, b"{}"),
        make_record(6, b"{"),
    ]
    decoded_df = decode_records(create_df(spark, "topic_log", records))
    lines_df = decoded_df.select("record_offset", consumer_line())
    assert collect_sorted(lines_df) == [
        (4, "message received: id=a seq=9 partition=2 offset=4 latency=1m1.5s"),
        (
            5,
            "message received: id= seq=0 partition=0 offset=5 latency=2562047h47m16.854775807s",
        ),
        (6, "failed to unmarshal message at offset 6"),
    ]
