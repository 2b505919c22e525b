"""Test sketches and models against exact results and against simple baselines on held-out data."""

import math
import os
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from random import Random
from statistics import mean, median, pstdev

import pytest

from tests.support.builders import (
    timestamp_at,
    create_df,
    line,
    make_message,
    make_outcome,
    make_receipt,
    make_record,
)
from tests.support.compare import query_tables, collect_sorted
from topicmill.models.latency_baseline import latency_baseline
from topicmill.models.log_templates import mine_log_templates
from topicmill.models.traffic_forecast import forecast_topic_traffic
from topicmill.models.write_failures import score_writes, train_failure_model
from topicmill.plans.catalog import QUERIES
from topicmill.plans.shared_sql import MESSAGES_CTE
from topicmill.sources.tables import read_table

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def large_dir() -> str:
    """Return the path of a dataset large enough to make estimates inexact and accuracy measurable."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(params=["large_dir", "odd_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_rank_error_tolerance(spark, tables):
    sql = f"""WITH {MESSAGES_CTE} SELECT topic, list(latency_us ORDER BY latency_us)
              FROM messages WHERE latency_us IS NOT NULL GROUP BY ROLLUP (topic)"""
    latencies_by_topic = dict(query_tables(tables, sql))
    estimates = collect_sorted(QUERIES["approx_latency_percentiles"](spark, tables))
    assert len(estimates) == 4 * len(latencies_by_topic)
    for topic, percentile, count, estimate in estimates:
        assert count == len(latencies_by_topic[topic])
        min_rank = max(math.floor(count * (percentile - 0.2) / 100), 1)
        max_rank = min(math.ceil(count * (percentile + 0.2) / 100), count)
        assert (
            latencies_by_topic[topic][min_rank - 1]
            <= estimate
            <= latencies_by_topic[topic][max_rank - 1]
        )


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    sql = f"""WITH {MESSAGES_CTE} SELECT topic, fetched_at::DATE AS day, count(*), count(DISTINCT id)
              FROM messages WHERE id <> '' GROUP BY ROLLUP (topic, day)"""
    assert collect_sorted(QUERIES["approx_distinct_messages"](spark, tables)) == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in query_tables(tables, sql)
    ]


def test_latency_baseline_matches_reference_sigma_clipping(spark):
    rng = Random(0)
    latencies_by_topic = {
        "equal": [5] * 3,
        "on the limit": [10**15] * 9 + [10**15 + 7],
        "past the limit": [0] * 10 + [7],
        "long tails": [
            int(scale * rng.paretovariate(1)) for scale in [-1e4, 1e4, 1e4] * 3000
        ],
        "narrow and far": [10**16 + int(rng.expovariate(1e-6)) for _ in range(3000)],
    }
    expected = []
    for topic, values in sorted(latencies_by_topic.items()):
        inliers, iterations = values, 0
        while True:
            mean_latency = Fraction(sum(inliers), len(inliers))
            max_squared_deviation = 9 * (
                Fraction(sum(value**2 for value in inliers), len(inliers))
                - mean_latency**2
            )
            next_inliers = [
                value
                for value in inliers
                if (value - mean_latency) ** 2 <= max_squared_deviation
            ]
            if next_inliers == inliers:
                break
            inliers, iterations = next_inliers, iterations + 1
        moments = map(pytest.approx, (float(mean_latency), pstdev(inliers)))
        expected.append(
            (
                topic,
                len(values),
                len(inliers),
                iterations,
                min(inliers),
                max(inliers),
                *moments,
            )
        )

    records = [
        make_record(
            offset, make_message(produced_at=timestamp_at(micros=-value)), topic=topic
        )
        for topic, values in latencies_by_topic.items()
        for offset, value in enumerate(values)
    ]
    assert (
        collect_sorted(latency_baseline(create_df(spark, "topic_log", records)))
        == expected
    )


def test_forecast_error_is_comparable_to_hourly_median_baseline(spark, large_dir):
    sql = "SELECT topic, day(record_ts), hour(record_ts), count(*) FROM topic_log GROUP BY ALL"
    hourly_counts = Counter({row[:3]: row[3] for row in query_tables(large_dir, sql)})
    errors, baseline_errors = [], []
    for topic, hour, forecast, actual in collect_sorted(
        QUERIES["forecast_topic_traffic"](spark, large_dir)
    ):
        assert actual == hourly_counts[topic, 9, hour.hour]
        errors.append(abs(forecast - actual))
        baseline = median(hourly_counts[topic, day, hour.hour] for day in range(3, 9))
        baseline_errors.append(abs(baseline - actual))
    assert mean(errors) <= 1.1 * mean(baseline_errors)


def test_forecast_captures_daily_peak_and_ignores_bursts_and_future_data(spark):
    event_times = [
        day * SECONDS_PER_DAY + 9 * 3600 for day in range(-6, 0) for _ in range(4)
    ]
    event_times += [-3 * SECONDS_PER_DAY] * 50 + [3600] * 30
    records = [
        make_record(offset, time=timestamp_at(time))
        for offset, time in enumerate(event_times)
    ]
    log_df = create_df(
        spark, "topic_log", [*records, make_record(0, topic="only in the future")]
    )
    assert collect_sorted(forecast_topic_traffic(log_df, date(2025, 3, 6))) == [
        (
            "t",
            timestamp_at(hour * 3600),
            4.0 if hour == 9 else 0.0,
            30 if hour == 1 else 0,
        )
        for hour in range(24)
    ]


def test_failure_model_log_loss_is_comparable_to_smoothed_rate_baseline(
    spark, large_dir
):
    sql = """SELECT DISTINCT message_id, topic, hour(started_at), NOT ok, started_at < '2025-03-08'
             FROM send_outcomes WHERE ok IS NOT NULL"""
    writes = query_tables(large_dir, sql)
    train_labels = defaultdict(list)
    for _, topic, hour, failed, is_train in writes:
        if is_train:
            train_labels[topic, hour].append(failed)
    prior_rate = (sum(map(sum, train_labels.values())) + 1) / (
        sum(map(len, train_labels.values())) + 2
    )

    predictions_df = QUERIES["predict_write_failures"](spark, large_dir)
    scores = dict(collect_sorted(predictions_df, "message_id", "failure_probability"))
    model_loss = baseline_loss = 0
    for message_id, topic, hour, failed, is_train in writes:
        if not is_train:
            baseline_rate = (sum(train_labels[topic, hour]) + 20 * prior_rate) / (
                len(train_labels[topic, hour]) + 20
            )
            baseline_loss -= math.log(baseline_rate if failed else 1 - baseline_rate)
            model_loss -= math.log(
                scores[message_id] if failed else 1 - scores[message_id]
            )
    assert model_loss <= 1.03 * baseline_loss


@pytest.mark.parametrize("history", [0, 400])
def test_each_write_is_scored_once_with_or_without_training_data(spark, history):
    train_rows = [
        make_outcome(f"m{n}", ok=n % 2 == 0, topic=["good", "bad"][n % 2])
        for n in range(history)
    ]
    model = train_failure_model(
        create_df(spark, "send_outcomes", [*train_rows, make_outcome("open", ok=None)])
    )
    test_rows = [
        make_outcome(topic, ok=None, topic=topic)
        for topic in ["good", "unseen", "bad", "bad"]
    ]
    scores = collect_sorted(
        score_writes(create_df(spark, "send_outcomes", test_rows), model)
    )
    bad_score, good_score, unseen_score = (score for *_, score in scores)
    assert 0 < good_score <= unseen_score <= bad_score < 1
    assert (good_score < bad_score) == bool(history)


def test_forecast_uses_history_that_ended_a_week_earlier(spark):
    event_times = [
        day * SECONDS_PER_DAY + 9 * 3600 for day in range(-37, -7) for _ in range(4)
    ]
    log_df = create_df(
        spark,
        "topic_log",
        [make_record(n, time=timestamp_at(time)) for n, time in enumerate(event_times)],
    )
    forecast_df = forecast_topic_traffic(log_df, date(2025, 3, 6))
    assert collect_sorted(forecast_df.filter("forecast_records > 0")) == [
        ("t", timestamp_at(9 * 3600), 4.0, 0)
    ]


def test_rare_value_or_field_gets_separate_template(spark):
    # Synthetic log lines.
    json_format = (
        '{"level":"WARN","service":"consumer","msg":"retrying","error":"%s","try":3}'
    )
    texts = [f"level=info msg=ok user={'u' * (n % 20)}" for n in range(2000)]
    texts += [json_format % "timeout"] * 2000 + [
        json_format % "disk gone",
        "level=fatal msg=disk_corrupt",
    ]
    logs_df = create_df(
        spark,
        "service_logs",
        [line(line_id, text) for line_id, text in enumerate(texts)],
    )
    assert collect_sorted(
        mine_log_templates(logs_df), "template", "lines", "is_rare"
    ) == [
        ("WARN [consumer] retrying error=disk gone try=<*>", 1, True),
        ("WARN [consumer] retrying error=timeout try=<*>", 2000, False),
        ("level=fatal msg=disk_corrupt", 1, True),
        ("level=info msg=ok user=<*>", 2000, False),
    ]


def test_truncated_line_matches_its_template_regardless_of_log_volume(spark):
    texts = ["cache warmed up"] * 20 + ["cache war"] + ["tick"] * 30_000
    logs_df = create_df(
        spark,
        "service_logs",
        [line(line_id, text) for line_id, text in enumerate(texts)],
    )
    templates = collect_sorted(
        mine_log_templates(logs_df), "template", "lines", "cut_lines"
    )
    assert templates == [("cache warmed up", 21, 1), ("tick", 30_000, 0)]


def test_templates_mask_variables_and_flag_rare_lines(spark):
    # Synthetic log lines.
    texts = [
        *(f"INFO [consumer] {make_receipt(id=f'm{n}', offset=n)}" for n in range(30)),
        *[f'{{"level":"INFO","service":"consumer","msg":"{make_receipt()}"}}'] * 30,
        *(f"lost host {name * 3} after 12ms" for name in "abcdefghij"),
        "INFO [consumer] message rec",
        '{"level":"IN',
        "disk is full",
        None,
    ]
    lines = [line(line_id, text) for line_id, text in enumerate(texts)]
    lines.append(
        line(-1, "panic\n\tframe 1\n\tframe 2", timestamp_at(2 * SECONDS_PER_DAY))
    )
    templates_df = mine_log_templates(
        create_df(spark, "service_logs", lines * 2), rare_share=0.1
    )
    assert collect_sorted(
        templates_df, "template", "lines", "cut_lines", "is_rare", "is_new"
    ) == [
        ("INFO [consumer] " + make_receipt(*["<*>"] * 5), 62, 2, False, False),
        ("disk is full", 1, 0, True, False),
        ("lost host <*> after <*>", 10, 0, False, False),
        ("panic\n\tframe <*>", 1, 0, True, True),
    ]


def test_small_template_set_covers_all_lines(spark, tables):
    logs_df = read_table(spark, tables, "service_logs")
    line_counts = [
        count for (count,) in collect_sorted(mine_log_templates(logs_df), "lines")
    ]
    assert sum(line_counts) == logs_df.filter("log_line IS NOT NULL").distinct().count()
    assert len(line_counts) < 100
