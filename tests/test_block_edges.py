"""Compare reports that bucket time into blocks with brute-force results near block boundaries."""

from bisect import bisect_left
from random import Random

from tests.support.builders import (
    timestamp_at,
    create_df,
    line,
    make_receipt,
    make_record,
)
from tests.support.compare import collect_sorted
from topicmill.operators.log_lines import READ_FAILED
from topicmill.operators.ordered import OFFSET_BLOCK_BITS
from topicmill.reports.pods import read_outages
from topicmill.reports.traffic import BLOCK_SECONDS, peak_throughput
from topicmill.schemas import TABLES


def generate_boundary_times(
    rng: Random, block_seconds: int, stddev: int, count: int
) -> list[float]:
    """Return sorted ``timestamp_at`` offsets, in 0.25 s steps, clustered at three block boundaries."""
    first_boundary = -timestamp_at(0).timestamp() % block_seconds
    return sorted(
        first_boundary
        + block_seconds * rng.choice([0, 1, 5])
        + round(4 * rng.gauss(0, stddev)) / 4
        for _ in range(count)
    )


def test_peak_throughput_across_block_boundaries(spark):
    rng, records, expected = Random(0), [], []
    for stddev in (1, 40, 2500):
        topic, times = f"t{stddev}", generate_boundary_times(
            rng, BLOCK_SECONDS, stddev, 300
        )
        records += [
            make_record(offset, b"", timestamp_at(time), topic=topic)
            for offset, time in enumerate(times)
        ]
        for window_seconds in (1, 60, 3600):
            counts = [
                bisect_left(times, time + window_seconds) - bisect_left(times, time)
                for time in times
            ]
            expected.append(
                (
                    topic,
                    window_seconds,
                    max(counts),
                    timestamp_at(times[counts.index(max(counts))]),
                )
            )
    assert collect_sorted(
        peak_throughput(create_df(spark, TABLES["topic_log"], records))
    ) == sorted(expected)


def test_outages_and_recoveries_across_block_boundaries(spark):
    rng, logs, expected = Random(0), [], []
    block_seconds = 10 << OFFSET_BLOCK_BITS
    for pod, receipt_count in {"busy": 200, "quiet": 2, "dead": 0}.items():
        failure_times = generate_boundary_times(rng, block_seconds, 60, 120)
        receipt_times = (
            generate_boundary_times(rng, block_seconds, 60, receipt_count)
            + failure_times[:receipt_count]
        )
        for text, times in (
            (READ_FAILED, failure_times),
            (make_receipt(0), receipt_times),
        ):
            for time in times:
                logs.append(line(len(logs), text, timestamp_at(time), pod=pod))
        outages = []
        for time in failure_times:
            if not outages or time - outages[-1][-1] > 10:
                outages.append([])
            outages[-1].append(time)
        for outage in outages:
            recovered_at = min(
                (timestamp_at(time) for time in receipt_times if time > outage[-1]),
                default=None,
            )
            expected.append(
                (
                    pod,
                    timestamp_at(outage[0]),
                    timestamp_at(outage[-1]),
                    len(outage),
                    recovered_at,
                )
            )
    assert collect_sorted(
        read_outages(create_df(spark, TABLES["service_logs"], logs))
    ) == sorted(expected)
