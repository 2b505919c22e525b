"""Tests for consumer group starting offsets and exactly-once processing."""

import pytest

from tests.support.builders import (
    timestamp_at,
    make_commit,
    create_df,
    make_message,
    make_record,
)
from tests.support.compare import collect_sorted
from topicmill.jobs.catch_up import GroupCatchUp


@pytest.mark.parametrize("folder", ["outcomes", "positions"])
def test_catch_up_processes_each_record_exactly_once_per_group(
    spark, tmp_path, crash_before, folder
):
    group_rows = [
        ("g", "t", -2, timestamp_at(0)),
        ("new", "t", None, timestamp_at(0)),
        ("late", "t", -1, timestamp_at(2)),
    ]
    groups_df = create_df(spark, "consumer_groups", group_rows)
    commits_df = create_df(
        spark, "offset_commits", [make_commit(1, 2), make_commit(2, 1)]
    )
    job = GroupCatchUp(spark, str(tmp_path))

    def run_catch_up(record_count: int):
        log_df = create_df(
            spark,
            "topic_log",
            [make_record(n, time=timestamp_at(n)) for n in range(record_count)],
        )
        report_df = job.run(log_df, groups_df, commits_df)
        return collect_sorted(
            report_df, "group_id", "start_reason", "receipts", "next_offset"
        )

    with crash_before(folder):
        run_catch_up(3)
    assert run_catch_up(3) == [
        ("g", "committed", 2, 3),
        ("late", "latest", 1, 3),
        ("new", "earliest", 3, 3),
    ]
    assert run_catch_up(3) == [
        (group_id, "committed", 0, 3) for group_id in ["g", "late", "new"]
    ]
    assert run_catch_up(4) == [
        (group_id, "committed", 1, 4) for group_id in ["g", "late", "new"]
    ]
    assert job.outcomes.read().count() == 9


def test_group_omitted_from_catch_up_keeps_its_offset(spark, tmp_path):
    log_df = create_df(spark, "topic_log", [make_record(0)])
    commits_df = create_df(spark, "offset_commits", [])
    job = GroupCatchUp(spark, str(tmp_path))
    for group_id in ["g", "other", "g"]:
        job.run(
            log_df,
            create_df(spark, "consumer_groups", [(group_id, "t", -2, timestamp_at(0))]),
            commits_df,
        )
    assert collect_sorted(job.outcomes.read(), "group_id") == [("g",), ("other",)]
