"""Write the standard operational reports in one run."""

from functools import partial

from pyspark.sql import DataFrame

from topicmill.operators.offsets import group_positions
from topicmill.reports import groups as group_reports
from topicmill.reports import topics as topic_reports
from topicmill.session import run_concurrently
from topicmill.sources.scratch import checkpoint

# Input tables of `inspect_cluster`, in parameter order.
INPUT_TABLES = [
    "topic_log",
    "topics",
    "consumer_groups",
    "offset_commits",
    "group_members",
]


def inspect_cluster(
    log: DataFrame,
    topics: DataFrame,
    groups: DataFrame,
    commits: DataFrame,
    members: DataFrame,
    report_folder: str,
) -> DataFrame:
    """Write one Parquet table per report into a new folder, and return the consumer group overview.

    A DataFrame lists its files once, at creation, so all reports describe the same snapshot even
    if the tables grow during the run. All except ``first_records`` share one pass over the log.
    """
    summaries = checkpoint(topic_reports.partition_summaries(log))
    positions = checkpoint(group_positions(commits))
    report_builders = {
        "topics": partial(topic_reports.describe_topics, summaries, topics),
        "end_offsets": partial(topic_reports.end_offsets, summaries, topics),
        "lag": partial(group_reports.consumer_lag, summaries, positions, groups),
        "members": partial(group_reports.member_report, summaries, members),
        "first_records": partial(topic_reports.peek, log),
        "groups": partial(
            group_reports.group_overview, summaries, positions, groups, members
        ),
    }

    def write_report(name: str) -> None:
        report_builders[name]().write.parquet(f"{report_folder}/{name}")

    run_concurrently(
        log.sparkSession, *(partial(write_report, name) for name in report_builders)
    )
    return log.sparkSession.read.parquet(f"{report_folder}/groups")
