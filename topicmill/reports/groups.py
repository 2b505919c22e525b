"""Reports on consumer group lag and partition assignments.

``extents`` has one row per partition and comes from ``partition_extents``. ``positions`` has one
row per group and partition and comes from ``group_positions``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from topicmill.functions.numbers import zero_if_null
from topicmill.functions.text import byte_length
from topicmill.functions.times import HOUR, micros_between, time_bucket_index
from topicmill.operators.joins import join_lookup
from topicmill.operators.offsets import (
    initial_positions,
    group_positions,
    last_committed_offset,
    partition_extents,
    retained_extents,
    with_committing_groups,
    with_record_count_between,
)
from topicmill.operators.ordered import (
    preceding_max,
    sampled_block,
    with_preceding_aggregates,
)
from topicmill.reports.topics import end_offsets
from topicmill.schemas import GROUP_PARTITION_KEY, PARTITION_KEY, POSITION_KEY
from topicmill.sources.scratch import checkpoint

_IS_ASSIGNED = "topic IS NOT NULL AND partition_no IS NOT NULL"


def consumer_lag(
    extents: DataFrame, positions: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute consumer lag per group and non-empty partition.

    Covers the topics a group is configured for or has committed offsets in. Lag is null if there
    is no commit, and negative if the committed offset exceeds the end offset.
    """
    subscriptions = groups.select("group_id", "topic").union(
        positions.select("group_id", "topic")
    )
    return (
        subscriptions.distinct()
        .join(extents, "topic")
        .join(positions, GROUP_PARTITION_KEY, "left")
        .select(
            *GROUP_PARTITION_KEY,
            "current_offset",
            "end_offset",
            (col("end_offset") - col("current_offset")).alias("lag"),
        )
    )


def member_report(extents: DataFrame, members: DataFrame) -> DataFrame:
    """Count the partitions and records assigned to each group member; idle members report 0."""
    return (
        members.distinct()
        .join(extents, PARTITION_KEY, "left")
        .groupBy("group_id", "member_id")
        .agg(
            count_if(expr(_IS_ASSIGNED)).alias("partitions"),
            zero_if_null(F.sum("records")).alias("records"),
        )
    )


def group_overview(
    extents: DataFrame, positions: DataFrame, groups: DataFrame, members: DataFrame
) -> DataFrame:
    """Summarize members, partitions, records and lag for every group found in any input."""
    subscriptions = groups.select("group_id", "topic").union(
        members.select("group_id", "topic")
    )
    lag_stats = (
        consumer_lag(extents, positions, subscriptions)
        .join(extents.select(*PARTITION_KEY, "records"), PARTITION_KEY)
        .groupBy("group_id")
        .agg(
            count("*").alias("partitions"),
            count_if(col("lag").isNull()).alias("uncommitted_partitions"),
            F.sum("records").alias("records"),
            F.sum("lag").alias("total_lag"),
            F.max("lag").alias("max_lag"),
        )
    )
    member_counts = (
        members.groupBy("group_id", "member_id")
        .agg(bool_or(expr(_IS_ASSIGNED)).alias("busy"))
        .groupBy("group_id")
        .agg(count("*").alias("members"), count_if(~col("busy")).alias("idle_members"))
    )
    count_cols = [
        "members",
        "idle_members",
        "partitions",
        "uncommitted_partitions",
        "records",
    ]
    return (
        subscriptions.select("group_id")
        .union(positions.select("group_id"))
        .distinct()
        .join(member_counts, "group_id", "left")
        .join(lag_stats, "group_id", "left")
        .select(
            "group_id",
            when(col("members") > 0, "active").otherwise("empty").alias("group_state"),
            *(zero_if_null(name).alias(name) for name in count_cols),
            "total_lag",
            "max_lag",
        )
    )


def assignment_problems(
    extents: DataFrame, topics: DataFrame, groups: DataFrame, members: DataFrame
) -> DataFrame:
    """Find each group's partitions that are unassigned, shared, or assigned but nonexistent."""
    # One row per existing partition and subscribed group; group_id is null if the topic has none.
    expected = end_offsets(extents, topics).join(
        groups.select("group_id", "topic"), "topic", "left"
    )
    owners = col("owners")
    records = col("records")
    problem = (
        when(records.isNull(), "no_such_partition")
        .when(owners == 0, "unowned")
        .when(owners > 1, "shared")
    )
    return (
        expected.unionByName(
            members.filter(_IS_ASSIGNED).distinct(), allowMissingColumns=True
        )
        .withColumn("records", F.max(records).over(Window.partitionBy(*PARTITION_KEY)))
        .groupBy(*GROUP_PARTITION_KEY, records)
        .agg(count("member_id").alias("owners"))
        .select(*GROUP_PARTITION_KEY, problem.alias("problem"), owners, records)
        .filter("group_id IS NOT NULL AND problem IS NOT NULL")
        .fillna(0, "records")
    )


def backlog_age(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the unread records, unread bytes and oldest record age per group and partition.

    Each partition is split into segments at the groups' committed offsets, so every record is
    aggregated only once regardless of how many groups have yet to read it. A group's backlog is
    the sum of the segments from its committed offset onward.
    """
    positions = checkpoint(group_positions(commits))
    boundaries = positions.groupBy(*PARTITION_KEY).agg(
        collect_set("current_offset").alias("cuts")
    )
    segment_start = array_max(
        F.filter("cuts", lambda offset: offset <= col("record_offset"))
    )
    records = log.select(
        *POSITION_KEY, "record_ts", byte_length("record_value").alias("bytes")
    )
    segments = (
        join_lookup(records, boundaries, PARTITION_KEY)
        .groupBy(*PARTITION_KEY, segment_start.alias("current_offset"))
        .agg(
            count("*").alias("records"),
            F.sum("bytes").alias("bytes"),
            F.min("record_ts").alias("record_ts"),
        )
    )
    backlog_window = Window.partitionBy(*PARTITION_KEY).orderBy(desc("current_offset"))
    latest_fetch_time = log.agg(F.max("fetched_at")).scalar()
    return (
        positions.unionByName(segments, allowMissingColumns=True)
        .select(
            *positions.columns,
            zero_if_null(F.sum("records").over(backlog_window)).alias("unread_records"),
            zero_if_null(F.sum("bytes").over(backlog_window)).alias("unread_bytes"),
            F.min("record_ts").over(backlog_window).alias("oldest_ts"),
        )
        .filter("group_id IS NOT NULL")
        .withColumn("age_us", micros_between("oldest_ts", latest_fetch_time))
    )


def commit_rewinds(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Find commits that rewound a group's offset and count the records subject to replay."""
    with_previous = with_preceding_aggregates(
        commits.drop("member_id").distinct(),
        GROUP_PARTITION_KEY,
        ["committed_at", "commit_id"],
        sampled_block(commits, unix_micros("committed_at"), "commit_id"),
        previous=preceding_max(struct("committed_at", "commit_id", "committed_offset")),
    )
    rewinds = with_previous.select(
        "commit_id",
        *GROUP_PARTITION_KEY,
        "committed_at",
        col("previous.committed_offset").alias("from_offset"),
        col("committed_offset").alias("to_offset"),
    ).filter("to_offset < from_offset")
    with_counts = with_record_count_between(rewinds, "to_offset", "from_offset", log)
    return with_counts.withColumnRenamed("records", "replayed_records")


def lag_history(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute hourly lag snapshots per group and topic, using only events before each snapshot.

    Both inputs are pre-aggregated to one row per partition and hour, so the forward-fill windows
    scale with the time range rather than the data volume.
    """

    def next_hour(time_col: str) -> Column:
        return (time_bucket_index(time_col, HOUR) + 1).alias("hour")

    fetch_hours = log.select(next_hour("fetched_at"))
    first_hour, last_hour = map(
        lit, fetch_hours.agg(F.min("hour"), F.max("hour")).first()
    )

    def forward_fill_hours(changes: DataFrame, keys: list[str]) -> DataFrame:
        next_change = lead("hour").over(Window.partitionBy(*keys).orderBy("hour"))
        return (
            changes.withColumns(
                {
                    "since": greatest("hour", first_hour),
                    "until": least(next_change - 1, last_hour),
                }
            )
            .filter("since <= until")
            .withColumn("hour", explode(sequence("since", "until")))
            .drop("since", "until")
        )

    running_max_offset = F.max("highest").over(
        Window.partitionBy(*PARTITION_KEY).orderBy("hour")
    )
    hourly_end_offsets = (
        log.groupBy(*PARTITION_KEY, next_hour("fetched_at"))
        .agg(F.max("record_offset").alias("highest"))
        .withColumn("end_offset", running_max_offset + 1)
    )
    positions = commits.groupBy(*GROUP_PARTITION_KEY, next_hour("committed_at")).agg(
        last_committed_offset().alias("position")
    )
    lag = col("end_offset") - col("position")
    return (
        forward_fill_hours(positions, GROUP_PARTITION_KEY)
        .join(
            forward_fill_hours(hourly_end_offsets, PARTITION_KEY),
            [*PARTITION_KEY, "hour"],
        )
        .groupBy(
            "group_id", "topic", timestamp_micros(col("hour") * HOUR).alias("as_of")
        )
        .agg(
            count("*").alias("partitions"),
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def lag_forecast(
    log: DataFrame, commits: DataFrame, groups: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Report whether each group's lag is shrinking and, if so, estimate the time to catch up.

    Compares lag at the log's latest fetch time with lag ``lookback_hours`` earlier, across all
    non-empty partitions. Until a group first commits in a partition, its configured start position
    is used.
    """
    cutoff = lit(
        log.agg(unix_micros(F.max("fetched_at")) - lookback_hours * HOUR).first()[0]
    )
    extents = partition_extents(
        log,
        F.max(when(unix_micros("fetched_at") < cutoff, col("record_offset"))).alias(
            "old"
        ),
    )
    positions = commits.groupBy(*GROUP_PARTITION_KEY).agg(
        last_committed_offset().alias("position"),
        last_committed_offset(among=unix_micros("committed_at") < cutoff).alias(
            "old_position"
        ),
    )
    old_end = coalesce(col("old") + 1, "start_offset")
    old_position = coalesce("old_position", "first_offset")
    lag = col("total_lag")
    lag_reduction = col("consumed") - col("arrived")
    outlook = (
        when(lag == 0, "caught_up")
        .when(col("consumed") <= 0, "stalled")
        .when(lag_reduction <= 0, "not_gaining")
        .otherwise("catching_up")
    )
    return (
        initial_positions(log, with_committing_groups(groups, commits))
        .join(positions, GROUP_PARTITION_KEY, "left")
        .withColumn("position", coalesce("position", "first_offset"))
        .join(extents, PARTITION_KEY)
        .groupBy("group_id", "topic")
        .agg(
            F.sum(greatest(col("end_offset") - col("position"), lit(0))).alias(
                "total_lag"
            ),
            F.sum(col("end_offset") - old_end).alias("arrived"),
            F.sum(least("position", "end_offset") - least(old_position, old_end)).alias(
                "consumed"
            ),
        )
        .withColumn("outlook", outlook)
        .withColumn(
            "hours_left",
            when(outlook == "catching_up", lag / lag_reduction * lookback_hours),
        )
    )


def unread_before_expiry(
    log: DataFrame, topics: DataFrame, commits: DataFrame, groups: DataFrame
) -> DataFrame:
    """Count the unread records each group would lose if retention were applied now.

    For partitions without a commit, the group's configured start position is used.
    """
    expiring_ranges = (
        initial_positions(log, with_committing_groups(groups, commits))
        .join(group_positions(commits), GROUP_PARTITION_KEY, "left")
        .withColumn("current_offset", coalesce("current_offset", "first_offset"))
        .join(retained_extents(log, topics), PARTITION_KEY)
        .filter("current_offset < retained_from")
        .select(*GROUP_PARTITION_KEY, "current_offset", "retained_from")
    )
    with_counts = with_record_count_between(
        expiring_ranges, "current_offset", "retained_from", log
    )
    return with_counts.withColumnRenamed("records", "unread_records").filter(
        "unread_records > 0"
    )
