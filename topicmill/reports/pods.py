"""Pod health reports derived from service logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    try_divide,
    unix_micros,
    when,
)

from topicmill.functions.numbers import zero_if_null
from topicmill.functions.times import SECOND, micros_between, time_bucket_index, utc_day
from topicmill.operators import log_lines
from topicmill.operators.components import connected_components
from topicmill.operators.decode import rejected_records
from topicmill.operators.joins import (
    join_lookup,
    join_salted,
    sample_for_skew,
    prefilter_for_join,
)
from topicmill.operators.log_lines import (
    consumer_lines,
    is_receipt,
    labelled_receipts,
    once_per_line,
    receipts,
    line_contains,
)
from topicmill.operators.ordered import (
    preceding_max,
    preceding_min,
    preceding_sum,
    first_distinct_rows,
    offset_block,
    sampled_block,
    with_preceding_aggregates,
)
from topicmill.operators.percentiles import exact_percentiles
from topicmill.schemas import GROUP_PARTITION_KEY
from topicmill.sources.scratch import checkpoint, stage_as_parquet

_LINE_ORDER = ["logged_at", "line_id"]


def last_lines(logs: DataFrame, count: int = 50) -> DataFrame:
    """Return each pod's latest log lines by its own clock. ``place`` 1 is the most recent."""
    latest = first_distinct_rows(
        logs, ["pod"], [desc(name) for name in _LINE_ORDER], count
    )
    return latest.select("pod", "place", "line_id", "app", "logged_at", "log_line")


def partition_ownership(logs: DataFrame) -> DataFrame:
    """Return the intervals during which each pod owned a partition for a consumer group.

    Intervals are first computed within blocks of log lines. A block's first interval is then
    merged with the previous block's last interval if both belong to the same pod.
    """
    block = sampled_block(logs, unix_micros("logged_at"), "line_id")
    block_window = Window.partitionBy(*GROUP_PARTITION_KEY, "_block").orderBy(
        *_LINE_ORDER
    )
    partial_intervals = checkpoint(
        labelled_receipts(logs)
        .transform(
            once_per_line, *GROUP_PARTITION_KEY, "pod", "logged_at", "record_offset"
        )
        .withColumn("_block", lit(0) if block is None else block)
        .withColumn("takes_over", ~lag("pod").over(block_window).eqNullSafe(col("pod")))
        .withColumn("piece", count_if("takes_over").over(block_window))
        .groupBy(*GROUP_PARTITION_KEY, "_block", "piece", "pod")
        .agg(
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.min("record_offset").alias("min_offset"),
            F.max("record_offset").alias("max_offset"),
            F.count("*").alias("receipts"),
        )
    )

    partition_window = Window.partitionBy(*GROUP_PARTITION_KEY).orderBy("_block")
    is_continuation = (
        lag("last_pod").over(partition_window).eqNullSafe(col("first_pod"))
    )
    block_bases = (
        partial_intervals.groupBy(*GROUP_PARTITION_KEY, "_block")
        .agg(
            F.count("*").alias("pieces"),
            min_by("pod", "piece").alias("first_pod"),
            max_by("pod", "piece").alias("last_pod"),
        )
        .withColumn("begun", col("pieces") - is_continuation.cast("int"))
        .withColumn("base", F.sum("begun").over(partition_window) - col("pieces"))
    )
    return (
        partial_intervals.join(block_bases, [*GROUP_PARTITION_KEY, "_block"])
        .groupBy(
            *GROUP_PARTITION_KEY, (col("base") + col("piece")).alias("stint_no"), "pod"
        )
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min("min_offset").alias("min_offset"),
            F.max("max_offset").alias("max_offset"),
            F.sum("receipts").alias("receipts"),
        )
    )


def pod_runs(logs: DataFrame) -> DataFrame:
    """Split each consumer pod's log into runs at each start, labelled clean, crash or open."""
    lines = once_per_line(
        consumer_lines(logs),
        "pod",
        "logged_at",
        line_contains(log_lines.STARTING).alias("starts"),
        line_contains(log_lines.STOPPING).alias("stops"),
        line_contains(log_lines.READ_FAILED).alias("fails"),
        is_receipt().alias("receives"),
    )
    numbered_lines = with_preceding_aggregates(
        lines,
        ["pod"],
        _LINE_ORDER,
        sampled_block(logs, unix_micros("logged_at"), "line_id"),
        earlier_starts=preceding_sum(col("starts").cast("int")),
    )
    # A start line explodes into two rows: step 0 ends the previous run, step 1 starts the new one.
    step, is_start = col("step"), col("starts")
    starts_run = step == 1
    ends_previous_run = is_start & (step == 0)
    end_status = (
        when(bool_or(col("stops") & ~ends_previous_run), "clean")
        .when(bool_or(ends_previous_run), "crash")
        .otherwise("open")
    )
    return (
        numbered_lines.withColumn(
            "step", explode(sequence(lit(0), is_start.cast("int")))
        )
        .groupBy("pod", (col("earlier_starts") + step).alias("run"))
        .agg(
            F.max(when(starts_run, col("line_id"))).alias("start_line_id"),
            F.max(when(starts_run, col("logged_at"))).alias("started_at"),
            F.max(when(~ends_previous_run, col("logged_at"))).alias("last_at"),
            count_if(col("receives") & ~ends_previous_run).alias("receipts"),
            count_if(col("fails") & ~ends_previous_run).alias("read_errors"),
            end_status.alias("ending"),
        )
        .filter("run > 0")
        .select(
            "start_line_id",
            "pod",
            "started_at",
            "last_at",
            "receipts",
            "read_errors",
            "ending",
        )
    )


def read_outages(logs: DataFrame, max_gap: int = 10 * SECOND) -> DataFrame:
    """Sessionize each pod's read errors into outages, with the next receipt as the recovery time.

    Errors at most ``max_gap`` apart belong to the same outage. Time is bucketed into slots of
    ``max_gap``, so at most one outage ends per slot. Log lines are pre-aggregated to a row or two
    per slot, and each pod's slots are then sorted block by block.
    """
    logged_at = col("logged_at")
    lines = consumer_lines(logs)
    slot = time_bucket_index(logged_at, max_gap).alias("slot")
    failures = once_per_line(
        lines.filter(line_contains(log_lines.READ_FAILED)), "pod", logged_at
    )
    outages = checkpoint(
        _sessionize_failures(failures.select("pod", logged_at, slot), max_gap)
    )

    received = lines.filter(is_receipt()).select("pod", logged_at, slot)
    earliest_receipts = (
        join_lookup(
            received, outages.select("pod", "slot", "ended_at"), ["slot", "pod"], "left"
        )
        .groupBy("pod", "slot", logged_at > col("ended_at"))
        .agg(F.min(logged_at).alias("received_at"))
        .select("pod", "slot", "received_at")
    )
    events = checkpoint(
        outages.unionByName(earliest_receipts, allowMissingColumns=True)
        .withColumn("at", coalesce("received_at", "ended_at"))
        .withColumn("is_outage", col("received_at").isNull())
    )
    # In descending order, an outage sorts before a receipt logged at its exact end time, so that
    # receipt does not count as a recovery.
    events_with_recovery = with_preceding_aggregates(
        events,
        ["pod"],
        ["at", "is_outage"],
        offset_block("slot"),
        descending=True,
        recovered_at=preceding_min("received_at"),
    )
    return events_with_recovery.filter("is_outage").select(
        "pod", "started_at", "ended_at", "failures", "recovered_at"
    )


def _sessionize_failures(failures: DataFrame, max_gap: int) -> DataFrame:
    """Group ``(pod, logged_at, slot)`` rows into outages, each with the ``slot`` it ends in."""
    window_args = ["pod"], ["slot"], offset_block("slot")
    slots = failures.groupBy("pod", "slot").agg(
        F.min("logged_at").alias("first"),
        F.max("logged_at").alias("last"),
        F.count("*").alias("failures"),
    )
    slots = checkpoint(
        with_preceding_aggregates(slots, *window_args, previous=preceding_max("last"))
    )
    new_outage_flag = zero_if_null(
        (micros_between("previous", "first") > max_gap).cast("int")
    )
    return (
        with_preceding_aggregates(
            slots, *window_args, opened=preceding_sum(new_outage_flag)
        )
        .groupBy("pod", (col("opened") + new_outage_flag).alias("outage"))
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.max("slot").alias("slot"),
        )
    )


def pod_clock_skew(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Summarize write-start-to-receipt delays per pod. Negative ones mean its clock is behind."""
    received = once_per_line(receipts(logs), "pod", "logged_at", "id")
    write_starts = outcomes.groupBy(col("message_id").alias("id")).agg(
        F.max("started_at").alias("started_at")
    )
    delays = join_salted(
        received, write_starts, ["id"], sample=receipts(sample_for_skew(logs))
    ).select("pod", micros_between("started_at", "logged_at").alias("gap"))
    percentiles = {"min_gap_us": 0, "median_gap_us": 50}
    return (
        exact_percentiles(
            delays, ["pod"], "gap", percentiles, impossible=(col("gap") < 0).cast("int")
        )
        .withColumnRenamed("count", "receipts")
        .withColumn("clock_behind", col("median_gap_us") < 0)
    )


def pod_handover_groups(logs: DataFrame) -> DataFrame:
    """Find connected components of pods that read the same partition for the same consumer group.

    Each pod is linked only to the minimum pod name of each partition it read, which yields the
    same components as linking every pair.
    """
    readers = checkpoint(
        once_per_line(labelled_receipts(logs), *GROUP_PARTITION_KEY, "pod")
        .groupBy(*GROUP_PARTITION_KEY, "pod")
        .count()
    )
    min_pods = readers.groupBy(*GROUP_PARTITION_KEY).agg(
        F.min("pod").alias("lowest_pod")
    )
    edges = readers.join(min_pods, GROUP_PARTITION_KEY)
    roots = connected_components(edges.select("pod", "lowest_pod")).toDF("pod", "root")
    pods = (
        edges.groupBy("pod")
        .agg(
            count_if(col("pod") == col("lowest_pod")).alias("partitions"),
            F.sum("count").alias("receipts"),
        )
        .join(roots, "pod", "left")
        .withColumn("set_id", coalesce("root", "pod"))
    )
    components = pods.groupBy("set_id").agg(
        F.count("*").alias("set_pods"),
        F.sum("partitions").alias("set_partitions"),
        F.sum("receipts").alias("set_receipts"),
    )
    return (
        pods.select("pod", "set_id")
        .join(components, "set_id")
        .select("pod", *components.columns)
    )


def locate_decode_failures(logs: DataFrame, log: DataFrame) -> DataFrame:
    """Count the rejected records at the topic and offset of each decode-failure log line.

    ``partition_no`` is set only when exactly one record matches.
    """
    join_keys = ["record_offset", "topic"]
    offset_str = regexp_extract("log_line", f"{log_lines.DECODE_FAILED}([0-9]+)", 1)
    failures = stage_as_parquet(
        consumer_lines(logs)
        .filter(line_contains(log_lines.DECODE_FAILED) & (offset_str != ""))
        .transform(
            once_per_line,
            "pod",
            "topic",
            offset_str.try_cast("bigint").alias("record_offset"),
        )
    )
    unique_partition = when(F.count("*") == 1, F.min("partition_no"))
    candidates = (
        rejected_records(prefilter_for_join(log, failures, join_keys))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("candidates"), unique_partition.alias("partition_no"))
    )
    return join_salted(failures, candidates, join_keys, "left").select(
        *failures.columns,
        zero_if_null("candidates").alias("candidates"),
        "partition_no",
    )


def produce_results(logs: DataFrame) -> DataFrame:
    """Compute totals and throughput per producer pod and day from completion log lines."""
    pattern = log_lines.PRODUCE_COMPLETE.replace("%d", "([0-9]{1,9})")
    metrics = (
        regexp_extract("log_line", pattern, group).cast("bigint").alias(name)
        for group, name in enumerate(["sent", "errors", "millis"], start=1)
    )
    completions = logs.filter(
        (col("app") == "producer") & col("log_line").rlike(pattern)
    )
    return (
        once_per_line(
            completions, "pod", utc_day("logged_at").alias("log_day"), *metrics
        )
        .groupBy("pod", "log_day")
        .agg(
            F.count("*").alias("runs"),
            count_if(col("errors") > 0).alias("runs_with_errors"),
            F.sum("sent").alias("total_sent"),
            F.sum("errors").alias("total_errors"),
            F.sum("millis").alias("total_ms"),
            F.max("millis").alias("max_ms"),
            try_divide(1000.0 * F.sum("sent"), F.sum("millis")).alias(
                "messages_per_second"
            ),
        )
    )
