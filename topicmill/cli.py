"""Command-line interface with one subcommand per job. Paths can use any Spark-supported file system."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicmill import schemas
from topicmill.functions.times import SECOND, wall_clock
from topicmill.jobs import inspection
from topicmill.jobs.archive import Archive
from topicmill.jobs.backup import dump_log, restore_log
from topicmill.jobs.catch_up import GroupCatchUp
from topicmill.jobs.load_test import run_load_test
from topicmill.jobs.message_store import MessageStore
from topicmill.jobs.outbox import publish_missing, publish_outbox
from topicmill.jobs.produce import (
    produce,
    produce_to_broker,
    resend_unacknowledged,
    send,
)
from topicmill.jobs.republish import republish
from topicmill.jobs.retention import expire_records
from topicmill.jobs.round_trip import produce_and_consume
from topicmill.operators.routing import DEFAULT_PARTITIONS
from topicmill.plans.catalog import QUERIES
from topicmill.session import build_session
from topicmill.sources.broker import Broker
from topicmill.sources.pod_logs import read_pod_logs
from topicmill.sources.tables import (
    MAX_BATCH_BYTES,
    Selection,
    empty_table,
    read_files,
    read_tables,
    stream_files,
    table_path,
)
from topicmill.sources.topic_log import TopicLog
from topicmill.streaming.consumer import EARLIEST, LATEST, ConsumerGroup, LogLineWriter
from topicmill.streaming.deadlines import DeliveryDeadlineMonitor
from topicmill.streaming.deduplicate import Deduplicator
from topicmill.streaming.job import StreamJob
from topicmill.streaming.positions import GroupPositions, ConsumerLagMonitor
from topicmill.streaming.producer import ProducerService
from topicmill.streaming.request_results import RequestResults
from topicmill.streaming.service import run_with_restarts, stop_on_signals
from topicmill.streaming.windows import (
    LatencyWindows,
    RejectAlerts,
    Throughput,
    TrafficBursts,
)

# Monitor name -> (job class, streaming input tables, static tables read once at startup).
_MONITORS = {
    "throughput": (Throughput, ["topic_log"], []),
    "latency": (LatencyWindows, ["topic_log"], []),
    "rejects": (RejectAlerts, ["topic_log"], []),
    "bursts": (TrafficBursts, ["topic_log"], []),
    "deduplicate": (Deduplicator, ["topic_log"], []),
    "log-lines": (LogLineWriter, ["topic_log"], []),
    "deadlines": (DeliveryDeadlineMonitor, ["send_outcomes", "topic_log"], []),
    "lag": (ConsumerLagMonitor, ["topic_log", "offset_commits"], []),
    "positions": (GroupPositions, ["offset_commits"], []),
    "requests": (RequestResults, ["send_outcomes"], ["produce_requests"]),
}


def _parse_utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_seconds_to_micros(text: str) -> int:
    if float(text) < 0:
        raise ValueError(text)
    return round(float(text) * SECOND)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_ARGUMENTS = {
    "requests": {"help": "Parquet table of produce requests"},
    "outbox": {"help": "Parquet table of ready-made messages"},
    "log": {"help": "Parquet table of records to read"},
    "target": {"help": "folder of the log to write to"},
    "tables": {"help": "folder that holds the tables, each as NAME.parquet"},
    "folder": {"help": "where the job keeps its output and its progress"},
    "backup": {"help": "folder of JSON-lines files"},
    "texts": {"help": "folder of text files, each named POD.log"},
    "app": {"choices": ["consumer", "producer"]},
    "servers": {"help": "the broker's HOST:PORT"},
    "topic": {
        "help": "the topic's name; readers take several, with commas between them"
    },
    "count": {"type": int, "help": "how many messages"},
    "group": {"help": "the consumer group's name"},
    "monitor": {"choices": list(_MONITORS)},
    "query": {
        "choices": list(QUERIES),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "--partitions": {
        "type": int,
        "default": DEFAULT_PARTITIONS,
        "help": "partitions per topic",
    },
    "--deal-to": {
        "type": int,
        "help": "fill this many partitions in turn, not all by key",
    },
    "--label": {"help": "name this run, so that running it again adds nothing"},
    "--base": {"help": "an existing log that the target continues; it is only read"},
    "--catalog": {
        "help": "Parquet catalog of topics; without it, all have the defaults"
    },
    "--topic": {"action": "append", "help": "only this topic; may be repeated"},
    "--group": {
        "action": "append",
        "help": "only this consumer group; may be repeated",
    },
    "--count": {"type": int, "help": "how many records a peek shows of each topic"},
    "--phrase": {"help": "what a search looks for"},
    "--delay": {
        "type": _parse_seconds_to_micros,
        "help": "seconds by which a record may be behind the others",
    },
    "--start": {
        "choices": [EARLIEST, LATEST],
        "default": EARLIEST,
        "help": "for a new group",
    },
    "--wall-clock": {
        "action": "store_true",
        "help": "measure latency to now, not to fetched_at",
    },
    "--every": {"help": 'run until SIGTERM at this interval, such as "5 seconds"'},
    "--close": {
        "action": "store_true",
        "help": "nothing more will come: finish the last windows",
    },
    "--since": {
        "type": _parse_utc_time,
        "help": "only records fetched from this time on",
    },
    "--until": {
        "type": _parse_utc_time,
        "help": "only records fetched before this time",
    },
    "--compression": {"default": "none", "help": "a codec such as gzip or lz4"},
    "--group-label": {"help": "the pods' consumer group"},
    "--topic-label": {"help": "the pods' topic"},
    "--suffix": {"default": ".replay", "help": "added to each topic's name"},
    "--option": {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "passed on to the connector; may be repeated",
    },
    "--connector": {
        "default": "kafka",
        "help": "the Spark data source that talks to the broker",
    },
    "--output": {
        "help": "write the whole result here as Parquet instead of showing its start"
    },
}


def _send(spark: SparkSession, args: Namespace) -> None:
    """Produce the given number of messages to a log and print the result as JSON."""
    result = send(
        spark, _open_target_log(spark, args), args.topic, args.count, args.partitions
    )
    print(json.dumps(result._asdict()))


def _send_live(spark: SparkSession, args: Namespace) -> None:
    """Produce the given number of messages to a broker topic and print the result as JSON."""
    result = send(spark, _create_broker(args), args.topic, args.count, args.deal_to)
    print(json.dumps(result._asdict()))


def _produce(spark: SparkSession, args: Namespace) -> DataFrame:
    """Produce messages to a log from a table of requests."""
    requests_df = read_files(spark, args.requests, schemas.PRODUCE_REQUESTS)
    return produce(
        requests_df, _open_target_log(spark, args), args.partitions, args.label
    )


def _produce_live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Produce messages to broker topics from a table of requests."""
    requests_df = read_files(spark, args.requests, schemas.PRODUCE_REQUESTS)
    return produce_to_broker(requests_df, _create_broker(args), args.deal_to)


def _serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Produce messages to a log from a stream of request files."""
    service = ProducerService(_open_target_log(spark, args), args.partitions)
    return _run_streaming_job(
        service,
        [stream_files(spark, args.requests, schemas.PRODUCE_REQUESTS)],
        args.every,
    )


def _resend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resend requested messages that were neither acknowledged nor stored."""
    tables = read_tables(spark, args.tables, "produce_requests", "send_outcomes")
    return resend_unacknowledged(
        *tables, _open_target_log(spark, args), _load_topic_catalog(spark, args)
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append outbox messages to a log."""
    outbox_df = read_files(spark, args.outbox, schemas.OUTBOX)
    return publish_outbox(
        outbox_df,
        _open_target_log(spark, args),
        _load_topic_catalog(spark, args),
        args.label,
    )


def _publish_missing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append only the outbox messages that are missing from the log."""
    outbox_df = read_files(spark, args.outbox, schemas.OUTBOX)
    return publish_missing(
        outbox_df, _open_target_log(spark, args), _load_topic_catalog(spark, args)
    )


def _consume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Consume a log as a consumer group, resuming from the group's checkpoint."""
    group = ConsumerGroup(spark, args.folder, args.group)
    records_df = group.subscribe(args.log, args.start, args.topic)
    if args.wall_clock:
        records_df = records_df.withColumn("fetched_at", wall_clock())
    return _run_streaming_job(group, [records_df], args.every)


def _consume_live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Consume a broker topic as a consumer group, resuming from the group's checkpoint."""
    group = ConsumerGroup(spark, args.folder, args.group)
    return _run_streaming_job(
        group, [_create_broker(args).stream(spark, args.topic, args.start)], args.every
    )


def _lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the consumer lag of a group run with the consume command."""
    log_df = read_files(spark, args.log, schemas.TOPIC_LOG)
    filtered_df = log_df.filter(col("topic").isin(args.topic)) if args.topic else log_df
    return ConsumerGroup(spark, args.folder, args.group).lag(filtered_df)


def _snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Snapshot broker topics into a table of records for reporting."""
    return _create_broker(args).read(spark, args.topic)


def _import_logs(spark: SparkSession, args: Namespace) -> None:
    """Append pod text logs to the service_logs table for reporting."""
    lines_df = read_pod_logs(
        spark, args.texts, args.app, args.group_label, args.topic_label
    )
    lines_df.write.parquet(table_path(args.tables, "service_logs"), mode="append")


def _catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Consume each configured group's topic up to its end offsets."""
    tables = read_tables(
        spark, args.tables, "topic_log", "consumer_groups", "offset_commits"
    )
    return GroupCatchUp(spark, args.folder).run(*tables)


def _round_trip(spark: SparkSession, args: Namespace) -> DataFrame:
    """Produce and consume messages, then report whether all were delivered."""
    requests_df = read_files(spark, args.requests, schemas.PRODUCE_REQUESTS)
    return produce_and_consume(requests_df, args.folder, args.partitions)


def _load_test(spark: SparkSession, args: Namespace) -> DataFrame:
    """Produce and consume concurrently, measuring each message's wall-clock latency."""
    requests_df = read_files(spark, args.requests, schemas.PRODUCE_REQUESTS)
    return run_load_test(
        requests_df, TopicLog(spark, args.target), args.group, args.partitions
    )


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write reports on topics, offsets, lag, group members and first records."""
    tables = read_tables(spark, args.tables, *inspection.INPUT_TABLES)
    return inspection.inspect_cluster(*tables, report_folder=args.folder)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Append records to an archive partitioned by topic and day."""
    Archive(spark, args.folder).load(_load_records(spark, args))


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert records into a table holding the latest message per ID."""
    MessageStore(spark, args.folder).merge(_load_records(spark, args))


def _dump(spark: SparkSession, args: Namespace) -> None:
    """Back up records as JSON Lines."""
    dump_log(_load_records(spark, args), args.backup, args.compression)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a log from a backup."""
    restore_log(spark, args.backup, args.target)


def _expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a log, dropping records older than their topic's retention period."""
    log_df = read_files(spark, args.log, schemas.TOPIC_LOG)
    previous_end_offsets = TopicLog(spark, args.log).stored_ends.read()
    return expire_records(
        log_df,
        _load_topic_catalog(spark, args),
        TopicLog(spark, args.target),
        previous_end_offsets,
    )


def _republish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Republish each topic to a new topic with evenly balanced partitions."""
    target_log = TopicLog(spark, args.target)
    return republish(
        _load_records(spark, args), target_log, args.suffix, args.partitions
    )


def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that processes new files as they arrive in its input tables."""
    job_class, streaming_table_names, static_table_names = _MONITORS[args.monitor]
    static_tables = read_tables(spark, args.tables, *static_table_names)
    job = job_class(
        spark,
        args.folder,
        *static_tables,
        **_get_provided_options(args, job_class, "delay"),
    )
    streams = [
        stream_files(
            spark, table_path(args.tables, name), schemas.TABLES[name], MAX_BATCH_BYTES
        )
        for name in streaming_table_names
    ]
    return _run_streaming_job(job, streams, args.every, args.close)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query."""
    query = QUERIES[args.query]
    tables = Selection(args.tables, args.topic or (), args.group or ())
    return query(spark, tables, **_get_provided_options(args, query, "count", "phrase"))


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame | None], str]
] = {
    "send": (_send, "topic count target --partitions --base"),
    "send-live": (_send_live, "topic count servers --deal-to --option --connector"),
    "produce": (_produce, "requests target --partitions --base --label --output"),
    "produce-live": (
        _produce_live,
        "requests servers --deal-to --option --connector --output",
    ),
    "serve": (_serve, "requests target --partitions --base --every --output"),
    "resend": (_resend, "tables target --base --catalog --output"),
    "publish": (_publish, "outbox target --base --catalog --label --output"),
    "publish-missing": (_publish_missing, "outbox target --base --catalog --output"),
    "consume": (
        _consume,
        "log folder group --topic --start --wall-clock --every --output",
    ),
    "consume-live": (
        _consume_live,
        "servers topic folder group --start --every --option --connector --output",
    ),
    "lag": (_lag, "log folder group --topic --output"),
    "snapshot": (_snapshot, "servers topic --option --connector --output"),
    "import-logs": (_import_logs, "texts app tables --group-label --topic-label"),
    "catch-up": (_catch_up, "tables folder --output"),
    "round-trip": (_round_trip, "requests folder --partitions --output"),
    "load-test": (_load_test, "requests target group --partitions --output"),
    "inspect": (_inspect, "tables folder --output"),
    "archive": (_archive, "log folder --since --until"),
    "upsert": (_upsert, "log folder --since --until"),
    "dump": (_dump, "log backup --since --until --compression"),
    "restore": (_restore, "backup target"),
    "expire": (_expire, "log target --catalog --output"),
    "republish": (
        _republish,
        "log target --since --until --suffix --partitions --output",
    ),
    "monitor": (_monitor, "monitor tables folder --every --delay --close --output"),
    "query": (_query, "query tables --topic --group --count --phrase --output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("topicmill").setLevel(logging.INFO)
    result_df = args.run(build_session(f"topicmill {args.command}"), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=80)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("topicmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def _run_streaming_job(
    job: StreamJob, streams: list[DataFrame], every: str | None, close: bool = False
) -> DataFrame:
    """Run a streaming job and return its result.

    Without a trigger interval, process the available data and stop. With one, run until a
    shutdown signal is received, restarting on failure.
    """
    if every:
        with stop_on_signals() as stop_event:
            run_with_restarts(lambda: job.start(*streams, every=every), stop_event)
    else:
        job.run(*streams)
    if close:
        job.close()
    return job.result()


def _get_provided_options(
    args: Namespace, func: Callable, *option_names: str
) -> dict[str, object]:
    """Return the named options the user set, exiting with an error if ``func`` does not accept one."""
    provided = {
        name: getattr(args, name)
        for name in option_names
        if getattr(args, name) is not None
    }
    for name in provided.keys() - inspect.signature(func).parameters.keys():
        raise SystemExit(f"--{name} does not apply to this {args.command}")
    return provided


def _open_target_log(spark: SparkSession, args: Namespace) -> TopicLog:
    base_df = read_files(spark, args.base, schemas.TOPIC_LOG) if args.base else None
    return TopicLog(spark, args.target, base_df)


def _load_topic_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.catalog:
        return read_files(spark, args.catalog, schemas.TOPICS)
    return empty_table(spark, schemas.TOPICS)


def _load_records(spark: SparkSession, args: Namespace) -> DataFrame:
    records_df = read_files(spark, args.log, schemas.TOPIC_LOG)
    if args.since:
        records_df = records_df.filter(col("fetched_at") >= args.since)
    if args.until:
        records_df = records_df.filter(col("fetched_at") < args.until)
    return records_df


def _create_broker(args: Namespace) -> Broker:
    return Broker(args.servers, dict(args.option), args.connector)
