"""Tests for the live broker integration, using a fake file-backed Kafka connector."""

import json
import os
import signal
import threading
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support.builders import create_df, make_request
from tests.support.compare import collect_sorted
from topicmill import cli
from topicmill.jobs.produce import produce_to_broker, send
from topicmill.operators import requests as generation
from topicmill.operators.decode import messages
from topicmill.sources.broker import Broker


@pytest.fixture
def broker(spark, tmp_path):
    """Return a broker backed by a fake connector, with fault injection through marker files.

    A ``down`` file fails the next streaming read and every write to the topic named in the file.
    A ``stuck`` file makes a write time out if the record value contains the file's contents.
    """
    outage_marker = tmp_path / "down"
    timeout_marker = tmp_path / "stuck"

    class Writer(DataSourceWriter):
        def write(self, records):
            for row in records:
                if outage_marker.exists() and outage_marker.read_text() == row.topic:
                    raise ConnectionError("the broker is down")
                if timeout_marker.exists() and timeout_marker.read_bytes() in row.value:
                    time.sleep(4)
                    raise TimeoutError("the partition has no leader")
                with open(tmp_path / "records", "a") as file:
                    partition = row.asDict().get("partition")
                    record = [
                        row.key.decode(),
                        row.value.decode(),
                        row.topic,
                        partition,
                    ]
                    file.write(json.dumps(record) + "\n")
            return WriterCommitMessage()

    def load_records() -> list[tuple]:
        records = map(json.loads, (tmp_path / "records").read_text().splitlines())
        return [
            (key.encode(), value.encode(), topic, partition, offset, None, 0)
            for offset, (key, value, topic, partition) in enumerate(records)
        ]

    class Reader(DataSourceReader):
        def read(self, partition):
            return iter(load_records())

    class StreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            if outage_marker.exists():
                outage_marker.unlink()
                raise ConnectionError("the broker is down")
            end = {"next": len(load_records())}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(load_records()[start["next"] : end["next"]])

    class StandIn(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def writer(self, schema, overwrite):
            (tmp_path / "write_options").write_text(json.dumps(dict(self.options)))
            return Writer()

        def simpleStreamReader(self, schema):
            (tmp_path / "read_options").write_text(json.dumps(dict(self.options)))
            return StreamReader()

        def reader(self, schema):
            return Reader()

    spark.dataSource.register(StandIn)
    return Broker("broker.example.test:9092", connector="StandIn")


def options(path: Path) -> dict[str, str]:
    return json.loads(path.read_text())


def test_produce_uses_leader_acks_and_counts_failures(spark, tmp_path, broker):
    (tmp_path / "down").write_text("broken")
    requests = [
        make_request(1, 3),
        make_request(2, 0),
        make_request(3, 2, topic="broken"),
    ]
    results = produce_to_broker(
        create_df(spark, "produce_requests", requests), broker, partitions=2
    )

    totals = collect_sorted(results, "request_id", "total_sent", "total_errors")
    assert totals == [(1, 3, 0), (2, None, None), (3, 0, 2)]
    assert options(tmp_path / "write_options").items() >= {
        ("kafka.bootstrap.servers", "broker.example.test:9092"),
        ("kafka.acks", "1"),
        ("kafka.compression.type", "snappy"),
    }


def test_send_counts_successful_and_failed_writes(spark, tmp_path, broker):
    (tmp_path / "down").write_text("broken")
    assert send(spark, broker, "t", 3, partitions=3)[:2] == (3, 0)
    assert send(spark, broker, "t", 1)[:2] == (1, 0)
    assert send(spark, broker, "broken", 2)[:2] == (0, 2)
    assert collect_sorted(broker.read(spark, "t"), "partition_no") == [
        (None,),
        (0,),
        (1,),
        (2,),
    ]


def test_produces_to_all_topics_in_single_write(spark, broker, monkeypatch):
    write_calls, original_write = [], Broker.write
    monkeypatch.setattr(
        Broker, "write", lambda *args: write_calls.append(original_write(*args))
    )
    requests = [make_request(i, 2, topic=f"t{i}") for i in range(20)]
    results = produce_to_broker(create_df(spark, "produce_requests", requests), broker)
    assert collect_sorted(results, "total_sent", "total_errors") == [(2, 0)] * 20
    assert len(write_calls) == 1


def test_task_failure_affects_only_its_own_messages(
    spark, tmp_path, broker, monkeypatch
):
    monkeypatch.setattr(generation, "_CHUNK_MESSAGES", 3)
    monkeypatch.setattr(generation, "_MAX_TASK_MESSAGES", 3)
    (tmp_path / "stuck").write_text("message payload 3")

    assert send(spark, broker, "t", 6)[:2] == (3, 3)
    results = produce_to_broker(
        create_df(spark, "produce_requests", [make_request(1, 5)]), broker
    )
    assert collect_sorted(results, "total_sent", "total_errors") == [(3, 2)]
    assert collect_sorted(messages(broker.read(spark, "t")), "seq_number") == sorted(
        [(0,), (1,), (2,)] * 2
    )


def test_missing_connector_fails_all_messages(spark):
    assert send(spark, Broker("broker.example.test:9092", connector="absent"), "t", 2)[
        :2
    ] == (0, 2)


def test_snapshot_messages_have_wall_clock_timestamps(spark, broker):
    start_time = datetime.now(UTC)
    produce_to_broker(create_df(spark, "produce_requests", [make_request(1)]), broker)
    snapshot = messages(broker.read(spark, "t"))
    ((produced_at, fetched_at),) = collect_sorted(snapshot, "produced_at", "fetched_at")
    assert start_time < produced_at < fetched_at < datetime.now(UTC)


def test_live_cli_commands(command, tmp_path, broker, spark):
    connection_args = ["--connector", broker.connector, "--option", "kafka.linger.ms=5"]
    create_df(spark, "produce_requests", [make_request(1, 2)]).write.parquet(
        f"{tmp_path}/requests"
    )
    command("produce-live", tmp_path / "requests", broker.servers, *connection_args)
    cli.main(["send-live", "t", "3", broker.servers, *connection_args])
    assert options(tmp_path / "write_options")["kafka.linger.ms"] == "5"

    assert command("snapshot", broker.servers, "t", *connection_args).count() == 5
    assert (
        command(
            "consume-live", broker.servers, "t", tmp_path, "g", *connection_args
        ).count()
        == 5
    )
