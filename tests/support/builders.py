"""Builders for small test tables. Row builders supply defaults for columns a test does not set."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.schemas import TABLES

BASE_TIME = datetime(2025, 3, 6, tzinfo=UTC)


def timestamp_at(seconds: float = 0, micros: int = 0) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds, microseconds=micros)


def create_arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or DDL string; omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def make_message(
    id="m", payload="p", produced_at=BASE_TIME, source="producer", seq_number=0
) -> bytes:
    """Return a record value serialized in the producer's JSON format."""
    fields = {
        "id": id,
        "payload": payload,
        "timestamp": produced_at.isoformat().replace("+00:00", "Z"),
        "source": source,
        "seq_number": seq_number,
    }
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False).encode()


def make_record(
    offset: int, value: bytes | None = make_message(), time=BASE_TIME, **overrides
) -> dict:
    return {
        "topic": "t",
        "partition_no": 0,
        "record_offset": offset,
        "record_value": value,
        "record_ts": time,
        "ts_type": 0,
        "fetched_at": time,
    } | overrides


def make_request(request_id: int, count: int = 1, **overrides) -> dict:
    body = json.dumps({"count": count})
    return {
        "request_id": request_id,
        "topic": "t",
        "requested_at": BASE_TIME,
        "body": body,
    } | overrides


def make_outcome(
    message_id: str, ok: bool | None = True, time=BASE_TIME, **overrides
) -> dict:
    return {
        "message_id": message_id,
        "request_id": 1,
        "seq_number": 0,
        "topic": "t",
        "ok": ok,
        "started_at": time,
        "finished_at": time,
    } | overrides


def make_outbox_row(seq_number: int, message_id: str | None, **overrides) -> dict:
    return {
        "batch_id": 1,
        "seq_number": seq_number,
        "topic": "t",
        "message_id": message_id,
        "payload": "p",
        "produced_at": BASE_TIME,
        "source": "s",
    } | overrides


def make_commit(commit_id: int, offset: int, time=BASE_TIME, **overrides) -> dict:
    return {
        "commit_id": commit_id,
        "group_id": "g",
        "topic": "t",
        "partition_no": 0,
        "committed_offset": offset,
        "committed_at": time,
    } | overrides


def line(line_id: int, text: str | None, time=BASE_TIME, **overrides) -> dict:
    return {
        "line_id": line_id,
        "pod": "p",
        "app": "consumer",
        "group_id": "g",
        "topic": "t",
        "logged_at": time,
        "log_line": text,
    } | overrides


def make_receipt(id="m", seq=0, partition=0, offset=0, latency="1ms") -> str:
    position = f"partition={partition} offset={offset}"
    return f"message received: id={id} seq={seq} {position} latency={latency}"
