"""Small versions of all nine tables, with as many edge cases as their key constraints allow.

The data includes name collisions, tied timestamps, timestamps on window boundaries, duplicate rows
and nulls in nullable columns. All of it is synthetic, including the corrupt values and log lines.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import builders
from topicmill.schemas import TABLES

TOPICS = ["hot", "hot", "hot", "Hot", "a/b=c %20+", "é\U0001f4e6", "", "007", "null"]
GROUPS = ["g1", "g1", "G1", "g2", ""]
PODS = ["p1", "p1", "p2", "P2", "p￿", "p\U0001f4e6", "p3", "p4"]
MESSAGE_IDS = [f"id-{number}" for number in range(150)]
FIRST_OFFSETS = [0, 0, 1020, 2**32 - 5]

RECORD_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"[]",
    b"7",
    b'{"id":"id-1"} x',
    b'{"id":7}',
    b'{"id":"id-2","payload":"cut \xe2\x82 Timeout"}',
    b'{"ID":"id-3","id":null,"Seq_Number":-4,"extra":{"id":1},"extra":[]}',
    b'{"\\u0069d":"id-4","payload":"time\\u006fut, TIMEOUT","source":"producer"}',
    b' {"id" : "id-5", "timestamp" : "2025-03-06T05:45:00.0000019+05:45"}\n',
    b'{"id":"id-6","timestamp":"0001-01-01T00:00:00Z"}',
    b'{"id":"id-7","timestamp":"1066-10-14T09:00:00Z"}',
    b'{"timestamp":"9999-12-31T23:59:59Z"}',
    b'{"timestamp":"2025-02-29T00:00:00Z"}',
    b'{"seq_number":1.0,"":true}',
    b"\xff\xfe",
]
REQUEST_BODIES = [
    None,
    "",
    "null",
    "{}",
    "[3]",
    '{"count": "3"}',
    '{"count": 3.0}',
    '{"count": -1}',
    '{"count": 1000001}',
    '{"count": 9, "COUNT": 2, "count": null} and more',
    '{"options": {"count": 0}, "count": 3}',
]
LATENCIES = [
    "0s",
    "-1ns",
    "999µs",
    "1ms",
    "-2.5009ms",
    "1m0s",
    "1h",
    "2562047h47m16.854775807s",
]
LOG_LINES = [
    None,
    "starting consumer",
    "starting consumer\nshutting down consumer",
    "shutting down consumer",
    "failed to read message",
    "failed to read message",
    f"failed to read message after {builders.make_receipt()}",
    "message received: id=cut seq=1 part",
    "failed to unmarshal message at offset 2: bad",
    "failed to unmarshal message at offset 1021",
    "failed to unmarshal message at offset 99999999999999999999",
    "produce complete: sent=5 errors=1 duration=0ms",
    "produce complete: sent=999999999 errors=0 duration=12ms",
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            builders.create_arrow_table(name, rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class EdgeCaseTables(Random):
    def tables(self) -> dict[str, list[dict]]:
        return {name: getattr(self, name)() for name in TABLES}

    def time(self) -> datetime:
        day = self.choice([-2, 0, 0, 0, 1, 2, 3])
        second = self.choice([-3600, -60, 0, 0, 1, 10, 20, 30, 60, 61, 300, 3600])
        return builders.timestamp_at(
            day * 86400 + second, self.choice([-1, 0, 0, 0, 1, 500_000])
        )

    def or_null(self, value):
        return None if self.random() < 0.15 else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def topic_log(self) -> list[dict]:
        records, next_offsets = [], {}
        for _ in range(700):
            topic_partition = (self.choice(TOPICS), self.choice([0, 0, 1, 2, 70]))
            offset = next_offsets.get(topic_partition, self.choice(FIRST_OFFSETS))
            next_offsets[topic_partition] = offset + self.choice(
                [1] * 20 + [2, 64, 70_000]
            )
            time = self.time()
            message_id = self.choice(MESSAGE_IDS + ["id-0"] * 50 + [""] * 5)
            latency = timedelta(
                milliseconds=self.choice([-5, 0, 1000, self.paretovariate(0.7)])
            )
            valid_message = builders.make_message(
                message_id,
                self.choice(["p", 'a "timeout"\n']),
                time - latency,
                self.choice(["producer", "producer", "Producer", ""]),
                self.randrange(3),
            )
            records.append(
                builders.make_record(
                    offset,
                    (
                        self.choice(RECORD_VALUES)
                        if self.random() < 0.4
                        else valid_message
                    ),
                    time,
                    topic=topic_partition[0],
                    partition_no=topic_partition[1],
                    record_key=self.or_null(
                        self.choice([message_id.encode()] * 9 + [b"\xff"])
                    ),
                    record_ts=self.choice([time, self.time()]),
                )
            )
        return self.sample(records, len(records))

    def produce_requests(self) -> list[dict]:
        requests = []
        for request_id in [-(2**63), *range(-3, 40), 2**63 - 1]:
            count = self.choice([1, 1, 2, 3, 50, 64, 65, 130])
            topic = self.choice(TOPICS)
            row = builders.make_request(
                request_id, count, topic=topic, requested_at=self.time()
            )
            requests.append(
                row | {"body": self.choice(REQUEST_BODIES)}
                if self.random() < 0.3
                else row
            )
        return requests

    def send_outcomes(self) -> list[dict]:
        outcomes = []
        for message_id in [
            "",
            *MESSAGE_IDS,
            *(f"unstored-{number}" for number in range(80)),
        ]:
            time = self.time()
            duration = timedelta(
                microseconds=self.choice([-1500, 0, 1, 1500, 10**6, 60 * 10**6])
            )
            outcomes.append(
                builders.make_outcome(
                    message_id,
                    self.choice([True] * 6 + [False, None]),
                    time,
                    request_id=self.randrange(45),
                    seq_number=self.choice(
                        [0, 0, 0, 1, 1, 2, -1, 63, 64, 128, 2**63 - 1]
                    ),
                    topic=self.choice(TOPICS),
                    error_text=self.or_null(self.choice(["timeout", "Timeout", ""])),
                    finished_at=self.or_null(time + duration),
                )
            )
        return self.with_copies(outcomes)

    def outbox(self) -> list[dict]:
        rows = [
            builders.make_outbox_row(
                seq_number,
                self.or_null(self.choice([*MESSAGE_IDS[:30], "", "new", "new\n"])),
                batch_id=batch_id,
                topic=self.choice([*TOPICS, "unused"]),
                payload=self.or_null(
                    self.choice(["", '<a & "b">\\\x00\x7f ', "é\U0001f4e6"])
                ),
                produced_at=self.or_null(self.time()),
                source=self.or_null("s\t"),
            )
            for batch_id in [-(2**63), 0, 1, 2**63 - 1]
            for seq_number in self.sample(range(-5, 100), 40)
        ]
        rows.append(
            builders.make_outbox_row(0, "fits", batch_id=7, payload="a" * 2**20)
        )
        rows.append(
            builders.make_outbox_row(
                1, "too-long", batch_id=7, payload="a" * (2**20 - 1) + "é"
            )
        )
        return self.with_copies(rows)

    def offset_commits(self) -> list[dict]:
        commits = [
            builders.make_commit(
                commit_id,
                self.choice(FIRST_OFFSETS)
                + self.choice([-1, 0, 1, 3, 4, 10, 70, 10**6]),
                self.time(),
                group_id=self.choice([*GROUPS, "unlisted"]),
                topic=self.choice([*TOPICS, "unused"]),
                partition_no=self.choice([0, 0, 1, 5]),
                member_id=self.or_null(self.choice(PODS)),
            )
            for commit_id in range(-5, 200)
        ]
        return self.with_copies(commits)

    def service_logs(self) -> list[dict]:
        lines = []
        for line_id in range(-5, 900):
            pod = self.choice(PODS)
            receipt = builders.make_receipt(
                self.choice(MESSAGE_IDS + ["id-0"] * 50 + [""]),
                self.randrange(-1, 3),
                self.choice([0, 0, 1] if pod != "p4" else [2]),
                self.choice(FIRST_OFFSETS) + self.randrange(12),
                self.choice(LATENCIES),
            )
            receipt_line = self.choice(
                [receipt, f"INFO {receipt} zone=b", f'{{"msg":"{receipt}"}}']
            )
            lines.append(
                builders.line(
                    line_id,
                    self.choice(LOG_LINES) if self.random() < 0.4 else receipt_line,
                    self.time(),
                    pod=pod,
                    app=self.choice(["consumer"] * 5 + ["producer"]),
                    group_id=self.or_null(self.choice(GROUPS)),
                    topic=self.or_null(self.choice(TOPICS)),
                )
            )
        return self.with_copies(lines)

    def topics(self) -> list[dict]:
        retention_by_topic = {
            "hot": 3_600_000,
            "": 0,
            "007": -1,
            "null": None,
            "unused": 2**63 - 1,
        }
        return [
            {
                "topic": topic,
                "partition_count": self.randint(1, 6),
                "retention_ms": retention_ms,
                "created_at": self.time(),
            }
            for topic, retention_ms in retention_by_topic.items()
        ]

    def consumer_groups(self) -> list[dict]:
        group_configs = [
            ("g1", "hot", -1),
            ("G1", "hot", None),
            ("g2", "Hot", -2),
            ("", "", 5),
            ("late", "hot", -1),
            ("lost", "nowhere", -1),
        ]
        return [
            {
                "group_id": group_id,
                "topic": topic,
                "start_offset": start_offset,
                "started_at": self.time(),
            }
            for group_id, topic, start_offset in group_configs
        ]

    def group_members(self) -> list[dict]:
        members = [
            {
                "group_id": self.choice([*GROUPS, "members-only"]),
                "member_id": self.choice(PODS),
                "topic": self.or_null(self.choice(TOPICS)),
                "partition_no": self.or_null(self.choice([-1, 0, 0, 1, 3, 99])),
            }
            for _ in range(60)
        ]
        return self.with_copies(members)
