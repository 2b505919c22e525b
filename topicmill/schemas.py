"""Input table schemas and key columns."""

TOPIC_LOG = (
    "topic string, partition_no int, record_offset bigint, record_key binary, "
    "record_value binary, record_ts timestamp, ts_type int, fetched_at timestamp"
)
PRODUCE_REQUESTS = "request_id bigint, topic string, caller string, requested_at timestamp, body string"
SEND_OUTCOMES = (
    "message_id string, request_id bigint, seq_number bigint, topic string, ok boolean, "
    "error_text string, started_at timestamp, finished_at timestamp"
)
OUTBOX = (
    "batch_id bigint, seq_number bigint, topic string, message_id string, payload string, "
    "produced_at timestamp, source string"
)
OFFSET_COMMITS = (
    "commit_id bigint, group_id string, topic string, partition_no int, "
    "committed_offset bigint, committed_at timestamp, member_id string"
)
SERVICE_LOGS = (
    "line_id bigint, pod string, app string, group_id string, topic string, "
    "logged_at timestamp, log_line string"
)
TOPICS = "topic string, partition_count int, retention_ms bigint, created_at timestamp"
CONSUMER_GROUPS = (
    "group_id string, topic string, start_offset bigint, started_at timestamp"
)
GROUP_MEMBERS = "group_id string, member_id string, topic string, partition_no int"

TABLES = {
    "topic_log": TOPIC_LOG,
    "produce_requests": PRODUCE_REQUESTS,
    "send_outcomes": SEND_OUTCOMES,
    "outbox": OUTBOX,
    "offset_commits": OFFSET_COMMITS,
    "service_logs": SERVICE_LOGS,
    "topics": TOPICS,
    "consumer_groups": CONSUMER_GROUPS,
    "group_members": GROUP_MEMBERS,
}

PARTITION_KEY = ["topic", "partition_no"]
POSITION_KEY = [*PARTITION_KEY, "record_offset"]
GROUP_PARTITION_KEY = ["group_id", *PARTITION_KEY]
# Keys for large joins. Spark sorts nearly twice as fast if the first column has high cardinality.
POSITION_JOIN_KEY = ["record_offset", *PARTITION_KEY]
MESSAGE_JOIN_KEY = ["message_id", "topic"]

# Fields of the message wire format, in serialization order.
MESSAGE_FIELDS = ["id", "payload", "timestamp", "source", "seq_number"]


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, formatted like those above."""
    return [column.split()[0] for column in schema.split(", ")]
