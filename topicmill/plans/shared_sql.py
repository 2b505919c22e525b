"""Shared DuckDB common table expressions (CTEs) used by the ``*_SQL`` query constants."""

_STRING = r'"(?:[^"\\]|\\.)*"'
_UTF8_CONTINUATION_BYTE = "[89AB]."
_CHARACTER_OR_BYTE = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89].){_UTF8_CONTINUATION_BYTE}"
    f"|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48.){_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}|.."
)
_IS_INTEGER = (
    "type IN ('BIGINT', 'UBIGINT') AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL"
)
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"


def _is_strict_json(text: str) -> str:
    """Build a SQL predicate that checks for strictly valid JSON.

    DuckDB's ``json_valid`` is not enough: it also accepts trailing commas, NaN and Infinity.
    """
    without_strings = f"regexp_replace({text}, '{_STRING}', '0', 'g')"
    nonstandard_pattern = r"(?i),\s*[\]}]|nan|inf"
    return f"(json_valid({text}) AND NOT regexp_matches({without_strings}, '{nonstandard_pattern}'))"


# texts: topic_log with each value decoded as `text`, and as `document` if it is strict JSON.
TEXTS_CTE = f"""
texts AS (
    SELECT *,
           CASE WHEN try(decode(record_value)) IS NOT NULL THEN try(decode(record_value))
                ELSE decode(unhex(array_to_string(list_transform(
                    regexp_extract_all(hex(record_value), '{_CHARACTER_OR_BYTE}'),
                    lambda c: if(len(c) = 2 AND c >= '80', 'EFBFBD', c)), '')))
           END AS text,
           CASE WHEN {_is_strict_json("text")} THEN text END AS document
    FROM topic_log)"""

# records: all records with their parsed fields and `error`. messages: successfully decoded records.
MESSAGES_CTE = rf"""{TEXTS_CTE},
entries AS (
    SELECT topic, partition_no, record_offset, e.id AS place, lower(e.key) AS name,
           e.value ->> '$' AS content,
           if(name = 'seq_number', {_IS_INTEGER}, type = 'VARCHAR') AS well_typed,
           CASE WHEN regexp_full_match(content,
                         '\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})')
                THEN try_cast(regexp_replace(content, '(\.\d{{6}})\d+', '\1') AS TIMESTAMPTZ)
           END AS instant
    FROM texts, json_each(document) AS e
    WHERE type <> 'NULL' AND name IN ('id', 'payload', 'timestamp', 'source', 'seq_number')),
fields AS (
    SELECT topic, partition_no, record_offset,
           CASE WHEN NOT bool_and(well_typed) THEN 'wrong_type'
                WHEN bool_or(name = 'timestamp' AND instant IS NULL) THEN 'bad_timestamp'
           END AS field_error,
           arg_max(content, place) FILTER (name = 'id') AS last_id,
           arg_max(content, place) FILTER (name = 'payload') AS last_payload,
           arg_max(instant, place) FILTER (name = 'timestamp') AS last_time,
           arg_max(content, place) FILTER (name = 'source') AS last_source,
           arg_max(content, place) FILTER (name = 'seq_number') AS last_number
    FROM entries GROUP BY ALL),
records AS (
    SELECT texts.*,
           CASE WHEN coalesce(text, '') = '' THEN 'empty'
                WHEN document IS NULL THEN 'syntax'
                WHEN json_type(document) NOT IN ('OBJECT', 'NULL') THEN 'not_object'
                ELSE field_error END AS error,
           if(error IS NULL, coalesce(last_id, ''), NULL) AS id,
           if(error IS NULL, coalesce(last_payload, ''), NULL) AS payload,
           if(error IS NULL, nullif(last_time, '0001-01-01 00:00:00+00'), NULL) AS produced_at,
           if(error IS NULL, coalesce(last_source, ''), NULL) AS source,
           if(error IS NULL, coalesce(try_cast(last_number AS BIGINT), 0), NULL) AS seq_number,
           epoch_us(fetched_at) - epoch_us(produced_at) AS latency_us
    FROM texts LEFT JOIN fields USING (topic, partition_no, record_offset)),
messages AS (SELECT * FROM records WHERE error IS NULL)"""

# requests: all requests with `requested_count` and `error`. accepted: requests without an error.
# The first JSON object in a body is extracted as the shortest prefix that is valid JSON.
REQUESTS_CTE = rf"""
first_objects AS (
    SELECT request_id, min(prefix) AS document
    FROM (SELECT request_id, array_to_string(parts[1:n], '}}') || '}}' AS prefix
          FROM (SELECT request_id, split(body, '}}') AS parts FROM produce_requests),
               unnest(range(1, len(parts))) AS t(n))
    WHERE {_is_strict_json("prefix")} GROUP BY ALL),
count_entries AS (
    SELECT request_id, bool_and({_IS_INTEGER}) AS well_typed,
           arg_max(try_cast(value::VARCHAR AS BIGINT), e.id) AS last_count
    FROM first_objects, json_each(document) AS e
    WHERE lower(key) = 'count' AND type <> 'NULL' GROUP BY ALL),
requests AS (
    SELECT produce_requests.*,
           CASE WHEN regexp_matches(body, '^[ \t\r\n]*null') THEN 0
                WHEN document IS NOT NULL AND well_typed IS NOT false THEN coalesce(last_count, 0)
           END AS requested_count,
           CASE WHEN requested_count IS NULL THEN 'invalid request body'
                WHEN requested_count NOT BETWEEN 1 AND 1000000
                THEN 'count must be between 1 and 1000000' END AS error
    FROM produce_requests LEFT JOIN first_objects USING (request_id)
         LEFT JOIN count_entries USING (request_id)),
accepted AS (SELECT * FROM requests WHERE error IS NULL)"""

# lines: deduplicated service_logs. receipts: complete receipt lines with their parsed fields.
RECEIPTS_CTE = r"""
lines AS (SELECT DISTINCT * FROM service_logs),
receipt_parts AS (
    SELECT *, regexp_extract(log_line,
                  'message received: id=([^ ]*) seq=(-?\d+) partition=(\d+) offset=(\d+) '
                  || 'latency=(-?)((?:\d+(?:\.\d+)?(?:h|ms|m|s|µs|ns))+)(?:[ "]|$)',
                  ['id', 'seq', 'part', 'off', 'sign', 'terms']) AS m
    FROM lines WHERE app = 'consumer' AND m['terms'] <> ''),
receipt_nanos AS (
    SELECT line_id,
           sum(regexp_extract(term, '[\d.]+')::DECIMAL(24, 12) * MAP {
               'h': 3600000000000, 'm': 60000000000, 's': 1000000000,
               'ms': 1000000, 'µs': 1000, 'ns': 1}[regexp_extract(term, '\D+$')]) AS nanos
    FROM receipt_parts, unnest(regexp_extract_all(m.terms, '[\d.]+\D+')) AS t(term) GROUP BY ALL),
receipts AS (
    SELECT line_id, pod, group_id, topic, logged_at, m.id AS id,
           try_cast(m.seq AS BIGINT) AS seq_number,
           try_cast(m.part AS INTEGER) AS partition_no,
           try_cast(m.off AS BIGINT) AS record_offset,
           CASE WHEN nanos < 9223372036854775807
                THEN if(m.sign = '-', -1, 1) * (floor(nanos)::BIGINT // 1000) END AS latency_us
    FROM receipt_parts JOIN receipt_nanos USING (line_id)
    WHERE seq_number IS NOT NULL AND partition_no IS NOT NULL AND record_offset IS NOT NULL),
labelled AS (SELECT * FROM receipts WHERE group_id IS NOT NULL AND topic IS NOT NULL)"""

OUTCOMES_CTE = """
outcomes AS (SELECT DISTINCT * FROM send_outcomes)"""

# extents: offset ranges of non-empty partitions. listed: partitions in the catalog.
# positions: the latest commit per consumer group and partition.
OFFSETS_CTE = """
extents AS (
    SELECT topic, partition_no, min(record_offset) AS start_offset,
           max(record_offset) + 1 AS end_offset, count(*) AS records
    FROM topic_log GROUP BY ALL),
listed AS (SELECT topic, unnest(range(partition_count))::INTEGER AS partition_no FROM topics),
positions AS (
    SELECT *, committed_offset AS current_offset FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition_no
                               ORDER BY committed_at DESC, commit_id DESC) = 1)"""

# bounds: each partition's offset range after retention is applied.
RETENTION_CTE = """
aged AS (
    SELECT *, epoch_us(max(fetched_at) OVER ()) - epoch_us(record_ts) AS age_us,
           coalesce(retention_ms, 604800000)::HUGEINT * 1000 AS retention_us
    FROM topic_log LEFT JOIN topics USING (topic)),
bounds AS (
    SELECT topic, partition_no,
           coalesce(min(record_offset) FILTER (retention_us < 0 OR age_us <= retention_us),
                    max(record_offset) + 1) AS start_offset,
           max(record_offset) + 1 AS end_offset
    FROM aged GROUP BY ALL)"""

RECORD_BYTES = (
    "coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0)"
)


def percentile(value: str, percent: int) -> str:
    """Build a SQL aggregate for the nearest-rank percentile, at ``ceil(percent * n / 100)``."""
    return f"list_sort(list({value}))[(count(*) * {percent} + 99) // 100]"
