"""Data quality and profiling reports on message content."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from topicmill.functions import strict_json
from topicmill.functions.ids import is_uuid_v4
from topicmill.functions.times import MINUTE, micros_between, utc_day
from topicmill.operators.decode import (
    decode_records,
    matches_producer_layout,
    json_text,
    messages,
    timestamped_messages,
)
from topicmill.operators.joins import sample_for_skew, prefilter_duplicate_keys
from topicmill.operators.ordered import (
    preceding_max,
    offset_block,
    with_preceding_aggregates,
)
from topicmill.schemas import MESSAGE_FIELDS, PARTITION_KEY, POSITION_KEY
from topicmill.sources.scratch import stage_as_parquet


def reject_reasons(log: DataFrame) -> DataFrame:
    """Count rejects by topic, day and reason, with their share of the topic's daily records."""
    daily_total = F.sum("count").over(Window.partitionBy("topic", "fetch_day"))
    return (
        decode_records(log)
        .groupBy(
            "topic",
            utc_day("fetched_at").alias("fetch_day"),
            col("error").alias("reason"),
        )
        .count()
        .withColumn("share", col("count") / daily_total)
        .withColumnRenamed("count", "rejects")
        .filter("reason IS NOT NULL")
    )


def message_quality(log: DataFrame) -> DataFrame:
    """Count decoded messages that violate the producer's conventions, per topic and source."""
    message_id = col("id")
    key_matches_id = col("record_key").eqNullSafe(message_id.cast("binary"))
    return (
        messages(log)
        .groupBy("topic", "source")
        .agg(
            count("*").alias("messages"),
            count_if(message_id == "").alias("empty_ids"),
            count_if((message_id != "") & ~is_uuid_v4(message_id)).alias("odd_ids"),
            count_if(~key_matches_id).alias("key_mismatches"),
            count_if(col("produced_at").isNull()).alias("missing_times"),
            count_if(col("produced_at") > col("fetched_at")).alias("future_times"),
            F.max(octet_length("payload")).cast("bigint").alias("max_payload_bytes"),
        )
    )


def duplicate_messages(log: DataFrame) -> DataFrame:
    """Find duplicate message ids within each topic. ``versions`` > 1 means the content differs.

    Content is compared using a 128-bit hash to avoid shuffling payloads.
    """
    content_cols = ["payload", "source", "seq_number", "produced_at"]
    content_hash = struct(*(xxhash64(lit(seed), *content_cols) for seed in range(2)))
    hashed = messages(log).select(
        *PARTITION_KEY, "id", "fetched_at", content_hash.alias("version")
    )
    is_version_row = col("version").isNotNull()
    return (
        prefilter_duplicate_keys(
            hashed, ["topic", "id"], messages(sample_for_skew(log))
        )
        .filter("id != ''")
        .groupingSets(
            [["topic", "id", "partition_no"], ["topic", "id", "version"]],
            *["topic", "id", "partition_no", "version"],
        )
        .agg(
            count("*").alias("copies"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .groupBy("topic", "id")
        .agg(
            F.sum(when(is_version_row, col("copies"))).alias("copies"),
            count("partition_no").alias("partitions"),
            count("version").alias("versions"),
            F.min("first_fetched").alias("first_fetched"),
            F.max("last_fetched").alias("last_fetched"),
        )
        .filter("copies > 1")
    )


def message_disorder(log: DataFrame) -> DataFrame:
    """Count out-of-order messages per partition and report their maximum delay.

    A message is out of order if its timestamp is earlier than that of a message at a lower offset.
    """
    with_running_max = with_preceding_aggregates(
        stage_as_parquet(
            timestamped_messages(log).select(*POSITION_KEY, "produced_at")
        ),
        PARTITION_KEY,
        ["record_offset"],
        offset_block("record_offset"),
        newest=preceding_max("produced_at"),
    )
    delay = greatest(micros_between("produced_at", "newest"), lit(0))
    return with_running_max.groupBy(*PARTITION_KEY).agg(
        count("*").alias("messages"),
        count_if(delay > 0).alias("out_of_order"),
        count_if(delay > MINUTE).alias("over_minute"),
        F.max(delay).alias("max_delay_us"),
    )


def schema_drift(log: DataFrame) -> DataFrame:
    """List every observed top-level field and JSON type, including fields the consumer ignores.

    Records are pre-aggregated by their full field list, so only the few distinct schemas need to
    be exploded.
    """
    value, text = col("record_value"), col("text")
    expected_fields = array(
        *(
            struct(
                lit(name).alias("field_name"),
                lit("number" if name == "seq_number" else "string").alias("json_type"),
            )
            for name in MESSAGE_FIELDS
        )
    )
    is_object = strict_json.starts_with_pattern(
        text, r"\{"
    ) & strict_json.is_single_value(text)
    schema_counts = (
        log.filter(value.isNotNull())
        .withColumn("text", when(~matches_producer_layout(value), json_text(value)))
        .groupBy(
            "topic",
            text.isNull().alias("is_usual"),
            when(
                is_object, array_distinct(strict_json.extract_entry_types(text))
            ).alias("fields"),
        )
        .agg(
            count("*").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    is_known_field = col("field_name").rlike(rf"\A(?i:{'|'.join(MESSAGE_FIELDS)})\z")
    return (
        schema_counts.select(
            "*", inline(when(col("is_usual"), expected_fields).otherwise(col("fields")))
        )
        .groupBy("topic", "field_name", "json_type", is_known_field.alias("known"))
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def search_messages(log: DataFrame, phrase: str) -> DataFrame:
    """Find messages whose payload contains ``phrase``, ignoring ASCII case, with match counts."""
    if not phrase:
        raise ValueError("the phrase to search for is empty")
    pattern = "(?i)" + "".join(rf"\x{{{ord(character):x}}}" for character in phrase)
    # Prefilter on the raw value so that only candidates are decoded. A matching phrase appears
    # there verbatim unless escape sequences or invalid bytes are involved.
    raw = col("record_value").cast("string")
    candidates = log.filter(
        raw.contains("\\") | raw.rlike(pattern) | lit("�" in phrase)
    )
    match_count = regexp_count("payload", lit(pattern)).cast("bigint")
    return (
        messages(candidates)
        .filter(col("payload").rlike(pattern))
        .select(*POSITION_KEY, "id", "source", "payload", match_count.alias("hits"))
    )
