"""Join and grouping helpers that keep partitions balanced under key skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    explode,
    lit,
    map_keys,
    map_values,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from topicmill.functions.numbers import zero_if_null
from topicmill.functions.text import byte_length
from topicmill.session import shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW, _BYTES_PER_FIELD = 48, 16
_MIN_SALTS, _MAX_SALTS = 32, 1024
_SAMPLE_ROWS = 50_000


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a lookup table that is usually small, such as one row per partition.

    The lookup's size is estimated first. If it fits, it is broadcast to avoid shuffling ``facts``;
    otherwise the join is salted. The lookup is read twice, so checkpoint it if it is expensive to
    compute.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), on, how)
    return join_salted(facts, lookup, on, how)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``lookup`` fits, else a sort-merge join. Assumes no key skew."""
    return broadcast(lookup) if fits_broadcast(lookup) else lookup.hint("merge")


def prefilter_for_join(
    df: DataFrame, other: DataFrame, on: list[str], other_count: int | None = None
) -> DataFrame:
    """Drop rows with no match in ``other``, using a broadcast semi join on join key hashes.

    Returns ``df`` unchanged if the hashes are too large to broadcast. Pass ``other_count`` if the
    row count of ``other`` is known, to save a scan.
    """
    key_hashes = other.select(xxhash64(*on).alias("_hash"))
    if other_count is None:
        can_broadcast = fits_broadcast(key_hashes)
    else:
        can_broadcast = (
            other_count * (_BYTES_PER_ROW + _BYTES_PER_FIELD) <= MAX_BROADCAST_BYTES
        )
    if not can_broadcast:
        return df
    return df.join(broadcast(key_hashes), xxhash64(*on) == col("_hash"), "left_semi")


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup's estimated hash table size is at most ``MAX_BROADCAST_BYTES``."""
    row_bytes = _BYTES_PER_ROW + sum(
        _estimate_bytes(lookup[f.name], f.dataType) for f in lookup.schema
    )
    return (lookup.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate an upper bound on a value's size within a row, including nested data."""

    def estimate_array_bytes(values: Column, element_type: DataType) -> Column:
        zero = lit(0).cast("bigint")
        return zero_if_null(
            aggregate(
                values, zero, lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
        )

    match data_type:
        case StringType() | BinaryType():
            content_bytes = byte_length(value)
        case StructType():
            content_bytes = sum(
                _estimate_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType():
            content_bytes = estimate_array_bytes(value, data_type.elementType)
        case MapType():
            keys = map_keys(value)
            values = map_values(value)
            content_bytes = estimate_array_bytes(
                keys, data_type.keyType
            ) + estimate_array_bytes(values, data_type.valueType)
        case _:
            content_bytes = 0
    return _BYTES_PER_FIELD + content_bytes


def join_salted(
    facts: DataFrame,
    other: DataFrame,
    on: list[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys in ``facts`` to spread them across tasks.

    Only rows of ``other`` with a hot key are replicated. If ``facts`` is a stream, its hot keys
    cannot be known in advance, so all rows are replicated. Hot keys are detected by sampling
    ``facts``; pass ``sample`` if there is a cheaper way to get one. The salt is derived from a
    row's input partition id, so it also spreads exact duplicates and is stable across task retries.
    """
    is_hot = (
        lit(True)
        if facts.isStreaming
        else _is_hot_key(sample or sample_for_skew(facts), on)
    )
    num_salts = when(is_hot, _salt_count(facts)).otherwise(1)
    salted = facts.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def prefilter_duplicate_keys(
    df: DataFrame, keys: list[str], sample: DataFrame
) -> DataFrame:
    """Drop rows with a unique key on a best-effort basis, keeping all rows with a duplicate key.

    Distinct counts per key take several shuffles. When duplicates are rare, this single shuffle
    removes most of their input. To avoid skew, rows whose key is hot in ``sample`` are salted by
    input partition id and always kept.
    """
    salt = when(_is_hot_key(sample, keys), spark_partition_id())
    key_window = Window.partitionBy(xxhash64(*keys), "_task")
    return (
        df.withColumn("_task", salt)
        .withColumn("_alike", count("*").over(key_window))
        .filter("_alike > 1 OR _task IS NOT NULL")
        .drop("_task", "_alike")
    )


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys. This affects partition balance, never results."""
    return df.sample(min(_SAMPLE_ROWS / max(df.count(), 1), 0.1), seed=0)


def _is_hot_key(sample: DataFrame, keys: list[str]) -> Column:
    """Build a predicate that matches the sample's hot keys, of which there are at most one per salt.

    The key hashes are inlined as literals, so every use of the predicate sees the same set.
    """
    key_hash = xxhash64(*keys)
    hot_keys = sample.select(key_hash.alias("key")).stat.freqItems(
        ["key"], 1 / _salt_count(sample)
    )
    return key_hash.isin(hot_keys.first()[0])


def _salt_count(df: DataFrame) -> int:
    return min(max(shuffle_partitions(df.sparkSession), _MIN_SALTS), _MAX_SALTS)
