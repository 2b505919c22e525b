"""Bitsets of offsets or sequence numbers, packed 64 per row.

Each row has the key columns, a ``word`` index (the numbers' shared high bits) and a ``bits`` mask.
Building a bitset is a plain aggregation, so duplicates are removed and nearby numbers are combined
before the shuffle, and downstream sorts and joins handle up to 64 times fewer rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    col,
    expr,
    getbit,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
)

from topicmill.functions.numbers import zero_if_null
from topicmill.operators.joins import broadcast_if_small

_BIT_INDEX_BITS = 6


def word_index(number: str) -> Column:
    """Return the index of the 64-bit word that contains the number."""
    return shiftright(number, _BIT_INDEX_BITS).alias("word")


def bit_mask(number: str) -> Column:
    """Return a 64-bit mask with only this number's bit set."""
    return expr(f"shiftleft(1L, int({number} & 63))")


def to_bitsets(
    rows: DataFrame, keys: list[str], number: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each key's numbers into a bitset, computing ``extra_aggs`` per word."""
    return rows.groupBy(*keys, word_index(number)).agg(
        bit_or(bit_mask(number)).alias("bits"), *extra_aggs
    )


def without_numbers(
    rows: DataFrame, sets: DataFrame, keys: list[str], number: str
) -> DataFrame:
    """Return the rows whose number is not in their key's bitset. ``sets`` is read twice.

    If rows are unique by key and number, the join needs no salting: at most 64 share a join key.
    """
    return (
        rows.withColumn("word", word_index(number))
        .join(
            broadcast_if_small(sets.select(*keys, "word", "bits")),
            ["word", *keys],
            "left",
        )
        .filter(zero_if_null("bits").bitwiseAND(bit_mask(number)) == 0)
        .select(*rows.columns)
    )


def explode_runs() -> Column:
    """Explode a word into one ``(first, last)`` row per run of consecutive numbers."""
    bits = col("bits")

    def find_run_boundaries(shifted_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(bitwise_not(shifted_bits))
        positions = F.filter(
            sequence(lit(0), lit(63)), lambda i: getbit(boundary_bits, i) == 1
        )
        return transform(positions, lambda i: shiftleft("word", _BIT_INDEX_BITS) + i)

    starts = find_run_boundaries(shiftleft(bits, 1))
    ends = find_run_boundaries(shiftrightunsigned(bits, 1))
    return inline(arrays_zip(starts.alias("first"), ends.alias("last")))
