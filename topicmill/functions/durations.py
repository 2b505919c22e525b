"""Format and parse the services' duration strings: ``750µs``, ``-2.5ms``, ``1m1.5s``, ``1h0m0s``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    rpad,
    rtrim,
    sort_array,
    struct,
    substring,
    transform,
    try_add,
    when,
)

from topicmill.functions.numbers import BIGINT_MAX, trunc_div
from topicmill.functions.times import HOUR, MILLISECOND, MINUTE, SECOND

# The maximum duration, 2^63 - 1 ns, used as the sentinel for a message with no timestamp.
NULL_DURATION_TEXT = "2562047h47m16.854775807s"
# The minimum duration, -2^63 ns.
MIN_DURATION_TEXT = "-2562047h47m16.854775808s"
# Nanoseconds per unit. "ms" precedes "m" so that patterns try it first.
_UNIT_NANOS = {
    "ns": 1,
    "µs": 10**3,
    "ms": 10**6,
    "s": 10**9,
    "m": 60 * 10**9,
    "h": 3600 * 10**9,
}

_TERM_PATTERN = rf"[0-9]++(?:\.[0-9]++)?(?:{'|'.join(_UNIT_NANOS)})"
DURATION_PATTERN = f"-?(?:{_TERM_PATTERN})++"
_SINGLE_SHORT_TERM_PATTERN = r"\A-?[0-9]{1,9}(?:\.[0-9]{1,9})?[nµm]?s\z"
_NANOS_TYPE = "decimal(38,0)"
_DIGITS_PER_GROUP = 18
_MAX_MICROS = BIGINT_MAX // 1000


def format_duration(micros: Column) -> Column:
    """Format signed microseconds as a duration string, or ``NULL_DURATION_TEXT`` for null.

    Values outside the supported range of about 292 years in either direction are clamped.
    """

    def format_decimal_term(amount: Column, unit_micros: int, unit: str) -> Column:
        fraction = substring((amount % unit_micros + unit_micros).cast("string"), 2, 6)
        number = concat(
            trunc_div(amount, unit_micros).cast("string"), lit("."), fraction
        )
        return concat(rtrim(rtrim(number, lit("0")), lit(".")), lit(unit))

    def format_leading_term(amount: Column, unit_micros: int, unit: str) -> Column:
        term = concat(trunc_div(amount, unit_micros).cast("string"), lit(unit))
        return when(abs_micros >= unit_micros, term).otherwise("")

    abs_micros = F.abs(micros)
    hms_text = concat(
        format_leading_term(abs_micros, HOUR, "h"),
        format_leading_term(abs_micros % HOUR, MINUTE, "m"),
        format_decimal_term(abs_micros % MINUTE, SECOND, "s"),
    )
    unsigned_text = (
        when(abs_micros == 0, "0s")
        .when(abs_micros < MILLISECOND, format_leading_term(abs_micros, 1, "µs"))
        .when(abs_micros < SECOND, format_decimal_term(abs_micros, MILLISECOND, "ms"))
        .otherwise(hms_text)
    )
    return (
        when(micros.isNull() | (micros > _MAX_MICROS), NULL_DURATION_TEXT)
        .when(micros < -_MAX_MICROS, MIN_DURATION_TEXT)
        .otherwise(concat(when(micros < 0, "-").otherwise(""), unsigned_text))
    )


def parse_duration_micros(text: Column) -> Column:
    """Parse text matching ``DURATION_PATTERN`` into microseconds, truncated toward zero.

    Returns null if the magnitude is at least ``NULL_DURATION_TEXT``. Fractions of any length are
    summed at full precision.
    """
    fast_path_nanos = _strip_unit(text).try_cast("decimal(18,9)") * _unit_nanos(text)
    sign = when(text.startswith("-"), -1).otherwise(1)

    def add_with_carry(acc: Column, digit_group: Column) -> Column:
        """Add a digit group, least significant first, keeping only the carry when the place changes."""
        nanos = acc["nanos"]
        base = lit(10**_DIGITS_PER_GROUP)
        carry = ((nanos - nanos % base) / base).cast(_NANOS_TYPE)
        subtotal = when(digit_group["place"] < acc["place"], carry).otherwise(nanos)
        return digit_group.withField(
            "nanos", try_add(subtotal, digit_group["nanos"]).cast(_NANOS_TYPE)
        )

    summed_micros = aggregate(
        sort_array(
            flatten(transform(_extract_all(text, _TERM_PATTERN), _split_digit_groups)),
            asc=False,
        ),
        struct(lit(0).alias("place"), lit(0).cast(_NANOS_TYPE).alias("nanos")),
        add_with_carry,
        lambda acc: when(
            acc["nanos"] < BIGINT_MAX, sign * trunc_div(acc["nanos"], 1000)
        ),
    )
    fast_path_micros = trunc_div(fast_path_nanos.cast("bigint"), 1000)
    return when(text.rlike(_SINGLE_SHORT_TERM_PATTERN), fast_path_micros).otherwise(
        summed_micros
    )


def _split_digit_groups(term: Column) -> Column:
    """Split a term into its integer part (``place`` 0) and fractional digit groups, scaled by the unit."""

    def build_digit_group(digits: Column, place: Column) -> Column:
        padded = when(place == 0, digits).otherwise(
            rpad(digits, _DIGITS_PER_GROUP, "0")
        )
        nanos = padded.cast("decimal(20,0)") * _unit_nanos(term)
        return struct(place.alias("place"), nanos.cast(_NANOS_TYPE).alias("nanos"))

    # A 20-digit value is already out of range, so any further digits can be ignored.
    integer_part = regexp_extract(term, r"\A0*([0-9]{1,20})", 1)
    fraction_groups = _extract_all(
        regexp_extract(term, r"\.([0-9]+)", 1), f".{{1,{_DIGITS_PER_GROUP}}}"
    )
    return transform(concat(array(integer_part), fraction_groups), build_digit_group)


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _strip_unit(term: Column) -> Column:
    return rtrim(term, lit("nµmsh"))


def _unit_nanos(term: Column) -> Column:
    unit_cases = (
        when(term.endswith(unit), nanos) for unit, nanos in _UNIT_NANOS.items()
    )
    return coalesce(*unit_cases).cast("decimal(13,0)")
