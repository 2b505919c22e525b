"""Exact integer arithmetic and regex patterns for matching integers."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, pmod

INT_MAX = 2**31 - 1
BIGINT_MAX = 2**63 - 1


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity."""
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def zero_if_null(value: Column | str) -> Column:
    """Replace a null count or total with 0."""
    return coalesce(value, lit(0))


def build_digit_range_pattern(max_value: int) -> str:
    """Build a regex matching decimal integers from 0 to ``max_value``, allowing leading zeros."""
    digits = str(max_value)
    shorter_patterns = [f"[0-9]{{1,{len(digits) - 1}}}"] if len(digits) > 1 else []
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([*shorter_patterns, *same_length_patterns, digits])})"


BIGINT_PATTERN = f"(?:{build_digit_range_pattern(BIGINT_MAX)}|-{build_digit_range_pattern(BIGINT_MAX + 1)})"
