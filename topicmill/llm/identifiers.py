"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from topicmill.functions.evaluation import bind_once
from topicmill.llm.spans import find_spans


class IdentifierType(NamedTuple):
    """Detection rule for one type of PII.

    ``canonical`` normalises a pattern match so that mentions can be compared, or returns null if
    the match fails validation. ``clue`` is a prefilter regex; texts that don't match are skipped.
    """

    kind: str
    pattern: str
    canonical: Callable[[Column], Column] = lower
    clue: str = ""


def _canonicalize_ip_address(match: Column) -> Column:
    octets = transform(split(match, r"\."), lambda octet: octet.try_cast("int"))
    return when(forall(octets, lambda octet: octet <= 255), match)


def _canonicalize_card_number(match: Column) -> Column:
    def validate_digits(digits: Column) -> Column:
        def add_digit(acc: Column, pos_from_right: Column) -> Column:
            weighted = substring(digits, -pos_from_right, 1).cast("int") * (
                2 - pos_from_right % 2
            )
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        luhn_sum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(14, 19), when(luhn_sum % 10 == 0, digits))

    return bind_once(_extract_digits(match), validate_digits)


def _canonicalize_phone_number(match: Column) -> Column:
    return when(length(_extract_digits(match)).between(10, 15), _extract_digits(match))


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    IdentifierType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _canonicalize_ip_address,
        r"\.[0-9]",
    ),
    IdentifierType(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _canonicalize_card_number, "[0-9]"
    ),
    IdentifierType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _canonicalize_phone_number, r"\+"
    ),
)


def find_identifiers(
    text: Column, identifiers: Sequence[IdentifierType] = IDENTIFIER_TYPES
) -> Column:
    """Return ``(start, rank, end, kind, entity)`` for each mention, sorted by start, then rank.

    Each identifier type is matched independently, so mentions of different types may overlap.
    Matches that fail validation are dropped, and their substrings are not searched again.
    """

    def find_mentions(rank: int, identifier: IdentifierType) -> Column:
        def build_mention(match: Column) -> Column:
            entity = concat(
                lit(f"{identifier.kind}:"), identifier.canonical(match["value"])
            )
            return struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                lit(identifier.kind).alias("kind"),
                entity.alias("entity"),
            )

        candidates = transform(find_spans(text, identifier.pattern), build_mention)
        valid_mentions = F.filter(
            candidates, lambda mention: mention["entity"].isNotNull()
        )
        return when(text.rlike(identifier.clue), valid_mentions).otherwise(array())

    return sort_array(
        concat(*(find_mentions(*ranked_type) for ranked_type in enumerate(identifiers)))
    )
