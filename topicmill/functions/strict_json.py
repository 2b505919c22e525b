"""Strict (RFC 8259) parsing of JSON objects.

``from_json`` is too permissive for message validation: it ignores trailing text, coerces the
number 7 to "7" for a string field, and keeps only one entry when a key is duplicated.

Instead, syntax is validated on a copy with all strings blanked, followed by an end marker that
the input therefore cannot forge. Before values are parsed, every string is prefixed with a tag
character to distinguish it from other types. Objects are normalized to a *flat* form, without
nested content or unnecessary escapes, in which a regex matches exactly the entries for a key.

The parser only skips over nested values and never parses input keys as field names, so there is
no limit on depth or length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    format_string,
    from_json,
    get_json_object,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    when,
    zip_with,
)

from topicmill.functions.evaluation import bind_once
from topicmill.functions.numbers import BIGINT_PATTERN

_STRING_TAG = "s"
_UNLIMITED = str(2**31 - 1)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}

_WHITESPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\]++|\\(?s:.))*+'
_SCALAR = (
    r'(?:"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt])*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
)
_FLAT_ENTRY = rf'"[^"\\\x00-\x1f]*+"{_WHITESPACE}:{_WHITESPACE}{_SCALAR}{_WHITESPACE}'
_FLAT_OBJECT = rf"\A{_WHITESPACE}\{{{_WHITESPACE}(?:{_FLAT_ENTRY}(?:,{_WHITESPACE}{_FLAT_ENTRY})*+)?\}}{_WHITESPACE}\z"
_KEY_PREFIX = f'[{{,]{_WHITESPACE}"'
# Matches a tagged string, a nested value, or any other value in a re-serialized map of strings.
_QUOTED_VALUE = rf'("){_STRING_TAG}({_STRING_BODY}")|"([\[{{]){_STRING_BODY}"(?<=(.)")|"({_STRING_BODY})"'
_STRING_OR_MALFORMED_TAIL = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"|("(?s:.*))'
)
_UP_TO_PUNCTUATION = rf'\G((?:"{_STRING_BODY}"|[\[{{]{_WHITESPACE}[\]}}]|[^"\[\]{{}},:])*+)([\[\]{{}},:])'
_MARKER = "\x01"
# These replacements rewrite each non-empty object or array as a list of its keys and values.
_PUNCTUATION_REPLACEMENTS = {
    "{": '"{}","in":{"parts":[{"value":',
    "[": '"[]","in":{"parts":[{"value":',
    "}": "}]}",
    "]": "}]}",
    ",": '},{"value":',
    ":": '},{"value":',
}

_SURROGATE = r"u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_UP_TO_LONE_SURROGATE = (
    rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR}|\\(?!{_SURROGATE}).)*+)\\{_SURROGATE}"
)

# Patterns matching the start of a value, for use with `has_type_mismatch`.
STRING_VALUE_PATTERN = '"'
INTEGER_VALUE_PATTERN = rf"{BIGINT_PATTERN}{_WHITESPACE}[,}}]"


def starts_with_pattern(text: Column, pattern: str) -> Column:
    """Check whether the text starts with ``pattern``, ignoring leading JSON whitespace."""
    return text.rlike(rf"\A{_WHITESPACE}(?:{pattern})")


def replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogate escapes, which UTF-8 cannot encode, with U+FFFD."""
    replaced = regexp_replace(text, _UP_TO_LONE_SURROGATE, "$1\ufffd")
    return when(text.contains("\\u"), replaced).otherwise(text)


def is_flat_object(text: Column) -> Column:
    """Check whether the text is exactly one object already in flat form, without parsing it."""
    return text.rlike(_FLAT_OBJECT)


def is_single_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value, ignoring surrounding whitespace.

    Only a single value is valid both after an object key and as the contents of an array.
    """
    wrapped = format_string('{"a":%1$s,"b":[%1$s],"end":true}', _blank_strings(text))
    return from_json(wrapped, "end boolean", _STRICT_OPTIONS)["end"].isNotNull()


def starts_with_object(text: Column) -> Column:
    """Check whether the text starts with a complete, well-formed object, ignoring trailing text."""
    options = {**_STRICT_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    corrupt_record = from_json(_blank_strings(text), "corrupt string", options)[
        "corrupt"
    ]
    return starts_with_pattern(text, r"\{") & corrupt_record.isNull()


def flatten(text: Column) -> Column:
    """Convert the well-formed object at the start of the text to flat form."""
    serialized_parts = btrim(to_json(_parse_tagged_parts(text)), lit("[]"))
    entries = regexp_replace(
        serialized_parts, f'("{_STRING_BODY}"),("{_STRING_BODY}"|null)', "$1:$2"
    )
    return concat(
        lit("{"), regexp_replace(entries, _QUOTED_VALUE, "$1$2$3$4$5"), lit("}")
    )


def has_type_mismatch(flat: Column, expected_patterns: dict[str, str]) -> Column:
    """Check whether any given key has a non-null value that does not match its expected pattern."""
    mismatch_pattern = "|".join(
        f"{_build_key_pattern(name)}(?!null|{pattern})"
        for name, pattern in expected_patterns.items()
    )
    return flat.rlike(f"{_KEY_PREFIX}(?:{mismatch_pattern})")


def last_string(flat: Column, name: str) -> Column:
    """Return the last string value for key ``name`` (ignoring ASCII case), or an empty string."""
    raw_value = regexp_extract(
        flat, rf'\A(?s:.*){_KEY_PREFIX}{_build_key_pattern(name)}"({_STRING_BODY})', 1
    )
    unescaped = get_json_object(concat(lit('["'), raw_value, lit('"]')), "$[0]")
    return when(flat.contains("\\"), unescaped).otherwise(raw_value)


def last_integer(flat: Column, name: str) -> Column:
    """Return the last integer value for key ``name`` (ignoring ASCII case), or 0 if there is none."""
    digits = regexp_extract(
        flat, rf"\A(?s:.*){_KEY_PREFIX}{_build_key_pattern(name)}(-?[0-9]+)", 1
    )
    return coalesce(digits.try_cast("bigint"), lit(0))


def extract_entry_types(text: Column) -> Column:
    """Return an array of ``(field_name, json_type)`` for a well-formed object's top-level fields."""

    def describe_entry(tagged_name: Column, value: Column) -> Column:
        json_type = (
            when(value.isNull(), "null")
            .when(value.startswith(_STRING_TAG), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        name = substr(tagged_name, lit(len(_STRING_TAG) + 1))
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    def build_entries(parts: Column) -> Column:
        names = F.filter(parts, lambda _, i: i % 2 == 0)
        return zip_with(names, F.filter(parts, lambda _, i: i % 2 == 1), describe_entry)

    return bind_once(_parse_tagged_parts(text), build_entries)


def _build_key_pattern(name: str) -> str:
    return f'(?i:{name})"{_WHITESPACE}:{_WHITESPACE}'


def _blank_strings(text: Column) -> Column:
    """Replace each JSON string with an empty one. Malformed strings stay malformed."""
    return regexp_replace(text, _STRING_OR_MALFORMED_TAIL, '""$1')


def _tag_strings(text: Column) -> Column:
    # Parsing a number takes quadratic time, so truncate digit runs to 25 digits. This changes
    # neither whether the number is well-formed nor whether it is out of range.
    truncated = regexp_replace(
        text, f'("{_STRING_BODY}"?)|([0-9]{{25}})[0-9]++', "$1$2"
    )
    # The closing quote is optional so that an unterminated string is scanned only once.
    return regexp_replace(truncated, f'"({_STRING_BODY}"?)', f'"{_STRING_TAG}$1')


def _parse_tagged_parts(text: Column) -> Column:
    """Return alternating top-level keys and values, with strings tagged and containers emptied."""
    rewritten = regexp_replace(_tag_strings(text), _UP_TO_PUNCTUATION, f"$1{_MARKER}$2")
    for punctuation, replacement in _PUNCTUATION_REPLACEMENTS.items():
        rewritten = replace(rewritten, lit(_MARKER + punctuation), lit(replacement))
    root_object = regexp_replace(rewritten, rf'\A{_WHITESPACE}"\{{\}}","in":', "")
    parts = from_json(
        root_object, "parts array<struct<value string>>", _STRICT_OPTIONS
    )["parts"]
    return coalesce(parts["value"], array())
