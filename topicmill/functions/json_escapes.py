"""JSON string escaping for the wire format, which differs from ``to_json`` escaping."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

from topicmill.functions.text import printable_ascii_class

# Characters escaped in addition to quotes and backslashes: control characters and those that
# are unsafe in HTML or JavaScript. Any without a short escape use \u with lowercase hex.
_UNSAFE_CHARACTERS = [*map(chr, range(0x20)), "<", ">", "&", "\u2028", "\u2029"]
_SHORT_ESCAPES = {"\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t"}
_ALL_SAFE_PATTERN = (
    rf"\A(?:{printable_ascii_class('<>&')}+|[^\x00-\x7e\u2028\u2029])*+\z"
)


def escape_quotes(text: Column) -> Column:
    """Escape backslashes and double quotes for use inside a quoted string."""
    backslashes_escaped = replace(text, lit("\\"), lit("\\\\"))
    return replace(backslashes_escaped, lit('"'), lit('\\"'))


def escape_unsafe(document: Column) -> Column:
    """Escape unsafe characters in a JSON document that has no whitespace between tokens.

    In such a document they can only occur inside strings, so one check covers all fields.
    """

    def escape_char(text: Column, char: str) -> Column:
        escape_sequence = _SHORT_ESCAPES.get(char, f"\\u{ord(char):04x}")
        return replace(text, lit(char), lit(escape_sequence))

    escaped = reduce(escape_char, _UNSAFE_CHARACTERS, document)
    return when(document.rlike(_ALL_SAFE_PATTERN), document).otherwise(escaped)
