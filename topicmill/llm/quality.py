"""Line-level quality filtering: drop non-prose lines, then documents that lose too much text.

All metrics are computed per row with built-in functions, so no shuffle is needed.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from topicmill.functions.evaluation import bind_once
from topicmill.llm.columns import (
    WORD_PATTERN,
    count_matches,
    extract_matches,
    pack_columns,
    unpack_columns,
    sanitized_text,
)

SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_MENU_SEPARATOR = r"\s[|>»›·•/]\s"
_ALL_CAPS = r"^(?=\P{Ll}*+$)(?:\P{Lu}*+\p{Lu}){20}"

# Phrases typical of cookie banners, page footers and placeholder text.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Link and button labels that appear alone on a line.
MENU_ITEMS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "skip to content",
)
LINE_DROP_REASONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Line and document thresholds. Lengths and text fractions are measured in code points."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_share: float = 0.5
    max_symbol_share: float = 0.1
    max_menu_item_length: int = 30
    max_boilerplate_length: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    menu_items: tuple[str, ...] = MENU_ITEMS


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, text statistics, ``clean_text`` and a ``kept`` flag for every row.

    A line is dropped for the first matching reason, and counted in ``n_<reason>_lines``:

    - navigation: a standalone menu item, or short items between separators such as ``|``;
    - boilerplate: a short line containing a boilerplate phrase;
    - punctuation: no sentence-ending punctuation, too many symbols, or all caps.

    Duplicates of earlier lines are also dropped; blank lines are preserved. ``base_failed`` is set
    if a document has too few words, or too many words covered by repeated trigrams. A document is
    kept unless ``base_failed`` is set or its ``lost_share`` exceeds the threshold.

    Null text is treated as empty and is not kept. Each row is evaluated independently and without
    truncation, so null ids and duplicate rows need no special handling. Other columns are ignored,
    and empty input produces empty output.
    """
    assessed = _with_quality_metrics(
        docs.select("doc_id", sanitized_text().alias("text")), rules
    )
    return assessed.drop("text")


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with cleaned text and all other columns."""
    passing_docs = _with_quality_metrics(
        pack_columns(docs, text=sanitized_text()), rules
    ).filter("kept")
    return unpack_columns(passing_docs, docs, nullif("clean_text", "text"))


def _with_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = col("text")
    word_stats = bind_once(extract_matches(text, WORD_PATTERN), _word_statistics)
    line_stats = bind_once(
        split(text, "\n"), lambda lines: _line_statistics(lines, rules)
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    removed_chars = F.length(text) - F.length("clean_text")
    return (
        docs.select("*", inline(array(word_stats)))
        .select("*", inline(array(line_stats)))
        .withColumn("n_symbols", count_matches(text, SYMBOL))
        .withColumn("lost_share", removed_chars / greatest(F.length(text), lit(1)))
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
    )


def _word_statistics(words: Column) -> Column:
    n_repeated = when(size(words) > 3, _words_in_repeated_windows(words)).otherwise(0)
    return struct(
        size(words).cast("bigint").alias("n_words"),
        F.length(concat_ws("", words)).cast("bigint").alias("word_chars"),
        n_repeated.cast("bigint").alias("n_repeat_words"),
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting makes equal trigrams adjacent, which avoids quadratic time on long texts. Trigrams are
    first sorted as integer keys that pack a hash and a start index. Only the few with matching
    hashes are then sorted and compared as text.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_key(start: Column) -> Column:
        return shiftleft(xxhash64(*trigram_at(start)), 32).bitwiseOR(start)

    def unpack_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("text"), start.alias("start")
        )

    keys = transform(sequence(lit(0), size(words) - 3), pack_key)
    candidates = transform(
        _filter_shared_prefixes(keys, lambda key: shiftright(key, 32)), unpack_key
    )
    starts = _filter_shared_prefixes(candidates, lambda candidate: candidate["text"])[
        "start"
    ]
    covered = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(covered))


def _filter_shared_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values that share their prefix with at least one other value."""

    def filter_sorted(sorted_values: Column) -> Column:
        def matches_neighbour(value: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (get_prefix(value) == prev_prefix) | (
                get_prefix(value) == next_prefix
            )

        return F.filter(sorted_values, matches_neighbour)

    return bind_once(sort_array(values), filter_sorted)


def _line_statistics(lines: Column, rules: QualityRules) -> Column:
    def summarise(drop_reasons: Column) -> Column:
        counts = (
            (size(drop_reasons) - size(array_remove(drop_reasons, reason))).alias(
                f"n_{reason}_lines"
            )
            for reason in LINE_DROP_REASONS
        )
        valid_lines = F.filter(lines, lambda _, index: drop_reasons[index].isNull())
        return struct(
            (size(lines) - size(_deduplicate_lines(lines)))
            .cast("bigint")
            .alias("n_dup_lines"),
            *counts,
            concat_ws("\n", _deduplicate_lines(valid_lines)).alias("clean_text"),
        )

    return bind_once(
        transform(lines, lambda line: _line_drop_reason(line, rules)), summarise
    )


def _deduplicate_lines(lines: Column) -> Column:
    """Keep the first occurrence of each line.

    Blank lines are temporarily suffixed with their index so that all of them are preserved.
    """

    def tag_if_blank(line: Column, index: Column) -> Column:
        return when(line.rlike(WORD_PATTERN), line).otherwise(
            concat_ws("\n", line, index)
        )

    distinct = array_distinct(transform(lines, tag_if_blank))
    return transform(distinct, lambda line: substring_index(line, "\n", 1))


def _line_drop_reason(line: Column, rules: QualityRules) -> Column:
    length = F.length(line)
    min_separators = greatest(lit(2), length / rules.max_menu_item_length)
    is_menu_item = line.rlike(
        rf"(?iU)^\W*+{_alternation_pattern(rules.menu_items)}\W*+$"
    )
    is_navigation = is_menu_item | (
        count_matches(line, _MENU_SEPARATOR) >= min_separators
    )
    has_boilerplate = lower(line).rlike(_alternation_pattern(rules.boilerplate_phrases))
    max_symbols = greatest(lit(2), length * rules.max_symbol_share)
    is_noisy = (count_matches(line, SYMBOL) > max_symbols) | line.rlike(_ALL_CAPS)
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_navigation, "navigation")
        .when((length <= rules.max_boilerplate_length) & has_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"
