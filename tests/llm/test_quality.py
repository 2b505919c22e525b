import random
from collections import Counter

import pytest

from tests.llm.corpora import create_docs_df, generate_text, split_words
from tests.support.compare import sort_rows, collect_sorted
from topicmill.llm.quality import assess_quality, clean_documents

CLEAN_TEXT = generate_text("good", 60)
NAV_MENU = "Home | News | Sport | Weather"
JUNK_LINES = [
    NAV_MENU,
    "Read more",
    "This site uses cookies.",
    "a heading",
    "win$$$ big### now!",
    CLEAN_TEXT,
]
ROWS = [
    (1, CLEAN_TEXT),
    (1, CLEAN_TEXT),
    (2, "\n".join([CLEAN_TEXT, "", *JUNK_LINES, "", "It ends. Really"])),
    (3, f"{CLEAN_TEXT}\n{generate_text('shouted', 70).upper()}"),
    (4, generate_text("short", 49)),
    (5, "Buy it now. " * 30),
    (6, None),
    (7, ""),
    (8, " \t\r\n\x0b\x0c"),
    (9, "a a a"),
    (10, "a a a a \xa0😀\n \n \nx\nx\nx "),
    (11, generate_text("long", 60_000) + " " + generate_text("long", 5_000)),
    (None, generate_text("anonymous", 50)),
    *((100 + n, "".join(random.Random(n).choices("ab#< \n", k=80))) for n in range(30)),
]


def expected_quality_stats(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def assessed(spark):
    return assess_quality(create_docs_df(spark, ROWS)).cache()


def test_statistics_match_brute_force(assessed):
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert collect_sorted(assessed, *columns) == sort_rows(
        (doc_id, *expected_quality_stats(text)) for doc_id, text in ROWS
    )


def test_junk_lines_are_removed_and_counted_per_rule(assessed):
    [row] = assessed.filter("doc_id = 2").collect()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.clean_text == f"{CLEAN_TEXT}\n\n\nIt ends. Really"


def test_rejects_document_when_most_text_is_removed(assessed):
    [row] = assessed.filter("doc_id = 3").collect()
    assert (row.base_failed, row.kept) == (False, False)
    assert row.lost_share == pytest.approx(1 - len(CLEAN_TEXT) / len(ROWS[3][1]))


def test_cleaning_preserves_schema_and_updates_n_chars(spark):
    docs = create_docs_df(
        spark,
        [*ROWS[:2], (2, f"{NAV_MENU}\n{CLEAN_TEXT}"), *ROWS[3:9], (None, CLEAN_TEXT)],
    )
    cleaned_df = clean_documents(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_chars", "kept") == [
        (doc_id, CLEAN_TEXT, len(CLEAN_TEXT), "extra") for doc_id in (None, 1, 1, 2)
    ]


def test_empty_input(spark):
    assert assess_quality(create_docs_df(spark, [])).collect() == []
