import random
import re
from bisect import bisect_left, bisect_right
from itertools import accumulate

from tests.llm.corpora import ascii_lower, create_docs_df, generate_text, split_words
from tests.support.compare import sort_rows, collect_sorted
from topicmill.llm.repeated_spans import find_repeated_spans, remove_repeated_spans

PASSAGE = generate_text("passage", 60)


def brute_force_repeated_spans(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in rows:
        sentences = re.findall(r""".+?(?:[.!?]["')\]]?\s+|\n\s*|\Z)""", text, re.S)
        words = split_words(ascii_lower(text))
        boundaries = [
            0,
            *accumulate(len(split_words(sentence)) for sentence in sentences),
        ]
        spans, removed_indices, repeat_starts = set(), set(), set()
        for first_sentence in range(len(sentences)):
            for end_sentence in range(first_sentence + 1, len(sentences) + 1):
                n_words = boundaries[end_sentence] - boundaries[first_sentence]
                if n_words >= 30 or (
                    n_words >= 25 and end_sentence - first_sentence >= 3
                ):
                    spans.add(
                        (
                            boundaries[first_sentence],
                            n_words,
                            first_sentence,
                            end_sentence,
                        )
                    )
                    break
        for start in range(len(words) - 24):
            first_sentence = bisect_left(boundaries, start)
            end_sentence = bisect_right(boundaries, start + 25) - 1
            if end_sentence - first_sentence >= 3:
                spans.add((start, 25, first_sentence, end_sentence))
        for start, n_words, first_sentence, end_sentence in sorted(spans):
            span = tuple(words[start : start + n_words])
            if span in seen:
                removed_indices.update(range(first_sentence, end_sentence))
                repeat_starts.add(first_sentence)
            seen.add(span)
        remaining_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        results.append(
            (
                doc_id,
                len(repeat_starts),
                len(text) - len(remaining_text),
                remaining_text,
            )
        )
    return results


def test_random_sentence_sequences_match_brute_force(spark):
    rng = random.Random(0)
    endings = [".", "!", '?"', " é😀.", "\n", ")", "."]
    sentence_pool = [
        generate_text(n, rng.choice([1, 9, 14, 33]), 99)[:-1] + ending
        for n, ending in enumerate(endings)
    ]
    rows = [
        (
            n,
            "".join(
                sentence + rng.choice([" ", "\n\n"])
                for sentence in rng.choices(sentence_pool, k=n % 12)
            ),
        )
        for n in range(150)
    ]
    rows.append(
        (150, f"{generate_text('long', 100_000)} {generate_text('long', 50)} The end.")
    )
    assert collect_sorted(
        find_repeated_spans(create_docs_df(spark, rows))
    ) == brute_force_repeated_spans(rows)


def test_keeps_passage_in_lowest_doc_id_and_preserves_schema(spark, as_if_large):
    unchanged_rows = [(1, PASSAGE), (1, PASSAGE), (3, None), (4, "")]
    unchanged_rows += [(5, "Yes. No. So."), (6, "Yes. No. So.")]
    duplicate_rows = [(2, f" Before. {PASSAGE.upper()}\nAfter."), (None, PASSAGE)]
    docs = create_docs_df(spark, duplicate_rows + unchanged_rows)
    cleaned_df = remove_repeated_spans(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_chars") == sort_rows(
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in [*unchanged_rows, (2, " Before. After."), (None, "")]
    )


def test_removes_short_span_when_surrounding_words_also_repeat(spark):
    before = generate_text("before", 20, 20)
    short_span = generate_text("run", 12, 4)
    after = generate_text("after", 20, 20)
    edited_before = f"New {before}"
    edited_after = f"{after[:-1]} too."
    unrelated = generate_text("other", 20, 20)
    unchanged_rows = [
        (1, f"{before} {short_span} {after}"),
        (2, f"{generate_text(2, 20)} {short_span} {generate_text(-2, 20)}"),
    ]
    edited_rows = [
        (3, f"{edited_before} {short_span} {edited_after}"),
        (4, f"{unrelated} {short_span} {after[:-1]} so."),
    ]
    assert collect_sorted(
        find_repeated_spans(create_docs_df(spark, unchanged_rows + edited_rows)),
        "doc_id",
        "text",
    ) == [
        *unchanged_rows,
        (3, f"{edited_before} {edited_after}"),
        (4, f"{unrelated} {after[:-1]} so."),
    ]


def test_empty_input(spark):
    assert find_repeated_spans(create_docs_df(spark, [])).collect() == []
