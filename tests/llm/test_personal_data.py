"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

from tests.llm.corpora import create_docs_df, generate_words, generate_text
from tests.support.compare import sort_rows, collect_sorted
from topicmill.llm.personal_data import find_personal_data, sanitize
from topicmill.llm.queries import personal_data_spans

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def expected_base_columns(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_idx, f"{pii_type}:{match.start()}:{match.end()}")
        for rule_idx, (pii_type, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = (
        sum(span[1] == rule_idx for span in spans) for rule_idx in range(len(PII_RULES))
    )
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_pii_spans_match_brute_force(spark, tmp_path):
    fragments = [
        CARD_NUMBER,
        "a@b.c",
        "10.0.0.255",
        "+1 (555) 010-0199",
        *"_@.- 07😀\n",
    ]
    rows = [
        *((n, "".join(random.Random(n).choices(fragments, k=25))) for n in range(150)),
        *[(200, "\ufeffa@b.c_d@e.f 1.2.3.256 1.2.3.4.5 0000000000001.2.3.4")] * 2,
        (None, f"+{CARD_NUMBER}@x.y"),
        (201, None),
        (202, ""),
    ]
    create_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = personal_data_spans(spark, str(tmp_path)).drop("spans")
    assert collect_sorted(result_df) == sort_rows(
        (doc_id, *expected_base_columns(text)) for doc_id, text in rows
    )


def test_quasi_identifiers_are_generalized_or_redacted(spark, as_if_large):
    def build_letter(seed: int, surname: str, town: str, address: str) -> str:
        return f"😀 Write to {surname} of {town} at {address} today. {generate_text(seed, 40)} Ask {surname}."

    # The surname shares its prefix with other words in the corpus; the town does not.
    non_pii_rows = [
        (10 + n, f"Write to the market of today at noon. {generate_text(n, 40)}")
        for n in range(20)
    ]
    pii_rows = [
        (n, build_letter(n, "Marzipanov", "Qxbury", "m@example.org")) for n in range(3)
    ]
    duplicate_rows = [(3, build_letter(3, "Lonely", "Once", CARD_NUMBER))] * 3
    edge_cases = [(None, "Host 10.0.0.1"), (4, None), (5, "")]
    docs = create_docs_df(spark, non_pii_rows + pii_rows + duplicate_rows + edge_cases)

    sanitized_df = sanitize(docs)
    assert sanitized_df.dtypes == docs.dtypes
    expected = [
        *non_pii_rows,
        *((n, build_letter(n, "mar*", "[REDACTED]", "[EMAIL]")) for n in range(3)),
        *[(3, build_letter(3, "lon*", "[REDACTED]", "[CARD]"))] * 3,
        (None, "Host [IP]"),
        *edge_cases[1:],
    ]
    assert collect_sorted(
        sanitized_df, "doc_id", "text", "n_chars", "spans"
    ) == sort_rows(
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in expected
    )


def test_masks_name_cooccurring_with_email_in_single_document(spark):
    non_pii_rows = [
        (n, f"Write to the market of town {n} at noon.") for n in range(1, 100)
    ]
    non_pii_rows.append((100, "A rare word, posthaste."))
    pii_row = (0, "Write posthaste to Marzipanov of Qxbury at m@example.org")
    assert collect_sorted(
        sanitize(create_docs_df(spark, [pii_row, *non_pii_rows])), "doc_id", "text"
    ) == sort_rows(
        [(0, "Write posthaste to mar* of [REDACTED] at [EMAIL]"), *non_pii_rows]
    )


def test_masks_name_regardless_of_distance_from_email(spark):
    body = generate_text("body", 60)

    def build_letters(surname: str, town: str, address: str) -> list[tuple]:
        adjacent_town_rows = [
            (n, f"{surname}: {body} {town} {address}{'.' * n}") for n in range(3)
        ]
        return adjacent_town_rows + [
            (n, f"{surname}, {town}: {body} {address}{'.' * n}") for n in range(3, 10)
        ]

    non_pii_rows = [(n, f"The market: {body}") for n in range(10, 100)]
    docs = create_docs_df(
        spark, build_letters("Marzipanov", "Qxbury", "m@example.org") + non_pii_rows
    )
    expected = build_letters("mar*", "[REDACTED]", "[EMAIL]") + non_pii_rows
    assert collect_sorted(sanitize(docs), "doc_id", "text") == sort_rows(expected)


def test_quasi_identifier_masking_matches_brute_force(spark):
    rng = random.Random(0)
    vocabulary = generate_words("terms", 400, "abcdefg") + ["ab", "abc"]
    addresses = [f"u{n}@example.org" for n in range(60)]
    corpus, doc_ids_by_term = [], defaultdict(set)
    for _ in range(200):
        person_ids = rng.sample(range(len(addresses)), rng.choice([0, 0, 0, 1, 2]))
        words = rng.sample(vocabulary[:350], 5) + [
            vocabulary[-1 - n] for n in person_ids
        ]
        corpus += [(words, [addresses[n] for n in person_ids])] * rng.choice(
            [1, 1, 1, 2]
        )
    for doc_id, (words, entities) in enumerate(corpus):
        for term in [
            *words,
            *entities,
            *(f"{word[:3]}*" for word in words if len(word) > 3),
        ]:
            doc_ids_by_term[term].add(doc_id)

    def reveals_entity(term: str, entity: str) -> bool:
        prior = len(doc_ids_by_term[entity]) / (len(corpus) + 1)
        posterior = (
            len(doc_ids_by_term[term] & doc_ids_by_term[entity]) + prior / 2
        ) / (len(doc_ids_by_term[term]) + 0.5)
        return math.log(posterior / prior) / -math.log(prior) > 0.9

    def mask_word(word: str, entities: list[str]) -> str:
        forms = [word, f"{word[:3]}*"] if len(word) > 3 else [word]
        safe_forms = (
            form
            for form in forms
            if not any(reveals_entity(form, entity) for entity in entities)
        )
        return next(safe_forms, "[REDACTED]")

    texts = [" ".join(words + entities) for words, entities in corpus]
    expected = [
        " ".join(
            [mask_word(word, entities) for word in words] + ["[EMAIL]"] * len(entities)
        )
        for words, entities in corpus
    ]
    sanitized_df = sanitize(create_docs_df(spark, list(enumerate(texts))))
    assert collect_sorted(sanitized_df, "doc_id", "text") == sort_rows(
        enumerate(expected)
    )
    assert all(marker in " ".join(expected) for marker in ["*", "[REDACTED]"])


def test_handles_overlapping_spans_long_tokens_and_many_matches(spark):
    long_tokens = f"{'1' * 200_000}.5 {'a' * 200_000} @ "
    addresses = " é ".join(f"u{n}@example.org" for n in range(5_000))
    overlapping_pii = "Dial +1 555 010 0199@x.org, or 1.2.3.4@x.org"
    docs = create_docs_df(spark, [(1, long_tokens + addresses), (2, overlapping_pii)])
    assert collect_sorted(sanitize(docs), "doc_id", "text") == [
        (1, long_tokens + " é ".join(["[EMAIL]"] * 5_000)),
        (2, "Dial [PHONE][EMAIL], or [EMAIL]"),
    ]


def test_empty_input(spark):
    assert find_personal_data(create_docs_df(spark, [])).collect() == []
