"""Licence detection using a positional inverted index of rare words.

The first pass computes the document frequency of every word in the templates. Each template is
then indexed by its words with the highest inverse document frequency (IDF), along with their
offsets. Each occurrence of an indexed word in a document votes for the template start positions
it implies. Only positions with at least two votes are scored and checked for key phrases.

The index size depends only on the templates. Texts are tokenised once and never shuffled: both
passes read a staged table that contains only words from the template vocabulary.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat_ws,
    exists,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from topicmill.functions.evaluation import bind_once
from topicmill.llm.columns import (
    ascii_lower,
    nested_literal,
    extract_matches,
    sanitized_text,
)
from topicmill.llm.license_templates import TEMPLATES, LicenseTemplate
from topicmill.sources.scratch import stage_as_parquet

# List each character: Java regex matches such a class with one lookup but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_POSTINGS_SCHEMA = "map<string, array<struct<template int, offset int>>>"
_TEMPLATE_SCHEMA = """array<struct<label string, length int, slack int, phrases array<string>,
    words array<struct<word string, weight double>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    num_rare_words: int = 8,
    min_score: float = 0.75,
    slack: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``licenses`` for each row.

    Matches are ``(template, label, start, score)`` structs, sorted by template and then position.
    ``template`` is the template index, ``start`` is the zero-based word offset, and ``score`` is
    the IDF-weighted fraction of the template's words found. Words are runs of ASCII letters,
    digits and non-ASCII characters, with only A-Z lowercased.

    A template without key phrases matches wherever it occurs verbatim. A template with key phrases
    is indexed by ``num_rare_words`` words, which determine the match's start. Its match window is
    padded by ``slack`` words on each side, and must contain every phrase and reach ``min_score``.

    Null or empty texts have no words and no matches. Long texts are not truncated. Duplicate rows
    and null ids are scanned normally. Other columns are ignored. Empty input gives empty output.
    """
    if not templates or any(
        len(_tokenize(template.text)) < 2 for template in templates
    ):
        raise ValueError("there must be templates, and each needs at least two words")
    vocabulary = _distinct_words(
        [
            text
            for template in templates
            for text in (template.text, *_required_phrases(template))
        ]
    )
    tokenized = stage_as_parquet(_tokenize_documents(docs, templates, vocabulary))
    idf = _inverse_document_frequencies(tokenized, vocabulary)
    postings = _build_inverted_index(templates, idf, num_rare_words)
    specs = nested_literal(
        [_build_template_spec(template, idf, slack) for template in templates],
        _TEMPLATE_SCHEMA,
    )

    def find_matches(words: Column) -> Column:
        candidates = bind_once(_sorted_votes(words, postings), _candidate_positions)
        scored = transform(
            candidates, lambda candidate: _compared(words, candidate, specs)
        )
        accepted = F.filter(scored, lambda match: match["score"] >= min_score)
        return bind_once(accepted, lambda matches: _deduplicate_matches(matches, specs))

    return tokenized.select(
        "doc_id", "n_words", find_matches(col("words")).alias("licenses")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _distinct_words(texts: Sequence[str]) -> list[str]:
    return sorted({word for text in texts for word in _tokenize(text)})


def _required_phrases(template: LicenseTemplate) -> Sequence[str]:
    """Return the phrases that must occur verbatim for the template to match."""
    return template.key_phrases or (template.text,)


def _tokenize_documents(
    docs: DataFrame, templates: Sequence[LicenseTemplate], vocabulary: list[str]
) -> DataFrame:
    """Tokenise each row into ``n_words``, the vocabulary words ``present``, and ``words``.

    Out-of-vocabulary words are replaced with dashes to preserve word positions. A text that is
    missing a required word for every template cannot match, so its ``words`` array is empty.
    """
    required_words = [
        _distinct_words(_required_phrases(template)) for template in templates
    ]

    def build_summary(words: Column, present: Column) -> Column:
        may_match = exists(
            nested_literal(required_words, "array<array<string>>"),
            lambda required: forall(
                required, lambda word: array_contains(present, word)
            ),
        )
        masked = transform(
            words, lambda word: when(word.isin(vocabulary), word).otherwise("-")
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            present.alias("present"),
            when(may_match, masked).otherwise(array()).alias("words"),
        )

    def summarise(words: Column) -> Column:
        in_vocabulary = array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        )
        return bind_once(in_vocabulary, lambda present: build_summary(words, present))

    words = extract_matches(ascii_lower(sanitized_text()), _WORD_PATTERN)
    return docs.select("doc_id", inline(array(bind_once(words, summarise))))


def _inverse_document_frequencies(
    tokenized: DataFrame, vocabulary: list[str]
) -> dict[str, float]:
    """Compute smoothed IDF, using an empty sentinel word to count documents in the same pass."""
    doc_words = tokenized.select(explode(array_append("present", "")).alias("word"))
    counts = dict(doc_words.groupBy("word").count().collect())
    total = counts.get("", 0)
    return {
        word: 1 + math.log((1 + total) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[LicenseTemplate], idf: dict[str, float], num_rare_words: int
) -> dict[str, list[dict]]:
    """Index each template by its rarest words. Two are enough for an exact-match template."""
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        words = _tokenize(template.text)
        ranked = sorted(set(words), key=lambda word: (-idf[word], -len(word), word))
        rarest = ranked[: num_rare_words if template.key_phrases else 2]
        for offset, word in enumerate(words):
            if word in rarest:
                postings[word].append({"template": template_index, "offset": offset})
    return postings


def _build_template_spec(
    template: LicenseTemplate, idf: dict[str, float], slack: int
) -> dict:
    words = _tokenize(template.text)
    distinct_words = sorted(set(words))
    total_idf = sum(idf[word] for word in distinct_words)
    return {
        "label": template.label,
        "length": len(words),
        "slack": slack if template.key_phrases else 0,
        "phrases": [
            f" {' '.join(_tokenize(phrase))} " for phrase in _required_phrases(template)
        ],
        "words": [
            {"word": f" {word} ", "weight": idf[word] / total_idf}
            for word in distinct_words
        ],
    }


def _sorted_votes(words: Column, postings: dict[str, list[dict]]) -> Column:
    index = nested_literal(postings, _POSTINGS_SCHEMA)

    def votes_for_word(word: Column, position: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            start = position - posting["offset"]
            return struct(posting["template"].alias("template"), start.alias("start"))

        return when(word.isin(list(postings)), transform(index[word], build_vote))

    return sort_array(flatten(array_compact(transform(words, votes_for_word))))


def _candidate_positions(votes: Column) -> Column:
    """Return the first vote from each run of two or more equal votes."""
    return F.filter(
        votes,
        lambda vote, i: (vote == get(votes, i + 1))
        & ~vote.eqNullSafe(get(votes, i - 1)),
    )


def _compared(words: Column, candidate: Column, specs: Column) -> Column:
    """Build the scored match for a candidate. The score is null if a key phrase is missing."""
    spec = specs[candidate["template"]]
    start = greatest(candidate["start"] - spec["slack"], lit(0))
    end = candidate["start"] + spec["length"] + spec["slack"]
    passage = concat_ws(" ", lit(""), F.slice(words, start + 1, end - start), lit(""))

    def score_passage(passage: Column) -> Column:
        missing = F.filter(
            spec["words"], lambda entry: ~passage.contains(entry["word"])
        )
        score = aggregate(missing, lit(1.0), lambda acc, entry: acc - entry["weight"])
        return when(
            forall(spec["phrases"], lambda phrase: passage.contains(phrase)), score
        )

    return struct(
        candidate["template"].alias("template"),
        spec["label"].alias("label"),
        greatest(candidate["start"], lit(0)).cast("bigint").alias("start"),
        bind_once(passage, score_passage).alias("score"),
    )


def _deduplicate_matches(matches: Column, specs: Column) -> Column:
    """Drop matches that start within ``slack`` words of the same template's previous match.

    Words inserted into a licence notice make it match again at a slightly later offset.
    """

    def is_distinct(match: Column, i: Column) -> Column:
        previous = get(matches, i - 1)
        exceeds_slack = (
            match["start"] - previous["start"] > specs[match["template"]]["slack"]
        )
        return (i == 0) | (match["template"] != previous["template"]) | exceeds_slack

    return F.filter(matches, is_distinct)
