import math
import random
import re

import pytest

from tests.llm.corpora import ascii_lower, create_docs_df, generate_text
from tests.support.compare import sort_rows, collect_sorted
from topicmill.llm.license_templates import NOTICES, LicenseTemplate
from topicmill.llm.licenses import _WORD_PATTERN, scan_licenses
from topicmill.llm.queries import license_labels

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICE_BY_LABEL = {template.label: template.text for template in NOTICES}


def expected_base_columns(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_mention_positions_match_brute_force(spark, tmp_path):
    fragments = ["Under the", "MIT_license", "apache License,", "version", "2.0"]
    fragments += ["CC", "by", "-NC", "é"]
    rows = [
        *((n, " ".join(random.Random(n).choices(fragments, k=300))) for n in range(40)),
        *[(50, "CC BY-NC cc by nc")] * 2,
        (None, "license under the MIT license"),
        (51, "under the mit licenseé, apache license version 20"),
        (52, None),
        (53, ""),
        (54, generate_text("long", 50_000) + " Under the MIT License"),
    ]
    create_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labeled_df = license_labels(spark, str(tmp_path))
    expected = sort_rows(
        (doc_id, *expected_base_columns(text)) for doc_id, text in rows
    )
    assert collect_sorted(labeled_df.drop("labels", "score")) == expected


def test_word_pattern_without_ranges_matches_reference_tokenization(spark, tmp_path):
    assert "-" not in _WORD_PATTERN
    codepoints = [*range(0x180), 0x2028, 0x212A, 0xFFFD, 0x1F600]
    rows = [
        (codepoint, f"CC{chr(codepoint)}BY NC {chr(codepoint)}")
        for codepoint in codepoints
    ]
    create_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labeled_df = license_labels(spark, str(tmp_path)).drop("labels", "score")
    assert collect_sorted(labeled_df) == [
        (codepoint, *expected_base_columns(text)) for codepoint, text in rows
    ]


def test_notice_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    edited_notice = NOTICE_BY_LABEL["mit"].replace(
        "any person", "any natural or legal person"
    )
    edited_notice = edited_notice.replace("copy", "print")
    texts = [
        f"{generate_text(1, 30)} {edited_notice} {generate_text(2, 30)}",
        NOTICE_BY_LABEL["mit"].replace("is hereby granted", "is hereby not granted"),
        "Permission is hereby granted, free of charge, to park here without restriction.",
        *NOTICE_BY_LABEL.values(),
    ]
    results = (
        scan_licenses(create_docs_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    [match] = results[0].licenses
    assert match.label == "mit" and match.start in (30, 33) and 0.9 < match.score < 1
    assert results[1].licenses == results[2].licenses == []
    for label, row in zip(NOTICE_BY_LABEL, results[3:]):
        assert {(match.label, match.score) for match in row.licenses} == {(label, 1.0)}


def test_input_is_scanned_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = create_docs_df(spark, [(1, "under the MIT License"), (2, None)]).select(
        "doc_id", "text"
    )
    result_df = scan_licenses(docs.mapInArrow(count_rows, docs.schema))
    assert collect_sorted(result_df, "doc_id", "n_words", "licenses.label") == [
        (1, 4, ["mit"]),
        (2, 0, []),
    ]
    assert rows_read.value == 2


def test_idf_weights_include_non_matching_rows(spark):
    # The key phrase contains a word that is not in the template text.
    template = LicenseTemplate("own", "free to share widely", ("to share alike",))
    rows = [
        *[(1, "so free to share alike")] * 2,
        (None, "free to share, not alike"),
        (2, "widely"),
        (2, None),
        (3, ""),
    ]
    common_idf, rare_idf = (
        1 + math.log((1 + 6) / (1 + doc_freq)) for doc_freq in (3, 1)
    )
    expected_score = pytest.approx(3 * common_idf / (3 * common_idf + rare_idf))
    result_df = scan_licenses(create_docs_df(spark, rows), [template], min_score=0.5)
    assert collect_sorted(
        result_df, "doc_id", "n_words", "licenses.start", "licenses.score"
    ) == [
        (None, 5, [], []),
        *[(1, 5, [1], [expected_score])] * 2,
        (2, 0, [], []),
        (2, 1, [], []),
        (3, 0, [], []),
    ]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(create_docs_df(spark, []), [LicenseTemplate("mit", "MIT")])


def test_empty_input(spark):
    assert scan_licenses(create_docs_df(spark, [])).collect() == []
