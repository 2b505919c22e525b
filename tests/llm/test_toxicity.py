"""Tests for toxicity classification. All "toxic" words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import create_docs_df, create_df, generate_words
from tests.support.compare import collect_sorted
from topicmill.llm import text_cnn
from topicmill.llm.sampling import sample_training_data
from topicmill.llm.toxicity import assess_toxicity, calibrate_thresholds

VOCABULARY = generate_words("plain", 300)
INSULTS = generate_words("rude", 6)


def create_labels_df(spark, rows):
    return create_df(spark, rows, {"doc_id": pa.int64(), "toxic": pa.int32()})


def generate_comment(rng: random.Random, *phrases: str, length: int = 40) -> str:
    words = rng.choices(VOCABULARY, k=length)
    for phrase in phrases:
        words.insert(rng.randint(0, len(words)), phrase)
    return " ".join(words)


def test_classifies_held_out_and_edge_case_documents(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_comment(rng, *rng.sample(INSULTS, 2 * (n % 4 == 0))), "xx")
        for n in range(400)
    ]
    toxic_text = " ".join(INSULTS[:3]).upper() + "!"
    rows += [
        (400, f"{generate_comment(rng, length=50_000)} {toxic_text}"),
        (401, None),
        (402, ""),
        (None, toxic_text),
    ]
    rows += [rows[0]]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (300, None),
        (None, 1),
        (999, 1),
    ]

    predictions = assess_toxicity(
        create_docs_df(spark, rows), create_labels_df(spark, labels)
    ).collect()
    assert len(predictions) == len(rows)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert {row.doc_id for row in predictions if row.flagged} == {
        None,
        *range(0, 401, 4),
    }


def test_wide_conv_filters_learn_word_order():
    rng = random.Random(0)
    texts = [
        generate_comment(rng, "go away" if n % 2 else "away go", length=6)
        for n in range(3000)
    ]
    encoded = list(text_cnn.encode(pa.array(texts)))
    labels = np.arange(len(texts)) % 2
    model = text_cnn.fit(encoded[:2500], labels[:2500])
    predictions = [model.probability(text) >= 0.5 for text in encoded[2500:]]
    assert np.mean(predictions == labels[2500:]) > 0.95


def test_score_is_independent_of_chunk_size(monkeypatch):
    [encoded_text] = text_cnn.encode(
        pa.array([generate_comment(random.Random(0), length=500)])
    )
    model = text_cnn.fit([], np.array([], np.int64))
    unchunked_score = model.probability(encoded_text)
    monkeypatch.setattr(text_cnn, "WORDS_PER_STEP", 2)
    assert model.probability(encoded_text) == pytest.approx(unchunked_score)


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "shy": (0.1, 0.305),
        "bold": (0.705, 0.9),
        "even": (0.2, 0.8),
        None: (0.1, 0.2),
    }
    cases = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 10
    cases += [("rare", 0.1, 1), ("rare", 0.0, 0)]
    schema = {
        "doc_id": pa.int64(),
        "lang": pa.string(),
        "score": pa.float64(),
        "toxic": pa.int32(),
    }
    scored_df = create_df(spark, [(n, *case) for n, case in enumerate(cases)], schema)
    thresholds_df = calibrate_thresholds(
        scored_df.drop("toxic"), scored_df.select("doc_id", "toxic")
    )
    assert collect_sorted(thresholds_df) == [
        ("bold", 0.71),
        ("even", 0.5),
        ("shy", 0.3),
    ]


def test_sampling_respects_limits_and_favors_minority_class(spark):
    docs = create_docs_df(spark, [(n, f"text {n:05}") for n in range(2000)])
    labels_df = docs.selectExpr("doc_id", "doc_id % 100 = 0 AS label")
    texts, labels = sample_training_data(
        docs, labels_df, max_documents=100, max_chars=10**6
    )
    assert (len(texts), sum(labels)) == (100, 20)
    char_limited_texts, _ = sample_training_data(
        docs.repartition(5), labels_df, max_documents=100, max_chars=305
    )
    assert len(char_limited_texts) == 30 and set(char_limited_texts) < set(texts)


def test_empty_labels_or_documents(spark):
    result_df = assess_toxicity(
        create_docs_df(spark, [(1, " ".join(VOCABULARY))]), create_labels_df(spark, [])
    )
    assert collect_sorted(result_df, "doc_id", "flagged") == [(1, False)]
    assert (
        assess_toxicity(
            create_docs_df(spark, []), create_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
