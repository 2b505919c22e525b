import numpy as np
import pytest

from tests.llm.corpora import create_docs_df, generate_words
from tests.support.compare import sort_rows, collect_sorted
from topicmill.llm import language_id
from topicmill.llm.ftrl import fit_temperature, softmax
from topicmill.llm.language_id import identify_languages, train_language_model

ALPHABETS = {"aa": "aeistnr", "bb": "aeistküö", "cc": "абвгдео", "dd": "水火木金土日月"}


def text(language: str, seed: int, count: int = 30) -> str:
    return " ".join(generate_words(seed, count, ALPHABETS[language]))


def generate_corpus(doc_ids: range) -> list[tuple]:
    return [
        (n, text(lang, n), lang)
        for n, lang in zip(doc_ids, list(ALPHABETS) * len(doc_ids))
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (900, None, "aa"),
        (901, "", "bb"),
        (902, "123", "aa"),
        (903, "a b", None),
    ]
    edge_cases += [(None, "c", "cc")]
    return train_language_model(
        create_docs_df(
            spark, generate_corpus(range(200)) + edge_cases + generate_corpus(range(4))
        )
    )


def test_classifies_held_out_and_edge_case_documents(spark, model):
    rows = generate_corpus(range(200, 300)) + [(None, text("cc", 0).upper(), "cc")]
    rows += [(1, text("bb", 1, 60_000), "bb")]
    rows += [(2, None, "und"), (3, "", "und"), *[(4, "12 € … 😀", "und")] * 2]
    predictions = identify_languages(
        create_docs_df(spark, [row[:2] for row in rows]), model
    ).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(
        (doc_id, lang) for doc_id, _, lang in rows
    )
    assert {row.score for row in predictions if row.lang_pred == "und"} == {0}
    assert min(row.score for row in predictions if row.doc_id in range(200, 300)) > 0.8
    assert min(row.score for row in predictions if row.lang_pred != "und") > 0.5


def test_regularization_produces_sparse_weights(model):
    seen_mask = model.idf < model.idf.max()
    assert 0 < np.mean(model.weights[seen_mask] != 0) < 0.5


def test_prediction_is_independent_of_chunk_size(model, monkeypatch):
    ambiguous_text = "tasei staie seita"
    unchunked_prediction = model.predict(ambiguous_text)
    monkeypatch.setattr(language_id, "CHARS_PER_STEP", 3)
    assert model.predict(ambiguous_text) == unchunked_prediction


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_empty_training_set_or_documents(spark):
    untrained_model = train_language_model(create_docs_df(spark, []))
    assert collect_sorted(
        identify_languages(create_docs_df(spark, [(1, "word")]), untrained_model)
    ) == [(1, "und", 0.0)]
    assert (
        identify_languages(create_docs_df(spark, []), untrained_model).collect() == []
    )
