"""Language identification using logistic regression on TF-IDF character n-grams; see ``ftrl``.

Document frequencies are computed over all labelled documents. The weights and calibration
temperature are fitted on a bounded sample. Prediction is a single scan with no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topicmill.llm.columns import sanitized_text
from topicmill.llm.ftrl import Example, FtrlLearner, fit_temperature, softmax
from topicmill.llm.sampling import sample_training_data

UNDETERMINED = "und"
FEATURE_BITS, LONGEST_NGRAM = 18, 4
CHARS_PER_STEP = 2**18
_FEATURES = 2**FEATURE_BITS
_INTERCEPT = np.int32(_FEATURES)
_INTERCEPT_VALUE = np.float32(0.1)
_ODD = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_CALIBRATE_ONE_IN = 5
_EXCERPT_WORDS = (2, 8)


class LanguageModel(NamedTuple):
    """Language classifier. ``weights`` has shape ``(n_features + intercept, n_languages)``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties by sort order."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features, values = _compute_tf_idf(text, self.idf)
        logits = (values @ self.weights.take(features, axis=0)).astype(np.float64)
        probabilities = softmax(logits / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 5_000,
    max_chars: int = 10_000_000,
    learner: FtrlLearner = FtrlLearner(),
) -> LanguageModel:
    """Train a ``lang`` classifier on a sample capped at ``max_documents`` and ``max_chars`` total.

    One fifth of the sample is held out for temperature calibration. Full texts are augmented with
    short excerpts so that probabilities are also calibrated for short documents. Rows with a null
    ``lang`` are ignored, and rows with a null id or no text are not sampled.
    """
    valid_docs = labelled_docs.filter("lang IS NOT NULL")
    idf = _compute_idf(valid_docs)
    labels = valid_docs.select("doc_id", col("lang").cast("string").alias("label"))
    texts, text_languages = sample_training_data(
        valid_docs, labels, max_documents, max_chars
    )
    languages = sorted(set(text_languages))

    rng = np.random.default_rng(0)
    language_counts = dict.fromkeys(languages, 0)
    training_set: list[Example] = []
    calibration_set: list[Example] = []
    for text, language in zip(texts, text_languages):
        language_counts[language] += 1
        examples = (
            training_set
            if language_counts[language] % _CALIBRATE_ONE_IN
            else calibration_set
        )
        label = languages.index(language)
        examples += [
            (*_compute_tf_idf(passage, idf), label)
            for passage in (text, *_sample_excerpts(text, rng))
        ]

    weights = learner.fit(training_set, _FEATURES + 1, len(languages))
    logits = np.zeros((len(calibration_set), len(languages)))
    for i, (features, values, _) in enumerate(calibration_set):
        logits[i] = values @ weights[features]
    temperature = fit_temperature(
        logits, np.array([label for *_, label in calibration_set])
    )
    return LanguageModel(languages, idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its calibrated probability ``score`` for each row.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Long texts are not truncated. Predictions depend only on the text, so null ids
    and duplicate rows need no special handling. Other columns are ignored, and empty input produces
    no rows.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = zip(
                *(model.predict(text.as_py()) for text in batch["text"])
            )
            columns = [batch["doc_id"], pa.array(languages), pa.array(scores)]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        predict_batches, "doc_id bigint, lang_pred string, score double"
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition counts. The intercept slot counts all documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[_INTERCEPT] += len(batch)
            for text in batch["text"]:
                doc_freqs[_count_ngrams(text.as_py())[0]] += 1
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "documents": doc_freqs[features]})

    texts = docs.select(sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(
        count_doc_freqs, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + doc_freqs[_INTERCEPT]) / (1 + doc_freqs))).astype(
        np.float32
    )


def _compute_tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and L2-normalised sublinear TF-IDF values, plus the intercept."""
    features, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    values /= np.sqrt(values @ values)
    return np.append(features, _INTERCEPT), np.append(values, _INTERCEPT_VALUE)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-gram hashes and counts. Runs of ASCII non-letters collapse to one space."""
    normalized = f" {text} ".lower().encode().translate(_LETTERS_ONLY).decode()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    code_points = code_points[
        np.concatenate([[True], (code_points[1:] != 0x20) | (code_points[:-1] != 0x20)])
    ]
    if len(code_points) <= CHARS_PER_STEP:
        return np.unique(
            _hash_ngrams(code_points, len(code_points)), return_counts=True
        )
    counts = np.zeros(_FEATURES, np.int64)
    for start in range(0, len(code_points), CHARS_PER_STEP):
        chunk = code_points[start : start + CHARS_PER_STEP + LONGEST_NGRAM]
        counts += np.bincount(_hash_ngrams(chunk, CHARS_PER_STEP), minlength=_FEATURES)
    return np.flatnonzero(counts).astype(np.int32), counts[counts > 0]


def _hash_ngrams(code_points: np.ndarray, n_starts: int) -> np.ndarray:
    """Return feature indices for the n-grams starting in the first ``n_starts`` characters."""
    state = np.ones(len(code_points), np.uint32)
    hashes = []
    for offset in range(min(LONGEST_NGRAM, len(code_points))):
        state = (state[: len(code_points) - offset] + code_points[offset:]) * _ODD
        state ^= state >> np.uint32(15)
        hashes.append(state[:n_starts])
    return (np.concatenate(hashes) * _ODD >> np.uint32(32 - FEATURE_BITS)).view(
        np.int32
    )


def _sample_excerpts(text: str, rng: np.random.Generator) -> Iterator[str]:
    words = text.split()
    for length in _EXCERPT_WORDS:
        if len(words) > length:
            start = rng.integers(len(words) - length + 1)
            yield " ".join(words[start : start + length])
