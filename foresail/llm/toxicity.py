"""Toxicity scoring with a factorization machine over hashed terms.

Terms are lowercased words and their stems. Each has a linear weight and a latent factor vector, and each pair of terms
in a text adds the dot product of their vectors to its log odds. These interactions let the model learn that an insult
combined with the name of a group is toxic even if neither is on its own, which a linear model cannot express.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foresail.llm.learning import (
    collect_features,
    minimize_with_adam,
    sample_labels,
    sigmoid,
    join_texts,
)
from foresail.llm.tables import add_up
from foresail.llm.text import (
    TERM_BYTE_CLASSES,
    TextBuffer,
    as_bytes,
    hash_to_buckets,
    build_count_matrix,
    normalize_text,
    map_text_batches,
    concat_ranges,
    iter_text_batches,
)
from foresail.session import checkpoint

_HASH_BITS = 20
# A stem is a byte prefix of a word. Stems let the model generalise to unseen word forms.
_STEM_LENGTHS = range(3, 9)
# In texts with more words than this, term counts are discounted by the square root of the length ratio.
_TYPICAL_WORDS = 300
# Upper bound on a term's scaled count, however often the term is repeated.
_SATURATION_COUNT = 3
# Number of words between passage starts. Each passage is two strides long.
_PASSAGE_STRIDE = 500
# Critical value of the G-test of independence at p = 0.0001.
_G_TEST_THRESHOLD = 15.1
_FACTOR_PENALTY = 3
_BATCH_SIZE = 256
# Magnitude of the log odds when the training data contains only one class.
_LOGIT_LIMIT = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine. ``columns`` maps each hash bucket to a row of ``weights`` and ``factors``, or to -1."""

    columns: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds, computing pairwise interactions as (square of the sum - sum of the squares) / 2."""
        interactions = ((features @ self.factors) ** 2).sum(axis=1) - features**2 @ (
            self.factors**2
        ).sum(axis=1)
        return self.bias + features @ self.weights + interactions / 2


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 8_000,
    max_terms: int = 1_536,
    n_factors: int = 8,
    steps: int = 600,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents drawn by ``sample_labels``, labelled 1 (toxic) or 0.

    The model uses at most ``max_terms`` hash buckets: the most discriminative ones, plus the most frequent ones,
    which may matter only in interactions. Unless both classes are present, every text gets the same score: nearly
    1 if all labels are 1, otherwise nearly 0.
    """
    sample_df = checkpoint(
        join_texts(sample_labels(documents, labels, label_col, max_examples), documents)
    )
    counts = add_up(
        sample_df.select(as_bytes("text").alias("text"), "label"),
        _count_terms,
        (3, 1 << _HASH_BITS),
    )
    columns = _select_terms(counts[0], counts[1:], max_terms)
    features, rows = collect_features(
        sample_df, partial(_extract_text_features, columns, int(columns.max()) + 1)
    )
    return _fit(
        columns,
        features,
        rows["label"].to_numpy() == 1,
        rows["weight"].to_numpy(),
        n_factors,
        steps,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that ``text`` is toxic.

    The score is the maximum over overlapping 1,000-word passages, so clean text cannot dilute a toxic passage.
    A null or empty text has no terms and gets the model's base rate. Identical texts get identical scores.
    """

    def predict_probabilities(texts: list[bytes]) -> pa.Array:
        features, passage_offsets = _extract_passage_features(
            model.columns, len(model.weights), texts
        )
        return pa.array(
            sigmoid(
                np.maximum.reduceat(model.log_odds(features), passage_offsets)
            ).round(12)
        )

    return documents.withColumn(
        "score", map_text_batches(predict_probabilities, "text", "double")
    )


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every word and stem, and the word count of each text."""
    buffer = TextBuffer([normalize_text(text) for text in texts])
    words = buffer.spans(TERM_BYTE_CLASSES)
    word_indices = [np.arange(len(words.owners))]
    term_keys = [buffer.hashes(words)]
    for length in _STEM_LENGTHS:
        eligible_indices = np.flatnonzero(words.lengths >= length)
        word_indices.append(eligible_indices)
        term_keys.append(buffer.heads(words.starts[eligible_indices], length))
    n_words = np.bincount(words.owners, minlength=len(texts))
    return (
        np.concatenate(word_indices),
        hash_to_buckets(np.concatenate(term_keys), _HASH_BITS),
        n_words,
    )


def _count_terms(batch: pa.RecordBatch, counts: np.ndarray) -> None:
    """Accumulate each bucket's document frequency and per-label counts, capped at ``_SATURATION_COUNT`` per text."""
    for label, label_counts in enumerate(counts[1:]):
        for texts in iter_text_batches(
            batch["text"].filter(batch["label"].to_numpy() == label)
        ):
            word_indices, buckets, n_words = _terms(texts)
            text_indices = np.repeat(np.arange(len(texts)), n_words)[word_indices]
            keys, term_counts = np.unique_counts(buckets * len(texts) + text_indices)
            np.add.at(counts[0], keys // len(texts), 1)
            np.add.at(
                label_counts,
                keys // len(texts),
                np.minimum(term_counts, _SATURATION_COUNT),
            )


def _select_terms(
    doc_freq: np.ndarray, label_counts: np.ndarray, max_terms: int
) -> np.ndarray:
    """Assign feature indices to the top buckets by G-test, reserving a fifth of ``max_terms`` for the most frequent.

    The test uses term counts because abusive terms tend to repeat. This identifies insults in languages with few
    labelled texts, where presence alone cannot distinguish them from the other words in those texts.
    """
    buckets = np.flatnonzero(doc_freq > 1)
    observed = label_counts[:, buckets]
    expected = np.outer(
        label_counts.sum(axis=1) / max(label_counts.sum(), 1), observed.sum(axis=0)
    )
    g_statistic = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=0
    )
    frequent = np.argsort(-doc_freq[buckets], kind="stable")[: max_terms // 5]
    discriminative = np.argsort(-g_statistic, kind="stable")[
        : max_terms - len(frequent)
    ]
    selected = buckets[
        np.union1d(
            frequent, discriminative[g_statistic[discriminative] > _G_TEST_THRESHOLD]
        )
    ]
    columns = np.full(1 << _HASH_BITS, -1, np.int32)
    columns[selected] = np.arange(len(selected))
    return columns


def _extract_text_features(
    columns: np.ndarray, n_columns: int, texts: list[bytes]
) -> np.ndarray:
    """Return training features ``[text][term]``. Labels apply to whole texts, so they are not split into passages."""
    word_indices, buckets, n_words = _terms(texts)
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    return _scale_term_counts(
        build_count_matrix(
            text_indices[word_indices], columns[buckets] + 1, len(texts), n_columns + 1
        )[:, 1:],
        n_words,
    )


def _extract_passage_features(
    columns: np.ndarray, n_columns: int, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return features ``[passage][term]`` and each text's first passage index. A passage sums two adjacent chunks."""
    word_indices, buckets, n_words = _terms(texts)
    n_chunks = np.maximum(-(-n_words // _PASSAGE_STRIDE), 2)
    chunk_offsets = np.cumsum(n_chunks) - n_chunks
    chunk_indices = (
        np.repeat(chunk_offsets, n_words) + concat_ranges(0, n_words) // _PASSAGE_STRIDE
    )
    counts = build_count_matrix(
        chunk_indices[word_indices], columns[buckets] + 1, n_chunks.sum(), n_columns + 1
    )[:, 1:]
    sizes = np.bincount(chunk_indices, minlength=len(counts))
    starts = concat_ranges(chunk_offsets, n_chunks - 1)
    features = _scale_term_counts(
        counts[starts] + counts[starts + 1], sizes[starts] + sizes[starts + 1]
    )
    return features, chunk_offsets - np.arange(len(texts))


def _scale_term_counts(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return counts / (
        counts / _SATURATION_COUNT
        + np.sqrt(np.maximum(n_words / _TYPICAL_WORDS, 1))[:, None]
    )


def _fit(
    columns: np.ndarray,
    features: np.ndarray,
    is_toxic: np.ndarray,
    weights: np.ndarray,
    n_factors: int,
    steps: int,
) -> ToxicityModel:
    """Minimise the logistic loss. A ridge penalty allows large weights only for terms much more frequent in one
    class, and a group lasso keeps a term's factors near zero unless its interactions improve on the linear fit.
    """
    rng = np.random.default_rng(0)
    n_rows, n_terms = features.shape
    if is_toxic.all() or not is_toxic.any():
        bias = np.array([_LOGIT_LIMIT if is_toxic.any() else -_LOGIT_LIMIT])
        return ToxicityModel(
            columns, bias, np.zeros(n_terms), np.zeros((n_terms, n_factors))
        )

    toxic_rate = is_toxic.mean()
    toxic_counts, clean_counts = (
        mask @ features / mask.mean() + 1 for mask in (is_toxic, ~is_toxic)
    )
    prior_variance = np.log(toxic_counts / clean_counts) ** 2 + 0.05
    initial = (
        [np.log(toxic_rate / (1 - toxic_rate))],
        np.zeros(n_terms),
        rng.normal(0, 0.02, (n_terms, n_factors)),
    )
    parameters = [np.array(values, np.float32) for values in initial]
    model = ToxicityModel(columns, *parameters)

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(n_rows, size=_BATCH_SIZE)
        batch = features[batch_indices]
        errors = (
            sigmoid(model.log_odds(batch)) - is_toxic[batch_indices]
        ) / _BATCH_SIZE
        d_factors = (
            batch.T @ (errors[:, None] * (batch @ model.factors))
            - (errors @ batch**2)[:, None] * model.factors
        )
        lasso = (
            _FACTOR_PENALTY
            * model.factors
            / (np.linalg.norm(model.factors, axis=1, keepdims=True) + 0.05)
        )
        ridge = model.weights / prior_variance
        return [
            errors.sum(keepdims=True),
            errors @ batch + ridge / n_rows,
            d_factors + lasso / n_rows,
        ]

    minimize_with_adam(parameters, compute_gradients, steps, rate=0.05)
    # The minority class is overrepresented in the sample, so correct the bias to the prior of all labelled documents.
    model.bias[0] += np.log(weights[is_toxic].mean() / weights[~is_toxic].mean())
    return model
