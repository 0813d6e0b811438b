"""Bradley-Terry quality classifier that learns to rank documents from pairwise preferences.

A document's *strength* is a linear function of its text features, and the probability that one document is preferred
to another is the sigmoid of their difference in strength. Strengths are only identified up to an additive constant,
so the rejection threshold is set at a quantile of the corpus-wide strength distribution.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresail.llm.learning import (
    collect_features,
    minimize_with_adam,
    sample_labels,
    sigmoid,
    join_texts,
)
from foresail.llm.quality_rules import compute_text_counts
from foresail.llm.tables import uniform
from foresail.llm.text import (
    WORD_BYTE_CLASSES,
    TextBuffer,
    hash_to_buckets,
    build_count_matrix,
    map_text_batches,
)
from foresail.session import checkpoint

# Score assigned to a document whose strength equals the quantile threshold.
PASS_THRESHOLD = 0.3

_WORD_BITS = 10
_LONG_WORD_LENGTH = 16
# Smoothing term added to the word count so that short texts do not produce extreme frequencies.
_PRIOR_WORDS = 20
_BYTES_PER_WORD = 6
# Histogram bins per unit of strength. Features and weights are bounded, so the number of bins is too.
_RESOLUTION = 256


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with feature weights and, if trained on labels, a good/bad decision boundary."""

    weights: np.ndarray
    boundary: float = -math.inf

    def strength(self, text: Column | str = "text") -> Column:
        """Compute the strength of the full text, treating null as empty."""
        return map_text_batches(
            lambda texts: pa.array(
                (_extract_features(texts) * self.weights).sum(axis=1)
            ),
            text,
            "double",
        )


def train_on_preferences(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = 4_000
) -> Ranker:
    """Train a ranker on distinct (``better_id``, ``worse_id``) pairs, sampled down to at most ``max_pairs``.

    Pairs with a null or unknown id are ignored. If no pairs remain, all documents get the same strength.
    """
    pairs = preferences.select("better_id", "worse_id").dropna().distinct()
    sample_key = uniform("better_id", "worse_id") * pairs.count()
    pairs = checkpoint(
        pairs.filter(sample_key < max_pairs)
        .orderBy(sample_key, *pairs.columns)
        .limit(max_pairs)
    )
    referenced_ids = pairs.select(
        F.explode(F.array(*pairs.columns)).alias("doc_id")
    ).distinct()
    features, rows = collect_features(
        join_texts(referenced_ids, documents), _extract_features
    )
    doc_ids = rows["doc_id"].to_numpy()
    pair_ids = np.array(sorted(pairs.collect())).reshape(-1, 2)
    return Ranker(
        _fit(
            features,
            *np.searchsorted(
                doc_ids, pair_ids[np.isin(pair_ids, doc_ids).all(axis=1)]
            ).T,
        )
    )


def train_on_labels(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 4_000,
    pairs_per_example: int = 16,
) -> Ranker:
    """Train a ranker on binary labels by randomly pairing good (1) and bad (0) documents.

    Uses at most ``max_examples`` labelled documents, drawn by ``sample_labels``. If either class is missing,
    all documents get the same strength and none is rejected.
    """
    sample = sample_labels(documents, labels, label_col, max_examples)
    features, rows = collect_features(join_texts(sample, documents), _extract_features)
    is_good = rows["label"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        return Ranker(np.zeros(features.shape[1]))
    rng = np.random.default_rng(0)
    better_idx, worse_idx = (
        rng.choice(np.flatnonzero(mask), pairs_per_example * len(mask))
        for mask in (is_good, ~is_good)
    )
    weights = _fit(features, better_idx, worse_idx)
    return Ranker(
        weights,
        _find_decision_threshold(
            (features @ weights).astype(float), is_good, rows["weight"].to_numpy()
        ),
    )


def rank_documents(
    documents: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``kept`` for each row, rejecting the bottom ``reject_fraction``.

    The score increases with strength from 0 to 1 and equals ``PASS_THRESHOLD`` at the cutoff (see
    ``compute_quantile_threshold``). Null texts are treated as empty, duplicate rows are counted separately, and all
    other columns are ignored.
    """
    strengths = checkpoint(
        documents.select("doc_id", ranker.strength().alias("strength"))
    )
    margin = F.col("strength") - compute_quantile_threshold(
        strengths, ranker, reject_fraction
    )
    score = PASS_THRESHOLD / (PASS_THRESHOLD + (1 - PASS_THRESHOLD) * F.exp(-margin))
    return strengths.withColumns({"score": score, "kept": margin >= 0})


def drop_rejected(
    documents: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> DataFrame:
    """Return the rows that ``rank_documents`` keeps, unchanged. Texts are scored twice to avoid shuffling them."""
    threshold = compute_quantile_threshold(
        documents.select(ranker.strength().alias("strength")), ranker, reject_fraction
    )
    return documents.filter(ranker.strength() >= threshold)


def compute_quantile_threshold(
    strengths: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> float:
    """Compute the ``reject_fraction`` quantile of the ``strength`` column from a histogram of all rows.

    Defaults to the fraction of the corpus below the decision boundary learned from labels. Rows tied at the
    quantile (to within 1/256) fall above the threshold, so no more than ``reject_fraction`` is ever rejected.
    """
    if reject_fraction is not None and not 0 <= reject_fraction <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    histogram = (
        strengths.groupBy(F.floor(F.col("strength") * _RESOLUTION)).count().collect()
    )
    if not histogram:
        return 0.0
    bins, counts = np.array(sorted(histogram)).T
    centres = (bins + 0.5) / _RESOLUTION
    cdf = np.cumsum(counts) / counts.sum()
    if reject_fraction is None:
        reject_fraction = cdf[centres < ranker.boundary].max(initial=0)
    n_below = np.searchsorted(cdf, reject_fraction, side="right")
    return float(
        np.r_[centres[0] - 2, centres, centres[-1] + 2][n_below : n_below + 2].mean()
    )


def _extract_features(texts: list[bytes]) -> np.ndarray:
    """Return square-root-scaled frequencies of bytes, word lengths, hashed words and three kinds of repetition."""
    buffer = TextBuffer(texts)
    counts = compute_text_counts(texts)
    words = buffer.spans(WORD_BYTE_CLASSES)
    hashes = buffer.hashes(words)
    is_adjacent_repeat = (np.diff(hashes) == 0) & (np.diff(words.owners) == 0)
    word_counts = np.column_stack(
        [
            build_count_matrix(
                words.owners,
                np.minimum(words.lengths, _LONG_WORD_LENGTH) - 1,
                len(texts),
                _LONG_WORD_LENGTH,
            ),
            build_count_matrix(
                words.owners,
                hash_to_buckets(hashes, _WORD_BITS),
                len(texts),
                1 << _WORD_BITS,
            ),
            np.bincount(words.owners[1:][is_adjacent_repeat], minlength=len(texts)),
            counts["n_repeat_words"],
            counts["n_dup_lines"],
        ]
    )
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    word_freqs = word_counts / (counts["n_words"][:, None] + _PRIOR_WORDS)
    byte_freqs = byte_counts / (
        byte_counts.sum(axis=1, keepdims=True) + _PRIOR_WORDS * _BYTES_PER_WORD
    )
    return np.sqrt(np.hstack([word_freqs, byte_freqs]))


def _fit(
    features: np.ndarray,
    better_idx: np.ndarray,
    worse_idx: np.ndarray,
    l2_penalty: float = 1e-4,
) -> np.ndarray:
    """Fit weights that minimize the L2-regularized logistic loss on ``features[better_idx] - features[worse_idx]``."""
    weights = np.zeros(features.shape[1], np.float32)

    def compute_gradients() -> list[np.ndarray]:
        strengths = features @ weights
        pair_grads = sigmoid(strengths[worse_idx] - strengths[better_idx]) / len(
            better_idx
        )
        strength_grads = np.bincount(
            worse_idx, pair_grads, len(features)
        ) - np.bincount(better_idx, pair_grads, len(features))
        return [strength_grads.astype(np.float32) @ features + l2_penalty * weights]

    minimize_with_adam(
        [weights], compute_gradients, steps=400 if len(better_idx) else 0, rate=0.3
    )
    return weights


def _find_decision_threshold(
    strengths: np.ndarray, is_good: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Bisect for the threshold that balances false positives and false negatives. Soft counts centre it in a gap."""
    low = strengths.min() - 20.0
    high = strengths.max() + 20.0
    for _ in range(40):
        mid = (low + high) / 2
        too_many_positives = (
            sample_weights @ (sigmoid(4 * (strengths - mid)) - is_good) > 0
        )
        low, high = (mid, high) if too_many_positives else (low, mid)
    return float(mid)
