"""Rule-based quality filtering using text statistics and a likelihood ratio against trusted text.

Unigrams and bigrams of terms and punctuation are hashed into buckets. One multinomial over the buckets models the
trusted documents and another the raw corpus. A document's ``log_ratio`` is the mean of ``log(p_trusted / p_raw)``
over its n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.llm.learning import sample_labels
from foresail.llm.tables import add_up
from foresail.llm.text import (
    LINE_BYTE_CLASSES,
    TERM_AND_PUNCTUATION_BYTE_CLASSES,
    WORD_BYTE_CLASSES,
    TextBuffer,
    as_bytes,
    hash_to_buckets,
    hash_ngrams,
    map_text_batches,
    iter_text_batches,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = bytes(
    byte for byte in range(256) if not WORD_BYTE_CLASSES[byte] or 0x80 <= byte < 0xC0
)
_REPEAT_WINDOW = 3
# Pseudocount added to each bucket's trusted and expected counts to limit the influence of rare n-grams.
_PRIOR_COUNT = 5


@dataclass(frozen=True)
class QualityRules:
    """Word count, repetition and log ratio thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.5


def fit_log_ratios(
    documents: DataFrame, trusted: DataFrame, max_trusted: int = 50_000, bits: int = 18
) -> np.ndarray:
    """Estimate the log ratio of trusted to raw probability for each of ``2 ** bits`` buckets in a single pass.

    The raw multinomial is fitted on all documents. The trusted one uses those whose ``doc_id`` is in ``trusted``,
    sampled down to at most ``max_trusted``. If there is no trusted text, all log ratios are 0.
    """
    trusted_sample = sample_labels(
        documents,
        trusted.select("doc_id", F.lit(1).alias("label")),
        "label",
        max_trusted,
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(trusted_sample.drop("weight")), "doc_id", "left"
    )

    def count_ngrams(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for label, label_counts in enumerate(counts):
            for texts in iter_text_batches(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                np.add.at(label_counts, _hash_ngrams_to_buckets(texts, bits)[1], 1)

    training_df = labelled.select(
        as_bytes("text").alias("text"), F.coalesce("label", F.lit(0)).alias("label")
    )
    other_counts, trusted_counts = add_up(training_df, count_ngrams, (2, 1 << bits))
    raw_counts = other_counts + trusted_counts
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log(
        (trusted_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT)
    ).astype(np.float32)


def apply_rules(
    documents: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``compute_text_counts`` columns, ``base_failed``, ``log_ratio`` and the ``kept`` flag to each row.

    A null text is treated as empty: all its metrics are 0 and it fails the minimum word count. Identical texts get
    identical results, a ratio equal to the threshold passes, and existing columns with the same names are overwritten.
    """
    bits = len(log_ratios).bit_length() - 1

    def compute_metrics(texts: list[bytes]) -> pa.Array:
        text_idx, buckets = _hash_ngrams_to_buckets(texts, bits)
        ngram_counts = np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
        columns = compute_text_counts(texts) | {
            "log_ratio": np.bincount(text_idx, log_ratios[buckets], len(texts))
            / ngram_counts
        }
        return pa.record_batch(columns).to_struct_array()

    metrics = map_text_batches(
        compute_metrics,
        "text",
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_COLUMNS)}, log_ratio: double>",
    )
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics["log_ratio"] >= rules.min_log_ratio),
    }
    return documents.withColumns(
        {name: metrics[name] for name in COUNT_COLUMNS}
        | flags
        | {"log_ratio": metrics["log_ratio"]}
    )


def compute_text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Count each text's words, code points in words, markup symbols, non-blank lines that duplicate an earlier line,
    and words covered by a repeated trigram. Words and lines are compared by their 64-bit hashes.
    """
    buffer = TextBuffer(texts)
    words = buffer.spans(WORD_BYTE_CLASSES)
    lines = buffer.spans(LINE_BYTE_CLASSES)

    ngram_starts, ngram_hashes = hash_ngrams(
        buffer.hashes(words), words.owners, _REPEAT_WINDOW
    )
    in_repeated_ngram = np.zeros(len(words.owners), bool)
    for ngram_idx in _find_duplicate_pairs(ngram_hashes, words.owners[ngram_starts]):
        in_repeated_ngram[ngram_starts[ngram_idx, None] + np.arange(_REPEAT_WINDOW)] = (
            True
        )

    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.starts + lines.lengths
    )
    _, duplicate_line_idx = _find_duplicate_pairs(
        buffer.hashes(lines)[has_words], lines.owners[has_words]
    )
    return {
        "n_words": np.bincount(words.owners, minlength=len(texts)),
        "word_chars": np.array(
            [len(text.translate(None, _NON_WORD_CHAR_BYTES)) for text in texts]
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts]
        ),
        "n_dup_lines": np.bincount(
            lines.owners[has_words][duplicate_line_idx], minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(
            words.owners[in_repeated_ngram], minlength=len(texts)
        ),
    }


def _find_duplicate_pairs(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of duplicate hashes within each text; n equal hashes yield n - 1 pairs that cover them all."""
    keys = hashes + text_idx.view(np.uint64)
    order = np.argsort(keys)
    match_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[match_idx], order[match_idx + 1]


def _hash_ngrams_to_buckets(
    texts: list[bytes], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each unigram and bigram. Case is kept, since all caps signals low quality."""
    buffer = TextBuffer(texts)
    tokens = buffer.spans(TERM_AND_PUNCTUATION_BYTE_CLASSES)
    unigrams = buffer.hashes(tokens)
    bigram_starts, bigrams = hash_ngrams(unigrams, tokens.owners, 2)
    return np.concatenate(
        [tokens.owners, tokens.owners[bigram_starts]]
    ), hash_to_buckets(np.concatenate([unigrams, bigrams]), bits)
