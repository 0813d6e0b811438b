"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over a window's byte embeddings
and max-pooled, and a softmax layer turns the pooled features into language probabilities. A text's probabilities are
the average over all its windows, weighted by letter count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresail.llm.learning import minimize_with_adam
from foresail.llm.tables import uniform
from foresail.llm.text import (
    as_bytes,
    normalize_text,
    map_text_batches,
    concat_ranges,
    iter_text_batches,
)

UNDETERMINED = "und"
WINDOW_BYTES = 96
MAX_FILTER_WIDTH = 8

# Windows overlap so that every receptive field is fully contained in at least one window.
_STRIDE = WINDOW_BYTES - MAX_FILTER_WIDTH + 1
_SPACE_BYTE = ord(" ")
_IS_LETTER = np.array([byte >= 128 or bytes([byte]).isalpha() for byte in range(256)])
_EMBEDDING_SIZE = 8
_WINDOW_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Narrow filters are zero-padded so that one matrix product applies all widths."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and the feature maps, both indexed as [position][window][...]."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = (
            sliding_window_view(embedded, len(self.filters), axis=1)[
                :, ::_EMBEDDING_SIZE
            ]
            .swapaxes(0, 1)
            .copy()
        )
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and language probabilities for each window's max-pooled features."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return probabilities indexed as [text][language], aggregated over all windows of each text."""
        windows, text_indices = _extract_windows(texts)
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
        )
        _, window_probs = self.classify(
            np.concatenate([self.convolve(batch)[1].max(axis=0) for batch in batches])
        )
        letter_counts = _IS_LETTER[windows].sum(axis=1, keepdims=True) + 1e-6
        weighted_sums = np.add.reduceat(
            window_probs * letter_counts,
            np.searchsorted(text_indices, np.arange(len(texts))),
        )
        return weighted_sums / weighted_sums.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_df: DataFrame,
    max_windows: int = 40_000,
    max_languages: int = 1_000,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 800,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, ignoring rows with no language or no letters.

    The network is fitted to at most ``max_windows`` distinct windows, sampled from all parts of all texts with an equal
    quota per language. Sampling is by content hash, so it is independent of ids, row order and partitioning. More than
    ``max_languages`` distinct labels raise ``ValueError``. If there are no valid rows, the model has no languages.
    """
    if max(widths) > MAX_FILTER_WIDTH:
        raise ValueError(f"Filters may be at most {MAX_FILTER_WIDTH} bytes wide")
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
    valid_df = valid_df.select(
        F.col("lang").cast("string"), as_bytes("text").alias("text")
    )
    n_windows = F.sum(F.floor(F.length("text") / _STRIDE) + 1)
    window_counts = sorted(
        valid_df.groupBy("lang").agg(n_windows).limit(max_languages + 1).collect()
    )
    if len(window_counts) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")

    counts_df = labelled_df.sparkSession.createDataFrame(
        window_counts, "lang string, n_windows bigint"
    )
    windows_df = valid_df.mapInArrow(
        _extract_labelled_windows, "lang string, window binary"
    ).join(F.broadcast(counts_df), "lang")
    priority = uniform("window") * F.col("n_windows") * len(window_counts)
    sample_df = (
        windows_df.filter(priority < max_windows)
        .distinct()
        .orderBy(priority, "lang", "window")
        .limit(max_windows)
    )
    sample_table = sample_df.toArrow()
    languages, class_ids = np.unique(
        sample_table["lang"].to_numpy(), return_inverse=True
    )
    examples = np.frombuffer(
        b"".join(sample_table["window"].to_pylist()), np.uint8
    ).reshape(-1, WINDOW_BYTES)
    return _fit(
        tuple(languages),
        examples,
        class_ids,
        np.repeat(widths, filters_per_width),
        steps,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on each row's full ``text``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages. Ties are
    broken by language name. Existing columns with the output names are overwritten.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )

    def predict_batch(texts: list[bytes]) -> pa.Array:
        probs = model.probabilities(texts)
        labels = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(probs.max(axis=1))], ["lang", "score"]
        )

    prediction = map_text_batches(
        predict_batch, "text", "struct<lang: string, score: double>"
    )
    return documents.withColumns(
        {
            "lang_pred": F.when(_has_letter(), prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), prediction["score"]).otherwise(0.0),
        }
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _extract_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-padded windows of the lower-cased texts and the index of each window's source text."""
    padded = [b" " + normalize_text(text) + b" " * WINDOW_BYTES for text in texts]
    sizes = np.array([len(text) for text in padded])
    window_counts = -(-(sizes - WINDOW_BYTES) // _STRIDE)
    starts = np.repeat(
        np.cumsum(sizes) - sizes, window_counts
    ) + _STRIDE * concat_ranges(0, window_counts)
    windows = sliding_window_view(
        np.frombuffer(b"".join(padded), np.uint8), WINDOW_BYTES
    )[starts]
    return windows, np.repeat(np.arange(len(texts)), window_counts)


def _extract_labelled_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_batches(batch["text"]):
            windows, text_indices = _extract_windows(texts)
            column = pa.Array.from_buffers(
                pa.binary(WINDOW_BYTES), len(windows), [None, pa.py_buffer(windows)]
            )
            yield pa.record_batch(
                {
                    "lang": batch["lang"].take(row_offset + text_indices),
                    "window": column.cast(pa.binary()),
                }
            )
            row_offset += len(texts)


def _fit(
    languages: tuple[str, ...],
    examples: np.ndarray,
    class_ids: np.ndarray,
    widths: np.ndarray,
    steps: int,
) -> LanguageModel:
    """Minimise the cross-entropy loss. Half of each batch is truncated so the model learns to handle very short texts."""
    rng = np.random.default_rng(0)
    filter_offsets = np.arange(widths.max())
    filter_mask = np.repeat(filter_offsets, _EMBEDDING_SIZE)[:, None] < widths
    initial_parameters = (
        rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
        rng.normal(size=filter_mask.shape)
        * filter_mask
        / np.sqrt(filter_mask.sum(axis=0)),
        np.zeros(len(widths)),
        rng.normal(0, 0.1, (len(widths), len(languages))),
        np.zeros(len(languages)),
    )
    parameters = [values.astype(np.float32) for values in initial_parameters]
    model = LanguageModel(languages, *parameters)
    batch_rows = np.arange(_WINDOW_BATCH_SIZE)[:, None]

    def compute_gradients() -> list[np.ndarray]:
        sample_indices = rng.integers(len(examples), size=_WINDOW_BATCH_SIZE)
        lengths = np.where(
            batch_rows % 2,
            WINDOW_BYTES,
            rng.integers(4, WINDOW_BYTES // 2, batch_rows.shape),
        )
        windows = np.where(
            np.arange(WINDOW_BYTES) < lengths, examples[sample_indices], _SPACE_BYTE
        )
        patches, feature_maps = model.convolve(windows)
        hidden, d_logits = model.classify(feature_maps.max(axis=0))
        d_logits[batch_rows[:, 0], class_ids[sample_indices]] -= 1
        d_pooled = d_logits @ model.output.T * (hidden > 0)
        # Max pooling propagates the gradient only to each filter's argmax position.
        max_positions = feature_maps.argmax(axis=0)
        d_filters = (
            np.einsum("wfi,wf->if", patches[max_positions, batch_rows], d_pooled)
            * filter_mask
        )
        patch_bytes = windows[
            batch_rows[:, :, None], max_positions[:, :, None] + filter_offsets
        ].ravel()
        d_patches = (d_pooled[:, :, None] * model.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        d_embedding = np.stack(
            [np.bincount(patch_bytes, column, 256) for column in d_patches.T], axis=1
        )
        return [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    minimize_with_adam(
        parameters, compute_gradients, steps if languages else 0, rate=0.02
    )
    return model
