"""A BM25 inverted index over the documents in one shard, scored with corpus-wide statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from foresail.llm.text import (
    TERM_BYTE_CLASSES,
    TextBuffer,
    hash_to_buckets,
    concat_ranges,
    iter_text_batches,
)

TERM_BITS = 20

# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75


def hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each term (a run of letters and digits, with ASCII letters lowercased)."""
    buffer = TextBuffer([text.lower() for text in texts])
    terms = buffer.spans(TERM_BYTE_CLASSES)
    return terms.owners, buffer.hashes(terms)


def count_terms(
    doc_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies as parallel arrays of document index, term bucket and count, sorted by document."""
    keys, counts = np.unique_counts(
        doc_indices << TERM_BITS | hash_to_buckets(hashes, TERM_BITS)
    )
    return keys >> TERM_BITS, keys & (1 << TERM_BITS) - 1, counts


class InvertedIndex:
    """Posting lists of documents and BM25 weights for each term. Any indexed document can be used as the query."""

    def __init__(self, texts: pa.Array, idf: np.ndarray, mean_terms: float):
        parts, self._size = [], 0
        for batch in iter_text_batches(texts):
            doc_indices, terms, counts = count_terms(*hash_terms(batch))
            relative_length = np.bincount(doc_indices, counts)[doc_indices] / mean_terms
            weights = (
                idf[terms]
                * counts
                * (_K1 + 1)
                / (counts + _K1 * (1 - _B + _B * relative_length))
            )
            parts.append(
                (
                    (self._size + doc_indices).astype(np.int32),
                    terms.astype(np.int32),
                    weights.astype(np.float32),
                )
            )
            self._size += len(batch)
        doc_indices, self._terms, self._weights = map(np.concatenate, zip(*parts))
        self._text_starts = np.searchsorted(
            doc_indices, np.arange(self._size + 1, dtype=np.int32)
        )
        # Sorting terms with their positions packed into the low 32 bits is much faster than argsort.
        term_order = np.sort(
            self._terms.astype(np.int64) << 32 | np.arange(len(doc_indices))
        ).astype(np.int32)
        self._posted_texts, self._posted_weights = (
            doc_indices[term_order],
            self._weights[term_order],
        )
        self._n_postings = np.bincount(self._terms).astype(np.int32)
        self._first_posting = (
            np.cumsum(self._n_postings, dtype=np.int32) - self._n_postings
        )

    def scores(self, query_idx: int, first_terms: int) -> Iterator[np.ndarray]:
        """Yield cumulative scores for all documents, adding query terms by descending weight until all are included."""
        query_slice = slice(
            self._text_starts[query_idx], self._text_starts[query_idx + 1]
        )
        terms = self._terms[query_slice][
            np.argsort(-self._weights[query_slice], kind="stable")
        ]
        terms = terms[self._n_postings[terms] > 1]
        scores = np.zeros(self._size)
        start = 0
        end = first_terms
        while start < len(terms):
            posting_indices = concat_ranges(
                self._first_posting[terms[start:end]],
                self._n_postings[terms[start:end]],
            )
            scores += np.bincount(
                self._posted_texts[posting_indices],
                self._posted_weights[posting_indices],
                self._size,
            )
            yield scores
            start, end = end, 2 * end
