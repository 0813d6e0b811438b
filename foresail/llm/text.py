"""Finding and hashing the words of many texts at once, for the NumPy helpers that run inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tables that give every byte a class. A run of one class is a span, and class 0 only separates.
WORD_BYTE_CLASSES = bytes(not bytes([byte]).isspace() for byte in range(256))
TERM_BYTE_CLASSES = bytes(byte >= 128 or bytes([byte]).isalnum() for byte in range(256))
TERM_AND_PUNCTUATION_BYTE_CLASSES = bytes(
    word + term for word, term in zip(WORD_BYTE_CLASSES, TERM_BYTE_CLASSES)
)
LINE_BYTE_CLASSES = bytes(byte != ord("\n") for byte in range(256))

# A slice of this size, with the arrays made from it, stays within a processor's cache.
_SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# U+2000 to U+207F in UTF-8: typographic spaces, dashes and quotation marks.
_UNICODE_PUNCTUATION = re.compile(rb"\xe2[\x80\x81].")


def as_bytes(text: Column | str) -> Column:
    """The UTF-8 bytes of a text column; null is empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_text_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, a few at a time. No text is cut, so a slice is as large as its longest text at least."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    firsts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1))
    for first, end in pairwise([*firsts, len(texts)]):
        yield texts[first:end].to_pylist()


def map_text_batches(
    compute: Callable[[list[bytes]], pa.Array], text: Column | str, result_type: str
) -> Column:
    """The column of ``compute(some texts)``, which gives one value for each text."""

    @F.arrow_udf(result_type)
    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(some) for some in iter_text_batches(texts)])

    return over_slices(as_bytes(text))


def normalize_text(text: bytes) -> bytes:
    """In lower case, with typographic marks as spaces."""
    return _UNICODE_PUNCTUATION.sub(
        b" ", text.decode(errors="replace").lower().encode()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """SplitMix64's output function: a one-to-one map of unsigned 64-bit values that mixes all bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_to_buckets(values: np.ndarray, bits: int) -> np.ndarray:
    """Unsigned 64-bit values hashed to ``2 ** bits`` buckets."""
    return (values * _GOLDEN_RATIO >> np.uint64(64 - bits)).view(np.int64)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def build_count_matrix(
    owners: np.ndarray, values: np.ndarray, n_owners: int, n_values: int
) -> np.ndarray:
    """How often each owner has each value."""
    return np.bincount(
        owners * n_values + values, minlength=n_owners * n_values
    ).reshape(n_owners, n_values)


class Spans(NamedTuple):
    """Stretches of bytes in order; ``owners`` numbers the text that each lies in."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class TextBuffer:
    """UTF-8 texts laid end to end with line feeds between them, so that one array operation covers them all."""

    def __init__(self, texts: Sequence[bytes]):
        self._raw = b"\n".join([b"", *texts, b"\n" * 8])
        self._bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._eights = np.ndarray(len(self._raw) - 7, "<u8", self._raw, strides=(1,))

    def spans(self, classes: bytes) -> Spans:
        """The longest runs of bytes of one class, by one of this module's tables."""
        kinds = np.frombuffer(self._raw.translate(classes), np.uint8)
        changes = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        opening = np.flatnonzero(kinds[changes] != 0)
        starts = changes[opening]
        per_owner = np.diff(np.searchsorted(starts, self._bounds))
        return Spans(
            np.repeat(np.arange(len(per_owner)), per_owner),
            starts,
            changes[opening + 1] - starts,
        )

    def heads(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The first bytes of spans, eight at most, as numbers."""
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, spans: Spans) -> np.ndarray:
        """A 64-bit hash of all bytes of each span: the sum over its chunks of eight, of which most words have one."""
        hashes = self._chunk_hashes(spans.starts, spans.lengths)
        long = np.flatnonzero(spans.lengths > 8)
        n_more = (spans.lengths[long] - 1) // 8
        owners = np.repeat(long, n_more)
        offsets = 8 * concat_ranges(1, n_more)
        sums = np.cumsum(
            self._chunk_hashes(
                spans.starts[owners] + offsets, spans.lengths[owners] - offsets
            )
        )
        hashes[long] += np.diff(sums[np.cumsum(n_more) - 1], prepend=np.uint64(0))
        return hashes

    def _chunk_hashes(self, starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return splitmix64(
            self.heads(starts, bytes_left) + bytes_left.view(np.uint64) * _GOLDEN_RATIO
        )


def hash_ngrams(
    hashes: np.ndarray, owners: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Every ``length`` consecutive spans of one text: the number of the first, and their joint hash."""
    firsts = np.flatnonzero(
        owners[length - 1 :] == owners[: max(len(owners) - length + 1, 0)]
    )
    joint = hashes[firsts]
    for step in range(1, length):
        joint = splitmix64(joint) + hashes[firsts + step]
    return firsts, joint
