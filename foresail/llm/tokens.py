"""Encode documents as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from foresail.operators.arrow import group_into_lists, to_arrays

_ID_LIST_TYPE = pa.list_(pa.uint32())
# A plain word is a run of these letters, optionally followed by this punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?")*#$%&'
_PROBE_TEXTS = [
    f" It's  a\ttest,\n\nof 12 spaces \r\nÉt\vfin\f. {_LETTERS}{_PUNCTUATION} ",
    *(f"As{mark}" for mark in _PUNCTUATION),
]


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition, serialized with each task, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Encoder:
        """Load a tokenizer definition. The file only needs to exist on the machine that submits the job."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text without truncating it or adding special tokens, then append ``end_id``.

        Many tokenizers discard whitespace and encode each word independently. If the probe texts show that this one
        does, each distinct word is encoded only once, which is several times faster.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probes = pa.array(
            _PROBE_TEXTS
            + [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        )
        can_encode_by_word = tokenizer.pre_tokenizer and _encode_by_word(
            tokenizer, probes
        ).equals(_encode_by_text(tokenizer, probes))
        ids = (_encode_by_word if can_encode_by_word else _encode_by_text)(
            tokenizer, texts
        )
        return [
            np.append(token_ids, np.uint32(self.end_id)) for token_ids in to_arrays(ids)
        ]


def _encode_by_text(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[0]
        for text in texts
    )
    return pa.array((encoding.ids for encoding in encodings), _ID_LIST_TYPE)


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Encode texts via their distinct words. Arrow's pool retains freed memory, so it is released between steps."""
    release_memory = pa.default_memory_pool().release_unused
    release_memory()
    words, n_words = _dictionary_encode_words(texts)
    release_memory()
    letter_runs, suffixes = _split_letters_and_suffixes(tokenizer, words.dictionary)
    release_memory()
    word_token_ids = _encode_word_parts(tokenizer, letter_runs, suffixes)
    release_memory()
    return _concat_lists(word_token_ids.take(words.indices), n_words)


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pa.chunked_array(_chunks(texts, 64)))
    return (
        pc.list_flatten(word_lists).dictionary_encode().combine_chunks(),
        pc.list_value_length(word_lists).to_numpy(),
    )


def _split_letters_and_suffixes(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[pa.DictionaryArray, pa.DictionaryArray]:
    """Split each plain word into a letter run and a punctuation suffix. Any other word goes entirely in the suffix."""
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_plain = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
    letter_runs = _pretokenize_runs(
        tokenizer, pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), "")
    )
    return (
        letter_runs.dictionary_encode(),
        pc.if_else(is_plain, suffixes, words).dictionary_encode(),
    )


def _encode_word_parts(
    tokenizer: Tokenizer, letter_runs: pa.DictionaryArray, suffixes: pa.DictionaryArray
) -> pa.Array:
    """Encode each word's letter run and suffix. Letter runs need no splitting, so they go directly to the model."""
    tokenize = tokenizer.model.tokenize
    run_token_ids = [
        pa.array(
            [
                [token.id for token in tokenize(run)]
                for run in chunk.to_numpy(zero_copy_only=False)
            ],
            _ID_LIST_TYPE,
        )
        for chunk in _chunks(letter_runs.dictionary, 4_096)
    ]
    all_token_ids = pa.concat_arrays(
        [*run_token_ids, _encode_by_text(tokenizer, suffixes.dictionary)]
    )
    part_idx = np.column_stack(
        [letter_runs.indices, suffixes.indices.to_numpy() + len(letter_runs.dictionary)]
    )
    return _concat_lists(
        all_token_ids.take(part_idx.ravel()), np.full(len(part_idx), 2)
    )


def _pretokenize_runs(tokenizer: Tokenizer, letter_runs: pa.Array) -> pa.Array:
    """Normalize and pre-tokenize letter runs for the tokenizer's model, e.g. by lowercasing and byte-level encoding."""
    normalized = (
        map(tokenizer.normalizer.normalize_str, _LETTERS)
        if tokenizer.normalizer
        else _LETTERS
    )
    pretokenized = (
        "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        for letter in normalized
    )
    letter_map = dict(zip(_LETTERS, pretokenized))
    lookup_table = np.array(
        [letter_map.get(chr(code), "\n").encode() for code in range(256)]
    )
    joined_runs = (
        pc.binary_join(group_into_lists(letter_runs, [len(letter_runs)]), "\n")[0]
        .as_py()
        .encode("latin-1")
    )
    padded = lookup_table.take(np.frombuffer(joined_runs, np.uint8)).tobytes()
    return pc.split_pattern(
        pa.array([padded.translate(None, b"\0")], pa.string()), "\n"
    ).flatten()


def _chunks(values: pa.Array, size: int) -> list[pa.Array]:
    return [values.slice(start, size) for start in range(0, len(values), size)]


def _concat_lists(lists: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive lists in groups of the given sizes."""
    return group_into_lists(
        lists.flatten(),
        np.diff(lists.offsets.to_numpy()[np.cumsum(group_sizes)], prepend=0),
    )
