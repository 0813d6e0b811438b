"""Tests that sequence packing preserves all tokens, fills sequences and groups related documents."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from foresail.llm import queries
from foresail.llm.bm25 import TERM_BITS, InvertedIndex, count_terms, hash_terms
from foresail.llm.packing import pack_documents, to_sequences
from foresail.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    make_documents,
    prose,
    collect_by_key,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return queries.load_default_encoder()


def reference_token_ids(encoder, texts):
    tokenizer = Tokenizer.from_str(encoder.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, encoder.end_id], "<u4") for encoding in encodings]


def assert_contiguous(pieces, key_column, offset_column):
    """Assert that each key's pieces are contiguous from offset 0, and return the total length per key."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert (
            piece[offset_column] == end_offsets[piece[key_column]] and piece.length > 0
        )
        end_offsets[piece[key_column]] += piece.length
    return end_offsets


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = Encoder.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name), 2)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        " ́a \x01 it's ΟΔΟΣ x<|startoftext|>y 'll"
    ]
    for actual, expected in zip(
        encoder.encode(pa.array(texts)),
        reference_token_ids(encoder, texts),
        strict=True,
    ):
        np.testing.assert_array_equal(actual, expected)


def test_index_scores_match_bm25_formula():
    texts = [prose(seed, 10 + seed).lower().replace(".", "") for seed in range(30)]
    idf = np.random.default_rng(0).uniform(0.1, 5, 1 << TERM_BITS)
    *_, scores = InvertedIndex(pa.array(texts, pa.binary()), idf, mean_terms=20).scores(
        7, first_terms=2
    )
    for words, score in zip(map(str.split, texts[8:]), scores[8:]):
        shared_term_counts = {
            word: words.count(word) for word in texts[7].split() if word in words
        }
        idf_weights = [
            idf[count_terms(*hash_terms([word.encode()]))[1][0]]
            for word in shared_term_counts
        ]
        tf_weights = [
            count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(words) / 20))
            for count in shared_term_counts.values()
        ]
        assert score == pytest.approx(np.dot(idf_weights, tf_weights), rel=1e-5)


def test_every_token_is_packed_exactly_once(spark, tiny_dir, encoder):
    texts = {
        doc_id: row.text
        for doc_id, row in collect_by_key(
            queries.read_table(spark, tiny_dir, "documents")
        ).items()
    }
    tokens_by_doc = dict(zip(texts, reference_token_ids(encoder, texts.values())))
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    assert assert_contiguous(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    _, *full_lengths = sorted(
        assert_contiguous(pieces, "sequence_id", "offset").values()
    )
    assert set(full_lengths) == {4096}
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )


def test_edge_case_documents_round_trip_regardless_of_partitioning(spark, encoder):
    texts = EDGE_CASE_TEXTS + [prose(0, 30)] * 300 + list(map(prose, range(40)))
    documents_df = with_conflicting_columns(
        make_documents(spark, texts), "ids", "start"
    )
    packed_df = pack_documents(documents_df, encoder, window=512, shard_bytes=40_000)
    pieces = packed_df.collect()
    sequences = collect_by_key(to_sequences(packed_df, 512, pad_id=7), "sequence_id")
    restored = defaultdict(bytes)
    for piece in sorted(pieces):
        restored[piece.doc_id] += sequences[piece.sequence_id].ids[4 * piece.offset :][
            : 4 * piece.length
        ]
    assert list(restored.values()) == [
        token_ids.tobytes() for token_ids in reference_token_ids(encoder, texts)
    ]
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 512 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding
    assert (
        len(
            {
                piece.sequence_id >> 32
                for piece in pieces
                if texts[piece.doc_id] == texts[20]
            }
        )
        > 3
    )
    assert sorted(
        pack_documents(documents_df.repartition(5), encoder, 512, 40_000).collect()
    ) == sorted(pieces)


def test_same_topic_documents_are_packed_together(spark, encoder):
    texts = [
        prose(doc_id, 20, WORDS[300 + doc_id % 8 * 50 :][:50])
        + " "
        + prose(doc_id, 20, WORDS[:9])
        for doc_id in range(320)
    ]
    topic_token_counts = defaultdict(Counter)
    for piece in pack_documents(
        make_documents(spark, texts), encoder, window=512
    ).collect():
        topic_token_counts[piece.sequence_id][piece.doc_id % 8] += piece.length
    assert (
        np.mean(
            [
                max(counts.values()) / counts.total()
                for counts in topic_token_counts.values()
            ]
        )
        > 0.9
    )


def test_duplicate_rows_are_all_packed_and_rarely_share_a_sequence(spark, encoder):
    doc_ids = [None, *range(1, 60)] * 2
    pieces = pack_documents(
        make_documents(spark, [prose(doc_id, 20) for doc_id in doc_ids], doc_ids),
        encoder,
        window=256,
    ).collect()
    first_copy, second_copy = (
        [piece for piece in pieces if piece.copy_no == copy_no] for copy_no in (0, 1)
    )
    lengths = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert (
        assert_contiguous(first_copy, "doc_id", "start")
        == assert_contiguous(second_copy, "doc_id", "start")
        == lengths
    )
    assert set(lengths) == set(doc_ids) and len(first_copy + second_copy) == len(pieces)
    copies_per_sequence = Counter((piece.sequence_id, piece.doc_id) for piece in pieces)
    assert sum(count > 1 for count in copies_per_sequence.values()) <= 2
    assert pack_documents(make_documents(spark, []), encoder).collect() == []


def test_heavily_duplicated_rows_are_distributed_across_shards(spark, encoder):
    doc_ids = [7] * 500 + [None] * 50 + [8, 8, 9]
    documents_df = make_documents(
        spark, [prose(doc_id, 20) for doc_id in doc_ids], doc_ids
    )
    pieces = pack_documents(documents_df, encoder, 256, 20_000).collect()
    packed_lengths = Counter()
    for piece in pieces:
        packed_lengths[piece.doc_id, piece.copy_no] += piece.length
    lengths = {
        doc_id: len(reference_token_ids(encoder, [prose(doc_id, 20)])[0])
        for doc_id in set(doc_ids)
    }
    assert packed_lengths == {
        (doc_id, copy_no): lengths[doc_id]
        for doc_id, count in Counter(doc_ids).items()
        for copy_no in range(count)
    }
    assert (
        max(
            Counter(
                piece.sequence_id >> 32 for piece in pieces if piece.start == 0
            ).values()
        )
        < 60
    )
    assert Counter(
        pack_documents(documents_df.repartition(5), encoder, 256, 20_000).collect()
    ) == Counter(pieces)


def test_texts_are_shuffled_once(spark, encoder):
    packed_df = pack_documents(
        make_documents(spark, map(prose, range(9))), encoder, shard_bytes=4_000
    )
    assert (
        packed_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
