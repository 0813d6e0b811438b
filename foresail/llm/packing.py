"""Pack related documents into training sequences using BM25 retrieval.

One pass computes BM25 statistics over the whole corpus. Documents are then partitioned into roughly equal shards by
*topic*, the MinHash of their terms, which two documents share with probability equal to their Jaccard similarity. Each
shard builds an inverted index. A seed document queries it for unused neighbours, which fill the seed's context window
in descending score order. The document that overflows is split and its remainder seeds the next window, so only a
shard's last window can be partially filled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foresail.llm.bm25 import TERM_BITS, InvertedIndex, count_terms, hash_terms
from foresail.llm.tables import add_up, salt_hot_key_duplicates, uniform
from foresail.llm.text import (
    as_bytes,
    hash_to_buckets,
    map_text_batches,
    concat_ranges,
    iter_text_batches,
)
from foresail.llm.tokens import Encoder

WINDOW = 4_096

_ID_BYTES = 4
# Fixed per-row overhead added to the text size, which bounds the number of rows in a shard.
_ROW_BYTES = 512
# Shards are assigned to tasks round-robin, so above this limit a task packs several shards sequentially.
_MAX_TASKS = 100_000
_N_BUCKETS = 1 << TERM_BITS
_PIECE_SCHEMA = "copy_no long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    window: int = WINDOW,
    shard_bytes: int = 12 << 20,
    query_terms: int = 64,
) -> DataFrame:
    """Tokenise documents, split them into pieces, and pack the pieces into sequences of at most ``window`` tokens.

    A piece has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its ``sequence_id``, its
    ``offset`` in that sequence, and its token ``ids`` as little-endian uint32. Every token is in exactly one piece.

    A seed queries with its ``query_terms`` highest-weighted terms, expanding the query while the results do not fill
    its window. Ties go to the smaller id, and a seed without neighbours is followed by the next unused document. A null
    text is treated as empty and yields only the end token. Rows with the same id and text are each packed, numbered
    from 0 by ``copy_no``. Duplicate texts share a sequence only when their shard has no other documents left. Large
    topics and heavily duplicated rows are spread over many shards. Other columns are ignored, and the result is
    independent of row order and partitioning.
    """
    if min(window, shard_bytes, query_terms) < 1:
        raise ValueError("window, shard_bytes and query_terms must be positive")
    texts_df = documents.select(
        "doc_id", as_bytes(F.make_valid_utf8("text")).alias("text")
    )
    counts = add_up(
        texts_df.select("text"), _accumulate_corpus_stats, (2 * _N_BUCKETS + 2,)
    )
    doc_frequencies, topic_bytes, (n_documents, n_terms) = np.split(
        counts, [_N_BUCKETS, 2 * _N_BUCKETS]
    )
    idf = np.log((n_documents + 1) / (doc_frequencies + 0.5)).astype(np.float32)
    topic_bounds = np.append(0, np.cumsum(topic_bytes))

    def get_topic_ranges(texts: list[bytes]) -> pa.Array:
        topics = _assign_topics(*hash_terms(texts), len(texts))
        return pa.record_batch(
            {"low": topic_bounds[topics], "high": topic_bounds[topics + 1]}
        ).to_struct_array()

    # Range-partition into equal shards by cumulative bytes, where each topic spans a contiguous range of its own size.
    topic_range = map_text_batches(
        get_topic_ranges, "text", "struct<low: bigint, high: bigint>"
    )
    byte_offset = topic_range["low"] + uniform("doc_id", "text", "copy_no") * (
        topic_range["high"] - topic_range["low"]
    )
    total_bytes = max(int(topic_bounds[-1]), 1)
    n_shards = total_bytes // shard_bytes + 1
    salted_df = salt_hot_key_duplicates(texts_df, "doc_id")
    sharded_df = salted_df.withColumn(
        "shard", (byte_offset / total_bytes * n_shards).cast("int")
    )
    build_index = partial(
        InvertedIndex, idf=idf, mean_terms=max(n_terms, 1) / max(n_documents, 1)
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("doc_id", "ascending"), ("text", "ascending"), ("copy_no", "ascending")]
        )
        texts = shard["text"].combine_chunks().dictionary_encode()
        text_indices = texts.indices.to_numpy()
        id_ranks = pc.rank(shard["doc_id"], tiebreaker="dense").to_numpy()
        n_copies = np.diff(
            np.flatnonzero(
                np.r_[
                    True, (np.diff(id_ranks) != 0) | (np.diff(text_indices) != 0), True
                ]
            )
        )
        copy_numbers = pc.coalesce(
            shard["copy_no"], pa.array(concat_ranges(0, n_copies))
        )
        shard = shard.select(["doc_id", "shard"]).append_column("copy_no", copy_numbers)
        token_ids = encoder.encode(texts.dictionary.cast(pa.string()))
        pa.default_memory_pool().release_unused()
        lengths = np.array([len(tokens) for tokens in token_ids])
        order = _order_by_retrieval(
            build_index(texts.dictionary),
            lengths,
            np.bincount(text_indices),
            window,
            query_terms,
        )
        row_order = np.argsort(text_indices, kind="stable")[
            np.argsort(np.argsort(order, kind="stable"))
        ]
        return _split_into_pieces(
            shard.take(row_order),
            [token_ids[text_index] for text_index in order],
            window,
        )

    schema = StructType([texts_df.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return (
        sharded_df.repartitionById(min(n_shards, _MAX_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def to_sequences(pieces: DataFrame, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``n_tokens``, ``offsets``, ``doc_ids`` and token ``ids``.

    A sequence is padded to ``window`` tokens, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        token_ids, window * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    piece_columns = F.col("pieces.offset").alias("offsets"), F.col(
        "pieces.doc_id"
    ).alias("doc_ids")
    token_ids = F.when(F.bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids)
    return sequences_df.select(
        "sequence_id", "n_tokens", *piece_columns, token_ids.alias("ids")
    )


def _assign_topics(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    min_hashes = np.full(n_texts, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, text_indices, hashes)
    return hash_to_buckets(min_hashes, TERM_BITS)


def _accumulate_corpus_stats(batch: pa.RecordBatch, counts: np.ndarray) -> None:
    doc_frequencies, topic_bytes, totals = np.split(
        counts, [_N_BUCKETS, 2 * _N_BUCKETS]
    )
    for texts in iter_text_batches(batch["text"]):
        text_indices, hashes = hash_terms(texts)
        np.add.at(doc_frequencies, count_terms(text_indices, hashes)[1], 1)
        np.add.at(
            topic_bytes,
            _assign_topics(text_indices, hashes, len(texts)),
            [len(text) + _ROW_BYTES for text in texts],
        )
        totals += len(texts), len(hashes)


def _order_by_retrieval(
    index: InvertedIndex,
    lengths: np.ndarray,
    remaining_copies: np.ndarray,
    window: int,
    query_terms: int,
) -> list[int]:
    """Return the indices of the distinct texts in packing order, each occurring ``remaining_copies`` times."""
    order = []
    packed_tokens = 0
    n_rows = remaining_copies.sum()
    last_end_offsets = np.zeros(len(lengths), np.int64)
    while len(order) < n_rows:
        token_budget = window - packed_tokens % window
        is_eligible = (remaining_copies > 0) & (
            last_end_offsets <= packed_tokens + token_budget - window
        )
        selected = []
        if order and is_eligible.any():
            for scores in index.scores(order[-1], query_terms):
                selected = _select_top_candidates(
                    scores * is_eligible, lengths, token_budget
                )
                if lengths[selected].sum() >= token_budget:
                    break
        for text_index in selected or [
            np.argmax(is_eligible if is_eligible.any() else remaining_copies)
        ]:
            order.append(text_index)
            remaining_copies[text_index] -= 1
            last_end_offsets[text_index] = packed_tokens = (
                packed_tokens + lengths[text_index]
            )
    return order


def _select_top_candidates(
    scores: np.ndarray, lengths: np.ndarray, token_budget: int
) -> list[int]:
    """Select texts with a positive score, highest first, until the token budget is reached or exceeded."""
    selected = []
    while token_budget > 0 and scores[best_index := scores.argmax()] > 0:
        selected.append(best_index)
        scores[best_index], token_budget = 0, token_budget - lengths[best_index]
    return selected


def _split_into_pieces(
    rows: pa.Table, token_ids: list[np.ndarray], window: int
) -> pa.Table:
    """Concatenate the rows' token ids and split them at every document and window boundary."""
    lengths = np.array([len(tokens) for tokens in token_ids])
    doc_ends = np.cumsum(lengths)
    boundaries = np.union1d(doc_ends, np.arange(0, doc_ends[-1], window))
    piece_starts = boundaries[:-1]
    doc_indices = np.searchsorted(doc_ends, piece_starts, side="right")
    buffers = [
        *pa.array(boundaries * _ID_BYTES, pa.int32()).buffers(),
        pa.py_buffer(np.concatenate(token_ids, dtype="<u4")),
    ]
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(doc_indices),
            "copy_no": rows["copy_no"].take(doc_indices),
            "start": piece_starts - (doc_ends - lengths)[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": lengths[doc_indices],
            "sequence_id": (rows["shard"][0].as_py() << 32) + piece_starts // window,
            "offset": piece_starts % window,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_starts), buffers),
        }
    )
