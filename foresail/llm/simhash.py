"""SimHash near-duplicate detection: texts that share most shingles get fingerprints with a small Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresail.llm.bk_forest import BKForest
from foresail.llm.components import assign_component_ids
from foresail.llm.tables import scratch_tables
from foresail.llm.text import as_bytes, map_text_batches
from foresail.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
# Largest batch whose per-bit counts cannot overflow uint16.
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of the full text: a bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null and blank texts have fingerprint 0.
    """
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words), text, "bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for each row; see ``group_fingerprints``."""
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tree_size: int = 2_048
) -> DataFrame:
    """Group fingerprints within Hamming distance ``max_distance`` into connected components.

    Each component is identified by its smallest ``doc_id``. The search is exact, and fingerprints are deduplicated
    first so that each is searched only once. Duplicate rows are preserved in the output, other columns are ignored,
    and null ids are handled as in ``assign_component_ids``.
    """
    with scratch_tables(fingerprints.sparkSession, "simhash") as materialize:
        members = materialize(
            fingerprints.select("doc_id", F.col("fingerprint").alias("node"))
        )
        distinct = materialize(
            members.select(F.col("node").alias("fingerprint")).dropna().distinct()
        )
        edges = BKForest.grow(
            distinct, max_distance, materialize, tree_size
        ).neighbours(distinct)
        components = assign_component_ids(members, edges, "doc_id", materialize)
        return checkpoint(
            components.select(
                "doc_id", F.col("node").alias("fingerprint"), "component_id", "kept"
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Ties on id go to the smallest text in byte order. Rows with a null id cannot be identified and are all kept.
    """
    kept_ids = (
        find_near_duplicate_groups(documents, shingle_words, max_distance)
        .filter("kept")
        .select("doc_id")
    )
    kept_docs = documents.join(kept_ids, "doc_id", "left_semi")
    deduplicated = (
        kept_docs.groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), as_bytes("text")).alias("row"))
        .select("row.*")
    )
    return documents.filter(F.col("doc_id").isNull()).unionByName(deduplicated)


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for text_bits, text in zip(fingerprint_bits, texts):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            hash_bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += hash_bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        text_bits[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))
