"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from foresail.llm import queries
from foresail.llm.bk_forest import BKForest, build_tree, search_tree
from foresail.llm.components import connected_components
from foresail.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    find_near_duplicate_groups,
)
from foresail.llm.tables import scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    collect_by_key,
    reference_connected_components,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ).tolist()


@pytest.fixture(scope="module")
def crowded_prints():
    """Build skewed fingerprints: random values, a dense cluster, and values with identical low 32 bits."""
    rng = np.random.default_rng(0)
    uniform = rng.integers(1 << 64, size=300, dtype=np.uint64)
    bit_masks = np.uint64(1) << rng.integers(64, size=(900, 3), dtype=np.uint64)
    cluster = uniform[0] ^ np.bitwise_xor.reduce(
        bit_masks * (rng.random(bit_masks.shape) < 0.8), axis=1
    )
    return np.unique(
        np.concatenate([uniform, cluster, np.arange(300, dtype=np.uint64) * 7 << 52])
    )


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    actual = collect_by_key(
        make_documents(spark, EDGE_CASE_TEXTS).select(
            "doc_id", fingerprint().alias("bits")
        )
    )
    assert [actual[doc_id].bits % 2**64 for doc_id in sorted(actual)] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("radius", [0, 2, 9])
def test_bk_tree_radius_search_matches_brute_force(crowded_prints, radius):
    actual = search_tree(
        crowded_prints, build_tree(crowded_prints), crowded_prints, radius
    )
    assert (
        sorted(actual.tolist())
        == crowded_prints[find_pairs_within_radius(crowded_prints, radius)].tolist()
    )


@pytest.mark.parametrize(("radius", "broadcast_bytes"), [(2, "-1"), (1, "10m")])
def test_splitting_skewed_buckets_preserves_all_pairs(
    spark, settings, crowded_prints, radius, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    signed = crowded_prints.view(np.int64)
    fingerprints = spark.createDataFrame(pa.table({"fingerprint": signed}))
    with scratch_tables(spark, "test") as store:
        forest = BKForest.grow(fingerprints, radius, store, tree_size=200)
        actual, (max_tree_size,) = (
            forest.neighbours(fingerprints).collect(),
            forest.trees.agg(F.max(F.size("nodes"))).first(),
        )
    assert set(actual) == {
        (left, right)
        for left, right in signed[find_pairs_within_radius(crowded_prints, radius)]
        if right < left
    }
    assert forest.crowded and max_tree_size < 4 * 200


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = np.random.default_rng(1).permutation(150).tolist()
    edges = [
        *itertools.pairwise(chain),
        *((999, node) for node in range(500, 700)),
        (-5, -5),
        (-1, -2),
        (-2, -1),
    ]
    with scratch_tables(spark, "test") as store:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "node long, other long"), store
            ).collect()
        )
    expected = reference_connected_components(itertools.chain(*edges), edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_grouping_is_transitive_and_handles_string_null_and_duplicate_ids(spark):
    rows = [
        ("d", 0),
        ("c", 3),
        (None, 15),
        ("b", 63),
        ("b", 63),
        ("a", -1),
        (None, 0xFFFF0000),
        ("e", None),
    ]
    actual = group_fingerprints(
        spark.createDataFrame(rows, "doc_id string, fingerprint long")
    ).collect()
    assert len(actual) == len(rows) and {
        (row.fingerprint, row.component_id, row.kept) for row in actual
    } == {
        *((0, "b", False), (3, "b", False), (15, "b", False), (63, "b", True)),
        *((-1, "a", True), (0xFFFF0000, None, True), (None, "e", True)),
    }


def test_corpus_groups_match_reference(spark, small_dir):
    texts = {
        doc_id: row.text
        for doc_id, row in collect_by_key(
            queries.read_table(spark, small_dir, "documents")
        ).items()
    }
    ids = np.array(list(texts))
    fingerprints = list(map(plain_fingerprint, texts.values()))
    components = reference_connected_components(
        ids, ids[find_pairs_within_radius(fingerprints, 2)]
    )
    expected = {
        (doc_id, f"{bits:016x}", components[doc_id], components[doc_id] == doc_id)
        for doc_id, bits in zip(texts, fingerprints)
    }
    assert set(queries.simhash_groups(spark, small_dir).collect()) == expected


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    long_text = prose(0, 20_000)
    texts = [
        long_text + " more",
        long_text.upper(),
        long_text.upper(),
        None,
        " ",
        prose(1),
        prose(2),
    ]
    ids = [5, 4, 4, 2, 3, 1, None]
    documents = with_conflicting_columns(
        make_documents(spark, texts, ids), "fingerprint", "kept", "component_id"
    )
    rows = documents.collect()
    assert sorted(drop_near_duplicates(documents).collect(), key=str) == [
        rows[5],
        rows[3],
        rows[1],
        rows[6],
    ]
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
