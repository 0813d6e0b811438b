"""Tests for near-duplicate vector detection against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from foresail.llm.embedding_dedup import find_near_duplicate_vectors
from foresail.llm.lattice import NEIGHBOUR_OFFSETS, LatticeHash, find_nearest_points
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = find_nearest_points(points)
    assert (
        len(NEIGHBOUR_OFFSETS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ NEIGHBOUR_OFFSETS.T <= 1).all()


@pytest.mark.parametrize(
    ("length", "cosine", "n_vectors"),
    [(3, 0.98, 10), (64, 0.98, 10**9), (384, 0.9, 10**6)],
)
def test_pairs_at_threshold_collide_and_multiprobe_improves_recall(
    length, cosine, n_vectors
):
    left, noise = l2_normalise(np.random.default_rng(1).normal(size=(2, 1000, length)))
    right = cosine * left + np.sqrt(1 - cosine**2) * l2_normalise(
        noise - (noise * left).sum(axis=1)[:, None] * left
    )
    lattice = LatticeHash.sized_for(n_vectors)
    left_cells, right_cells = (
        np.array([lattice.cells(vectors, t, cosine) for t in range(lattice.tables)])
        for vectors in (left, right)
    )
    collisions = (left_cells == right_cells[..., :1]) | (
        right_cells == left_cells[..., :1]
    )
    assert (
        collisions.any(axis=(0, 2)).mean() >= 0.999
        and collisions.any(axis=2).mean() > 1.5 * collisions[..., 0].mean()
    )


def test_link_counts_and_components_match_brute_force(spark, settings):
    """Cover exact duplicates, a transitive chain, and a cluster (a third of the rows) straddling the threshold."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(2)
    base_vectors = l2_normalise(rng.normal(size=(300, 32)))
    cluster = base_vectors[0] + rng.normal(size=(250, 32)) * rng.uniform(
        0, 0.035, (250, 1)
    )
    chain = [
        np.cos(angle) * base_vectors[1] + np.sin(angle) * base_vectors[2]
        for angle in np.arange(12) * 0.15
    ]
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            chain,
            cluster[:20],
            3 * cluster[:9],
            [base_vectors[3]] * 150,
        ]
    )
    ids = rng.permutation(len(vectors))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(ids, ids[np.argwhere(adjacency)])

    df = spark.createDataFrame(
        list(zip(ids.tolist(), vectors.tolist(), labels.tolist())), SCHEMA
    )
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(df, "n_links", "scope", "digest"), block_size=16
    ).collect()
    expected = [
        (vec_id, n - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    ]
    assert sorted(actual) == sorted(expected)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None)]
    duplicate_rows = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    unmatched_rows += [
        (22, [1.0, 1.0, 0.0], 1),
        (23, [1.0, 1.0], 2),
        (24, [-1.0, -1.0], 1),
    ]
    actual = find_near_duplicate_vectors(
        spark.createDataFrame(unmatched_rows + duplicate_rows, SCHEMA)
    ).collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows] + [
        (vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicate_rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    empty_df = spark.createDataFrame([], SCHEMA).drop("label")
    assert find_near_duplicate_vectors(empty_df, within=None).collect() == []
    with pytest.raises(ValueError, match="min_cosine"):
        find_near_duplicate_vectors(empty_df, min_cosine=0)
