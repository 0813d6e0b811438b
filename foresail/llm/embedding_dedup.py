"""Near-duplicate embedding detection: lattice LSH generates candidates, and exact cosine similarity verifies them.

Identical vectors are deduplicated first, keeping their counts. In each hash table a vector probes its own cell and a
few neighbouring cells, and the vectors hashed to those cells are its candidates. Vectors with the same minimum
candidate id form a cluster (the ``clump`` column), which groups near-duplicates without enumerating pairs. Clusters
that share a candidate pair are compared in blocks of bounded size, as matrix products distributed over many tasks.
Each product emits a match count and one edge per vector, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresail.llm.components import assign_component_ids
from foresail.llm.lattice import LatticeHash
from foresail.llm.tables import Materializer, scratch_tables
from foresail.operators.arrow import list_lengths
from foresail.session import checkpoint, use_all_cores

MIN_COSINE = 0.98

_VECTOR_BATCH_SIZE = 1_024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    lattice: LatticeHash | None = None,
    block_size: int = 1_024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine`` and they have the same
    dimension and the same value in the ``within`` column. There are no false positives; ``lattice`` controls the false
    negative rate, by default one in 100,000 at the threshold itself. A row is never linked if its ``within`` value is
    null, or if its vector is null, empty, all zeros or contains a null or non-finite value. Duplicate rows are linked
    to each other, other columns are ignored, and null ids are handled as in ``assign_component_ids``.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie above 0 and be 1 at most")
    label = F.col(within) if within else F.lit(0)
    scope = F.xxhash64(label, F.size("embedding"))
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), scope, "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    digest = F.when(label.isNotNull() & _is_finite_nonzero(F.col("embedding")), digest)
    hashed_df = embeddings.select(
        "vec_id", "embedding", scope.alias("scope"), digest.alias("digest")
    )

    with scratch_tables(embeddings.sparkSession, "embeddings") as materialize:
        deduped_df = hashed_df.dropna(subset="digest").groupBy("digest", "scope")
        deduped_df = deduped_df.agg(
            F.first("embedding").alias("embedding"), F.count("*").alias("copies")
        )
        vectors_df = materialize(
            deduped_df.withColumn("node", F.monotonically_increasing_id())
        )
        lattice = lattice or LatticeHash.sized_for(vectors_df.count())
        block_pairs_df = _build_block_pairs(
            vectors_df, lattice, min_cosine, block_size, materialize
        )
        edges_df = materialize(
            block_pairs_df.mapInArrow(
                partial(_compare_block_pairs, min_cosine),
                "node bigint, other bigint, n_links bigint",
            )
        )

        link_counts_df = vectors_df.join(
            edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        link_counts_df = link_counts_df.select(
            "digest",
            "node",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
        members_df = materialize(
            hashed_df.select("vec_id", "digest")
            .join(link_counts_df, "digest", "left")
            .drop("digest")
        )
        components_df = assign_component_ids(
            members_df,
            edges_df.select("node", "other").distinct(),
            "vec_id",
            materialize,
        )
        return checkpoint(
            components_df.select(
                "vec_id",
                F.zeroifnull("n_links").alias("n_links"),
                "component_id",
                "kept",
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _build_block_pairs(
    vectors_df: DataFrame,
    lattice: LatticeHash,
    min_cosine: float,
    block_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Return each candidate pair of blocks once, as ``left`` and ``right``, including self-pairs."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, unit_vectors in _iter_normalized_batches(batch["embedding"]):
                nodes = np.repeat(batch["node"].to_numpy()[indices], 1 + lattice.probes)
                is_own_cell = np.arange(len(nodes)) % (1 + lattice.probes) == 0
                for table in range(lattice.tables):
                    cell_keys = (
                        lattice.cells(unit_vectors, table, min_cosine)
                        ^ batch["scope"].to_numpy()[indices, None]
                    )
                    yield pa.record_batch(
                        {
                            "cell": cell_keys.ravel(),
                            "node": nodes,
                            "is_own": is_own_cell,
                        }
                    )

    probes_df = materialize(
        use_all_cores(vectors_df).mapInArrow(
            generate_probes, "cell bigint, node bigint, is_own boolean"
        )
    )
    clusters_df, pairs_df = _find_candidate_clusters(probes_df, materialize)
    oversized_df = materialize(
        clusters_df.groupBy("clump")
        .agg(F.ceil(F.count("*") / block_size).alias("parts"))
        .filter("parts > 1")
    )
    n_blocks = F.coalesce("parts", F.lit(1))
    salt = F.pmod(F.xxhash64("node"), n_blocks).alias("part")
    salted_df = (
        clusters_df.join(oversized_df, "clump", "left")
        .select("node", "clump", salt)
        .join(vectors_df, "node")
    )
    members = F.collect_list(F.struct("node", "copies", "embedding")).alias("members")
    blocks_df = materialize(salted_df.groupBy("clump", "part", "scope").agg(members))
    for side in ("left", "right"):
        pairs_df = pairs_df.join(
            oversized_df.withColumnRenamed("clump", f"{side}_clump"),
            f"{side}_clump",
            "left",
        )
        pairs_df = pairs_df.withColumn(
            f"{side}_part", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        ).drop("parts")
        pairs_df = pairs_df.repartition(f"{side}_clump", f"{side}_part")
    pairs_df = pairs_df.filter("left_clump != right_clump OR left_part <= right_part")
    for side in ("right", "left"):
        join_keys = [f"{side}_clump", f"{side}_part"]
        pairs_df = pairs_df.join(
            blocks_df.toDF(*join_keys, f"{side}_scope", side), join_keys
        )
    return pairs_df.filter("left_scope = right_scope").select("left", "right")


def _find_candidate_clusters(
    probes_df: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the cluster (``clump``) of each colliding ``node`` and the candidate ``left_clump``/``right_clump`` pairs."""
    min_node = F.min(F.when(F.col("is_own"), F.col("node"))).alias("host")
    shared_cells_df = (
        probes_df.groupBy("cell")
        .agg(min_node, F.count("*").alias("n_visits"))
        .filter("host IS NOT NULL AND n_visits > 1")
    )
    collisions_df = materialize(
        probes_df.join(materialize(shared_cells_df.select("cell", "host")), "cell")
    )
    clusters_df = materialize(
        collisions_df.groupBy("node").agg(F.min("host").alias("clump"))
    )
    cell_clusters_df = materialize(
        collisions_df.join(clusters_df, "node")
        .groupBy("cell", "clump")
        .agg(F.max("is_own").alias("is_own"))
    )
    candidates_df = cell_clusters_df.join(
        cell_clusters_df.filter("is_own").select(
            "cell", F.col("clump").alias("resident")
        ),
        "cell",
    )
    pair_columns = F.least("clump", "resident").alias("left_clump"), F.greatest(
        "clump", "resident"
    ).alias("right_clump")
    return clusters_df, candidates_df.select(*pair_columns).distinct()


def _iter_normalized_batches(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices and their L2-normalised vectors, grouped by dimension."""
    dimensions = list_lengths(vectors)
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        for batch_indices in np.split(
            indices, range(_VECTOR_BATCH_SIZE, len(indices), _VECTOR_BATCH_SIZE)
        ):
            yield batch_indices, _l2_normalize(vectors.take(batch_indices))


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Scale vectors to unit norm, first dividing by the max absolute value so squares do not overflow or underflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _compare_block_pairs(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each matched vector in a block pair, yield its number of matching rows and one node in its component."""
    for batch in batches:
        edges = [np.empty((3, 0), np.int64)]
        for left, right in zip(batch["left"], batch["right"]):
            left_nodes, left_copies, left_vectors = left.values.flatten()
            right_nodes, right_copies, right_vectors = right.values.flatten()
            adjacency = (
                _l2_normalize(left_vectors) @ _l2_normalize(right_vectors).T
                >= min_cosine
            )
            if left_nodes.equals(right_nodes):
                adjacency = np.triu(adjacency, 1)
            if adjacency.any():
                row_roots, column_roots = _find_component_roots(adjacency)
                edges.append(
                    np.stack(
                        [
                            left_nodes,
                            left_nodes.to_numpy()[row_roots],
                            adjacency @ right_copies.to_numpy(),
                        ]
                    )
                )
                edges.append(
                    np.stack(
                        [
                            right_nodes,
                            left_nodes.to_numpy()[column_roots],
                            left_copies.to_numpy() @ adjacency,
                        ]
                    )
                )
        columns = np.hstack(edges)
        yield pa.record_batch(
            list(columns[:, columns[2] > 0]), names=["node", "other", "n_links"]
        )


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the lowest row index connected to each row and column of an adjacency matrix, by breadth-first search."""
    row_roots, column_roots = (np.full(size, -1) for size in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier_rows = [root] if row_roots[root] < 0 else []
        while len(frontier_rows):
            row_roots[frontier_rows] = root
            frontier_columns = np.flatnonzero(
                adjacency[frontier_rows].any(axis=0) & (column_roots < 0)
            )
            column_roots[frontier_columns] = root
            frontier_rows = np.flatnonzero(
                adjacency[:, frontier_columns].any(axis=1) & (row_roots < 0)
            )
    return row_roots, column_roots
