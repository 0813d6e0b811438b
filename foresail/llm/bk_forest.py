"""An exact Hamming distance index for 64-bit fingerprints, using BK-trees over shards of bounded size.

In a BK-tree, children are keyed by their distance to the parent. By the triangle inequality, a probe at distance d
from a node can have neighbours only under the children whose keys differ from d by at most the radius.

Sharding relies on the pigeonhole principle. If the bits are split into radius + 1 blocks, two fingerprints within the
radius match on at least one block, so each fingerprint is assigned to one *bucket* per block. Oversized buckets are
split recursively on their remaining bits. This always terminates, since fewer bits allow fewer distinct fingerprints.
Buckets are then hash-partitioned into shards, and a probe searches only the shards that contain its own buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.llm.tables import Materializer, broadcast_if_small
from foresail.operators.arrow import to_arrays

_FINGERPRINT_BITS = 64
_N_DISTANCES = _FINGERPRINT_BITS + 1
_BYTES_PER_NODE = 12
_PROBE_BATCH_SIZE = 512


@dataclass(frozen=True)
class BKForest:
    """One BK-tree per shard, plus the oversized buckets that were split at each depth."""

    trees: DataFrame
    crowded: tuple[DataFrame, ...]
    n_shards: int
    radius: int

    @classmethod
    def grow(
        cls,
        fingerprints: DataFrame,
        radius: int,
        materialize: Materializer,
        tree_size: int = 2_048,
    ) -> BKForest:
        """Index the distinct values of the ``fingerprint`` column in trees of about ``tree_size`` nodes."""
        if not 0 <= radius < _FINGERPRINT_BITS:
            raise ValueError(
                f"The radius must lie between 0 and {_FINGERPRINT_BITS - 1}"
            )
        oversized, (bucketed, width) = [], _assign_initial_buckets(fingerprints, radius)
        while width > radius:
            buckets = materialize(
                bucketed.groupBy("bucket")
                .count()
                .filter(F.col("count") > tree_size)
                .select("bucket")
            )
            if buckets.isEmpty():
                break
            oversized.append(buckets)
            bucketed, width = _split_buckets(
                materialize(bucketed.join(buckets, "bucket", "left_semi")),
                width,
                radius,
            )

        assignments = _assign_final_buckets(fingerprints, oversized, radius)
        n_nodes = assignments.count()
        n_shards = n_nodes // tree_size + 1
        shards = _group_by_shard(assignments, n_shards, "nodes")
        trees = materialize(
            shards.mapInArrow(
                _build_trees, "shard bigint, nodes array<bigint>, slots array<int>"
            )
        )
        return cls(
            broadcast_if_small(trees, n_nodes * _BYTES_PER_NODE),
            tuple(oversized),
            n_shards,
            radius,
        )

    def neighbours(self, fingerprints: DataFrame) -> DataFrame:
        """Pair each fingerprint (``node``) with every smaller indexed fingerprint (``other``) within the radius.

        A pair appears once per shard that contains it. The trees are broadcast if their total size is within the
        session's broadcast threshold; otherwise each tree is sent only to the task that searches it.
        """
        probes = _group_by_shard(
            _assign_final_buckets(fingerprints, self.crowded, self.radius),
            self.n_shards,
            "probes",
        )
        search = partial(_search_trees, self.radius)
        return probes.join(self.trees, "shard").mapInArrow(
            search, "node bigint, other bigint"
        )


def build_tree(nodes: np.ndarray) -> np.ndarray:
    """Build a BK-tree from distinct values, level by level, with the first value as the root.

    Returns each node's *slot*: its parent's index times 65, plus its distance to that parent.
    """
    slots = np.zeros(len(nodes), np.int32)
    pending = np.arange(1, len(nodes))
    parents = np.zeros_like(pending)
    while len(pending):
        slots[pending] = parents * _N_DISTANCES + np.bitwise_count(
            nodes[pending] ^ nodes[parents]
        )
        _, first_idx, inverse_idx = np.unique(
            slots[pending], return_index=True, return_inverse=True
        )
        slot_owners = pending[first_idx][inverse_idx]
        pending, parents = (
            pending[slot_owners != pending],
            slot_owners[slot_owners != pending],
        )
    return slots


def search_tree(
    nodes: np.ndarray, slots: np.ndarray, probes: np.ndarray, radius: int
) -> np.ndarray:
    """Return all (probe, node) pairs within the radius, using a breadth-first search over batches of probes."""
    children = np.zeros(len(nodes) * _N_DISTANCES, np.int32)
    children[slots[1:]] = np.arange(1, len(nodes))
    children = np.pad(children.reshape(-1, _N_DISTANCES), ((0, 0), (radius, radius)))
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    matches = []
    for active_probes in np.split(
        probes, range(_PROBE_BATCH_SIZE, len(probes), _PROBE_BATCH_SIZE)
    ):
        node_idx = np.zeros(len(active_probes), np.int32)
        while len(active_probes):
            distances = np.bitwise_count(active_probes ^ nodes[node_idx])
            within_radius = distances <= radius
            matches.append(
                np.column_stack(
                    [active_probes[within_radius], nodes[node_idx[within_radius]]]
                )
            )
            candidates = child_windows[node_idx, distances].ravel()
            valid_idx = np.flatnonzero(candidates != 0)
            active_probes = active_probes[valid_idx // (2 * radius + 1)]
            node_idx = candidates[valid_idx]
    return np.concatenate(matches)


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [
            build_tree(nodes.view(np.uint64)) for nodes in to_arrays(batch["nodes"])
        ]
        yield batch.append_column("slots", pa.array(slots, pa.list_(pa.int32())))


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for nodes, slots, probes in zip(
            *(to_arrays(batch[name]) for name in ("nodes", "slots", "probes"))
        ):
            node, other = (
                search_tree(
                    nodes.view(np.uint64), slots, probes.view(np.uint64), radius
                )
                .view(np.int64)
                .T
            )
            yield pa.record_batch(
                {"node": node[other < node], "other": other[other < node]}
            )


def _assign_initial_buckets(
    fingerprints: DataFrame, radius: int
) -> tuple[DataFrame, int]:
    root_bucket = fingerprints.select(
        "fingerprint", F.lit(0).alias("bucket"), F.col("fingerprint").alias("rest")
    )
    return _split_buckets(root_bucket, _FINGERPRINT_BITS, radius)


def _split_buckets(
    bucketed: DataFrame, width: int, radius: int
) -> tuple[DataFrame, int]:
    """Emit one row per block of the ``width`` bits in ``rest``, moving the block from ``rest`` into the bucket hash."""
    block_bits = min(width // (radius + 1), _FINGERPRINT_BITS // 2)
    sub_buckets = []
    for offset in range(0, block_bits * (radius + 1), block_bits):
        shifted = F.shiftrightunsigned("rest", offset)
        bucket = F.xxhash64(
            "bucket", F.lit(offset), shifted.bitwiseAND((1 << block_bits) - 1)
        )
        high_bits = F.shiftleft(F.shiftrightunsigned(shifted, block_bits), offset)
        remaining_bits = high_bits.bitwiseOR(
            F.col("rest").bitwiseAND((1 << offset) - 1)
        )
        sub_buckets.append(
            F.struct(bucket.alias("bucket"), remaining_bits.alias("rest"))
        )
    return (
        bucketed.select("fingerprint", F.inline(F.array(*sub_buckets))),
        width - block_bits,
    )


def _assign_final_buckets(
    fingerprints: DataFrame,
    oversized: tuple[DataFrame, ...] | list[DataFrame],
    radius: int,
) -> DataFrame:
    finalized, (bucketed, width) = [], _assign_initial_buckets(fingerprints, radius)
    for buckets in oversized:
        finalized.append(bucketed.join(buckets, "bucket", "left_anti"))
        bucketed, width = _split_buckets(
            bucketed.join(buckets, "bucket", "left_semi"), width, radius
        )
    return reduce(DataFrame.unionByName, finalized, bucketed)


def _group_by_shard(
    assignments: DataFrame, n_shards: int, output_column: str
) -> DataFrame:
    shard = F.pmod("bucket", F.lit(n_shards)).alias("shard")
    return assignments.groupBy(shard).agg(
        F.sort_array(F.collect_set("fingerprint")).alias(output_column)
    )
