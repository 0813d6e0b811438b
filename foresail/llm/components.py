"""Compute the connected components of an edge list using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.llm.tables import Materializer
from foresail.operators.skew import salted_left_join


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component. Root nodes themselves are omitted.

    ``input_edges`` has the columns ``node`` and ``other``; edges are undirected and may contain duplicates. In each
    iteration, every node takes its smallest neighbour as its parent and rewires its other edges to that parent; then
    each edge's destination is replaced by its own parent (pointer jumping). The edge count never grows and path
    lengths halve, so long chains converge in a logarithmic number of iterations. No component is ever collected in
    one place: minima are partially aggregated before the shuffle, and both sides of each join come directly from a
    shuffle, so adaptive query execution can split the skewed partitions of high-degree nodes.
    """
    edges = materialize(_orient_edges(input_edges.withColumn("moved", F.lit(True))))
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("node").agg(F.min("other").alias("parent")))
        non_parent_edges = edges.join(parents, "node").filter(
            F.col("other") != F.col("parent")
        )
        rewired_edges = non_parent_edges.select(
            F.col("parent").alias("node"), "other", F.lit(True).alias("moved")
        )
        parent_edges = parents.select(
            "node", F.col("parent").alias("other"), F.lit(False).alias("moved")
        )
        joined = parent_edges.unionByName(rewired_edges).join(
            parents.withColumnRenamed("node", "other"), "other", "left"
        )
        has_changed = F.col("moved") | F.col("parent").isNotNull()
        edges = materialize(
            _orient_edges(
                joined.withColumns(
                    {"other": F.coalesce("parent", "other"), "moved": has_changed}
                )
            )
        )
    return edges.select("node", F.col("other").alias("root"))


def assign_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str, materialize: Materializer
) -> DataFrame:
    """Add ``component_id``, the smallest id in the row's component, and ``kept``, true if that is the row's own id.

    Each row of ``members`` maps to a ``node``, which any number of duplicates may share. A row with a null node forms
    its own component. Null ids are ignored in the minimum, and their rows are kept only if all ids in the component
    are null.
    """
    roots = connected_components(edges, materialize)
    with_roots = materialize(
        salted_left_join(members, roots, ["node"], id_column).withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    with_ids = salted_left_join(with_roots, component_ids, ["root"], id_column).drop(
        "root"
    )
    component_id = F.coalesce("component_id", id_column)
    return with_ids.withColumns(
        {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col(id_column)),
        }
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger to its smaller endpoint and drop self-loops."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints, "moved")
