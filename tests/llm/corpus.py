"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
WORDS = [
    first + second + third
    for third in ["", *_SYLLABLES]
    for first in _SYLLABLES
    for second in _SYLLABLES
]


def prose(seed: object, n_words: int = 120, words: list[str] = WORDS) -> str:
    """Generate sentences with a Zipf-like word frequency distribution."""
    sampled_words = random.Random(str(seed)).choices(
        words, [1 / rank for rank in range(5, len(words) + 5)], k=n_words
    )
    return " ".join(
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One two",
    "same same same same",
    "same same same same",
    "12 345 !?",
    "Ärger É é é İ ß x y \u0085z 😀 漢字\x00\x01 end\x1c.",
    "a b\n\na b\n \n \na b\r\na b\n<|endoftext|> #*$%&",
    "x" * 300_000,
    prose("long", 70_000),
]


def make_documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None, **columns
) -> DataFrame:
    """Build a documents DataFrame coalesced to three partitions. IDs are sequential from 0 unless ``ids`` is given."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    columns = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **columns})
    ).coalesce(3)


def make_labels(
    spark: SparkSession,
    label_column: str,
    labels: Iterable[tuple[int | None, int | None]],
) -> DataFrame:
    schema = pa.struct({"doc_id": pa.int64(), label_column: pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(list(labels), schema))
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    internal_columns = (
        "count",
        "weight",
        "node",
        "root",
        "salt",
        "row",
        "cell",
        "block",
        "shard",
        "part",
        "col",
        "id",
    )
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in (*internal_columns, *extra_columns)
            if name not in df.columns
        }
    )


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}
