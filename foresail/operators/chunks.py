"""Chunking for operations that need a fixed-size window of neighbouring values.

A history is split by age into fixed-size *chunks*; chunk 0 holds the latest values. Rows near a boundary are
replicated to the neighbouring chunk, so that each chunk can be processed independently as one array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foresail.functions.arrays import collect_ordered_list
from foresail.functions.numbers import integer_divide
from foresail.operators.arrow import group_into_lists, list_lengths
from foresail.operators.blocks import BlockedWindow

CHUNK_SIZE = 1 << 14


def pack_chunks(
    history: DataFrame, overlap: int = 0, size: int = CHUNK_SIZE
) -> DataFrame:
    """Return one row per item and ``chunk`` with ``values`` and ``times`` arrays (oldest first) and ``last_ts``.

    The first ``n_borrowed`` values, at most ``overlap``, are replicated from older chunks.
    """
    packed = (
        replicate_to_chunks(history, overlap, 0, size)
        .groupBy("item_id", "chunk")
        .agg(
            collect_ordered_list(F.col("y"), -F.col("age")).alias("values"),
            F.sort_array(F.collect_list("ts")).alias("times"),
            F.max("ts").alias("last_ts"),
        )
    )
    return packed.withColumn(
        "n_borrowed", F.greatest(F.size("values") - size, F.lit(0))
    )


def forward_fill_blocks(series: DataFrame, overlap: int) -> DataFrame:
    """Return one chunk per block with ``times`` and forward-filled ``values``, prefixed by ``overlap`` earlier values.

    Leading nulls stay null. Only each block's trailing values are exchanged, avoiding the shuffle in ``pack_chunks``.
    """

    @F.arrow_udf("array<double>")
    def fill_forward(lists: pa.Array) -> pa.Array:
        values = lists.flatten()
        lengths = list_lengths(lists)
        is_source = values.is_valid().to_numpy(zero_copy_only=False)
        is_source[np.cumsum(lengths) - lengths] = True
        return group_into_lists(
            values.take(np.maximum.accumulate(is_source * np.arange(len(values)))),
            lengths,
        )

    def last_non_null(values: Column) -> Column:
        return F.try_element_at(F.array_compact(values), F.lit(-1))

    points = F.sort_array(F.collect_list(F.struct("ts", "target"))).alias("points")
    blocks = BlockedWindow.of_series(
        series.select("item_id", "ts", "target")
    ).aggregate(points)
    join_keys = ["item_id", "block"]
    targets = F.col("points.target")
    n_older = F.greatest(F.size("points") - overlap, F.lit(0))
    tail = F.slice(targets, n_older + 1, overlap)
    before_tail = last_non_null(F.slice(targets, 1, n_older))
    block_window = Window.partitionBy("item_id").orderBy("block")
    carried_value = F.last("last_known", ignorenulls=True).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_tail = F.transform(
        "tail",
        lambda _, i: F.coalesce(last_non_null(F.slice("tail", 1, i + 1)), "before"),
    )
    preceding_values = F.flatten(
        F.collect_list(filled_tail).over(block_window.rowsBetween(-overlap, -1))
    )
    overlap_values = F.slice(
        F.concat(F.array_repeat(F.lit(None), overlap), preceding_values),
        -overlap,
        overlap,
    )
    block_overlaps = (
        blocks.select(
            *join_keys,
            tail.alias("tail"),
            before_tail.alias("before"),
            last_non_null(targets).alias("last_known"),
        )
        .withColumn("before", F.coalesce("before", carried_value))
        .select(*join_keys, overlap_values.alias("border"))
    )
    values = fill_forward(F.concat("border", targets)).alias("values")
    return blocks.join(block_overlaps.hint("shuffle_hash"), join_keys).select(
        "item_id", F.col("points.ts").alias("times"), values
    )


def collect_sliding_windows(
    df: DataFrame,
    value_col: str,
    n_preceding: int,
    n_following: int,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return each row's ``item_id``, ``ts`` and ``nearby``, the sliding window of ``value_col`` around that row.

    ``nearby`` is oldest first and null-padded at both ends of the series. ``df`` must have an ``age`` column. Slicing
    one array per chunk is several times faster than evaluating a window function for each neighbour.
    """
    age = F.col("age")
    null_value = F.lit(None).cast("double")
    point = F.struct("age", "ts", F.col(value_col).alias("value"))
    padded = F.concat(
        F.array_repeat(null_value, n_preceding),
        "points.value",
        F.array_repeat(null_value, n_following),
    )
    return (
        replicate_to_chunks(df, n_preceding, n_following, size)
        .groupBy("item_id", "chunk")
        .agg(F.sort_array(F.collect_list(point), asc=False).alias("points"))
        .select("item_id", "chunk", "points", padded.alias("values"))
        .select(
            "item_id", "chunk", "values", F.posexplode("points").alias("place", "point")
        )
        .select("*", "point.*")
        .filter(F.col("chunk") == integer_divide(age, size))
        .select(
            "item_id",
            "ts",
            F.slice("values", F.col("place") + 1, n_preceding + 1 + n_following).alias(
                "nearby"
            ),
        )
    )


def replicate_to_chunks(
    df: DataFrame, n_preceding: int, n_following: int, size: int
) -> DataFrame:
    """Assign each row to its ``chunk`` and replicate it to every other chunk whose sliding windows include it."""
    return df.selectExpr(
        "*",
        f"explode(sequence(greatest(age - {n_preceding}, 0) DIV {size}, (age + {n_following}) DIV {size})) AS chunk",
    )
