"""Spark utilities shared by corpus operators: scratch tables, size-checked broadcasts and corpus-wide counts."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.session import checkpoint, run_folder
from foresail.sources.files import remove_own_folder

Materializer = Callable[[DataFrame], DataFrame]

_BLOCK_CELLS = 1_024
# A key is considered hot if it has more than this many rows.
_HOT_KEY_THRESHOLD = 16
_BYTES_PER_KEY = 16


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a new directory under ``spark.checkpoint.dir`` and reads it back.

    A materialized table survives executor loss and, unlike a checkpoint, gives the optimizer accurate size statistics.
    The directory is deleted on exit, so any DataFrame used outside the context must be checkpointed.
    """
    scratch_dir = run_folder(spark, name)
    table_ids = itertools.count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        remove_own_folder(spark, scratch_dir)


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Broadcast ``df`` if ``n_bytes`` is within the session's broadcast threshold; otherwise leave it to a shuffle join."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return F.broadcast(df) if n_bytes <= threshold else df


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across reruns and retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def salt_hot_key_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add a ``copy_no`` salt that numbers identical rows from 0 if their ``key`` is hot, and is null otherwise.

    Hash partitioning cannot spread fully identical rows. They are therefore counted, which combines them before the
    shuffle, and then regenerated with their salts in ranges distributed across tasks. Null is treated as a regular key.
    Hot key detection reads only the key column, and the rows are not shuffled if there are no hot keys.
    """
    key_hash = F.xxhash64(key).alias("key")
    null_salt = F.lit(None).cast("bigint").alias("copy_no")
    hot_keys = checkpoint(
        df.groupBy(key_hash)
        .count()
        .filter(F.col("count") > _HOT_KEY_THRESHOLD)
        .select("key")
    )
    if not (n_hot_keys := hot_keys.count()):
        return df.select("*", null_salt)

    hot_keys = broadcast_if_small(hot_keys, n_hot_keys * _BYTES_PER_KEY)
    keyed = df.select(F.struct("*").alias("row"), key_hash)
    row_counts = keyed.join(hot_keys, "key", "left_semi").groupBy("row").count()
    range_size = F.ceil(F.sqrt("count"))
    max_salt = F.col("count") - 1
    ranges = row_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_salt, range_size))
    ).repartition("row", "first")
    salts = F.sequence("first", F.least(F.col("first") + range_size - 1, max_salt))
    salted = ranges.select("row.*", F.explode(salts).alias("copy_no"))
    return (
        keyed.join(hot_keys, "key", "left_anti")
        .select("row.*", null_salt)
        .union(salted)
    )


def add_up(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all rows into a fixed-shape count array; ``accumulate(batch, counts)`` updates ``counts`` in place.

    Each task builds a partial array. The arrays are split into blocks and summed per block on the executors,
    so the driver collects only one array regardless of the number of tasks.
    """
    size = int(np.prod(shape))
    schema = "block bigint, counts binary"

    def allocate_counts() -> tuple[np.ndarray, np.ndarray]:
        blocks = np.zeros((-(-size // _BLOCK_CELLS), _BLOCK_CELLS), np.int64)
        return blocks, blocks.ravel()[:size].reshape(shape)

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        serialized = pa.array(
            [block.tobytes() for block in blocks.values()], pa.binary()
        )
        return pa.record_batch(
            {"block": pa.array(list(blocks), pa.int64()), "counts": serialized}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, counts = allocate_counts()
        for batch in batches:
            accumulate(batch, counts)
        yield to_record_batch(
            {block_id: block for block_id, block in enumerate(blocks) if block.any()}
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, block in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            ):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(block, np.int64)
        yield to_record_batch(sums)

    blocks, total = allocate_counts()
    block_sums = (
        df.mapInArrow(count_partition, schema)
        .repartition("block")
        .mapInArrow(merge_blocks, schema)
    )
    for block_id, block in block_sums.collect():
        blocks[block_id] = np.frombuffer(block, np.int64)
    return total
