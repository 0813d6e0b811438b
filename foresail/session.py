"""Spark session setup, partitioning helpers and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_BYTES_SETTING = "spark.foresail.bytesPerTask"

# A reading takes about 15 bytes in Parquet, and about ten times that in each hash table or sort buffer.
_TASK_BYTES = 4 << 20

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "foresail",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on these settings, so any other session also works."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of the block, unless the user has already set it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only local mode falls back to a temporary directory, since on a cluster it would exist on just one node.
    The temporary directory is removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="foresail-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if (
        not checkpoint_dir
        or urlsplit(shared_dir).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_task_count(frame: DataFrame) -> int:
    """Estimate the number of tasks needed for the largest source of ``frame``, without triggering a Spark job.

    File sources get one task per ``spark.foresail.bytesPerTask`` bytes on disk, and checkpoints get one task per
    partition. Streams and sources of unknown size count as 0.
    """
    if frame.isStreaming:
        return 0
    task_bytes = int(frame.sparkSession.conf.get(TASK_BYTES_SETTING, str(_TASK_BYTES)))
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    task_counts = [0]
    for source in map(sources.apply, range(sources.size())):
        if source.nodeName() == "LogicalRDD":
            task_counts.append(source.rdd().getNumPartitions())
        elif (
            source.nodeName() == "LogicalRelation"
            and "HadoopFsRelation" in source.relation().getClass().getName()
        ):
            task_counts.append(-(-source.relation().sizeInBytes() // task_bytes))
    return max(task_counts)


def is_large(frame: DataFrame) -> bool:
    """Return whether the estimated task count for ``frame`` exceeds the core count."""
    return estimate_task_count(frame) > core_count(frame.sparkSession)


def spread_if_large(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into ``estimate_task_count`` partitions if that exceeds the core count.

    Spark aggregates a whole file split in one hash table and coalesces shuffle partitions by compressed size.
    With nearly unique grouping keys, both put millions of rows into a task's memory. After this repartition, a
    grouping that includes ``keys`` needs no further shuffle, and its task size stays constant as the input grows.
    """
    return (
        frame.repartition(estimate_task_count(frame), *keys)
        if is_large(frame)
        else frame
    )


def use_all_cores(frame: DataFrame) -> DataFrame:
    """Repartition a table or checkpoint to one partition per core if it has fewer; otherwise return it unchanged.

    Spark sizes partitions by bytes, which leaves cores idle during compute-heavy work on small inputs.
    """
    num_cores = core_count(frame.sparkSession)
    return (
        frame.repartition(num_cores)
        if frame.rdd.getNumPartitions() < num_cores
        else frame
    )
