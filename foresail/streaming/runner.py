"""Helpers for running streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foresail.sources.files import spark_path

# State is stored in RocksDB on executor disks. Changelog checkpointing uploads only each batch's state changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return its output, or raise its exception if it failed."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    rows: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_path: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Run a micro-batch every ``interval`` (e.g. ``"1 minute"``); if unset, process all available input and stop.

    The checkpoint is stored under ``output_path``, so restarting with the same path resumes the query. Spark replays
    the interrupted batch on restart, so ``handle_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        rows.writeStream.foreachBatch(handle_batch).outputMode(mode).trigger(**trigger)
    )
    # A query copies the session config when it starts. Values set by the user are not overridden.
    conf = rows.sparkSession.conf
    unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_SETTINGS[key])
        return writer.option(
            "checkpointLocation", spark_path(output_path, "progress")
        ).start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one numbered micro-batch per trigger, for jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
