"""Read folders of text files line by line so that Spark can split large files across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.operators.blocks import BlockedWindow
from foresail.sources.hidden_files import read_hidden_files, visible_paths


def scan_text(
    spark: SparkSession,
    path: str,
    whole_files: bool = False,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Read each line or whole file as ``text``, with its ``file_path``, ``modified_ms`` and ``split_start``.

    ``path`` is a file or a folder. ``keys`` optionally restricts the scan to the given relative file paths.
    """
    reader = spark.read.schema("text string").options(
        lineSep="\n", recursiveFileLookup=True
    )
    visible_df = reader.text(visible_paths(path, keys), wholetext=whole_files).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.unix_millis("_metadata.file_modification_time").alias("modified_ms"),
        F.col("_metadata.file_block_start").alias("split_start"),
        "text",
    )
    if (hidden_df := read_hidden_files(spark, path, keys, decompress=True)) is None:
        return visible_df
    text = F.col("content").cast("string")
    text = text if whole_files else F.explode(F.split(text, "\n"))
    return visible_df.union(hidden_df.select("uri", "modified_ms", F.lit(0), text))


def line_blocks(lines: DataFrame) -> BlockedWindow:
    """Build a per-file ``BlockedWindow`` with one block per input split. ``lines`` must still be in scan order."""
    indexed_df = lines.withColumn("scan_order", F.monotonically_increasing_id())
    return BlockedWindow(
        indexed_df.withColumnRenamed("split_start", "block"),
        "file_path",
        "scan_order",
        F.col("block"),
    )
