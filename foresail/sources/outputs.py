"""Read and write versioned job outputs. Each write supersedes the previous run's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foresail.sources.merged_table import TableManifest
from foresail.sources.versions import new_version, resolve_data_path


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame backed by the written files."""
    with new_version(rows.sparkSession, path) as version_path:
        rows.write.parquet(version_path, partitionBy=partition_by or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(version_path)


def write_lines(rows: DataFrame, column: str, path: str) -> None:
    """Write a string column as text, one line per row."""
    with new_version(rows.sparkSession, path) as version_path:
        rows.select(column).write.text(version_path)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a versioned output, merged table, batch log or plain Parquet folder."""
    manifest = TableManifest.of(spark, path)
    return (
        manifest.read(spark, path)
        if manifest
        else spark.read.parquet(resolve_data_path(spark, path))
    )
