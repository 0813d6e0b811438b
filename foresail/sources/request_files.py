"""Read forecast requests from files, using each request's source location as its ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.sources.text_files import line_blocks, scan_text
from foresail.sources.versions import resolve_data_path


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``request_id`` and ``body`` from files that each contain one request, which may span multiple lines."""
    text_df = scan_text(spark, path, whole_files=True)
    return text_df.select(
        F.col("file_path").alias("request_id"), F.col("text").alias("body")
    )


def read_request_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``request_id`` and ``body`` from files with one request per line. Blank lines are skipped."""
    text_df = scan_text(spark, resolve_data_path(spark, path)).drop("modified_ms")
    lines = line_blocks(text_df).scan().filter(F.col("text").rlike(r"\S"))
    request_id = F.concat_ws("#", "file_path", F.col("position") + 1)
    return lines.select(request_id.alias("request_id"), F.col("text").alias("body"))
