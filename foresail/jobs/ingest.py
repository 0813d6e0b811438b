"""Ingestion jobs that parse measurement exports, convert readings to series and upsert batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foresail.functions.clock import (
    HOUR_S,
    time_bucket_index,
    time_bucket_start,
    to_seconds,
)
from foresail.jobs.settings import require_settings
from foresail.operators.series import (
    SERIES_KEY,
    SeriesColumns,
    rejected_rows,
    to_points,
    to_series,
)
from foresail.sources.files import spark_path
from foresail.sources.measurements import parse_lines
from foresail.sources.merged_table import MergedTable
from foresail.sources.outputs import write_table

# Hours covered by each partition of a series table.
PARTITION_HOURS = 7 * 24


def ingest_lines(lines_df: DataFrame, output_path: str | None) -> DataFrame:
    """Parse measurement lines and write them partitioned by ``status`` in a single pass. Return all rows.

    The ``status=ok`` partition holds valid rows. The others hold quarantined rows, which keep their raw ``text``.
    """
    require_settings(output_path=output_path)
    parsed_df = parse_lines(lines_df).withColumn(
        "text", F.when(F.col("status") != "ok", F.col("text"))
    )
    return write_table(parsed_df, output_path, "status")


def ingest_series(
    raw_df: DataFrame, columns: SeriesColumns, output_path: str | None
) -> tuple[DataFrame, DataFrame]:
    """Convert raw readings into ``series`` and ``quarantine`` tables under the output path, and return both."""
    require_settings(output_path=output_path)
    series_df = write_table(
        to_series(raw_df, columns), spark_path(output_path, "series")
    )
    return series_df, write_table(
        rejected_rows(raw_df, columns), spark_path(output_path, "quarantine")
    )


def get_series_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_hours: int = PARTITION_HOURS,
    order_cols: Sequence[str] = (),
    key: Sequence[str] = ("ts", "item_id"),
) -> MergedTable:
    """Return the series table at ``path``, time-partitioned on the first column of ``key``."""
    partition_expr = time_bucket_index(F.col(key[0]), partition_hours * HOUR_S)
    return MergedTable(
        spark,
        path,
        schema,
        f"period_of_{partition_hours}h",
        partition_expr,
        key,
        order_cols,
    )


def upsert_readings(
    batch_df: DataFrame,
    columns: SeriesColumns,
    table_path: str | None,
    partition_hours: int = PARTITION_HOURS,
) -> MergedTable:
    """Upsert raw readings into the series table, keeping the highest version of each reading.

    Batches may arrive out of order, and an interrupted batch is safe to retry.
    """
    require_settings(table_path=table_path, version_column=columns.version)
    reserved_cols = {columns.item, columns.time, columns.target, *SERIES_KEY, "target"}
    points_df = to_points(
        batch_df,
        columns,
        keep=[name for name in batch_df.columns if name not in reserved_cols],
    )
    table = get_series_table(
        batch_df.sparkSession,
        table_path,
        points_df.schema,
        partition_hours,
        [columns.version],
    )
    table.merge(points_df)
    return table


def backfill(
    raw_df: DataFrame,
    columns: SeriesColumns,
    arrival_col: str,
    table_path: str | None,
    n_batches: int,
) -> DataFrame:
    """Upsert historical readings in batches covering equal time ranges of ``arrival_col``, and return the table."""
    arrival_ts = F.col(arrival_col)
    min_s, max_s = raw_df.agg(
        F.zeroifnull(to_seconds(F.min(arrival_ts))),
        F.zeroifnull(to_seconds(F.max(arrival_ts))),
    ).first()
    boundaries = [
        time_bucket_start(F.lit(min_s + (max_s + 1 - min_s) * i // n_batches), 1)
        for i in range(n_batches + 1)
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        table = upsert_readings(
            raw_df.filter((arrival_ts >= start) & (arrival_ts < end)),
            columns,
            table_path,
        )
    return table.read()
