"""Streaming jobs that incrementally update the series tables.

Corrections to a reading can arrive arbitrarily late, so a watermark could never evict its state. The stored table
serves as the state instead: each micro-batch merges its rows, and only the affected items and hours are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foresail.defaults import REQUEST_HORIZON, SMOOTHING_WEIGHT
from foresail.functions.arrays import explode_horizon, collect_ordered_list
from foresail.functions.clock import HOUR_S, time_bucket_index, time_bucket_start
from foresail.jobs.ingest import PARTITION_HOURS, get_series_table
from foresail.jobs.settings import require_settings
from foresail.operators.baselines import smoothed_level
from foresail.operators.grid import resample_to_slots
from foresail.operators.series import (
    SERIES_KEY,
    SeriesColumns,
    get_latest_records,
    to_points,
)
from foresail.sources.files import spark_path
from foresail.sources.measurements import (
    LINE_ORDER,
    POINT_SCHEMA,
    extract_lines_from_contents,
    extract_lines_from_scan,
    parse_lines,
    select_valid_points,
)
from foresail.sources.merged_table import MergedTable, batch_log
from foresail.sources.objects import read_objects
from foresail.sources.text_files import scan_text
from foresail.streaming.runner import StreamingJob, start_stream, create_trigger_stream

# Number of recent readings used for a live forecast, and number of hash buckets the items are partitioned into.
LIVE_CONTEXT_LENGTH = 24
ITEM_BUCKETS = 8

_FILE_STATE_SCHEMA = "object_key string, object_id bigint, size_bytes bigint"


def ingest_files(
    files: DataFrame,
    output_path: str | None,
    interval: str | None = None,
    partition_hours: int = PARTITION_HOURS,
) -> StreamingJob:
    """Upsert a stream of whole measurement files into ``series``, routing invalid lines to ``quarantine``."""
    require_settings(output_path=output_path)
    table, merge_lines = _line_sink(files.sparkSession, output_path, partition_hours)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_lines(extract_lines_from_contents(batch_df), batch_id)

    return StreamingJob(
        start_stream(files, merge_batch, output_path, interval), table.read
    )


def ingest_folder(
    spark: SparkSession,
    folder: str | None,
    output_path: str | None,
    interval: str | None = None,
    partition_hours: int = PARTITION_HOURS,
) -> StreamingJob:
    """Ingest a folder's files as ``ingest_files`` does, including files that are overwritten in place.

    Spark's file source tracks files by path only, so the ``files`` table records the modification time and size of
    each ingested file, and every micro-batch reads the files that are new or changed.
    """
    require_settings(folder=folder, output_path=output_path)
    table, merge_lines = _line_sink(spark, output_path, partition_hours)
    state_columns = StructType.fromDDL(_FILE_STATE_SCHEMA).names
    file_log = batch_log(
        spark,
        spark_path(output_path, "files"),
        StructType.fromDDL(f"{_FILE_STATE_SCHEMA}, batch_id int"),
    )

    def merge_changed_files(_: DataFrame, batch_id: int) -> None:
        ingested_df = file_log.read().filter(F.col("batch_id") < batch_id)
        changed_df = (
            read_objects(spark, folder)
            .select(state_columns)
            .join(ingested_df, state_columns, "left_anti")
        )
        if not changed_df.isEmpty():
            logged_df = file_log.merge(
                changed_df.withColumn("batch_id", F.lit(batch_id)), batch_id
            ).rows
            # Collect the paths to the driver: as with any file read, Spark needs them to plan the scan.
            keys = [key for (key,) in logged_df.select("object_key").collect()]
            merge_lines(
                extract_lines_from_scan(scan_text(spark, folder, keys=keys)), batch_id
            )

    return StreamingJob(
        start_stream(
            create_trigger_stream(spark), merge_changed_files, output_path, interval
        ),
        table.read,
    )


def hourly_series(
    readings: DataFrame,
    columns: SeriesColumns,
    output_path: str | None,
    interval: str | None = None,
    partition_hours: int = PARTITION_HOURS,
) -> StreamingJob:
    """Upsert incoming readings into ``series`` and maintain their hourly counts and means in ``hourly``."""
    require_settings(output_path=output_path, version_column=columns.version)
    spark = readings.sparkSession
    points_df = to_points(readings, columns, keep=[columns.version])
    series_table = get_series_table(
        spark,
        spark_path(output_path, "series"),
        points_df.schema,
        partition_hours,
        [columns.version],
    )
    hourly_table = get_series_table(
        spark,
        spark_path(output_path, "hourly"),
        resample_to_slots(points_df, HOUR_S).schema,
        partition_hours,
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merged = series_table.merge(batch_df)
        affected_df = (
            series_table.read(merged.partitions, _build_item_hour_filter(merged.rows))
            if merged.overlaps
            else merged.rows
        )
        hourly_table.merge(resample_to_slots(affected_df, HOUR_S))

    return StreamingJob(
        start_stream(points_df, merge_batch, output_path, interval), hourly_table.read
    )


def latest_forecasts(
    readings: DataFrame,
    columns: SeriesColumns,
    output_path: str | None,
    interval: str | None = None,
    buckets: int = ITEM_BUCKETS,
) -> StreamingJob:
    """Maintain each item's latest readings in ``contexts`` and their smoothed level in ``forecasts``.

    Readings are never deleted, so one that falls out of the context window cannot re-enter it and can be dropped.
    Each micro-batch reads only the buckets that contain its items, and writes only those items.
    """
    require_settings(output_path=output_path, version_column=columns.version)
    spark = readings.sparkSession
    points_df = to_points(readings, columns, keep=[columns.version])
    partition_column = f"bucket_of_{buckets}"
    bucket_expr = F.pmod(F.xxhash64("item_id"), F.lit(buckets))

    def build_contexts(df: DataFrame) -> DataFrame:
        # Spark applies the rank limit in each task before the shuffle, so even a skewed item shuffles few rows.
        rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("ts")))
        ranked_df = get_latest_records(df, SERIES_KEY, [columns.version]).withColumn(
            "rank", rank
        )
        context = collect_ordered_list(
            F.struct("ts", "target", columns.version), F.col("ts")
        ).alias("context")
        return (
            ranked_df.filter(F.col("rank") <= LIVE_CONTEXT_LENGTH)
            .groupBy("item_id")
            .agg(context)
        )

    def get_table(
        table_name: str, template_df: DataFrame, *key_columns: str
    ) -> MergedTable:
        return MergedTable(
            spark,
            spark_path(output_path, table_name),
            template_df.schema,
            partition_column,
            bucket_expr,
            key_columns,
        )

    contexts = get_table("contexts", build_contexts(points_df), "item_id")
    forecasts = get_table(
        "forecasts", _forecast_with_smoothing(build_contexts(points_df)), "item_id", "h"
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        items_df = batch_df.persist().select("item_id").distinct()
        try:
            affected_partitions = [
                f"{partition_column}={bucket_id}"
                for (bucket_id,) in batch_df.select(bucket_expr).distinct().collect()
            ]
            existing_df = contexts.read(
                affected_partitions,
                lambda df: df.join(items_df, "item_id", "left_semi"),
            )
            merged = contexts.merge(
                build_contexts(
                    batch_df.unionByName(
                        existing_df.select("item_id", F.inline("context"))
                    )
                )
            )
        finally:
            batch_df.unpersist()
        forecasts.merge(_forecast_with_smoothing(merged.rows))

    return StreamingJob(
        start_stream(points_df, merge_batch, output_path, interval), forecasts.read
    )


def _line_sink(
    spark: SparkSession, output_path: str, partition_hours: int
) -> tuple[MergedTable, Callable[[DataFrame, int], None]]:
    """Return the series table and a function that upserts a batch's valid lines into it and quarantines the rest."""
    schema = StructType.fromDDL(POINT_SCHEMA)
    table = get_series_table(
        spark, spark_path(output_path, "series"), schema, partition_hours, LINE_ORDER
    )
    quarantine_schema = StructType.fromDDL(
        f"{POINT_SCHEMA}, text string, status string"
    )
    quarantine = batch_log(
        spark, spark_path(output_path, "quarantine"), quarantine_schema
    )

    def merge_lines(lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(lines_df).persist()
        try:
            quarantine.merge(parsed_df.filter(F.col("status") != "ok"), batch_id)
            table.merge(select_valid_points(parsed_df))
        finally:
            parsed_df.unpersist()

    return table, merge_lines


def _build_item_hour_filter(points_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for rows whose item and hour occur in ``points_df``, pushing the time range down to the scan."""
    ts = F.col("ts")
    hour = time_bucket_index(F.col("ts"), HOUR_S).alias("hour")
    min_hour, max_hour = points_df.agg(F.min(hour), F.max(hour)).first()
    in_range = (ts >= time_bucket_start(F.lit(min_hour), HOUR_S)) & (
        ts < time_bucket_start(F.lit(max_hour + 1), HOUR_S)
    )
    keys_df = points_df.select("item_id", hour).distinct()
    return (
        lambda df: df.filter(in_range)
        .select("*", hour)
        .join(keys_df, keys_df.columns, "left_semi")
        .drop("hour")
    )


def _forecast_with_smoothing(contexts: DataFrame) -> DataFrame:
    items_df = contexts.withColumn("known", F.array_compact("context.target"))
    return items_df.select(
        "item_id",
        explode_horizon(REQUEST_HORIZON),
        F.array_max("context.ts").alias("origin_ts"),
        F.size("known").alias("n_known"),
        smoothed_level(F.col("known"), F.lit(SMOOTHING_WEIGHT)).alias("forecast"),
    )
