"""Batch and streaming readers for the service's Parquet tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foresail.sources.files import spark_path

# Only the columns that the jobs use; a table may have additional columns.
SCHEMAS = {
    "turbine_readings": (
        "reading_id bigint, loaded_at timestamp_ntz, item_id string, time_text string, active_power double"
    ),
    "measurement_files": "file_id bigint, file_path string, content string",
    "monthly_counts": "route_id bigint, row_no int, passengers bigint",
    "forecast_requests": "request_id bigint, endpoint string, received_at timestamp_ntz, body string",
    "serving_endpoints": "endpoint string, model_name string, season_length int, alpha double",
    "series_contexts": "context_id bigint, batch_id bigint, points array<double>",
    "labelled_samples": "sample_id bigint, label int, feature1 double, feature2 double",
    "store_objects": (
        "object_id bigint, bucket_name string, object_key string, size_bytes bigint, modified_at timestamp_ntz"
    ),
    "archive_members": "object_id bigint, member_path string",
    "model_picks": "pick_id bigint, typed_bucket string, default_bucket string, choice string",
    "training_runs": (
        "run_id bigint, base_model_path string, training_data_path string, tuned_model_path string, "
        "time_limit_text string"
    ),
    "network_weights": "tensor string, n_rows int, n_cols int, weights array<float>",
    "events": "event_type string, ts timestamp_ntz, value double",
    "orders": "o_orderpriority string, o_orderdate timestamp_ntz, o_totalprice double",
}

# A backlog is processed in micro-batches of this size, which bounds the data a task can receive for any one key.
BYTES_PER_BATCH = 16 << 30
# By default a stream ignores files a week older than the newest, which could skip copies with preserved timestamps.
_UNLIMITED_FILE_AGE = "36500000d"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *extra_columns: str
) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``. ``extra_columns`` are DDL column definitions."""
    schema = ", ".join([SCHEMAS[name], *extra_columns])
    return spark.read.schema(schema).parquet(spark_path(data_dir, f"{name}.parquet"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream."""
    # The streaming file source rejects a plain path to a single file, but accepts a glob that matches it.
    return stream_parquet(
        spark,
        spark_path(data_dir, f"{{{name}}}.parquet"),
        SCHEMAS[name],
        files_per_batch,
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream every Parquet file added under ``path``, regardless of its modification time."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_UNLIMITED_FILE_AGE, **limit)
        .parquet(spark_path(path))
    )
