"""Queries that run a streaming job until its source table is fully processed, then return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.plans.inputs import TURBINE_COLUMNS, save_initial_model
from foresail.plans.serving import RESPONSE_COLUMNS
from foresail.session import run_folder
from foresail.sources.tables import stream_table
from foresail.streaming import requests, series


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the measurement exports incrementally and return the resulting series table."""
    files_df = stream_table(spark, data_dir, "measurement_files")
    job = series.ingest_files(files_df, run_folder(spark, "streamed-files"))
    return job.wait().select("item_id", "ts", "target", "file_id")


def stream_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts and mean power per turbine, accounting for duplicates, corrections and late data."""
    readings_df = stream_table(spark, data_dir, "turbine_readings")
    job = series.hourly_series(
        readings_df, TURBINE_COLUMNS, run_folder(spark, "hourly-series")
    )
    return job.wait().select(
        "item_id",
        F.col("ts").alias("hour_ts"),
        "n_rows",
        "n_known",
        F.col("target").alias("mean_target"),
    )


def stream_latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each turbine's next three steps by exponential smoothing of its latest 24 readings."""
    readings_df = stream_table(spark, data_dir, "turbine_readings")
    job = series.latest_forecasts(
        readings_df, TURBINE_COLUMNS, run_folder(spark, "live-forecasts")
    )
    return job.wait()


def stream_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts, failures, input sizes and requested steps per endpoint and hour."""
    requests_df = stream_table(spark, data_dir, "forecast_requests")
    job = requests.request_metrics(requests_df, run_folder(spark, "request-metrics"))
    return job.wait()


def serve_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming serving job and return each request's JSON response."""
    requests_df = stream_table(spark, data_dir, "forecast_requests")
    job = requests.serve_stream(
        requests_df, save_initial_model(spark), run_folder(spark, "served")
    )
    return job.wait().select(*RESPONSE_COLUMNS)
