"""Queries over the requests received by the forecast service."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.defaults import ARCHIVE_SUFFIX, MONTHLY_HORIZON, TRAINING_HORIZON
from foresail.functions.clock import time_text
from foresail.jobs import serving, training
from foresail.models.linear import LinearForecaster
from foresail.operators import responses
from foresail.operators.bands import quantile_columns
from foresail.operators.history import to_history
from foresail.operators.quantiles import estimated_quantiles
from foresail.operators.requests import parse_requests
from foresail.operators.series import to_series
from foresail.plans.inputs import ROUTE_COLUMNS, measurement_lines, save_initial_model
from foresail.session import run_folder, use_all_cores
from foresail.sources.measurements import (
    deduplicate_points,
    parse_lines,
    select_valid_points,
)
from foresail.sources.tables import read_table

RESPONSE_COLUMNS = ("request_id", "ok", "n_series", "horizon", "response")
_PREVIEW_STEPS = 3
_SIZE_LEVELS = (0.5, 0.9, 0.99)


def _read_raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def _read_parsed_requests(
    spark: SparkSession, data_dir: str, *details: str
) -> DataFrame:
    """Deduplicate and parse the requests, including their series values."""
    return parse_requests(
        _read_raw_requests(spark, data_dir)
        .select("request_id", "body", *details)
        .distinct()
    )


def _read_request_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct requests without their series values. Parsing first keeps the bodies out of the shuffle."""
    parsed_df = parse_requests(
        use_all_cores(_read_raw_requests(spark, data_dir)), with_values=False
    )
    return parsed_df.drop("body", "series").distinct()


def json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid request into one typed row per series."""
    return responses.explode_series(_read_parsed_requests(spark, data_dir)).select(
        "request_id",
        "series_no",
        "input_rank",
        "n_series",
        "series_length",
        "horizon",
        "context",
    )


def json_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid requests and return the first validation error for each."""
    requests_df = use_all_cores(_read_raw_requests(spark, data_dir))
    return serving.quarantine_requests(
        requests_df, run_folder(spark, "quarantine")
    ).drop("body")


def request_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log fields for each request: timestamp, body size, input shape and horizon."""
    return _read_request_metadata(spark, data_dir).select(
        "request_id",
        time_text(F.col("received_at")).alias("logged_at"),
        "body_bytes",
        "ok",
        F.when(F.col("input_rank") == 1, F.col("series_length"))
        .otherwise(F.col("n_series"))
        .alias("outer_length"),
        "n_series",
        "series_length",
        "horizon",
        "default_horizon",
    )


def approx_request_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and the maximum of the value count per valid request, by endpoint."""
    request_size = F.col("n_series").cast("long") * F.col("series_length")
    stats_df = (
        _read_request_metadata(spark, data_dir)
        .filter("ok")
        .groupBy("endpoint")
        .agg(
            F.count("*").alias("n_requests"),
            F.max(request_size).alias("max_size"),
            estimated_quantiles(request_size.cast("double"), _SIZE_LEVELS).alias(
                "quantiles"
            ),
        )
    )
    return stats_df.select(
        "endpoint", "n_requests", "max_size", *quantile_columns("q50", "q90", "q99")
    )


def json_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean-only naive forecast response and its size for each valid request."""
    return serving.serve_last_values(
        _read_raw_requests(spark, data_dir), run_folder(spark, "mean-responses")
    )


def forecast_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview quantile forecasts for the first three steps of each request's first series, for logging."""
    previews_df = responses.preview_forecasts(
        _read_parsed_requests(spark, data_dir), _PREVIEW_STEPS
    )
    return previews_df.select("request_id", "h", "level_pct", "forecast")


def endpoint_routed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each valid request with the baseline model configured for its endpoint."""
    endpoints_df = read_table(spark, data_dir, "serving_endpoints")
    return responses.route_by_endpoint(
        _read_parsed_requests(spark, data_dir, "endpoint"), endpoints_df
    )


def serve_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job with a saved model and return each request's JSON response with quantiles and means."""
    results = serving.serve(
        _read_raw_requests(spark, data_dir),
        save_initial_model(spark),
        run_folder(spark, "served"),
    )
    return results.select(*RESPONSE_COLUMNS)


def serve_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the measurement exports, publish the model, and use it to serve each request in both JSON formats."""
    series_df = deduplicate_points(
        select_valid_points(parse_lines(measurement_lines(spark, data_dir)))
    )
    archive_path = run_folder(spark, "trained-model") + ARCHIVE_SUFFIX
    training.pretrain(
        to_history(series_df),
        LinearForecaster.untrained(TRAINING_HORIZON),
        archive_path,
    )
    results = serving.serve(
        _read_raw_requests(spark, data_dir), archive_path, run_folder(spark, "served")
    )
    return results.select(*RESPONSE_COLUMNS, "mean_response")


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 12-month forecast request for each route."""
    counts_df = to_series(
        read_table(spark, data_dir, "monthly_counts"),
        replace(ROUTE_COLUMNS, whole_numbers=True),
    )
    requests_df = serving.export_requests(
        to_history(counts_df), MONTHLY_HORIZON, run_folder(spark, "requests")
    )
    return requests_df.withColumnRenamed("item_id", "route_id")
