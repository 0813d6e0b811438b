"""Jobs for both sides of the forecast service: generating requests and serving them."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from foresail.functions.numbers import rmse
from foresail.jobs.settings import require_settings
from foresail.models.store import load_forecaster
from foresail.operators.history import exclude_holdout
from foresail.operators.requests import parse_requests, build_request_bodies
from foresail.operators.responses import (
    answer,
    answer_with_last_values,
    parse_responses,
)
from foresail.operators.scoring import Scorer
from foresail.sources.files import spark_path, write_bytes
from foresail.sources.outputs import write_lines, write_table

logger = logging.getLogger(__name__)


def serve(
    requests: DataFrame, model_path: str | None, output_path: str | None
) -> DataFrame:
    """Serve each distinct request (``request_id``, ``body``) with a saved model; see ``write_responses``."""
    require_settings(model_path=model_path, output_path=output_path)
    model = load_forecaster(requests.sparkSession, model_path)
    parsed = parse_requests(requests.select("request_id", "body").distinct())
    return write_responses(build_responses(parsed, model), output_path)


def build_responses(parsed: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each request's metadata and responses, plus its reason and body if it is rejected.

    Supports both batch and streaming DataFrames.
    """
    return answer(parsed, lambda: scorer).withColumn("body", _body_if_rejected())


def write_responses(
    responses: DataFrame,
    output_path: str,
    write: Callable[[DataFrame, str], DataFrame] = write_table,
    report_name: str = "report",
) -> DataFrame:
    """Write and return the responses. ``write(df, path)`` writes each table and returns the rows as stored.

    ``responses`` has one row per request, ``quarantine`` has the rejected requests with their body and reason, and
    ``reports`` has the counts and the elapsed time.
    """
    start_time = time.monotonic()
    metrics = Observation()
    observed = responses.observe(
        metrics,
        F.count("*").alias("n_requests"),
        F.count("reason").alias("n_refused"),
        F.zeroifnull(F.sum("response_bytes")).alias("response_bytes"),
    )
    stored = write(observed, spark_path(output_path, "responses"))
    write(_get_rejected_requests(stored), spark_path(output_path, "quarantine"))
    report = json.dumps({**metrics.get, "elapsed_s": time.monotonic() - start_time})
    write_bytes(
        responses.sparkSession,
        spark_path(output_path, "reports", f"{report_name}.json"),
        report.encode(),
    )
    logger.info("Answered requests: %s", report)
    return stored


def quarantine_requests(requests: DataFrame, output_path: str | None) -> DataFrame:
    """Write and return the distinct requests that cannot be served, with their body and rejection reason."""
    require_settings(output_path=output_path)
    parsed = parse_requests(requests, with_values=False)
    return write_table(_get_rejected_requests(parsed).distinct(), output_path)


def serve_last_values(requests: DataFrame, output_path: str | None) -> DataFrame:
    """Serve valid requests without a model, writing mean-only responses as a ``table`` and as text ``lines``.

    A request whose response is too large for a row gets a null response and is written to ``quarantine``.
    """
    require_settings(output_path=output_path)
    responses = answer_with_last_values(
        parse_requests(requests.select("request_id", "body").distinct())
    )
    columns = "request_id", "n_series", "horizon", "response", "response_bytes"
    stored = _write_table_and_lines(
        responses.select(*columns, "reason", _body_if_rejected()),
        "response",
        output_path,
    )
    write_table(_get_rejected_requests(stored), spark_path(output_path, "quarantine"))
    return stored.select(*columns)


def export_requests(
    history: DataFrame, horizon: int, output_path: str | None
) -> DataFrame:
    """Write a request for each series as a ``table`` and as text ``lines``, for use as input to ``serve``."""
    require_settings(output_path=output_path)
    return _write_table_and_lines(
        build_request_bodies(history, horizon), "body", output_path
    )


def backtest_serving(
    history: DataFrame, holdout: int, model_path: str | None, output_path: str | None
) -> DataFrame:
    """Backtest a saved model end to end: build a request for each holdout, serve it, and parse the responses.

    Returns, per step ``h``, the number of scored values, their RMSE, and the coverage of the outermost quantiles.
    """
    actual = F.col("actual")
    requests = build_request_bodies(
        exclude_holdout(history, holdout), holdout
    ).withColumnRenamed("item_id", "request_id")
    forecasts = parse_responses(serve(requests, model_path, output_path))
    holdout_actuals = history.filter(F.col("age") < holdout).select(
        F.col("item_id").alias("request_id"),
        (holdout - F.col("age")).alias("h"),
        F.col("target").alias("actual"),
    )
    in_interval = actual.between(F.array_min("quantiles"), F.array_max("quantiles"))
    return (
        forecasts.join(holdout_actuals, ["request_id", "h"])
        .groupBy("h")
        .agg(
            F.count(actual).alias("n_scored"),
            rmse(actual - F.col("forecast")).alias("rmse"),
            F.avg(in_interval.cast("double")).alias("coverage"),
        )
    )


def _body_if_rejected() -> Column:
    return F.when(F.isnotnull("reason"), F.col("body")).alias("body")


def _get_rejected_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNotNull()).select(
        "request_id", "reason", "body"
    )


def _write_table_and_lines(
    df: DataFrame, text_column: str, output_path: str
) -> DataFrame:
    stored = write_table(df, spark_path(output_path, "table"))
    write_lines(
        stored.dropna(subset=text_column), text_column, spark_path(output_path, "lines")
    )
    return stored
