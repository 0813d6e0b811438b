"""Streaming jobs that serve forecast requests and compute load metrics.

Redelivered requests are deduplicated by ID. The deduplication state never expires, so each request is counted exactly
once, however late it arrives. The state is stored on executor disks rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from foresail.jobs.ingest import get_series_table
from foresail.jobs.serving import build_responses, write_responses
from foresail.jobs.settings import require_settings
from foresail.models.store import load_forecaster
from foresail.operators.requests import (
    aggregate_hourly_metrics,
    deduplicate_and_parse_requests,
)
from foresail.sources.files import spark_path
from foresail.sources.merged_table import batch_log
from foresail.streaming.runner import StreamingJob, start_stream


def serve_stream(
    requests: DataFrame,
    model_path: str | None,
    output_path: str | None,
    interval: str | None = None,
) -> StreamingJob:
    """Serve each incoming request once, writing the outputs and a per-batch report with ``write_responses``."""
    require_settings(model_path=model_path, output_path=output_path)
    spark = requests.sparkSession
    responses_path = spark_path(output_path, "responses")
    deduplicated = deduplicate_and_parse_requests(
        requests.select("request_id", "body")
    ).dropDuplicates(["request_id"])
    responses = build_responses(deduplicated, load_forecaster(spark, model_path))
    batch_logs = {responses_path: batch_log(spark, responses_path, responses.schema)}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_to_log(df: DataFrame, path: str) -> DataFrame:
            return (
                batch_logs.setdefault(path, batch_log(spark, path, df.schema))
                .merge(df, batch_id)
                .rows
            )

        write_responses(batch_df, output_path, append_to_log, f"batch-{batch_id}")

    return StreamingJob(
        start_stream(responses, write_batch, output_path, interval),
        batch_logs[responses_path].read,
    )


def request_metrics(
    requests: DataFrame, output_path: str | None, interval: str | None = None
) -> StreamingJob:
    """Maintain hourly load per endpoint in the ``metrics`` table. Each batch upserts the hours whose totals changed."""
    require_settings(output_path=output_path)
    parsed_requests = deduplicate_and_parse_requests(requests, with_values=False).drop(
        "body", "series"
    )
    hourly_metrics = aggregate_hourly_metrics(
        parsed_requests.dropDuplicates(["request_id"])
    )
    path = spark_path(output_path, "metrics")
    table = get_series_table(
        requests.sparkSession, path, hourly_metrics.schema, key=("hour_ts", "endpoint")
    )
    return StreamingJob(
        start_stream(hourly_metrics, table.merge, output_path, interval, mode="update"),
        table.read,
    )
