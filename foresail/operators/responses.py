"""Generate forecast responses for parsed requests."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foresail.defaults import DECILES
from foresail.functions.arrays import evaluate_once
from foresail.functions.numbers import denoise, is_finite
from foresail.operators import baselines
from foresail.operators.contexts import last_value_quantiles
from foresail.operators.response_texts import (
    CLOSING,
    OPENING,
    MAX_CHUNK_STEPS,
    iter_response_chunks,
)
from foresail.operators.scoring import Scorer

# Spark and Arrow limit rows to 2 GiB; reserve 1 MiB for the other columns.
MAX_ROW_BYTES = 2**31 - 2**20
TOO_LARGE = "response_too_large"

_RESPONSE_PARTS = {
    "quantiles": "array<array<array<float>>>",
    "mean": "array<array<float>>",
}


def answer(
    requests_df: DataFrame,
    load_scorer: Callable[[], Scorer],
    levels: Sequence[float] = DECILES,
    max_bytes: int = MAX_ROW_BYTES,
) -> DataFrame:
    """Score parsed requests and replace ``series`` with JSON responses of 32-bit floats.

    Adds ``response`` (``{"forecast":[quantiles,mean]}``), its size ``response_bytes``, and ``mean_response``
    (``{"forecast":mean}``). All three are null for invalid requests.

    A valid request whose response exceeds ``max_bytes`` remains ``ok``, with a null response and a ``reason``.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = load_scorer()
        for batch in batches:
            for chunk, full_json, mean_json in iter_response_chunks(
                batch, scorer, levels, max_bytes
            ):
                yield chunk.drop_columns("series").append_column(
                    "response", full_json
                ).append_column("mean_response", mean_json)

    schema = (
        StructType([*requests_df.drop("series").schema])
        .add("response", "string")
        .add("mean_response", "string")
    )
    return _with_response_metadata(requests_df.mapInArrow(score_partition, schema))


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse ``answer`` output into ``request_id``, ``series_no``, ``h``, mean ``forecast`` and ``quantiles``."""
    quantiles, mean = (
        F.from_json(F.get_json_object("response", f"$.forecast[{index}]"), schema)
        for index, schema in enumerate(_RESPONSE_PARTS.values())
    )
    return (
        responses_df.select("request_id", evaluate_once(quantiles=quantiles, mean=mean))
        .select("*", F.posexplode("mean").alias("series_no", "steps"))
        .select("*", F.posexplode("steps").alias("step", "forecast"))
        .selectExpr(
            "request_id",
            "series_no",
            "step + 1 AS h",
            "forecast",
            "quantiles[series_no][step] AS quantiles",
        )
    )


def answer_with_last_values(
    requests_df: DataFrame, max_bytes: int = MAX_ROW_BYTES
) -> DataFrame:
    """Return valid requests with a mean-only ``response`` from the last-value forecast; see ``answer``."""
    last_values_json = F.to_json(
        F.transform("series", lambda values: F.element_at(values, -1))
    )
    horizon = F.col("horizon")
    last_values_col = F.col("last_values")

    def repeat_for_horizon(value: Column) -> Column:
        return F.concat(F.repeat(F.concat(value, F.lit(",")), horizon - 1), value)

    means = F.array_join(
        F.transform(
            F.split(F.btrim(last_values_col, F.lit("[]")), ","), repeat_for_horizon
        ),
        "],[",
    )
    n_bytes = (
        (F.length(last_values_col) - 1) * horizon.cast("long")
        + 2 * F.col("n_series")
        + len(f"{OPENING}[{CLOSING}")
    )
    response = F.when(
        n_bytes <= max_bytes,
        F.concat(F.lit(f"{OPENING}[["), means, F.lit(f"]]{CLOSING}")),
    )
    valid_df = requests_df.filter("ok").withColumn("last_values", last_values_json)
    return _with_response_metadata(
        valid_df.withColumn("response", response).drop("last_values")
    )


def explode_series(requests_df: DataFrame) -> DataFrame:
    """Explode the ``series`` of valid requests into one row per ``context``, with a 0-based ``series_no``."""
    return (
        requests_df.filter("ok")
        .select("*", F.posexplode("series").alias("series_no", "context"))
        .drop("series")
    )


def preview_forecasts(
    requests_df: DataFrame, n_steps: int, levels: Sequence[float] = DECILES
) -> DataFrame:
    """Return last-value quantile forecasts for the first ``n_steps`` steps of each request's first series."""
    first_series = F.get("series", 0)
    valid_df = requests_df.filter(F.col("ok") & _has_no_overflow(first_series))
    return last_value_quantiles(valid_df, first_series, n_steps, levels).filter(
        F.col("h") <= F.col("horizon")
    )


def route_by_endpoint(requests_df: DataFrame, endpoints_df: DataFrame) -> DataFrame:
    """Forecast each request with its endpoint's ``model_name`` and options, returning one row per series and step.

    The forecast is null if the endpoint or model is unknown, the options are invalid, or the values overflowed.
    """
    parameters = baselines.context_parameters(
        F.col("values"), F.col("season_length"), F.col("alpha")
    )
    usable_model = F.when(_has_no_overflow(F.col("context")), F.col("model_name"))
    forecast = denoise(baselines.forecast_by_model_name("usable_model"))
    keys = ["request_id", "series_no"]
    # Spark broadcasts the endpoints table if its file is small; otherwise it splits skewed join partitions.
    return (
        explode_series(requests_df.join(endpoints_df, "endpoint", "left"))
        .select("*", evaluate_once(values=F.col("context").cast("array<double>")))
        .select(
            *keys,
            "model_name",
            evaluate_once(usable_model=usable_model, **parameters),
            "horizon",
        )
        .transform(_explode_steps)
        .select(*keys, "h", "model_name", forecast.alias("forecast"))
    )


def _explode_steps(rows: DataFrame) -> DataFrame:
    """Explode each row into steps ``h`` up to its horizon, in chunks to stay within the array size limit."""
    chunks_df = rows.selectExpr(
        "*", f"explode(sequence(0, horizon - 1, {MAX_CHUNK_STEPS})) AS steps_before"
    )
    last_step = f"steps_before + least(horizon - steps_before, {MAX_CHUNK_STEPS})"
    return chunks_df.selectExpr(
        "*", f"explode(sequence(steps_before + 1, {last_step})) AS h"
    ).drop("steps_before")


def _with_response_metadata(responses_df: DataFrame) -> DataFrame:
    reason = F.when(F.col("ok") & F.isnull("response"), TOO_LARGE).otherwise(
        F.col("reason")
    )
    return responses_df.withColumns(
        {"reason": reason, "response_bytes": F.octet_length("response").cast("long")}
    )


def _has_no_overflow(values: Column) -> Column:
    return is_finite(F.array_min(values)) & is_finite(F.array_max(values))
