"""Queries over batches of contexts (value arrays without timestamps)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.defaults import (
    INTERVAL_QUANTILE_LEVELS,
    DECILES,
    MONTHLY_HORIZON,
    REQUEST_HORIZON,
)
from foresail.models.scorers import MeanRevertingScorer
from foresail.operators import contexts
from foresail.plans.inputs import read_context_points
from foresail.sources.tables import read_table


def _read_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_contexts")


def float32_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each context to 32-bit floats for model input and count the values changed by the cast."""
    return contexts.cast_to_float32(_read_contexts(spark, data_dir), "points").drop(
        "batch_id", "points"
    )


def left_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-pad each context with NaN to the maximum length in its batch."""
    padded_df = contexts.pad_left(
        _read_contexts(spark, data_dir), "points", "batch_id", "context_id"
    )
    return padded_df.select("context_id", "batch_id", "width", "n_pad", "padded")


def scaled_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise values within each context, including the mean and scale needed to invert the transform."""
    return contexts.standardise(
        _read_contexts(spark, data_dir).drop("batch_id"), "points"
    )


def quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast deciles for each context's next 12 steps from its last value and its h-step differences."""
    forecasts_df = contexts.last_value_quantiles(
        read_context_points(spark, data_dir), F.col("points"), MONTHLY_HORIZON, DECILES
    )
    return forecasts_df.drop("points")


def external_scorer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each context's next three steps with a pluggable scorer, here ``MeanRevertingScorer``."""
    contexts_df = read_context_points(spark, data_dir)
    return contexts.scorer_quantiles(
        contexts_df,
        "points",
        MeanRevertingScorer,
        REQUEST_HORIZON,
        INTERVAL_QUANTILE_LEVELS,
    )
