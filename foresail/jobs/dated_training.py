"""Training job that uses regular time grids, so outages count as elapsed time and forecasts are timestamped."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.defaults import DECILES
from foresail.functions.arrays import explode_quantiles
from foresail.functions.clock import time_bucket_index, time_bucket_start
from foresail.jobs.settings import validate_paths
from foresail.jobs.training import TrainingOptions, train_forecaster
from foresail.operators.grid import explode_slot_ranges
from foresail.operators.steps import infer_step
from foresail.session import checkpoint, spread_if_large
from foresail.sources.files import spark_path
from foresail.sources.outputs import write_table


def train_dated_forecaster(
    series_df: DataFrame,
    output_path: str | None,
    options: TrainingOptions = TrainingOptions(levels=DECILES),
) -> DataFrame:
    """Resample each series to a regular grid at its inferred frequency, then train on and forecast all series.

    Saves the ``model`` and writes unusable items to ``skipped`` with reason ``one_time`` or ``no_known_target``.
    Returns one row per item, ``kind`` (``holdout`` or ``future``), step ``h`` and ``level_pct``, with ``step_s`` and
    the bucket's ``ts``. To avoid leakage, the holdout is used for evaluation but not for model selection.
    """
    validate_paths(series_df.sparkSession, output_path=output_path)
    series_df = checkpoint(series_df)
    step_s = F.col("step_s")
    first_observed_df = series_df.groupBy("item_id").agg(
        F.min(F.when(F.isnotnull("target"), F.col("ts"))).alias("first_ts")
    )
    skip_reason = (
        F.when(step_s.isNull(), "one_time")
        .when(F.isnull("first_ts"), "no_known_target")
        .alias("reason")
    )
    items_df = (
        infer_step(series_df)
        .join(first_observed_df, "item_id")
        .withColumn("step_s", F.when(step_s == 0, 1).otherwise(step_s))
    )
    start_bucket, end_bucket = (
        time_bucket_index(F.col(name), step_s) for name in ("first_ts", "last_ts")
    )
    items_df = checkpoint(
        items_df.select(
            "item_id",
            "step_s",
            start_bucket.alias("start"),
            end_bucket.alias("end"),
            skip_reason,
        )
    )
    write_table(
        items_df.dropna(subset="reason").select("item_id", "reason"),
        spark_path(output_path, "skipped"),
    )

    ranges_df = items_df.filter(F.isnull("reason"))
    observed_df = series_df.dropna(subset="target").join(ranges_df, "item_id")
    observed_df = observed_df.select(
        "item_id", time_bucket_index(F.col("ts"), step_s).alias("slot"), "target"
    )
    bucket_means_df = (
        spread_if_large(observed_df, "item_id", "slot")
        .groupBy("item_id", "slot")
        .agg(F.avg("target").alias("target"))
    )
    resampled_df = (
        explode_slot_ranges(ranges_df)
        .join(bucket_means_df, ["item_id", "slot"], "left")
        .withColumnRenamed("slot", "ts")
    )
    result = train_forecaster(
        resampled_df,
        spark_path(output_path, "model"),
        replace(options, fall_back=False),
    )

    forecast_bucket = (
        F.col("end")
        + F.col("h")
        - F.when(F.col("kind") == "holdout", options.horizon).otherwise(0)
    )
    forecasts_df = (
        result.forecasts.drop("forecast")
        .join(ranges_df, "item_id")
        .withColumn("ts", time_bucket_start(forecast_bucket, step_s))
    )
    quantiles_df = forecasts_df.select(
        "*", explode_quantiles(options.levels, F.col("quantiles"), "forecast")
    )
    return quantiles_df.select(
        "item_id", "kind", "h", "level_pct", "step_s", "ts", "actual", "forecast"
    )
