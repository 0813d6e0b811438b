"""Queries that compute quantiles of series values and forecast residuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.defaults import INTERVAL_QUANTILE_LEVELS, DECILES, TRAINING_HORIZON
from foresail.functions.arrays import explode_quantiles
from foresail.functions.numbers import denoise
from foresail.operators.bands import quantile_columns
from foresail.operators.quantiles import change_quantiles, estimated_quantiles
from foresail.plans.inputs import turbine_history, turbine_series

_EXACT_HORIZON = 12
_RESIDUAL_NAMES = {"lag": "h", "n_changes": "n_residuals"}


def residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p10, p50 and p90 of naive forecast residuals per turbine for steps 1 to 12."""
    return (
        change_quantiles(
            turbine_history(spark, data_dir),
            range(1, _EXACT_HORIZON + 1),
            INTERVAL_QUANTILE_LEVELS,
        )
        .withColumnsRenamed(_RESIDUAL_NAMES)
        .withColumn("quantiles", F.transform("quantiles", denoise))
        .select("item_id", "h", "n_residuals", *quantile_columns("q10", "q50", "q90"))
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate naive forecast residual deciles per turbine for 24 steps in a single pass, within 0.1% rank error."""
    return (
        change_quantiles(
            turbine_history(spark, data_dir),
            range(1, TRAINING_HORIZON + 1),
            DECILES,
            exact=False,
        )
        .withColumnsRenamed(_RESIDUAL_NAMES)
        .select("*", explode_quantiles(DECILES, F.col("quantiles"), "residual"))
        .select("item_id", "h", "level_pct", "n_residuals", "residual")
    )


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 of power per turbine and for the whole fleet, within 0.1% rank error."""
    non_null_df = turbine_series(spark, data_dir).dropna(subset="target")
    stats_df = non_null_df.rollup("item_id").agg(
        F.count("*").alias("n_known"),
        estimated_quantiles("target", INTERVAL_QUANTILE_LEVELS).alias("quantiles"),
    )
    return stats_df.filter(F.col("n_known") > 0).select(
        F.when(F.col("item_id").isNull(), "fleet").otherwise("item").alias("kind"),
        F.coalesce("item_id", F.lit("")).alias("item_id"),
        "n_known",
        *quantile_columns("q10", "q50", "q90"),
    )
