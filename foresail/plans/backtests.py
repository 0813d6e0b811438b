"""Queries that backtest baseline models and their prediction intervals on holdout data, and select the best models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foresail.defaults import (
    INTERVAL_QUANTILE_LEVELS,
    DAYS_PER_WEEK,
    DECILES,
    MONTHLY_HORIZON,
    MONTHS_PER_YEAR,
    TRAINING_HORIZON,
)
from foresail.functions.clock import DAY_S
from foresail.models.blend import fit_blend
from foresail.operators import bands, baselines, evaluation, grid
from foresail.operators.history import exclude_holdout, recent_history, to_history
from foresail.operators.series import to_points
from foresail.plans.inputs import (
    ORDER_COLUMNS,
    route_history,
    turbine_history,
    turbine_series,
)
from foresail.session import checkpoint, run_folder
from foresail.sources.outputs import write_table
from foresail.sources.tables import read_table


def _fit_before_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.fit(turbine_history(spark, data_dir), holdout=TRAINING_HORIZON)


def backtest_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the last-value forecast on each turbine's last 24 readings."""
    fitted_df = baselines.fit(
        recent_history(turbine_series(spark, data_dir), TRAINING_HORIZON + 1),
        TRAINING_HORIZON,
    )
    return evaluation.score(baselines.forecast_holdout(fitted_df, "naive"), "item_id")


def rmse_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE per forecast step across all turbines."""
    return evaluation.scores_by_step(
        _fit_before_holdout(spark, data_dir), TRAINING_HORIZON
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six models by holdout RMSE across all turbines."""
    return evaluation.rank_models(_fit_before_holdout(spark, data_dir))


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ensemble weights for the six models that minimise holdout RMSE across all turbines."""
    return fit_blend(_fit_before_holdout(spark, data_dir))


def best_model_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit, save and reload each turbine's best model, then forecast the next 24 steps."""
    best_models_df = evaluation.select_best_models(
        turbine_history(spark, data_dir), TRAINING_HORIZON
    )
    return evaluation.forecast_selected_models(
        write_table(best_models_df, run_folder(spark, "item-models")), TRAINING_HORIZON
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three models over each turbine's full history, with a forecast origin every 24 steps."""
    return evaluation.rolling_origin_scores(
        turbine_history(spark, data_dir), TRAINING_HORIZON
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage of the last-value forecast's 80% prediction interval on each turbine's last 24 readings."""
    history_df = checkpoint(turbine_history(spark, data_dir))
    forecasts_df = baselines.forecast_holdout(
        baselines.fit_naive_models(history_df, TRAINING_HORIZON), "naive"
    )
    train_df = exclude_holdout(history_df, TRAINING_HORIZON)
    quantiles_df = bands.with_bands(
        forecasts_df,
        train_df,
        F.col("h"),
        range(1, TRAINING_HORIZON + 1),
        INTERVAL_QUANTILE_LEVELS,
    )
    return bands.coverage(
        quantiles_df.select(
            "item_id", "actual", *bands.quantile_columns("low", "median", "high")
        )
    )


def pinball_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pinball loss of seasonal forecasts per quantile level.

    Evaluates the final year of routes with more than two years of history.
    """
    history_df = checkpoint(route_history(spark, data_dir))
    fitted_df = baselines.fit_naive_models(
        history_df, MONTHLY_HORIZON, season_length=MONTHS_PER_YEAR
    )
    forecasts_df = baselines.forecast_holdout(fitted_df, "seasonal_naive")
    train_df = exclude_holdout(history_df, MONTHLY_HORIZON)
    quantiles_df = bands.with_bands(
        forecasts_df, train_df, F.lit(MONTHS_PER_YEAR), [MONTHS_PER_YEAR], DECILES
    )
    return bands.pinball_by_level(quantiles_df, DECILES)


def daily_orders_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a weekly seasonal forecast on the last 24 days of order value per priority, and report its RMSE."""
    orders_df = to_points(read_table(spark, data_dir, "orders"), ORDER_COLUMNS).dropna(
        subset="target"
    )
    daily_df = grid.complete_grid(
        grid.resample_to_slots(orders_df, DAY_S), DAY_S
    ).withColumn("target", F.zeroifnull("total"))
    fitted_df = baselines.fit_naive_models(
        to_history(daily_df), TRAINING_HORIZON, season_length=DAYS_PER_WEEK
    )
    mse = F.avg((F.col("actual") - F.col("forecast")) ** 2).over(
        Window.partitionBy("item_id")
    )
    return baselines.forecast_holdout(fitted_df, "seasonal_naive").select(
        "item_id",
        "h",
        F.col("ts").cast("date").alias("order_day"),
        "actual",
        "forecast",
        F.sqrt(mse).alias("rmse"),
    )
