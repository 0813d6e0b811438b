"""Queries that train global models, shared across many series, and forecast with them."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.defaults import (
    ARCHIVE_SUFFIX,
    DECILES,
    MONTHLY_HORIZON,
    READINGS_PER_DAY,
    TRAINING_HORIZON,
)
from foresail.functions.arrays import explode_quantiles
from foresail.jobs import training
from foresail.jobs.dated_training import train_dated_forecaster
from foresail.jobs.joint_training import train_joint_forecaster
from foresail.jobs.outlook import forecast_with_history
from foresail.jobs.serving import backtest_serving
from foresail.models.autoregression import Autoregression
from foresail.models.boosted import BoostedForecaster
from foresail.models.forecaster import TrainableForecaster
from foresail.models.linear import MONTHLY_CONTEXT_LENGTHS, LinearForecaster
from foresail.models.store import FORECASTERS, load_forecaster, save_forecaster
from foresail.models.transformer import TransformerForecaster
from foresail.operators.bands import quantile_columns
from foresail.operators.contexts import scorer_quantiles
from foresail.operators.history import exclude_holdout
from foresail.plans.inputs import (
    ROUTE_COLUMNS,
    TURBINE_COLUMNS,
    read_context_points,
    measurement_lines,
    route_history,
    route_series,
    save_initial_model,
    turbine_history,
    turbine_series,
)
from foresail.session import checkpoint, run_folder
from foresail.sources.tables import read_table

_AUTOREGRESSION_ORDER = 6
_WEATHER_COLUMNS = ("wind_speed", "air_temp")


def _create_monthly_forecaster() -> LinearForecaster:
    return LinearForecaster.untrained(MONTHLY_HORIZON, MONTHLY_CONTEXT_LENGTHS)


def train_forecaster_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the measurement exports and return the published model's holdout and future forecasts."""
    lines_df = measurement_lines(spark, data_dir)
    result = training.train_from_lines(
        lines_df, save_initial_model(spark), run_folder(spark, "tuned-model")
    )
    return result.forecasts.drop("quantiles")


def train_fleet_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the fleet's readings and return holdout and future forecasts with an 80% prediction interval."""
    options = training.TrainingOptions(target_name=TURBINE_COLUMNS.target)
    result = training.train_forecaster(
        turbine_series(spark, data_dir), run_folder(spark, "fleet-model"), options
    )
    return result.forecasts.select(
        "*", *quantile_columns("low", "median", "high")
    ).drop("quantiles", "median")


def dated_fleet_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamped decile forecasts for each turbine's last and next 24 steps, at its own frequency."""
    options = training.TrainingOptions(TURBINE_COLUMNS.target, levels=DECILES)
    return train_dated_forecaster(
        turbine_series(spark, data_dir), run_folder(spark, "dated-model"), options
    )


def multivariate_fleet_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each turbine's last 24 power, wind speed and air temperature readings, using all three as inputs."""
    readings_df = read_table(
        spark,
        data_dir,
        "turbine_readings",
        *(f"{name} double" for name in _WEATHER_COLUMNS),
    )
    target_columns = TURBINE_COLUMNS.target, *_WEATHER_COLUMNS
    return train_joint_forecaster(
        readings_df, TURBINE_COLUMNS, target_columns, run_folder(spark, "joint-model")
    )


def shared_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each forecaster type on the routes and report its holdout RMSE and whether it was published.

    Models left untrained when the time limit is reached are marked ``skipped`` and have a null RMSE.
    """
    models = {
        kind: model_cls.untrained(MONTHLY_HORIZON)
        for kind, model_cls in FORECASTERS.items()
    }
    models[LinearForecaster.kind] = _create_monthly_forecaster()
    options = training.TrainingOptions(ROUTE_COLUMNS.target, MONTHLY_HORIZON)
    result = training.train_forecaster(
        route_series(spark, data_dir), run_folder(spark, "route-model"), options, models
    )
    scores = result.scores | dict.fromkeys(result.skipped)
    model_col = F.col("model")
    rmse_df = spark.createDataFrame(
        pa.table(
            {"model": list(scores), "rmse": pa.array(scores.values(), pa.float64())}
        )
    )
    return rmse_df.withColumns(
        {
            "published": model_col == result.best,
            "skipped": model_col.isin(result.skipped),
        }
    )


def served_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, archive and serve a model, then compute per-step error and interval coverage from its JSON responses."""
    history_df = checkpoint(route_history(spark, data_dir))
    archive = run_folder(spark, "route-model") + ARCHIVE_SUFFIX
    training.pretrain(
        exclude_holdout(history_df, MONTHLY_HORIZON),
        _create_monthly_forecaster(),
        archive,
    )
    return backtest_serving(
        history_df, MONTHLY_HORIZON, archive, run_folder(spark, "rehearsal")
    )


def monthly_history_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's history and 12-month median forecast with an 80% prediction interval, for plotting."""
    return forecast_with_history(route_series(spark, data_dir)).withColumnRenamed(
        "item_id", "route_id"
    )


def _train_on_fleet(
    spark: SparkSession, data_dir: str, forecaster: TrainableForecaster
) -> DataFrame:
    history = checkpoint(turbine_history(spark, data_dir))
    model = training.pretrain(
        exclude_holdout(history, TRAINING_HORIZON),
        forecaster,
        run_folder(spark, "fleet-model"),
    )
    return training.compare_on_holdout(history, {"forecast": model}, TRAINING_HORIZON)


def global_direct_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one global linear model per horizon step, then forecast each turbine's last 24 readings."""
    return _train_on_fleet(
        spark, data_dir, LinearForecaster.untrained(TRAINING_HORIZON)
    )


def global_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a global boosted-tree model, then forecast each turbine's last 24 readings."""
    return _train_on_fleet(
        spark, data_dir, BoostedForecaster.untrained(TRAINING_HORIZON)
    )


def global_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model for routes of all sizes, then forecast deciles for each route's last 12 months."""
    history_df = checkpoint(route_history(spark, data_dir))
    train_df = exclude_holdout(history_df, MONTHLY_HORIZON)
    model = training.pretrain(
        train_df, _create_monthly_forecaster(), run_folder(spark, "route-model")
    )
    return (
        model.forecast_holdout(history_df, MONTHLY_HORIZON, DECILES)
        .select(
            "item_id",
            "h",
            "actual",
            explode_quantiles(DECILES, F.col("quantiles"), "forecast"),
        )
        .select(
            F.col("item_id").alias("route_id"), "h", "level_pct", "actual", "forecast"
        )
    )


def zero_shot_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each route's last 12 months with a model that was not trained on that route.

    Routes are split into two folds by ID parity, and each fold is forecast by the model trained on the other.
    """
    history_df = checkpoint(route_history(spark, data_dir))
    is_even = F.col("item_id") % 2 == 0
    even_df = history_df.filter(is_even)
    odd_df = history_df.filter(~is_even)

    def forecast(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        model = _create_monthly_forecaster().fit(
            exclude_holdout(train_df, MONTHLY_HORIZON)
        )
        return training.compare_on_holdout(
            test_df, {"forecast": model}, MONTHLY_HORIZON
        )

    return (
        forecast(even_df, odd_df)
        .unionByName(forecast(odd_df, even_df))
        .withColumnRenamed("item_id", "route_id")
    )


def recursive_long_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast each turbine's next day (144 steps) with a global one-step-ahead model."""
    history_df = checkpoint(turbine_history(spark, data_dir))
    return Autoregression.fit(history_df, _AUTOREGRESSION_ORDER).forecast(
        history_df, READINGS_PER_DAY
    )


def _tune_on_fleet(spark: SparkSession, data_dir: str, base_path: str) -> DataFrame:
    history = checkpoint(turbine_history(spark, data_dir))
    base = load_forecaster(spark, base_path)
    tuned = training.fine_tune(
        exclude_holdout(history, TRAINING_HORIZON),
        base_path,
        run_folder(spark, "tuned-model"),
    )
    return training.compare_on_holdout(
        history, {"base_forecast": base, "tuned_forecast": tuned}, TRAINING_HORIZON
    )


def fine_tune_base_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the turbine holdout with a linear model pretrained on the routes, before and after fine-tuning."""
    base_path = run_folder(spark, "base-model")
    training.pretrain(
        route_history(spark, data_dir),
        LinearForecaster.untrained(TRAINING_HORIZON),
        base_path,
    )
    return _tune_on_fleet(spark, data_dir, base_path)


def _load_pretrained_network(
    spark: SparkSession, data_dir: str
) -> TransformerForecaster:
    return TransformerForecaster.from_table(
        read_table(spark, data_dir, "network_weights")
    )


def fine_tune_pretrained_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the turbine holdout with the ``network_weights`` transformer, before and after fine-tuning its head."""
    base_path = run_folder(spark, "base-model")
    save_forecaster(spark, _load_pretrained_network(spark, data_dir), base_path)
    return _tune_on_fleet(spark, data_dir, base_path)


def pretrained_network_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast deciles for each context's next 12 steps with the ``network_weights`` transformer, without fitting."""
    model = _load_pretrained_network(spark, data_dir)
    return scorer_quantiles(
        read_context_points(spark, data_dir),
        "points",
        lambda: model,
        MONTHLY_HORIZON,
        DECILES,
    )
