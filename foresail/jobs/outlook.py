"""Build forecast chart data: history, forecast and prediction interval on a shared step axis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.defaults import INTERVAL_QUANTILE_LEVELS, MONTHLY_HORIZON
from foresail.models.forecaster import Forecaster
from foresail.models.linear import MONTHLY_CONTEXT_LENGTHS, LinearForecaster
from foresail.operators.bands import quantile_columns
from foresail.operators.history import to_history
from foresail.operators.steps import number_steps
from foresail.session import checkpoint


def forecast_with_history(
    series_df: DataFrame,
    horizon: int = MONTHLY_HORIZON,
    levels: Sequence[float] = INTERVAL_QUANTILE_LEVELS,
    model: Forecaster | None = None,
) -> DataFrame:
    """Return ``actual`` history and ``low``, ``median`` and ``high`` forecast quantiles per item and ``step``.

    If no ``model`` is given, fit a linear forecaster with 12-month seasonality on the input series.
    """
    if len(levels) != 3 or not 0 < levels[0] <= levels[1] <= levels[2] < 1:
        raise ValueError(
            "The levels of low, median and high must be three ascending numbers between 0 and 1"
        )
    series_df = checkpoint(series_df)
    history_df = to_history(series_df)
    model = model or LinearForecaster.untrained(horizon, MONTHLY_CONTEXT_LENGTHS).fit(
        history_df
    )
    actuals_df = number_steps(series_df).select(
        "item_id",
        "step",
        F.lit("history").alias("kind"),
        F.col("target").alias("actual"),
    )
    forecasts_df = model.forecast(history_df, horizon, levels).join(
        series_df.groupBy("item_id").count(), "item_id"
    )
    intervals_df = forecasts_df.select(
        "item_id",
        (F.col("count") - 1 + F.col("h")).alias("step"),
        F.lit("forecast").alias("kind"),
        *quantile_columns("low", "median", "high"),
    )
    return actuals_df.unionByName(intervals_df, allowMissingColumns=True)
