"""Six baseline forecasters, fitted independently to each series.

All six share the same parameters: ``n``, ``first``, ``last``, ``mean``, ``slope``, the smoothed ``level`` and
the last ``season`` of values. These are plain aggregates of a history, so fitting is a single group-by with
partial aggregation before the shuffle, regardless of series length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresail.defaults import READINGS_PER_DAY, SMOOTHING_WEIGHT
from foresail.functions.arrays import array_mean, array_sum, explode_horizon
from foresail.operators.history import collect_holdout_steps

# SQL template for each model's forecast at step h, in terms of the fitted parameters.
MODELS = {
    "naive": "last",
    "seasonal_naive": "get(season, ({h} - 1) % array_size(season))",
    "drift": "last + {h} * (last - first) / greatest(n - 1, 1)",
    "mean": "mean",
    "trend": "mean + slope * ((n - 1) / 2 + {h})",
    "ses": "level",
}


def forecast_sql(model: str, h: str = "h") -> str:
    """Return the SQL for a model's forecast at the step given by the SQL expression ``h``."""
    return f"({MODELS[model].format(h=f'({h})')})"


def parameter_aggregates(
    holdout: int = 0,
    season_length: int = READINGS_PER_DAY,
    alpha: float = SMOOTHING_WEIGHT,
) -> list[Column]:
    """Return aggregate expressions that compute all model parameters from a history, excluding the holdout."""
    age = f"(age - {holdout})"
    y = f"if({age} >= 0, y, NULL)"
    n = f"count({y})"
    first = f"max_by({y}, age)"
    last = f"max(if({age} = 0, y, NULL))"
    season = f"sort_array(collect_list(if({age} BETWEEN 0 AND {season_length - 1}, struct(age, y), NULL)), false).y"
    aggregates = {
        "n": n,
        "first": first,
        "last": last,
        "mean": f"avg({y})",
        "slope": f"coalesce(regr_slope({y}, -age), 0)",
        # Exponential smoothing expands to a weighted sum, with the remaining weight assigned to the first value.
        "level": f"sum({y} * {alpha}D * pow(1 - {alpha}D, {age})) + {first} * pow(1 - {alpha}D, {n})",
        "season": f"if({n} >= {season_length}, {season}, array({last}))",
    }
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def fit(
    history: DataFrame,
    holdout: int = 0,
    season_length: int = READINGS_PER_DAY,
    alpha: float = SMOOTHING_WEIGHT,
) -> DataFrame:
    """Return the fitted parameters, ``origin_ts`` and ``held_out`` steps for each item longer than the holdout."""
    origin_ts = F.expr(f"max(if(age = {holdout}, ts, NULL)) AS origin_ts")
    fitted = history.groupBy("item_id").agg(
        origin_ts,
        *parameter_aggregates(holdout, season_length, alpha),
        collect_holdout_steps(holdout),
    )
    return fitted.filter(F.col("n") > 0)


def fit_naive_models(
    history: DataFrame, holdout: int = 0, season_length: int = 1
) -> DataFrame:
    """Fit the naive and seasonal naive models, which need only the last season before the holdout."""
    return fit(
        history.filter(F.col("age") < holdout + season_length), holdout, season_length
    )


def fit_naive(series: DataFrame) -> DataFrame:
    """Compute ``last`` and ``origin_ts`` directly from a series, as the naive model needs no forward fill or ``age``."""
    observed_ts = F.when(F.col("target").isNotNull(), F.col("ts"))
    fitted = series.groupBy("item_id").agg(
        F.max("ts").alias("origin_ts"), F.max_by("target", observed_ts).alias("last")
    )
    return fitted.dropna(subset="last")


def smoothed_level(values: Column, alpha: Column) -> Column:
    """Return the exponentially smoothed level of an array of doubles, initialised to its first value; null if empty."""
    tail = F.slice(values, 2, F.size(values))
    return F.aggregate(
        tail, F.get(values, 0), lambda level, y: alpha * y + (1 - alpha) * level
    )


def context_parameters(
    values: Column, season_length: Column, alpha: Column
) -> dict[str, Column]:
    """Compute the model parameters from a non-empty array of doubles, with per-row ``season_length`` and ``alpha``.

    A parameter is null if the option it depends on is null or out of range.
    """
    n = F.size(values)
    first, last = values[0], F.element_at(values, -1)
    cross_product_sum = array_sum(
        F.transform(values, lambda y, t: (t - (n - 1) / 2) * (y - first))
    )
    season = F.when(
        n >= season_length, F.slice(values, -season_length, season_length)
    ).otherwise(F.array(last))
    return {
        "n": n,
        "first": first,
        "last": last,
        "mean": array_mean(values),
        "slope": F.when(n > 1, 12 * cross_product_sum / (F.pow(n, 3) - n)).otherwise(
            0.0
        ),
        "level": F.when((alpha > 0) & (alpha <= 1), smoothed_level(values, alpha)),
        "season": F.when(season_length >= 1, season),
    }


def forecast_by_model_name(model_column: str) -> Column:
    """Return the forecast at step ``h`` from the model named in ``model_column``, or null for an unknown name."""
    cases = " ".join(f"WHEN '{model}' THEN {forecast_sql(model)}" for model in MODELS)
    return F.expr(f"CASE {model_column} {cases} END")


def trend_intercept() -> Column:
    """Return the value of the fitted trend line at the first step of the series."""
    return F.expr(forecast_sql("trend", "1 - n"))


def forecast(fitted: DataFrame, model: str, horizon: int) -> DataFrame:
    """Explode each fitted row into one row per step ``h`` up to ``horizon``, with the model's ``forecast``."""
    return fitted.select("*", explode_horizon(horizon)).withColumn(
        "forecast", F.expr(forecast_sql(model))
    )


def forecast_holdout(fitted: DataFrame, model: str) -> DataFrame:
    """Explode each fitted row into one row per holdout step, with ``h``, ``ts``, ``actual`` and ``forecast``."""
    return fitted.select("*", F.inline("held_out")).withColumn(
        "forecast", F.expr(forecast_sql(model))
    )
