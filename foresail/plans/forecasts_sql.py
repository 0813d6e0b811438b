"""DuckDB statements for the queries in ``forecasts``."""

from foresail.plans.inputs_sql import ROUTE_HISTORY, TURBINE_HISTORY, TURBINE_SERIES


def candidates_sql(cte_name: str, holdout: int) -> str:
    """Build a CTE with each item's six baseline forecasts for h = 1..24, fitted without its last ``holdout`` values."""
    return f"""
{cte_name} AS (
    SELECT item_id, h::INT AS h, n, origin_ts, intercept, slope, mean,
           y[n] AS naive,
           if(n < 144, y[n], y[n - 144 + h]) AS seasonal_naive,
           if(n = 1, y[1], y[n] + h * (y[n] - y[1]) / (n - 1)) AS drift,
           intercept + slope * (n - 1 + h) AS trend,
           list_reduce(y, lambda level, value: 0.3 * value + 0.7 * level) AS ses
    FROM (
        SELECT item_id, count(*) AS n, max(ts) AS origin_ts, list(y ORDER BY t) AS y, avg(y) AS mean,
               if(count(*) = 1, 0, regr_slope(y, t)) AS slope,
               if(count(*) = 1, avg(y), regr_intercept(y, t)) AS intercept, unnest(range(1, 25)) AS h
        FROM history WHERE t < total - {holdout} GROUP BY item_id
    )
)"""


_CANDIDATES = f"WITH {TURBINE_HISTORY}, {candidates_sql('candidates', 0)} SELECT item_id, h, origin_ts"

NAIVE_FORECAST = f"{_CANDIDATES}, naive AS forecast FROM candidates"
SEASONAL_NAIVE_FORECAST = f"{_CANDIDATES}, seasonal_naive AS forecast FROM candidates"
DRIFT_FORECAST = f"{_CANDIDATES}, drift AS forecast FROM candidates"
MEAN_FORECAST = f"{_CANDIDATES}, mean AS forecast FROM candidates"
TREND_FORECAST = f"{_CANDIDATES}, trend AS forecast, intercept, slope FROM candidates"

# Smoothed level before each row. Lags beyond 200 steps have weights under 1e-30, far below double precision.
_PREVIOUS_LEVEL = """list_reduce(
    list(y) OVER (by_time ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING),
    lambda level, value: 0.3 * value + 0.7 * level
)"""

_ONE_STEP_ERRORS = f"""
SELECT item_id, sqrt(avg(miss * miss)) AS fit_rmse, quantile_cont(miss, [0.1, 0.5, 0.9]) AS q
FROM (SELECT item_id, y - {_PREVIOUS_LEVEL} AS miss FROM history WINDOW by_time AS (PARTITION BY item_id ORDER BY t))
GROUP BY item_id"""

SES_FORECAST = f"{_CANDIDATES}, ses AS forecast, fit_rmse FROM candidates JOIN ({_ONE_STEP_ERRORS}) USING (item_id)"

SES_INTERVAL_FORECAST = f"""
WITH {TURBINE_HISTORY}, {candidates_sql("candidates", 0)}
SELECT item_id, h, ses AS forecast, ses + q[1] AS low, ses + q[2] AS median, ses + q[3] AS high
FROM candidates JOIN ({_ONE_STEP_ERRORS}) USING (item_id)"""

INTERVAL_COLUMNS = f"""
WITH {ROUTE_HISTORY},
routes AS (
    SELECT item_id, count(*) AS n, list(y::DOUBLE ORDER BY t) AS y, unnest(range(1, 13)) AS h
    FROM history GROUP BY item_id
),
lagged AS (SELECT *, if(n >= 12, 12, h) AS lag FROM routes),
spread AS (
    SELECT item_id, h, y[n + h - lag] AS point_forecast,
           (SELECT quantile_cont(y[t] - y[t - lag], [0.1, 0.5, 0.9]) FROM unnest(range(lag + 1, n + 1)) r(t)) AS q
    FROM lagged
)
SELECT item_id AS route_id, h::INT AS h, point_forecast, point_forecast + q[1] AS low,
       point_forecast + q[2] AS median, point_forecast + q[3] AS high
FROM spread"""

DAY_AHEAD_HOURLY_FORECAST = f"""
WITH {TURBINE_SERIES},
hours AS (
    SELECT item_id, date_trunc('hour', ts) AS hour_ts, avg(target) AS z
    FROM series WHERE target IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT item_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM hours GROUP BY item_id
),
changes AS (
    SELECT item_id, hour_ts, z, z - lag(z, 24) OVER (PARTITION BY item_id ORDER BY hour_ts) AS change
    FROM grid ASOF JOIN hours USING (item_id, hour_ts)
),
items AS (
    SELECT item_id, count(*) AS n, max(hour_ts) AS last_hour, list(z ORDER BY hour_ts) AS z,
           quantile_cont(change, [0.1, 0.9]) AS q, unnest(range(1, 25)) AS h
    FROM changes GROUP BY item_id
)
SELECT item_id, h::INT AS h, last_hour + to_hours(h) AS hour_ts, if(n < 24, z[n], z[n - 24 + h]) AS forecast,
       forecast + q[1] AS low, forecast + q[2] AS high
FROM items"""

FLEET_TOTAL_FORECAST = f"""
WITH {TURBINE_SERIES},
slots AS (
    SELECT item_id, time_bucket(INTERVAL 10 MINUTE, ts) AS slot_ts, avg(target) AS target
    FROM series WHERE target IS NOT NULL GROUP BY ALL
),
sums AS (SELECT slot_ts, count(*) AS n_items, sum(target) AS y FROM slots GROUP BY slot_ts),
grid AS (SELECT unnest(generate_series(min(slot_ts), max(slot_ts), INTERVAL 10 MINUTE)) AS slot_ts FROM sums),
past AS (
    SELECT grid.slot_ts, 'history' AS kind, if(grid.slot_ts = sums.slot_ts, n_items, 0) AS n_items, y AS total,
           {_PREVIOUS_LEVEL} AS forecast
    FROM grid ASOF JOIN sums ON grid.slot_ts >= sums.slot_ts WINDOW by_time AS (ORDER BY grid.slot_ts)
)
SELECT * FROM past
UNION ALL
SELECT slot_ts + to_minutes(10 * unnest(range(1, 25))), 'future', NULL, NULL,
       0.3 * total + 0.7 * coalesce(forecast, total)
FROM (SELECT * FROM past ORDER BY slot_ts DESC LIMIT 1)"""
