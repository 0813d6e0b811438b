"""DuckDB statements for the queries in ``backtests``."""

from foresail.plans.forecasts_sql import candidates_sql
from foresail.plans.inputs_sql import ROUTE_HISTORY, TURBINE_HISTORY

_UNPIVOT_MODELS = (
    "UNPIVOT (forecast FOR model IN (naive, seasonal_naive, drift, mean, trend, ses))"
)

# The ``errors`` CTE has one row per turbine, model and holdout step; ``miss`` is null for imputed values.
_HOLDOUT_ERRORS = f"""
{TURBINE_HISTORY}, {candidates_sql("candidates", 24)},
errors AS (
    SELECT history.item_id, model, h, target - forecast AS miss
    FROM (FROM candidates {_UNPIVOT_MODELS}) c JOIN history ON history.item_id = c.item_id AND t = n - 1 + h
)"""
_SCORE = "count(miss) AS n_scored, sqrt(avg(miss * miss)) AS rmse"

BACKTEST_RMSE = f"WITH {_HOLDOUT_ERRORS} SELECT item_id, {_SCORE} FROM errors WHERE model = 'naive' GROUP BY item_id"

RMSE_BY_HORIZON = f"""
WITH {_HOLDOUT_ERRORS},
models AS (SELECT unnest(['naive', 'seasonal_naive', 'drift', 'mean', 'trend', 'ses']) AS model),
steps AS (SELECT model, unnest(range(1, 25))::INT AS h FROM models)
SELECT model, h, {_SCORE} FROM steps LEFT JOIN errors USING (model, h) GROUP BY model, h"""

LEADERBOARD = f"""
WITH pooled AS (
    SELECT model, sum(n_scored)::BIGINT AS n_scored, sqrt(sum(n_scored * rmse * rmse) / sum(n_scored)) AS rmse
    FROM ({RMSE_BY_HORIZON}) GROUP BY model
)
SELECT *, (row_number() OVER (ORDER BY round(rmse, 6), model))::INT AS place FROM pooled"""

BEST_MODEL_PER_ITEM = f"""
WITH {_HOLDOUT_ERRORS}, {candidates_sql("refitted", 0)},
best AS (
    SELECT item_id, model AS best_model, {_SCORE} FROM errors WHERE miss IS NOT NULL GROUP BY item_id, model
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY round(rmse, 6), model) = 1
)
SELECT item_id, h, model, rmse, forecast
FROM (FROM refitted {_UNPIVOT_MODELS}) LEFT JOIN best USING (item_id)
WHERE model = coalesce(best_model, 'naive')"""

ROLLING_ORIGIN_BACKTEST = f"""
WITH {TURBINE_HISTORY},
origins AS (
    SELECT item_id, t + 1 AS n, y AS naive, avg(y) OVER so_far AS mean, first(y) OVER so_far AS opening
    FROM history WINDOW so_far AS (PARTITION BY item_id ORDER BY t)
    QUALIFY n < total AND (total - n) % 24 = 0
),
steps AS (SELECT *, unnest(range(1, 25)) AS h FROM origins),
forecasts AS (SELECT *, if(n = 1, opening, naive + h * (naive - opening) / (n - 1)) AS drift FROM steps),
errors AS (
    SELECT history.item_id, model, n, target - forecast AS miss
    FROM (FROM forecasts UNPIVOT (forecast FOR model IN (naive, mean, drift))) f
    JOIN history ON history.item_id = f.item_id AND t = n - 1 + h
)
SELECT item_id, model, count(DISTINCT n) AS n_origins, {_SCORE} FROM errors GROUP BY item_id, model"""

INTERVAL_COVERAGE = f"""
WITH {TURBINE_HISTORY},
pairs AS (
    SELECT a.item_id, h, a.t, b.t >= b.total - 24 AS held_out, a.total, b.y - a.y AS change, b.target - a.y AS miss
    FROM (SELECT *, unnest(range(1, 25)) AS h FROM history) a
    JOIN history b ON a.item_id = b.item_id AND b.t = a.t + h
),
spread AS (SELECT item_id, h, quantile_cont(change, [0.1, 0.9]) AS q FROM pairs WHERE NOT held_out GROUP BY ALL)
SELECT item_id, count(*) AS n_scored, count(*) FILTER (miss BETWEEN q[1] - 1e-9 AND q[2] + 1e-9) AS n_inside,
       n_inside / n_scored AS coverage, avg(q[2] - q[1]) AS mean_width
FROM pairs JOIN spread USING (item_id, h) WHERE t = total - 25 AND miss IS NOT NULL GROUP BY item_id"""

PINBALL_LOSS = f"""
WITH {ROUTE_HISTORY},
yearly AS (SELECT *, (y - lag(y, 12) OVER (PARTITION BY item_id ORDER BY t))::DOUBLE AS change FROM history),
spread AS (
    SELECT item_id, unnest(range(10, 100, 10)) AS level_pct,
           unnest(quantile_cont(change, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS q
    FROM yearly WHERE total > 24 AND t < total - 12 GROUP BY item_id
),
losses AS (
    SELECT level_pct, greatest(level_pct / 100 * (change - q), (level_pct / 100 - 1) * (change - q)) AS loss
    FROM yearly JOIN spread USING (item_id) WHERE t >= total - 12 AND target IS NOT NULL
)
SELECT level_pct::INT AS level_pct, count(loss) AS n_scored, avg(loss) AS loss
FROM range(10, 100, 10) levels(level_pct) LEFT JOIN losses USING (level_pct) GROUP BY level_pct"""

DAILY_ORDERS_BACKTEST = """
WITH sums AS (
    SELECT o_orderpriority AS item_id, o_orderdate::DATE AS day, sum(o_totalprice) AS total
    FROM orders WHERE item_id IS NOT NULL AND day IS NOT NULL AND isfinite(o_totalprice) GROUP BY ALL
),
grid AS (
    SELECT item_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM sums GROUP BY item_id
),
items AS (
    SELECT item_id, count(*) - 24 AS n, max(day) - 24 AS origin, list(coalesce(total, 0) ORDER BY day) AS y,
           unnest(range(1, 25))::INT AS h
    FROM grid LEFT JOIN sums USING (item_id, day) GROUP BY item_id HAVING n > 0
)
SELECT item_id, h, origin + h AS order_day, y[n + h] AS actual, if(n < 7, y[n], y[n - 6 + (h - 1) % 7]) AS forecast,
       sqrt(avg((actual - forecast) ** 2) OVER (PARTITION BY item_id)) AS rmse
FROM items"""
