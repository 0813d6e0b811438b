"""DuckDB statements for the queries in ``contexts``."""


def float32_sql(expr: str) -> str:
    """Build SQL that casts a double to a 32-bit float, returning infinity on overflow where DuckDB's cast fails."""
    return f"coalesce(try_cast({expr} AS FLOAT), (sign({expr}) * 'inf'::DOUBLE)::FLOAT)"


def change_deciles_sql(horizon: str) -> str:
    """Build SQL that forecasts ``lists(id, y)`` as the last value plus each decile of the h-step differences.

    The query returns one row per ``id``, ``h`` and ``level_pct``.
    """
    return f"""
SELECT id, h::INT AS h, unnest(range(10, 100, 10))::INT AS level_pct, y[-1] AS point_forecast,
       y[-1] + unnest(list_aggregate(
           list_transform(y[h + 1:], lambda value, t: value - y[t]),
           'quantile_cont', [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
       )) AS forecast
FROM (SELECT *, unnest(range(1, {horizon} + 1)) AS h FROM lists)"""


_ELEMENTS = """
elements AS (
    SELECT context_id, (generate_subscripts(points, 1) - 1)::INT AS pos,
           unnest(list_transform(points, lambda x: CASE WHEN isfinite(x) THEN x END)) AS value
    FROM series_contexts
)"""

FLOAT32_SERIES = f"""
SELECT context_id, list_transform(points, lambda x: {float32_sql("x")}) AS narrowed,
       len(list_filter(known, lambda x: {float32_sql("x")}::DOUBLE <> x))::INT AS n_changed,
       len(list_filter(known, lambda x: isinf({float32_sql("x")})))::INT AS n_overflow
FROM (SELECT *, list_filter(coalesce(points, []), lambda x: isfinite(x)) AS known FROM series_contexts)"""

LEFT_PAD = """
WITH lists AS (
    SELECT *, coalesce(points, []) AS own, (max(len(own)) OVER (PARTITION BY batch_id))::INT AS width
    FROM series_contexts
)
SELECT context_id, batch_id, width, (width - len(own))::INT AS n_pad,
       list_transform(list_resize([]::DOUBLE[], n_pad) || own, lambda x: coalesce(x, 'nan'::DOUBLE)) AS padded
FROM lists"""

SCALED_CONTEXT = f"""
WITH {_ELEMENTS},
moments AS (
    SELECT context_id, if(min(value) = max(value), min(value), avg(value)) AS loc,
           if(count(value) > 0, greatest(stddev_pop(value), 1e-6), NULL) AS spread
    FROM elements GROUP BY context_id
)
SELECT context_id, pos, loc, spread, (value - loc) / spread AS scaled FROM elements JOIN moments USING (context_id)"""

QUANTILE_FORECAST = f"""
WITH {_ELEMENTS},
filled AS (SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY context_id ORDER BY pos) AS y FROM elements),
lists AS (SELECT context_id AS id, list(y ORDER BY pos) AS y FROM filled WHERE y IS NOT NULL GROUP BY context_id)
SELECT * RENAME (id AS context_id) FROM ({change_deciles_sql("12")})"""

EXTERNAL_SCORER_FORECAST = f"""
WITH {_ELEMENTS},
summaries AS (
    SELECT context_id, arg_max(x, pos) AS latest, avg(x) AS average, unnest([10, 50, 90]) AS level_pct,
           unnest(quantile_cont(x, [0.1, 0.5, 0.9])) AS q
    FROM (SELECT *, {float32_sql("value")}::DOUBLE AS x FROM elements) WHERE isfinite(x) GROUP BY context_id
)
SELECT context_id, h, level_pct, 0.5 ** h * latest + (1 - 0.5 ** h) * average AS point_forecast,
       0.5 ** h * latest + (1 - 0.5 ** h) * q AS forecast
FROM (SELECT *, unnest([1, 2, 3]) AS h FROM summaries)"""
