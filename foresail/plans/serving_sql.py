"""DuckDB statements for the queries in ``serving``.

They inspect request bodies as JSON text and do not handle duplicate keys within an object.
"""

from foresail.plans.contexts_sql import change_deciles_sql, float32_sql
from foresail.plans.inputs_sql import ROUTE_HISTORY

# ``checked``: distinct requests with their error ``reason``. ``valid``: valid requests with their ``batch`` of series.
# ``shape`` encodes each number as n and each null as x. DuckDB's parser allows NaN and trailing commas.
REQUESTS = rf"""
documents AS (
    SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
                  regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]'
              ) THEN body END AS document
    FROM (SELECT DISTINCT request_id, endpoint, received_at, body FROM forecast_requests)
),
shapes AS (
    SELECT *, json_type(document, '$.series') AS series_type, (document -> '$.prediction_length')::VARCHAR AS asked,
           replace(replace((document -> '$.series')::VARCHAR, 'true', '1'), 'false', '0') AS numbers,
           regexp_replace(replace(numbers, 'null', 'x'), '-?\d[-+.\deE]*', 'n', 'g') AS shape
    FROM documents
),
checked AS (
    SELECT *, CASE
        WHEN document IS NULL THEN 'bad_json'
        WHEN series_type IS NULL THEN 'missing_series'
        WHEN series_type <> 'ARRAY' OR shape = '[]' THEN 'empty_or_not_list'
        WHEN shape NOT LIKE '%n%' OR NOT regexp_full_match(shape, '\[([nx,]*|(x|,|\[[nx,]*\])*)\]') THEN 'not_numeric'
        WHEN shape LIKE '%x%' THEN 'null_element'
        WHEN list_unique(regexp_extract_all(shape, '\[[n,]*\]')) > 1 THEN 'ragged'
        WHEN asked IS NOT NULL AND NOT (regexp_full_match(asked, '[1-9]\d*') AND try_cast(asked AS INT) IS NOT NULL)
            THEN 'bad_horizon'
    END AS reason
    FROM shapes
),
valid AS (
    SELECT request_id, if(shape LIKE '[[%', 2, 1) AS input_rank, coalesce(try_cast(asked AS INT), 3) AS horizon,
           asked IS NULL AS default_horizon,
           list_transform(
               try_cast(if(input_rank = 2, numbers, '[' || numbers || ']') AS DOUBLE[][]),
               lambda series: list_transform(series, lambda x: {float32_sql("x")})
           ) AS batch,
           len(batch)::INT AS n_series, len(batch[1])::INT AS series_length
    FROM checked WHERE reason IS NULL
)"""

JSON_REQUESTS = f"""
WITH {REQUESTS}
SELECT request_id, (generate_subscripts(batch, 1) - 1)::INT AS series_no, input_rank, n_series, series_length,
       horizon, unnest(batch) AS context
FROM valid"""

JSON_REQUEST_ERRORS = (
    f"WITH {REQUESTS} SELECT request_id, reason FROM checked WHERE reason IS NOT NULL"
)

REQUEST_FACTS = f"""
WITH {REQUESTS}
SELECT request_id, strftime(received_at, '%Y-%m-%d %H:%M:%S') AS logged_at, coalesce(strlen(body), 0) AS body_bytes,
       reason IS NULL AS ok, if(input_rank = 1, series_length, n_series) AS outer_length, n_series, series_length,
       horizon, default_horizon
FROM checked LEFT JOIN valid USING (request_id)"""

FORECAST_HEAD = f"""
WITH {REQUESTS},
lists AS (
    SELECT request_id AS id, horizon, batch[1]::DOUBLE[] AS y FROM valid
    WHERE isfinite(list_min(y)) AND isfinite(list_max(y))
)
SELECT id AS request_id, h, level_pct, forecast FROM ({change_deciles_sql("least(horizon, 3)")})"""

ENDPOINT_ROUTED_FORECAST = f"""
WITH series AS (
    SELECT request_id, series_no, horizon, model_name, season_length AS m, alpha, context::DOUBLE[] AS y, len(y) AS n,
           isfinite(list_min(y)) AND isfinite(list_max(y)) AS usable
    FROM ({JSON_REQUESTS}) JOIN (SELECT DISTINCT request_id, endpoint FROM forecast_requests) USING (request_id)
    LEFT JOIN serving_endpoints USING (endpoint)
),
lines AS (
    SELECT request_id, series_no, regr_slope(value, t) AS slope, regr_intercept(value, t) AS intercept
    FROM (SELECT request_id, series_no, unnest(y) AS value, unnest(range(n)) AS t FROM series WHERE usable AND n > 1)
    GROUP BY ALL
)
SELECT request_id, series_no, h::INT AS h, model_name, CASE
    WHEN NOT usable THEN NULL
    WHEN model_name = 'naive' THEN y[n]
    WHEN model_name = 'seasonal_naive' AND m >= 1 THEN if(n < m, y[n], y[n - m + (h - 1) % m + 1])
    WHEN model_name = 'drift' THEN if(n = 1, y[1], y[n] + h * (y[n] - y[1]) / (n - 1))
    WHEN model_name = 'mean' THEN list_avg(y)
    WHEN model_name = 'trend' THEN if(n = 1, y[1], intercept + slope * (n - 1 + h))
    WHEN model_name = 'ses' AND alpha > 0 AND alpha <= 1
        THEN list_reduce(y, lambda level, value: alpha * value + (1 - alpha) * level)
END AS forecast
FROM (SELECT *, unnest(range(1, horizon + 1)) AS h FROM series LEFT JOIN lines USING (request_id, series_no))"""

BUILD_REQUESTS = f"""
WITH {ROUTE_HISTORY}
SELECT item_id AS route_id, count(*)::INT AS series_length,
       '{{"series":[' || string_agg(y, ',' ORDER BY t) || '],"prediction_length":12}}' AS body
FROM history GROUP BY item_id"""
