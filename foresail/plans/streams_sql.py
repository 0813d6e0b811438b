"""DuckDB statements for the final state of the queries in ``streams``."""

from foresail.plans.ingestion_sql import INGEST_MEASUREMENT_CSV
from foresail.plans.inputs_sql import TURBINE_SERIES
from foresail.plans.serving_sql import REQUESTS

STREAM_CSV_INGEST = f"""
SELECT item_id, ts, target, file_id FROM ({INGEST_MEASUREMENT_CSV}) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY item_id, ts ORDER BY file_id DESC, line_no DESC) = 1"""

STREAM_HOURLY_SERIES = f"""
WITH {TURBINE_SERIES}
SELECT item_id, date_trunc('hour', ts) AS hour_ts, count(*) AS n_rows, count(target) AS n_known,
       avg(target) AS mean_target
FROM series GROUP BY ALL"""

STREAM_LATEST_FORECAST = f"""
WITH {TURBINE_SERIES},
recent AS (SELECT * FROM series QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts DESC) <= 24)
SELECT item_id, unnest([1, 2, 3]) AS h, max(ts) AS origin_ts, count(target)::INT AS n_known,
       list_reduce(
           list(target ORDER BY ts) FILTER (target IS NOT NULL), lambda level, value: 0.3 * value + 0.7 * level
       ) AS forecast
FROM recent GROUP BY item_id"""

STREAM_REQUEST_METRICS = f"""
WITH {REQUESTS}
SELECT endpoint, date_trunc('hour', received_at) AS hour_ts, count(*) AS n_requests, count(reason) AS n_invalid,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, coalesce(sum(valid.n_series), 0)::BIGINT AS n_series,
       coalesce(sum(valid.n_series::BIGINT * series_length), 0)::BIGINT AS n_values,
       coalesce(sum(valid.n_series::BIGINT * horizon), 0)::BIGINT AS n_steps
FROM checked LEFT JOIN valid USING (request_id) GROUP BY ALL"""
