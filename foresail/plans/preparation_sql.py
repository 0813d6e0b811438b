"""DuckDB statements for the queries in ``preparation``."""

from foresail.plans.inputs_sql import TURBINE_HISTORY, TURBINE_SERIES

_BY_TIME = "WINDOW by_time AS (PARTITION BY item_id ORDER BY ts)"
_STEPS = range(1, 25)

SERIES_KEY_AUDIT = f"""
WITH {TURBINE_SERIES},
items AS (
    SELECT item_id, count(*) AS n_rows, count(*) - count(DISTINCT reading_id) AS n_repeats,
           count(DISTINCT reading_id) FILTER (ts IS NULL) AS n_bad_times, count(DISTINCT ts) AS n_times
    FROM readings GROUP BY item_id
),
times AS (
    SELECT item_id, count(DISTINCT reading_id) AS n_readings,
           count(DISTINCT coalesce(target, 'nan'::DOUBLE)) AS n_values
    FROM readings WHERE ts IS NOT NULL GROUP BY item_id, ts
)
SELECT items.*, count(*) FILTER (n_readings > 1) AS n_repeated_times,
       count(*) FILTER (n_values > 1) AS n_conflicts, items.item_id IS NOT NULL AND n_rows = n_times AS clean
FROM items LEFT JOIN times ON items.item_id IS NOT DISTINCT FROM times.item_id
GROUP BY ALL"""

SERIES_PROFILE = f"""
WITH {TURBINE_SERIES}
SELECT item_id, count(*) AS n_rows, count(*) - count(target) AS n_missing, min(ts) AS first_ts,
       max(ts) AS last_ts, min(target) AS min_target, max(target) AS max_target, avg(target) AS mean_target,
       stddev_samp(target) AS sd_target
FROM series GROUP BY item_id"""

SERIES_STEPS = f"""
WITH {TURBINE_SERIES}
SELECT item_id, ts, target, row_number() OVER by_time - 1 AS step,
       date_diff('second', lag(ts) OVER by_time, ts) AS gap_s
FROM series {_BY_TIME}"""

INFER_FREQUENCY = f"""
WITH gaps AS (SELECT item_id, gap_s, count(gap_s) AS n FROM ({SERIES_STEPS}) GROUP BY ALL)
SELECT item_id, first(gap_s ORDER BY n DESC, gap_s) AS step_s, sum(n)::BIGINT AS n_gaps, max(n) AS n_at_step,
       sum(n) = max(n) AS regular
FROM gaps GROUP BY item_id"""

FUTURE_INDEX = f"""
WITH {TURBINE_SERIES},
ends AS (SELECT item_id, count(*) AS n, max(ts) AS last_ts, unnest(range(1, 25)) AS h FROM series GROUP BY item_id)
SELECT item_id, h::INT AS h, n - 1 + h AS step, last_ts + to_seconds(h * step_s) AS ts
FROM ends JOIN ({INFER_FREQUENCY}) USING (item_id)"""

GRID_MISSING = f"""
WITH {TURBINE_SERIES},
slots AS (
    SELECT item_id, time_bucket(INTERVAL 10 MINUTE, ts) AS slot_ts, count(*) AS n_rows, avg(target) AS target
    FROM series GROUP BY ALL
),
grid AS (
    SELECT item_id, unnest(generate_series(min(slot_ts), max(slot_ts), INTERVAL 10 MINUTE)) AS slot_ts
    FROM slots GROUP BY item_id
)
SELECT item_id, slot_ts, coalesce(n_rows, 0) AS n_rows, target
FROM grid LEFT JOIN slots USING (item_id, slot_ts)"""

BUCKET_SERIES = """
SELECT event_type AS item_id, date_trunc('hour', ts) AS hour_ts, count(*) AS n_events,
       count(*) FILTER (isfinite(value)) AS n_values, sum(value) FILTER (isfinite(value)) AS total,
       avg(value) FILTER (isfinite(value)) AS mean_value
FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""

GAP_RUNS = f"""
WITH {TURBINE_SERIES},
counted AS (
    SELECT *, count(target) OVER by_time AS known_so_far, count(target) OVER (PARTITION BY item_id) AS known
    FROM series {_BY_TIME}
)
SELECT item_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows,
       CASE WHEN known = 0 THEN 'all' WHEN known_so_far = 0 THEN 'leading'
            WHEN known_so_far = known THEN 'trailing' ELSE 'inner' END AS kind
FROM counted WHERE target IS NULL GROUP BY item_id, known_so_far, known"""

FORWARD_FILL = f"""
WITH {TURBINE_SERIES}, known AS (SELECT * FROM series WHERE target IS NOT NULL)
SELECT s.item_id, s.ts, s.target, a.target AS filled, a.ts AS source_ts
FROM series s ASOF LEFT JOIN known a ON s.item_id = a.item_id AND s.ts >= a.ts"""

INTERPOLATE_GAPS = f"""
WITH {TURBINE_SERIES}, known AS (SELECT * FROM series WHERE target IS NOT NULL)
SELECT s.item_id, s.ts, s.target,
       coalesce(s.target, a.target + (b.target - a.target) * epoch(s.ts - a.ts) / epoch(b.ts - a.ts)) AS filled
FROM series s
ASOF LEFT JOIN known a ON s.item_id = a.item_id AND s.ts >= a.ts
ASOF LEFT JOIN known b ON s.item_id = b.item_id AND s.ts <= b.ts"""

CONTEXT_TAIL = f"""
WITH {TURBINE_SERIES},
recent AS (SELECT * FROM series QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts DESC) <= 2048)
SELECT item_id, (row_number() OVER by_time - 1)::INT AS pos, ts, target FROM recent {_BY_TIME}"""

HOLDOUT_SPLIT = f"""
WITH {TURBINE_HISTORY},
marked AS (SELECT *, CASE WHEN total > 24 AND t >= total - 24 THEN (t - total + 25)::INT END AS h FROM history)
SELECT item_id, ts, target, if(h IS NULL, 'train', 'holdout') AS kind, h FROM marked"""

LAG_FEATURES = f"""
WITH {TURBINE_HISTORY}
SELECT item_id, ts, y, {", ".join(f"lag(y, {k}) OVER by_time AS lag_{k}" for k in _STEPS)}
FROM history {_BY_TIME}"""

DIRECT_TARGETS = f"""
WITH {TURBINE_SERIES}
SELECT item_id, ts, target, {", ".join(f"lead(target, {k}) OVER by_time AS lead_{k}" for k in _STEPS)}
FROM series {_BY_TIME}"""

TRAINING_WINDOWS = f"""
WITH {TURBINE_HISTORY},
origins AS (
    SELECT item_id, ts, list(y) OVER (by_time ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS context,
           list(y) OVER (by_time ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS labels
    FROM history {_BY_TIME}
    QUALIFY t BETWEEN 23 AND total - 49 AND list_min(context) < list_max(context)
)
SELECT item_id, ts, list_avg(context) AS loc, greatest(list_stddev_pop(context), 1e-6) AS spread,
       {", ".join(f"(context[{k}] - loc) / spread AS x_{k}" for k in _STEPS)},
       {", ".join(f"(labels[{k}] - loc) / spread AS label_{k}" for k in _STEPS)}
FROM origins"""
