"""Reusable DuckDB SQL fragments for the series in ``inputs``, using plain window functions over entire series."""


def wall_clock_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a wall-clock timestamp, or null if it is invalid."""
    pattern = (
        r" *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)? *"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr})[:19] AS TIMESTAMP) END"


# ``series``: one row per turbine and timestamp.
TURBINE_SERIES = f"""
readings AS (
    SELECT reading_id, loaded_at, item_id, {wall_clock_sql("time_text")} AS ts,
           CASE WHEN isfinite(active_power) THEN active_power END AS target
    FROM turbine_readings
),
series AS (
    SELECT * FROM readings
    WHERE item_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id, ts ORDER BY reading_id DESC) = 1
)"""

# ``series``: one row per route and source row number.
ROUTE_SERIES = """
series AS (SELECT DISTINCT route_id AS item_id, row_no AS ts, passengers AS target FROM monthly_counts)"""

# ``history``: ``series`` with forward-filled values ``y``, zero-based index ``t`` and per-item row count ``total``.
HISTORY = """
filled AS (
    SELECT item_id, ts, target, last_value(target IGNORE NULLS) OVER (PARTITION BY item_id ORDER BY ts) AS y
    FROM series
),
history AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY ts) - 1 AS t,
           count(*) OVER (PARTITION BY item_id) AS total
    FROM filled WHERE y IS NOT NULL
)"""

TURBINE_HISTORY = f"{TURBINE_SERIES}, {HISTORY}"
ROUTE_HISTORY = f"{ROUTE_SERIES}, {HISTORY}"
