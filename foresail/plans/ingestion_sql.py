"""DuckDB statements for the queries in ``ingestion``."""

from foresail.plans.inputs_sql import TURBINE_SERIES, wall_clock_sql

UPLOAD_MEASUREMENT_FILES = """
SELECT 'data/' || string_split(file_path, '/')[-1] AS object_key, max(file_id) AS file_id, count(*) AS n_uploads,
       strlen(arg_max(content, file_id)) AS size_bytes, sha256(arg_max(content, file_id)) AS sha256
FROM measurement_files WHERE object_key <> 'data/' GROUP BY object_key"""

INGEST_MEASUREMENT_CSV = rf"""
WITH lines AS (
    SELECT file_id, generate_subscripts(texts, 1) AS line_no, regexp_replace(unnest(texts), '\r$', '') AS line
    FROM (SELECT file_id, string_split(ltrim(content, chr(65279)), chr(10)) AS texts FROM measurement_files)
),
split AS (
    SELECT file_id, line_no, line, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM lines
),
picked AS (
    SELECT file_id, data.line_no, data.fields[1] AS time_text, list_position(head.fields, 'ActivePower') AS place,
           data.fields[place] AS number,
           if('item_id' IN head.fields, nullif(data.fields[list_position(head.fields, 'item_id')], ''), 'Turbine_1')
               AS item_id
    FROM split data JOIN split head USING (file_id) WHERE head.line_no = 1 AND data.line_no > 1 AND data.line <> ''
)
SELECT file_id, line_no, item_id, {wall_clock_sql("time_text")} AS ts,
       CASE WHEN regexp_full_match(number, ' *[-+0-9.eE]+ *') AND isfinite(try_cast(number AS DOUBLE))
            THEN try_cast(number AS DOUBLE) END AS target,
       CASE WHEN place IS NULL THEN 'no_target_column' WHEN ts IS NULL THEN 'bad_time'
            WHEN item_id IS NULL THEN 'no_item' ELSE 'ok' END AS status
FROM picked"""

SERIES_LONG = f"WITH {TURBINE_SERIES} SELECT item_id, ts, target FROM series"

SERIES_UPSERT = f"WITH {TURBINE_SERIES} SELECT item_id, ts, target, reading_id, loaded_at FROM series"
