"""DuckDB statements for the queries in ``model_store``."""

_CURRENT = """
objects AS (
    SELECT * FROM store_objects QUALIFY object_id = max(object_id) OVER (PARTITION BY bucket_name, object_key)
)"""

LIST_MODEL_ARCHIVES = f"""
WITH {_CURRENT}
SELECT bucket_name, object_key, row_number() OVER (PARTITION BY bucket_name ORDER BY encode(object_key)) AS list_no,
       string_split(object_key, '/')[-1] AS file_name, object_id, size_bytes, modified_at
FROM objects WHERE starts_with(object_key, 'models/') AND ends_with(object_key, '.tar.gz')"""

FETCH_PICKED_MODELS = rf"""
WITH tokens AS (
    SELECT pick_id, coalesce(nullif(regexp_replace(typed_bucket, '^\s+|\s+$', '', 'g'), ''), default_bucket) AS bucket,
           generate_subscripts(string_split(choice, ','), 1) AS place, unnest(string_split(choice, ',')) AS token
    FROM model_picks
)
SELECT pick_id, (row_number() OVER (PARTITION BY pick_id ORDER BY place))::INT AS pick_no, list_no, object_id,
       object_key, 'models/' || file_name AS local_path
FROM tokens JOIN ({LIST_MODEL_ARCHIVES})
ON bucket = bucket_name AND bucket <> '' AND list_no = try_cast(regexp_extract(token, '^\s*(\d+)\s*$', 1) AS BIGINT)"""

BASE_MODEL_UPLOAD_PLAN = f"""
WITH {_CURRENT},
folders AS (
    SELECT bucket_name, names[2] AS folder, count(*) FILTER (names[-1] <> '') AS n_files,
           coalesce(sum(size_bytes) FILTER (names[-1] <> ''), 0)::BIGINT AS total_bytes,
           'models/base/' || folder || '.tar.gz' AS archive_key
    FROM (SELECT *, string_split(object_key, '/') AS names FROM objects)
    WHERE names[1] = 'models' AND names[2] <> '' AND len(names) > 2 GROUP BY bucket_name, folder
)
SELECT *, EXISTS (FROM objects WHERE objects.bucket_name = folders.bucket_name AND object_key = archive_key) AS replaces
FROM folders"""

COMPLETE_MODEL_DIRS = r"""
SELECT object_id, coalesce(array_to_string(names[:-2], '/'), '') AS folder,
       bool_or(names[-1] = 'config.json') AS has_config, bool_or(names[-1] = 'model.safetensors') AS has_weights,
       has_config AND has_weights AS complete
FROM (SELECT object_id, string_split(regexp_replace(member_path, '^\./', ''), '/') AS names FROM archive_members)
GROUP BY object_id, folder HAVING has_config OR has_weights"""

URI_PARTS = """
WITH paths AS (
    SELECT run_id, setting, path, path[6:] AS rest, strpos(rest, '/') AS slash,
           CASE WHEN coalesce(path, '') = '' THEN 'unset' WHEN NOT starts_with(path, 's3://') THEN 'local'
                WHEN slash > 1 AND slash < length(rest) THEN 'remote' ELSE 'bad_uri' END AS kind
    FROM training_runs
    UNPIVOT INCLUDE NULLS (path FOR setting IN (base_model_path, training_data_path, tuned_model_path))
)
SELECT run_id, setting, kind, if(kind = 'remote', rest[:slash - 1], NULL) AS bucket_name,
       if(kind = 'remote', rest[slash + 1:], NULL) AS object_key,
       if(kind IN ('local', 'remote'), string_split(path, '/')[-1], NULL) AS file_name
FROM paths"""

CHECK_TRAINING_SETTINGS = rf"""
WITH paths AS (
    SELECT run_id, coalesce(string_agg(setting, ',' ORDER BY setting) FILTER (kind = 'unset'), '') AS missing_settings,
           bool_or(kind = 'bad_uri' AND setting <> 'tuned_model_path') AS bad_input,
           bool_or(kind <> 'remote' AND setting = 'tuned_model_path') AS bad_output
    FROM ({URI_PARTS}) GROUP BY run_id
)
SELECT run_id, missing_settings,
       try_cast(regexp_extract(coalesce(time_limit_text, '100'), '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS time_limit_s,
       CASE WHEN time_limit_s IS NULL THEN 'bad_time_limit' WHEN missing_settings <> '' THEN 'missing_setting'
            WHEN bad_input THEN 'bad_input_uri' WHEN bad_output THEN 'bad_output_uri' ELSE 'ok' END AS status
FROM training_runs JOIN paths USING (run_id)"""

RESOLVE_BASE_MODELS = f"""
WITH {_CURRENT},
archives AS (
    SELECT bucket_name, object_key, object_id, count(*) FILTER (complete) AS n_complete,
           min(folder) FILTER (complete) AS folder
    FROM objects LEFT JOIN ({COMPLETE_MODEL_DIRS}) USING (object_id) GROUP BY ALL
)
SELECT run_id,
       CASE WHEN kind <> 'remote' THEN kind WHEN object_id IS NULL THEN 'not_found'
            WHEN n_complete = 0 THEN 'no_model' ELSE 'ok' END AS status,
       object_id, n_complete, if(kind = 'local', base_model_path, folder) AS model_dir
FROM training_runs JOIN ({URI_PARTS}) USING (run_id) LEFT JOIN archives USING (bucket_name, object_key)
WHERE setting = 'base_model_path'"""
