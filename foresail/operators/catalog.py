"""Model store catalog: archives, the folders inside them, user selections and training run settings.

``objects`` has one row per upload; the highest ``object_id`` per ``bucket_name`` and ``object_key`` is the latest version.
``members`` has one row per archive entry.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foresail.defaults import (
    ARCHIVE_SUFFIX,
    BASE_MODELS_PREFIX,
    CONFIG_FILE,
    MODELS_PREFIX,
    TIME_LIMIT_S,
    WEIGHTS_FILE,
)
from foresail.functions.paths import (
    file_name,
    parent_folder,
    classify_path,
    uri_bucket,
    uri_key,
)
from foresail.functions.text import is_null_or_empty, strip, parse_integer
from foresail.operators.blocks import add_row_number
from foresail.operators.series import get_latest_records
from foresail.operators.skew import salted_left_join

PATH_SETTINGS = ("base_model_path", "training_data_path", "tuned_model_path")
_OBJECT_KEY = ["bucket_name", "object_key"]


def get_latest_objects(objects: DataFrame) -> DataFrame:
    """Return the latest upload for each bucket and object key."""
    return get_latest_records(objects, _OBJECT_KEY, ["object_id"])


def list_archives(objects: DataFrame) -> DataFrame:
    """List the latest model archives, numbered from 1 within each bucket in byte order of their keys."""
    key = F.col("object_key")
    inventory = objects.select(*_OBJECT_KEY, "object_id", "size_bytes", "modified_at")
    archives = get_latest_objects(
        inventory.filter(key.startswith(MODELS_PREFIX) & key.endswith(ARCHIVE_SUFFIX))
    )
    return add_row_number(archives, "bucket_name", "object_key", "list_no").select(
        *_OBJECT_KEY,
        "list_no",
        file_name(key).alias("file_name"),
        "object_id",
        "size_bytes",
        "modified_at",
    )


def resolve_selections(selections: DataFrame, listing: DataFrame) -> DataFrame:
    """Resolve user selections such as ``2, 5`` to listed archives in input order, dropping unmatched tokens."""
    bucket = F.coalesce(
        F.nullif(strip(F.col("typed_bucket")), F.lit("")), "default_bucket"
    )
    parsed_selections = (
        selections.select("pick_id", bucket.alias("bucket_name"), "choice")
        .filter(F.col("bucket_name") != "")
        .select(
            "pick_id",
            "bucket_name",
            F.posexplode(F.split("choice", ",")).alias("place", "token"),
        )
        .withColumn("list_no", parse_integer(F.col("token")))
    )
    # This join shuffles both sides, so AQE can split the skewed partition when most users select the same number.
    return parsed_selections.join(listing, ["bucket_name", "list_no"]).select(
        "pick_id",
        F.row_number()
        .over(Window.partitionBy("pick_id").orderBy("place"))
        .alias("pick_no"),
        "list_no",
        "object_id",
        "object_key",
        F.concat(F.lit(MODELS_PREFIX), "file_name").alias("local_path"),
    )


def plan_base_uploads(objects: DataFrame) -> DataFrame:
    """Return each unpacked model folder with its size, its archive key and whether that archive already exists."""
    key = F.col("object_key")
    is_file = ~key.endswith("/")
    folders = (
        get_latest_objects(objects.filter(key.startswith(MODELS_PREFIX)))
        .withColumn("folder", F.regexp_extract(key, rf"\A{MODELS_PREFIX}([^/]+)/", 1))
        .filter(F.col("folder") != "")
        .groupBy("bucket_name", "folder")
        .agg(
            F.count_if(is_file).alias("n_files"),
            F.sum(F.when(is_file, F.col("size_bytes")).otherwise(0)).alias(
                "total_bytes"
            ),
        )
        .withColumn(
            "archive_key",
            F.concat(F.lit(BASE_MODELS_PREFIX), "folder", F.lit(ARCHIVE_SUFFIX)),
        )
    )
    published = (
        objects.filter(key.startswith(BASE_MODELS_PREFIX))
        .select("bucket_name", key.alias("archive_key"), F.lit(True).alias("published"))
        .distinct()
    )
    planned = folders.join(published, ["bucket_name", "archive_key"], "left")
    return planned.select(
        *folders.columns, F.col("published").isNotNull().alias("replaces")
    )


def find_model_folders(members: DataFrame) -> DataFrame:
    """Find archive folders that directly contain a model config file, a weights file or both (``complete``)."""
    path = F.regexp_replace("member_path", r"\A\./", "")
    name = file_name(F.col("member_path"))
    return (
        members.filter(name.isin(CONFIG_FILE, WEIGHTS_FILE))
        .groupBy("object_id", parent_folder(path).alias("folder"))
        .agg(
            F.bool_or(name == CONFIG_FILE).alias("has_config"),
            F.bool_or(name == WEIGHTS_FILE).alias("has_weights"),
        )
        .withColumn("complete", F.col("has_config") & F.col("has_weights"))
    )


def parse_paths(runs: DataFrame) -> DataFrame:
    """Return one row per run and path setting with its ``kind`` and, where applicable, bucket, key and file name."""
    path, kind = F.col("path"), F.col("kind")
    return (
        runs.unpivot("run_id", list(PATH_SETTINGS), "setting", "path")
        .withColumn("kind", classify_path(path))
        .select(
            "run_id",
            "setting",
            "kind",
            uri_bucket(path).alias("bucket_name"),
            uri_key(path).alias("object_key"),
            F.when(kind.isin("local", "remote"), file_name(path)).alias("file_name"),
        )
    )


def check_settings(runs: DataFrame) -> DataFrame:
    """Validate each run and return its missing path settings, time limit and ``status`` (first error or ``ok``)."""
    base_kind, data_kind, output_kind = (
        classify_path(F.col(name)) for name in PATH_SETTINGS
    )
    limit_text = F.col("time_limit_text")
    missing_settings = F.concat_ws(
        ",", *[F.when(is_null_or_empty(F.col(name)), name) for name in PATH_SETTINGS]
    )
    limit = F.when(limit_text.isNull(), TIME_LIMIT_S).otherwise(
        parse_integer(limit_text, signed=True)
    )
    status = (
        F.when(limit.isNull(), "bad_time_limit")
        .when(missing_settings != "", "missing_setting")
        .when((base_kind == "bad_uri") | (data_kind == "bad_uri"), "bad_input_uri")
        .when(output_kind != "remote", "bad_output_uri")
        .otherwise("ok")
    )
    return runs.select(
        "run_id",
        missing_settings.alias("missing_settings"),
        limit.alias("time_limit_s"),
        status.alias("status"),
    )


def find_base_models(
    runs: DataFrame, objects: DataFrame, members: DataFrame
) -> DataFrame:
    """Resolve each run's base model path to a complete model folder, or report in ``status`` why it was not resolved.

    If an archive has several complete folders, the first in byte order is used, so the root takes precedence.
    """
    complete_folders = (
        find_model_folders(members)
        .filter("complete")
        .groupBy("object_id")
        .agg(F.count("*").alias("n_complete"), F.min("folder").alias("folder"))
    )
    latest_objects = get_latest_objects(objects.select(*_OBJECT_KEY, "object_id"))
    archives = latest_objects.join(complete_folders, "object_id", "left").fillna(
        {"n_complete": 0}
    )

    path = F.col("base_model_path")
    kind = classify_path(path)
    status = (
        F.when(kind != "remote", kind)
        .when(F.col("object_id").isNull(), "not_found")
        .when(F.col("n_complete") == 0, "no_model")
        .otherwise("ok")
    )
    model_dir = F.when(kind == "local", path).otherwise(F.col("folder"))
    runs_with_keys = runs.withColumns(
        {"bucket_name": uri_bucket(path), "object_key": uri_key(path)}
    )
    joined = salted_left_join(runs_with_keys, archives, _OBJECT_KEY, "run_id")
    return joined.select(
        "run_id",
        status.alias("status"),
        "object_id",
        "n_complete",
        model_dir.alias("model_dir"),
    )
