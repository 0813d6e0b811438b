"""List whole files in an object store or shared folder, and upload them from the executors."""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.sources.files import full_uri
from foresail.sources.hidden_files import read_hidden_files, visible_paths

_SCHEME_AND_HOST = r"\A[^:/]+:(//[^/]*)?/"
_UPLOAD_RESULT_TYPE = pa.struct(
    [("size_bytes", pa.int64()), ("sha256", pa.string()), ("error", pa.string())]
)


def read_objects(
    spark: SparkSession, root: str, keys: Sequence[str] | None = None
) -> DataFrame:
    """Read the files under ``root``, optionally restricted to ``keys``, using the object store inventory schema.

    ``root`` is the ``bucket_name``, keys are relative to it, and the modification time is the ``object_id``.
    A file is opened only if its ``content`` is used.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(visible_paths(root, keys))
    )
    depth = urlsplit(full_uri(spark, root)).path.rstrip("/").count("/")
    key = F.element_at(
        F.split(F.regexp_replace("path", _SCHEME_AND_HOST, ""), "/", depth + 1), -1
    ).alias("key")
    objects_df = files_df.select(
        key, F.unix_millis("modificationTime").alias("modified_ms"), "length", "content"
    )
    if (hidden_df := read_hidden_files(spark, root, keys)) is not None:
        objects_df = objects_df.union(hidden_df.drop("uri"))
    return objects_df.select(
        F.col("modified_ms").alias("object_id"),
        F.lit(root).alias("bucket_name"),
        F.col("key").alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.convert_timezone(None, F.lit("UTC"), F.timestamp_millis("modified_ms")).alias(
            "modified_at"
        ),
        "content",
    )


def store_objects(objects_df: DataFrame, destination: str) -> DataFrame:
    """Upload each row's binary ``content`` to its ``object_key`` when the returned DataFrame is evaluated.

    Each result row has the uploaded object's ``size_bytes`` and ``sha256``, or an ``error``. Files are written to a
    temporary path and renamed once complete, so a failed or re-executed task never leaves a partial object.
    """
    uri = full_uri(objects_df.sparkSession, destination)

    @F.arrow_udf("size_bytes bigint, sha256 string, error string")
    def upload(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        file_system, root = FileSystem.from_uri(uri)
        for keys, contents in batches:
            pairs = zip(keys.to_pylist(), contents)
            yield pa.array(
                [
                    _write_object(file_system, root, key, content.as_buffer())
                    for key, content in pairs
                ],
                _UPLOAD_RESULT_TYPE,
            )

    results_df = objects_df.withColumn(
        "outcome", upload.asNondeterministic()("object_key", "content")
    )
    return results_df.select("*", "outcome.*").drop("content", "outcome")


def _write_object(
    file_system: FileSystem, root: str, key: str, content: pa.Buffer
) -> dict:
    if any(component in ("", ".", "..") for component in key.split("/")):
        return {"error": "The key does not name a file inside the destination"}
    path = f"{root}/{key}"
    temp_path = f"{root}/_uploads/{uuid4().hex}"
    try:
        for file_path in (temp_path, path):
            file_system.create_dir(posixpath.dirname(file_path))
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.move(temp_path, path)
    except (OSError, pa.ArrowInvalid) as error:
        return {"error": str(error)}
    return {"size_bytes": content.size, "sha256": hashlib.sha256(content).hexdigest()}
