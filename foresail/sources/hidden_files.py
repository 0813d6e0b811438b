"""Read user files that Spark's readers ignore because a path component starts with ``_`` or ``.``."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresail.sources import files

_HIDDEN_NAME = re.compile(r"\..*|_[^=]*", re.DOTALL)
# Markers, metadata and staging folders that Spark, Hadoop and this library write alongside data.
_MARKER_NAME = re.compile(
    r"_SUCCESS|_PUBLISHED|_contents\.json|_temporary|_spark_metadata|_uploads|\..*\.crc"
)
_LISTING_SCHEMA = "key string, uri string, modified_ms bigint, size_bytes bigint"


def visible_paths(root: str, keys: Sequence[str] | None) -> list[str]:
    """Return input paths for Spark's readers: ``root`` if ``keys`` is None, otherwise one per non-hidden key."""
    if keys is None:
        return [files.spark_path(root)]
    return [
        files.spark_path(root, files.escape_glob(key))
        for key in keys
        if not _is_hidden(key)
    ]


def read_hidden_files(
    spark: SparkSession, root: str, keys: Sequence[str] | None, decompress: bool = False
) -> DataFrame | None:
    """Read hidden files at or under ``root`` as ``key``, ``uri``, ``modified_ms``, ``size_bytes`` and ``content``.

    ``keys`` optionally restricts which files are read. Returns None if no files match. Each file is read in full by
    a single task, and only if its ``content`` is used.
    """
    entries = files.list_files(spark, root, "[_.]*", skip=_MARKER_NAME.fullmatch)
    hidden_keys = set(
        filter(_is_hidden, [entry.key for entry in entries] if keys is None else keys)
    )
    if not (listing := [entry for entry in entries if entry.key in hidden_keys]):
        return None

    @F.arrow_udf("binary")
    def read_content(uris: pa.Array) -> pa.Array:
        locations = map(FileSystem.from_uri, uris.to_pylist())
        streams = (
            fs.open_input_stream(path, "detect" if decompress else None)
            for fs, path in locations
        )
        return pa.array([stream.read() for stream in streams], pa.binary())

    return spark.createDataFrame(listing, _LISTING_SCHEMA).withColumn(
        "content", read_content("uri")
    )


def _is_hidden(key: str) -> bool:
    return any(map(_HIDDEN_NAME.fullmatch, key.split("/")))
