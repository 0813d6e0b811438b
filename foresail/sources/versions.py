"""Versioned outputs that each run fully replaces without deleting any data.

Each run writes a new numbered folder under the output path and then marks it as published. The highest published
version is the current output. A failed run therefore leaves the previous version current, and a mistyped path
cannot destroy data. Superseded versions are retained until the store's lifecycle rules expire them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from foresail.sources import files

_PUBLISHED = "_PUBLISHED"
_VERSION = re.compile(r"v\d{9}")


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the path of the next output version, and publish it if the block exits without an error."""
    latest_version = max(_version_names(spark, path), default="v0")
    version_path = files.spark_path(path, f"v{int(latest_version[1:]) + 1:09}")
    yield version_path
    files.write_bytes(spark, files.spark_path(version_path, _PUBLISHED), b"")


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest published version under ``path``, or None if there is none."""
    newest_first = (
        files.spark_path(path, name)
        for name in sorted(_version_names(spark, path), reverse=True)
    )
    return next(
        (
            folder
            for folder in newest_first
            if files.exists(spark, files.spark_path(folder, _PUBLISHED))
        ),
        None,
    )


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path if ``path`` is a versioned output, otherwise ``path`` itself."""
    return current_version(spark, path) or files.spark_path(path)


def _version_names(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in files.list_child_names(spark, path, "v*")
        if _VERSION.fullmatch(name)
    ]
