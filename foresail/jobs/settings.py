"""Settings validation that a job runs before reading any data."""

from __future__ import annotations

import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from foresail.defaults import STORE_SCHEME
from foresail.sources import files

_OBJECT_URI = re.compile(f"{STORE_SCHEME}[^/]+/.+", re.DOTALL)


class SettingsError(ValueError):
    """A job was started with invalid settings."""


class MissingSettingsError(SettingsError):
    """A job was started without one or more required paths."""


def require_settings(**settings: str | Sequence[str] | None) -> None:
    """Raise a single error listing all settings that are unset or empty."""
    missing = [name for name, value in settings.items() if not value]
    if missing:
        raise MissingSettingsError(
            f"These settings are needed but not set: {', '.join(missing)}"
        )


def validate_paths(spark: SparkSession, **paths: str | None) -> None:
    """Reject missing paths, object URIs without a bucket or key, and paths on a file system Spark cannot open."""
    require_settings(**paths)
    for name, path in paths.items():
        if path.startswith(STORE_SCHEME) and not _OBJECT_URI.fullmatch(path):
            raise SettingsError(
                f"The setting {name} must have the form {STORE_SCHEME}bucket/key, but is {path!r}"
            )
        try:
            files.full_uri(spark, path)
        except (Py4JJavaError, IllegalArgumentException) as error:
            raise SettingsError(
                f"The setting {name} names no file system that Spark can open: {path!r}"
            ) from error
