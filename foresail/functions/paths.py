"""Helpers for file paths and object store URIs. Inputs are not trimmed, decoded or case-normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foresail.defaults import STORE_SCHEME
from foresail.functions.text import is_null_or_empty

_OBJECT_URI_PATTERN = rf"(?s)\A{STORE_SCHEME}([^/]+)/(.+)\z"


def file_name(path: Column) -> Column:
    """Return the substring after the last slash, or the whole path if there is no slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the substring before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def classify_path(path: Column) -> Column:
    """Classify a path as ``unset``, ``local``, ``remote`` (a URI with a bucket and a key) or ``bad_uri``."""
    return (
        F.when(is_null_or_empty(path), "unset")
        .when(~path.startswith(STORE_SCHEME), "local")
        .when(path.rlike(_OBJECT_URI_PATTERN), "remote")
        .otherwise("bad_uri")
    )


def uri_bucket(path: Column) -> Column:
    """Return the bucket of a remote path, or null for any other path."""
    return F.nullif(F.regexp_extract(path, _OBJECT_URI_PATTERN, 1), F.lit(""))


def uri_key(path: Column) -> Column:
    """Return the object key of a remote path, or null for any other path."""
    return F.nullif(F.regexp_extract(path, _OBJECT_URI_PATTERN, 2), F.lit(""))
