"""Path and small control file utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from foresail.defaults import STORE_SCHEME

_HADOOP_STORE_SCHEME = "s3a://"
_GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")


class FileEntry(NamedTuple):
    """File metadata. ``key`` is the path relative to the listed folder."""

    key: str
    uri: str
    modified_ms: int
    size_bytes: int


def spark_path(path: str, *names: str) -> str:
    """Join ``names`` onto ``path``, converting ``s3://`` to the ``s3a://`` scheme that Spark's connectors expect."""
    if path.startswith(STORE_SCHEME):
        path = _HADOOP_STORE_SCHEME + path.removeprefix(STORE_SCHEME)
    return "/".join([path.rstrip("/"), *names])


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return _GLOB_METACHARACTERS.sub(r"\\\g<0>", name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(spark_path(path))
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def full_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark would and return an absolute, percent-encoded URI for non-Hadoop clients."""
    file_system, location = _get_filesystem_and_path(spark, path)
    return _uri(file_system.makeQualified(location))


def _uri(location) -> str:
    return (
        location.toUri().toASCIIString().replace(_HADOOP_STORE_SCHEME, STORE_SCHEME, 1)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, location = _get_filesystem_and_path(spark, path)
    return file_system.exists(location)


def list_child_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names directly under ``folder`` that match a glob pattern. A missing folder gives an empty list."""
    file_system, location = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(location):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return [
        status.getPath().getName()
        for status in file_system.listStatus(location, glob_filter)
    ]


def list_files(
    spark: SparkSession, root: str, pattern: str, skip: Callable[[str], object]
) -> list[FileEntry]:
    """List files under ``root`` with a path component matching a glob pattern, or ``root`` itself if it is a file.

    Files and folders whose name satisfies ``skip`` are excluded. Matching is delegated to Hadoop, one directory level
    at a time, because checking every file from Python would be slow.
    """
    file_system, level_glob = _get_filesystem_and_path(spark, root)
    matches = [
        (status, 1)
        for status in file_system.globStatus(level_glob) or ()
        if status.isFile()
    ]
    depth, entries = 1, set()
    while file_system.globStatus(level_glob.suffix("/*")):
        matches += [
            (status, depth)
            for status in file_system.globStatus(level_glob.suffix(f"/{pattern}"))
        ]
        level_glob, depth = level_glob.suffix("/*"), depth + 1
    while matches:
        status, depth = matches.pop()
        names = status.getPath().toString().split("/")[-depth:]
        if any(map(skip, names)):
            continue
        if status.isDirectory():
            matches += [
                (child, depth + 1) for child in file_system.listStatus(status.getPath())
            ]
        else:
            entries.add(
                FileEntry(
                    "/".join(names),
                    _uri(status.getPath()),
                    status.getModificationTime(),
                    status.getLen(),
                )
            )
    return sorted(entries)


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, location = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(location).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, location = _get_filesystem_and_path(spark, path)
    if not file_system.exists(location):
        raise FileNotFoundError(f"No such file: {path}")
    stream = file_system.open(location)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    _write(*_get_filesystem_and_path(spark, path), content)


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a temporary file and rename it, so readers see the complete old or new file, even after a crash."""
    file_system, location = _get_filesystem_and_path(spark, path)
    if file_system.isDirectory(location):
        raise IsADirectoryError(f"{path} is a folder")
    temp_path = location.suffix(f".{uuid4().hex}.draft")
    # On local disk, Hadoop stores the checksum in a sidecar file, which cannot be renamed atomically with the data.
    if file_system.getScheme() == "file" and not file_system.exists(
        file_system.getChecksumFile(location)
    ):
        file_system = file_system.getRawFileSystem()
    _write(file_system, temp_path, content)
    if file_system.getUri().getScheme() != "file" or not file_system.rename(
        temp_path, location
    ):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileUtil.rename(file_system, temp_path, location, options)


def _write(file_system, location, content: bytes) -> None:
    stream = file_system.create(location, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created in this run."""
    file_system, location = _get_filesystem_and_path(spark, folder)
    file_system.delete(location, True)
