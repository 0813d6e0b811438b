"""Saved forecasters: a folder, or a ``.tar.gz`` archive, with ``config.json`` and ``model.safetensors``.

Training and serving use this one format. A folder is published as a version, like every output, so serving never
meets a half-saved model. The configuration holds the checksum of the weights, which exposes a damaged copy.
"""

from __future__ import annotations

import hashlib
import io
import json
import posixpath
import tarfile
from collections.abc import Collection, Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from foresail.defaults import ARCHIVE_SUFFIX, CONFIG_FILE, WEIGHTS_FILE
from foresail.models.boosted import BoostedForecaster
from foresail.models.exported import ExportedForecaster
from foresail.models.forecaster import Forecaster, IncompleteModelError
from foresail.models.joint import JointForecaster
from foresail.models.linear import LinearForecaster
from foresail.models.transformer import TransformerForecaster
from foresail.sources import files
from foresail.sources.versions import new_version, resolve_data_path

# Forecasters that can be trained from scratch, keyed by kind.
FORECASTERS = {model.kind: model for model in (LinearForecaster, BoostedForecaster)}

_FORECASTERS_BY_KIND = FORECASTERS | {
    model.kind: model for model in (TransformerForecaster, ExportedForecaster)
}
_MODEL_FILES = (WEIGHTS_FILE, CONFIG_FILE)
# The safetensors layout is a header length prefix of this many bytes, the JSON header, then the raw tensor data.
_HEADER_LENGTH_BYTES = 8
_DTYPES = {"F32": "<f4", "F64": "<f8", "I64": "<i8", "U8": "u1"}


def save_forecaster(
    spark: SparkSession, model: Forecaster | JointForecaster, path: str, **metadata: Any
) -> None:
    """Save the model, replacing any existing one. ``metadata``, such as its score, is added to the config.

    The previous model stays active until the new one is fully written. The config also records how many bands
    training left unchanged because there were no residuals to calibrate them on.
    """
    weights = _encode_tensors(model.tensors)
    config = {
        "kind": model.kind,
        "horizon": model.horizon,
        "context_length": model.context_length,
        **_count_bands(model.tensors.get("measured")),
        **metadata,
        "weights_sha256": hashlib.sha256(weights).hexdigest(),
    }
    contents = {
        WEIGHTS_FILE: weights,
        CONFIG_FILE: json.dumps(config, indent=2).encode(),
    }
    if path.endswith(ARCHIVE_SUFFIX):
        files.write_file_atomically(spark, path, _pack_archive(contents))
    else:
        with new_version(spark, path) as folder:
            for name, content in contents.items():
                files.write_bytes(spark, files.spark_path(folder, name), content)


def load_forecaster(spark: SparkSession, path: str) -> Forecaster:
    """Load a saved model. Raises ``FileNotFoundError`` if missing, or ``IncompleteModelError`` if partial or invalid."""
    config, weights = _read_model(spark, path, _FORECASTERS_BY_KIND)
    return _FORECASTERS_BY_KIND[config["kind"]](_decode_tensors(weights))


def load_joint_forecaster(spark: SparkSession, path: str) -> JointForecaster:
    """Like ``load_forecaster``, but for a multivariate model, which cannot serve single-series requests."""
    return JointForecaster(
        _decode_tensors(_read_model(spark, path, [JointForecaster.kind])[1])
    )


def load_config(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the config of a saved model."""
    return _read_model(spark, path, [*_FORECASTERS_BY_KIND, JointForecaster.kind])[0]


def _count_bands(measured: np.ndarray | None) -> dict[str, int]:
    if measured is None:
        return {}
    return {
        "bands_measured": int(measured.sum()),
        "bands_not_measured": int((measured == 0).sum()),
    }


def _read_model(
    spark: SparkSession, path: str, allowed_kinds: Collection[str]
) -> tuple[dict[str, Any], bytes]:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No model at {path}")
    try:
        if path.endswith(ARCHIVE_SUFFIX):
            weights, config_text = _unpack_archive(files.read_bytes(spark, path))
        else:
            folder = resolve_data_path(spark, path)
            weights, config_text = (
                files.read_bytes(spark, files.spark_path(folder, name))
                for name in _MODEL_FILES
            )
        config = json.loads(config_text)
    except (OSError, EOFError, ValueError, tarfile.TarError) as error:
        raise IncompleteModelError(
            f"The model at {path} is incomplete: {error}"
        ) from error
    if config.get("kind") not in allowed_kinds:
        raise IncompleteModelError(
            f"The model at {path} is none of the kinds {', '.join(allowed_kinds)}"
        )
    if config.get("weights_sha256") != hashlib.sha256(weights).hexdigest():
        raise IncompleteModelError(
            f"The weights at {path} do not belong to its configuration"
        )
    return config, weights


def _pack_archive(contents: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, content in contents.items():
            member = tarfile.TarInfo(name)
            member.size = len(content)
            archive.addfile(member, io.BytesIO(content))
    return buffer.getvalue()


def _unpack_archive(archive_bytes: bytes) -> list[bytes]:
    """Extract the model files in memory from the first directory, in sorted order (root first), that contains both."""
    with tarfile.open(fileobj=io.BytesIO(archive_bytes)) as archive:
        members = {
            posixpath.split(member.name.removeprefix("./")): member
            for member in archive
            if member.isfile()
        }
        model_folders = [
            folder
            for folder, _ in members
            if all((folder, name) in members for name in _MODEL_FILES)
        ]
        if not model_folders:
            raise FileNotFoundError(
                f"no folder holds both {CONFIG_FILE} and {WEIGHTS_FILE}"
            )
        return [
            archive.extractfile(members[min(model_folders), name]).read()
            for name in _MODEL_FILES
        ]


def _encode_tensors(tensors: Mapping[str, np.ndarray]) -> bytes:
    dtype_codes = {np.dtype(dtype): code for code, dtype in _DTYPES.items()}
    entries, data = {}, b""
    for name, tensor in tensors.items():
        offsets = [len(data), len(data) + tensor.nbytes]
        entries[name] = {
            "dtype": dtype_codes[tensor.dtype],
            "shape": tensor.shape,
            "data_offsets": offsets,
        }
        data += tensor.tobytes()
    header = json.dumps(entries).encode()
    return len(header).to_bytes(_HEADER_LENGTH_BYTES, "little") + header + data


def _decode_tensors(encoded: bytes) -> dict[str, np.ndarray]:
    header_end = _HEADER_LENGTH_BYTES + int.from_bytes(
        encoded[:_HEADER_LENGTH_BYTES], "little"
    )
    data = encoded[header_end:]
    return {
        name: np.frombuffer(
            data[slice(*entry["data_offsets"])], _DTYPES[entry["dtype"]]
        ).reshape(entry["shape"])
        for name, entry in json.loads(encoded[_HEADER_LENGTH_BYTES:header_end]).items()
    }
