"""Request scoring and response serialization within a task, a bounded number of forecast steps at a time.

A small request may ask for millions of steps, so memory is bounded by step count rather than row count. Regular requests
are scored together in batches. A request above ``MAX_CHUNK_STEPS`` is scored in chunks, so only its output buffer grows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foresail.operators.arrow import group_into_lists, list_lengths, to_arrays
from foresail.operators.scoring import Scorer, score_all

MAX_CHUNK_STEPS = 1 << 16
OPENING, CLOSING = '{"forecast":', "}"

# Serialization makes several copies of each step's JSON, so regular requests are batched only up to this many steps.
_MAX_BATCHED_STEPS = 1 << 12
_FLOAT32_MAX = np.finfo(np.float32).max


def iter_response_chunks(
    requests: pa.RecordBatch, scorer: Scorer, levels: Sequence[float], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.Array, pa.Array]]:
    """Yield batches of consecutive requests with their full and mean-only JSON responses.

    A response is null if the request has no series or the response would exceed the per-row ``max_bytes`` limit.
    """
    n_steps = list_lengths(requests["series"]) * requests["horizon"].fill_null(
        0
    ).to_numpy().astype(np.int64)
    large_indices = np.flatnonzero(n_steps > MAX_CHUNK_STEPS)
    boundaries = np.flatnonzero(
        np.diff(
            np.cumsum(np.minimum(n_steps, MAX_CHUNK_STEPS)) // _MAX_BATCHED_STEPS,
            prepend=-1,
            append=-1,
        )
    )
    for start, end in pairwise(np.union1d(boundaries, large_indices + 1)):
        batch = requests[start:end]
        if n_steps[start] > MAX_CHUNK_STEPS:
            yield batch, *_build_large_responses(batch, scorer, levels, max_bytes)
        else:
            yield batch, *_build_responses(batch, scorer, levels)


def _build_responses(
    batch: pa.RecordBatch, scorer: Scorer, levels: Sequence[float]
) -> tuple[pa.Array, pa.Array]:
    n_series = list_lengths(batch["series"])
    n_steps = np.repeat(batch["horizon"].fill_null(0).to_numpy(), n_series)
    forecasts = score_all(scorer, to_arrays(batch["series"].flatten()), n_steps, levels)
    quantiles_json, mean_json = (
        _to_json_arrays(_to_json_arrays(_serialize_steps(values), n_steps), n_series)
        for values in forecasts
    )
    mean_json = pc.if_else(n_series > 0, mean_json, None)
    return _concat_strings(
        OPENING, "[", quantiles_json, ",", mean_json, "]", CLOSING
    ), _concat_strings(OPENING, mean_json, CLOSING)


def _build_large_responses(
    request: pa.RecordBatch, scorer: Scorer, levels: Sequence[float], max_bytes: int
) -> tuple[pa.Array, pa.Array]:
    contexts = to_arrays(request["series"].flatten())
    horizon = request["horizon"][0].as_py()

    def iter_forecast_chunks(
        context: np.ndarray, levels: Sequence[float]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if hasattr(scorer, "stretches"):
            return scorer.stretches([context], horizon, levels, MAX_CHUNK_STEPS)
        return iter([scorer([context], horizon, levels)])

    def serialize_response(
        prefix: str, levels: Sequence[float], suffix: bytes, byte_limit: int
    ) -> bytearray | None:
        # Each number needs at least two bytes: a digit and a comma.
        if 2 * (len(levels) + 1) * len(contexts) * horizon > byte_limit:
            return None
        buffer = bytearray(f"{prefix}[".encode())
        for context in contexts:
            buffer += b"["
            for quantiles, mean in iter_forecast_chunks(context, levels):
                json_steps = _serialize_steps(quantiles[0] if levels else mean[0])
                buffer += (
                    _to_json_arrays(json_steps, [len(json_steps)])[0]
                    .as_buffer()
                    .to_pybytes()[1:-1]
                    + b","
                )
                if len(buffer) + len(suffix) >= byte_limit:
                    return None
            buffer[-1:] = b"],"
        buffer[-1:] = b"]" + suffix
        return buffer

    mean_json = serialize_response(OPENING, (), CLOSING.encode(), max_bytes)
    if mean_json is None:
        return _to_singleton_array(None), _to_singleton_array(None)
    suffix = b"," + mean_json[len(OPENING) : -len(CLOSING)] + f"]{CLOSING}".encode()
    return _to_singleton_array(
        serialize_response(
            f"{OPENING}[", tuple(levels), suffix, max_bytes - len(mean_json)
        )
    ), _to_singleton_array(mean_json)


def _serialize_steps(values: np.ndarray) -> pa.Array:
    """Serialize each step's float32 value or list to JSON. NaN is written as a string because JSON does not support it."""
    float32_values = (
        np.clip(values, -_FLOAT32_MAX, _FLOAT32_MAX).astype(np.float32).ravel()
    )
    json_values = pc.if_else(
        np.isnan(float32_values), '"NaN"', pa.array(float32_values).cast(pa.string())
    )
    return (
        json_values
        if np.ndim(values) == 1
        else _to_json_arrays(json_values, np.full(len(values), np.shape(values)[1]))
    )


def _to_json_arrays(
    json_values: pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.Array:
    return _concat_strings(
        "[", pc.binary_join(group_into_lists(json_values, lengths), ","), "]"
    )


def _concat_strings(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _to_singleton_array(buffer: bytearray | None) -> pa.Array:
    """Wrap the buffer in a single-element Arrow string array without copying it."""
    if buffer is None:
        return pa.nulls(1, pa.string())
    return pa.StringArray.from_buffers(
        1, pa.py_buffer(np.array([0, len(buffer)], np.int32)), pa.py_buffer(buffer)
    )
