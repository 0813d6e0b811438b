"""Forecast requests: ``{"series": [...], "prediction_length": 3}``.

``series`` is a list of numbers, or a list of equally long lists of numbers, and the horizon is optional.

Bodies are decoded by Python's JSON parser, one Arrow batch at a time. Spark's own JSON functions are made for
lenient reading: they ignore text after the value, fail on repeated keys, and take ``"2"`` for a number, so
they cannot tell a client reliably what is wrong with a request.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.defaults import REQUEST_HORIZON
from foresail.functions.arrays import evaluate_once, collect_ordered_list
from foresail.functions.clock import HOUR_S, floor_time
from foresail.operators.arrow import group_into_lists, iter_row_slices
from foresail.operators.chunks import CHUNK_SIZE, pack_chunks

# JSON keys in the request body.
_SERIES_KEY = "series"
_HORIZON_KEY = "prediction_length"

_MAX_HORIZON = 2**31 - 1
_NUMBER_TYPES = {int, float, bool}
_NULL_TYPE = type(None)
_FLOAT32_OVERFLOW_VALUE = 1e39
# Decoded Python objects use many times the memory of the raw JSON, so limit how many bytes are decoded at once.
_MAX_SLICE_BYTES = 1 << 18


class _Request(NamedTuple):
    reason: str | None
    input_rank: int | None = None
    n_series: int | None = None
    series_length: int | None = None
    horizon: int | None = None
    default_horizon: bool | None = None
    series: Sequence[list] = ()


_METADATA_TYPES = (
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.int32(),
    pa.int32(),
    pa.bool_(),
)
_PARSED_SCHEMA = (
    "reason string, input_rank int, n_series int, series_length int, horizon int, default_horizon boolean, "
    "series array<array<float>>"
)


def parse_requests(requests: DataFrame, with_values: bool = True) -> DataFrame:
    """Parse and validate each ``body``, adding ``ok`` and a failure ``reason``. Supports batch and streaming input.

    Valid requests get ``input_rank``, ``n_series``, ``series_length``, ``horizon`` and ``default_horizon``.
    If ``with_values`` is set, ``series`` holds the values as a nested float32 array, even for flat input.
    """

    @F.arrow_udf(_PARSED_SCHEMA)
    def parse(bodies: pa.Array) -> pa.Array:
        return _parse_bodies(bodies, with_values)

    return _flatten_parsed(requests.select("*", evaluate_once(parsed=parse("body"))))


def deduplicate_and_parse_requests(
    requests: DataFrame, with_values: bool = True
) -> DataFrame:
    """Parse like ``parse_requests``, keeping only the first row per ``request_id`` in each Arrow batch.

    Rows sharing a ``request_id`` must be duplicates. Unlike batch ``distinct``, streaming ``dropDuplicates`` has no
    map-side aggregation, so all deliveries of a request would be shuffled to one task. Deduplicating during
    parsing reduces that skew without an extra pass.
    """

    @F.arrow_udf(_PARSED_SCHEMA)
    def parse(bodies: pa.Array, ids: pa.Array) -> pa.Array:
        first_indices = pc.index_in(ids.unique(), ids)
        result_indices = pc.index_in(
            pa.array(range(len(ids)), first_indices.type), first_indices
        )
        return _parse_bodies(bodies.take(first_indices), with_values).take(
            result_indices
        )

    parsed = requests.select("*", evaluate_once(parsed=parse("body", "request_id")))
    return _flatten_parsed(parsed.filter(F.isnotnull("parsed")))


def aggregate_hourly_metrics(parsed: DataFrame) -> DataFrame:
    """Count requests, failures, body bytes and valid requests' series, values and steps per endpoint and hour."""
    n_series = F.col("n_series").cast("long")
    return parsed.groupBy(
        "endpoint", floor_time(F.col("received_at"), HOUR_S).alias("hour_ts")
    ).agg(
        F.count("*").alias("n_requests"),
        F.count_if(~F.col("ok")).alias("n_invalid"),
        F.sum("body_bytes").alias("body_bytes"),
        F.zeroifnull(F.sum(n_series)).alias("n_series"),
        F.zeroifnull(F.sum(n_series * F.col("series_length"))).alias("n_values"),
        F.zeroifnull(F.sum(n_series * F.col("horizon"))).alias("n_steps"),
    )


def build_request_bodies(
    history: DataFrame, horizon: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Build a forecast request ``body`` from each item's full history and return it with the ``series_length``.

    Values are serialized per chunk, so only the serialized fragments of a body are collected in a single task.
    """
    chunk_text = F.concat_ws(",", F.col("values").cast("array<string>"))
    series_text = F.concat_ws(",", collect_ordered_list(chunk_text, -F.col("chunk")))
    body = F.concat(
        F.lit(f'{{"{_SERIES_KEY}":['),
        series_text,
        F.lit(f'],"{_HORIZON_KEY}":{horizon}}}'),
    )
    length = F.sum(F.size("values")).cast("int")
    return (
        pack_chunks(history, size=chunk_size)
        .groupBy("item_id")
        .agg(length.alias("series_length"), body.alias("body"))
    )


def _parse_bodies(bodies: pa.Array, with_values: bool) -> pa.Array:
    sizes = pc.binary_length(bodies).fill_null(0).to_numpy()
    return pa.concat_arrays(
        [
            _parse_slice(bodies[rows], with_values)
            for rows in iter_row_slices(sizes, _MAX_SLICE_BYTES)
        ]
    )


def _parse_slice(bodies: pa.Array, with_values: bool) -> pa.Array:
    *metadata, batches = zip(*map(_read_request, bodies.to_pylist()))
    columns = [
        pa.array(values, dtype) for values, dtype in zip(metadata, _METADATA_TYPES)
    ]
    series = _to_float32(batches if with_values else [()] * len(batches))
    return pa.StructArray.from_arrays([*columns, series], _Request._fields)


def _flatten_parsed(df: DataFrame) -> DataFrame:
    is_valid = F.col("parsed.reason").isNull()
    body_bytes = F.zeroifnull(F.octet_length("body")).cast("long")
    return df.select(
        "*", "parsed.*", is_valid.alias("ok"), body_bytes.alias("body_bytes")
    ).drop("parsed")


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_int_or_inf(digits: str) -> int | float:
    return number if math.isinf(number := float(digits)) else int(digits)


def _decode(body: str) -> object:
    """Decode JSON, retrying with a slower integer parser because Python rejects integers with thousands of digits."""
    try:
        return json.loads(body, parse_constant=_reject_json_constant)
    except ValueError:
        return json.loads(
            body, parse_constant=_reject_json_constant, parse_int=_parse_int_or_inf
        )


def _read_request(body: str | None) -> _Request:
    try:
        payload = _decode(body or "")
    except (ValueError, RecursionError):
        return _Request("bad_json")
    if type(payload) is not dict or _SERIES_KEY not in payload:
        return _Request("missing_series")
    series = payload[_SERIES_KEY]
    if type(series) is not list or not series:
        return _Request("empty_or_not_list")

    outer_types = set(map(type, series))
    is_nested = outer_types - {_NULL_TYPE} == {list}
    batch = series if is_nested else [series]
    value_types = (
        set(map(type, chain.from_iterable(filter(None, batch))))
        if is_nested
        else outer_types
    )
    if (
        value_types.isdisjoint(_NUMBER_TYPES)
        or not value_types - {_NULL_TYPE} <= _NUMBER_TYPES
    ):
        return _Request("not_numeric")
    if _NULL_TYPE in outer_types | value_types:
        return _Request("null_element")
    if len(set(map(len, batch))) > 1:
        return _Request("ragged")

    horizon = payload.get(_HORIZON_KEY, REQUEST_HORIZON)
    if type(horizon) is not int or not 1 <= horizon <= _MAX_HORIZON:
        return _Request("bad_horizon")
    return _Request(
        None,
        1 + is_nested,
        len(batch),
        len(batch[0]),
        horizon,
        _HORIZON_KEY not in payload,
        batch,
    )


def _to_float32(batches: Sequence[Sequence[list]]) -> pa.Array:
    """Convert batches of numeric lists to a nested float32 Arrow array. Out-of-range values overflow to infinity."""
    lists = list(chain.from_iterable(batches))
    try:
        values = np.fromiter(chain.from_iterable(lists), np.float64)
    except OverflowError:
        values = np.fromiter(chain.from_iterable(lists), object).clip(
            -_FLOAT32_OVERFLOW_VALUE, _FLOAT32_OVERFLOW_VALUE
        )
    with np.errstate(over="ignore"):
        series = group_into_lists(
            pa.array(values.astype(np.float32)), list(map(len, lists))
        )
    return group_into_lists(series, list(map(len, batches)))
