"""Test that an ONNX model can be imported, scored and served like any other forecaster."""

import json

import numpy as np
import pytest

from foresail.cli import main
from foresail.jobs import serving
from foresail.models.exported import ExportedForecaster

pytest.importorskip("onnxruntime")

_FLOAT, _INT64 = 1, 7


def _encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + _encode_varint(number // 128)
    )


def _encode_message(*fields):
    """Encode ``(field number, value)`` pairs as a protobuf message, avoiding a test dependency on ``onnx``."""
    return b"".join(
        (
            _encode_varint(8 * field_number) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(8 * field_number + 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def build_last_value_graph(n_levels=9):
    """Build an ONNX graph that forecasts 2 steps from 5 values, with deciles at the last value plus -4, -3, ..., 4."""

    def encode_value_info(name, *dims):
        shape = _encode_message(
            (1, _encode_message((2, b"batch"))),
            *[(1, _encode_message((1, dim))) for dim in dims]
        )
        return _encode_message(
            (1, name),
            (2, _encode_message((1, _encode_message((1, _FLOAT), (2, shape))))),
        )

    def encode_tensor(name, data_type, values):
        return _encode_message(
            *[(1, dim) for dim in values.shape],
            (2, data_type),
            (8, name),
            (9, values.tobytes())
        )

    time_axis_attr = _encode_message((1, b"axis"), (3, 1), (20, 2))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, b"contexts"),
                (1, b"places"),
                (2, b"last"),
                (4, b"Gather"),
                (5, time_axis_attr),
            ),
        ),
        (
            1,
            _encode_message(
                (1, b"last"), (1, b"offsets"), (2, b"deciles"), (4, b"Add")
            ),
        ),
        (2, b"last_value"),
        (5, encode_tensor(b"places", _INT64, np.full((2, n_levels), 4, np.int64))),
        (
            5,
            encode_tensor(
                b"offsets", _FLOAT, np.arange(n_levels, dtype=np.float32) - 4
            ),
        ),
        (11, encode_value_info(b"contexts", 5)),
        (12, encode_value_info(b"deciles", 2, n_levels)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


@pytest.fixture
def model_path(spark, tmp_path):
    (tmp_path / "network.onnx").write_bytes(build_last_value_graph())
    main(
        [
            "import-model",
            "--data",
            str(tmp_path / "network.onnx"),
            "--output",
            str(tmp_path / "model"),
        ]
    )
    return str(tmp_path / "model")


def test_serves_forecasts_beyond_model_horizon(spark, model_path, tmp_path):
    requests = spark.sql(
        """SELECT 1 AS request_id, '{"series": [[1, 7], [3, 2]]}' AS body"""
    )
    quantiles, mean = json.loads(
        serving.serve(requests, model_path, str(tmp_path)).first().response
    )["forecast"]
    assert mean == [[7, 7, 7], [2, 2, 2]] and quantiles[0][0] == list(range(3, 12))


def test_rejects_graph_with_invalid_output_shape():
    with pytest.raises(ValueError, match="must map"):
        ExportedForecaster.from_graph(build_last_value_graph(n_levels=3))
