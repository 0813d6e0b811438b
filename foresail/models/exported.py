"""Externally trained networks exported to ONNX. Requires ``onnxruntime`` on every node."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from foresail.defaults import DECILES
from foresail.models.forecaster import Forecaster


class ExportedForecaster(Forecaster):
    """A frozen ONNX graph mapping contexts ``[batch][length]`` to deciles ``[batch][horizon][9]``, both float32.

    Length and horizon must be static dimensions in the graph. Shorter contexts are left-padded with NaN.
    """

    kind = "onnx"

    @classmethod
    def from_graph(cls, graph: bytes) -> ExportedForecaster:
        """Create a forecaster from the contents of an ``.onnx`` file, validating its input and output shapes."""
        tensors = {"graph": np.frombuffer(graph, np.uint8)}
        session = cls(tensors)._session
        match [node.shape for node in (*session.get_inputs(), *session.get_outputs())]:
            case [[_, int(length)], [_, int(horizon), n_levels]] if n_levels == len(
                DECILES
            ):
                return cls(tensors | {"sizes": np.array([length, horizon], np.int64)})
            case shapes:
                raise ValueError(
                    f"The graph must map [batch][length] to [batch][horizon][9], but has {shapes}"
                )

    @property
    def horizon(self) -> int:
        return int(self.tensors["sizes"][1])

    @property
    def context_length(self) -> int:
        return int(self.tensors["sizes"][0])

    def __getstate__(self) -> dict:
        """Pickle only the tensors; each task creates and caches its own inference session."""
        return {"tensors": self.tensors}

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.tensors["graph"].tobytes(), options, ["CPUExecutionProvider"]
        )

    def _next_steps(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        (outputs,) = self._session.run(
            None, {self._session.get_inputs()[0].name: contexts.astype(np.float32)}
        )
        deciles = np.sort(outputs.astype(np.float64))
        mean = deciles.mean(axis=2)
        return mean, deciles - mean[..., None]
