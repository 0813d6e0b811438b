"""Distributed passes over the training windows of all series. Global forecasters read training data only this way.

A *window* is a context and the values that follow it. Windows overlap almost entirely, so Spark stores and
shuffles each value once, in packed chunks, and tasks extract the windows on the fly. Each task reduces its
windows to a fixed-size array, and Spark sums these arrays.

Every window is used, with a weight inversely proportional to its age. A series' influence on a global model
therefore grows only logarithmically with its length, and one very long series cannot dominate the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresail.operators.arrow import list_lengths, iter_row_slices, to_arrays
from foresail.operators.chunks import pack_chunks
from foresail.session import checkpoint, default_setting, use_all_cores

# Contexts [B][context length] (left-padded with NaN at the start of a series), labels [B][horizon] and sample weights [B].
Batches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]

CHUNK_SIZE = 1 << 12
# Windows per batch, sized to fit in the CPU cache.
_BATCH_SIZE = 512
# A chunk is one row, so Spark's defaults allow millions of values per Arrow batch, all held in worker memory at once.
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BYTES = "1m"
# Building windows takes several times the memory of the values, and short chunks end up as mostly padding.
_VALUES_PER_BATCH = 1 << 16
# A window keeps its full weight up to an age of this many window lengths.
_FULL_WEIGHT_SPAN = 4
# Normalised values are quantised to multiples of 1 / _RESOLUTION and weights are powers of two, so sums of products
# are exact and order-independent until they grow very large.
_RESOLUTION = 1024


class TrainingSet:
    """The training windows of a history, checkpointed once for reuse across passes."""

    def __init__(
        self,
        history: DataFrame,
        context_length: int,
        horizon: int,
        chunk_size: int = CHUNK_SIZE,
    ):
        self.spark = history.sparkSession
        self._context_length = context_length
        self._horizon = horizon
        chunks = pack_chunks(
            history, overlap=context_length + horizon - 1, size=chunk_size
        ).filter(F.size("values") > horizon)
        end_age = (F.col("chunk") * chunk_size).alias("end_age")
        self._chunks = use_all_cores(
            checkpoint(chunks.select("values", "n_borrowed", end_age))
        )

    def add_up(
        self, reduce: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply ``reduce`` to each task's windows and sum the results into an array of the given shape."""
        context_length = self._context_length
        horizon = self._horizon

        def iter_batches(chunks: Iterator[pa.RecordBatch]) -> Batches:
            for chunk_batch in _few_at_a_time(chunks, context_length):
                windows, starts, ages = _lay_out(chunk_batch, context_length, horizon)
                weights = compute_recency_weights(ages, context_length + horizon)
                for offset in range(0, len(starts), _BATCH_SIZE):
                    rows = windows[starts[offset : offset + _BATCH_SIZE]]
                    yield rows[:, :context_length], rows[:, context_length:], weights[
                        offset : offset + _BATCH_SIZE
                    ]

        return sum_over_tasks(
            self._chunks, lambda chunks: reduce(iter_batches(chunks)), shape
        )


def sum_over_tasks(
    rows: DataFrame,
    reduce: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Reduce each partition to an array of the given shape and sum the arrays element-wise on the executors."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = reduce(batches).ravel()
        indices = np.flatnonzero(partial)
        yield pa.record_batch(
            {"cell": indices, "amount": partial[indices].astype(np.float64)}
        )

    partials = rows.mapInArrow(reduce_partition, "cell bigint, amount double")
    with default_setting(rows.sparkSession, _ARROW_BYTES_SETTING, _ARROW_BYTES):
        sums = partials.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return total


def compute_recency_weights(ages: np.ndarray, window_length: int) -> np.ndarray:
    """Return sample weights for windows that end ``ages`` steps before the end of their series."""
    return 0.5 ** np.floor(np.log2(1 + ages // (_FULL_WEIGHT_SPAN * window_length)))


def _few_at_a_time(
    batches: Iterator[pa.RecordBatch], context_length: int
) -> Iterator[pa.RecordBatch]:
    """Split batches of chunks to bound the number of values per batch, including each chunk's padding."""
    for chunks in batches:
        for rows in iter_row_slices(
            list_lengths(chunks["values"]) + context_length, _VALUES_PER_BATCH
        ):
            yield chunks[rows]


def _lay_out(
    chunks: pa.RecordBatch, context_length: int, horizon: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sliding view over the concatenated chunks, the row indices of valid windows, and their end ages.

    Each window is assigned to the chunk that owns its last value, so overlaps produce no duplicates.
    """
    padding = np.full(context_length - 1, np.nan)
    segments, starts, ages, offset = [], [], [], 0
    chunk_metadata = zip(
        chunks["n_borrowed"].to_pylist(), chunks["end_age"].to_pylist()
    )
    for values, (n_overlap, end_age) in zip(
        to_arrays(chunks["values"]), chunk_metadata
    ):
        ends = np.arange(max(n_overlap, horizon), len(values))
        segments += [padding, _normalise(values)]
        starts.append(offset + ends - horizon)
        ages.append(end_age + len(values) - 1 - ends)
        offset += len(padding) + len(values)
    view = sliding_window_view(np.concatenate(segments), context_length + horizon)
    return view, np.concatenate(starts), np.concatenate(ages)


def _normalise(values: np.ndarray) -> np.ndarray:
    """Scale to zero mean and unit variance, so that a series' magnitude does not affect its weight in a global model."""
    if values.min() == values.max():
        return np.zeros(len(values))
    scaled = values / np.abs(values).max()
    return np.rint((scaled - scaled.mean()) / scaled.std() * _RESOLUTION) / _RESOLUTION
