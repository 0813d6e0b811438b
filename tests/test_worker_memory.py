"""Test that a Python worker's peak memory usage does not grow with partition size."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from foresail.models import passes
from foresail.models.linear import LinearForecaster
from tests.builders import make_history

ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ITEMS = {
    f"item {n}": values
    for n, values in enumerate(np.random.default_rng(0).normal(size=(1_500, 30)))
}


@pytest.fixture(scope="module")
def history(spark):
    return make_history(spark, ITEMS)


@pytest.fixture
def one_small_worker(monkeypatch):
    """Training runs in one task, which fails if it lays out 100,000 values at once."""
    original_lay_out = passes._lay_out

    def materialize_with_limit(*args):
        windows, starts, ages = original_lay_out(*args)
        if len(windows) >= 100_000:
            raise MemoryError(f"{len(windows)} values at once")
        return windows, starts, ages

    monkeypatch.setattr(passes, "_lay_out", materialize_with_limit)
    monkeypatch.setattr(
        passes, "use_all_cores", lambda chunks_df: chunks_df.coalesce(1)
    )


@pytest.fixture(scope="module")
def long_history(spark):
    """Return three series whose values total 2.4 MB."""
    return spark.range(300_000).selectExpr(
        "id % 3 AS item_id", "-id AS ts", "sin(id) AS y", "id DIV 3 AS age"
    )


@pytest.fixture
def one_narrow_worker(monkeypatch, one_small_worker):
    """Make the single training task also fail if it receives an Arrow batch of 1.5 MB or more."""
    split_batches = passes._few_at_a_time

    def split_batches_with_limit(batches, context_length):
        for batch in batches:
            if batch.nbytes >= 1_500_000:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            yield from split_batches([batch], context_length)

    monkeypatch.setattr(passes, "_few_at_a_time", split_batches_with_limit)


def test_training_pass_covers_all_windows_within_memory_limit(
    history, one_small_worker
):
    training_set = passes.TrainingSet(history, context_length=144, horizon=24)
    (count,) = training_set.add_up(
        lambda batches: np.array([sum(len(labels) for _, labels, _ in batches)]), (1,)
    )
    assert count == len(ITEMS) * (30 - 24)


def test_linear_weights_are_independent_of_slice_size(
    history, one_small_worker, monkeypatch
):
    def split_into_slices_of_seven(batches, _):
        return (
            batch[offset : offset + 7]
            for batch in batches
            for offset in range(0, len(batch), 7)
        )

    baseline = LinearForecaster.untrained(24).fit(history)
    monkeypatch.setattr(passes, "_few_at_a_time", split_into_slices_of_seven)
    assert np.array_equal(
        LinearForecaster.untrained(24).fit(history).tensors["weights"],
        baseline.tensors["weights"],
    )


def test_network_fine_tuning_stays_within_memory_limit(
    history, network, one_small_worker
):
    tuned_model = network.fit(history)
    assert tuned_model.tensors["measured"].all()
    assert not np.allclose(tuned_model.tensors["head"], network.tensors["head"])


@pytest.mark.parametrize("own", [None, "8m"])
def test_training_pass_restores_session_config_on_failure(spark, own):
    session = spark.newSession()
    if own:
        session.conf.set(ARROW_MAX_BYTES_KEY, own)
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        passes.sum_over_tasks(session.range(1).coalesce(1), lambda _: 1 / 0, (1,))
    assert session.conf.get(ARROW_MAX_BYTES_KEY, None) == own


def test_linear_weights_are_independent_of_arrow_batch_size(
    spark, long_history, request
):
    untrained_model = LinearForecaster.untrained(2, (4,))
    spark.conf.set(ARROW_MAX_BYTES_KEY, "64m")
    try:
        expected = untrained_model.fit(long_history).tensors
    finally:
        spark.conf.unset(ARROW_MAX_BYTES_KEY)
    request.getfixturevalue("one_narrow_worker")
    np.testing.assert_equal(untrained_model.fit(long_history).tensors, expected)


def test_network_receives_all_windows_of_long_series_in_small_batches(
    long_history, network, one_narrow_worker
):
    training_set = network.windows(long_history)
    (count,) = training_set.add_up(
        lambda batches: np.array([sum(len(labels) for _, labels, _ in batches)]), (1,)
    )
    assert count == 3 * (100_000 - network.horizon)
