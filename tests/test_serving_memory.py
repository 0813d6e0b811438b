"""Tests that a full batch of typical requests is parsed and served in chunks to limit memory usage."""

import json
import tracemalloc

import numpy as np
import pyarrow as pa

from foresail.operators.requests import _parse_bodies
from foresail.operators.response_texts import iter_response_chunks


def test_body_parsing_has_bounded_peak_memory():
    series = [[n + 0.5] * 70 for n in range(10_000)]
    bodies = pa.array([None, *(json.dumps({"series": values}) for values in series)])
    tracemalloc.start()
    try:
        parsed = _parse_bodies(bodies, with_values=True)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * bodies.nbytes
    assert parsed.field("series").to_pylist() == [[], *([values] for values in series)]


def test_short_requests_are_served_in_small_chunks():
    def last_value_scorer(contexts, horizon, levels):
        means = np.array([[context[-1]] * horizon for context in contexts])
        return means[..., None].repeat(len(levels), axis=2), means

    requests = pa.record_batch(
        {"series": [[[float(n)]] for n in range(10_000)], "horizon": [12] * 10_000}
    )
    chunks = [
        means.to_pylist()
        for _, _, means in iter_response_chunks(
            requests, last_value_scorer, [0.5], 1 << 20
        )
    ]
    assert max(map(len, chunks)) < 1_000
    assert [json.loads(text)["forecast"] for chunk in chunks for text in chunk] == [
        [[n] * 12] for n in range(10_000)
    ]
