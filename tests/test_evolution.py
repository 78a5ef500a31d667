"""Test batching and early stopping in the genetic algorithm kernel."""

import numpy as np
import pyarrow as pa

from routeledger.kernels.evolution import breed
from routeledger.search_params import SearchParams


def search(population_size, generation_count, progress):
    """Build a search row where every candidate is 4 mm long, so no later generation improves on the first."""
    rng = np.random.default_rng(population_size)
    return {
        "trial": 0,
        "stop_ids": [0, 1, 2, 3, 4],
        "leg_mm": [1] * 25,
        "progress": dict(
            zip(
                ("generation", "visits", "dist_mm", "best_generation"),
                progress,
                strict=True,
            )
        ),
        "population": [[3, 1, 2]] * population_size,
        "keys": rng.integers(2**63, size=(population_size - 1) // 2 * 2 * 5).tolist(),
        "multipliers": list(range(1, 2 * generation_count, 2)),
    }


def test_batched_searches_match_individual_runs_across_population_sizes_and_generation_counts():
    searches = [
        search(size, generations, (5, [1, 2, 3], 9, 5))
        for size, generations in [(1, 4), (3, 9), (4, 1), (41, 7)]
    ]
    batch = pa.RecordBatch.from_pylist(searches)
    trials = [SearchParams()]
    (batched_result,) = breed([batch], trials)
    individual_results = breed(
        [batch.slice(index, 1) for index in range(len(batch))], trials
    )
    assert batched_result.to_pylist() == [
        row for result in individual_results for row in result.to_pylist()
    ]
    assert batched_result["bred"].value_lengths().to_pylist() == [4, 9, 1, 7]


def test_stops_early_when_patience_is_exhausted():
    searches = [
        search(10, 100, (5, [1, 2, 3], 9, 5)),
        search(10, 100, (5, [1, 2, 3], 4, 2)),
    ]
    (result,) = breed(
        [pa.RecordBatch.from_pylist(searches)], [SearchParams(patience=6)]
    )
    improved, stalled = (
        [generation["visits"] for generation in history]
        for history in result["bred"].to_pylist()
    )
    assert improved == [[3, 1, 2]] + [[]] * 6 and stalled == [[]] * 3
