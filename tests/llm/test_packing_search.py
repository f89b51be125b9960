"""The search for packings with few bins, on pieces made up to fill their bins exactly."""

from itertools import product

import numpy as np

from chatpulse.llm import packing


def triplets(bins, size=4096):
    """Three pieces for each bin, all between a quarter and half of its size."""
    random = np.random.default_rng(1)
    first = random.integers(1560, 2000, bins)
    second = random.integers(1030, size - first - 1030)
    return random.permutation(np.concatenate([first, second, size - first - second])).tolist()


def test_search_beats_best_fit():
    lengths = triplets(400)
    falling = packing.best_fit(lengths, sorted(range(len(lengths)), key=lambda p: -lengths[p]), [], 4096)
    random = np.random.default_rng(0)
    found = packing.evolve(lengths, packing._first_population(lengths, 4096, 4, random), 4096, 6, random)[0]
    assert sorted(p for b in found for p in b) == list(range(len(lengths)))
    assert max(sum(lengths[p] for p in b) for b in found) <= 4096
    assert len(found) - 400 <= 0.6 * (len(falling) - 400)


def test_fewest_bins_is_a_tight_bound():
    def needed(lengths, size):
        return min(len(set(bins)) for bins in product(range(len(lengths)), repeat=len(lengths))
                   if max(np.bincount(bins, lengths)) <= size)
    random = np.random.default_rng(3)
    for _ in range(60):
        lengths = random.integers(1, 11, 5).tolist()
        assert -(-sum(lengths) // 10) <= packing.fewest_bins(lengths, 10) <= needed(lengths, 10)
    assert packing.fewest_bins([6] * 7, 10) == 7 and packing.fewest_bins([6, 6, 5, 5, 5], 10) == 4 and packing.fewest_bins([], 10) == 0
