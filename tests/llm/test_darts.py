"""Test that DartMinHash has the properties of consistent weighted sampling."""

import numpy as np
import pytest

from linemill.llm.darts import DartMinHash


def random_uint64_array(n: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, n, dtype=np.uint64)


@pytest.mark.parametrize(
    "n_elements, scale", [(1, 1), (30, 0.02), (40, 1), (40, 1000), (20_000, 3)]
)
def test_signature_match_rate_approximates_weighted_jaccard(n_elements, scale):
    hasher = DartMinHash(4000)
    ids = random_uint64_array(n_elements)
    weights_a, weights_b = np.random.default_rng(1).exponential(scale, (2, n_elements))
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    match_rate = np.mean(
        hasher.signature(ids, weights_a) == hasher.signature(ids, weights_b)
    )
    assert match_rate == pytest.approx(similarity, abs=0.035)


def test_darts_have_unit_density():
    weights = np.array([0.25, 1.0, 2.5, 7.0, 100.0])
    darts, ranks = DartMinHash(8).darts(random_uint64_array(5), weights, 200.0)
    assert (
        len(set(darts.tolist()))
        == len(darts)
        == pytest.approx(200 * weights.sum(), rel=0.03)
    )
    assert np.histogram(ranks, 4, (0, 200))[0] == pytest.approx(
        len(darts) / 4, rel=0.06
    )


def test_increasing_weight_or_max_rank_only_adds_darts():
    hasher = DartMinHash(8)
    ids = random_uint64_array(30)
    weights = np.random.default_rng(2).exponential(3, 30)

    def get_darts(scale: float, max_rank: float) -> set:
        return set(zip(*hasher.darts(ids, weights * scale, max_rank)))

    assert get_darts(1, 5.0) < get_darts(1.7, 5.0)
    assert get_darts(1, 5.0) == {
        (dart, rank) for dart, rank in get_darts(1, 40.0) if rank < 5
    }


def test_signature_is_order_independent_and_disjoint_sets_never_collide():
    hasher = DartMinHash(160)
    ids = random_uint64_array(50)
    weights = np.arange(1, 51)
    assert np.array_equal(
        hasher.signature(ids, weights),
        DartMinHash(160).signature(ids[::-1], weights[::-1]),
    )
    assert not np.any(
        hasher.signature(ids, weights)
        == hasher.signature(random_uint64_array(50, seed=1), weights)
    )
