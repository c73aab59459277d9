import tracemalloc

import numpy as np
import pytest

from quillvec.functions.matrices import summed_log1p_exp


@pytest.mark.parametrize("spread", [1, 1000], ids=["ordinary", "overflowing"])
@pytest.mark.parametrize(("n_vectors", "n_words"), [(300, 700), (0, 5), (5, 0)])
def test_tiled_loss_matches_full_matrix_loss(spread, n_vectors, n_words):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, spread, (n_vectors, 4))
    word_vectors = rng.normal(size=(n_words, 4))
    sample_weights = rng.random(n_words)
    expected = np.logaddexp(0, vectors @ word_vectors.T) @ sample_weights
    np.testing.assert_allclose(
        summed_log1p_exp(vectors, word_vectors, sample_weights), expected, rtol=1e-12
    )


def test_peak_memory_is_bounded_for_large_vocabulary():
    vectors = np.zeros((64, 4))
    word_vectors = np.zeros((100_000, 4))
    sample_weights = np.ones(100_000)
    tracemalloc.start()
    losses = summed_log1p_exp(vectors, word_vectors, sample_weights)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2**21 and losses == pytest.approx(100_000 * np.log(2))


@pytest.mark.parametrize(
    "spread", [1, 20, 1000], ids=["ordinary", "overflowing products", "overflowing"]
)
def test_loss_with_equal_sample_weights_matches_full_matrix_loss(spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, spread, (300, 4))
    word_vectors = rng.normal(size=(1100, 4))
    sample_weights = np.repeat([0.7, 0.2], [300, 800])
    expected = np.logaddexp(0, vectors @ word_vectors.T) @ sample_weights
    np.testing.assert_allclose(
        summed_log1p_exp(vectors, word_vectors, sample_weights), expected, rtol=1e-12
    )


def test_equal_sample_weights_avoid_per_pair_logarithms(monkeypatch):
    monkeypatch.setattr(
        np, "log1p", lambda *_, **__: pytest.fail("Every pair took a logarithm.")
    )
    assert summed_log1p_exp(
        np.zeros((3, 4)), np.zeros((512, 4)), np.ones(512)
    ) == pytest.approx(512 * np.log(2))
