"""The classifier's gradients against finite differences, and a word-order task."""

import numpy as np
import pytest

from sentiframe.operators import bilstm


@pytest.mark.parametrize("padding", [(0, 0, 0, 0, 0), (3, 0, 6, 5, 3)])
def test_gradients_match_finite_differences(padding):
    shape = bilstm.Shape(dim=3, units=4, classes=3)
    p = bilstm.init_params(shape, seed=1)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(5, 6, 3))
    for row, steps in enumerate(padding):
        x[row, :steps] = 0.0
    y = np.eye(3)[rng.integers(0, 3, size=5)]
    probs, cache = bilstm.forward(p, x)
    g = bilstm.backward(p, cache, probs, y)
    eps = 1e-6
    for name in bilstm.PARAM_NAMES:
        flat = p[name].reshape(-1)
        for idx in rng.choice(flat.size, size=min(6, flat.size), replace=False):
            old = flat[idx]
            flat[idx] = old + eps
            up = bilstm.loss(bilstm.forward(p, x)[0], y, eps=1e-12)
            flat[idx] = old - eps
            down = bilstm.loss(bilstm.forward(p, x)[0], y, eps=1e-12)
            flat[idx] = old
            num = (up - down) / (2 * eps)
            assert abs(num - g[name].reshape(-1)[idx]) < 1e-6 + 1e-4 * abs(num), name


def test_probabilities_sum_to_one():
    shape = bilstm.Shape(dim=4, units=3, classes=2)
    p = bilstm.init_params(shape)
    probs, _ = bilstm.forward(p, np.random.default_rng(2).normal(size=(7, 5, 4)))
    assert np.allclose(probs.sum(axis=1), 1.0)


def test_padding_read_once_gives_each_sequence_its_own_result():
    p = bilstm.init_params(bilstm.Shape(dim=4, units=3, classes=2), seed=3)
    x = np.random.default_rng(4).normal(size=(6, 7, 4))
    for row, steps in enumerate((2, 0, 7, 6, 2, 1)):
        x[row, :steps] = 0.0
    together = bilstm.forward(p, x)[0]
    assert np.allclose(together, np.concatenate([bilstm.forward(p, x[i:i + 1])[0] for i in range(6)]), atol=1e-14)
    # A step of tiny values is not padding, so this reads every step of every sequence.
    assert np.allclose(together, bilstm.forward(p, np.where(x == 0, 1e-12, x))[0], atol=1e-10)


def test_scoring_keeps_no_steps():
    p = bilstm.init_params(bilstm.Shape(dim=4, units=3, classes=2), seed=3)
    x = np.random.default_rng(4).normal(size=(6, 7, 4))
    x[2, 3] = x[4, :5] = 0.0
    probs, cache = bilstm.forward(p, x, gradients=False)
    assert np.array_equal(probs, bilstm.forward(p, x)[0])
    assert all(steps == [] for _, _, steps in (cache["fw"], cache["bw"]))


def test_learns_word_order():
    # Same bag of words, different order: only a sequence model can separate them.
    emb = np.array([[0, 0, 0], [1, 0, 0], [0, 1, 0], [0, 0, 1.0]])
    good_not_bad, bad_not_good = [1, 2, 3], [3, 2, 1]
    ids = np.array([good_not_bad, bad_not_good] * 32)
    y = np.eye(2)[np.array([1, 0] * 32)]
    shape = bilstm.Shape(dim=3, units=8, classes=2)
    p = bilstm.init_params(shape, seed=0)
    vec = bilstm.flatten(p)
    m, v, t = np.zeros_like(vec), np.zeros_like(vec), 0
    opt = bilstm.Adam(lr=0.01)
    for _ in range(200):
        params = bilstm.unflatten(vec, shape)
        probs, cache = bilstm.forward(params, emb[ids])
        g = bilstm.flatten(bilstm.backward(params, cache, probs, y))
        t = opt.step(vec, g, m, v, t)
    probs, _ = bilstm.forward(bilstm.unflatten(vec, shape), emb[ids])
    assert (probs.argmax(axis=1) == y.argmax(axis=1)).mean() == 1.0
