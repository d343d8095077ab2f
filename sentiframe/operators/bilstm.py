"""A bidirectional LSTM sentence classifier in NumPy: forward, backward, Adam.

The model reads a padded id sequence through a frozen embedding table,
applies spatial dropout (whole channels per sequence) and input dropout,
runs one LSTM layer in each direction over the whole sequence (padding
included), concatenates the two final states and applies a dense softmax.
Gates follow the usual order input, forget, cell, output, with the forget
bias starting at 1 (Hochreiter and Schmidhuber, 1997; Gers et al., 2000).
Training minimises cross-entropy with Adam (Kingma and Ba, 2015).

These are per-batch kernels; ``classifier`` runs them inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PARAM_NAMES = ("fw_W", "fw_U", "fw_b", "bw_W", "bw_U", "bw_b", "out_W", "out_b")


@dataclass(frozen=True)
class Shape:
    dim: int
    units: int
    classes: int

    def sizes(self) -> dict[str, tuple[int, ...]]:
        d, u, k = self.dim, self.units, self.classes
        return {
            "fw_W": (d, 4 * u), "fw_U": (u, 4 * u), "fw_b": (4 * u,),
            "bw_W": (d, 4 * u), "bw_U": (u, 4 * u), "bw_b": (4 * u,),
            "out_W": (2 * u, k), "out_b": (k,),
        }

    def count(self) -> int:
        return int(sum(np.prod(s) for s in self.sizes().values()))


def _glorot(rng, shape):
    limit = np.sqrt(6.0 / (shape[0] + shape[1]))
    return rng.uniform(-limit, limit, size=shape)


def _orthogonal(rng, rows, cols):
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q if rows >= cols else q.T


def init_params(shape: Shape, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    u = shape.units
    p = {}
    for d in ("fw", "bw"):
        p[f"{d}_W"] = _glorot(rng, (shape.dim, 4 * u))
        p[f"{d}_U"] = np.concatenate([_orthogonal(rng, u, u) for _ in range(4)], axis=1)
        b = np.zeros(4 * u)
        b[u:2 * u] = 1.0
        p[f"{d}_b"] = b
    p["out_W"] = _glorot(rng, (2 * u, shape.classes))
    p["out_b"] = np.zeros(shape.classes)
    return p


def flatten(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[n].ravel() for n in PARAM_NAMES])


def unflatten(vec: np.ndarray, shape: Shape) -> dict[str, np.ndarray]:
    out, i = {}, 0
    for n in PARAM_NAMES:
        s = shape.sizes()[n]
        k = int(np.prod(s))
        out[n] = vec[i:i + k].reshape(s)
        i += k
    return out


def _leading_padding(real):
    """Number of all-zero steps that each sequence begins with; ``real`` marks the others."""
    return np.where(real.any(axis=1), real.argmax(axis=1), real.shape[1])


def _later(state, n, every):
    """``state`` with further sequences, up to ``n`` columns, that begin where the padding column has got to.

    Once all ``every`` sequences have begun, the padding column is left out.
    """
    new = np.repeat(state[:, :1], n - state.shape[1], axis=1)
    return np.concatenate([state[:, int(n > every):], new], axis=1)


def _folded(grad, n, padded):
    """Gradients of the first ``n`` columns; those beyond passed through the padding column, which takes their sum.

    Unless ``grad`` is ``padded``, it has no padding column yet.
    """
    if not padded:
        grad = np.concatenate([np.zeros_like(grad[:, :1]), grad], axis=1)
    out = grad[:, :n].copy()
    out[:, 0] += grad[:, n:].sum(axis=1)
    return out


def _direction_forward(x, W, U, b, reverse, gradients=True):
    """Final states of one direction, and what its backward pass needs if ``gradients``.

    All sequences are in the same state until their first non-zero step, so
    one extra column reads the padding for the whole batch until the last
    sequence has joined, each at its first real step.  Sequences are ordered so that zero steps
    mostly stand last, where they take no part in the input product.  States
    have one column per sequence, which keeps each gate's values together.
    """
    if reverse:
        x = x[:, ::-1]
    real = x.any(axis=2)
    begin = _leading_padding(real)
    order = np.lexsort((-real.sum(axis=1), begin))
    active = 1 + np.searchsorted(begin[order], np.arange(x.shape[1]), "right")
    real = real[order].T
    reading = np.where(real.any(axis=1), len(x) - real[:, ::-1].argmax(axis=1), 0)
    step, place = np.nonzero(np.arange(len(x)) < reading[:, None])
    inputs = x[order[place], step]
    ends = np.cumsum(reading)
    u = U.shape[0]
    # With the gates' values halved, one tanh serves all four: sigmoid(z) = (1 + tanh(z / 2)) / 2.
    half = np.full((4 * u, 1), 0.5, dtype=x.dtype)
    half[2 * u:3 * u] = 1.0
    recurrent, bias = np.ascontiguousarray(U.T) * half, b[:, None] * half
    projected = (np.ascontiguousarray(W.T) * half) @ inputs.T
    h = np.zeros((u, 1), dtype=x.dtype)
    c = np.zeros((u, 1), dtype=x.dtype)
    steps, before = [], 1
    for n, k, end in zip(active.tolist(), reading.tolist(), ends.tolist()):
        if n != before:
            h, c, before = _later(h, n, len(x)), _later(c, n, len(x)), n
        gates = recurrent @ h
        gates += bias
        if k:
            first = int(n <= len(x))
            gates[:, first:first + k] += projected[:, end - k:end]
        np.tanh(gates, out=gates)
        for sigmoid in (gates[:2 * u], gates[3 * u:]):
            sigmoid *= 0.5
            sigmoid += 0.5
        c_new = gates[u:2 * u] * c
        c_new += gates[:u] * gates[2 * u:3 * u]
        tc = np.tanh(c_new)
        if gradients:
            steps.append((n, k, h, c, gates, tc))
        h, c = gates[3 * u:] * tc, c_new
    final = np.empty((len(x), u), dtype=x.dtype)
    final[order] = (h if before > len(x) else _later(h, len(x) + 1, len(x))).T
    return final, (order, inputs, steps)


def _direction_backward(U, cache, dh):
    order, inputs, steps = cache
    u = U.shape[0]
    dh = np.ascontiguousarray(dh[order].T)
    dc = np.zeros_like(dh)
    dgates, after = [], len(order) + 1
    for n, _, _, c_prev, gates, tc in reversed(steps):
        if n != after:
            padded = after <= len(order)
            dh, dc, after = _folded(dh, n, padded), _folded(dc, n, padded), n
        i, f, g, o = (gates[k * u:(k + 1) * u] for k in range(4))
        dc = dc + dh * o * (1.0 - tc * tc)
        dz = gates * gates
        np.subtract(gates[:2 * u], dz[:2 * u], out=dz[:2 * u])
        np.subtract(1.0, dz[2 * u:3 * u], out=dz[2 * u:3 * u])
        np.subtract(o, dz[3 * u:], out=dz[3 * u:])
        for k, factor in enumerate((dc * g, dc * c_prev, dc * i, dh * tc)):
            dz[k * u:(k + 1) * u] *= factor
        dgates.append(dz)
        dh = U @ dz
        dc = dc * f
    dgates.reverse()
    # The weights are the same at every step, so their gradients are one product over all steps.
    every = np.concatenate(dgates, axis=1)
    dU = np.concatenate([h for _, _, h, *_ in steps], axis=1) @ every.T
    firsts = [int(n <= len(order)) for n, *_ in steps]
    read = np.concatenate([dz[:, first:first + k] for first, (_, k, *_), dz in zip(firsts, steps, dgates)], axis=1)
    return inputs.T @ read.T, dU, every.sum(axis=1)


def forward(p, x, train=False, rng=None, spatial_dropout=0.0, dropout=0.0, gradients=True):
    """Class probabilities for embedded sequences ``x`` (batch, steps, dim), and what ``backward`` needs.

    Without ``gradients`` the steps in between are not kept.
    """
    cache = {}
    if train and spatial_dropout > 0:
        keep = 1.0 - spatial_dropout
        x = x * ((rng.random((x.shape[0], 1, x.shape[2])) < keep) / keep).astype(x.dtype)
    finals = []
    for d in ("fw", "bw"):
        xin = x
        if train and dropout > 0:
            keep = 1.0 - dropout
            xin = x * ((rng.random((x.shape[0], 1, x.shape[2])) < keep) / keep).astype(x.dtype)
        h, c = _direction_forward(xin, p[f"{d}_W"], p[f"{d}_U"], p[f"{d}_b"], reverse=(d == "bw"), gradients=gradients)
        cache[d] = c
        finals.append(h)
    hcat = np.concatenate(finals, axis=1)
    logits = hcat @ p["out_W"] + p["out_b"]
    logits = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(logits)
    probs = e / e.sum(axis=1, keepdims=True)
    cache["hcat"] = hcat
    return probs, cache


def backward(p, cache, probs, y):
    """Gradients of mean cross-entropy with one-hot targets ``y``."""
    bsz = probs.shape[0]
    dlogits = (probs - y) / bsz
    g = {"out_W": cache["hcat"].T @ dlogits, "out_b": dlogits.sum(axis=0)}
    dh = dlogits @ p["out_W"].T
    u = p["fw_U"].shape[0]
    for d, dh_d in (("fw", dh[:, :u]), ("bw", dh[:, u:])):
        g[f"{d}_W"], g[f"{d}_U"], g[f"{d}_b"] = _direction_backward(p[f"{d}_U"], cache[d], dh_d)
    return g


def loss(probs, y, eps=1e-7):
    return float(-np.mean(np.sum(y * np.log(np.clip(probs, eps, 1 - eps)), axis=1)))


@dataclass
class Adam:
    lr: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7

    def step(self, params: np.ndarray, grads: np.ndarray, m: np.ndarray, v: np.ndarray, t: int):
        t = t + 1
        m[:] = self.beta1 * m + (1 - self.beta1) * grads
        v[:] = self.beta2 * v + (1 - self.beta2) * grads * grads
        lr_t = self.lr * np.sqrt(1 - self.beta2**t) / (1 - self.beta1**t)
        params -= lr_t * m / (np.sqrt(v) + self.eps)
        return t
