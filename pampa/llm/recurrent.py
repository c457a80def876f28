"""A small bidirectional gated recurrent network with attention pooling, in numpy.

The network reads windows of word vectors in both directions, weighs the hidden
states by attention and returns the probability of label 1.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8
STEPS, BATCH, RATE = 200, 128, 0.02
Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def initial_weights(inputs: int, rng: np.random.Generator, hidden: int = HIDDEN) -> Weights:
    def random(*shape):
        return (rng.standard_normal(shape) * 0.3).astype(np.float32)

    weights = {"attend": random(2 * hidden), "out": random(2 * hidden), "bias": np.zeros(1, np.float32)}
    for way in ("ahead", "back"):
        weights |= {f"{way}_in": random(inputs, 3 * hidden), f"{way}_state": random(hidden, 3 * hidden),
                    f"{way}_bias": np.zeros(3 * hidden, np.float32)}
    return weights


def _read(x: np.ndarray, state: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states for projected inputs ``x`` (time, window, 3 x hidden); ``keep`` collects what learning needs."""
    n = state.shape[0]
    h = np.zeros((x.shape[1], n), np.float32)
    out = np.empty((*x.shape[:2], n), np.float32)
    for t in range(len(x)):
        gates = _sigmoid(x[t, :, :2 * n] + h @ state[:, :2 * n])
        reset, update = gates[:, :n], gates[:, n:]
        new = np.tanh(x[t, :, 2 * n:] + (reset * h) @ state[:, 2 * n:])
        if keep is not None:
            keep.append((h, reset, update, new))
        h = h + update * (new - h)
        out[t] = h
    return out


def _learn_read(grad: np.ndarray, state: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of ``state``, from those of the hidden states."""
    n = state.shape[0]
    d_x, d_state = np.empty((*grad.shape[:2], 3 * n), np.float32), np.zeros_like(state)
    d_h = np.zeros(grad.shape[1:], np.float32)
    for t in reversed(range(len(grad))):
        h, reset, update, new = kept[t]
        d_h = d_h + grad[t]
        d_new = d_h * update * (1 - new * new)
        d_update = d_h * (new - h) * update * (1 - update)
        back = d_new @ state[:, 2 * n:].T
        d_reset = back * h * reset * (1 - reset)
        d_gates = np.concatenate([d_reset, d_update], axis=1)
        d_x[t] = np.concatenate([d_gates, d_new], axis=1)
        d_state[:, :2 * n] += h.T @ d_gates
        d_state[:, 2 * n:] += (reset * h).T @ d_new
        d_h = d_h * (1 - update) + back * reset + d_gates @ state[:, :2 * n].T
    return d_x, d_state


def _pool(states: np.ndarray, real: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention, pooled states and probability; ``real`` (time, window) marks words that are no padding."""
    weight = np.where(real, states @ w["attend"], np.float32(-1e9))
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return weight, pooled, _sigmoid(pooled @ w["out"] + w["bias"][0])


def score_windows(vectors: np.ndarray, places: np.ndarray, real: np.ndarray, w: Weights) -> np.ndarray:
    """The probability for each window; ``places`` (time, window) point to rows of ``vectors``."""
    scores = np.empty(places.shape[1], np.float32)
    for i in range(0, places.shape[1], 4096):
        x = vectors[places[:, i:i + 4096]]
        ahead, back = (_read(v @ w[f"{way}_in"] + w[f"{way}_bias"], w[f"{way}_state"]) for way, v in (("ahead", x), ("back", x[::-1])))
        states = np.concatenate([ahead, back[::-1]], axis=2)
        scores[i:i + 4096] = _pool(states, real[:, i:i + 4096], w)[2]
    return scores


def train(x: np.ndarray, real: np.ndarray, label: np.ndarray, w: Weights | None = None, seed: int = 5) -> Weights:
    """Weights fitted with Adam to windows ``x`` (time, window, input) and their labels, from ``w`` on."""
    rng = np.random.default_rng(seed)
    w = dict(w or initial_weights(x.shape[2], rng))
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        at = rng.integers(0, x.shape[1], BATCH)
        for k, g in gradients(x[:, at], real[:, at], label[at], w).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            w[k] = w[k] - RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return {k: v.astype(np.float32) for k, v in w.items()}


def gradients(x: np.ndarray, real: np.ndarray, label: np.ndarray, w: Weights) -> Weights:
    """Gradients of the mean logistic loss."""
    n = len(w["attend"]) // 2
    ways = {"ahead": x, "back": x[::-1]}
    kept: dict[str, list] = {way: [] for way in ways}
    read = {way: _read(v @ w[f"{way}_in"] + w[f"{way}_bias"], w[f"{way}_state"], kept[way]) for way, v in ways.items()}
    states = np.concatenate([read["ahead"], read["back"][::-1]], axis=2)
    weight, pooled, p = _pool(states, real, w)
    d_logit = ((p - label) / len(label)).astype(np.float32)
    d_pooled = d_logit[:, None] * w["out"]
    d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
    d_attend = weight * (d_weight - (weight * d_weight).sum(axis=0))
    d_states = weight[:, :, None] * d_pooled + d_attend[:, :, None] * w["attend"]
    grads = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", d_attend, states)}
    for way, d in (("ahead", d_states[:, :, :n]), ("back", d_states[::-1, :, n:])):
        d_x, grads[f"{way}_state"] = _learn_read(d, w[f"{way}_state"], kept[way])
        grads[f"{way}_in"] = np.einsum("tbi,tbg->ig", ways[way], d_x)
        grads[f"{way}_bias"] = d_x.sum(axis=(0, 1))
    return grads
