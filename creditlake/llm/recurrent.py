"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class RecurrentClassifier:
    """Probability of a window of token vectors.

    One gated recurrent layer reads the window forwards and one backwards. An
    attention weight per step pools both states into the vector that a logistic
    unit judges. Steps behind the end of a short window leave the state alone.
    """

    def __init__(self, inputs: int, hidden: int = 8, seed: int = 5):
        random = np.random.Generator(np.random.PCG64(seed))

        def weights(*shape):
            return (random.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.hidden = hidden
        self.p = {"x": weights(2, inputs, 3 * hidden), "h": weights(2, hidden, 3 * hidden),
                  "b": np.zeros((2, 3 * hidden), np.float32), "a": weights(2 * hidden, hidden),
                  "v": weights(hidden, 1), "o": weights(2 * hidden, 1), "c": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Logits of windows ``x`` (steps, windows, inputs) with ``mask`` (steps, windows) of real steps."""
        steps, count, _ = x.shape
        n, p = self.hidden, self.p
        states, saved = np.empty((steps, count, 2 * n), np.float32), []
        full = mask[..., None].astype(np.float32)
        whole = mask.all()
        for d in (0, 1):
            into = x @ p["x"][d] + p["b"][d]
            h = np.zeros((count, n), np.float32)
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                inner = h @ p["h"][d]
                gates = _sigmoid(into[t, :, :2 * n] + inner[:, :2 * n])
                z, r = gates[:, :n], gates[:, n:]
                fresh = np.tanh(into[t, :, 2 * n:] + r * inner[:, 2 * n:])
                new = fresh + z * (h - fresh)
                if keep:
                    saved.append((d, t, h, z, r, fresh, inner[:, 2 * n:]))
                h = new if whole else h + full[t] * (new - h)
                states[t, :, d * n:(d + 1) * n] = h
        look = np.tanh(states @ p["a"])
        score = np.where(mask, (look @ p["v"])[..., 0], np.float32(-1e9))
        weight = np.exp(score - score.max(axis=0)) * mask
        weight = weight / np.maximum(weight.sum(axis=0), 1e-9)
        pooled = (weight[..., None] * states).sum(axis=0)
        logits = (pooled @ p["o"])[:, 0] + p["c"][0]
        return (logits, (x, full, states, look, weight, pooled, saved)) if keep else logits

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy in every parameter."""
        logits, (x, full, states, look, weight, pooled, saved) = self.forward(x, mask, keep=True)
        n, p = self.hidden, self.p
        g = {name: np.zeros_like(value) for name, value in p.items()}
        up = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        g["o"], g["c"] = pooled.T @ up[:, None], np.array([up.sum()], np.float32)
        to_pooled = up[:, None] * p["o"][:, 0]
        to_weight = (states * to_pooled).sum(axis=2)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
        g["v"] = np.einsum("tbn,tb->n", look, to_score)[:, None]
        to_look = to_score[..., None] * p["v"][:, 0] * (1 - look ** 2)
        g["a"] = np.einsum("tbi,tbj->ij", states, to_look)
        to_states = weight[..., None] * to_pooled + to_look @ p["a"].T
        for d in (1, 0):
            carry = np.zeros((x.shape[1], n), np.float32)
            for _, t, h, z, r, fresh, inner in reversed([s for s in saved if s[0] == d]):
                total = carry + to_states[t, :, d * n:(d + 1) * n]
                new = total * full[t]
                to_fresh = new * (1 - z) * (1 - fresh ** 2)
                to_gates = np.concatenate((new * (h - fresh) * z * (1 - z), to_fresh * inner * r * (1 - r)), axis=1)
                to_into = np.concatenate((to_gates, to_fresh), axis=1)
                to_inner = np.concatenate((to_gates, to_fresh * r), axis=1)
                g["x"][d] += x[t].T @ to_into
                g["b"][d] += to_into.sum(axis=0)
                g["h"][d] += h.T @ to_inner
                carry = total * (1 - full[t]) + new * z + to_inner @ p["h"][d].T
        return g

    def fit(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 256,
            rate: float = 0.01, seed: int = 3) -> None:
        """Adam over shuffled batches of windows (steps, windows, inputs)."""
        random = np.random.Generator(np.random.PCG64(seed))
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.p.items()}, 0
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), batch):
                rows, step = order[at:at + batch], step + 1
                for k, g in self.gradients(x[:, rows], mask[:, rows], labels[rows]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    fall = (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                    self.p[k] = (self.p[k] - rate * fall).astype(np.float32)
