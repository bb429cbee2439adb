"""A character tagger: a bidirectional LSTM whose outputs a CRF joins to the best tag sequence.

Everything is numpy, over many windows of equal length at once.  Windows are rows of small
character codes; code 0 fills up short ones.  Arrays are (place, window, ...).
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
ROWS = 48
LEARNING_RATE = 0.02
DECODED_ROWS = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _parts(gates: np.ndarray) -> list[np.ndarray]:
    """The four gates of a step: enter, keep, leave and the new value."""
    h = gates.shape[1] // 4
    return [gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h : 3 * h], gates[:, 3 * h :]]


class Tagger:
    """Tags every place of a window with one of ``tags`` numbers."""

    def __init__(self, codes: int, tags: int, hidden: int = HIDDEN, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden

        def random(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.25, shape).astype(np.float32)

        self.weights = {"out": random(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "next": random(tags, tags)}
        for way in ("ahead", "back"):
            self.weights[f"in {way}"] = random(codes, 4 * hidden)
            self.weights[f"in {way}"][:, hidden : 2 * hidden] += 1  # remember at first
            self.weights[f"state {way}"] = random(hidden, 4 * hidden)

    def _lstm(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, tuple]:
        """States after every place, and what the gradient needs."""
        h, n = self.hidden, len(codes)
        inputs, recurrent = self.weights[f"in {way}"][codes], self.weights[f"state {way}"]
        gates = np.empty_like(inputs)
        cells = np.zeros((n + 1, codes.shape[1], h), np.float32)
        states = np.zeros_like(cells)
        for t in range(n):
            z = inputs[t] + states[t] @ recurrent
            gates[t, :, : 3 * h] = _sigmoid(z[:, : 3 * h])
            gates[t, :, 3 * h :] = np.tanh(z[:, 3 * h :])
            enter, keep, leave, new = _parts(gates[t])
            cells[t + 1] = keep * cells[t] + enter * new
            states[t + 1] = leave * np.tanh(cells[t + 1])
        return states[1:], (gates, cells, states)

    def _lstm_gradient(self, codes: np.ndarray, way: str, kept: tuple, wanted: np.ndarray, out: dict) -> None:
        h = self.hidden
        gates, cells, states = kept
        recurrent = self.weights[f"state {way}"]
        inner = np.empty_like(gates)
        d_state, d_cell = np.zeros_like(cells[0]), np.zeros_like(cells[0])
        for t in reversed(range(len(codes))):
            enter, keep, leave, new = _parts(gates[t])
            d_state = d_state + wanted[t]
            curve = np.tanh(cells[t + 1])
            d_cell = d_cell + d_state * leave * (1 - curve * curve)
            d_enter, d_keep, d_leave, d_new = _parts(inner[t])
            d_enter[:] = d_cell * new * enter * (1 - enter)
            d_keep[:] = d_cell * cells[t] * keep * (1 - keep)
            d_leave[:] = d_state * curve * leave * (1 - leave)
            d_new[:] = d_cell * enter * (1 - new * new)
            d_state, d_cell = inner[t] @ recurrent.T, d_cell * keep
        flat = inner.reshape(-1, 4 * h)
        out[f"state {way}"] = states[:-1].reshape(-1, h).T @ flat
        own = np.eye(len(self.weights[f"in {way}"]), dtype=np.float32)[codes.ravel()]
        out[f"in {way}"] = own.T @ flat

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple, tuple]:
        ahead, kept_ahead = self._lstm(codes, "ahead")
        back, kept_back = self._lstm(codes[::-1], "back")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, kept_ahead, kept_back

    def loss(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags of each window, and its gradients."""
        scores, both, kept_ahead, kept_back = self._scores(codes)
        n, rows, k = scores.shape
        step = self.weights["next"]
        top = scores.max(axis=2, keepdims=True)
        odds, move = np.exp(scores - top).astype(np.float64), np.exp(step).astype(np.float64)
        before, after, scale = np.empty_like(odds), np.ones_like(odds), np.empty((n, rows, 1))
        for t in range(n):
            now = odds[t] if t == 0 else (before[t - 1] @ move) * odds[t]
            scale[t] = now.sum(axis=1, keepdims=True)
            before[t] = now / scale[t]
        for t in reversed(range(n - 1)):
            after[t] = (after[t + 1] * odds[t + 1]) @ move.T / scale[t + 1]
        own = np.eye(k)[tags]
        pairs = np.einsum("tri,trj->ij", before[:-1], after[1:] * odds[1:] / scale[1:]) * move
        told = np.einsum("tri,trj->ij", own[:-1], own[1:])
        value = (np.log(scale) + top).sum() - (scores * own).sum() - (told * step).sum()
        d_scores = ((before * after - own) / rows).astype(np.float32)
        out = {
            "next": ((pairs - told) / rows).astype(np.float32),
            "bias": d_scores.sum(axis=(0, 1)),
            "out": both.reshape(-1, both.shape[2]).T @ d_scores.reshape(-1, k),
        }
        d_both = d_scores @ self.weights["out"].T
        self._lstm_gradient(codes, "ahead", kept_ahead, d_both[:, :, : self.hidden], out)
        self._lstm_gradient(codes[::-1], "back", kept_back, d_both[::-1, :, self.hidden :], out)
        return float(value / rows), out

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int, seed: int = 7) -> None:
        """Fit to windows given as rows, by Adam with a falling rate."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), min(ROWS, len(codes)))
            _, gradients = self.loss(codes[rows].T, tags[rows].T)
            size = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
            rate = LEARNING_RATE * (1 - (step - 1) / steps)
            for name, g in gradients.items():
                g = g / max(1.0, size / 5)
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                self.weights[name] -= rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tags of windows given as rows."""
        if len(codes) > DECODED_ROWS:
            parts = [codes[i : i + DECODED_ROWS] for i in range(0, len(codes), DECODED_ROWS)]
            return np.concatenate([self.decode(part) for part in parts])
        scores = self._scores(codes.T)[0]
        best, came = scores[0], np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.weights["next"]
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.empty(codes.shape, np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in reversed(range(1, len(scores))):
            tags[:, t - 1] = came[t][np.arange(len(codes)), tags[:, t]]
        return tags
