"""A small character tagger: bidirectional LSTM with CRF transitions, in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Parameters = dict[str, np.ndarray]
FORBIDDEN = -1e4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _start(symbols: int, tags: int, hidden: int, random: np.random.Generator) -> Parameters:
    p = {}
    for side in "fb":
        p["x" + side] = random.normal(0, 0.3, (symbols, 4 * hidden))
        p["h" + side] = random.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
        p["x" + side][:, hidden:2 * hidden] += 1.0  # remember at first
    p["out"] = random.normal(0, 0.1, (2 * hidden, tags))
    p["bias"] = np.zeros(tags)
    p["next"] = np.zeros((tags, tags))
    return {k: v.astype(np.float32) for k, v in p.items()}


def _lstm(inputs: np.ndarray, recurrent: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Run over (time, row, 4 * hidden) inputs; returns states and, for training, what each step computed."""
    steps, rows, width = inputs.shape
    n = width // 4
    h, c = np.zeros((rows, n), np.float32), np.zeros((rows, n), np.float32)
    out, kept = np.empty((steps, rows, n), np.float32), []
    for t in range(steps):
        z = inputs[t] + h @ recurrent
        gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
        before, old = c, h
        c = gates[:, n:2 * n] * c + gates[:, :n] * new
        squashed = np.tanh(c)
        h = out[t] = gates[:, 2 * n:] * squashed
        if keep:
            kept.append((gates, new, before, squashed, old))
    return out, kept


def _lstm_slopes(slope: np.ndarray, kept: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the inputs and the recurrent weights."""
    steps, rows, n = slope.shape
    inputs, weights = np.empty((steps, rows, 4 * n), np.float32), np.zeros_like(recurrent)
    dh, dc = np.zeros((rows, n), np.float32), np.zeros((rows, n), np.float32)
    for t in range(steps - 1, -1, -1):
        gates, new, before, squashed, old = kept[t]
        dh = dh + slope[t]
        dc = dc + dh * gates[:, 2 * n:] * (1 - squashed ** 2)
        z = inputs[t]
        z[:, :n] = dc * new
        z[:, n:2 * n] = dc * before
        z[:, 2 * n:3 * n] = dh * squashed
        z[:, :3 * n] *= gates * (1 - gates)
        z[:, 3 * n:] = dc * gates[:, :n] * (1 - new ** 2)
        weights += old.T @ z
        dh, dc = z @ recurrent.T, dc * gates[:, n:2 * n]
    return inputs, weights


def _crf_slopes(scores: np.ndarray, gold: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the log likelihood of the gold tags by the scores (time, row, tag) and the transitions."""
    steps = len(scores)
    here, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(following)
    # Probabilities up to each step, and after it, in a scale that keeps them from vanishing.
    ahead, behind, scale = np.empty_like(here), np.ones_like(here), np.empty((steps, here.shape[1], 1), here.dtype)
    for t in range(steps):
        ahead[t] = here[t] * (ahead[t - 1] @ move if t else 1.0)
        scale[t] = ahead[t].sum(axis=1, keepdims=True)
        ahead[t] /= scale[t]
    here /= scale
    for t in range(steps - 2, -1, -1):
        behind[t] = (here[t + 1] * behind[t + 1]) @ move.T
    slope = -ahead * behind
    moves = -np.tensordot(ahead[:-1], (here * behind)[1:], ([0, 1], [0, 1])) * move
    t, r = np.indices(gold.shape)
    slope[t, r, gold] += 1
    np.add.at(moves, (gold[:-1], gold[1:]), 1)
    return slope, moves


@dataclass(frozen=True)
class Tagger:
    parameters: Parameters

    def _scores(self, symbols: np.ndarray) -> np.ndarray:
        p = self.parameters
        forward, _ = _lstm(p["xf"][symbols], p["hf"], False)
        backward, _ = _lstm(p["xb"][symbols[::-1]], p["hb"], False)
        return np.concatenate([forward, backward[::-1]], axis=2) @ p["out"] + p["bias"]

    def tag(self, symbols: np.ndarray) -> np.ndarray:
        """Best tag sequence of each row of symbols (row, time)."""
        scores, following = self._scores(symbols.T), self.parameters["next"]
        best, back = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + following
            back[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + scores[t]
        tags = np.empty(symbols.T.shape, np.int8)
        tags[-1] = best.argmax(axis=1)
        rows = np.arange(tags.shape[1])
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = back[t][rows, tags[t]]
        return tags.T


def train(symbols: np.ndarray, tags: np.ndarray, n_symbols: int, forbidden: np.ndarray, hidden: int = 24, steps: int = 220,
          rows: int = 32, rate: float = 0.015, seed: int = 3) -> Tagger:
    """Fit a tagger to labelled rows (row, time) by Adam; ``forbidden`` marks tag pairs that may not follow each other."""
    random = np.random.default_rng(seed)
    p = _start(n_symbols, len(forbidden), hidden, random)
    p["next"][forbidden] = FORBIDDEN
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        batch = random.choice(len(symbols), rows, replace=False)
        x, y = symbols[batch].T, tags[batch].T
        forward, kept_f = _lstm(p["xf"][x], p["hf"], True)
        backward, kept_b = _lstm(p["xb"][x[::-1]], p["hb"], True)
        states = np.concatenate([forward, backward[::-1]], axis=2)
        slope, moves = _crf_slopes(states @ p["out"] + p["bias"], y, p["next"])
        slope = (slope / rows).astype(np.float32)
        up = slope @ p["out"].T
        slopes = {"out": np.tensordot(states, slope, ([0, 1], [0, 1])), "bias": slope.sum(axis=(0, 1)),
                  "next": np.where(forbidden, 0, moves / rows)}
        for side, part, kept, order in (("f", up[:, :, :hidden], kept_f, x), ("b", up[::-1, :, hidden:], kept_b, x[::-1])):
            inputs, slopes["h" + side] = _lstm_slopes(part, kept, p["h" + side])
            seen = (order.reshape(-1, 1) == np.arange(n_symbols)).astype(np.float32)
            slopes["x" + side] = seen.T @ inputs.reshape(len(seen), -1)
        norm = np.sqrt(sum(float((s ** 2).sum()) for s in slopes.values()))
        for k, s in slopes.items():
            s = s * min(1.0, 5.0 / max(norm, 1e-9))
            mean[k] = 0.9 * mean[k] + 0.1 * s
            square[k] = 0.99 * square[k] + 0.01 * s ** 2
            p[k] = (p[k] + rate * min(1.0, 2 * (1 - step / (steps + 1))) * (mean[k] / (1 - 0.9 ** step))
                    / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return Tagger(p)
