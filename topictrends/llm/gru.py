"""A small gated recurrent language model in numpy with a class-factored output.

Token ids 0 .. classes * width - 1 are words, grouped into classes of `width`;
one more id stands for every other word and is a class of its own. Id 0 ends a text
and is also the input before its first word.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

Params = dict[str, np.ndarray]


def new_model(classes: int, width: int, hidden: int, seed: int = 0) -> Params:
    r = np.random.default_rng(seed)
    draw = lambda *shape: r.normal(0, 0.1, shape).astype(np.float32)
    return {
        "inputs": draw(classes * width + 1, 3 * hidden), "state": draw(hidden, 3 * hidden),
        "class_w": draw(hidden, classes + 1), "class_b": np.zeros(classes + 1, np.float32),
        "word_w": draw(classes, hidden, width), "word_b": np.zeros((classes, width), np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def run(p: Params, h: np.ndarray, x: np.ndarray, carry: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States after each step (steps, lanes, hidden), and the last; `carry` is 0 where a new text starts."""
    hidden = h.shape[1]
    states = np.empty((*x.shape, hidden), np.float32)
    inputs = p["inputs"][x]
    for t in range(len(x)):
        before = h * carry[t][:, None]
        a, b = inputs[t], before @ p["state"]
        gates = _sigmoid(a[:, : 2 * hidden] + b[:, : 2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(a[:, 2 * hidden :] + reset * b[:, 2 * hidden :])
        h = new + update * (before - new)
        states[t] = h
        if trace is not None:
            trace.append((before, update, reset, new, b[:, 2 * hidden :]))
    return states, h


def log_likelihood(p: Params, states: np.ndarray, y: np.ndarray, grads: Params | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each target, from its class and its place in the class.

    With `grads`, also adds the output layers' gradients and returns those of the states.
    """
    classes, _, width = p["word_w"].shape
    # In order of class, each class is one slice; words of the last class have no place in it.
    order = np.argsort(y // width, kind="stable")
    states, group, word = states[order], y[order] // width, y[order] % width
    cuts = np.searchsorted(group, np.arange(classes + 1))
    slices = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    at, placed = np.arange(len(y)), cuts[-1]
    class_scores = _log_softmax(states @ p["class_w"] + p["class_b"])
    logs = class_scores[at, group]
    word_scores = np.empty((placed, width), np.float32)
    for k, rows in slices:
        np.matmul(states[rows], p["word_w"][k], out=word_scores[rows])
    word_scores = _log_softmax(word_scores + p["word_b"][group[:placed]])
    logs[:placed] += word_scores[at[:placed], word[:placed]]
    out = np.empty_like(logs)
    out[order] = logs
    if grads is None:
        return out, None
    d = np.exp(class_scores)
    d[at, group] -= 1
    grads["class_w"] += states.T @ d
    grads["class_b"] += d.sum(axis=0)
    back = d @ p["class_w"].T
    d = np.exp(word_scores)
    d[at[:placed], word[:placed]] -= 1
    for k, rows in slices:
        grads["word_w"][k] += states[rows].T @ d[rows]
        grads["word_b"][k] += d[rows].sum(axis=0)
        back[rows] += d[rows] @ p["word_w"][k].T
    unsorted = np.empty_like(back)
    unsorted[order] = back
    return out, unsorted


class Part(NamedTuple):
    """One window of all lanes that reach it, as (steps, lanes); beyond a lane's end `known` is false."""

    at: np.ndarray
    known: np.ndarray
    x: np.ndarray
    y: np.ndarray
    carry: np.ndarray


class Lanes:
    """Texts laid end to end in up to `most` lanes of similar length, longest lane first.

    Only one window at a time is laid out, so a long text takes no more room than its tokens.
    With `longest`, longer texts are cut, and each part starts with an empty state.
    """

    def __init__(self, texts: list[np.ndarray], most: int, longest: int | None = None):
        step = longest or max(map(len, texts))
        parts = [(i, a, min(a + step, len(t))) for i, t in enumerate(texts) for a in range(0, len(t), step)]
        heap: list[tuple[int, int]] = [(0, lane) for lane in range(min(most, len(parts)))]
        content: list[list[tuple[int, int, int]]] = [[] for _ in heap]
        for part in sorted(parts, key=lambda part: part[1] - part[2]):
            used, lane = heapq.heappop(heap)
            content[lane].append(part)
            heapq.heappush(heap, (used + part[2] - part[1], lane))
        order = sorted(heap, reverse=True)
        self.lengths = np.array([used for used, _ in order])
        self.begins = np.cumsum(self.lengths) - self.lengths
        parts = [part for _, lane in order for part in content[lane]]
        self.y = np.concatenate([texts[i][a:b] for i, a, b in parts])
        self.x = np.concatenate([np.append(texts[i][a - 1] if a else 0, texts[i][a : b - 1]) for i, a, b in parts])
        sizes = np.array([b - a for _, a, b in parts])
        self.starts = np.cumsum(sizes) - sizes
        self.carry = np.ones(len(self.y), np.float32)
        self.carry[self.starts] = 0
        self.texts = np.array([i for i, _, _ in parts])

    def windows(self, steps: int) -> Iterator[Part]:
        for t in range(0, self.lengths[0], steps):
            time = np.arange(t, min(t + steps, self.lengths[0]))[:, None]
            lanes = int((self.lengths > t).sum())
            known = time < self.lengths[:lanes]
            at = np.where(known, self.begins[:lanes] + time, 0)
            yield Part(at, known, self.x[at], self.y[at], self.carry[at])


def score(p: Params, texts: list[np.ndarray], most_lanes: int = 256, window: int = 64) -> np.ndarray:
    """Natural log probability of each whole text; the state is carried from window to window."""
    if not texts:
        return np.zeros(0)
    lanes = Lanes(texts, most_lanes)
    h = np.zeros((len(lanes.lengths), p["state"].shape[0]), np.float32)
    logs = np.zeros(len(lanes.y))
    for part in lanes.windows(window):
        states, h = run(p, h[: part.x.shape[1]], part.x, part.carry)
        logs[part.at[part.known]], _ = log_likelihood(p, states[part.known], part.y[part.known])
    out = np.zeros(len(texts))
    out[lanes.texts] = np.add.reduceat(logs, lanes.starts)
    return out


def add_rows(total: np.ndarray, index: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of `total` that `index` names; rows may share one."""
    order = np.argsort(index, kind="stable")
    index = index[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(index) > 0]))
    total[index[first]] += np.add.reduceat(rows[order], first)


def train(
    p: Params, texts: list[np.ndarray], epochs: int = 3, most_lanes: int = 128, window: int = 16, rate: float = 0.01, longest: int = 4096
) -> Params:
    """Fit by truncated backpropagation through time with Adam steps, one for each window.

    Texts of more than `longest` tokens are learned in parts of that length, side by side.
    """
    if not texts:
        return p
    lanes = Lanes(texts, most_lanes, longest)
    hidden = p["state"].shape[0]
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        h = np.zeros((len(lanes.lengths), hidden), np.float32)
        for part in lanes.windows(window):
            trace: list[tuple] = []
            states, h = run(p, h[: part.x.shape[1]], part.x, part.carry, trace)
            grads = {k: np.zeros_like(v) for k, v in p.items()}
            back = np.zeros_like(states)
            _, back[part.known] = log_likelihood(p, states[part.known], part.y[part.known], grads)
            later = np.zeros_like(h)
            d_inputs, d_states = (np.empty((*part.x.shape, 3 * hidden), np.float32) for _ in range(2))
            for s in reversed(range(len(trace))):
                before, update, reset, new, from_state = trace[s]
                d = back[s] + later
                d_new = d * (1 - update) * (1 - new * new)
                d_inputs[s, :, :hidden] = d * (before - new) * update * (1 - update)
                d_inputs[s, :, hidden : 2 * hidden] = d_new * from_state * reset * (1 - reset)
                d_inputs[s, :, 2 * hidden :] = d_new
                d_states[s] = d_inputs[s]
                d_states[s, :, 2 * hidden :] *= reset
                later = (d * update + d_states[s] @ p["state"].T) * part.carry[s][:, None]
            add_rows(grads["inputs"], part.x.ravel(), d_inputs.reshape(-1, 3 * hidden))
            grads["state"] += np.concatenate([t[0] for t in trace]).T @ d_states.reshape(-1, 3 * hidden)
            step += 1
            n = max(1, int(part.known.sum()))
            for k, g in grads.items():
                g = np.clip(g / n, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return p
