"""A small gated recurrent network over words and their classes, in numpy.

A token's probability is that of its class times that within its class, each by
a softmax on the state. ``class_of`` gives each token's class, in ascending
order; without it, tokens are classes. Each token has an input vector of its own.

Documents are laid end to end on parallel lanes and read in windows. The state
is carried from window to window and starts anew with each document, so a
document's likelihood covers all of it. Training goes back through one window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN = 16
WINDOW = 32
MOST_LANES = 512
LEAST_WINDOWS = 200
RATE = 0.01


def initial(classes: int, log_prior: np.ndarray, log_share: np.ndarray | None = None) -> np.ndarray:
    """Weights in one vector. The outputs start at the classes' shares and the tokens' shares of their classes; one more input opens a document."""
    random = np.random.Generator(np.random.PCG64(11))
    tokens = classes if log_share is None else len(log_share)
    x = random.normal(0, 0.1, (tokens + 1, 3 * HIDDEN))
    u = random.normal(0, 1 / np.sqrt(HIDDEN), (HIDDEN, 3 * HIDDEN))
    within = [] if log_share is None else [np.zeros(tokens * HIDDEN), log_share]
    return np.concatenate([x.ravel(), u.ravel(), np.zeros(HIDDEN * classes), log_prior, *within]).astype(np.float32)


def _parts(weights: np.ndarray, classes: int, class_of: np.ndarray | None = None) -> list[np.ndarray]:
    """Views: input by token, recurrent, output, output bias, and within classes output and bias by token."""
    tokens = classes if class_of is None else len(class_of)
    shapes = [(tokens + 1, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, classes), (classes,)]
    shapes += [] if class_of is None else [(tokens, HIDDEN), (tokens,)]
    out, at = [], 0
    for shape in shapes:
        n = int(np.prod(shape))
        out.append(weights[at : at + n].reshape(shape))
        at += n
    return out


def _within(parts: list[np.ndarray], class_of: np.ndarray, states: np.ndarray, target: np.ndarray, share=None, grads=None):
    """The loss of each target among the tokens of its class and, with each one's ``share`` of the mean, the gradient by state."""
    out, level = parts[4:]
    flat, token = states.transpose(0, 2, 1).reshape(-1, HIDDEN), target.ravel()
    first = np.searchsorted(class_of, np.arange(class_of[-1] + 2))
    order = np.argsort(token, kind="stable")
    bounds = np.searchsorted(token[order], first)
    loss, back = np.zeros(len(token), dtype=flat.dtype), None if share is None else np.zeros_like(flat)
    for kind in np.flatnonzero((np.diff(first) > 1) & (np.diff(bounds) > 0)):
        some, at = slice(first[kind], first[kind + 1]), order[bounds[kind] : bounds[kind + 1]]
        read, chosen = flat[at], (np.arange(len(at)), token[at] - first[kind])
        chances = read @ out[some].T
        chances += level[some]
        np.exp(chances, out=chances)
        total = chances.sum(axis=1)
        loss[at] = np.log(total / chances[chosen])
        if share is not None:
            weight = share.ravel()[at]
            chances *= (weight / total)[:, None]
            chances[chosen] -= weight
            grads[4][some] += chances.T @ read
            grads[5][some] += chances.sum(axis=0)
            back[at] = chances @ out[some]
    shape = (*target.shape, HIDDEN)
    return loss.reshape(target.shape), None if share is None else back.reshape(shape).transpose(0, 2, 1)


def _lanes(lengths: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's lane and start, the longest first to the emptiest lane."""
    heap = [(0, lane) for lane in range(lanes)]
    lane_of, start = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        used, lane = heap[0]
        lane_of[i], start[i] = lane, used
        heapq.heapreplace(heap, (used + int(lengths[i]), lane))
    return lane_of, start


def windows(tokens: np.ndarray, lengths: np.ndarray, kinds: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(before, target, document)`` for each window, time by lanes; the document is -1 where a lane is empty.

    ``kinds`` is the number of different tokens, and stands before a document's first.

    Empty lanes are left out of later windows, so one long document doesn't drag the others along.
    """
    lanes = int(max(1, min(MOST_LANES, len(tokens) // (WINDOW * LEAST_WINDOWS), len(lengths))))
    lane_of, start = _lanes(lengths, lanes)
    ends = np.zeros(lanes, dtype=np.int64)
    np.maximum.at(ends, lane_of, start + lengths)
    rank = np.empty(lanes, dtype=np.int64)
    by_end = np.argsort(-ends, kind="stable")
    rank[by_end] = np.arange(lanes)
    ends = ends[by_end]
    # The stream: all tokens of lane 0, then of lane 1, and so on.
    order = np.lexsort((start, rank[lane_of]))
    sizes = lengths[order]
    first = np.cumsum(lengths) - lengths
    opens = np.cumsum(sizes) - sizes
    stream = tokens[np.arange(int(sizes.sum())) - np.repeat(opens - first[order], sizes)]
    document = np.repeat(order.astype(np.int32), sizes)
    before = np.empty_like(stream)
    before[1:] = stream[:-1]
    before[opens[sizes > 0]] = kinds
    lane_start = np.cumsum(ends) - ends
    for t in range(0, int(ends[0]) if lanes else 0, WINDOW):
        live = int(np.searchsorted(-ends, -t, side="left"))
        steps = np.arange(t, min(t + WINDOW, int(ends[0])))[:, None]
        inside = steps < ends[None, :live]
        at = np.where(inside, lane_start[None, :live] + steps, 0)
        yield before[at], stream[at], np.where(inside, document[at], -1)


class _Window:
    """One window read forwards. Arrays hold units by lanes, so that each gate is one block of memory."""

    def __init__(self, parts: list[np.ndarray], before: np.ndarray, target: np.ndarray, state: np.ndarray, classes: int):
        x, u, out, bias = parts[:4]
        (inputs, turned, read_out), level = (np.ascontiguousarray(w.T) for w in (x, u, out)), bias[:, None]
        ones, lanes = np.ones(classes, dtype=state.dtype), np.arange(before.shape[1])
        self.kept = (before != len(x) - 1).astype(state.dtype)
        self.steps, self.chances = [], []
        self.loss = np.empty(before.shape, dtype=state.dtype)
        for t in range(len(before)):
            h = state * self.kept[t]
            a = turned @ h
            given = inputs[:, before[t]]
            gates = a[: 2 * HIDDEN] + given[: 2 * HIDDEN]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            z, r = gates[:HIDDEN], gates[HIDDEN:]
            new = r * a[2 * HIDDEN :]
            new += given[2 * HIDDEN :]
            np.tanh(new, out=new)
            state = z * (h - new)
            state += new
            # States are below 1 and the weights small, so this cannot overflow.
            chances = read_out @ state
            chances += level
            np.exp(chances, out=chances)
            total = ones @ chances
            self.loss[t] = np.log(total / chances[target[t], lanes])
            self.steps.append((h, a, z, r, new, state))
            self.chances.append((chances, total))
        self.state = state


def log_likelihood(
    weights: np.ndarray, classes: int, tokens: np.ndarray, lengths: np.ndarray, class_of: np.ndarray | None = None
) -> np.ndarray:
    """The natural log probability of each document's tokens."""
    parts, sums = _parts(weights, classes, class_of), np.zeros(len(lengths) + 1)
    state = np.zeros((HIDDEN, MOST_LANES), dtype=weights.dtype)
    for before, target, document in windows(tokens, lengths, len(parts[0]) - 1):
        kinds = target if class_of is None else class_of[target]
        read = _Window(parts, before, kinds, state[:, : before.shape[1]], classes)
        state, loss = read.state, read.loss
        if class_of is not None:
            loss = loss + _within(parts, class_of, np.stack([step[-1] for step in read.steps]), target)[0]
        sums -= np.bincount(document.ravel() + 1, weights=loss.ravel(), minlength=len(sums))
    return sums[1:]


class Trainer:
    """Adam over windows of documents."""

    def __init__(self, weights: np.ndarray, classes: int, class_of: np.ndarray | None = None):
        self.weights, self.classes, self.class_of, self.steps, self.seen = weights.copy(), classes, class_of, 0, 0
        self.mean, self.square = np.zeros_like(weights), np.zeros_like(weights)

    def gradient(self, before: np.ndarray, target: np.ndarray, used: np.ndarray, state: np.ndarray):
        """``(state, loss, gradient)`` of the mean loss over one window."""
        parts = _parts(self.weights, self.classes, self.class_of)
        _, u, out = parts[:3]
        kinds_of = target if self.class_of is None else self.class_of[target]
        read = _Window(parts, before, kinds_of, state, self.classes)
        n, lanes = max(1, int(used.sum())), np.arange(before.shape[1])
        share = used.astype(state.dtype) / n
        grad = np.zeros_like(self.weights)
        grads = _parts(grad, self.classes, self.class_of)
        g_x, g_u, g_out, g_bias = grads[:4]
        loss, by_word = read.loss, None
        if self.class_of is not None:
            more, by_word = _within(parts, self.class_of, np.stack([step[-1] for step in read.steps]), target, share, grads)
            loss = loss + more
        g_given = np.empty((len(before), before.shape[1], 3 * HIDDEN), dtype=state.dtype)
        later = np.zeros_like(state)
        for t in range(len(before) - 1, -1, -1):
            h, a, z, r, new, after = read.steps[t]
            error, total = read.chances[t]
            error *= share[t] / total
            error[kinds_of[t], lanes] -= share[t]
            g_out += after @ error.T
            g_bias += error.sum(axis=1)
            d = out @ error
            d += later
            if by_word is not None:
                d += by_word[t]
            d_new = d * (1 - z) * (1 - new * new)
            d_a = np.empty_like(a)
            d_a[:HIDDEN] = d * (h - new) * z * (1 - z)
            d_a[HIDDEN : 2 * HIDDEN] = d_new * a[2 * HIDDEN :] * r * (1 - r)
            d_a[2 * HIDDEN :] = d_new
            g_given[t] = d_a.T
            d_a[2 * HIDDEN :] *= r
            g_u += h @ d_a.T
            later = d * z
            later += u @ d_a
            later *= read.kept[t]
        order = np.argsort(before.ravel(), kind="stable")
        kinds, firsts = np.unique(before.ravel()[order], return_index=True)
        g_x[kinds] = np.add.reduceat(g_given.reshape(-1, 3 * HIDDEN)[order], firsts, axis=0)
        return read.state, float((loss * share).sum()), grad

    def learn(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        state = np.zeros((HIDDEN, MOST_LANES), dtype=self.weights.dtype)
        for before, target, document in windows(tokens, lengths, self.classes if self.class_of is None else len(self.class_of)):
            state, _, grad = self.gradient(before, target, document >= 0, state[:, : before.shape[1]])
            grad *= min(1.0, 1.0 / (float(np.sqrt((grad * grad).sum())) + 1e-9))
            self.steps += 1
            self.mean += 0.1 * (grad - self.mean)
            self.square += 0.01 * (grad * grad - self.square)
            up, down = self.mean / (1 - 0.9**self.steps), self.square / (1 - 0.99**self.steps)
            self.weights -= np.float32(RATE) * up / (np.sqrt(down) + np.float32(1e-6))
            self.seen += int((document >= 0).sum())
