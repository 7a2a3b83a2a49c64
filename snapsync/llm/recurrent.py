"""A gated recurrent language model in numpy, with a class-factored softmax over words.

Token ids below ``N_COMMON`` are common words, ``CLASS_SIZE`` to a class; every other word is known by the
spelling class of its ending only, and ids from ``N_COMMON`` on are these classes.  A word's probability
is that of its class, times its share in the class.  Shares inside ending classes are counts, which live
outside this module.

Documents run side by side in lanes, one token per step.  A window of steps is trained at a time
(truncated backpropagation), and the state is carried on into the next window, so a document is scored
from its first to its last token whatever its length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN = 24
CLASS_SIZE = 64
N_CLASSES = 16
N_COMMON = CLASS_SIZE * N_CLASSES
N_ENDINGS = 32
START = N_COMMON + N_ENDINGS  # input before the first token of a document
LANES = 512
STEPS = 12  # steps of a window

SHAPES = {"inputs": (START + 1, 3 * HIDDEN), "recurrent": (HIDDEN, 3 * HIDDEN),
          "to_class": (HIDDEN, N_CLASSES + N_ENDINGS), "class_bias": (N_CLASSES + N_ENDINGS,),
          "to_word": (N_CLASSES, HIDDEN, CLASS_SIZE), "word_bias": (N_CLASSES, CLASS_SIZE)}
Weights = dict[str, np.ndarray]


def initial_weights(counts: np.ndarray) -> Weights:
    """Small random weights, and biases that reproduce the token counts (``START`` of them)."""
    random = np.random.default_rng(0)
    weights = {k: random.normal(0, 0.1, shape).astype(np.float32) for k, shape in SHAPES.items()}
    words = counts[:N_COMMON].reshape(N_CLASSES, CLASS_SIZE).astype(float)
    weights["word_bias"] = np.log((words + 1e-3) / (words + 1e-3).sum(axis=1, keepdims=True)).astype(np.float32)
    mass = np.concatenate([words.sum(axis=1), counts[N_COMMON:]]) + 1e-2
    weights["class_bias"] = np.log(mass / mass.sum()).astype(np.float32)
    weights["to_class"] *= 0.1
    weights["to_word"] *= 0.1
    return weights


def flatten(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[k].ravel() for k in SHAPES])


def unflatten(values: np.ndarray) -> Weights:
    out, at = {}, 0
    for k, shape in SHAPES.items():
        n = int(np.prod(shape))
        out[k] = values[at:at + n].reshape(shape).copy()
        at += n
    return out


class Lanes:
    """Whole documents dealt to lanes of similar length; the longest lanes come first."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        lengths = np.diff(bounds)
        free = [(0, lane) for lane in range(min(LANES, len(lengths)))]
        lane_of = np.zeros(len(lengths), np.int64)
        for doc in np.argsort(-lengths, kind="stable").tolist():
            filled, lane = free[0]
            lane_of[doc] = lane
            heapq.heapreplace(free, (filled + int(lengths[doc]), lane))
        totals = np.bincount(lane_of, lengths, len(free)).astype(np.int64)
        place = np.empty(len(free), np.int64)
        place[np.argsort(-totals, kind="stable")] = np.arange(len(free))
        docs = np.argsort(place[lane_of], kind="stable")
        own = lengths[docs]
        # Places of the tokens in ``ids``, lane after lane.
        self.order = np.repeat(bounds[:-1][docs] - (np.cumsum(own) - own), own) + np.arange(len(ids))
        self.lengths = -np.sort(-totals)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before = np.empty(len(ids), np.int64)
        before[1:] = ids[:-1]
        before[bounds[:-1]] = START
        self.targets, self.inputs = ids[self.order], before[self.order]

    def windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of a window's tokens, step after step, and how many lanes each step has."""
        for first in range(0, int(self.lengths[0]), STEPS):
            steps = np.arange(first, min(first + STEPS, int(self.lengths[0])))
            active = np.searchsorted(-self.lengths, -steps, "left")
            yield np.concatenate([self.starts[:n] + step for step, n in zip(steps.tolist(), active.tolist())]), active


def _run(weights: Weights, inputs: np.ndarray, active: np.ndarray, state: np.ndarray, keep: bool):
    """States after all steps of a window (a column for each token, step after step), the last step's
    states, and what backpropagation needs."""
    drive = np.ascontiguousarray(weights["inputs"][inputs].T)
    turned = weights["recurrent"].T.copy()
    for gates in (drive[:2 * HIDDEN], turned[:2 * HIDDEN]):
        gates *= np.float32(0.5)  # a logistic gate is a tanh of half its input
    states, kept, h, end = np.empty((HIDDEN, len(inputs)), np.float32), [], state, 0
    for n in active.tolist():
        here = slice(end, end + n)
        end += n
        h = h[:, :n] * (inputs[here] != START)
        pull = turned @ h
        gates, candidate = pull[:2 * HIDDEN], pull[2 * HIDDEN:]
        gates += drive[:2 * HIDDEN, here]
        np.tanh(gates, out=gates)
        gates += np.float32(1)
        gates *= np.float32(0.5)
        update, reset = gates[:HIDDEN], gates[HIDDEN:]
        new = reset * candidate
        new += drive[2 * HIDDEN:, here]
        np.tanh(new, out=new)
        if keep:
            kept.append((h, update, reset, candidate, new))
        h = h + update * (new - h)
        states[:, here] = h
    return states, h, kept


def _columns(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The columns of ``values`` in another order; whole rows of the transposed array are moved."""
    return np.take(np.ascontiguousarray(values.T), order, axis=0).T


def _softmax(states: np.ndarray, matrix: np.ndarray, bias: np.ndarray, chosen: np.ndarray, learning: bool):
    """Log-probability of each column's choice and, when ``learning``, the error of all choices."""
    shares = matrix.T @ states
    shares += bias[:, None]
    at = np.arange(len(chosen))
    own = shares[chosen, at]
    np.exp(shares, out=shares)  # weights are bounded, so this cannot overflow
    total = np.ones(len(shares), np.float32) @ shares
    if learning:
        shares *= 1 / total
        shares[chosen, at] -= 1
    return own - np.log(total), shares


def _outputs(weights: Weights, states: np.ndarray, targets: np.ndarray, gradients: Weights | None):
    """Natural log-probability of each target; with ``gradients``, also fills these and returns the states'."""
    own = np.where(targets < N_COMMON, targets // CLASS_SIZE, targets - N_COMMON + N_CLASSES)
    # Tokens of a class stand side by side.
    order = np.argsort(own.astype(np.int16), kind="stable")
    own, targets, states = own[order], targets[order], _columns(states, order)
    cuts = np.searchsorted(own, np.arange(N_CLASSES + 1)).tolist()
    learning, back = gradients is not None, None
    logs, error = _softmax(states, weights["to_class"], weights["class_bias"], own, learning)
    if learning:
        gradients["to_class"], gradients["class_bias"] = states @ error.T, error.sum(axis=1)
        gradients["to_word"], gradients["word_bias"] = (np.zeros(SHAPES[k], np.float32) for k in ("to_word", "word_bias"))
        errors = weights["to_class"] @ error
    for k, (first, last) in enumerate(zip(cuts, cuts[1:])):
        if first == last:
            continue
        inside = states[:, first:last]
        more, error = _softmax(inside, weights["to_word"][k], weights["word_bias"][k], targets[first:last] % CLASS_SIZE, learning)
        logs[first:last] += more
        if learning:
            gradients["to_word"][k], gradients["word_bias"][k] = inside @ error.T, error.sum(axis=1)
            errors[:, first:last] += weights["to_word"][k] @ error
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    if learning:
        back = np.ascontiguousarray(_columns(errors, place))
    return logs[place], back


def _backward(weights: Weights, inputs: np.ndarray, kept: list, back: np.ndarray, gradients: Weights) -> None:
    """Gradients of the recurrent part, from the last step of the window to its first."""
    # Errors of both gates, of the candidate's recurrent part and of the candidate.
    errors = np.empty((4 * HIDDEN, len(inputs)), np.float32)
    end, carry = len(inputs), np.zeros((HIDDEN, 0), np.float32)
    for h, update, reset, candidate, new in reversed(kept):
        here = slice(end - h.shape[1], end)
        end = here.start
        d, own = back[:, here], errors[:, here]
        d[:, :carry.shape[1]] += carry
        passed = d * update
        d -= passed
        d_new = passed * (1 - new * new)
        own[3 * HIDDEN:] = d_new
        passed *= new - h
        np.multiply(passed, 1 - update, out=own[:HIDDEN])
        d_new *= reset
        own[2 * HIDDEN:3 * HIDDEN] = d_new
        d_new *= candidate
        np.multiply(d_new, 1 - reset, out=own[HIDDEN:2 * HIDDEN])
        carry = weights["recurrent"] @ own[:3 * HIDDEN]
        carry += d
        carry[:, inputs[here] == START] = 0
    gradients["recurrent"] = np.concatenate([k[0] for k in kept], axis=1) @ errors[:3 * HIDDEN].T
    order = np.argsort(inputs.astype(np.int16), kind="stable")
    x = inputs[order]
    first = np.flatnonzero(np.diff(x, prepend=-1))
    errors[2 * HIDDEN:3 * HIDDEN] = errors[3 * HIDDEN:]
    gradients["inputs"] = np.zeros(SHAPES["inputs"], np.float32)
    gradients["inputs"][x[first]] = np.add.reduceat(_columns(errors[:3 * HIDDEN], order).T, first, axis=0)


class Trainer:
    """Adam over windows; ``weights`` are changed in place."""

    def __init__(self, weights: Weights, rate: float = 0.01):
        self.weights, self.rate, self.turn, self.tokens = weights, rate, 0, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def learn(self, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Go once through some documents; document i is ``ids[bounds[i]:bounds[i + 1]]``, never empty."""
        lanes = Lanes(ids, bounds)
        state = np.zeros((HIDDEN, len(lanes.lengths)), np.float32)
        for places, active in lanes.windows():
            inputs, gradients = lanes.inputs[places], {}
            states, state, kept = _run(self.weights, inputs, active, state, True)
            _, back = _outputs(self.weights, states, lanes.targets[places], gradients)
            _backward(self.weights, inputs, kept, back, gradients)
            self._step(gradients, len(places))
        self.tokens += len(ids)

    def _step(self, gradients: Weights, n: int) -> None:
        self.turn += 1
        # Windows with few lanes left say little and move the weights little.
        rate = self.rate * min(1.0, n / 1000) / np.sqrt(1 + self.turn / 100)
        for k, g in gradients.items():
            g = g / np.float32(n)
            self.mean[k] += np.float32(0.1) * (g - self.mean[k])
            self.square[k] += np.float32(0.01) * (g * g - self.square[k])
            step = self.mean[k] / (np.sqrt(self.square[k] / np.float32(1 - 0.99 ** self.turn)) + np.float32(1e-6))
            self.weights[k] -= np.float32(rate / (1 - 0.9 ** self.turn)) * step
        for k in ("to_class", "to_word"):
            np.clip(self.weights[k], -2, 2, out=self.weights[k])


def log_probabilities(weights: Weights, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Natural log-probability of every token, given all tokens before it in its document."""
    out = np.zeros(len(ids))
    if not len(ids):
        return out
    lanes = Lanes(ids, bounds)
    state = np.zeros((HIDDEN, len(lanes.lengths)), np.float32)
    for places, active in lanes.windows():
        states, state, _ = _run(weights, lanes.inputs[places], active, state, False)
        out[lanes.order[places]], _ = _outputs(weights, states, lanes.targets[places], None)
    return out
