"""A small gated recurrent network over token numbers, with a class-factored softmax, in numpy.

Token numbers below ``frequent`` are words with a probability of their own: a class (number //
``CLASS_SIZE``) times the word within it.  A number from ``frequent`` on is a whole class of rare
words.  Number 0 ends a text; as an input it starts one, and the state begins at zero.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 32
CLASS_SIZE = 64
#: Steps back that gradients flow, and texts trained side by side.
WINDOW, LANES = 16, 64
RATE = 0.08
#: States collected before the output layer looks at them.
OUTPUT_ROWS = 1 << 14
#: Rows whose class probabilities fit in a processor's cache.
CACHED_ROWS = 1 << 9

Network = dict[str, np.ndarray]


def new_network(counts: np.ndarray, frequent: int) -> Network:
    """A network that knows the token ``counts`` and nothing of order yet."""
    random = np.random.default_rng(11)
    words = counts[:frequent].reshape(-1, CLASS_SIZE) + 1e-6
    classes = np.r_[words.sum(axis=1), counts[frequent:] + 1e-6]
    small = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    return {
        "input": small(len(counts), 3 * HIDDEN),
        "state": small(HIDDEN, 3 * HIDDEN),
        "classes": np.zeros((HIDDEN, len(classes)), np.float32),
        "class_bias": np.log(classes / classes.sum()).astype(np.float32),
        "words": np.zeros((len(words), HIDDEN, CLASS_SIZE), np.float32),
        "word_bias": np.log(words / words.sum(axis=1, keepdims=True)).astype(np.float32),
    }


def _exp(x: np.ndarray) -> np.ndarray:
    """About exp(x) for x up to 0, in place: (1 + x / 256) ** 256 by squaring, which numpy does twice
    as fast.  A softmax divides by the sum of the same values, so its probabilities still add to 1."""
    x *= np.float32(1 / 256)
    x += 1
    np.maximum(x, 0.8, out=x)
    for _ in range(8):
        np.multiply(x, x, out=x)
    return x


def _gate(x: np.ndarray) -> np.ndarray:
    """A piecewise linear sigmoid, in place."""
    x *= np.float32(0.25)
    x += np.float32(0.5)
    return np.clip(x, 0, 1, out=x)


def _step(net: Network, tokens: np.ndarray, state: np.ndarray):
    """One time step for several texts: gates, candidate, what the candidate took, new state."""
    given = net["input"][tokens]
    carried = state @ net["state"]
    gates = given[:, : 2 * HIDDEN]
    gates += carried[:, : 2 * HIDDEN]
    gates = _gate(np.ascontiguousarray(gates))
    update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    recalled = carried[:, 2 * HIDDEN :]
    candidate = np.tanh(given[:, 2 * HIDDEN :] + reset * recalled)
    return update, reset, recalled, candidate, candidate + update * (state - candidate)


def _inside(gate: np.ndarray) -> np.ndarray:
    """Slope of ``_gate`` where it gave these values."""
    return np.float32(0.25) * ((gate > 0) & (gate < 1))


def _softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities per row, in place."""
    x -= x.max(axis=1, keepdims=True)
    x = _exp(x)
    x *= 1 / x.sum(axis=1, keepdims=True)
    return x


def _by_class(targets: np.ndarray, frequent: int):
    """(class, rows) of the targets that are frequent words."""
    classes = np.minimum(targets, frequent) // CLASS_SIZE
    order = np.argsort(classes.astype(np.uint16), kind="stable")
    cuts = np.searchsorted(classes[order], np.arange(frequent // CLASS_SIZE + 1))
    return [(c, order[a:b]) for c, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]


def _class_of(targets: np.ndarray, frequent: int) -> np.ndarray:
    return np.where(targets < frequent, targets // CLASS_SIZE, targets - frequent + frequent // CLASS_SIZE)


def log_probabilities(net: Network, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probability of each target after its state."""
    frequent = net["word_bias"].size
    classes, out = _class_of(targets, frequent), np.empty(len(targets), np.float32)
    for first in range(0, len(targets), CACHED_ROWS):
        part = slice(first, first + CACHED_ROWS)
        chances = _softmax(states[part] @ net["classes"] + net["class_bias"])
        out[part] = chances[np.arange(len(chances)), classes[part]]
    for c, rows in _by_class(targets, frequent):
        words = _softmax(states[rows] @ net["words"][c] + net["word_bias"][c])
        out[rows] *= words[np.arange(len(rows)), targets[rows] % CLASS_SIZE]
    return np.log(out.astype(float))


def score_texts(net: Network, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log probability of each whole text ``tokens[starts[i]:starts[i] + sizes[i]]``, ends included.

    All texts advance together, the longest first, and each carries its state from its first token
    to its last; the output layer takes the states a window at a time."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    total = np.zeros(len(sizes))
    state = np.zeros((len(sizes), HIDDEN), np.float32)
    inputs = np.zeros(len(sizes), tokens.dtype)
    held, rows = [], 0

    def settle():
        if held:
            states, targets, texts = (np.concatenate(x) for x in zip(*held, strict=True))
            total[:] += np.bincount(texts, log_probabilities(net, states, targets), len(total))
            held.clear()

    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    texts = np.arange(len(sizes))
    for step, n in enumerate(alive.tolist()):
        state = _step(net, inputs[:n], state[:n])[-1]
        inputs = tokens[starts[:n] + step]
        held.append((state, inputs, texts[:n]))
        rows += n
        if rows >= OUTPUT_ROWS:
            settle()
            rows = 0
    settle()
    out = np.empty(len(sizes))
    out[order] = total
    return out


def _learn(net: Network, squares: Network, name: str, grad: np.ndarray, at=slice(None)) -> None:
    """One Adagrad step for a parameter, or for some rows of it."""
    seen = squares[name][at] + grad * grad
    squares[name][at] = seen
    net[name][at] -= RATE * grad / np.sqrt(seen)


def train(net: Network, tokens: np.ndarray) -> Network:
    """Train a copy of ``net`` on texts that stand end to end, by truncated backpropagation."""
    net = {k: v.copy() for k, v in net.items()}
    squares = {k: np.full_like(v, 1e-2) for k, v in net.items()}
    frequent = net["word_bias"].size
    lanes = max(1, min(LANES, len(tokens) // WINDOW))
    length = len(tokens) // lanes
    if not length:
        return net
    lines = tokens[: lanes * length].reshape(lanes, length)
    before = np.c_[np.r_[0, lines[:-1, -1]], lines[:, :-1]]
    state = np.zeros((lanes, HIDDEN), np.float32)
    for first in range(0, length, WINDOW):
        inputs, targets = before[:, first : first + WINDOW].T, lines[:, first : first + WINDOW].T
        past, steps = [], []
        for now in inputs:
            state = state * (now != 0)[:, None]
            past.append(state)
            steps.append(_step(net, now, state))
            state = steps[-1][-1]
        states, goal = np.concatenate([s[-1] for s in steps]), targets.ravel()
        scale = np.float32(1 / lanes)

        slope = _softmax(states @ net["classes"] + net["class_bias"])
        slope[np.arange(len(goal)), _class_of(goal, frequent)] -= 1
        slope *= scale
        into = slope @ net["classes"].T
        _learn(net, squares, "classes", states.T @ slope)
        _learn(net, squares, "class_bias", slope.sum(axis=0))
        for c, rows in _by_class(goal, frequent):
            slope = _softmax(states[rows] @ net["words"][c] + net["word_bias"][c])
            slope[np.arange(len(rows)), goal[rows] % CLASS_SIZE] -= 1
            slope *= scale
            into[rows] += slope @ net["words"][c].T
            _learn(net, squares, "words", states[rows].T @ slope, c)
            _learn(net, squares, "word_bias", slope.sum(axis=0), c)

        into = into.reshape(len(steps), lanes, HIDDEN)
        given = np.empty((len(steps), lanes, 3 * HIDDEN), np.float32)
        recurrent, back = np.zeros_like(net["state"]), np.zeros_like(state)
        for t in range(len(steps) - 1, -1, -1):
            update, reset, recalled, candidate, _ = steps[t]
            back = back + into[t]
            slope = given[t]
            slope[:, :HIDDEN] = back * (past[t] - candidate) * _inside(update)
            new = back * (1 - update) * (1 - candidate * candidate)
            slope[:, HIDDEN : 2 * HIDDEN] = new * recalled * _inside(reset)
            slope[:, 2 * HIDDEN :] = new * reset
            recurrent += past[t].T @ slope
            back = (back * update + slope @ net["state"].T) * (inputs[t] != 0)[:, None]
            slope[:, 2 * HIDDEN :] = new
        _learn(net, squares, "state", np.clip(recurrent, -5, 5))
        order = np.argsort(inputs.ravel(), kind="stable")
        numbers, cuts = np.unique(inputs.ravel()[order], return_index=True)
        _learn(net, squares, "input", np.add.reduceat(given.reshape(-1, 3 * HIDDEN)[order], cuts, axis=0), numbers)
    return net
