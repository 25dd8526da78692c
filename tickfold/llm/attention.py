"""A small causal self-attention model over units (numbered pieces of text), in numpy.

Units come in ``CLASSES`` classes of as many: the model first gives the class of the
next unit a probability, then the unit within its class, which takes a fraction
of the work of scoring every unit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

#: Units in a context window, and how far the next window begins after it.
WINDOW, STRIDE = 32, 24
WIDTH, HIDDEN = 16, 32
CLASSES = 32
UNITS = CLASSES * CLASSES
BATCH = 256
RATE = 0.01
#: Scores go no further from 0, so that no exponential is 0 or infinite.
MOST = 60

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 1) -> Weights:
    """Random weights; the unit after the last stands for the text's beginning."""
    random = np.random.Generator(np.random.PCG64(seed))
    shapes = {"unit": (UNITS + 1, WIDTH), "place": (WINDOW, WIDTH), "look": (WIDTH, 3 * WIDTH), "mix": (WIDTH, WIDTH), "up": (WIDTH, HIDDEN), "down": (HIDDEN, WIDTH),
              "class": (WIDTH, CLASSES), "member": (CLASSES, WIDTH, CLASSES)}
    weights = {name: random.normal(0, 0.3 if name == "unit" else shape[-2] ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()}
    return weights | {"up_bias": np.zeros(HIDDEN, np.float32), "class_bias": np.zeros(CLASSES, np.float32), "member_bias": np.zeros((CLASSES, CLASSES), np.float32)}


@dataclass
class _Pass:
    """What the backward pass needs of a forward pass."""

    x: np.ndarray
    look: np.ndarray
    seen: np.ndarray
    found: np.ndarray
    h: np.ndarray
    up: np.ndarray
    last: np.ndarray


_FUTURE = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)


def _sums(a: np.ndarray) -> np.ndarray:
    """Sums along the last axis, which stays; faster than numpy's for short rows."""
    return a @ np.ones((a.shape[-1], 1), a.dtype)


def _exponentials(scores: np.ndarray) -> np.ndarray:
    """Of ``scores`` that were brought between -MOST and MOST, in place."""
    np.minimum(np.maximum(scores, -MOST, out=scores), MOST, out=scores)
    return np.exp(scores)


def _forward(w: Weights, before: np.ndarray) -> _Pass:
    x = w["unit"][before] + w["place"]
    look = x @ w["look"]
    q, k, v = look[..., :WIDTH], look[..., WIDTH:2 * WIDTH], look[..., 2 * WIDTH:]
    seen = q @ k.transpose(0, 2, 1)
    seen *= np.float32(WIDTH ** -0.5)
    seen += _FUTURE
    np.exp(np.minimum(seen, MOST, out=seen), out=seen)
    seen /= _sums(seen)
    found = seen @ v
    h = x + found @ w["mix"]
    up = np.maximum(h @ w["up"] + w["up_bias"], 0)
    return _Pass(x, look, seen, found, h, up, h + up @ w["down"])


def _by_class(units: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """An order of ``units`` by class, and where each class lies in it."""
    classes = units // CLASSES
    order = np.argsort(classes.astype(np.int8), kind="stable")
    ends = np.cumsum(np.bincount(classes, minlength=CLASSES))
    return order, [slice(a, b) for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)]


def _log_share(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log of the share that column ``own`` of each row has of the row's exponentials."""
    total = _sums(_exponentials(scores))[:, 0]
    return scores[np.arange(len(own)), own] - np.log(total)


def log_probabilities(w: Weights, windows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural logs of the probability of the units in ``windows`` (n, WINDOW + 1) from place ``first``
    of each window on, one after another, given those before them in the window."""
    last = _forward(w, windows[:, :-1]).last
    wanted = np.arange(WINDOW) >= first[:, None]
    rows, units = last[wanted], windows[:, 1:][wanted]
    found = _log_share(rows @ w["class"] + w["class_bias"], units // CLASSES)
    order, parts = _by_class(units)
    rows, members = rows[order], units[order] % CLASSES
    within = np.concatenate([_log_share(rows[p] @ w["member"][c] + w["member_bias"][c], members[p]) for c, p in enumerate(parts) if p.stop > p.start])
    found[order] += within
    return found


def _gradients(w: Weights, windows: np.ndarray) -> Weights:
    """Of the mean negative log probability of a batch."""
    before, units = windows[:, :-1], windows[:, 1:].ravel()
    p = _forward(w, before)
    flat = lambda a: a.reshape(-1, a.shape[-1])
    rows = flat(p.last)

    def error(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
        scores = _exponentials(scores)
        scores /= _sums(scores)
        scores[np.arange(len(own)), own] -= 1
        return scores / np.float32(len(units))

    off = error(rows @ w["class"] + w["class_bias"], units // CLASSES)
    g = {"class": rows.T @ off, "class_bias": off.sum(0), "member": np.zeros_like(w["member"]), "member_bias": np.zeros_like(w["member_bias"])}
    d_last = off @ w["class"].T
    order, parts = _by_class(units)
    for c, part in enumerate(parts):
        at = order[part]
        off = error(rows[at] @ w["member"][c] + w["member_bias"][c], units[at] % CLASSES)
        g["member"][c], g["member_bias"][c] = rows[at].T @ off, off.sum(0)
        d_last[at] += off @ w["member"][c].T
    d_last = d_last.reshape(p.last.shape)
    g |= {"down": flat(p.up).T @ flat(d_last)}
    d_up = (d_last @ w["down"].T) * (p.up > 0)
    g |= {"up": flat(p.h).T @ flat(d_up), "up_bias": flat(d_up).sum(0)}
    d_h = d_last + d_up @ w["up"].T
    g["mix"] = flat(p.found).T @ flat(d_h)
    d_found = d_h @ w["mix"].T
    q, k, v = p.look[..., :WIDTH], p.look[..., WIDTH:2 * WIDTH], p.look[..., 2 * WIDTH:]
    d_seen = d_found @ v.transpose(0, 2, 1)
    d_seen = p.seen * (d_seen - (d_seen * p.seen).sum(-1, keepdims=True)) * np.float32(WIDTH ** -0.5)
    d_look = np.concatenate([d_seen @ k, d_seen.transpose(0, 2, 1) @ q, p.seen.transpose(0, 2, 1) @ d_found], -1)
    g["look"] = flat(p.x).T @ flat(d_look)
    d_x = d_h + d_look @ w["look"].T
    g["place"] = d_x.sum(0)
    g["unit"] = np.zeros_like(w["unit"])
    order = np.argsort(before.ravel(), kind="stable")
    used, starts = np.unique(before.ravel()[order], return_index=True)
    g["unit"][used] = np.add.reduceat(flat(d_x)[order], starts)
    return g


def trained(windows: np.ndarray, steps: int, counts: np.ndarray, seed: int = 1) -> Weights:
    """Weights fitted to ``windows`` (n, WINDOW + 1) by Adam, in random batches.

    They start from the ``counts`` of the units, none of which is 0.
    """
    w = new_weights(seed)
    by_class = counts.reshape(CLASSES, CLASSES)
    w["class_bias"] = np.log(by_class.sum(1) / counts.sum()).astype(np.float32)
    w["member_bias"] = np.log(by_class / by_class.sum(1, keepdims=True)).astype(np.float32)
    if not len(windows):
        return w | {name: np.zeros_like(w[name]) for name in ("class", "member")}
    random = np.random.Generator(np.random.PCG64(seed))
    batches = (windows[random.integers(len(windows), size=BATCH)] for _ in range(steps))
    return descended(w, batches, lambda step: RATE * min(1, step / 50, 3 * (1 - step / (steps + 1))))


def descended(w: Weights, batches: Iterable[np.ndarray], rate: Callable[[int], float]) -> Weights:
    """``w`` after a step of Adam for each batch of windows, at the ``rate`` of its number; smaller batches count less."""
    w = {k: v.copy() for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step, batch in enumerate(batches, 1):
        g, size = _gradients(w, batch), rate(step) * len(batch) / BATCH
        for k in w:
            mean[k] += 0.1 * (g[k] - mean[k])
            square[k] += 0.01 * (g[k] ** 2 - square[k])
            w[k] -= np.float32(size) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return w


def windows_of(units: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """Windows over one text's ``units``, each ``stride`` after the last, and the place from which each scores.

    Every unit is scored once: the first window scores all of its units, later
    ones only those that no window before them held.  Short ones are filled up
    with unit 0, which nothing before it sees.
    """
    n = len(units)
    count = 1 + max(0, -(-(n - WINDOW) // stride))
    line = np.zeros((count - 1) * stride + WINDOW + 1, dtype=np.int32)
    line[0], line[1:n + 1] = UNITS, units
    first = np.full(count, WINDOW - stride)
    first[0] = 0
    return np.lib.stride_tricks.sliding_window_view(line, WINDOW + 1)[::stride], first
