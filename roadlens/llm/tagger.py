"""A character tagger: a bidirectional LSTM with conditional random field transitions, in NumPy."""

from __future__ import annotations

import numpy as np

# Characters that the tagger tells apart: these in lower case, digits as one, other letters and other signs.
SIGNS = "abcdefghijklmnopqrstuvwxyz0@.-+()[]_%/:,;=#*'\" \n"
OTHER_LETTER, OTHER_SIGN, PADDING = len(SIGNS), len(SIGNS) + 1, len(SIGNS) + 2
HIDDEN = 24
# Score of a step between tags that cannot follow each other.
NEVER = -30.0

Weights = dict[str, np.ndarray]


def sign_codes(text: str) -> np.ndarray:
    """The code of every character."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 256, _CODES[np.minimum(points, 255)], OTHER_LETTER)


def _codes() -> np.ndarray:
    codes = np.full(256, OTHER_SIGN)
    codes[0xC0:] = OTHER_LETTER
    for code, sign in enumerate(SIGNS):
        codes[[ord(sign), ord(sign.upper())]] = code
    codes[ord("0") : ord("9") + 1] = SIGNS.index("0")
    return codes


_CODES = _codes()


def tag_spans(tags: np.ndarray) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the spans in a row of tags: 0 is outside, 2k + 1 begins kind k, 2k + 2 goes on with it."""
    spans, start, kind = [], 0, -1
    for at, tag in enumerate([*tags.tolist(), 0]):
        if kind >= 0 and tag != 2 * kind + 2:
            spans.append((kind, start, at))
            kind = -1
        if tag % 2:
            start, kind = at, tag // 2
    return spans


def span_tags(spans: list[tuple[int, int, int]], size: int) -> np.ndarray:
    """The tags of (kind, start, end) spans; the reverse of :func:`tag_spans`."""
    tags = np.zeros(size, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def new_weights(kinds: int, draw: np.random.Generator) -> Weights:
    """Weights by part; those of the two directions lie side by side in each gate."""
    tags = 2 * kinds + 1

    def start(*shape: int) -> np.ndarray:
        return (draw.standard_normal(shape) / np.sqrt(HIDDEN)).astype(np.float32)

    # Gates in order: input, forget, output, candidate. Open forget gates let early errors reach far.
    bias = np.zeros((4, 2 * HIDDEN), np.float32)
    bias[1] = 1
    return {
        "signs": start(2, PADDING + 1, 4, HIDDEN),
        "memory": start(2 * HIDDEN, 8 * HIDDEN) * own_direction(),
        "bias": bias.ravel(),
        "emit": start(2 * HIDDEN, tags),
        "steps": np.zeros((tags, tags), np.float32),
    }


def own_direction() -> np.ndarray:
    """1 where a gate reads the memory of its own direction."""
    direction = np.arange(2 * HIDDEN) // HIDDEN
    return np.equal.outer(direction, np.tile(direction, 4)).astype(np.float32)


def possible_steps(tags: int) -> np.ndarray:
    """0 where the second tag can follow the first, else ``NEVER``: a span goes on only with its own kind."""
    first, second = np.indices((tags, tags))
    goes_on = (second > 0) & (second % 2 == 0)
    return np.where(goes_on & (first != second) & (first != second - 1), NEVER, 0).astype(np.float32)


def _forward(weights: Weights, codes: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Tag scores (time, row, tag) of (time, row) codes, and what the way back needs."""
    (time, rows), width = codes.shape, 2 * HIDDEN
    sums = np.empty((time, rows, 4, 2, HIDDEN), weights["signs"].dtype)
    sums[..., 0, :] = weights["signs"][0][codes]
    sums[..., 1, :] = weights["signs"][1][codes[::-1]]
    gates = sums.reshape(time, rows, 4 * width)
    gates += weights["bias"]
    cells, hidden, shown = np.zeros((3, time + 1, rows, width), gates.dtype)
    for t in range(time):
        z = gates[t]
        z += hidden[t] @ weights["memory"]
        # The logistic function is a stretched hyperbolic tangent.
        opening = z[:, : 3 * width]
        opening *= 0.5
        np.tanh(z, out=z)
        opening *= 0.5
        opening += 0.5
        cells[t + 1] = z[:, width : 2 * width] * cells[t] + z[:, :width] * z[:, 3 * width :]
        np.tanh(cells[t + 1], out=shown[t + 1])
        hidden[t + 1] = z[:, 2 * width : 3 * width] * shown[t + 1]
    seen = np.concatenate([hidden[1:, :, :HIDDEN], hidden[:0:-1, :, HIDDEN:]], axis=-1)
    return seen @ weights["emit"], {"gates": gates, "cells": cells, "hidden": hidden, "shown": shown, "seen": seen}


def _tag_gradients(scores: np.ndarray, steps: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of ``tags`` by scores and steps, from the forward-backward sums."""
    time, rows, n = scores.shape
    emit = np.exp(scores - scores.max(-1, keepdims=True))
    step = np.exp(steps)
    ahead, back, norm = np.empty_like(emit), np.ones_like(emit), np.empty((time, rows, 1), np.float32)
    for t in range(time):
        ahead[t] = emit[t] * (ahead[t - 1] @ step if t else 1)
        norm[t] = ahead[t].sum(-1, keepdims=True)
        ahead[t] /= norm[t]
    for t in range(time - 2, -1, -1):
        back[t] = (emit[t + 1] * back[t + 1] / norm[t + 1]) @ step.T
    by_score = ahead * back
    by_score /= by_score.sum(-1, keepdims=True)
    later = (emit[1:] * back[1:] / norm[1:]).reshape(-1, n)
    by_step = step * (ahead[:-1].reshape(-1, n).T @ later)
    np.add.at(by_step, (tags[:-1], tags[1:]), -1)
    np.put_along_axis(by_score, tags[..., None], np.take_along_axis(by_score, tags[..., None], -1) - 1, -1)
    return by_score, by_step


def _gradients(weights: Weights, codes: np.ndarray, tags: np.ndarray) -> Weights:
    """Gradients of the mean loss of (time, row) windows by every weight."""
    (time, rows), width = codes.shape, 2 * HIDDEN
    scores, kept = _forward(weights, codes)
    by_score, by_step = _tag_gradients(scores, weights["steps"] + possible_steps(scores.shape[-1]), tags)
    by_seen = by_score @ weights["emit"].T
    by_hidden = np.concatenate([by_seen[..., :HIDDEN], by_seen[::-1, :, HIDDEN:]], axis=-1)
    by_sum = np.empty_like(kept["gates"])
    by_cell = np.zeros((rows, width), by_sum.dtype)
    back = np.ascontiguousarray(weights["memory"].T)
    for t in range(time - 1, -1, -1):
        take, keep, show, new = (kept["gates"][t][:, i * width : (i + 1) * width] for i in range(4))
        hidden, shown = by_hidden[t], kept["shown"][t + 1]
        if t < time - 1:
            hidden += by_sum[t + 1] @ back
        by_cell += hidden * show * (1 - shown * shown)
        out = by_sum[t]
        out[:, :width] = by_cell * new * take * (1 - take)
        out[:, width : 2 * width] = by_cell * kept["cells"][t] * keep * (1 - keep)
        out[:, 2 * width : 3 * width] = hidden * shown * show * (1 - show)
        out[:, 3 * width :] = by_cell * take * (1 - new * new)
        by_cell *= keep
    flat = by_sum.reshape(time * rows, 4 * width)
    by_direction = by_sum.reshape(time * rows, 4, 2, HIDDEN)
    is_sign = [np.equal.outer(np.arange(PADDING + 1), c.ravel()).astype(flat.dtype) for c in (codes, codes[::-1])]
    found = {
        "signs": np.stack([np.tensordot(is_sign[d], by_direction[:, :, d], 1) for d in (0, 1)]),
        "memory": kept["hidden"][:-1].reshape(-1, width).T @ flat * own_direction(),
        "bias": flat.sum(0),
        "emit": kept["seen"].reshape(-1, width).T @ by_score.reshape(time * rows, -1),
        "steps": by_step,
    }
    return {name: gradient / rows for name, gradient in found.items()}


def fit_tagger(codes: np.ndarray, tags: np.ndarray, kinds: int, rounds: int, seed: int, batch: int = 32) -> Weights:
    """Learns to tag (row, time) windows of codes, by ``rounds`` Adam steps on ``batch`` windows each.

    Equal input and seed give equal weights. Without windows the weights stay as drawn.
    """
    draw = np.random.default_rng(seed)
    weights = new_weights(kinds, draw)
    slow = {name: np.zeros_like(w) for name, w in weights.items()}
    size = {name: np.zeros_like(w) for name, w in weights.items()}
    for done in range(1, rounds + 1 if len(codes) else 1):
        chosen = draw.integers(0, len(codes), batch)
        gradients = _gradients(weights, codes[chosen].T, tags[chosen].T)
        length = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
        pace = 0.02 * min(1, 2 * (1 - done / (rounds + 1)))
        for name, gradient in gradients.items():
            gradient = gradient / max(1, length / 5)
            slow[name] = 0.9 * slow[name] + 0.1 * gradient
            size[name] = 0.99 * size[name] + 0.01 * gradient * gradient
            mean, spread = slow[name] / (1 - 0.9**done), size[name] / (1 - 0.99**done)
            weights[name] = (weights[name] - pace * mean / (np.sqrt(spread) + 1e-8)).astype(np.float32)
    return weights


def best_tags(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """The likeliest row of tags for each (row, time) window of codes."""
    scores = _forward(weights, codes.T)[0]
    steps = weights["steps"] + possible_steps(scores.shape[-1])
    came_from = np.zeros(scores.shape, np.int64)
    best = scores[0]
    # No span goes on before it has begun.
    best[:, 2::2] += NEVER
    for t in range(1, len(scores)):
        ways = best[:, :, None] + steps
        came_from[t] = ways.argmax(1)
        best = ways.max(1) + scores[t]
    tags = np.empty(codes.shape, np.int64)
    tags[:, -1] = best.argmax(-1)
    for t in range(len(scores) - 1, 0, -1):
        tags[:, t - 1] = np.take_along_axis(came_from[t], tags[:, t, None], -1)[:, 0]
    return tags
