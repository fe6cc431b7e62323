"""A gated recurrent network over word classes and words, in numpy.

A token is a word of a small vocabulary or, for all other words, one of a few
spelling classes.  The network predicts the class of the next token and then,
within the class, the word (a class-factored softmax).  It is trained by
backpropagation through windows of tokens; the state passes from one window to
the next and starts anew with each document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

HIDDEN = 32
#: Steps through which errors are carried back, and streams read side by side in training.
WINDOW, STREAMS = 16, 128
#: States that wait for their outputs in scoring: many at once, as each word class takes some steps of its own.
OUTPUTS = 8192
#: Rows of long matrices that are multiplied at a time.
PIECE = 128


def word_classes(counts: np.ndarray, classes: int) -> np.ndarray:
    """Class of each word, words in falling order of ``counts``: common words get small classes."""
    share = np.cumsum(np.sqrt(counts))
    return np.minimum(classes - 1, (share - np.sqrt(counts)) / share[-1] * classes).astype(np.int64) if len(counts) else np.zeros(0, np.int64)


@dataclass
class RecurrentModel:
    """``first`` has the first word of each word class, with the number of words last; spelling classes follow the word classes."""

    first: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, word_counts: np.ndarray, spelling_counts: np.ndarray, classes: int = 64) -> RecurrentModel:
        """A network that predicts every token by its frequency alone."""
        of = np.unique(word_classes(word_counts, classes), return_inverse=True)[1]
        words, groups = len(word_counts), int(of.max(initial=-1)) + 1
        mass = np.r_[np.bincount(of, word_counts, groups), spelling_counts] + 1.0
        random = np.random.default_rng(42)
        tokens = words + len(spelling_counts)
        weights = {  # the first three have a block each for the reset gate, the gate that keeps the state, and the new state
            "read": random.normal(0, 0.1, (tokens, 3, HIDDEN)).swapaxes(0, 1), "turn": random.normal(0, 0.15, (HIDDEN, 3, HIDDEN)).swapaxes(0, 1),
            "gate": np.repeat([0.0, 1.0, 0.0], HIDDEN).reshape(3, 1, HIDDEN),
            "class": np.r_[np.zeros((HIDDEN, len(mass))), [np.log(mass / mass.sum())]],  # the bias is last
            "word": np.c_[np.zeros((words, HIDDEN)), np.log(np.maximum(word_counts, 1) / mass[of])],
        }
        return cls(np.searchsorted(of, np.arange(groups + 1)), {k: v.astype(np.float32, order="C") for k, v in weights.items()})

    @cached_property
    def _classes(self) -> np.ndarray:
        """Class of each token."""
        words, groups = int(self.first[-1]), len(self.first) - 1
        spellings = self.weights["class"].shape[1] - groups
        return np.r_[np.repeat(np.arange(groups), np.diff(self.first)), groups + np.arange(spellings)].astype(np.int16)

    def _step(self, state: np.ndarray, read: np.ndarray, gates: np.ndarray, new: np.ndarray, turned: np.ndarray) -> np.ndarray:
        """State after a token whose weights are ``read``; the other arrays take the parts that slopes are made of."""
        np.matmul(state, self.weights["turn"], out=turned)
        np.add(read[:2], turned[:2], out=gates)
        gates *= np.float32(0.5)
        np.tanh(gates, out=gates)  # the logistic function, from the faster tanh
        gates += np.float32(1)
        gates *= np.float32(0.5)
        reset, keep = gates
        np.multiply(reset, turned[2], out=new)
        new += read[2]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after

    def _output(self, states: np.ndarray, tokens: np.ndarray, slopes: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each token after its state; with ``slopes``, also the error of the states.

        The logits of all classes and, for each word, of the words of its class stand end to end in one array, so that
        each step but the products is taken for all of them at once.
        """
        w, of, n = self.weights, self._classes[tokens], len(tokens)
        order = np.argsort(of, kind="stable")
        of, tokens = of[order], tokens[order]
        bounds = np.searchsorted(of, np.arange(len(self.first))).tolist()
        inner = bounds[-1]  # words come first, spelling classes last
        mine = np.ones((n, HIDDEN + 1), np.float32)
        mine[:, :HIDDEN] = states.take(order, axis=0)
        width = np.full(n + inner, w["class"].shape[1])
        width[n:] = np.diff(self.first)[of[:inner]]
        ends = np.cumsum(width)
        begins = ends - width
        flat = np.empty(ends[-1], np.float32)
        classes = flat[: begins[n] if inner else None].reshape(n, -1)
        _times(mine, w["class"], classes)
        first, parts = self.first.tolist(), []
        for start, end, low, high in zip(bounds, bounds[1:], first, first[1:]):
            if start < end:
                part = flat[begins[n + start] : ends[n + end - 1]].reshape(end - start, high - low)
                np.matmul(mine[start:end], w["word"][low:high].T, out=part)
                parts.append((slice(start, end), slice(low, high), part))
        np.clip(flat, -80, 80, out=flat)  # no power leaves the range of single precision
        at = begins
        at[:n] += of
        at[n:] += tokens[:inner] - self.first[of[:inner]]
        found = flat[at]
        np.exp(flat, out=flat)
        total = np.add.reduceat(flat, ends - width)
        found -= np.log(total)
        found[:inner] += found[n:]
        score = np.empty(n, np.float32)
        score[order] = found[:n]
        if slopes is None:
            return score, None
        flat[at] -= total  # the slopes of the logits, times the total
        share = (1 / total)[:, None]
        slopes["class"] = _product(mine * share[:n], classes)
        sorted_error = _times(classes, w["class"][:HIDDEN].T, np.empty((n, HIDDEN), np.float32))
        sorted_error *= share[:n]
        slopes["word"], shared, more = np.zeros_like(w["word"]), mine[:inner] * share[n:], np.empty((inner, HIDDEN), np.float32)
        for rows, words, part in parts:
            np.matmul(part.T, shared[rows], out=slopes["word"][words])
            np.matmul(part, w["word"][words, :HIDDEN], out=more[rows])
        more *= share[n:]
        sorted_error[:inner] += more
        error = np.empty_like(sorted_error)
        error[order] = sorted_error
        return score, error

    def score(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural log-probability of each document, its tokens standing from one of ``starts`` to the next.

        Documents are laid end to end in streams of about equal length, which are read side by side.
        """
        size = np.diff(starts)
        lanes = int(min(512, max(1, len(size))))
        streams: list[list[int]] = [[] for _ in range(lanes)]
        load = np.zeros(lanes, np.int64)
        for document in np.argsort(-size, kind="stable").tolist():
            lane = int(load.argmin())
            streams[lane].append(document)
            load[lane] += size[document]
        longest = np.argsort(-load, kind="stable")
        load = load[longest]
        placed = np.array([document for lane in longest.tolist() for document in streams[lane]], np.int64)
        ends = np.cumsum(size[placed])
        begins = ends - size[placed]
        tokens = tokens[np.repeat(starts[placed] - begins, size[placed]) + np.arange(len(tokens))]
        carried = np.ones((len(tokens), 1), np.float32)
        carried[begins[size[placed] > 0]] = 0
        heads = np.cumsum(load) - load
        active = np.searchsorted(-load, -np.arange(load.max(initial=0)), "left").tolist()
        scores = np.zeros(len(tokens))
        state, read = np.zeros((lanes, HIDDEN), np.float32), self.weights["read"] + self.weights["gate"]
        gates, new, turned = (np.empty((*n, lanes, HIDDEN), np.float32) for n in ((2,), (), (3,)))
        states, places, held = [], [], 0
        for step, n in enumerate(active):
            place = heads[:n] + step
            state = state[:n] * carried[place]
            states.append(state)
            places.append(place)
            held += n
            state = self._step(state, read.take(tokens[place], axis=1), gates[:, :n], new[:n], turned[:, :n])
            if held >= OUTPUTS or step == len(active) - 1:
                place = np.concatenate(places)
                scores[place] = self._output(np.concatenate(states), tokens[place])[0]
                states, places, held = [], [], 0
        found = np.zeros(len(size))
        found[placed] = np.bincount(np.repeat(np.arange(len(size)), size[placed]), scores, len(size))
        return found

    def train(self, tokens: np.ndarray, starts: np.ndarray, rate: float) -> None:
        """Read all tokens once, and change the weights after each window."""
        carried = np.ones((len(tokens), 1), np.float32)
        carried[starts[:-1][starts[:-1] < len(tokens)]] = 0
        lanes = int(min(STREAMS, max(1, len(tokens) // (4 * WINDOW))))
        length = -(-len(tokens) // lanes)
        grid = np.arange(length)[:, None] + np.arange(lanes) * length
        if not hasattr(self, "_seen"):
            self._seen = {k: np.full_like(v, 1e-2) for k, v in self.weights.items()}
        state = np.zeros((lanes, HIDDEN), np.float32)
        for at in range(0, length, WINDOW):
            window = grid[at : at + WINDOW]
            real = window.ravel() < len(tokens)
            places = np.minimum(window, len(tokens) - 1)
            state = self._learn(tokens[places], carried[places], None if real.all() else real, state, rate)

    def _learn(self, tokens: np.ndarray, carried: np.ndarray, real: np.ndarray | None, state: np.ndarray, rate: float) -> np.ndarray:
        """Learn from a window of tokens (steps x streams); ``carried`` is 0 where a document starts, else 1."""
        w, slopes, shape, flat = self.weights, {}, (*tokens.shape, HIDDEN), tokens.ravel()
        read = w["read"].take(flat, axis=1)
        read += w["gate"]
        read = read.reshape(3, *shape)
        before, gates, new, turned = (np.empty((*n, *shape), np.float32) for n in ((), (2,), (), (3,)))
        for t in range(len(tokens)):
            np.multiply(state, carried[t], out=before[t])
            state = self._step(before[t], read[:, t], gates[:, t], new[t], turned[:, t])
        states = before.reshape(-1, HIDDEN)
        if real is None:
            error = self._output(states, flat, slopes)[1]
        else:
            error = np.zeros_like(states)
            error[real] = self._output(states[real], flat[real], slopes)[1]
        error = error.reshape(shape)

        # How an error of the state after each token bears on the gates and on the new state.
        reset, keep = gates
        drop = 1 - keep
        raw = drop * (1 - new * new)
        bears = read  # no longer needed, and of the right shape
        np.multiply(raw, reset, out=bears[2])
        np.multiply(bears[2], turned[2] * (1 - reset), out=bears[0])
        np.multiply((before - new) * keep, drop, out=bears[1])
        back, backs, turn = np.zeros_like(state), np.empty_like(before), w["turn"].swapaxes(1, 2).copy()
        for t in range(len(tokens) - 1, -1, -1):
            backs[t] = back
            np.multiply(back, bears[:, t], out=turned[:, t])
            back *= keep[t]
            for part in np.matmul(turned[:, t], turn):
                back += part
            back += error[t]
            back *= carried[t]
        rows = turned.reshape(3, -1, HIDDEN)
        slopes["turn"] = np.stack([_product(states, block) for block in rows])
        np.multiply(backs, raw, out=turned[2])
        slopes["gate"] = np.matmul(np.ones((1, len(flat)), np.float32), rows)
        scale = np.float32(1 / max(1, len(flat) if real is None else int(real.sum())) ** 0.5)
        at, sums = _sums(flat, rows)
        for weights, seen, slope in zip(w["read"], self._seen["read"], sums):
            past = seen[at]
            weights[at] -= _change(past, slope, scale, rate)
            seen[at] = past
        for name, slope in slopes.items():
            w[name] -= _change(self._seen[name], slope, scale, rate)
        return state


def _times(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """``left @ right`` for many rows, in pieces, which takes half the time."""
    n = len(left) // PIECE * PIECE
    np.matmul(left[:n].reshape(-1, PIECE, left.shape[1]), right, out=out[:n].reshape(-1, PIECE, out.shape[1]))
    np.matmul(left[n:], right, out=out[n:])
    return out


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right`` for many rows, as the sum over pieces."""
    n = len(left) // PIECE * PIECE
    pieces = np.matmul(left[:n].reshape(-1, PIECE, left.shape[1]).swapaxes(1, 2), right[:n].reshape(-1, PIECE, right.shape[1]))
    return pieces.sum(axis=0) + left[n:].T @ right[n:]


def _change(seen: np.ndarray, slope: np.ndarray, scale: np.float32, rate: float) -> np.ndarray:
    """The step to take against a slope, smaller for weights that have moved much (Adagrad); adds to what was ``seen``."""
    slope *= scale
    np.clip(slope, -1, 1, out=slope)
    square = slope * slope
    seen += square
    np.sqrt(seen, out=square)
    slope *= np.float32(rate)
    slope /= square
    return slope


def _sums(keys: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each key once, and for each block the sums of its rows by key.

    Rows of one key are brought together and added in pairs, then pairs of pairs, until the first holds the sum.
    """
    order = np.argsort(keys.astype(np.int16) if keys.max() < 2**15 else keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    place = np.arange(len(keys)) - np.repeat(starts, np.diff(np.r_[starts, len(keys)]))
    blocks = [block.take(order, axis=0) for block in blocks]
    left, step = np.flatnonzero(place), 1
    while len(left):
        odd = (place[left] & step) > 0
        now, left = left[odd], left[~odd]
        for block in blocks:
            block[now - step] += block.take(now, axis=0)
        step *= 2
    return keys[starts], [block.take(starts, axis=0) for block in blocks]
