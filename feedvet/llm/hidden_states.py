"""A hidden Markov model over sequences of symbols, computed for many sequences at once.

Before each symbol the state moves by ``moves``, then the new state emits the symbol by ``emits``; ``first``
is the distribution before the first move.  Sequences are cut into chunks that all advance together.  A
first sweep finds how each chunk maps any state before it to any state after it; chaining these maps
gives exact distributions at every chunk's ends, so a long sequence takes no more steps than a chunk.
Arrays have the chunks along their last axis, so that each operation runs over many of them in a row.
"""

from __future__ import annotations

import numpy as np

CHUNK = 128
TINY = 1e-290
SCALED = 4


class Model:
    def __init__(self, first: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.first, self.moves, self.emits = first, moves, emits  # states; states x states; symbols x states

    @classmethod
    def start(cls, states: int, frequencies: np.ndarray, seed: int = 1) -> Model:
        """A first guess: states that mostly stay, each with its own variation of the symbols' frequencies."""
        noise = np.random.Generator(np.random.PCG64(seed)).gamma(1.0, size=(len(frequencies), states))
        emits = (frequencies[:, None] + 1e-9) * (0.2 + noise)
        return cls(np.full(states, 1 / states), np.eye(states) * 0.9 + 0.1 / states, emits / emits.sum(axis=0))


class Chunks:
    """Sequences laid out as chunks, the long ones first, so that those still running are always the top rows."""

    def __init__(self, symbols: np.ndarray, first: np.ndarray):
        lengths = np.diff(first)
        parts = -(-lengths // CHUNK)
        owner = np.repeat(np.arange(len(lengths)), parts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = first[:-1][owner] + place * CHUNK
        length = np.minimum(CHUNK, lengths[owner] - place * CHUNK)
        order = np.argsort(-length, kind="stable")
        self.symbols, self.count = symbols, len(lengths)
        self.owner, self.place, self.start, self.length = owner[order], place[order], start[order], length[order]
        self.running = np.searchsorted(-self.length, -np.arange(1, CHUNK + 1), "right")
        by_place = np.argsort(self.place, kind="stable")
        self.turns = np.split(by_place, np.cumsum(np.bincount(self.place))[:-1]) if len(owner) else []

    def steps(self, backward: bool = False):
        """For each position in the chunks: how many chunks reach it, and their symbols' indexes."""
        positions = range(CHUNK - 1, -1, -1) if backward else range(CHUNK)
        for t in positions:
            if n := self.running[t]:
                yield t, n, self.start[:n] + t

    def maps(self, model: Model) -> tuple[np.ndarray, np.ndarray]:
        """For each chunk, the weights from each state before to each state after, and their scale as a logarithm."""
        states = len(model.first)
        out = np.repeat(np.eye(states)[:, :, None], len(self.start), axis=2)
        scale = np.zeros(len(self.start))
        emits = np.ascontiguousarray(model.emits.T)
        for t, n, at in self.steps():
            np.multiply(model.moves.T @ out[:, :, :n], emits.take(self.symbols[at], axis=1), out=out[:, :, :n])
            if t % 8 == 7:
                total = np.maximum(out[:, :, :n].sum(axis=(0, 1)), TINY)
                out[:, :, :n] /= total
                scale[:n] += np.log(total)
        return out, scale

    def forward(self, model: Model, maps: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state's distribution before each chunk, and each sequence's log-likelihood."""
        before = np.empty((len(model.first), len(self.start)))
        state = np.repeat(model.first[:, None], self.count, axis=1)
        logs = np.zeros(self.count)
        for chunks in self.turns:
            owners = self.owner[chunks]
            before[:, chunks] = state[:, owners]
            after = (state[:, None, owners] * maps[:, :, chunks]).sum(axis=0)
            total = np.maximum(after.sum(axis=0), TINY)
            state[:, owners] = after / total
            logs[owners] += np.log(total) + scale[chunks]
        return before, logs


def log_likelihoods(model: Model, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Exact natural log-likelihood of each sequence; sequence ``i`` is ``symbols[first[i]:first[i + 1]]``."""
    chunks = Chunks(symbols, first)
    return chunks.forward(model, *chunks.maps(model))[1]


def _shares(weights: np.ndarray) -> np.ndarray:
    return weights / np.maximum(weights.sum(axis=0), TINY)


def expected_counts(model: Model, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often, given the sequences, each state stood first, each move was made and each symbol emitted."""
    chunks = Chunks(symbols, first)
    states = len(model.first)
    maps, scale = chunks.maps(model)
    state, _ = chunks.forward(model, maps, scale)
    after = np.ones_like(state)  # how well each state after a chunk explains what follows
    later = np.ones((states, chunks.count))
    for turn in reversed(chunks.turns):
        owners = chunks.owner[turn]
        after[:, turn] = later[:, owners]
        later[:, owners] = _shares((maps[:, :, turn] * later[None, :, owners]).sum(axis=1))
    firsts = _shares(model.first[:, None] * later).sum(axis=1)
    emits = np.ascontiguousarray(model.emits.T)
    # For each step: weights before the move and after it, the symbols and how states emit them.  Only proportions
    # count, so weights are scaled every few steps, before they get too small.
    path = []
    for t, n, at in chunks.steps():
        moved, seen = model.moves.T @ state[:, :n], symbols[at]
        path.append((t, state[:, :n], moved, seen, emits.take(seen, axis=1)))
        state = moved * path[-1][4]
        if t % SCALED == 0:
            state = _shares(state)
    moves = np.zeros((states, states))
    emitted = []
    for t, before, moved, seen, emit in reversed(path):
        n = len(seen)
        ahead = np.multiply(emit, after[:, :n], out=emit)
        emission = np.multiply(moved, ahead, out=moved)
        share = 1 / np.maximum(emission.sum(axis=0), TINY)
        emission *= share
        moves += (before * share) @ ahead.T
        emitted.append(emission)
        after[:, :n] = _shares(model.moves @ ahead) if t % SCALED == 0 else model.moves @ ahead
    weights = np.concatenate([np.zeros((states, 0)), *emitted], axis=1)
    seen = np.concatenate([np.zeros(0, symbols.dtype), *(step[3] for step in reversed(path))])
    symbol_counts = np.stack([np.bincount(seen, w, len(model.emits)) for w in weights], axis=1)
    return firsts, moves * model.moves, symbol_counts
