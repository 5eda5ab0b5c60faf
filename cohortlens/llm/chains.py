"""Linear chains over sequences: Viterbi decoding in numpy batches and a small
conditional random field trained from labelled sequences."""

from __future__ import annotations

import numpy as np


def viterbi(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best label of every item in many sequences at once.

    ``scores`` has a row of label scores per item, sequence after sequence;
    ``lengths`` the items of each sequence (none may be 0); ``moves[a, b]`` is
    added when label b follows label a.  Of equal labels the first wins.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    longest = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(longest), side="left")  # sequences longer than t items
    came_from = np.zeros(scores.shape, np.int8)
    best = scores[starts].astype(np.float64)
    for t in range(1, longest):
        n = running[t]
        at, paths = starts[:n] + t, best[:n, :, None] + moves
        came_from[at] = paths.argmax(1)
        best[:n] = paths.max(1) + scores[at]
    labels, now = np.zeros(len(scores), np.int8), best.argmax(1)
    for t in range(longest - 1, -1, -1):
        at = starts[:running[t]] + t
        labels[at] = now[:len(at)]
        now[:len(at)] = came_from[at, now[:len(at)]]
    return labels


class ConditionalRandomField:
    """Weights per (feature, label) and per pair of neighbouring labels."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.index: dict[str, int] = {}
        self.weights = np.zeros((0, len(labels)))
        self.moves = np.zeros((len(labels), len(labels)))

    def scores(self, items: list[list[str]]) -> np.ndarray:
        """Label scores of items, each given by its feature names."""
        rows, columns = [], []
        for row, features in enumerate(items):
            known = [self.index[f] for f in features if f in self.index]
            rows += [row] * len(known)
            columns += known
        out = np.zeros((len(items), len(self.labels)))
        np.add.at(out, rows, self.weights[columns])
        return out

    def decode(self, sequences: list[list[list[str]]]) -> list[str]:
        """Labels of all items, sequence after sequence."""
        sequences = [s for s in sequences if s]
        if not sequences:
            return []
        found = viterbi(self.scores([item for s in sequences for item in s]),
                        np.array([len(s) for s in sequences]), self.moves)
        return [self.labels[i] for i in found]

    def fit(self, sequences: list[list[list[str]]], labels: list[list[str]], steps: int = 300,
            rate: float = 0.5, decay: float = 0.01) -> ConditionalRandomField:
        """Gradient ascent on the penalised likelihood of a small labelled set."""
        for s in sequences:
            for item in s:
                for feature in item:
                    self.index.setdefault(feature, len(self.index))
        n, longest, k = len(sequences), max(map(len, sequences)), len(self.labels)
        design = np.zeros((n, longest, len(self.index)))
        truth, there = np.zeros((n, longest, k)), np.zeros((n, longest), bool)
        for i, (s, own) in enumerate(zip(sequences, labels)):
            for t, (item, label) in enumerate(zip(s, own)):
                design[i, t, [self.index[f] for f in item]] = 1
                truth[i, t, self.labels.index(label)] = 1
                there[i, t] = True
        seen_moves = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        self.weights = np.zeros((len(self.index), k))
        speed_w, speed_m = np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)
        for _ in range(steps):
            here = design @ self.weights
            ahead, back = here.copy(), np.zeros_like(here)
            for t in range(1, longest):
                ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1)
            for t in range(longest - 2, -1, -1):
                after = np.logaddexp.reduce(self.moves + (here[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
                back[:, t] = np.where(there[:, t + 1, None], after, 0)
            last = there.sum(1) - 1
            total = np.logaddexp.reduce(ahead[np.arange(n), last], axis=1)
            chance = np.exp(ahead + back - total[:, None, None]) * there[:, :, None]
            pairs = np.exp(ahead[:, :-1, :, None] + self.moves + (here + back)[:, 1:, None, :]
                           - total[:, None, None, None]) * there[:, 1:, None, None]
            up_w = np.einsum("ntf,ntk->fk", design, truth - chance) - decay * self.weights
            up_m = seen_moves - pairs.sum((0, 1)) - decay * self.moves
            speed_w += up_w ** 2
            speed_m += up_m ** 2
            self.weights += rate * up_w / np.sqrt(speed_w)
            self.moves += rate * up_m / np.sqrt(speed_m)
        return self
