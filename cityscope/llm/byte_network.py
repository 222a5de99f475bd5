"""A small convolutional network over bytes that tells classes of short texts apart.

Filters of several widths slide over a window of bytes; the strongest answer of
each filter within the window goes to a softmax over the classes. Bytes are looked up
in a filter's table, so a convolution is a sum of looked-up rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

WIDTHS = (2, 3, 4)
FILTERS = 16
# A-Z count as a-z, and all ASCII characters that aren't letters as a space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def windows_of(texts: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of ``length`` bytes, as rows; the last one of each is filled up with spaces.

    Also returns how many windows each text has, at least one.
    """
    counts = np.array([max(1, -(-len(t) // length)) for t in texts], dtype=np.int64)
    data = b"".join(t.ljust(int(n) * length) for t, n in zip(texts, counts))
    return _FOLD[np.frombuffer(data, dtype=np.uint8)].reshape(-1, length), counts


@dataclass
class ByteNetwork:
    """``tables[w][k]`` holds, for byte k of a filter of width w, a row of all filters' weights per byte value."""

    tables: list[np.ndarray]
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def _answers(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width the filters' answers by place, window and filter."""
        places = windows.T.astype(np.intp)
        for table in self.tables:
            count = len(places) - len(table) + 1
            found = np.take(table[0], places[:count], axis=0, mode="clip")
            for k in range(1, len(table)):
                found += np.take(table[k], places[k:k + count], axis=0, mode="clip")
            yield found

    def log_chances(self, windows: np.ndarray, block: int = 32) -> np.ndarray:
        """Natural log probability of every class for every window; ``block`` windows fit the CPU's cache."""
        scores = np.zeros((len(windows), len(self.bias)))
        for at in range(0, len(windows), block):
            best = np.concatenate([found.max(axis=0) for found in self._answers(windows[at:at + block])], axis=1)
            scores[at:at + block] = np.maximum(best + self.offsets, 0) @ self.weights + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train_network(windows: np.ndarray, classes: np.ndarray, count: int, epochs: int = 6, rate: float = 0.01,
                  batch: int = 64, seed: int = 1) -> ByteNetwork:
    """Fit a network to ``windows`` of known classes, 0 to ``count - 1``, by Adam steps on the cross entropy."""
    draw = np.random.default_rng(seed)
    normal = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
    total = FILTERS * len(WIDTHS)
    network = ByteNetwork([normal(w, 256, FILTERS) for w in WIDTHS], np.zeros(total, np.float32), normal(total, count), np.zeros(count, np.float32))
    values = [*network.tables, network.offsets, network.weights, network.bias]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            part, truth = windows[rows], classes[rows]
            found = list(network._answers(part))
            places = np.concatenate([x.argmax(axis=0) for x in found], axis=1)
            answers = np.maximum(np.concatenate([x.max(axis=0) for x in found], axis=1) + network.offsets, 0)
            scores = answers @ network.weights + network.bias
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            chances[np.arange(len(rows)), truth] -= 1
            chances /= len(rows)
            back = (chances @ network.weights.T) * (answers > 0)
            slopes = []
            for number, table in enumerate(network.tables):
                own = slice(number * FILTERS, (number + 1) * FILTERS)
                slope = np.empty_like(table)
                for k in range(len(table)):  # only the byte under the strongest answer has a part in it
                    cell = np.take_along_axis(part, places[:, own] + k, axis=1).astype(np.int64) * FILTERS + np.arange(FILTERS)
                    slope[k] = np.bincount(cell.reshape(-1), back[:, own].reshape(-1), minlength=256 * FILTERS).reshape(256, FILTERS)
                slopes.append(slope)
            slopes += [back.sum(axis=0), answers.T @ chances, chances.sum(axis=0)]
            step += 1
            pace = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= pace * mean / (np.sqrt(square) + 1e-7)
    return network
