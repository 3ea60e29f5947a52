"""A small byte-level convolutional network: filters, maximum over chunks, one probability.

A text is cut into overlapping chunks that cover all of it.  Each filter looks at a few neighbouring
bytes at every position; a chunk keeps the filter's strongest response.  The strongest and the mean
response over all chunks go into a logistic unit.  The network is trained with gradient descent in
numpy and applied to many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH, FILTERS = 4, 12
#: Positions per block; a chunk is two neighbouring blocks.
BLOCK = 128


def _pad(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer, each followed by zeros up to a whole block; and each text's first block."""
    sizes = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum((sizes + WIDTH - 1) // BLOCK + 1)])
    buffer = np.zeros(first[-1] * BLOCK + WIDTH, np.uint8)
    buffer[np.arange(len(data)) + np.repeat(first[:-1] * BLOCK - offsets[:-1], sizes)] = data
    return buffer, first


class ByteNetwork:
    """Probability that a text has label 1."""

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = random.normal(0, 0.3, 2 * FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def _tables(self) -> np.ndarray:
        """What each pair of bytes adds to each filter, at the filter's first and at its last positions."""
        pairs = self.filters[0::2, :, None] + self.filters[1::2, None, :]
        return np.ascontiguousarray(pairs.reshape(WIDTH // 2, 1 << 16, FILTERS).transpose(0, 2, 1))

    @staticmethod
    def _respond(buffer: np.ndarray, tables: np.ndarray) -> Iterator[np.ndarray]:
        """Each filter's response at every position, by block."""
        pairs = buffer[:-1].astype(np.intp) << 8 | buffer[1:]
        size = len(buffer) - WIDTH
        for column in range(FILTERS):
            yield (tables[0, column][pairs[:size]] + tables[1, column][pairs[2 : size + 2]]).reshape(-1, BLOCK)

    def _pool(self, peaks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chunk responses, and the pooled inputs of the logistic unit."""
        following = np.minimum(np.arange(len(peaks)) + 1, np.repeat(first[1:], np.diff(first)) - 1)
        chunks = np.maximum(np.maximum(peaks, peaks[following]) + self.bias, 0)
        return chunks, np.hstack([np.maximum.reduceat(chunks, first[:-1]), np.add.reduceat(chunks, first[:-1]) / np.diff(first)[:, None]])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability for each text, given all bytes together and the offsets of the texts."""
        if len(offsets) == 1:
            return np.zeros(0)
        buffer, first = _pad(data, offsets)
        tables, step = self._tables(), 512 * BLOCK
        peaks = np.vstack([np.stack([r.max(1) for r in self._respond(buffer[i : i + step + WIDTH], tables)], 1) for i in range(0, len(buffer) - WIDTH, step)])
        logits = self._pool(peaks, first)[1] @ self.weights + self.offset
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 2) -> ByteNetwork:
        """Train on labelled texts; all texts of label 1 together weigh three times those of label 0."""
        random = np.random.default_rng(seed)
        parameters = [self.filters, self.bias, self.weights, self.offset]
        means, squares, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
        share = labels.mean()
        importance = np.where(labels == 1, 0.75 / max(share, 1e-9), 0.25 / max(1 - share, 1e-9))
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for chosen in (order[i : i + batch] for i in range(0, len(order), batch)):
                step += 1
                for p, g, m, v in zip(parameters, self._gradients([texts[i] for i in chosen], labels[chosen], importance[chosen]), means, squares, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        return self

    def _gradients(self, texts: list[bytes], labels: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        buffer, first = _pad(data, offsets)
        peaks, where = np.empty((first[-1], FILTERS), np.float32), np.empty((first[-1], FILTERS), np.int64)
        for column, responses in enumerate(self._respond(buffer, self._tables())):
            where[:, column] = responses.argmax(1) + np.arange(first[-1]) * BLOCK
            peaks[:, column] = responses.max(1)
        chunks, pooled = self._pool(peaks, first)
        chance = 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30)))
        error = ((chance - labels) * importance / len(texts)).astype(np.float32)

        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        back = error[:, None] * self.weights
        on_top = chunks == pooled[owner, :FILTERS]
        ties = np.add.reduceat(on_top.astype(np.float32), first[:-1])
        to_chunks = (on_top / ties[owner] * back[owner, :FILTERS] + back[owner, FILTERS:] / np.diff(first)[owner, None]) * (chunks > 0)
        following = np.minimum(np.arange(len(peaks)) + 1, first[owner + 1] - 1)
        own = peaks >= peaks[following]
        to_peaks = to_chunks * own
        np.add.at(to_peaks, following, to_chunks * ~own)

        filters = np.zeros_like(self.filters)
        for i in range(WIDTH):
            np.add.at(filters[i], (buffer[where + i], np.arange(FILTERS)), to_peaks)
        return [filters + 1e-5 * self.filters, to_chunks.sum(0), pooled.T @ error + 1e-4 * self.weights, error.sum(keepdims=True)]
