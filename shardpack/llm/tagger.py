"""A character-level bidirectional LSTM with a conditional random field on top, in numpy.

It labels every character of windows of equal length.  Two recurrent layers read a window forwards
and backwards; the random field adds a weight for each pair of neighbouring tags and picks the best
sequence of tags as a whole.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
#: Characters from this code on are read as one.
CODES = 128


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags 0 to `tags` - 1 for each character; input arrays have the shape (windows, characters)."""

    def __init__(self, tags: int, seed: int = 1):
        random = np.random.default_rng(seed)
        self.inputs = random.normal(0, 0.2, (2, CODES, 4 * HIDDEN))
        self.inputs[:, :, HIDDEN : 2 * HIDDEN] += 1  # remember by default
        self.recurrent = random.normal(0, 0.2, (2, HIDDEN, 4 * HIDDEN))
        self.output = random.normal(0, 0.2, (2 * HIDDEN, tags))
        self.prior, self.transitions = np.zeros(tags), np.zeros((tags, tags))

    def _read(self, codes: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """Hidden states in reading order, and what the gradient needs of each step."""
        state = memory = np.zeros((len(codes), HIDDEN))
        states, steps = np.empty((codes.shape[1], len(codes), HIDDEN)), []
        for t in range(codes.shape[1]):
            total = self.inputs[way][codes[:, t]] + state @ self.recurrent[way]
            gates, new = _sigmoid(total[:, : 3 * HIDDEN]), np.tanh(total[:, 3 * HIDDEN :])
            write, keep, show = np.split(gates, 3, axis=1)
            before, memory = memory, keep * memory + write * new
            seen = np.tanh(memory)
            steps.append((state, before, write, keep, show, new, seen))
            state = states[t] = show * seen
        return states, steps

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[list, list]]:
        forward, steps = self._read(codes, 0)
        backward, steps_back = self._read(codes[:, ::-1], 1)
        hidden = np.concatenate([forward, backward[::-1]], axis=2)
        return hidden @ self.output + self.prior, hidden, (steps, steps_back)

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The best sequence of tags for each window."""
        scores = self._scores(codes)[0]
        best, came = scores[0], []
        for now in scores[1:]:
            options = best[:, :, None] + self.transitions
            came.append(options.argmax(1))
            best = options.max(1) + now
        out = np.empty(codes.shape, np.int64)
        out[:, -1] = best.argmax(1)
        for t in range(len(came) - 1, -1, -1):
            out[:, t] = came[t][np.arange(len(out)), out[:, t + 1]]
        return out

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        scores, hidden, steps = self._scores(codes)
        length, rows = len(scores), np.arange(len(codes))
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + self.transitions, 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(self.transitions + (scores[t + 1] + behind[t + 1])[:, None], 2)
        total = _log_sum(ahead[-1], 1)
        error, transitions = np.exp(ahead + behind - total[:, None]), np.zeros_like(self.transitions)
        for t in range(length):
            error[t, rows, tags[:, t]] -= 1
            if t:
                pairs = ahead[t - 1][:, :, None] + self.transitions + (scores[t] + behind[t])[:, None] - total[:, None, None]
                transitions += np.exp(pairs).sum(0)
                np.subtract.at(transitions, (tags[:, t - 1], tags[:, t]), 1)
        error /= len(codes)
        flow = error @ self.output.T
        inputs, recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        for way in (0, 1):
            back = flow[:, :, :HIDDEN] if way == 0 else flow[::-1, :, HIDDEN:]
            order = codes if way == 0 else codes[:, ::-1]
            to_state = to_memory = np.zeros((len(codes), HIDDEN))
            for t in range(length - 1, -1, -1):
                state, before, write, keep, show, new, seen = steps[way][t]
                to_state = to_state + back[t]
                to_memory = to_memory + to_state * show * (1 - seen**2)
                to_gates = np.hstack([to_memory * new * write * (1 - write), to_memory * before * keep * (1 - keep), to_state * seen * show * (1 - show), to_memory * write * (1 - new**2)])
                np.add.at(inputs[way], order[:, t], to_gates)
                recurrent[way] += state.T @ to_gates
                to_state, to_memory = to_gates @ self.recurrent[way].T, to_memory * keep
        return [inputs, recurrent, np.einsum("tbh,tbk->hk", hidden, error), error.sum((0, 1)), transitions / len(codes)]

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 15, batch: int = 32, rate: float = 0.02, seed: int = 2) -> Tagger:
        """Train on windows whose characters all have a tag."""
        random = np.random.default_rng(seed)
        parameters = [self.inputs, self.recurrent, self.output, self.prior, self.transitions]
        means, squares, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
        for epoch in range(epochs):
            order = random.permutation(len(codes))
            for chosen in (order[i : i + batch] for i in range(0, len(order), batch)):
                step += 1
                for p, g, m, v in zip(parameters, self._gradients(codes[chosen], tags[chosen]), means, squares, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self
