"""A gated recurrent network over word classes, in numpy.

It reads one class per step and gives a softmax over the next one. Many texts
run side by side, each in a lane of its own.
"""

from __future__ import annotations

import numpy as np

WINDOW = 32


class RecurrentModel:
    """Parameters of one gated recurrent layer and its softmax."""

    def __init__(self, classes: int, hidden: int = 24, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        wide = 1 / np.sqrt(hidden)
        self.weights = {
            "input": draw.uniform(-wide, wide, (classes + 1, 3 * hidden)),  # the last row starts a text
            "state": draw.uniform(-wide, wide, (hidden, 3 * hidden)),
            "state_bias": np.zeros(3 * hidden),
            "output": draw.uniform(-wide, wide, (hidden, classes)),
            "output_bias": np.zeros(classes),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def step(self, state: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one class in each lane, and what learning needs of it."""
        w, n = self.weights, self.hidden
        given, kept = w["input"][read], state @ w["state"] + w["state_bias"]
        gates = 1 / (1 + np.exp(-(given[:, : 2 * n] + kept[:, : 2 * n])))
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(given[:, 2 * n :] + reset * kept[:, 2 * n :])
        return new + update * (state - new), (state, read, gates, new, kept[:, 2 * n :])

    def log_probabilities(self, state: np.ndarray) -> np.ndarray:
        scores = state @ self.weights["output"] + self.weights["output_bias"]
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return scores

    def score(self, classes: np.ndarray, bounds: np.ndarray, lanes: int = 512) -> np.ndarray:
        """Natural log-likelihood of each text ``classes[bounds[i]:bounds[i + 1]]``.

        Lanes advance in windows. A text's state is carried from window to
        window up to its end; then the next text takes the lane.
        """
        total = np.zeros(len(bounds) - 1)
        for text, read, target, valid, state in _windows(classes, bounds, lanes, len(self.weights["input"]) - 1, self.hidden):
            sums = np.zeros(len(text))
            for t in range(target.shape[1]):
                state[:], _ = self.step(state, read[:, t])
                found = self.log_probabilities(state)[np.arange(len(text)), target[:, t]]
                sums += np.where(valid[:, t], found, 0)
            np.add.at(total, text, sums)
        return total

    def learn(self, classes: np.ndarray, bounds: np.ndarray, lanes: int = 64, rate: float = 0.01) -> None:
        """One pass of backpropagation truncated at the windows, with Adam steps."""
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps = most = 0
        for _, read, target, valid, state in _windows(classes, bounds, lanes, len(self.weights["input"]) - 1, self.hidden):
            steps += 1
            # The last windows hold few texts; their tokens count no more than others.
            most = max(most, valid.sum())
            part = np.float32(valid.sum() / most)
            for key, slope in self._slopes(read, target, valid, state).items():
                slope = part * np.clip(slope, -1, 1)
                first[key] += 0.1 * (slope - first[key])
                second[key] += 0.01 * (slope * slope - second[key])
                scale = rate * np.sqrt(1 - 0.99**steps) / (1 - 0.9**steps)
                self.weights[key] -= (scale * first[key] / (np.sqrt(second[key]) + 1e-7)).astype(np.float32)

    def _slopes(self, read, target, valid, state) -> dict[str, np.ndarray]:
        """Gradients over one window; ``state`` moves to the window's end."""
        w, n, steps = self.weights, self.hidden, target.shape[1]
        memory, after, now = [], [], state.copy()
        for t in range(steps):
            now, held = self.step(now, read[:, t])
            memory.append(held)
            after.append(now)
        state[:] = now
        reached = np.concatenate(after)
        error = np.exp(self.log_probabilities(reached))
        error[np.arange(len(error)), target.T.ravel()] -= 1
        error *= (valid.T.ravel() / max(1, valid.sum()))[:, None].astype(np.float32)
        errors = np.split(error @ w["output"].T, steps)
        to_input, to_states, back = [None] * steps, [None] * steps, np.zeros_like(state)
        for t in reversed(range(steps)):
            before, _, gates, new, kept = memory[t]
            back = back + errors[t]
            update, reset = gates[:, :n], gates[:, n:]
            to_new = back * (1 - update) * (1 - new * new)
            to_gates = np.concatenate([back * (before - new), to_new * kept], axis=1) * gates * (1 - gates)
            to_input[t] = np.concatenate([to_gates, to_new], axis=1)
            to_states[t] = np.concatenate([to_gates, to_new * reset], axis=1)
            back = back * update + to_states[t] @ w["state"].T
        to_state, seen = np.concatenate(to_states), read.T.ravel().astype(np.int16)
        order = np.argsort(seen, kind="stable")
        first = np.flatnonzero(np.diff(seen[order], prepend=-1))
        given = np.zeros_like(w["input"])
        given[seen[order[first]]] = np.add.reduceat(np.concatenate(to_input)[order], first)
        return {
            "input": given,
            "state": np.concatenate([m[0] for m in memory]).T @ to_state,
            "state_bias": to_state.sum(axis=0),
            "output": reached.T @ error,
            "output_bias": error.sum(axis=0),
        }


def _windows(classes, bounds, lanes, start, hidden):
    """Windows over all texts, the longest first. The yielded state is carried
    on; lanes whose text has ended start the next one from nothing."""
    waiting = np.argsort(-np.diff(bounds), kind="stable")
    waiting = waiting[np.diff(bounds)[waiting] > 0]
    text, waiting = waiting[:lanes], waiting[lanes:]
    at, end = bounds[text].copy(), bounds[text + 1]
    state = np.zeros((len(text), hidden), np.float32)
    while len(text):
        places = at[:, None] + np.arange(min(WINDOW, int((end - at).max())))
        valid = places < end[:, None]
        places = np.minimum(places, end[:, None] - 1)
        target = classes[places].astype(np.int64)
        read = classes[np.maximum(places - 1, 0)].astype(np.int64)
        read[places == bounds[text][:, None]] = start
        yield text, read, target, valid, state
        at = at + WINDOW
        done = np.flatnonzero(at >= end)
        new, waiting = waiting[: len(done)], waiting[len(done) :]
        text, end = text.copy(), end.copy()
        filled = done[: len(new)]
        text[filled], at[filled], end[filled], state[filled] = new, bounds[new], bounds[new + 1], 0
        if len(new) < len(done):
            kept = np.setdiff1d(np.arange(len(text)), done[len(new) :])
            text, at, end, state = text[kept], at[kept], end[kept], state[kept]
