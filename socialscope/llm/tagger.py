"""A character-level bidirectional LSTM with a CRF over its tags, in numpy."""

from __future__ import annotations

import numpy as np

#: Groups of characters that the network tells apart; any other character is one more.
GROUPS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", *"@.-+()_% \n\t\"'=:,;/#*!&$", "äöüßéèêàçñóíáú")
HIDDEN = 12


def character_groups(text: str) -> np.ndarray:
    table = np.full(0x180, len(GROUPS) + 1, np.uint8)
    for i, group in enumerate(GROUPS, 1):
        table[[ord(c) for c in group]] = i
    return table[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 0x17F)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags each character of equally long windows; group 0 pads the end of a window."""

    def __init__(self, tags: int, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "input": normal(2, len(GROUPS) + 2, 4 * HIDDEN, scale=0.3),
            "again": normal(2, HIDDEN, 4 * HIDDEN, scale=HIDDEN**-0.5),
            "out": normal(2 * HIDDEN, tags, scale=0.3),
            "shift": np.zeros(tags, np.float32),
            "moves": np.eye(tags, dtype=np.float32),
        }
        self.weights["input"][:, :, HIDDEN : 2 * HIDDEN] += 1  # remember, to begin with

    def read(self, windows: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Hidden states (direction, window, character, unit), each direction in its own order, and the steps."""
        both = np.stack([windows, windows[:, ::-1]])
        state = cell = np.zeros((2, len(windows), HIDDEN), np.float32)
        side, states, steps = np.arange(2)[:, None], [], []
        for t in range(windows.shape[1]):
            gates = self.weights["input"][side, both[:, :, t]] + state @ self.weights["again"]
            i, f, o = (sigmoid(gates[..., k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[..., 3 * HIDDEN :])
            after = f * cell + i * g
            bent = np.tanh(after)
            steps.append((i, f, o, g, cell, bent, state))
            state, cell = o * bent, after
            states.append(state)
        return np.stack(states, 2), steps

    def scores(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        states, steps = self.read(windows)
        joined = np.concatenate([states[0], states[1][:, ::-1]], -1)
        return joined @ self.weights["out"] + self.weights["shift"], joined, steps

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best series of tags for each window (Viterbi)."""
        scores, _, _ = self.scores(windows)
        best, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.weights["moves"]
            back.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for came in reversed(back):
            tags.append(np.take_along_axis(came, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], 1)

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of the tags."""
        scores, joined, steps = self.scores(windows)
        moves, (n, length, kinds) = self.weights["moves"], scores.shape
        ahead, behind = [scores[:, 0]], [np.zeros((n, kinds), np.float32)]
        for t in range(1, length):
            ahead.append(log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t])
            behind.append(log_sum(moves + (scores[:, length - t] + behind[-1])[:, None], 2))
        behind.reverse()
        ahead, behind = np.stack(ahead, 1), np.stack(behind, 1)
        total = log_sum(ahead[:, -1], 1)[:, None, None]
        error = np.exp(ahead + behind - total)
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None] - total[..., None]).sum((0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        error[np.arange(n)[:, None], np.arange(length), tags] -= 1
        error /= n
        slopes = {"moves": pairs / n, "out": np.einsum("nth,ntk->hk", joined, error), "shift": error.sum((0, 1))}
        back = error @ self.weights["out"].T
        back = np.stack([back[..., :HIDDEN], back[:, ::-1, HIDDEN:]])
        slopes |= {"input": np.zeros_like(self.weights["input"]), "again": np.zeros_like(self.weights["again"])}
        both, side = np.stack([windows, windows[:, ::-1]]), np.arange(2)[:, None]
        from_state = from_cell = np.zeros((2, n, HIDDEN), np.float32)
        for t in reversed(range(length)):
            i, f, o, g, cell, bent, state = steps[t]
            from_state = from_state + back[:, :, t]
            from_cell = from_cell + from_state * o * (1 - bent**2)
            gates = np.concatenate([from_cell * g * i * (1 - i), from_cell * cell * f * (1 - f), from_state * bent * o * (1 - o), from_cell * i * (1 - g**2)], -1)
            np.add.at(slopes["input"], (side, both[:, :, t]), gates)
            slopes["again"] += state.transpose(0, 2, 1) @ gates
            from_state = gates @ self.weights["again"].transpose(0, 2, 1)
            from_cell = from_cell * f
        return slopes

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 240, batch: int = 64, rate: float = 0.02, seed: int = 5) -> Tagger:
        """Adam with gradients of bounded length."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(windows), batch)
            slopes = self.gradients(windows[pick], tags[pick])
            size = sum(float((s**2).sum()) for s in slopes.values()) ** 0.5
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, slope in slopes.items():
                slope = slope * min(1, 5 / max(size, 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.weights[k] = (self.weights[k] - pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self
