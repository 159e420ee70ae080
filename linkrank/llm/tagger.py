"""Character tagger in numpy: a bidirectional LSTM under a conditional random field."""

from __future__ import annotations

import io

import numpy as np

HIDDEN = 12
#: Printable ASCII characters have codes of their own; the rest share one each for spaces, letters and others.
CODES = 98


def char_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.where((points >= 32) & (points < 127), points - 32, 96)
    codes[(points < 32) | (points == 160)] = 95
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _moved(x: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """Logarithms of the sums of exp(x) over all transitions, whose weights ``ways`` holds."""
    top = x.max(axis=1, keepdims=True)
    return top + np.log(np.exp(x - top) @ ways)


class Tagger:
    """Tags the characters of equally long windows, given as arrays (windows, length) of codes."""

    def __init__(self, tags: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.w = {"move": np.zeros((tags, tags)), "bias": np.zeros(tags)}
        for way in ("ahead", "back"):
            self.w |= {
                f"{way}_in": rng.normal(0, 0.3, (CODES, 4 * HIDDEN)),
                f"{way}_state": rng.normal(0, 0.3, (HIDDEN, 4 * HIDDEN)),
                f"{way}_out": rng.normal(0, 0.3, (HIDDEN, tags)),
            }
            self.w[f"{way}_in"][:, HIDDEN : 2 * HIDDEN] += 1  # remember by default

    def _run(self, codes: np.ndarray, way: str) -> list[tuple[np.ndarray, ...]]:
        """Gates and states of each step, in the order in which the steps are taken."""
        h = c = np.zeros((len(codes), HIDDEN))
        steps = []
        for t in range(codes.shape[1])[:: 1 if way == "ahead" else -1]:
            z = self.w[f"{way}_in"][codes[:, t]] + h @ self.w[f"{way}_state"]
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o, g = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :], np.tanh(z[:, 3 * HIDDEN :])
            before = c, h
            c = f * c + i * g
            lit = np.tanh(c)
            h = o * lit
            steps.append((t, i, f, o, g, lit, *before, h))
        return steps

    def _scores(self, runs: dict) -> np.ndarray:
        ahead, back = (np.stack([s[-1] for s in runs[w]], axis=1) for w in ("ahead", "back"))
        return ahead @ self.w["ahead_out"] + back[:, ::-1] @ self.w["back_out"] + self.w["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most likely tags of each window."""
        scores = self._scores({w: self._run(codes, w) for w in ("ahead", "back")})
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.w["move"]
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient."""
        n, length = codes.shape
        runs = {w: self._run(codes, w) for w in ("ahead", "back")}
        scores, move, rows = self._scores(runs), self.w["move"], np.arange(n)
        ways = np.exp(move)
        alpha, beta = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            alpha.append(_moved(alpha[-1], ways) + scores[:, t])
            beta.append(_moved(scores[:, length - t] + beta[-1], ways.T))
        beta.reverse()
        norm = _moved(alpha[-1], np.ones((len(move), 1)))[:, 0]
        grads = {k: np.zeros_like(v) for k, v in self.w.items()}
        d = np.exp(np.stack(alpha, 1) + np.stack(beta, 1) - norm[:, None, None])
        gold = -norm
        for t in range(length):
            d[rows, t, tags[:, t]] -= 1
            gold = gold + scores[rows, t, tags[:, t]]
            if t:
                top = alpha[t - 1].max(axis=1, keepdims=True)
                after = np.exp(scores[:, t] + beta[t] + top - norm[:, None])
                grads["move"] += ways * (np.exp(alpha[t - 1] - top).T @ after)
                np.subtract.at(grads["move"], (tags[:, t - 1], tags[:, t]), 1)
                gold = gold + move[tags[:, t - 1], tags[:, t]]
        grads["bias"] = d.sum(axis=(0, 1))
        for way, steps in runs.items():
            dh = dc = np.zeros((n, HIDDEN))
            inputs = np.empty((length, n, 4 * HIDDEN))
            for t, i, f, o, g, lit, c, h, out in reversed(steps):
                grads[f"{way}_out"] += out.T @ d[:, t]
                dh = dh + d[:, t] @ self.w[f"{way}_out"].T
                dc = dc + dh * o * (1 - lit * lit)
                dz = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * lit * o * (1 - o), dc * i * (1 - g * g)], axis=1)
                inputs[t] = dz
                grads[f"{way}_state"] += h.T @ dz
                dh, dc = dz @ self.w[f"{way}_state"].T, dc * f
            grads[f"{way}_in"] = np.eye(CODES)[codes.T.ravel()].T @ inputs.reshape(-1, 4 * HIDDEN)
        return float(-gold.mean()), {k: v / n for k, v in grads.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 48, rate: float = 0.02, seed: int = 1) -> Tagger:
        """Train by Adam; no windows leave the tagger as it is."""
        rng, step = np.random.default_rng(seed), 0
        m, v = ({k: np.zeros_like(x) for k, x in self.w.items()} for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(len(codes))
            for rows in (order[i : i + batch] for i in range(0, len(order), batch)):
                step += 1
                for k, g in self.gradients(codes[rows], tags[rows])[1].items():
                    m[k] += 0.1 * (g - m[k])
                    v[k] += 0.01 * (g * g - v[k])
                    self.w[k] -= rate * (1 - epoch / epochs) * m[k] / (1 - 0.9**step) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.w)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Tagger:
        found = dict(np.load(io.BytesIO(data)))
        own = cls(len(found["bias"]))
        own.w = found
        return own
