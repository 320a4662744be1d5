"""A character tagger in numpy: bidirectional LSTM with a linear-chain CRF on top."""

from __future__ import annotations

import numpy as np

CHARS = 129  # ASCII, and one class for everything else


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, CHARS - 1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Scores every character's tags from its neighbourhood on both sides and decodes whole sequences."""

    def __init__(self, tags: int, embedding: int = 16, hidden: int = 24, seed: int = 11, precision: type = np.float32):
        rng = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return rng.normal(size=shape) / np.sqrt(shape[0])

        self.hidden = hidden
        self.p = {"chars": rng.normal(size=(CHARS, embedding)) * 0.3, "out": weights(2 * hidden, tags), "out_bias": np.zeros(tags), "steps": np.zeros((tags, tags))}
        for side in ("right", "left"):
            bias = np.zeros(4 * hidden)
            bias[hidden : 2 * hidden] = 1.0  # remember by default
            self.p |= {f"{side}_in": weights(embedding, 4 * hidden), f"{side}_back": weights(hidden, 4 * hidden), f"{side}_bias": bias}
        self.p = {name: value.astype(precision) for name, value in self.p.items()}

    def _read(self, side: str, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """One LSTM over (time, batch, embedding): its outputs and, to train, what each step computed."""
        n, p = self.hidden, self.p
        inputs = x @ p[f"{side}_in"] + p[f"{side}_bias"]
        h = c = np.zeros((x.shape[1], n), x.dtype)
        out, steps = np.empty((len(x), x.shape[1], n), x.dtype), []
        for t in range(len(x)):
            z = inputs[t] + h @ p[f"{side}_back"]
            gates = _sigmoid(z[:, : 3 * n])
            i, f, o, g = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :], np.tanh(z[:, 3 * n :])
            before, h_before = c, h
            c = f * c + i * g
            tanh_c = np.tanh(c)
            h = o * tanh_c
            out[t] = h
            if keep:
                steps.append((i, f, o, g, before, tanh_c, h_before))
        return out, steps

    def _learn_back(self, side: str, x: np.ndarray, steps: list, grad_out: np.ndarray, grads: dict) -> np.ndarray:
        """Gradients of one LSTM; returns that of its input."""
        back = self.p[f"{side}_back"]
        dz_all = np.empty((len(x), x.shape[1], 4 * self.hidden), x.dtype)
        dh_next = dc_next = 0.0
        grad_back = np.zeros_like(back)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, before, tanh_c, h_before = steps[t]
            dh = grad_out[t] + dh_next
            dc = dh * o * (1 - tanh_c**2) + dc_next
            dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            dz_all[t] = dz
            grad_back += h_before.T @ dz
            dh_next, dc_next = dz @ back.T, dc * f
        flat = dz_all.reshape(-1, dz_all.shape[2])
        grads[f"{side}_back"], grads[f"{side}_bias"] = grad_back, flat.sum(0)
        grads[f"{side}_in"] = x.reshape(-1, x.shape[2]).T @ flat
        return dz_all @ self.p[f"{side}_in"].T

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores (window, character, tag) of equally long windows of character classes."""
        x = self.p["chars"][windows.T]
        right, _ = self._read("right", x, False)
        left, _ = self._read("left", x[::-1], False)
        return (np.concatenate([right, left[::-1]], axis=2) @ self.p["out"] + self.p["out_bias"]).transpose(1, 0, 2)

    def _step(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean loss of a batch and all gradients."""
        p, size, grads = self.p, windows.size, {}
        x = p["chars"][windows.T]
        right, right_steps = self._read("right", x, True)
        left, left_steps = self._read("left", x[::-1], True)
        h = np.concatenate([right, left[::-1]], axis=2)
        scores, gold, steps = h @ p["out"] + p["out_bias"], tags.T, p["steps"]

        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, len(scores)):
            ahead.append(scores[t] + _logsumexp(ahead[-1][:, :, None] + steps, 1))
            behind.append(_logsumexp((behind[-1] + scores[-t])[:, None, :] + steps, 2))
        behind.reverse()
        ahead, behind = np.stack(ahead), np.stack(behind)
        total = _logsumexp(ahead[-1], 1)
        chosen = np.take_along_axis(scores, gold[:, :, None], 2).sum() + steps[gold[:-1], gold[1:]].sum()

        d_scores = np.exp(ahead + behind - total[:, None])
        np.put_along_axis(d_scores, gold[:, :, None], np.take_along_axis(d_scores, gold[:, :, None], 2) - 1, 2)
        pairs = np.exp(ahead[:-1, :, :, None] + steps + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        d_steps = pairs.sum((0, 1))
        np.subtract.at(d_steps, (gold[:-1], gold[1:]), 1)

        d_scores, grads["steps"] = d_scores / size, d_steps / size
        grads["out"] = h.reshape(-1, h.shape[2]).T @ d_scores.reshape(-1, d_scores.shape[2])
        grads["out_bias"] = d_scores.sum((0, 1))
        dh = d_scores @ p["out"].T
        dx = self._learn_back("right", x, right_steps, dh[:, :, : self.hidden], grads)
        dx += self._learn_back("left", x[::-1], left_steps, dh[::-1, :, self.hidden :], grads)[::-1]
        grads["chars"] = np.zeros_like(p["chars"])
        np.add.at(grads["chars"], windows.T, dx)
        return float(total.sum() - chosen) / size, grads

    def fit(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02, seed: int = 12) -> list[float]:
        """Train on labelled windows by Adam with a falling rate; returns the mean loss of every epoch."""
        rng, losses, t = np.random.default_rng(seed), [], 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        total = epochs * -(-len(windows) // batch)
        for _ in range(epochs):
            order, loss = rng.permutation(len(windows)), []
            for at in range(0, len(order), batch):
                value, grads = self._step(windows[order[at : at + batch]], tags[order[at : at + batch]])
                loss.append(value)
                t += 1
                for k, g in grads.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.p[k] -= np.float32(rate) * (1 - t / (total + 1)) * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-8)
            losses.append(float(np.mean(loss)))
        return losses

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best tag sequence of every row of scores (row, character, tag); padding is ignored."""
        steps, n = self.p["steps"], scores.shape[1]
        best, came = scores[:, 0], np.zeros((n, *scores[:, 0].shape), np.int8)
        same = np.arange(scores.shape[2], dtype=np.int8)
        for t in range(1, n):
            paths = best[:, :, None] + steps
            live = (t < lengths)[:, None]
            came[t] = np.where(live, paths.argmax(1), same)
            best = np.where(live, paths.max(1) + scores[:, t], best)
        tags = np.empty(scores.shape[:2], np.int8)
        tags[:, -1] = best.argmax(1)
        for t in range(n - 1, 0, -1):
            tags[:, t - 1] = np.take_along_axis(came[t], tags[:, t, None].astype(np.int64), 1)[:, 0]
        return tags
