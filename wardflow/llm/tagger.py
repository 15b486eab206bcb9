"""Character tagger in NumPy: a bidirectional LSTM scores labels, a CRF decodes them together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

HIDDEN = 16
STEPS = 300
BATCH = 64
RATE = 0.02
OTHER_LETTER, OTHER, PADDING = 128, 129, 130  # characters beyond ASCII share a class


def encode(texts: Sequence[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Character classes by place and text, and how long each text is."""
    codes = np.full((length, len(texts)), PADDING, dtype=np.int64)
    for column, text in enumerate(texts):
        points = np.frombuffer(text[:length].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes[: len(points), column] = np.where(points < 128, points, np.where(points < 0x2000, OTHER_LETTER, OTHER))
    return codes, np.array([min(len(t), length) for t in texts])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Tagger:
    """Labels are 0 outside spans, 2k + 1 at the start of a span of kind k and 2k + 2 inside it."""

    def __init__(self, kinds: int, hidden: int = HIDDEN, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.labels_count, self.hidden = 2 * kinds + 1, hidden
        # Both directions side by side; gates in the order input, forget, output, candidate.
        self.weights = {
            "in": draw.normal(0, 0.3, (2, PADDING + 1, 4 * hidden)).astype(np.float32),
            "back": draw.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)).astype(np.float32),
            "out": draw.normal(0, 0.2, (2 * hidden, self.labels_count)).astype(np.float32),
            "bias": np.zeros(self.labels_count, np.float32),
            "moves": np.zeros((self.labels_count, self.labels_count), np.float32),
        }
        self.weights["in"][:, :, hidden : 2 * hidden] += 1
        # A span's inside follows only its own start or inside.
        label = np.arange(self.labels_count)
        inside = (label > 0) & (label % 2 == 0)
        follows = (label[:, None] == label[None, :]) | (label[:, None] == label[None, :] - 1)
        self.barred = np.where(inside[None, :] & ~follows, np.float32(-1e4), np.float32(0))
        self.first = np.where(inside, np.float32(-1e4), np.float32(0))

    def _scores(self, codes: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Label scores and hidden states of both directions; padding leaves a state as it is."""
        n, back = self.hidden, self.weights["back"]
        order = np.stack([codes, codes[::-1]])
        drive = np.stack([w[c] for w, c in zip(self.weights["in"], order)], axis=1)
        present = (order != PADDING).astype(np.float32).transpose(1, 0, 2)[..., None]
        h = c = np.zeros((2, codes.shape[1], n), np.float32)
        states = np.empty((len(codes), *h.shape), np.float32)
        for t in range(len(codes)):
            gates = drive[t] + h @ back
            on = _sigmoid(gates[..., : 3 * n])
            new = np.tanh(gates[..., 3 * n :])
            before = (h, c)
            c = c + present[t] * (on[..., n : 2 * n] * c + on[..., :n] * new - c)
            squashed = np.tanh(c)
            h = h + present[t] * (on[..., 2 * n :] * squashed - h)
            states[t] = h
            if keep is not None:
                keep.append((*before, on, new, squashed, present[t]))
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both

    def labels(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The best label sequence of each text, by the Viterbi algorithm."""
        if not texts:
            return []
        codes, lengths = encode(texts, max(1, max(map(len, texts))))
        scores, _ = self._scores(codes)
        moves = self.weights["moves"] + self.barred
        best, came = scores[0] + self.first, []
        for t in range(1, len(scores)):
            every = best[:, :, None] + moves
            came.append(every.argmax(axis=1))
            best = np.where((codes[t] != PADDING)[:, None], every.max(axis=1) + scores[t], best)
            came[-1][codes[t] == PADDING] = np.arange(self.labels_count)
        path = np.zeros(codes.shape, np.int8)
        path[-1] = best.argmax(axis=1)
        for t in range(len(came) - 1, -1, -1):
            path[t] = came[t][np.arange(len(texts)), path[t + 1]]
        return [path[:n, i] for i, n in enumerate(lengths)]

    @staticmethod
    def spans(labels: np.ndarray) -> list[tuple[int, int, int]]:
        """(kind, start, stop) of every span in a label sequence."""
        before = np.concatenate([[0], labels[:-1]])
        starts = np.flatnonzero((labels > 0) & ((labels % 2 == 1) | ((labels != before) & (labels - 1 != before))))
        found = []
        for start in starts.tolist():
            inside = (labels[start] + 1) // 2 * 2
            others = np.flatnonzero(labels[start + 1 :] != inside)
            found.append((int(inside) // 2 - 1, start, start + 1 + int(others[0]) if len(others) else len(labels)))
        return found

    def gradients(self, codes: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the true label sequences, and its gradients."""
        keep: list = []
        scores, both = self._scores(codes, keep)
        here = (codes != PADDING).astype(np.float32)[..., None]
        texts, labels = codes.shape[1], self.labels_count
        moves, highest = np.exp(self.weights["moves"] + self.barred), scores.max(axis=2, keepdims=True)
        weight = np.exp(scores - highest)

        # Shares of all label sequences, forward and backward, scaled to sum to one at each place.
        ahead, scale = np.empty_like(scores), np.ones_like(highest)
        for t in range(len(codes)):
            new = (ahead[t - 1] @ moves if t else np.exp(self.first)) * weight[t]
            scale[t] = np.where(here[t] > 0, new.sum(axis=1, keepdims=True), 1)
            ahead[t] = np.where(here[t] > 0, new / scale[t], ahead[t - 1])
        behind, after = np.ones_like(scores), here * weight / scale
        for t in range(len(codes) - 1, 0, -1):
            after[t] *= behind[t]
            behind[t - 1] = np.where(here[t] > 0, after[t] @ moves.T, behind[t])

        chosen = np.eye(labels, dtype=np.float32)[truth] * here
        moved = moves * (ahead[:-1].reshape(-1, labels).T @ after[1:].reshape(-1, labels))
        taken = np.eye(labels, dtype=np.float32)[truth[:-1]].reshape(-1, labels).T @ chosen[1:].reshape(-1, labels)
        loss = (here * (np.log(scale) + highest)).sum() - (chosen * scores).sum() - (taken * self.weights["moves"]).sum()
        slope = (ahead * behind * here - chosen) / texts
        found = {
            "moves": (moved - taken) / texts, "bias": slope.sum(axis=(0, 1)),
            "out": both.reshape(-1, both.shape[2]).T @ slope.reshape(-1, labels),
        }
        into = slope @ self.weights["out"].T
        into = np.stack([into[:, :, : self.hidden], into[::-1, :, self.hidden :]], axis=1)
        found["in"], found["back"] = self._unroll(keep, into, codes)
        return float(loss) / texts, found

    def _unroll(self, steps: list, into: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the recurrent weights, from the last place back to the first."""
        n, back = self.hidden, self.weights["back"]
        turned, own = back.transpose(0, 2, 1), np.zeros_like(back)
        slopes = np.empty((2, len(steps), codes.shape[1], 4 * n), np.float32)
        dh = dc = np.zeros_like(into[0])
        for t in range(len(steps) - 1, -1, -1):
            h, c, on, new, squashed, here = steps[t]
            dh = dh + into[t]
            inner = dc + dh * on[..., 2 * n :] * (1 - squashed**2)
            gates = slopes[:, t]
            gates[..., : 3 * n] = np.concatenate([inner * new, inner * c, dh * squashed], axis=2) * on * (1 - on) * here
            gates[..., 3 * n :] = inner * on[..., :n] * (1 - new**2) * here
            own += h.transpose(0, 2, 1) @ gates
            dc = dc + here * (inner * on[..., n : 2 * n] - dc)
            dh = dh + here * (gates @ turned - dh)
        held = [np.eye(PADDING + 1, dtype=np.float32)[c.ravel()].T for c in (codes, codes[::-1])]
        return np.stack([one @ s.reshape(-1, 4 * n) for one, s in zip(held, slopes)]), own


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[tuple[int, int, int]]]], kinds: int, steps: int = STEPS, seed: int = 1
) -> Tagger:
    """Learn from (text, spans) pairs, spans being (kind, start, stop) without overlap, by Adam."""
    model, draw = Tagger(kinds, seed=seed), np.random.default_rng(seed)
    length = max(1, max(len(text) for text, _ in examples))
    codes, _ = encode([text for text, _ in examples], length)
    truth = np.zeros(codes.shape, np.int64)
    for column, (_, spans) in enumerate(examples):
        for kind, start, stop in spans:
            truth[start:stop, column] = 2 * kind + 2
            truth[start, column] = 2 * kind + 1
    mean = {name: np.zeros_like(w) for name, w in model.weights.items()}
    square = {name: np.zeros_like(w) for name, w in model.weights.items()}
    for step in range(1, steps + 1):
        some = draw.integers(0, len(examples), BATCH)
        _, slopes = model.gradients(codes[:, some], truth[:, some])
        norm = float(np.sqrt(sum((g.astype(np.float64) ** 2).sum() for g in slopes.values())))
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, slope in slopes.items():
            slope = slope * min(1.0, 5 / (norm + 1e-9))
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope**2 - square[name])
            model.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return model
