"""A linear-chain conditional random field with two labels for the lines of a text.

Label 1 is content, label 0 boilerplate. A line's features score its label and
a 2 by 2 table scores neighbouring labels. The field is fitted by gradient ascent on the
conditional log-likelihood and decoded with the Viterbi algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Longer texts are fitted in pieces of this many lines; only the moves across the cuts are left out.
PIECE = 1000


def _logsum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


@dataclass
class LineField:
    weights: np.ndarray  # features x 2
    moves: np.ndarray  # from label x to label

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely label of every line."""
        if not self.weights.size:
            return np.ones(len(features), int)
        scores = (features @ self.weights).tolist()
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        back = []
        low, high = scores[0]
        for boilerplate, content in scores[1:]:
            a, b, c, d = low + stay0, high + to0, low + to1, high + stay1
            back.append((b > a, d >= c))
            low, high = max(a, b) + boilerplate, max(c, d) + content
        label = int(high >= low)
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return np.array(labels[::-1])


def fit(texts: list[np.ndarray], labels: list[int], rounds: int = 80, rate: float = 0.3,
        penalty: float = 1e-3) -> LineField:
    """Fit on texts (lines x features) whose lines all carry the text's own label.

    The texts' pieces are padded to one array, so a step along the lines handles all of them at once.
    With a label missing among the texts nothing can be told apart: every line is content.
    """
    if len(set(labels)) < 2:
        return LineField(np.zeros((0, 2)), np.zeros((2, 2)))
    width, gold = texts[0].shape[1], np.array(labels)
    share = 1 / np.bincount(gold, minlength=2)[gold] / [len(t) for t in texts] / 2  # labels and texts count alike
    pieces = [(text[at:at + PIECE], i) for i, text in enumerate(texts) for at in range(0, len(text), PIECE)]
    pieces.sort(key=lambda piece: -len(piece[0]))
    texts, origin = [text for text, _ in pieces], [i for _, i in pieces]
    gold, share = gold[origin], share[origin]
    sizes = np.array([len(t) for t in texts])
    x = np.zeros((sizes[0], len(texts), width))
    for i, text in enumerate(texts):
        x[:len(text), i] = text
    alive = [int((sizes > t).sum()) for t in range(sizes[0])]
    there = (np.arange(sizes[0])[:, None] < sizes[None]).astype(float)
    truth = np.eye(2)[gold]
    weights, moves = np.zeros((width, 2)), np.zeros((2, 2))
    first, second = [np.zeros_like(weights), np.zeros_like(moves)], [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, rounds + 1):
        scores = x @ weights
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(alive)):
            n = alive[t]
            ahead[t, :n] += _logsum(ahead[t - 1, :n, :, None] + moves, 1)
        for t in range(len(alive) - 2, -1, -1):
            n = alive[t + 1]
            behind[t, :n] = _logsum(moves + (scores[t + 1, :n] + behind[t + 1, :n])[:, None, :], 2)
        total = _logsum(ahead[0] + behind[0], 1)
        likely = np.exp(ahead + behind - total[None, :, None]) * there[:, :, None]
        wrong = (truth[None] * there[:, :, None] - likely) * share[None, :, None]
        pairs = np.zeros((2, 2))
        for t in range(1, len(alive)):
            n = alive[t]
            joint = np.exp(ahead[t - 1, :n, :, None] + moves + (scores[t, :n] + behind[t, :n])[:, None, :]
                           - total[:n, None, None])
            pairs += ((truth[:n, :, None] * truth[:n, None, :] - joint) * share[:n, None, None]).sum(0)
        for k, (value, slope) in enumerate(((weights, np.einsum("tnf,tnl->fl", x, wrong)), (moves, pairs))):
            slope -= penalty * value
            first[k] += 0.1 * (slope - first[k])
            second[k] += 0.01 * (slope ** 2 - second[k])
            value += rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return LineField(weights, moves)
