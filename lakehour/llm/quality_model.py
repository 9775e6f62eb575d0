"""Quality of texts by gradient-boosted trees over document statistics.

The statistics (length, repetition, letter case, symbols and so on) come from array operations
over a batch's bytes. Trees are grown on histograms of binned statistics and stored flat, as
arrays of split features, thresholds and children, so that a batch walks down all trees at once.

Null and empty texts have all statistics zero and get the score of such a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehour.llm.compression import repeated_words
from lakehour.llm.labelled import training_sample
from lakehour.llm.words import Words, mix, per_block

#: Labelled documents of each class that training reads at most.
SAMPLE_PER_CLASS = 3000
TREES = 80
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
MIN_LEAF = 5

_CLASSES = {
    "upper": [*range(65, 91)],
    "digit": [*range(48, 58)],
    "stop": [ord(c) for c in ".,;:"],
    "shout": [ord(c) for c in "!?"],
    "bar": [ord("|")],
    "symbol": [ord(c) for c in "#*$%&<>@^~=+_\\/{}[]"],
    "line": [10],
    "other": [*range(128, 256)],
}


def _statistics(words: Words, texts: pa.Array) -> np.ndarray:
    edges, counts = words.edges, words.counts
    size = np.maximum(np.diff(edges) - 1, 1)
    n = np.maximum(counts, 1)
    columns = [np.log1p(counts), (size - counts) / n, repeated_words(words) / n]
    own = np.stack([words.text_of.astype(np.uint64), words.hashes()]) if len(words.starts) else np.zeros((2, 0), np.uint64)
    order = np.lexsort(own[::-1])
    text, word = own[0][order], own[1][order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (word[1:] != word[:-1])
    columns.append(np.bincount(text[new].astype(np.int64), minlength=len(counts)) / n)
    for members in _CLASSES.values():
        flag = np.zeros(256, np.int32)
        flag[members] = 1
        total = np.concatenate([[0], np.cumsum(flag[words.data])])
        columns.append((total[edges[1:]] - total[edges[:-1]]) / size)
    return np.stack(columns, axis=1) * (counts > 0)[:, None]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text."""
    parts = per_block(texts, _statistics)
    return np.concatenate(parts) if parts else np.zeros((0, 4 + len(_CLASSES)))


@dataclass
class Trees:
    """Boosted trees; row t of each array is tree t, a leaf being its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(x), len(self.feature)), np.int64)
        row = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            right = x[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = self.child[tree, node, right.astype(np.int8)]
        total = self.base + self.value[tree, node].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def _grow(bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[list, np.ndarray]:
    """One tree as rows (feature, bin, left, right, value), and the value each row gets."""
    nodes, out = [[0, BINS, 0, 0, 0.0]], np.zeros(len(bins))
    work = [(0, np.arange(len(bins)), 0)]
    features = bins.shape[1]
    offset = np.arange(features) * BINS
    while work:
        at, rows, depth = work.pop()
        g, h = gradient[rows].sum(), weight[rows].sum()
        nodes[at][4] = LEARNING_RATE * g / (h + 1)
        best = 0.0
        if depth < DEPTH and len(rows) >= 2 * MIN_LEAF:
            flat = (bins[rows] + offset).ravel()
            sums = [
                np.bincount(flat, np.repeat(v, features), features * BINS).reshape(features, BINS).cumsum(axis=1)
                for v in (gradient[rows], weight[rows], np.ones(len(rows)))
            ]
            gl, hl, nl = sums
            gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
            gain[(nl < MIN_LEAF) | (len(rows) - nl < MIN_LEAF)] = 0
            feature, cut = np.unravel_index(gain.argmax(), gain.shape)
            best = gain[feature, cut]
        if best > 1e-6:
            left = bins[rows, feature] <= cut
            nodes[at][:4] = [int(feature), int(cut), len(nodes), len(nodes) + 1]
            for part in (rows[left], rows[~left]):
                work.append((len(nodes), part, depth + 1))
                nodes.append([0, BINS, len(nodes), len(nodes), 0.0])
        else:
            nodes[at][1:4] = [BINS, at, at]
            out[rows] = nodes[at][4]
    return nodes, out


def train(texts: pa.Array, labels: list[int]) -> Trees:
    """Fit trees to texts labelled 1 (good) or 0. Without any labels every text scores one half."""
    x, y = statistics(texts), np.array(labels, float)
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(x) else np.zeros((x.shape[1], BINS - 1))
    bins = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1).astype(np.int64)
    rate = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(rate / (1 - rate)))
    total, trees = np.full(len(y), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        nodes, step = _grow(bins, y - p, p * (1 - p)) if len(y) else ([[0, BINS, 0, 0, 0.0]], total)
        total = total + step
        trees.append(nodes)
    size = max(map(len, trees))
    flat = np.zeros((TREES, size, 5))
    for t, nodes in enumerate(trees):
        flat[t, : len(nodes)] = nodes
    feature, cut = flat[..., 0].astype(np.int64), flat[..., 1].astype(np.int64)
    threshold = np.where(cut < BINS - 1, cuts[feature, np.minimum(cut, BINS - 2)], np.inf)
    return Trees(feature, threshold, flat[..., 2:4].astype(np.int64), flat[..., 4], base)


def train_on(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Trees:
    """Train on a bounded sample of documents labelled in ``labels`` (doc_id, quality)."""
    return train(*training_sample(documents, labels, "quality", per_class))


def quality(text: Column | str, trees: Trees) -> Column:
    """Probability that each text is of good quality."""
    return F.arrow_udf(lambda texts: pa.array(trees.score(statistics(texts))), "double")(text)
