"""Toxicity of texts by a support vector machine on a gapped subsequence kernel.

Two strings are alike when they share subsequences of four letters; a letter inserted between
two of them lowers their weight, so an insult is still recognised when it is stretched, dotted
or misspelt. The machine works on Nystroem features: the kernel values against a few landmark
words. Its decision is linear in those values, so all landmarks together reduce to one weight
per subsequence, and a text is scored by table lookups over its bytes.

Labels belong to whole documents while insults are single words. Training therefore alternates:
each toxic document stands for its most suspicious word, each clean document for many, and the
machine is fitted to tell the two apart. A document's score is that of its worst word.

The start of a word counts as a letter. Case is ignored. Null and empty texts score like a text without a suspicious word.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehour.llm.labelled import training_sample
from lakehour.llm.words import Words, blocks

#: Labelled documents of each class that training reads at most.
SAMPLE_PER_CLASS = 2000
LANDMARKS = 240
DECAY = 0.75
ROUNDS = 3
#: Words of clean documents that the machine is told apart from at first; mistaken ones are added.
CLEAN_WORDS = 6000

_CODES = np.zeros(256, np.uint8)
_CODES[ord("a") : ord("z") + 1] = _CODES[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_CODES[ord("0") : ord("9") + 1] = 27
# The start of a word counts as a letter; letters beyond ASCII share three codes by their last byte.
_CODES[[0, 32, *range(9, 14)]] = 28
_CODES[0x80:0xC0] = 29 + np.arange(64) % 3
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0, 32, *range(9, 14)]] = True
_INDEX = np.arange(1 << 20)
_ALL_LETTERS = np.all([(_INDEX >> shift) & 31 > 0 for shift in (0, 5, 10, 15)], axis=0)
_STEPS = [(a, b, c) for a in (1, 2) for b in (1, 2) for c in (1, 2)]


def _subsequences(data: np.ndarray):
    """For each spacing of four letters: the index of the subsequence starting at each byte, and its weight.

    The last six bytes are padding. Index 0 stands for a subsequence that leaves its word.
    """
    size = len(data) - 6
    codes = _CODES[data].astype(np.int32)
    pairs = {step: (codes[: len(codes) - step] << 5) | codes[step:] for step in (1, 2)}
    letter = ~_IS_SPACE[data]
    inside = [np.ones(size, bool)]
    for k in range(1, 7):
        inside.append(inside[-1] & letter[k : k + size])
    for a, b, c in _STEPS:
        index = (pairs[a][:size] << 10) | pairs[c][a + b : a + b + size]
        yield index * inside[a + b + c], DECAY ** (a + b + c - 3)


def _norm(letters):
    """About the root of the kernel with itself of a word of so many letters, so that long words don't score higher."""
    return np.sqrt(np.maximum(letters - 3, 1))


def _profile(word: bytes) -> dict[int, float]:
    """Weight of each subsequence of four letters in a word."""
    profile: dict[int, float] = {}
    data = np.frombuffer(b" " + word + bytes(6), np.uint8)
    norm = _norm(np.count_nonzero(_CODES[data[1:-6]]))
    for index, weight in _subsequences(data):
        for i in index[_ALL_LETTERS[index]].tolist():
            profile[i] = profile.get(i, 0.0) + weight / norm
    return profile


def _kernel(left: list[dict], right: list[dict]) -> np.ndarray:
    """Normalised kernel values between the profiles of two lists of words."""
    columns = {i: n for n, i in enumerate({i for p in right for i in p})}
    table = np.zeros((len(right), len(columns)), np.float32)
    for row, profile in zip(table, right):
        row[[columns[i] for i in profile]] = list(profile.values())
    out = np.zeros((len(left), len(right)))
    for n, profile in enumerate(left):
        shared = [(columns[i], v) for i, v in profile.items() if i in columns]
        if shared:
            at, values = zip(*shared)
            out[n] = table[:, at] @ np.array(values, np.float32)
    return out


@dataclass
class ToxicityModel:
    """``weights`` per subsequence, and the slope and offset that turn a score into a probability."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def worst(self, texts: pa.Array, name: bool = False) -> tuple[np.ndarray, list[bytes]]:
        """The score of each text's worst word (0 without words) and, when asked, the word."""
        scores, names = [], []
        for start, stop in blocks(texts):
            words = Words(texts[start:stop], lower=True)
            gains = np.zeros(len(words.data) + 1, np.float32)
            # One byte further on, a word's first subsequences start at the space before it.
            for index, weight in _subsequences(np.concatenate([[np.uint8(32)], words.padded[: len(words.data) + 6]])):
                gains += np.float32(weight) * self.weights[index]
            worst = np.zeros(stop - start)
            if len(words.starts):
                letters = np.add.reduceat(_CODES[words.data] > 0, words.starts, dtype=np.int32)
                each = np.add.reduceat(gains, words.starts) / _norm(letters)
                full = words.counts > 0
                worst[full] = np.maximum.reduceat(each, words.first[:-1][full])
            scores.append(worst)
            for a, b in zip(words.first, words.first[1:]) if name else ():
                top = a + int(each[a:b].argmax()) if b > a else None
                names.append(b"" if top is None else words.data[words.starts[top] : words.ends[top]].tobytes())
        return np.concatenate(scores) if scores else np.zeros(0), names

    def probability(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts)[0] + self.offset, -30, 30)))


def _first_suspicion(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """How much more often each subsequence occurs in toxic than in clean texts."""
    seen = np.zeros((2, 1 << 20), np.float32)
    for text, label in zip(texts, toxic):
        data = np.frombuffer(b" " + (text.as_py() or "").lower().encode() + bytes(6), np.uint8)
        here = np.zeros(1 << 20, bool)
        for index, _ in _subsequences(data):
            here[index] = True
        seen[int(label)] += here
    odds = np.log((seen[1] + 0.5) / (toxic.sum() + 1)) - np.log((seen[0] + 0.5) / ((~toxic).sum() + 1))
    return np.where((seen[1] >= 2) & (odds > 0) & _ALL_LETTERS, odds * np.sqrt(seen[1]), 0).astype(np.float32)


def _fit_machine(features: np.ndarray, positive: np.ndarray, share: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; the last belongs to the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    y = np.where(positive, 1.0, -1.0)
    share = share * np.where(positive, 0.5 / share[positive].sum(), 0.5 / share[~positive].sum()) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        scaled = x[active] * (cost * share[active])[:, None]
        new = np.linalg.solve(np.eye(len(w)) + scaled.T @ x[active], scaled.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _calibrate(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over the scores, lightly regularised."""
    scale = scores.std() or 1.0
    x = np.stack([scores / scale, np.ones(len(scores))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - toxic) + 1e-2 * w)
    return float(w[0] / scale), float(w[1])


def train(texts: pa.Array, labels: list[int], landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit the model to texts labelled 1 (toxic) or 0. With one class only, every text gets its label's score."""
    toxic = np.array(labels, bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(1 << 20, np.float32), 0.0, 5.0 if toxic.any() else -5.0)
    model = ToxicityModel(_first_suspicion(texts, toxic))
    clean = Words(texts.filter(pa.array(~toxic)), lower=True)
    _, one_each = np.unique(clean.hashes(), return_index=True)
    some = np.random.default_rng(0).permutation(one_each)[:CLEAN_WORDS]
    known_clean = dict.fromkeys(clean.data[clean.starts[i] : clean.ends[i]].tobytes() for i in some)
    for _ in range(ROUNDS):
        _, words = model.worst(texts, name=True)
        count = Counter(w for w, t in zip(words, toxic) if t and w)
        mistaken = dict.fromkeys(w for w, t in zip(words, toxic) if not t and w)
        known_clean.update(mistaken)
        bad = [w for w in count if w not in known_clean]
        good = list(known_clean)
        common = sorted(bad, key=lambda w: (-count[w], w))[: landmarks // 2]
        marks = [m for m in map(_profile, common + list(mistaken)[: landmarks // 2]) if m]
        if not bad or not marks:
            break
        inner = _kernel(marks, marks)
        values, vectors = np.linalg.eigh(inner + 1e-3 * np.trace(inner) / len(inner) * np.eye(len(inner)))
        whiten = vectors @ np.diag(values**-0.5) @ vectors.T
        features = _kernel([_profile(w) for w in bad + good], marks) @ whiten
        share = np.array([count[w] for w in bad] + [1] * len(good), float)
        machine = _fit_machine(features, np.arange(len(features)) < len(bad), share)
        table = np.zeros(1 << 20, np.float32)
        for weight, mark in zip(whiten @ machine[:-1], marks):
            for i, v in mark.items():
                table[i] += weight * v
        model = ToxicityModel(table)
    model.slope, model.offset = _calibrate(model.worst(texts)[0], toxic)
    return model


def train_on(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on a bounded sample of documents labelled in ``labels`` (doc_id, toxic)."""
    return train(*training_sample(documents, labels, "toxic", per_class))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that each text is toxic."""
    return F.arrow_udf(lambda texts: pa.array(model.probability(texts)), "double")(text)
