"""Toxic passages by a linear-chain conditional random field over words.

Labels exist for documents, not for words.  Words (and beginnings of words, for
their inflected forms) that occur almost only in toxic documents therefore label
the words to learn from.  The field weighs these features and how toxic and other
words follow each other.  Forward and backward messages give each word's marginal
probability; a document's score is calibrated on the sum of its marginals.

A text is always read whole.  Words are runs of letters and digits, whatever joins
them.  Runs that are too long for a word, and runs in scripts without blanks, are
read as pieces that start at every character.  Words without any feature all look
the same to the field, so the messages cross a run of them by a power of one 2 x 2
matrix.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.samples import labelled_sample

#: Labelled documents of each class that the model is trained on at most.
TRAIN_PER_CLASS = 1500
#: Lengths of word beginnings used as features besides the whole word.
BEGINNINGS = 4, 5, 6
#: The same in scripts without blanks, where words have few characters.
SHORT_BEGINNINGS = 2, 3, 4
#: Characters from which a run of letters is read as pieces, and characters of a piece.
LONG_RUN, PIECE = 24, 6
#: Times more frequent in toxic documents than in others to label a word as toxic.
TELLING = 20.0
#: Toxic documents with a feature below which it says nothing.
MIN_DOCUMENTS = 3
#: Words around a telling word that the field is trained on, and such places in a document.
CONTEXT, PLACES = 8, 6
#: Run of featureless words from which its length makes no difference any more.
LONGEST_RUN = 2048
#: Words that one Python worker remembers before its memory starts afresh.
MEMORY_WORDS = 1 << 20

_RUN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")
_TOXICITY = "score double, spans array<struct<start: int, end: int, probability: double>>"


def is_split(run: str) -> bool:
    """Whether a run of letters is read as pieces instead of as one word."""
    return len(run) >= LONG_RUN or not (run.isascii() or _UNSPACED.search(run) is None)


def words_of(text: str) -> Iterator[str]:
    """The words of a text, and the pieces of its long and unspaced runs."""
    for run in _RUN.findall(text):
        if is_split(run):
            yield from (run[i:i + PIECE] for i in range(len(run)))
        else:
            yield run


def places_of(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each of :func:`words_of`."""
    for run in _RUN.finditer(text):
        start, end = run.span()
        if is_split(run[0]):
            yield from ((i, min(i + PIECE, end)) for i in range(start, end))
        else:
            yield start, end


def word_features(word: str) -> list[str]:
    word = word.lower()
    beginnings = BEGINNINGS if word.isascii() or not _UNSPACED.match(word) else SHORT_BEGINNINGS
    return [word + "$", *(word[:k] for k in beginnings if len(word) >= k)]


@dataclass
class Field:
    """A trained field: feature weights, the bias of the toxic state, log weights
    of the transitions, and the calibration of documents' scores."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray
    calibration: tuple[float, float]


def telling_features(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> set[str]:
    """Features that occur almost only in toxic documents."""
    found: dict[str, list[float]] = defaultdict(lambda: [0, 0.0, 0.0])  # toxic documents, and weights of both classes
    for text, label, w in zip(texts, toxic, weight):
        if label:
            for f in {f for word in set(words_of(text)) for f in word_features(word)}:
                found[f][0] += 1
                found[f][2] += w
    found = {f: n for f, n in found.items() if n[0] >= MIN_DOCUMENTS}
    known: dict[str, list[str]] = {}
    for text, label, w in zip(texts, toxic, weight):
        if not label:
            words = set(words_of(text))
            known.update((word, [f for f in word_features(word) if f in found]) for word in words if word not in known)
            for f in {f for word in words for f in known[word]}:
                found[f][1] += w
    plain, bad, smooth = *(1e-9 + sum(weight[toxic == c]) for c in (0, 1)), max(weight) / 2
    return {f for f, (_, a, b) in found.items() if b / bad >= TELLING * (a + smooth) / plain}


def marginals(emit: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of many windows of equal length (rows): each word's probability of being
    toxic, and the expected transitions, summed over the words."""
    n, length = emit.shape
    node = np.stack([np.ones_like(emit), np.exp(emit)], axis=2)
    step = np.exp(steps)
    ahead, behind = np.ones((length, n, 2)), np.ones((length, n, 2))
    ahead[0] = node[:, 0]
    for t in range(1, length):
        ahead[t] = (ahead[t - 1] @ step) * node[:, t]
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        behind[t] = (behind[t + 1] * node[:, t + 1]) @ step.T
        behind[t] /= behind[t].sum(1, keepdims=True)
    both = ahead * behind
    pairs = np.einsum("tni,ij,tnj->tnij", ahead[:-1], step, (behind * node.transpose(1, 0, 2))[1:])
    pairs /= pairs.sum((2, 3), keepdims=True)
    return (both[:, :, 1] / both.sum(2)).T, pairs.sum((0, 1))


def train_field(texts: list[str], toxic: np.ndarray, weight: np.ndarray, rounds: int = 100) -> Field:
    """Fit the field to windows around telling words, and as many without any."""
    telling = telling_features(texts, toxic, weight)
    number = {f: i + 1 for i, f in enumerate(sorted(telling))}  # 0: no feature
    rng, width = np.random.default_rng(3), len(BEGINNINGS) + 1
    features, labels = [], []
    known: dict[str, list[int]] = {}
    for text, label in zip(texts, toxic):
        words = list(words_of(text))
        for w in words:
            if w not in known:
                known[w] = [number[f] for f in word_features(w) if f in number]
        places = [i for i, w in enumerate(words) if known[w]] or [int(rng.integers(len(words) or 1))]
        if len(places) > PLACES:  # from anywhere in the text
            places = rng.choice(places, PLACES, replace=False).tolist()
        for place in places:
            window = np.zeros((2 * CONTEXT + 1, width), np.int64)
            for k, w in enumerate(words[max(0, place - CONTEXT):place + CONTEXT + 1]):
                window[k, :len(known[w])] = known[w]
            features.append(window)
            labels.append((window[:, 0] > 0) & bool(label))
    x, y = np.array(features), np.array(labels, float)
    weights, steps = np.zeros(len(number) + 2), np.zeros((2, 2))  # the last one is the bias
    pair_counts = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            pair_counts[a, b] = ((y[:, :-1] == a) & (y[:, 1:] == b)).sum()
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, steps)]
    for i in range(1, rounds + 1):
        p, pairs = marginals(weights[x].sum(2) + weights[-1], steps)
        error = y - p
        slope = np.bincount(x.ravel(), np.repeat(error.ravel(), width), len(weights))
        slope[0], slope[-1] = 0, error.sum()
        for value, grad, (m, v) in ((weights, slope, moments[0]), (steps, pair_counts - pairs, moments[1])):
            grad = grad / len(x) - 1e-4 * value
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            value += 0.1 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    found = Field({f: float(weights[i]) for f, i in number.items()}, float(weights[-1]), steps, (0.0, 0.0))
    tagger = Tagger(found)
    totals = np.array([math.log1p(sum(p for _, p in tagger.tag(words_of(t)))) for t in texts])
    found.calibration = _logistic(totals, toxic, weight / weight.sum())
    return found


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak prior."""
    x1, at = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x1 @ at))
        slope = x1.T @ (weight * (y - p)) - 1e-3 * at
        at = at + np.linalg.solve((x1 * (weight * p * (1 - p))[:, None]).T @ x1 + 1e-3 * np.eye(2), slope)
    return float(at[0]), float(at[1])


class Tagger(dict):
    """Marginals of the words that have features, for one text at a time.

    As a dict it maps words to the weight of their toxic state, or to None."""

    def __init__(self, field: Field):
        super().__init__()
        self.field = field
        step = np.exp(field.steps)
        plain = step * np.array([1.0, math.exp(field.bias)])
        runs = [np.eye(2)]
        for _ in range(LONGEST_RUN):
            runs.append(runs[-1] @ plain)
            runs[-1] /= runs[-1].sum()
        #: From a word over a run of plain words to the next word, by the run's length.
        self.over = [tuple((r @ step).ravel().tolist()) for r in runs]
        #: From the text's start, and to its end.  The first word has no transition into it.
        first = np.array([1.0, math.exp(field.bias)])
        self.into = [(1.0, 1.0), *(tuple((first @ r @ step).tolist()) for r in runs)][:LONGEST_RUN + 1]
        self.out = [tuple(r.sum(1).tolist()) for r in runs]

    def __missing__(self, word: str) -> float | None:
        if len(self) > MEMORY_WORDS:
            self.clear()
        found = [self.field.weights[f] for f in word_features(word) if f in self.field.weights]
        self[word] = value = math.exp(self.field.bias + sum(found)) if found else None
        return value

    def tag(self, words: Iterable[str]) -> list[tuple[int, float]]:
        """Places of words with features, and how likely each is toxic."""
        at, last = [], -1
        for last, e in enumerate(map(self.__getitem__, words)):
            if e is not None:
                at.append((last, e))
        if not at:
            return []
        ahead = []
        for k, (i, e) in enumerate(at):
            if k:
                a, b, c, d = self.over[min(i - at[k - 1][0] - 1, LONGEST_RUN)]
                x, y = x * a + y * c, x * b + y * d
            else:
                x, y = self.into[min(i, LONGEST_RUN)]
            y *= e
            x, y = x / (x + y), y / (x + y)
            ahead.append((x, y))
        x, y = self.out[min(last - at[-1][0], LONGEST_RUN)]
        tagged = []
        for k in range(len(at) - 1, -1, -1):
            p, q = ahead[k]
            tagged.append((at[k][0], q * y / (p * x + q * y)))
            if k:
                a, b, c, d = self.over[min(at[k][0] - at[k - 1][0] - 1, LONGEST_RUN)]
                y *= at[k][1]
                x, y = a * x + b * y, c * x + d * y
                x, y = x / (x + y), y / (x + y)
        return tagged[::-1]


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = TRAIN_PER_CLASS) -> Field:
    """Train on a bounded sample of the labelled documents.  Without any toxic one
    the field has no features, and every document gets the same low score."""
    rows = labelled_sample(docs, labels, label, per_class)
    if not len(rows):
        return Field({}, -5.0, np.zeros((2, 2)), (0.0, -5.0))
    return train_field(rows["text"].tolist(), rows["label"].to_numpy(int), rows["weight"].to_numpy())


def toxicity(text: Column, field: Field) -> Column:
    """A struct for each whole text: ``score`` from 0 to 1, and ``spans`` of words
    that are more likely toxic than not (character offsets, probability).  Null and
    empty texts get the score of a text without any telling word."""
    slope, offset = field.calibration

    @F.pandas_udf(_TOXICITY)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(field)
        for texts in batches:
            rows = []
            for text in texts:
                tagged = tagger.tag(words_of(text)) if text else []
                toxic = {i: p for i, p in tagged if p >= 0.5}
                spans = [{"start": start, "end": end, "probability": toxic[i]}
                         for i, (start, end) in enumerate(places_of(text)) if i in toxic] if toxic else []
                rows.append((1 / (1 + math.exp(-offset - slope * math.log1p(sum(p for _, p in tagged)))), spans))
            yield pd.DataFrame(rows, columns=["score", "spans"])

    return score.asNondeterministic()(text)  # so that it runs once for filters and columns


def drop_toxic(docs: DataFrame, field: Field, from_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``from_score``, with their columns."""
    scored = docs.withColumn("__toxicity", toxicity(F.col("text"), field))
    return scored.where(F.col("__toxicity.score") < from_score).drop("__toxicity")
