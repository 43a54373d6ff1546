"""Quality of documents by a vote of their nearest labelled neighbours.

A text is described by the shapes of its words (letter case, digits, attached
marks) and by how often a word follows itself.  Weighted and reduced by a singular
value decomposition, these counts are latent-semantic vectors.  The vectors of a
bounded set of labelled documents go to every executor, where blocks of documents
are multiplied with all of them; the most similar ones vote, weighted by cosine.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.samples import labelled_sample

#: Labelled documents of each class among the neighbours at most.
NEIGHBOURS_PER_CLASS = 2500
#: Dimensions of the latent space.
DIMENSIONS = 32
#: Neighbours that vote.
VOTERS = 15
#: Shapes that become terms, by the number of documents that have them.
MAX_TERMS = 2000
#: Documents multiplied with the neighbours at once.
BLOCK = 512
#: Characters of a word that are read as one; what follows is a word of its own.
LONGEST_WORD = 64
#: Words that one Python worker remembers before its memory starts afresh.
MEMORY_WORDS = 1 << 20

_RUNS = re.compile(r"(.)\1+", re.S)


def words_of(text: str) -> list[str]:
    """Words between white space; longer ones than ``LONGEST_WORD``, as in scripts
    without spaces, in consecutive pieces."""
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [w[i:i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]


def word_shape(word: str) -> str:
    """Classes of a word's characters, equal neighbours joined: ``Ab1!!`` is ``Aa0!``."""
    classes = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return _RUNS.sub(r"\1", classes) + ("+" if len(word) > 20 else "")


class Shapes(dict):
    """Numbers of the terms of words; shapes that are no term share number 0."""

    def __init__(self, terms: dict[str, int]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> int:
        self[word] = number = self.terms.get(word_shape(word), 0)
        return number

    def counts(self, text: str) -> np.ndarray:
        """How often each term occurs; the last one is a word after itself."""
        if len(self) > MEMORY_WORDS:
            self.clear()
        words = words_of(text)
        found = np.bincount(np.fromiter(map(self.__getitem__, words), np.int64, len(words)),
                            minlength=len(self.terms) + 2).astype(np.float32)
        found[-1] = sum(map(eq, words, words[1:]))
        return found


@dataclass
class Neighbours:
    """Terms, their weights in the latent space, and the labelled vectors."""

    terms: dict[str, int]
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        at = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) @ self.space
        return at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        near = self.embed(counts) @ self.vectors.T
        k = min(VOTERS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 4
        share = ((weight * self.labels[best]).sum(1) + 0.1 * self.prior) / (weight.sum(1) + 0.1)
        return np.where(counts.sum(1) > 0, share, self.prior)


def fit_neighbours(texts: list[str], labels: np.ndarray, weight: np.ndarray) -> Neighbours:
    shapes = Counter(s for t in texts for s in {word_shape(w) for w in set(words_of(t))})
    common = [s for s, n in sorted(shapes.items(), key=lambda x: (-x[1], x[0])) if n >= 3][:MAX_TERMS]
    terms = {s: i + 1 for i, s in enumerate(common)}
    reader = Shapes(terms)
    counts = np.array([reader.counts(t) for t in texts])
    rarity = np.log((1 + len(texts)) / (1 + (counts > 0).sum(0))) + 0.2
    shares = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * rarity
    _, directions = np.linalg.eigh(shares.T @ shares)
    space = (rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    found = Neighbours(terms, space, np.zeros((0, 0)), labels.astype(np.float32), float((weight * labels).sum() / weight.sum()))
    found.vectors = found.embed(counts).astype(np.float32)
    return found


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  per_class: int = NEIGHBOURS_PER_CLASS) -> Neighbours | None:
    """Neighbours from a bounded sample of the labelled documents; None without any."""
    rows = labelled_sample(docs, labels, label, per_class)
    if not len(rows):
        return None
    return fit_neighbours(rows["text"].tolist(), rows["label"].to_numpy(), rows["weight"].to_numpy())


def quality_score(text: Column, neighbours: Neighbours | None) -> Column:
    """From 0 to 1, higher for likelier good texts.  Null and empty texts get the
    share of good documents, and so does every text if nothing was labelled."""
    if neighbours is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Shapes(neighbours.terms)
        for texts in batches:
            yield pd.Series(np.concatenate([
                neighbours.vote(np.array([reader.counts(t or "") for t in texts[i:i + BLOCK]]))
                for i in range(0, len(texts), BLOCK)]).astype(float) if len(texts) else [], dtype=float)

    return score.asNondeterministic()(text)  # so that it runs once for all columns
