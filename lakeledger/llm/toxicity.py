"""Toxicity scores from subword embeddings.

A word is the average of vectors of its character n-grams, a passage the
average of its words, and a linear softmax over the passage gives the chance
that it is toxic.  Vectors and softmax are trained together.  A misspelling
that no training text holds still shares most n-grams with the word meant.  A
document is as toxic as its most toxic passage, so that a long harmless text
around a passage doesn't dilute it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.labelled import best_cut, labelled_texts

#: Training texts of each class at most; both classes weigh the same.
TRAIN_PER_CLASS = 2_500
PASSAGE_WORDS = 40
#: A few words say little about a text: shorter passages count as this long.
FEW_WORDS = 20
BUCKETS = 1 << 18
DIMENSIONS = 8
#: Passes over the training texts; small samples get up to ten times as many, to make this many steps.
EPOCHS = 6
STEPS = 20_000
RATE = 0.5
#: Squared gradient that every vector starts with: the higher, the less a rare n-gram moves.
CAUTION = 1.0
#: Passages of a harmless text that a training pass corrects.
HARMLESS_PASSAGES = 3
#: Word scores that a task remembers.
KNOWN_WORDS = 500_000

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Distinct lower-cased words in order of appearance: a word repeated all over a text says no more than once."""
    return list(dict.fromkeys(_WORD.findall(text.lower()))) if text else []


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of 3 to 5 characters of each word, bounded by signs, and each word's first position.

    A word's n-grams stand together; every word has at least one.
    """
    text = "".join(f"<{w}>" for w in words)
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), length)
    left = np.repeat(np.cumsum(length), length) - np.arange(len(code))  # characters from here to the word's end
    hashed, owner = [], []
    rolling = np.zeros(len(code), np.uint64)
    for n in range(1, 6):
        shifted = np.zeros(len(code), np.uint64)
        shifted[: max(0, len(code) - n + 1)] = code[n - 1 :]
        rolling = (rolling + shifted + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        rolling ^= rolling >> np.uint64(31)
        if n >= 3:
            inside = left >= n
            hashed.append(rolling[inside])
            owner.append(word[inside])
    owner_all = np.concatenate(owner)
    order = np.argsort(owner_all, kind="stable")
    buckets = (np.concatenate(hashed)[order] % np.uint64(BUCKETS)).astype(np.int32)
    return buckets, np.searchsorted(owner_all[order], np.arange(len(words)))


@dataclass
class ToxicityModel:
    """The trained network, folded into one number per bucket: averages and the softmax are linear."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.empty(0, np.float32)
        buckets, starts = subwords(words)
        counts = np.diff(np.append(starts, len(buckets)))
        return np.add.reduceat(self.weights[buckets], starts) / counts

    def scores(self, texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in self.logits(texts):
            yield pd.Series(1 / (1 + np.exp(-np.clip(found, -30, 30))))

    def logits(self, texts: Iterator[pd.Series]) -> Iterator[np.ndarray]:
        known: dict[str, float] = {}
        for batch in texts:
            out = np.empty(len(batch))
            for i, text in enumerate(batch):
                words = words_of(text)
                new = [w for w in words if w not in known]
                if len(known) + len(new) > KNOWN_WORDS:
                    known, new = {}, words
                known.update(zip(new, self.word_scores(new).tolist()))
                each = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
                out[i] = passage_means(each).max() if words else 0.0
            yield out + self.bias


def passage_starts(n_words: int) -> np.ndarray:
    """First words of the passages of a text; a short rest joins the passage before it."""
    return np.arange(0, max(1, n_words - PASSAGE_WORDS // 2), PASSAGE_WORDS)


def passage_means(values: np.ndarray) -> np.ndarray:
    """Average word value per passage; a passage below FEW_WORDS is filled up with neutral words."""
    cuts = passage_starts(len(values))
    length = np.maximum(np.diff(np.append(cuts, len(values))), FEW_WORDS)
    return np.add.reduceat(values, cuts) / length


def train(texts: list[str], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train word vectors and softmax by gradient steps on the most toxic passage of each text.

    Without texts of both classes, every text scores the share of toxic ones
    (0.5 without any text) nearest to what is known.
    """
    split = [words_of(t) for t in texts]
    keep = [i for i, w in enumerate(split) if w]
    y = np.asarray(toxic, float)[keep]
    if not 0 < y.sum() < len(y):
        share = y.mean() if len(y) else 0.25
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 4 * share - 2)
    place: dict[str, int] = {}
    docs = [np.fromiter((place.setdefault(w, len(place)) for w in split[i]), np.int64) for i in keep]
    buckets, starts = subwords(list(place))
    ends = np.append(starts[1:], len(buckets))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, DIMENSIONS).astype(np.float32), 0.0
    seen = np.full(BUCKETS, CAUTION, np.float32)
    weight = np.where(y > 0, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    epochs = max(EPOCHS, min(10 * EPOCHS, STEPS // len(docs)))
    for epoch in range(epochs):
        each = np.add.reduceat((vectors @ softmax)[buckets], starts) / (ends - starts)
        rate = RATE * (1 - epoch / epochs)
        for i in rng.permutation(len(docs)):
            # First whole texts, then what now looks worst: one passage of a toxic text, several of a harmless one.
            cuts = np.append(passage_starts(len(docs[i])), len(docs[i])) if epoch else np.array([0, len(docs[i])])
            worst = np.argsort(-passage_means(each[docs[i]]))[: 1 if y[i] else HARMLESS_PASSAGES] if epoch else [0]
            for k in worst:
                words = docs[i][cuts[k] : cuts[k + 1]]
                length = ends[words] - starts[words]
                grams = buckets[np.arange(length.sum()) + np.repeat(starts[words] - np.cumsum(length) + length, length)]
                share = np.repeat(1 / (length * max(len(words), FEW_WORDS)), length).astype(np.float32)
                hidden = share @ vectors[grams]
                error = weight[i] * (1 / (1 + np.exp(-np.clip(hidden @ softmax + bias, -30, 30))) - y[i])
                pull = np.float32(error * len(words)) * share
                np.add.at(seen, grams, pull * pull)  # AdaGrad: the more a vector has moved, the less it moves
                np.subtract.at(vectors, grams, (rate * pull / np.sqrt(seen[grams]))[:, None] * softmax)
                softmax = softmax - np.float32(0.1 * rate * error) * hidden
                bias -= 0.1 * rate * error
    model = ToxicityModel(vectors @ softmax, 0.0)
    reached = np.concatenate(list(model.logits(iter([pd.Series(texts)[keep]]))))
    model.bias = -best_cut(reached, y > 0)  # a chance of one half parts the training texts best
    return model


def fit(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> ToxicityModel:
    """Train on whole texts of rows labelled in ``toxic``, ``per_class`` of each class at most."""
    sample = labelled_texts(docs, labels, "toxic", per_class)
    return train(sample["text"].tolist(), sample["toxic"].to_numpy())


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that a text holds a toxic passage; texts without words, null ones too, get the base rate."""
    shared = model

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from shared.scores(texts)

    return score(text)
