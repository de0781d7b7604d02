"""Quality scores learned from preferences between pairs of documents.

A Bradley-Terry model: the chance that document a is preferred to document b
is the logistic function of the difference of their scores, and a score is
linear in features of the text.  A document is rejected when its score lies
below a quantile of the scores of known documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.labelled import labelled_texts

#: Training texts of each class at most.
TRAIN_PER_CLASS = 2_500
#: Documents of lower quality that each better one is compared with.
RIVALS = 20
#: Scores from here on count as good.
GOOD = 0.3

_SYMBOLS = "#*$%&|<>{}[]\\^~=_@+"
_CLASSES = np.zeros((256, 8))
for _i, _chars in enumerate(
    ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", _SYMBOLS, "\n", " \t\r\v\f")
):
    _CLASSES[list(_chars.encode()), _i] = 1


def features(text: str | None) -> np.ndarray:
    """Shares of character kinds, and of repeated words and lines; a text without words has only zeros and a flag."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return np.append(np.zeros(15), 1.0)
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES
    lower, upper, digits, stops, shouts, symbols, breaks, _ = kinds / len(data)
    lines = [x for x in data.split(b"\n") if x.strip()]
    distinct = len(set(words))
    return np.array(
        [
            np.sqrt(upper),
            upper / (upper + lower + 1e-3),
            np.sqrt(digits),
            stops,
            np.sqrt(shouts),
            np.sqrt(symbols),
            min(symbols * len(data) / len(words), 1.0),
            min(shouts * len(data) / len(words), 1.0),
            breaks,
            # Long texts repeat words anyway, about as the root of their length.
            1 - min(1.0, distinct / len(words) ** 0.8),
            1 - len(set(zip(words, words[1:]))) / max(len(words) - 1, 1),
            1 - len(set(lines)) / len(lines),
            min(len(data) / len(words), 40) / 40,
            max(map(len, words)) > 60,
            1 / (1 + len(words)),
            0.0,
        ]
    )


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float  # the score at the chosen quantile

    def scores(self, texts: pd.Series) -> pd.Series:
        """0 to 1, and GOOD at the quantile below which documents are rejected."""
        found = np.array([features(t) for t in texts]).reshape(-1, len(self.mean))
        strength = np.clip((found - self.mean) / self.scale, -8, 8) @ self.weights - self.cut
        return pd.Series(1 / (1 + np.exp(-np.clip(strength + np.log(GOOD / (1 - GOOD)), -30, 30))))


def train(texts: list[str], good: np.ndarray, seed: int = 7) -> QualityModel:
    """Learn from pairs of a good and a bad text, then reject below the quantile that agrees with most labels.

    Without texts of both classes there are no preferences, and every text is good.
    """
    x, good = np.array([features(t) for t in texts]).reshape(-1, 16), np.asarray(good).astype(bool)
    if good.all() or not good.any():
        return QualityModel(np.zeros(16), np.ones(16), np.zeros(16), -1.0)
    mean, scale = x.mean(0), x.std(0) + 1e-3
    x = np.clip((x - mean) / scale, -8, 8)
    rng = np.random.default_rng(seed)
    better = np.repeat(np.flatnonzero(good), RIVALS)
    difference = x[better] - x[rng.choice(np.flatnonzero(~good), len(better))]
    weights = np.zeros(x.shape[1])
    for _ in range(400):
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        weights += 0.5 * (difference.T @ (1 - chance) / len(difference) - 1e-3 * weights)
    strength = x @ weights
    # Balanced classes; bad texts among a hundred quantiles, the lowest one that parts the labels best.
    cuts = np.quantile(strength, np.linspace(0, 1, 101))
    errors = [np.mean(strength[good] < c) + np.mean(strength[~good] >= c) for c in cuts]
    return QualityModel(mean, scale, weights, float(cuts[int(np.argmin(errors))]))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> QualityModel:
    """Train on whole texts of rows labelled in ``quality``, ``per_class`` of each class at most."""
    sample = labelled_texts(docs, labels, "quality", per_class)
    return train(sample["text"].tolist(), sample["quality"].to_numpy())


def quality(text: str | Column, model: QualityModel) -> Column:
    """Quality of a whole text from 0 to 1; null and empty texts get the score of a text without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return model.scores(texts)

    return score(text)
