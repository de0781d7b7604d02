"""Documents whose rule statistics are out of the ordinary, found by an isolation forest.

The statistics are those of well-known quality rules: numbers of words,
symbols, repeated lines and repeated passages.  Random splits isolate an
unusual document after few steps; the mean path length over many trees is
turned into an anomaly score (Liu, Ting and Zhou, 2008).  The score beyond
which a document is rejected is calibrated on labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.labelled import labelled_texts

#: Labelled texts of each class at most.
TRAIN_PER_CLASS = 2_500
TREES = 100
TREE_SAMPLE = 1_024
#: Bad rows for each good one that the forest grows on.  A few show it what sets
#: them apart, and stay rare enough to be isolated early.
BAD_SHARE = 0.01
#: Share of good documents that calibration may reject at most.
GOOD_LOSS = 0.01
#: Words of a passage that counts as repeated.
WINDOW = 5

_SPACE = b" \t\n\v\f\r"
STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols of ``#*$%&|<>``, repeated lines, and words in repeated 5-word windows.

    Words are split at ASCII white space; lines without a word don't count;
    a null text has zeros.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    chars = len(text or "") - sum(data.count(c) for c in _SPACE)
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > WINDOW:
        code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        n = len(words) - WINDOW + 1
        window = np.zeros(n, np.uint64)
        for i in range(WINDOW):
            window = (window ^ (window >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + code[i : i + n]
        order = np.argsort(window, kind="stable")
        same = window[order][1:] == window[order][:-1]
        if same.any():
            twice = np.zeros(n + WINDOW, np.int64)
            starts = order[np.append(same, False) | np.append(False, same)]
            np.add.at(twice, starts, 1)
            np.add.at(twice, starts + WINDOW, -1)
            repeated = int(np.count_nonzero(np.cumsum(twice)[: len(words)]))
    return len(words), chars, sum(map(data.count, b"#*$%&|<>")), len(lines) - len(set(lines)), repeated


def base_failed(stats: np.ndarray) -> np.ndarray:
    """Under 10 words, or more than a fifth of them in repeated windows."""
    return (stats[:, 0] < 10) | (100 * stats[:, 4] > 20 * stats[:, 0])


def _ratios(stats: np.ndarray) -> np.ndarray:
    words, chars, symbols, lines, repeats = stats.astype(float).T
    n = np.maximum(words, 1)
    return np.column_stack([np.log1p(words), chars / n, symbols / n, lines / n, repeats / n])


def _usual_depth(n: np.ndarray | float) -> np.ndarray:
    """Mean depth at which a search in a random tree of ``n`` rows fails."""
    n = np.maximum(n, 1.0)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


@dataclass
class Forest:
    """Trees in arrays: node 2i + 1 and 2i + 2 stand below node i."""

    feature: np.ndarray
    cut: np.ndarray
    size: np.ndarray  # training rows in a leaf; 0 where a node splits
    norm: float
    threshold: float = np.inf

    def anomaly(self, stats: np.ndarray) -> np.ndarray:
        """0 to 1; the shorter the paths, the nearer to 1."""
        x = _ratios(stats)
        total = np.zeros(len(x))
        for feature, cut, size in zip(self.feature, self.cut, self.size):
            node, depth = np.zeros(len(x), int), np.zeros(len(x))
            while (inner := size[node] == 0).any():
                right = x[np.arange(len(x)), feature[node]] >= cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
                depth += inner
            total += depth + _usual_depth(size[node])
        return 2 ** (-total / len(self.size) / self.norm)


def grow(stats: np.ndarray, seed: int = 7) -> Forest:
    """A forest on random subsets of the rows; trees end at the depth where a usual row is isolated."""
    rng = np.random.default_rng(seed)
    x = _ratios(stats)
    rows = min(TREE_SAMPLE, len(x))
    height = int(np.ceil(np.log2(max(rows, 2))))
    shape = (TREES, 2 ** (height + 1) - 1)
    feature, cut, size = np.zeros(shape, int), np.zeros(shape), np.zeros(shape)
    for tree in range(TREES):
        below = {0: rng.choice(len(x), rows, replace=False)}
        for node in range(shape[1]):
            if (own := below.pop(node, None)) is None:
                continue
            low, high = x[own].min(0), x[own].max(0)
            open_ = np.flatnonzero(high > low)
            if not len(open_) or 2 * node + 2 >= shape[1]:
                size[tree, node] = len(own)
                continue
            f = feature[tree, node] = rng.choice(open_)
            c = cut[tree, node] = low[f] + (high[f] - low[f]) * (1 - rng.random())
            right = x[own, f] >= c
            below[2 * node + 1], below[2 * node + 2] = own[~right], own[right]
    return Forest(feature, cut, size, float(_usual_depth(float(rows))) or 1.0)


def train(stats: np.ndarray, good: np.ndarray) -> Forest | None:
    """Grow on good rows and a few bad ones; reject beyond the score that GOOD_LOSS of the good exceed.

    None without good rows: then nothing is out of the ordinary.
    """
    stats, good = np.asarray(stats).reshape(-1, 5), np.asarray(good).astype(bool)
    passed = ~base_failed(stats)
    usual, bad = stats[passed & good], stats[passed & ~good]
    if not len(usual):
        return None
    forest = grow(np.concatenate([usual, bad[: int(np.ceil(BAD_SHARE * len(usual)))]]))
    forest.threshold = float(np.quantile(forest.anomaly(usual), 1 - GOOD_LOSS))
    return forest


def fit(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> Forest | None:
    sample = labelled_texts(docs, labels, "quality", per_class)
    return train(np.array([statistics(t) for t in sample["text"]], np.int64), sample["quality"].to_numpy())


def judge(text: str | Column, forest: Forest | None) -> Column:
    """The statistics of a whole text with ``base_failed``, ``anomaly`` (0 to 1) and ``kept``."""

    @F.pandas_udf(f"{STATISTICS}, base_failed boolean, anomaly double, kept boolean")
    def verdict(texts: pd.Series) -> pd.DataFrame:
        stats = np.array([statistics(t) for t in texts], np.int64).reshape(-1, 5)
        found = pd.DataFrame(stats, columns=[c.split()[0] for c in STATISTICS.split(", ")])
        found["base_failed"] = base_failed(stats)
        found["anomaly"] = forest.anomaly(stats) if forest else 0.0
        found["kept"] = ~found["base_failed"] & (found["anomaly"] <= (forest.threshold if forest else np.inf))
        return found

    return verdict(text)
