"""Bounded samples of labelled documents, and the folds that keep some out of training."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """Remainder of the CRC-32 of the id, written as text; 0 for a null id."""
    ident = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(ident.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def balanced_ids(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id`` and label of about ``per_class`` rows of each class, chosen by a hash of the id.

    Rows with a null id or label are left out; of a repeated id one row counts.
    """
    known = labels.select("doc_id", label).dropna().groupBy("doc_id").agg(F.min(label).alias(label))
    shares = {r[label]: per_class / r["n"] for r in known.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    wanted = F.lit(False)
    for value, share in shares.items():
        wanted = wanted | ((F.col(label) == value) & (draw < share))
    return known.filter(wanted)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pd.DataFrame:
    """Distinct whole texts with their label, at most about ``per_class`` of each class, in a fixed order."""
    chosen = F.broadcast(balanced_ids(labels, label, per_class))
    found = docs.select("doc_id", "text").dropna().join(chosen, "doc_id").select("doc_id", "text", label).toPandas()
    return found.sort_values(["doc_id", "text"]).drop_duplicates("text").reset_index(drop=True)


def best_cut(scores: np.ndarray, positive: np.ndarray) -> float:
    """The score between two neighbours that parts the classes best, each class weighing the same.

    Of equally good cuts the middle of the widest gap is taken.
    """
    order = np.argsort(scores, kind="stable")
    s, y = np.asarray(scores, float)[order], np.asarray(positive, float)[order]
    lost = np.cumsum(y) / max(y.sum(), 1)
    alarms = (len(y) - y.sum() - np.cumsum(1 - y)) / max(len(y) - y.sum(), 1)
    gaps = np.append(s[1:], s[-1:] + 1) - s
    error = np.where(gaps > 0, lost + alarms, np.inf)
    best = np.flatnonzero(error <= error.min() + 1e-12)
    at = best[np.argmax(gaps[best])]
    return float(s[at] + gaps[at] / 2)
