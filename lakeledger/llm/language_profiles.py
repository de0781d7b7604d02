"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists a language's most frequent character n-grams by rank.  A
document's own most frequent n-grams are compared with each profile: the
distance sums how far each n-gram is out of place, and an n-gram that the
profile lacks counts as far as possible.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.labelled import labelled_texts

#: Training texts of each language at most.
TRAIN_PER_LANGUAGE = 1_000
#: n-grams in a profile.
PROFILE = 400
MAX_N = 3
#: Characters looked at together; longer texts are counted piece by piece.
PIECE = 1_000_000
UNKNOWN = "und"


SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to MAX_N letters or word edges, ascending, and their counts."""
    grams, counts = [np.empty(0, np.uint64)], [np.empty(0)]
    for at in range(0, len(text), PIECE):
        code = np.frombuffer(text[at : at + PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        code = np.where(_letters()[code], code, SPACE).astype(np.uint64)
        code = np.concatenate([[np.uint64(SPACE)], code, [np.uint64(SPACE)]])
        code = code[np.append(True, (code[1:] != SPACE) | (code[:-1] != SPACE))]
        letter = code != SPACE
        two = code[:-1] << np.uint64(21) | code[1:]
        three = (two[:-1] << np.uint64(21) | code[2:])[letter[1:-1]]
        found, n = np.unique(np.concatenate([code[letter], two if letter.any() else two[:0], three]), return_counts=True)
        grams.append(found)
        counts.append(n)
    if len(grams) == 2:
        return grams[1], counts[1]
    every, place = np.unique(np.concatenate(grams), return_inverse=True)
    return every, np.bincount(place, np.concatenate(counts), len(every))


def ranking(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The PROFILE most frequent n-grams and their ranks from 0; equally frequent ones share their mean rank."""
    top = np.lexsort((grams, -counts))[:PROFILE]
    c = counts[top]
    starts = np.flatnonzero(np.append(True, c[1:] != c[:-1])) if len(c) else np.empty(0, int)
    ends = np.append(starts[1:], len(c))
    return grams[top], np.repeat((starts + ends - 1) / 2, ends - starts)


@dataclass
class Profiles:
    languages: list[str]
    grams: np.ndarray  # those of any profile, ascending
    ranks: np.ndarray  # by n-gram and language; PROFILE where a profile lacks the n-gram

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language at the least distance, and 1 minus that distance as a share of the largest possible."""
        grams, ranks = ranking(*gram_counts(text or ""))
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        theirs = np.where((self.grams[at] == grams)[:, None], self.ranks[at], PROFILE)
        distance = np.where(theirs == PROFILE, PROFILE, np.abs(theirs - ranks[:, None])).mean(0)
        best = int(np.argmin(distance))
        return self.languages[best], float(1 - distance[best] / PROFILE)


def train(texts: list[str], languages: list[str]) -> Profiles:
    """Profiles from the summed n-gram counts of each language's texts; languages without letters get none."""
    profiles = {}
    for language in sorted(set(languages)):
        own = [gram_counts(t) for t, other in zip(texts, languages) if other == language]
        every, place = np.unique(np.concatenate([g for g, _ in own]), return_inverse=True)
        if len(every):
            profiles[language] = ranking(every, np.bincount(place, np.concatenate([c for _, c in own])))
    grams = np.unique(np.concatenate([g for g, _ in profiles.values()])) if profiles else np.empty(0, np.uint64)
    ranks = np.full((len(grams), len(profiles)), float(PROFILE))
    for i, (g, r) in enumerate(profiles.values()):
        ranks[np.searchsorted(grams, g), i] = r
    return Profiles(list(profiles), grams, ranks)


def fit(docs: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> Profiles:
    """Profiles from whole texts with a language in ``lang``, ``per_language`` of each at most."""
    sample = labelled_texts(docs, docs, "lang", per_language)
    return train(sample["text"].tolist(), sample["lang"].tolist())


def language(text: str | Column, profiles: Profiles) -> Column:
    """``lang_pred`` and ``score`` from 0 to 1 of a whole text; ``und`` and 0 without letters or profiles."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(t) for t in texts], columns=["lang_pred", "score"])

    return identify(text)
