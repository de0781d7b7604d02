"""Training documents that hold passages of a benchmark, with words replaced or not.

Spaced seeds: a mask of a few neighbouring words ignores some of them, so a
hash over the rest still agrees when an ignored word was replaced.  Hashes of
benchmark and training words are joined; around each hit the aligned words are
compared, and enough agreement over a long enough stretch is a leak.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that count, in each mask; the others are ignored.  No stretch that is a leak escapes all of them.
MASKS = ("111111", "1110111", "11011011", "110100111", "110110101", "1110010111")
#: Benchmark words whose hashes are joined at a time; a larger benchmark takes several passes over the documents.
WORDS_PER_PASS = 2_000_000
#: Aligned words of a leak at least, and the percentage of them that must agree.  Shorter items must occur word for word.
MIN_WORDS = 10
MIN_AGREEMENT = 80
#: Words of the shortest item looked for; one or two words say nothing about where a text comes from.
SHORTEST_ITEM = 3
#: Document words hashed at a time, so that they stay in the processor's cache.
HASHED_WORDS = 100_000

_WORD = re.compile(r"\w+")
LEAKS = "item_id bigint, agreeing_words int, first_word int, last_word int"


def _hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash for each place of the mask on a text of word numbers."""
    n = max(0, len(words) - len(mask) + 1)
    total = np.full(n, len(mask), np.uint64)
    for i in (i for i, c in enumerate(mask) if c == "1"):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += words[i : i + n]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total


class Seeds:
    """Where the hashes of one mask occur in benchmark items."""

    def __init__(self, mask: str, texts: dict[int, np.ndarray]):
        self.mask = mask
        found = [_hashes(t, mask) for t in texts.values()]
        length = [len(f) for f in found]
        hashes = np.concatenate(found)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.array([*texts]), length)[order]
        self.place = np.concatenate([*map(np.arange, length)])[order]
        # Most hashes of a document are ruled out by their first bits.
        bits = 6 + len(hashes).bit_length()
        self.shift = np.uint64(64 - bits)
        self.begins = np.zeros(1 << bits, bool)
        self.begins[hashes >> self.shift] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in the words, item and place in the item, for each pair of equal hashes."""
        own = _hashes(words, self.mask)
        where = np.flatnonzero(self.begins[own >> self.shift])
        low, high = (np.searchsorted(self.hashes, own[where], side) for side in ("left", "right"))
        times = high - low
        at = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        return np.repeat(where, times), self.item[at], self.place[at]


class SeedIndex:
    """Benchmark items as word numbers, and where each mask's hashes occur in them."""

    def __init__(self, items: list[tuple[int, str]]):
        self.names = [name for name, _ in items]
        self.number: dict[str, int] = {}
        self.texts = [
            np.array([self.number.setdefault(w, len(self.number) + 1) for w in _WORD.findall(t.lower())], np.uint64)
            for _, t in items
        ]
        by_mask: dict[str, dict[int, np.ndarray]] = {}
        for i, text in enumerate(self.texts):
            if len(text) >= SHORTEST_ITEM:
                for mask in MASKS if len(text) >= MIN_WORDS else ["1" * len(text)]:
                    by_mask.setdefault(mask, {})[i] = text
        self.seeds = [Seeds(mask, texts) for mask, texts in by_mask.items()]

    def leaks(self, texts: Iterable[str | None]) -> Iterator[list[tuple[int, int, int, int]]]:
        """For each text, (item, agreeing words, first and last word in the text) of each item's best stretch."""
        number, part, size = self.number.get, [], 0
        for text in texts:
            part.append(np.array([number(w, 0) for w in _WORD.findall(text.lower())] if text else [], np.uint64))
            size += len(part[-1])
            if size >= HASHED_WORDS:
                yield from self._leaks(part)
                part, size = [], 0
        yield from self._leaks(part)

    def _leaks(self, texts: list[np.ndarray]) -> Iterator[list[tuple[int, int, int, int]]]:
        # Unknown words between the texts keep hits from reaching across.
        gap = np.zeros(max(map(len, MASKS)), np.uint64)
        words = np.concatenate([part for text in texts for part in (text, gap)] or [gap])
        ends = np.cumsum([len(text) + len(gap) for text in texts])
        lines: dict[int, set[tuple[int, int]]] = {}
        for seeds in self.seeds:
            where, item, place = seeds.hits(words)
            owner = np.searchsorted(ends, where, "right")
            for n, i, shift in zip(owner.tolist(), item.tolist(), (where - place).tolist()):
                lines.setdefault(n, set()).add((i, shift))
        for n, text in enumerate(texts):
            start = int(ends[n]) - len(text) - len(gap)
            best: dict[int, tuple[int, int, int]] = {}
            for i, shift in lines.get(n, ()):
                if (found := aligned_stretch(text, self.texts[i], shift - start)) and found > best.get(i, (0, 0, 0)):
                    best[i] = found
            yield [(self.names[i], *found) for i, found in sorted(best.items())]


def aligned_stretch(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """The longest stretch with enough agreement when the item's first word lies at ``shift`` in the text."""
    start, stop = max(0, shift), min(len(text), shift + len(item))
    same = text[start:stop] == item[start - shift : stop - shift]
    if len(item) < MIN_WORDS:
        return (len(item), start, stop - 1) if len(same) == len(item) and same.all() else None
    # Of a stretch that agrees just enough, the gains and losses of its words cancel out.
    gain = np.append(0, np.cumsum(np.where(same, 100 - MIN_AGREEMENT, -MIN_AGREEMENT)))
    first = np.searchsorted(-np.minimum.accumulate(gain), -gain)
    last = int(np.argmax(np.arange(len(gain)) - first))
    agreeing = np.flatnonzero(same[first[last] : last]) + int(first[last])
    if not len(agreeing) or agreeing[-1] - agreeing[0] + 1 < MIN_WORDS:
        return None
    return len(agreeing), start + int(agreeing[0]), start + int(agreeing[-1])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, agreeing_words, first_word, last_word`` for each benchmark item that a document holds.

    Documents without words hold nothing, and items under SHORTEST_ITEM words
    aren't looked for.  Rows with a null ``item_id`` or text are ignored, and
    an empty table on either side gives an empty result.
    A repeated document row repeats its leaks.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").dropna().distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + size // (5 * WORDS_PER_PASS)
    found = None
    for part in range(passes):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        leaks = _leaks_of(docs, SeedIndex([(r["item_id"], r["text"]) for r in own.orderBy("item_id", "text").collect()]))
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _leaks_of(docs: DataFrame, index: SeedIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(f"array<struct<{LEAKS.replace(' ', ':').replace(',:', ',')}>>")
    def leaks(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(list(shared.value.leaks(batch)), dtype=object)

    return docs.select("doc_id", F.explode(leaks("text")).alias("leak")).select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no passage of the benchmark; null ids are judged by text like any other."""
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("doc_id"), "text")
    leaking = benchmark_leaks(keyed, benchmark).select(F.col("doc_id").alias("__key")).distinct()
    return docs.withColumn("__key", key).join(leaking, "__key", "left_anti").drop("__key")
