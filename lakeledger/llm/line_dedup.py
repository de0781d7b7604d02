"""Removal of lines that other documents, or the same one, hold already.

Lines are compared in normal form: lower-cased words without punctuation.
Two lines are linked when their edit similarity reaches the threshold.  So
that not all pairs are compared, each line gets keys from its sequences of
characters (MinHash): lines that share many sequences most likely share a key.
Of each group of linked lines one occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.linking import LINK_SCHEMA, gathered, key_blocks, sized_keys, whole_groups
from lakeledger.llm.many_edits import Coded, code_points, within_edits
from lakeledger.operators.graph import connected_components, join_hot
from lakeledger.sources.lakehouse import settle

#: Keys of a line, and the minima that each is made of.  Of lines that are just 80 % similar, over nine in ten pairs share one.
KEYS, MINIMA = 20, 3
#: Characters of a hashed sequence, for lines with these numbers of characters.  Lines of similar length share a range.
SEQUENCES = ((5, 0, 80), (7, 64, 1 << 62))
#: Characters hashed at a time, so that they stay in the processor's cache.
HASHED_CHARS = 50_000
#: Characters of lines with a common key that are compared with each other at a time.
BLOCK_CHARS = 200_000
#: Characters of lines that a task reads before it compares them: the more pairs at once, the less time each takes.
TASK_CHARS = 10_000_000
#: Pairs of lines that a round of comparisons may have, if one line of each block with those after it makes fewer.
ROUND_PAIRS = 1_000_000
#: Pairs are compared at once if there are so many of about their length.
MANY_PAIRS = 100
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese: no spaces between words.
_UNSPACED = re.compile(r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, KEYS * MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)


@cache
def _word_characters() -> np.ndarray:
    """Whether each character belongs to words: letters, digits and the underscore, vowel signs and accents."""
    characters = map(chr, range(0x110000))
    return np.fromiter((c.isalnum() or c == "_" or category(c)[0] == "M" for c in characters), bool, 0x110000)


def normal_form(text: str) -> str:
    """Each line as its lower-cased words with single spaces between them."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    word = _word_characters()[code]
    kept = word | (code == 10)
    gap = ~kept
    gap[:1] = False
    gap[1:] &= word[:-1]
    code = np.where(gap, np.uint32(32), code)[kept | gap]
    trailing = code == 32
    trailing[:-1] &= code[1:] == 10
    return code[~trailing].tobytes().decode("utf-32-le", "surrogatepass")


def normal_lines(text: str | None) -> list[tuple[int, str]]:
    """Number and normal form of each line that has a word."""
    return [(i, line) for i, line in enumerate(normal_form(text or "").split("\n")) if line]


def has_words(line: str, least: int) -> bool:
    """Whether a line in normal form has so many words; in scripts without spaces, each character counts."""
    return line.count(" ") + 1 >= least or len(_UNSPACED.findall(line)) >= least


def line_id(line: str) -> int:
    return int.from_bytes(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _lines(text: str, min_words: int) -> Column:
    """Lines with a word; ``line_text`` is the normal form of those with ``min_words`` words or more."""

    @F.pandas_udf("array<struct<line:int,line_id:bigint,line_text:string>>")
    def lines(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[(i, line_id(x), x if has_words(x, min_words) else None) for i, x in normal_lines(t)] for t in texts],
            dtype=object,
        )

    return lines(text)


def _keys(lines: list[str], width: int) -> np.ndarray:
    """KEYS keys of each line, from its sequences of ``width`` characters."""
    gap = "\0" * (width - 1)
    code = np.frombuffer("".join(x + gap for x in lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    length = np.fromiter(map(len, lines), int, len(lines))
    hashes = code[: len(code) - width + 1].copy()
    for i in range(1, width):
        hashes *= np.uint32(0x01000193)
        hashes += code[i : len(code) - width + 1 + i]
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(13)
    # Sequences that reach into the gap don't count, except for a line shorter than one.
    count = np.maximum(length - width + 1, 1)
    first = np.cumsum(length + width - 1) - (length + width - 1)
    keys = np.empty((len(lines), KEYS), np.uint64)
    order = np.argsort(count, kind="stable")
    for low, high in _parts(count[order]):
        own = order[low:high]
        # One column for each line; shorter lines repeat their last sequence.
        table = hashes[first[own] + np.minimum(np.arange(count[own[-1]])[:, None], count[own] - 1)]
        for k in range(KEYS):
            key = np.full(len(own), width * KEYS + k, np.uint64)
            for factor in _FACTORS[k * MINIMA : (k + 1) * MINIMA]:
                key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + (table * factor).min(0)
            keys[own, k] = key ^ (key >> np.uint64(32))
    return keys.view(np.int64)


def _parts(count: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts lines in ascending order of length so that a table of each part has at most HASHED_CHARS cells, or one line."""
    low = 0
    while low < len(count):
        fits = np.arange(1, len(count) - low + 1) * count[low:] <= HASHED_CHARS
        high = low + max(1, int(fits.sum()))
        yield low, high
        low = high


def line_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and the position of the line that each belongs to."""
    keys, owners = [np.empty(0, np.int64)], [np.empty(0, int)]
    for width, low, high in SEQUENCES:
        at = np.array([i for i, x in enumerate(lines) if low < len(x) <= high], int)
        part = np.cumsum([len(lines[i]) for i in at]) // (20 * HASHED_CHARS)
        for own in np.split(at, np.flatnonzero(np.diff(part)) + 1) if len(at) else ():
            keys.append(_keys([lines[i] for i in own], width).ravel())
            owners.append(np.repeat(own, KEYS))
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch.drop_duplicates("line_id")
        lines = batch["line_text"].tolist()
        keys, owners = line_keys(lines)
        sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        yield pd.DataFrame({"key": sized_keys(keys, sizes[owners]), "node": batch["line_id"].to_numpy()[owners]})


def _are_similar(lines: list[str], coded: Coded, a: np.ndarray, b: np.ndarray, allowed: np.ndarray, percent: int) -> np.ndarray:
    """Whether the lines at ``a`` and ``b`` are similar, pair by pair."""
    length = np.maximum(coded.length[a], coded.length[b])
    doublings = np.log2(length).astype(int)
    similar, many = np.zeros(len(a), bool), np.bincount(doublings)[doublings] >= MANY_PAIRS
    similar[many] = within_edits(coded, a[many], b[many], allowed[many])
    for i in np.flatnonzero(~many):
        similar[i] = similar_lines(lines[a[i]].split(" "), lines[b[i]].split(" "), percent)
    return similar


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The groups after those of ``a`` and ``b`` became one, pair by pair."""
    while len(a := a[apart := group[a] != group[b]]):
        b = b[apart]
        into = np.arange(len(group))
        np.minimum.at(into, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (into[into] != into).any():
            into = into[into]
        group = into[group]
    return group


def linked_in_blocks(lines: list[str], block: np.ndarray, member: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of similar lines, enough to connect all such pairs within a block.

    ``member`` has positions of lines and ``block`` the block of each; those of
    a block follow each other.  In the first round one line of every block is
    compared with those after it, in the next two, and so on, except for lines
    that are connected already.
    """
    start = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])) if len(block) else np.zeros(0, int)
    rest = np.diff(np.append(start, len(block))) - 1
    coded = code_points(lines)
    length = coded.length
    group, links, width = np.arange(len(lines)), [np.zeros((2, 0), int)], 1
    while len(start := start[rest > 0]):
        rest = rest[rest > 0]
        width = max(1, min(width, ROUND_PAIRS // int(rest.sum())))
        count = np.minimum(rest, width)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        first, after = np.repeat(start, count) + nth, np.repeat(rest, count) - nth
        a = np.repeat(first, after)
        b = member[a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)]
        a = member[a]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        a, b = np.divmod(np.unique(np.minimum(a, b) * len(lines) + np.maximum(a, b)), len(lines))
        allowed = (100 - percent) * np.maximum(length[a], length[b]) // 100
        near = np.abs(length[a] - length[b]) <= allowed
        a, b = a[near], b[near]
        if len(a):
            similar = _are_similar(lines, coded, a, b, allowed[near], percent)
            a, b = a[similar], b[similar]
            group = _joined(group, a, b)
            links.append(np.stack([a, b]))
        start, rest, width = start + count, rest - count, 2 * width
    first, second = np.concatenate(links, 1)
    return first, second


def linked_in_block(lines: list[list[str]], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar lines, given as words, enough to connect every such pair."""
    a, b = linked_in_blocks([" ".join(words) for words in lines], np.zeros(len(lines), int), np.arange(len(lines)), percent)
    return list(zip(a.tolist(), b.tolist()))


def _shared_start(a: str, b: str) -> int:
    """Length of the longest common beginning, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_distance(a: str, b: str, limit: int | None = None) -> int:
    """Levenshtein distance, with the columns of the table as bits of one integer (Myers 1999, Hyyrö 2001).

    A distance above ``limit`` may come out as any number above it.
    """
    same = _shared_start(a, b)
    a, b = a[same:], b[same:]
    same = _shared_start(a[::-1], b[::-1])
    a, b = a[: len(a) - same], b[: len(b) - same]
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    # Each further character lowers the distance by one at most.
    allowed = len(b) + (len(a) + len(b) if limit is None else limit)
    for c in b:
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        allowed -= 1
        if distance > allowed:
            break
        right_up = (right_up << 1 | 1) & full
        up = (right_down << 1 | ~(diagonal | right_up)) & full
        down = right_up & diagonal
    return distance


def similar_lines(a: list[str], b: list[str], percent: int) -> bool:
    """Whether the edits between two lines of words leave ``percent`` of the longer one."""
    x, y = " ".join(a), " ".join(b)
    allowed = (100 - percent) * max(len(x), len(y)) // 100
    if abs(len(x) - len(y)) > allowed:
        return False
    # Replacing word by word is one way to edit, so its cost is never too low.
    if len(a) == len(b) and sum(max(len(v), len(w)) for v, w in zip(a, b) if v != w) <= allowed:
        return True
    return edit_distance(x, y, allowed) <= allowed


def linked_lines(lines: DataFrame, percent: int) -> DataFrame:
    """``line_id, component``: lines linked with another line, under the smallest ``line_id`` of their group.

    ``lines`` has ``line_id`` and ``line_text``, the normal form.
    """
    texts = lines.select("line_id", "line_text").filter(F.col("line_text").isNotNull())
    keys = texts.mapInPandas(_keyed, "key bigint, node bigint")
    wanted = settle(key_blocks(keys, percent, BLOCK_CHARS), "similar-lines")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(gathered(batches, "line_text", TASK_CHARS), lambda r: np.diff(r["block"].to_numpy() >> 32) != 0):
            node, first, member = np.unique(rows["node"].to_numpy(), return_index=True, return_inverse=True)
            a, b = linked_in_blocks(rows["line_text"].iloc[first].tolist(), rows["block"].to_numpy(), member, percent)
            yield pd.DataFrame({"src": node[a], "dst": node[b]})

    one_each = texts.dropDuplicates(["line_id"]).withColumnRenamed("line_id", "node")
    found = wanted.join(one_each, "node").select("block", "node", "line_text")
    found = found.repartition(F.shiftright("block", 32)).sortWithinPartitions("block").mapInPandas(links, LINK_SCHEMA)
    return connected_components(found).withColumnRenamed("node", "line_id")


def without_repeated_lines(docs: DataFrame, min_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without lines that occur before, in order of ``doc_id`` and line; adds ``removed_lines``.

    Lines with fewer than ``min_words`` words go only if they are equal in normal
    form, and lines without words stay.  Every document gets a row, even one
    that loses all its lines; a null text stays null and loses none.  Repeated
    rows count as one document.  A column ``removed_lines`` that exists is
    replaced.
    """
    row = F.xxhash64("doc_id", "text")
    lines = docs.select("doc_id", row.alias("row"), F.explode(_lines("text", min_words)).alias("l"))
    lines = settle(lines.select("doc_id", "row", "l.*"), "lines", compression="zstd")
    linked = linked_lines(lines, percent)
    # Lines that occur once and resemble no other are left behind here.
    repeated = lines.groupBy("line_id").count().filter("count > 1").select("line_id")
    groups = repeated.join(linked, "line_id", "full")
    groups = groups.select("line_id", F.coalesce("component", "line_id").alias("component"))
    named = join_hot(lines.select("doc_id", "row", "line", "line_id"), groups, "line_id").drop("line_id")
    named = settle(named, "recurring-lines")
    place = F.struct("doc_id", "row", "line")
    first = named.groupBy("component").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = join_hot(named, first.filter("first < last"), "component").filter(place != F.col("first"))
    removed = repeated.groupBy("row").agg(F.collect_set("line").alias("__removed"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__removed", i))
    return (
        docs.drop("removed_lines")
        .withColumn("__row", row)
        .join(removed.withColumnRenamed("row", "__row"), "__row", "left")
        .withColumn("text", F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("removed_lines", F.coalesce(F.size("__removed"), F.lit(0)))
        .drop("__row", "__removed")
    )
