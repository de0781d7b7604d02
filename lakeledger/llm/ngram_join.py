"""Jaccard similarity join of documents on their sets of word n-grams.

A document's set is kept as ascending 64-bit hashes, one order for all
documents.  The hash range is cut into slices, more of them than two similar
sets can have differing n-grams, so two similar sets agree on several whole
slices.  All but the rarest of these may be left out; the others bring
candidates together, and passages that many documents hold don't.  Candidates are then joined through a prefix
tree: sets that begin alike share a path, a traversal counts the overlap with
a shared path once, and leaves a subtree when the n-grams that remain cannot
lift the overlap to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.linking import blocks, compare_blocks, neighbours, whole_groups
from lakeledger.operators.graph import connected_components, join_hot
from lakeledger.sources.lakehouse import settle

#: Sets of similar size share one number of slices; a size class ends at this multiple of its start.
CLASS_GROWTH = 1.25
#: n-grams that the documents compared in one task may hold together.
BLOCK_NGRAMS = 2_000_000
#: Last bits of a key: the size class that it is for, and how many keys of that class its set may leave out.
CLASS_BITS = SPARE_BITS = 5


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct word n-grams; A-Z lower-cased, words split at ASCII white space.

    A text with fewer words is one n-gram; without words the set is empty.
    """
    w = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not w:
        return np.empty(0, np.uint64)
    grams = set(zip(*(w[i:] for i in range(words)), strict=False)) or {tuple(w)}
    digest = xxhash.xxh3_64_intdigest
    return np.sort(np.fromiter((digest(b" ".join(g)) for g in grams), np.uint64, len(grams)))


def _size_classes(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """(class, largest size in it) of a set and of the next larger sets that can be similar to it."""
    start, c = 1, 0
    while start * percent <= size * 100:
        end = max(start + 1, int(start * CLASS_GROWTH))
        if size < end:
            yield c, end - 1
        start, c = end, c + 1


def slice_keys(grams: np.ndarray, percent: int) -> list[int]:
    """Hashes of the slices of a set; sets with a Jaccard similarity of ``percent`` or more share one.

    Two such sets of at most ``m`` n-grams differ in ``d`` of them at most.
    With ``d + 1 + spare`` slices they agree on more than ``spare``, so a set
    with up to ``spare`` empty slices may leave those out, and as many others as
    are missing to ``spare``.  The last bits of a key tell the latter number.
    """
    mixed = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum((grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15), out=mixed[1:])
    keys: list[int] = []
    for c, largest in _size_classes(len(grams), percent):
        d = 2 * largest * (100 - percent) // (100 + percent)
        if d == 0:
            continue  # only equal sets are similar
        spare = 2 + d // 8
        n = d + 1 + spare
        cuts = np.searchsorted(grams, (np.arange(1, n) * (2**64 / n)).astype(np.uint64))
        ends = np.concatenate([[0], cuts, [len(grams)]])
        sums = mixed[ends[1:]] - mixed[ends[:-1]]
        full = ends[1:] > ends[:-1]
        left = spare - int(n - full.sum())
        if left < 0:
            full[:] = True
        labels = ((np.arange(n) + c * 1_000_003).astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        found = (sums ^ labels) * np.uint64(0xA0761D6478BD642F)
        found = (found ^ (found >> np.uint64(32)))[full].view(np.int64) >> CLASS_BITS + SPARE_BITS
        last = c % (1 << CLASS_BITS) << SPARE_BITS | min(max(left, 0), (1 << SPARE_BITS) - 1)
        keys.extend((found << CLASS_BITS + SPARE_BITS | last).tolist())
    return keys


def set_id(grams: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).view(np.int64))


def set_sizes(words: int):
    """Per text: the size of its n-gram set and a hash of the whole set (null: empty set)."""

    @F.pandas_udf("n_shingles bigint, set_id bigint")
    def sizes(texts: pd.Series) -> pd.DataFrame:
        sets = [ngram_set(text, words) for text in texts]
        names = [set_id(grams) if len(grams) else None for grams in sets]
        return pd.DataFrame({"n_shingles": np.array([*map(len, sets)], np.int64), "set_id": pd.array(names, "Int64")})

    return sizes


def set_keys(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``key, node``: the slices of each text's set under the hash of the set; copies that are read together count once."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                found: dict[int, list[int]] = {}
                for text in batch["text"].iloc[start : start + 1_000].drop_duplicates():
                    grams = ngram_set(text, words)
                    if len(grams) and (node := set_id(grams)) not in found:
                        found[node] = slice_keys(grams, percent)
                key = np.fromiter((k for slices in found.values() for k in slices), np.int64)
                yield pd.DataFrame({"key": key, "node": np.repeat(np.array([*found], np.int64), [*map(len, found.values())])})

    return texts.select("text").mapInPandas(keys, "key bigint, node bigint")


def rare_keys(keys: DataFrame) -> DataFrame:
    """``key, node``: the keys that several sets share, without the most frequent ones that each set may leave out.

    All sets rank keys alike.  So the rarest key that two similar sets share is
    left out by neither: each shares more keys above it than it leaves out.
    """

    def starts(rows: pd.DataFrame) -> np.ndarray:
        return np.diff(rows["key"].to_numpy() >> CLASS_BITS + SPARE_BITS) != 0

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, starts):
            rows = rows[np.append(True, starts(rows) | (np.diff(rows["node"].to_numpy()) != 0))] if len(rows) else rows
            group = np.cumsum(np.append(0, starts(rows))) if len(rows) else np.zeros(0, int)
            sets = np.bincount(group)[group] if len(rows) else group
            yield rows.assign(sets=sets)[sets > 1]

    dealt = keys.repartition(F.shiftright("key", CLASS_BITS + SPARE_BITS)).sortWithinPartitions("key", "node")
    found = dealt.mapInPandas(shared, "key bigint, node bigint, sets bigint")
    last = F.col("key").bitwiseAND((1 << CLASS_BITS + SPARE_BITS) - 1)
    found = found.select(F.shiftright("key", CLASS_BITS + SPARE_BITS).alias("key"), "node", "sets", last.alias("last"))
    place = F.row_number().over(Window.partitionBy("node", "last").orderBy(F.desc("sets"), "key"))
    spare = F.col("last").bitwiseAND((1 << SPARE_BITS) - 1)
    return found.withColumn("place", place).filter(F.col("place") > spare).select("key", "node")


class _PrefixTree:
    """Sorted sets as a tree of shared beginnings, held in arrays with parents before their children.

    Node ``i`` covers sets ``low[i]`` to ``high[i] - 1``, which are alike up to
    position ``depth[i]``; its own path begins at ``start[i]``.  Its children
    are ``children[i]`` nodes from ``first_child[i]`` on; a leaf has none.
    """

    def __init__(self, sets: list[np.ndarray]):
        size = np.array([len(s) for s in sets])
        rows: list[list[int]] = [[0, len(sets), 0]]
        for row in rows:
            low, high, start = row
            first, last = sets[low], sets[high - 1]
            m = min(len(first), len(last))
            differ = np.flatnonzero(first[start:m] != last[start:m])
            depth = start + int(differ[0]) if len(differ) else m
            cuts = []
            # Long paths are cut, so that a set that shares little is left after a part of them.
            part = start + max(16, int(size[low:high].max()) // 8)
            if depth > part:
                depth, cuts = part, [low, high]
            elif len(differ) or len(first) != len(last):
                heads = [int(s[depth]) if len(s) > depth else -1 for s in sets[low:high]]
                cuts = [low, *(low + i for i in range(1, high - low) if heads[i] != heads[i - 1]), high]
            row += [depth, size[low:high].min(), size[low:high].max(), len(rows), max(0, len(cuts) - 1)]
            rows.extend([a, b, depth] for a, b in zip(cuts, cuts[1:]))
        self.low, self.high, self.start, self.depth, self.shortest, self.longest, self.first_child, self.children = (
            np.array(rows, np.int64).T
        )


def _ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    return np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions with 100 * intersection >= percent * union, enough to connect every such pair.

    Each set in turn probes the tree level by level.  A subtree whose sets are
    already connected with the probing set is skipped.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    ranked = [sets[i] for i in order]
    tree = _PrefixTree(ranked)
    size = np.array([len(s) for s in ranked])
    begin = np.cumsum(size) - size
    gram = np.unique(np.concatenate(ranked), return_inverse=True)[1]
    in_probe = np.zeros(gram.max() + 1, bool)
    group = np.arange(len(sets))
    changes = np.arange(len(sets))  # how often the group changes from set to set
    links = []
    for x in range(len(sets)):
        probe = gram[begin[x] : begin[x] + size[x]]
        in_probe[probe] = True
        nodes, overlap, known = np.zeros(1, np.int64), np.zeros(1, np.int64), len(links)
        while len(nodes):
            low = tree.low[nodes]
            new = (changes[low] != changes[tree.high[nodes] - 1]) | (group[low] != group[x])
            fits = np.minimum(size[x], tree.longest[nodes]) * (100 + percent) >= percent * (size[x] + tree.shortest[nodes])
            new &= fits
            nodes, low, overlap = nodes[new], low[new], overlap[new]
            length = tree.depth[nodes] - tree.start[nodes]
            met = np.concatenate([[0], np.cumsum(in_probe[gram[_ranges(begin[low] + tree.start[nodes], length)]])])
            ends = np.cumsum(length)
            overlap = overlap + met[ends] - met[ends - length]
            depth = tree.depth[nodes]
            passed = np.where(depth > 0, np.searchsorted(probe, gram[begin[low] + np.maximum(depth, 1) - 1], "right"), 0)
            reachable = overlap + np.minimum(size[x] - passed, tree.longest[nodes] - depth)
            open_ = reachable * (100 + percent) >= percent * (size[x] + tree.shortest[nodes])
            children = tree.children[nodes]
            for y in low[open_ & (children == 0)]:
                if group[y] != group[x]:
                    group[group == group[y]] = group[x]
                    links.append((order[x], order[y]))
            inner = open_ & (children > 0)
            overlap = np.repeat(overlap[inner], children[inner])
            nodes = _ranges(tree.first_child[nodes[inner]], children[inner])
        in_probe[probe] = False
        if len(links) > known:
            changes[1:] = np.cumsum(group[1:] != group[:-1])
            changes[0] = 0
    return links


def similarity_groups(docs: DataFrame, text: str | Column = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents are linked when 100 * intersection >= percent * union of their
    word n-gram sets; ``component_id`` is the smallest ``doc_id`` that links
    lead to.  Null, empty and blank texts have no n-grams and no links.  A
    null ``doc_id`` is linked with nothing and has a null component.  Repeated
    rows each get a row.
    """
    content = F.col(text) if isinstance(text, str) else text
    known = docs.select("doc_id", set_sizes(words)(content).alias("s")).select("doc_id", "s.*")
    known = settle(known, "ngram-sets")
    texts = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", content.alias("text"))
    holders = known.filter(F.col("doc_id").isNotNull() & F.col("set_id").isNotNull()).groupBy("set_id")
    holders = holders.agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("weight"))
    candidates = connected_components(neighbours(rare_keys(set_keys(texts, words, percent))))
    members = settle(candidates.join(holders.withColumnRenamed("set_id", "node"), "node"), "similar-candidates")
    wanted = blocks(members, BLOCK_NGRAMS).join(members.select("node", "doc_id"), "node")

    def read(node: int, found: str | None) -> np.ndarray | None:
        grams = ngram_set(found, words)
        return grams if set_id(grams) == node else None

    pairs = compare_blocks(texts.join(wanted, "doc_id"), read, lambda sets: similar_sets(sets, percent))
    linked = connected_components(pairs).select(F.col("node").alias("set_id"), "component")
    # One row per distinct set from here on; copies only come back in the last join.
    classes = holders.drop("weight").join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = join_hot(classes.select("set_id", "component"), smallest, "component").select("set_id", "component_id")
    return join_hot(known.select("doc_id", "n_shingles", "set_id"), named, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
