"""Finding groups of similar items without comparing all pairs.

A similarity join here has three steps.  Each item emits keys such that two
similar items share at least one key.  Items joined by keys form candidate
groups; these hold every true link.  Then the items of a group are compared
exactly, in blocks of bounded size.

A group may hold all items that keys join directly or through others
(:func:`neighbours`), or only those that share one key (:func:`key_blocks`).
The latter is for keys that unlike items often share by chance: chains of
these would join a growing part of all items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.graph import join_hot

T = TypeVar("T")

LINK_SCHEMA = "src bigint, dst bigint"
#: Bits of a key that hold a size, as its binary logarithm in steps of 1 / SIZE_STEPS.
SIZE_BITS, SIZE_STEPS = 12, 64
NEAR_BITS = np.uint64(32)


def neighbours(keys: DataFrame) -> DataFrame:
    """``src, dst``: nodes that follow each other under a key; ``keys`` has bigint ``key`` and ``node``."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch])
            key, node = rows["key"].to_numpy(), rows["node"].to_numpy()
            met = (key[1:] == key[:-1]) & (node[1:] != node[:-1])
            yield pd.DataFrame({"src": node[:-1][met], "dst": node[1:][met]}).drop_duplicates()
            last = rows.iloc[-1:]

    order = ["key", "node"]
    return keys.select(order).repartition("key").sortWithinPartitions(order).mapInPandas(links, LINK_SCHEMA)


def sized_keys(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Keys whose last SIZE_BITS bits tell the size of their item, so that one number sorts by both."""
    steps = (np.log2(np.maximum(sizes, 1)) * SIZE_STEPS).astype(np.int64)
    return keys >> SIZE_BITS << SIZE_BITS | steps


def gathered(batches: Iterable[pd.DataFrame], text: str, chars: int) -> Iterator[pd.DataFrame]:
    """The rows in larger batches, each with ``chars`` characters of ``text`` or more, but for the last."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += int(batch[text].str.len().sum())
        if size >= chars:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def whole_groups(batches: Iterable[pd.DataFrame], group: Callable[[pd.DataFrame], np.ndarray]) -> Iterator[pd.DataFrame]:
    """The rows in batches that end where a group ends; ``group`` tells for each row but the first if one starts there."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        # Only the last row held can be of another group than the next one.
        rows = batch if not held else pd.concat([held[-1].iloc[-1:], batch])
        starts = np.flatnonzero(group(rows)) + 1 - bool(held)
        if len(starts):
            yield pd.concat([*held, batch.iloc[: starts[-1]]], ignore_index=True)
            held = [batch.iloc[starts[-1] :]]
        elif len(batch):
            held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def _mixed(number: np.ndarray) -> np.ndarray:
    number = (number ^ (number >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (number ^ (number >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def key_blocks(keys: DataFrame, percent: int, capacity: int) -> DataFrame:
    """``block, node``: the nodes that share a key and must be compared with each other.

    ``keys`` has bigint ``key``, from :func:`sized_keys`, and ``node``.  Nodes
    meet if their sizes, or those of others between them, differ by the factor
    ``percent`` / 100 at most.  Keys with the same nodes make one block, and
    blocks with the same smallest node differ in the last 32 bits only.  Nodes
    with sizes above ``capacity`` in all are dealt into parts, and every two
    parts form a block.  The keys are shuffled once.
    """
    step = int(np.ceil(np.log2(100 / percent) * SIZE_STEPS)) + 1

    def ends(rows: pd.DataFrame) -> np.ndarray:
        key = rows["key"].to_numpy()
        return (key[1:] >> SIZE_BITS != key[:-1] >> SIZE_BITS) | (key[1:] - key[:-1] > step)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ends):
            group = np.concatenate([[0], np.cumsum(ends(rows))])
            node, size = rows["node"].to_numpy(), 2 ** ((rows["key"].to_numpy() & (1 << SIZE_BITS) - 1) / SIZE_STEPS)
            met = np.bincount(group)[group] > 1
            group, node, size = group[met], node[met], size[met]
            order = np.lexsort((node, group))
            group, node, size = group[order], node[order], size[order]
            new = np.ones(len(node), bool)
            new[1:] = (group[1:] != group[:-1]) | (node[1:] != node[:-1])
            group, node, size = group[new], node[new], size[new]
            met = np.bincount(group)[group] > 1 if len(group) else new[new]
            group, node, size = group[met], node[met].view(np.uint64), size[met]
            if not len(node):
                continue
            starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            count = np.diff(np.append(starts, len(node)))
            name = _mixed(node[starts]) >> NEAR_BITS << NEAR_BITS | _mixed(np.add.reduceat(_mixed(node), starts)) >> NEAR_BITS
            parts = np.ceil(np.add.reduceat(size, starts) / capacity).astype(np.int64)
            small = np.repeat(parts == 1, count)
            yield pd.DataFrame({"block": np.repeat(name, count)[small].view(np.int64), "node": node[small].view(np.int64)})
            for g in np.flatnonzero(parts > 1):
                own = node[starts[g] : starts[g] + count[g]]
                part = (_mixed(own) % np.uint64(parts[g])).astype(np.int64)
                for other in range(parts[g]):
                    pair = np.minimum(part, other) * parts[g] + np.maximum(part, other)
                    block = _mixed(name[g] + pair.astype(np.uint64))
                    yield pd.DataFrame({"block": block.view(np.int64), "node": own.view(np.int64)})

    dealt = keys.select("key", "node").repartition(F.shiftright("key", SIZE_BITS)).sortWithinPartitions("key")
    return dealt.mapInPandas(found, "block bigint, node bigint").distinct()


def blocks(members: DataFrame, capacity: int) -> DataFrame:
    """``block, node``: the nodes that must be compared with each other.

    ``members`` has bigint ``node``, ``component`` and ``weight``, the memory
    that a node takes in a comparison.  A group heavier than ``capacity`` is
    dealt into parts, and every two parts form a block, so that no block
    outgrows a task while every pair of nodes still meets in one.
    """
    parts = members.groupBy("component").agg(F.ceil(F.sum("weight") / F.lit(capacity)).cast("int").alias("parts"))
    named = members.select("node", "component", F.col("component").alias("group"))
    dealt = join_hot(named, parts, "component").select(
        "node",
        "group",
        F.pmod(F.hash("node"), F.col("parts")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
    )
    return dealt.select(
        F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "node"
    )


def compare_blocks(
    rows: DataFrame,
    read: Callable[[int, str], T | None],
    links: Callable[[list[T]], list[tuple[int, int]]],
) -> DataFrame:
    """``src, dst``: links inside each block, enough of them to connect what belongs together.

    ``rows`` has bigint ``block`` and ``node`` and a string ``text``.  ``read``
    turns a node and its text into what is compared, or None if the text isn't
    the node's; of repeated rows the first counts.  ``links`` gets the items
    of a block and returns pairs of positions.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        src: list[int] = []
        dst: list[int] = []
        for _, group in groupby(found, key=lambda row: row[0]):
            items: dict[int, T] = {}
            for _, node, text in group:
                if node not in items and (item := read(node, text)) is not None:
                    items[node] = item
            nodes = list(items)
            for a, b in links(list(items.values())) if len(items) > 1 else ():
                src.append(nodes[a])
                dst.append(nodes[b])
            if len(src) > 50_000:
                yield pd.DataFrame({"src": src, "dst": dst})
                src, dst = [], []
        yield pd.DataFrame({"src": np.array(src, np.int64), "dst": np.array(dst, np.int64)})

    return (
        rows.select("block", "node", "text")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInPandas(run, LINK_SCHEMA)
    )
