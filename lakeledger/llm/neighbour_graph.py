"""Near-duplicate embeddings from a neighbour graph (NN-descent).

Every vector keeps a short list of neighbours.  The first lists come from
cells, into which random planes cut the vectors.  Then neighbours of one
vector are compared with each other, since they are likely near too, and
better ones replace those in the lists.  Rounds go on until the lists hold the
links that a search through all vectors finds for a bounded sample.

A list that holds nothing but links is full, and there may be more.  Vectors
with full lists lie in dense groups; their lists are enlarged to all vectors
of the group that are near enough, of which only the numbers are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.operators.graph import connected_components, join_hot
from lakeledger.sources.lakehouse import settle

#: Neighbours in a list before it is enlarged.
LIST = 8
#: Vectors of a cell; at most twice as many are compared in one group.
CELL = 1_000
#: Divisions into cells in a round.
DIVISIONS = 3
#: Neighbours of one vector that are compared with each other at once.
HOOD = 64
#: Vectors whose links are searched for among all others, and the share of them that the lists must hold.
AUDITED, RECALL = 2_000, 0.99
#: Planes that cut cells, for 2**PLANES cells at most.
PLANES = 30

LISTS = "node bigint, other bigint, similarity double"


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows of each value of a column by which the rows are sorted."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        edges = [0, *(np.flatnonzero(np.diff(batch[key])) + 1).tolist(), len(batch)]
        for a, b in zip(edges, edges[1:]):
            if held and a < b and held[0][key].iloc[0] != batch[key].iloc[a]:
                yield held[0] if len(held) == 1 else pd.concat(held)
                held = []
            if a < b:
                held.append(batch.iloc[a:b])
    if held:
        yield pd.concat(held)


def _compared(rows: DataFrame, key: str, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``compare`` finds in the rows of each key, of which there must be a bounded number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for group in _groups(batches, key):
            held.append(compare(group))
            size += len(held[-1])
            if size > 50_000:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)

    return rows.repartition(key).sortWithinPartitions(key).mapInPandas(run, schema)


def nearest(threshold: float, others: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares all vectors of a group: for each, up to LIST links drawn at random, and if there are fewer its ``others`` nearest."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        nodes, x = group["node"].to_numpy(), unit(group["vector"])
        if len(nodes) < 2:
            return pd.DataFrame({"node": nodes[:0], "other": nodes[:0], "similarity": x[:0, 0]})
        draw = np.random.default_rng(len(nodes))
        most = min(LIST, len(nodes) - 1)
        found = []
        for start in range(0, len(nodes), 500):
            similarity = x[start : start + 500] @ x.T
            own = np.arange(len(similarity))
            rank = np.where(similarity >= threshold, 2 + draw.random(similarity.shape), similarity)
            rank[own, own + start] = -2
            best = np.argpartition(-rank, most - 1, axis=1)[:, :most]
            order = np.argsort(-np.take_along_axis(rank, best, 1), axis=1)
            best = np.take_along_axis(best, order, 1)
            values = np.take_along_axis(similarity, best, 1)
            wanted = (values >= threshold) | (np.arange(most) < others)
            row, place = np.nonzero(wanted)
            found.append((nodes[row + start], nodes[best[row, place]], values[row, place]))
        return pd.DataFrame(dict(zip(("node", "other", "similarity"), map(np.concatenate, zip(*found)))))

    return compare


def _dealt(rows: DataFrame, group: str, size: int, seed: int) -> DataFrame:
    """The rows with a ``block``: their group, or a random part of it where it has more than ``size`` members."""
    parts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit(seed)), F.col("parts"))
    return join_hot(rows, parts, group).withColumn("block", F.xxhash64(group, part))


def cells(nodes: DataFrame, seed: int) -> DataFrame:
    """``block, node, vector``: the vectors in cells, once for each of DIVISIONS."""

    @F.pandas_udf("array<bigint>")
    def codes(vectors: pd.Series) -> pd.Series:
        found = pd.Series(index=vectors.index, dtype=object)
        sizes = vectors.map(len)
        for size in sizes.unique():
            own = vectors[sizes == size]
            planes = np.random.default_rng([seed, size]).standard_normal((size, DIVISIONS * PLANES))
            sides = (unit(own) @ planes > 0).reshape(-1, DIVISIONS, PLANES)
            found[own.index] = [*(sides @ (1 << np.arange(PLANES)))]
        return found

    cuts = F.least(F.lit(PLANES), F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / CELL)))).cast("int")
    sizes = nodes.groupBy("space").agg(F.pow(F.lit(2), cuts).cast("bigint").alias("cells"))
    placed = join_hot(nodes.select("space", "node", "vector", codes("vector").alias("codes")), sizes, "space")
    placed = placed.select("node", "vector", "space", "cells", F.posexplode("codes").alias("division", "code"))
    cell = F.xxhash64("space", "division", F.pmod("code", "cells")).alias("cell")
    return _dealt(placed.select("node", "vector", cell), "cell", 2 * CELL, seed).select("block", "node", "vector")


def hoods(lists: DataFrame, nodes: DataFrame, seed: int) -> DataFrame:
    """``block, node, vector``: each vector with its neighbours, and with those that have it as theirs."""
    ends = lists.select(F.col("node").alias("centre"), F.col("other").alias("node")).unionByName(
        lists.select(F.col("other").alias("centre"), "node")
    )
    own = nodes.select(F.col("node").alias("centre"), "node")
    members = settle(_dealt(ends.unionByName(own).distinct(), "centre", HOOD, seed).select("block", "node"), "hoods")
    return members.join(nodes.select("node", "vector"), "node").select("block", "node", "vector")


def best_of(candidates: DataFrame, threshold: float) -> DataFrame:
    """The lists made of the best candidates: links in a random order, then the nearest others."""
    draw = 2 + F.pmod(F.xxhash64("node", "other"), F.lit(1 << 30)) / (1 << 30)
    rank = F.when(F.col("similarity") >= threshold, draw).otherwise(F.col("similarity"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("rank"), "other"))
    distinct = candidates.groupBy("node", "other").agg(F.max("similarity").alias("similarity"))
    ranked = distinct.withColumn("rank", rank).withColumn("place", place)
    return settle(ranked.filter(F.col("place") <= LIST).select("node", "other", "similarity"), "neighbours")


class Audit:
    """True numbers of links of a bounded sample, to measure lists against."""

    def __init__(self, nodes: DataFrame, threshold: float):
        sample = nodes.select("space", "node", "vector").orderBy(F.xxhash64("node", F.lit("audit"))).limit(AUDITED).toPandas()
        self.threshold = threshold
        asked = {space: (own["node"].to_numpy(), unit(own["vector"])) for space, own in sample.groupby("space")}

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for space, own in batch.groupby("space"):
                    if space in asked:
                        queries, x = asked[space]
                        near = x @ unit(own["vector"]).T >= threshold
                        yield pd.DataFrame({"node": queries, "n": near.sum(1) - np.isin(queries, own["node"])})

        found = nodes.select("space", "node", "vector").mapInPandas(search, "node bigint, n bigint")
        links = found.groupBy("node").agg(F.sum("n").alias("n")).filter("n > 0").toPandas()
        self.links = dict(zip(links["node"], links["n"]))

    def recall(self, lists: DataFrame) -> float:
        """Mean share of a vector's links that its list holds, or could hold before it is enlarged."""
        if not self.links:
            return 1.0
        sampled = lists.filter((F.col("similarity") >= self.threshold) & F.col("node").isin([*map(int, self.links)]))
        held = {r["node"]: r["n"] for r in sampled.groupBy("node").agg(F.count(F.lit(1)).alias("n")).collect()}
        return float(np.mean([min(1.0, held.get(node, 0) / min(n, LIST)) for node, n in self.links.items()]))


def neighbour_lists(nodes: DataFrame, threshold: float) -> DataFrame:
    """``node, other, similarity``: up to LIST neighbours of each vector, those past the threshold first."""
    audit = Audit(nodes, threshold)
    lists = None
    for seed in count():
        found = _compared(cells(nodes, seed), "block", nearest(threshold, LIST), LISTS)
        lists = best_of(found if lists is None else lists.unionByName(found), threshold)
        found = _compared(hoods(lists, nodes, seed), "block", nearest(threshold, 2), LISTS)
        lists = best_of(lists.unionByName(found), threshold)
        if audit.recall(lists) >= RECALL:
            return lists


def links_in_dense_groups(full: DataFrame, links: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """``node, n``: for vectors with full lists, the links to all others that have full lists too.

    Large groups are dealt into parts, and every two parts are compared in one task.
    """
    within = links.join(full, "node", "left_semi").join(full.withColumnRenamed("node", "other"), "other", "left_semi")
    # A full list without others of its kind still is a group.
    edges = within.select(F.col("node").alias("src"), F.col("other").alias("dst"))
    groups = settle(connected_components(edges), "dense-groups")
    parts = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("parts"))
    dealt = join_hot(groups.withColumn("group", F.col("component")), parts, "component").select(
        "node",
        "group",
        F.pmod(F.hash("node"), F.col("parts")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
    )
    block = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    members = dealt.select("node", "own", block).join(nodes.select("node", "vector", "copies"), "node")

    def count_links(group: pd.DataFrame) -> pd.DataFrame:
        x, copies, part = unit(group["vector"]), group["copies"].to_numpy(), group["own"].to_numpy()
        n = np.empty(len(x), np.int64)
        for start in range(0, len(x), 500):
            near = x[start : start + 500] @ x.T >= threshold
            if part.min() < part.max():  # links within a part are counted in its own block
                near &= part[start : start + 500, None] != part
            else:
                near[np.arange(len(near)), np.arange(len(near)) + start] = False
            n[start : start + 500] = near @ copies
        return pd.DataFrame({"node": group["node"].to_numpy(), "n": n})

    return _compared(members, "block", count_links, "node bigint, n bigint")


def link_counts(lists: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """``node, n``: vectors linked with each, after full lists are enlarged."""
    links = settle(lists.filter(F.col("similarity") >= threshold).select("node", "other"), "links")
    full = settle(links.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LIST).select("node"), "full-lists")
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
    of_full = full.withColumn("full", F.lit(True))
    open_ = (
        both.join(of_full, "node", "left")
        .join(of_full.select(F.col("node").alias("other"), F.col("full").alias("other_full")), "other", "left")
        .filter("full is null or other_full is null")
        .join(nodes.select(F.col("node").alias("other"), F.col("copies").alias("n")), "other")
    )
    dense = links_in_dense_groups(full, links, nodes, threshold)
    return open_.select("node", "n").unionByName(dense).groupBy("node").agg(F.sum("n").alias("n"))


def _is_usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Vectors with the same label and length are linked when their cosine
    reaches the threshold.  ``component_id`` is the smallest ``vec_id`` that
    links lead to, and the row with that id is ``kept``.  Without a label, or
    if a vector is null, empty, zero or has a component that is null or not
    finite, a row is linked with nothing.  Equal vectors, repeated rows among
    them, are compared once and count as links of each other.  A null
    ``vec_id`` gives a null component and isn't kept.
    """
    vector, space = F.col("embedding"), F.xxhash64("label", F.size("embedding"))
    usable = F.col("label").isNotNull() & F.coalesce(_is_usable(vector), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.xxhash64(space, vector)).alias("node"), space.alias("space"), vector.alias("vector"))
    alike = rows.filter("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"), *(F.first(c).alias(c) for c in ("space", "vector"))
    )
    nodes = settle(alike, "vectors")
    lists = neighbour_lists(nodes, threshold)
    counts = link_counts(lists, nodes, threshold)
    links = lists.filter(F.col("similarity") >= threshold)
    groups = connected_components(links.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    named = nodes.select("node", "copies", "first").join(groups, "node", "left")
    named = settle(named.withColumn("component", F.coalesce("component", "node")), "vector-groups")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    facts = join_hot(named, smallest, "component").join(counts, "node", "left")
    facts = facts.select("node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return join_hot(rows.select("vec_id", "node"), facts, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
