"""Connected components of an edge list, as DataFrame rounds.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) links every node to the
smallest node of its component in O(log n) rounds.  Each round is a
``groupBy`` (map-side combined) and a join on the node id, and its edges are
stored on shared storage, so a lost executor recomputes one round, not the
whole loop.  Rounds go on until the edges are stars; the driver only learns
whether they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.sources.lakehouse import settle


def join_hot(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows whose bigint ``key`` may be one value in a large share of them.

    ``facts`` holds one row per key, usually an aggregate of ``rows``.  Spark
    would reuse that aggregate's partitioning and then has to keep all rows of
    a key in one task.  The complemented key makes both sides shuffle for this
    join alone, which adaptive execution may split.
    """
    k = "__complement"
    right = facts.withColumn(k, F.bitwise_not(F.col(key))).drop(key)
    return rows.withColumn(k, F.bitwise_not(F.col(key))).join(right, k, how).drop(k)


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add ``m``: the smallest of a node ``a`` and all its neighbours ``b``."""
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return join_hot(pairs, smallest, "a")


def _edges(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # For each node a, link its larger neighbours to min(N(a) ∪ {a}).
    both = e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        e.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )
    larger = _with_smallest(both).filter(F.col("b") > F.col("a"))
    return _edges(larger.select(F.col("b").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    # For each node u, link u and its smaller neighbours to the smallest of them.
    linked = _with_smallest(e.select(F.col("u").alias("a"), F.col("v").alias("b")))
    ends = F.explode(F.array("a", "b")).alias("u")
    return _edges(linked.select(ends, F.col("m").alias("v")))


def _are_stars(e: DataFrame) -> bool:
    """Whether each node has one larger-to-smaller edge at most and no centre has any."""
    ends = e.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        e.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    roles = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return roles.filter((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("into") > 0))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: every node of the edge list with the smallest node of its component.

    ``edges`` has bigint columns ``src`` and ``dst``; direction, repeats and
    self-links are allowed.
    """
    ordered = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    nodes = settle(ordered, "component-edges")
    e = _edges(nodes)
    while not _are_stars(e):
        e = settle(_small_star(_large_star(e)), "component-round")
    # A node seen only in a self-link, and the centre of each star, is its own component's smallest.
    centres = nodes.filter(F.col("u") == F.col("v")).select("u", "v").unionByName(e.select(F.col("v").alias("u"), "v"))
    return (
        e.unionByName(centres)
        .groupBy(F.col("u").alias("node"))
        .agg(F.min("v").alias("component"))
    )


def first_reached(origins: DataFrame, transfers: DataFrame) -> DataFrame:
    """``compte_id, atteint_le, origine``: when money from the origins could first be in each account.

    ``origins`` has ``compte_id`` and a time ``le``; ``transfers`` has
    ``source``, ``cible`` and ``le``.  A transfer carries money on if its source
    was reached before it.  ``origine`` tells accounts whose own first time
    counts from those reached by a transfer.

    Each round follows the transfers of accounts whose time has just become
    earlier, and of these only the ones that the later time had left out.  So
    every transfer carries money once at most, however many rounds there are.
    """
    transfers = transfers.filter(F.col("source") != F.col("cible")).distinct()
    transfers = settle(transfers.withColumnRenamed("source", "compte_id"), "transfers")
    never = F.lit(None).cast("timestamp")
    reached = origins.groupBy("compte_id").agg(F.min("le").alias("atteint_le"))
    reached = reached.select("compte_id", "atteint_le", F.col("atteint_le").alias("propre"), never.alias("avant"), F.lit(True).alias("nouveau"))
    reached = settle(reached, "reached")
    while not (new := reached.filter("nouveau").select("compte_id", "atteint_le", "avant")).isEmpty():
        followed = join_hot(transfers, new, "compte_id").filter("le > atteint_le AND (avant IS NULL OR le <= avant)")
        arrivals = followed.groupBy(F.col("cible").alias("compte_id")).agg(F.min("le").alias("arrive"))
        reached = settle(
            reached.drop("avant", "nouveau").join(arrivals, "compte_id", "full").select(
                "compte_id",
                F.least("atteint_le", "arrive").alias("atteint_le"),
                "propre",
                F.col("atteint_le").alias("avant"),
                F.coalesce(F.col("arrive") < F.col("atteint_le"), F.col("atteint_le").isNull()).alias("nouveau"),
            ),
            "reached",
        )
    return reached.select("compte_id", "atteint_le", F.col("propre").eqNullSafe(F.col("atteint_le")).alias("origine"))


def transfer_rings(virements: DataFrame) -> DataFrame:
    """Accounts linked by transfers, grouped into networks with their size."""
    links = virements.filter(F.col("compte_source_id").isNotNull() & F.col("compte_destinataire_id").isNotNull())
    edges = links.select(F.col("compte_source_id").alias("src"), F.col("compte_destinataire_id").alias("dst"))
    cc = connected_components(edges)
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("taille"))
    return join_hot(cc, sizes, "component").select(
        F.col("node").alias("compte_id"), F.col("component").alias("composante"), "taille"
    )
