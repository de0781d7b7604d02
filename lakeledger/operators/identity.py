"""Clients that are recorded more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.graph import join_hot


def email_key(email: str = "email") -> Column:
    """An e-mail without regard to case and surrounding blanks; NULL if nothing is left."""
    norm = F.lower(F.regexp_replace(F.col(email), r"^\s+|\s+$", ""))
    return F.when(norm != "", norm)


def merged_clients(titulaires: DataFrame) -> DataFrame:
    """One row for all clients with the same e-mail, and ``nb_fiches``, the rows it stands for.

    The lowest ``client_id`` stays with its values; where it has none, that of
    the next client that has one is taken.  Clients without an e-mail stay alone.
    """
    alone = F.when(email_key().isNull(), F.col("client_id"))
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("client_id", F.col(c).alias("v"))))["v"].alias(c) for c in titulaires.columns]
    grouped = titulaires.groupBy(email_key().alias("__email"), alone.alias("__alone"))
    return grouped.agg(*first, F.count(F.lit(1)).alias("nb_fiches")).drop("__email", "__alone")


def renamed_clients(titulaires: DataFrame, merged: DataFrame) -> DataFrame:
    """``client_id, reste_id``: each client that is merged away, and the one that stays for it."""
    stays = merged.filter("nb_fiches > 1").select(email_key().alias("k"), F.col("client_id").alias("reste_id"))
    clients = titulaires.select(email_key().alias("k"), "client_id")
    return clients.join(stays, "k").filter("client_id <> reste_id").select("client_id", "reste_id").distinct()


def moved_to_merged(rows: DataFrame, renamed: DataFrame) -> DataFrame:
    """Rows of clients that are merged away under the client that stays; all other values stay as they are."""
    owner = F.coalesce("reste_id", "client_id").alias("client_id")
    joined = join_hot(rows, renamed, "client_id", "left")
    return joined.select([owner if c == "client_id" else F.col(c) for c in rows.columns])
