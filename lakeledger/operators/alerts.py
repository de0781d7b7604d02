"""Fraud alert rules shared by batch jobs and streams.

Each rule is a function of a DataFrame, so the same code runs on a table or
inside a streaming micro-batch and gives the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.columns import digits_only
from lakeledger.operators.dedup import dedup_by_key

# Amount bands of the high-amount rule, in the transaction's own currency:
# the highest band reached sets the risk level.
AMOUNT_BANDS = (
    (490_000, "CRITIQUE"),
    (450_000, "ELEVE"),
    (400_000, "MOYEN"),
    (300_000, "FAIBLE"),
)


def high_amount_alerts(fact: DataFrame, bands=AMOUNT_BANDS) -> DataFrame:
    """``MONTANT_ELEVE`` alerts in the fraud-alert shape for amounts in a band."""
    level = None
    for threshold, name in bands:
        cond = F.col("montant") >= F.lit(threshold)
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    lowest = min(t for t, _ in bands)
    return fact.filter(F.col("montant") >= F.lit(lowest)).select(
        "transaction_id",
        "compte_id",
        "client_id",
        F.lit("MONTANT_ELEVE").alias("type_alerte"),
        level.alias("niveau_risque"),
        "montant",
        F.col("date_transaction").alias("date_alerte"),
        F.lit("OUVERTE").alias("statut"),
    )


def burst_windows(fact: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Count and amount per account and tumbling window (all windows, before the threshold)."""
    # One composite key: rows that an earlier join placed by account are dealt out
    # anew by account and window, so a busy account doesn't stay in one task.
    rows = fact.filter(F.col("compte_id").isNotNull()).withColumn("w", F.window("date_transaction", size))
    return rows.groupBy(F.struct("compte_id", "w").alias("k")).agg(
        F.count(F.lit(1)).alias("nb_transactions"), F.sum("montant").alias("montant_total")
    ).select("k.*", "nb_transactions", "montant_total").select(
        "compte_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "nb_transactions",
        "montant_total",
    )


def burst_activity_alerts(fact: DataFrame, minimum: int = 5, size: str = "10 minutes") -> DataFrame:
    """Accounts with at least ``minimum`` transactions in one tumbling window."""
    w = burst_windows(fact, size)
    return w.filter(F.col("nb_transactions") >= minimum).withColumn(
        "montant_total", F.col("montant_total").cast("decimal(25,2)")
    )


def unseen_phone_alerts(mobile: DataFrame, clients: DataFrame) -> DataFrame:
    """``CONNEXION_SUSPECTE`` when an operation's phone differs from the client's phone on file."""
    phones = clients.filter(F.col("telephone").isNotNull()).select(
        "client_id", digits_only("telephone").alias("__file_digits")
    )
    j = mobile.filter(F.col("client_id").isNotNull()).join(phones, "client_id")
    return j.filter(digits_only("num_telephone") != F.col("__file_digits")).select(
        "mobile_id",
        "client_id",
        "num_telephone",
        F.lit("CONNEXION_SUSPECTE").alias("type_alerte"),
        F.col("date_operation").alias("date_alerte"),
        F.lit("OUVERTE").alias("statut"),
    )


#: Attributes of a transaction whose new values are reported, and as what.
WATCHED = {"devise": "PAYS_ANORMAL", "canal": "CONNEXION_SUSPECTE"}


def first_values(fact: DataFrame, attributes: Mapping[str, str] = WATCHED) -> DataFrame:
    """The first transaction of each client with each value of some attributes.

    ``cle`` is the value without case and surrounding blanks.  Each map task
    passes on one row per client and value, so a busy client doesn't weigh.
    """
    values = F.array(*(F.struct(F.lit(a).alias("attribut"), F.col(a).cast("string").alias("valeur")) for a in attributes))
    rows = fact.filter(F.col("client_id").isNotNull())
    rows = rows.select("client_id", "transaction_id", "date_transaction", F.inline(values)).filter(F.col("valeur").isNotNull())
    return earliest_values(rows.withColumn("cle", F.upper(F.regexp_replace("valeur", r"^\s+|\s+$", ""))))


def earliest_values(firsts: DataFrame) -> DataFrame:
    """One row per client and value from the firsts of several sets of transactions."""
    return dedup_by_key(firsts, ["client_id", "attribut", "cle"], ["transaction_id"])


def unseen_value_alerts(firsts: DataFrame, known: DataFrame | None = None, attributes: Mapping[str, str] = WATCHED) -> DataFrame:
    """Alerts for values that a client's earlier transactions didn't show; the client's first value raises none.

    ``firsts`` are the :func:`first_values` of the transactions, and ``known``
    those of transactions before them.
    """
    rows = firsts.withColumn("known", F.lit(False))
    if known is not None:
        asked = firsts.select("client_id").distinct()
        rows = rows.unionByName(known.join(asked, "client_id", "left_semi").withColumn("known", F.lit(True)))
    # Both windows hold the different values of one client, not its transactions.
    profile, value = Window.partitionBy("client_id", "attribut"), Window.partitionBy("client_id", "attribut", "cle")
    rows = rows.withColumn("start", F.min("transaction_id").over(profile)).withColumn("seen", F.max("known").over(value))
    kind = F.create_map(*(F.lit(x) for pair in attributes.items() for x in pair))[F.col("attribut")]
    return rows.filter(~F.col("seen") & (F.col("transaction_id") > F.col("start"))).select(
        "transaction_id",
        "attribut",
        "client_id",
        "valeur",
        kind.alias("type_alerte"),
        F.col("date_transaction").alias("date_alerte"),
        F.lit("OUVERTE").alias("statut"),
    )
